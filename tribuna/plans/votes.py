"""Voting analytics: caucus alignment, tallies, party lines and member similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tribuna.functions.columns import band, ratio_half_up
from tribuna.operators.agreement import pair_counts

ALIGNMENT_BANDS = [(80, "Alto alinhamento"), (60, "Médio alinhamento")]
ALIGNMENT_DEFAULT = "Baixo alinhamento"

# Vote choices as the API spells them, in tally column order.
TALLY_CHOICES = [("qtd_sim", "Sim"), ("qtd_nao", "Não"), ("qtd_abstencao", "Abstenção"),
                 ("qtd_obstrucao", "Obstrução"), ("qtd_artigo17", "Artigo 17")]


def vote_alignment(votes: DataFrame, bridge: DataFrame) -> DataFrame:
    """How often members of a caucus vote alike, pooled over ballots.

    ``votes`` are typed votes; every vote row meets every bridge row of its
    member. Pairs of rows of different members within (caucus, ballot) are
    counted from squared group counts, never enumerated.
    """
    v = votes.where(F.col("id_votacao").isNotNull() & F.col("id_deputado").isNotNull()) \
        .select("id_votacao", "id_deputado", "tipo_voto")
    counts = pair_counts(v, ["id_frente", "id_votacao"], ["id_frente"], "id_deputado", "tipo_voto",
                         pools_of=bridge.select("id_deputado", "id_frente")) \
        .where(F.col("compared") > 0)
    names = bridge.groupBy("id_frente").agg(F.max("nm_frente").alias("nm_frente"))
    pct = ratio_half_up(F.col("equal") * 100, "compared", 2)
    return (counts.join(names, "id_frente", "left")
            .select("id_frente", "nm_frente", F.col("equal").alias("votos_iguais"),
                    F.col("compared").alias("votos_comparados"), pct.alias("percentual_alinhamento"))
            .withColumn("classificacao_alinhamento",
                        band("percentual_alinhamento", ALIGNMENT_BANDS, ALIGNMENT_DEFAULT)))


def ballot_vote_tally(latest: DataFrame) -> DataFrame:
    """Per ballot: members by latest choice; other strings and nulls counted apart."""
    v = F.col("tipo_voto")
    known = [label for _, label in TALLY_CHOICES]
    aggs = [F.count_if(v == label).alias(name) for name, label in TALLY_CHOICES]
    aggs += [F.count_if(v.isNotNull() & ~v.isin(*known)).alias("qtd_outros"),
             F.count_if(v.isNull()).alias("qtd_nulo"), F.count(F.lit(1)).alias("qtd_total")]
    return latest.groupBy("id_votacao").agg(*aggs)


def party_line_agreement(latest: DataFrame) -> DataFrame:
    """How often each member votes with their party's plurality (yes or no) in a ballot."""
    v = latest.where(F.col("sigla_partido").isNotNull())
    lines = (v.groupBy("id_votacao", "sigla_partido")
             .agg(F.count_if(F.col("tipo_voto") == "Sim").alias("_sim"),
                  F.count_if(F.col("tipo_voto") == "Não").alias("_nao"))
             .where(F.col("_sim") != F.col("_nao"))
             .select("id_votacao", "sigla_partido",
                     F.when(F.col("_sim") > F.col("_nao"), "Sim").otherwise("Não").alias("_line")))
    scored = (v.where(F.col("tipo_voto").isin("Sim", "Não"))
              .join(lines, ["id_votacao", "sigla_partido"], "inner"))
    per_member = scored.groupBy("id_deputado", "sigla_partido").agg(
        F.count(F.lit(1)).alias("votos_com_linha"),
        F.count_if(F.col("tipo_voto") == F.col("_line")).alias("votos_alinhados"))
    return per_member.withColumn("percentual", ratio_half_up(F.col("votos_alinhados") * 100, "votos_com_linha", 2))


def member_voting_activity(latest: DataFrame, ballot_weight: float = 2.0, day_weight: float = 0.5) -> DataFrame:
    """Per member: ballots with a non-null vote, distinct voting days and a weighted score."""
    voted = latest.where(F.col("tipo_voto").isNotNull())
    day = F.when(F.col("dt_registro").rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring("dt_registro", 1, 10))
    out = voted.groupBy("id_deputado").agg(
        F.count(F.lit(1)).alias("qtd_votacoes"), F.count_distinct(day).alias("qtd_dias"))
    return out.withColumn("score", ballot_weight * F.col("qtd_votacoes") + day_weight * F.col("qtd_dias"))


def member_vote_similarity_topk(latest: DataFrame, k: int = 10, min_shared: int = 20) -> DataFrame:
    """For each member, the ``k`` members voting most alike over at least ``min_shared`` ballots.

    Ties go to more shared ballots, then the smaller id. The ranking window is
    partitioned by member, so one task holds one member's candidate pairs.
    """
    from pyspark.sql import Window

    from tribuna.operators.similarity import pair_agreement
    pairs = pair_agreement(latest, min_shared=min_shared) \
        .withColumn("agreement", F.col("equal").cast("double") / F.col("shared").cast("double"))
    w = Window.partitionBy("a").orderBy(F.col("agreement").desc(), F.col("shared").desc(), F.col("b").asc())
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("a").alias("id_deputado"), F.col("rank").cast("int").alias("rank"),
                    F.col("b").alias("id_deputado_par"), "shared", "agreement"))


def voting_blocs(latest: DataFrame, min_agreement: float = 0.9, min_shared: int = 20) -> DataFrame:
    """Voting blocs: connected groups of the graph linking members who agree in at least
    ``min_agreement`` of at least ``min_shared`` shared ballots.

    Returns one row per linked member with its bloc id (least member id), the
    bloc size and the member's number of strong links.
    """
    from tribuna.operators.graph import connected_components, with_component_sizes
    from tribuna.operators.similarity import pair_agreement
    # Kept once counted: the groups and the number of links both read it.
    strong = (pair_agreement(latest, min_shared=min_shared)
              .where((F.col("equal") >= F.col("shared") * min_agreement) & (F.col("a") < F.col("b"))).checkpoint())
    labels = connected_components(strong, "a", "b")
    degree = (strong.select(F.col("a").alias("id")).unionByName(strong.select(F.col("b").alias("id")))
              .groupBy("id").agg(F.count(F.lit(1)).alias("strong_links")))
    return (with_component_sizes(labels, "id_deputado")
            .join(degree.withColumnRenamed("id", "id_deputado"), "id_deputado", "left")
            .select("id_deputado", F.col("component_id").alias("bloc_id"), F.col("component_size").alias("bloc_size"),
                    "strong_links"))
