"""Caucus analytics over the caucus-member bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tribuna.functions.columns import band, ratio_half_up
from tribuna.operators.concentration import party_counts

CONCENTRATION_BANDS = [(0.25, "Baixa diversidade"), (0.15, "Diversidade moderada")]
CONCENTRATION_DEFAULT = "Alta diversidade"
DIVERSITY_BANDS = [(0.25, "BAIXA"), (0.15, "MEDIA")]
DIVERSITY_DEFAULT = "ALTA"


def caucus_concentration(bridge: DataFrame) -> DataFrame:
    """Herfindahl index over members' roster parties per caucus, rounded half up to 4 places."""
    counts = party_counts(bridge, ["id_frente", "nm_frente"], "sg_partido", "id_deputado")
    index = ratio_half_up("sum_sq", F.col("n_members") * F.col("n_members"), 4)
    return counts.select(
        "id_frente", "nm_frente", F.col("n_members").alias("qtd_deputados"), "qtd_partidos",
        index.alias("indice_herfindahl"),
    ).withColumn("classificacao_diversidade",
                 band("indice_herfindahl", CONCENTRATION_BANDS, CONCENTRATION_DEFAULT))


def caucus_diversity(bridge: DataFrame, members: DataFrame) -> DataFrame:
    """Herfindahl index with each member's party from the member dimension, unrounded.

    Members absent from the dimension drop out; a caucus left with no member has no row.
    """
    edges = bridge.where(F.col("id_frente").isNotNull() & F.col("id_deputado").isNotNull()) \
        .select("id_frente", "id_deputado").distinct()
    names = bridge.groupBy("id_frente").agg(F.max("nm_frente").alias("nm_frente"))
    with_party = edges.join(members.select("id_deputado", "sigla_partido"), "id_deputado", "inner")
    per_party = with_party.groupBy("id_frente", "sigla_partido").agg(F.count(F.lit(1)).alias("_np"))
    per_caucus = per_party.groupBy("id_frente").agg(
        F.sum("_np").alias("qtd_deputados"), F.count("sigla_partido").alias("qtd_partidos"),
        F.sum(F.col("_np") * F.col("_np")).alias("_sq"))
    hhi = F.col("_sq").cast("double") / (F.col("qtd_deputados") * F.col("qtd_deputados")).cast("double")
    return (per_caucus.join(names, "id_frente", "left")
            .select("id_frente", "nm_frente", "qtd_deputados", "qtd_partidos", hhi.alias("indice_hhi"))
            .withColumn("nivel_diversidade", band("indice_hhi", DIVERSITY_BANDS, DIVERSITY_DEFAULT)))


def member_caucus_counts(bridge: DataFrame) -> DataFrame:
    return bridge.groupBy("id_deputado", "nm_deputado", "sg_partido", "sg_uf").agg(
        F.count_distinct("id_frente").alias("qtd_frentes"))


def caucus_counts_by_name(bridge: DataFrame) -> DataFrame:
    return bridge.groupBy("nm_deputado").agg(F.count_distinct("id_frente").alias("qtd_frentes"))


def caucus_party_state_makeup(bridge: DataFrame) -> DataFrame:
    """Members per (caucus, party, state) and their share of the caucus's members."""
    cells = bridge.groupBy("id_frente", "sg_partido", "sg_uf").agg(
        F.count_distinct("id_deputado").alias("qtd_deputados"))
    totals = bridge.groupBy("id_frente").agg(F.count_distinct("id_deputado").alias("_total"))
    return (cells.join(totals, "id_frente", "left")
            .withColumn("share", F.try_divide(F.col("qtd_deputados").cast("double"), F.col("_total").cast("double")))
            .drop("_total"))


def caucus_overlap(bridge: DataFrame, min_shared: int = 1) -> DataFrame:
    """Shared members for every pair of caucuses (a < b) sharing at least ``min_shared``.

    The pairs come from a self-join of distinct (caucus, member) edges on the
    member, so the work grows with the caucus pairs of each member, never with
    pairs inside a caucus. Names are attached after counting.
    """
    edges = (bridge.where(F.col("id_frente").isNotNull() & F.col("id_deputado").isNotNull())
             .select("id_frente", "id_deputado").distinct())
    a = edges.select(F.col("id_frente").alias("id_frente_a"), "id_deputado")
    b = edges.select(F.col("id_frente").alias("id_frente_b"), "id_deputado")
    pairs = (a.join(b, "id_deputado").where(F.col("id_frente_a") < F.col("id_frente_b"))
             .groupBy("id_frente_a", "id_frente_b").agg(F.count(F.lit(1)).alias("qtd_deputados_comuns"))
             .where(F.col("qtd_deputados_comuns") >= min_shared))
    names = bridge.groupBy("id_frente").agg(F.max("nm_frente").alias("nm_frente"))
    na = names.select(F.col("id_frente").alias("id_frente_a"), F.col("nm_frente").alias("nm_frente_a"))
    nb = names.select(F.col("id_frente").alias("id_frente_b"), F.col("nm_frente").alias("nm_frente_b"))
    return (pairs.join(na, "id_frente_a", "left").join(nb, "id_frente_b", "left")
            .select("id_frente_a", "nm_frente_a", "id_frente_b", "nm_frente_b", "qtd_deputados_comuns"))
