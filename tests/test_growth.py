"""Work that must grow with the rows and no faster: what is shuffled, kept and read again."""

from pyspark.sql import functions as F

from tribuna.operators.graph import _pagerank_step
from tribuna.operators.similarity import pair_agreement
from tribuna.plans import votes


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_member_pairs_are_counted_where_they_arise(spark):
    # 60 houses of 5 members each: members of different houses never meet.
    v = spark.range(60 * 5 * 4).select(
        (F.col("id") % 300).alias("id_deputado"), F.concat_ws("-", F.col("id") % 60, F.floor(F.col("id") / 300)).alias("id_votacao"),
        F.when(F.col("id") % 7 < 4, "Sim").otherwise("Não").alias("tipo_voto"))
    pairs = pair_agreement(v, min_shared=4)
    assert "Exchange" not in _plan(pairs).split("Generate explode")[0]
    assert pairs.count() == 60 * 5 * 4 and pairs.where("shared <> 4").isEmpty()
    assert pair_agreement(v, min_shared=5).isEmpty()


def test_votes_are_unfolded_by_caucus_after_their_shuffle(spark):
    v = spark.createDataFrame([("b1", 1, "Sim"), ("b1", 2, "Sim"), ("b1", 3, "Não"), ("b2", 1, None), ("b2", 2, "Sim")],
                              "id_votacao string, id_deputado long, tipo_voto string")
    bridge = spark.createDataFrame([(f, f"F{f}", m) for f in (1, 2) for m in (1, 2, 3)],
                                   "id_frente long, nm_frente string, id_deputado long")
    mart = votes.vote_alignment(v, bridge)
    unfolded = [line for line in _plan(mart).splitlines() if "hashpartitioning(" in line and "tipo_voto" in line]
    assert not unfolded, unfolded
    assert {(r["id_frente"], r["votos_iguais"], r["votos_comparados"]) for r in mart.collect()} == {(1, 1, 4), (2, 1, 4)}


def test_votes_are_unfolded_once_and_in_a_fixed_number_of_tasks(spark):
    v = spark.createDataFrame([("b1", 1, "Sim"), ("b1", 2, "Sim")], "id_votacao string, id_deputado long, tipo_voto string")
    bridge = spark.createDataFrame([(1, "F", 1), (1, "F", 2)], "id_frente long, nm_frente string, id_deputado long")
    unfolding = _plan(votes.vote_alignment(v, bridge)).split("Generate ")
    assert len(unfolding) == 2
    assert "REPARTITION_BY_NUM" in unfolding[1].split("Exchange", 1)[1].splitlines()[0]


def _expenses(spark):
    n = F.col("id")
    return spark.range(80).select(
        (n % 5).alias("id_deputado"), n.cast("string").alias("cod_documento"), (2023 + n % 4).cast("int").alias("ano"),
        F.lit(3).alias("mes"), F.concat(F.lit("c"), n % 3).alias("tipo_despesa"), F.lit("nota").alias("tipo_documento"),
        F.lit("supplier").alias("nm_fornecedor"), F.format_string("%014d", n % 7).alias("nr_cnpj_cpf"),
        F.make_date(2023 + (n % 4).cast("int"), F.lit(3), F.lit(1)).alias("dt_documento"),
        *[(n * k).cast("decimal(18,2)").alias(c) for c, k in [("vl_documento", 9), ("vl_liquido", 8)]],
        (n % 2).cast("decimal(18,2)").alias("vl_glosa"), F.lit(0).cast("long").alias("parcela"),
        F.lit("2026-01-01").cast("timestamp").alias("dt_ingestao"))


def test_pagerank_steps_send_no_ranks_through_the_driver(spark):
    edges = spark.createDataFrame([(1, 10), (2, 10), (3, 10)], "m long, g long")
    ranks = spark.createDataFrame([(m, 2, 1, 1 / 3) for m in (1, 2, 3)], "m long, _w long, _k long, rank double")
    step = _pagerank_step(ranks, edges, "m", "g", 0.85, 3)
    assert "Broadcast" not in _plan(step)
    assert all(abs(r["rank"] - 1 / 3) < 1e-12 for r in step.collect())
