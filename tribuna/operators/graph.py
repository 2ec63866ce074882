"""Graph algorithms as iterated DataFrame joins and aggregations.

Both algorithms run Spark jobs from a driver loop until nothing changes; it
reads back a single number per round (the amount of change). State is
checkpointed to the shared folder every few rounds, which cuts the lineage
and lets a lost executor recompute from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribuna.session import ensure_checkpoint_dir


def _linked(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links in both directions, without loops."""
    return (edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
            .unionByName(edges.select(F.col(b).alias("a"), F.col(a).alias("b")))
            .where(F.col("a") != F.col("b")).distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    Each round moves every vertex to its first neighbour's first neighbour, or to the first of the two if that is the
    vertex itself, and keeps the links between the places that are left. "First" is by a fresh hash each round, so
    long chains and large stars alike shrink by a constant factor, and rounds grow with the logarithm of the size.
    Returns ``id, component`` for every vertex that has an edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = _linked(edges, src, dst).checkpoint()
    labels = links.select(F.col("a").alias("id")).distinct().withColumn("label", F.col("id"))
    turn = 0
    while not links.isEmpty():
        def ranked(c: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("v"))

        first = links.groupBy("a").agg(F.min(ranked("b"))["v"].alias("near"))
        second = first.select(F.col("a").alias("near"), F.col("near").alias("next"))
        moved = (first.join(second, "near").select("a", F.when(F.col("next") != F.col("a"), F.col("next"))
                                                   .otherwise(F.least(ranked("a"), ranked("near"))["v"]).alias("to"))
                 .checkpoint())
        labels = (labels.join(moved.withColumnRenamed("a", "label"), "label", "left")
                  .select("id", F.coalesce("to", "label").alias("label")).checkpoint())
        half = links.where("a < b").join(moved, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
        links = _linked(half.join(moved, "a").select("x", F.col("to").alias("y")), "x", "y").checkpoint()
        turn += 1
    least = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(least, "label").select("id", "component")


def with_component_sizes(labels: DataFrame, id_col: str) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("id").alias(id_col), F.col("component").alias("component_id"), "component_size"))


def _pagerank_step(ranks: DataFrame, edges: DataFrame, node: str, group: str, damping: float, n: int) -> DataFrame:
    """One power-iteration step; reads ``ranks`` once, so unrolled steps plan linearly."""
    from pyspark.sql import Window
    # Never broadcast: every step would send all ranks through the driver.
    x = edges.join(ranks.hint("shuffle_hash"), node)
    x = x.withColumn("_s", F.sum(F.col("rank") / F.col("_w")).over(Window.partitionBy(group)))
    per_node = x.groupBy(node).agg(F.sum("_s").alias("_in"), F.first("_w").alias("_w"), F.first("_k").alias("_k"),
                                   F.first("rank").alias("_prev"))
    new_rank = F.lit((1 - damping) / n) + damping * (F.col("_in") - F.col("_k") * F.col("_prev") / F.col("_w"))
    return per_node.select(node, "_w", "_k", new_rank.alias("rank"), "_prev")


def bipartite_pagerank(memberships: DataFrame, node: str, group: str, damping: float = 0.85,
                       tol: float = 1e-10, steps_per_job: int = 8,
                       checkpoint_every: int = 2) -> DataFrame:
    """PageRank on the co-membership graph without materialising its edges.

    Nodes u, v are linked with weight w(u, v) = groups holding both. With
    W(u) = sum_v w(u, v) = sum over u's groups of (size - 1), one step is

        r'(v) = (1 - d) / n + d * sum over v's groups g of (S_g - r(v) / W(v)),
        S_g = sum over members u of g of r(u) / W(u),

    two aggregations over the distinct (group, node) edges. Nodes with no
    co-member are left out. Returns ``node, pagerank`` summing to 1.
    """
    spark = memberships.sparkSession
    ensure_checkpoint_dir(spark)
    edges = memberships.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull()).distinct()
    sizes = edges.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    weights = (edges.join(sizes, group).groupBy(node)
               .agg(F.sum(F.col("_size") - 1).alias("_w"), F.count(F.lit(1)).alias("_k"))
               .where(F.col("_w") > 0))
    edges = edges.join(weights.select(node), node, "left_semi").checkpoint()
    weights = weights.checkpoint()
    totals = weights.agg(F.count(F.lit(1)).alias("n"), F.sum("_w").alias("w")).first()
    n = totals["n"]
    if n == 0:
        return weights.select(node, F.lit(None).cast("double").alias("pagerank")).limit(0)
    # Start from the walk's stationary vector without teleport, W(u) / sum W: close to the
    # fixed point, so fewer rounds are needed than from the uniform vector.
    ranks = weights.select(node, "_w", "_k", (F.col("_w") / F.lit(float(totals["w"]))).alias("rank"))
    last, job = float("inf"), 0
    while True:
        # Several steps are planned into one job; the change is read once per job.
        for _ in range(steps_per_job):
            ranks = _pagerank_step(ranks.select(node, "_w", "_k", "rank"), edges, node, group, damping, n)
        ranks = ranks.checkpoint() if job % checkpoint_every == 0 else ranks.cache()
        delta = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_prev")))).first()[0]
        # Below rounding, the change stops shrinking.
        if delta is None or delta < tol or (delta >= last and delta < 1e-6):
            break
        last, job = delta, job + 1
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select(node, (F.col("rank") / F.lit(total)).alias("pagerank"))
