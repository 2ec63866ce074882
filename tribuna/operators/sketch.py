"""Approximate aggregates and sampling, all mergeable across partitions.

HyperLogLog++ distinct counts and Greenwald-Khanna style quantile sketches
(``percentile_approx``) are partial aggregates: each map task keeps a small
sketch, so a group holding a third of all rows costs the same as any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with nulls equal, keeping the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{k}" for k in keys])


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, rsd: float = 0.02,
                    exact_below: int = 10) -> DataFrame:
    """Estimated distinct ``value`` per ``keys`` (column ``_n``); small groups are counted exactly.

    A group whose sketch estimate is under ``2 * exact_below`` is recounted
    exactly from its distinct values, which are few by construction.
    """
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") < 2 * exact_below).select(*keys)
    exact = (join_null_safe(df, small, keys, "left_semi")
             .groupBy(*keys).agg(F.count_distinct(value).alias("_exact")))
    return (join_null_safe(est, exact, keys, "left")
            .select(*keys, F.coalesce(F.col("_exact"), F.col("_est")).alias("_n")))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = 10000, exact_below: int = 100) -> DataFrame:
    """Per group: ``qtd`` (non-null values) and ``_p<i>`` for each probability.

    Groups of at least ``exact_below`` values use ``percentile_approx`` (rank
    error about n / accuracy). Smaller groups take the exact nearest-rank
    value, the ceil(q * n)-th smallest, by a window over those small groups
    only, so no window ever holds a large group.
    """
    from pyspark.sql import Window

    rows = df.where(F.col(value).isNotNull())
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("qtd"))
    tagged = join_null_safe(rows, counts, keys)
    approx = (tagged.where(F.col("qtd") >= exact_below).groupBy(*keys)
              .agg(F.max("qtd").alias("qtd"), F.percentile_approx(value, list(probs), accuracy).alias("_q"))
              .select(*keys, "qtd", *[F.col("_q")[i].alias(f"_p{i}") for i in range(len(probs))]))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = tagged.where(F.col("qtd") < exact_below).withColumn("_r", F.row_number().over(w))
    picks = [F.max(F.when(F.col("_r") == F.greatest(F.lit(1), F.ceil(F.col("qtd") * p)), F.col(value)))
             .alias(f"_p{i}") for i, p in enumerate(probs)]
    exact = ranked.groupBy(*keys).agg(F.max("qtd").alias("qtd"), *picks)
    return approx.unionByName(exact)


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with exact counts and shares.

    The per-key counts are a partial aggregate; the total is one number read
    back to the driver, and only keys above the share survive, at most
    1 / min_share of them.
    """
    total = df.count()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(total * min_share))
            .select(key, F.col("_n").alias("qtd"), (F.col("_n") / F.lit(float(total or 1))).alias("share")))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The draw is a hash of the row's content and the seed, not of its position,
    so the same input gives the same sample whatever the partitioning, and
    every stratum (say, each category) is sampled at the same rate.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    return df.where(u < fraction)
