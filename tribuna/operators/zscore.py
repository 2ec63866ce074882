"""Per-group z-scores of an amount, by aggregate and join-back.

A window over the group would send a whole group to one task; a group may
hold a third of all rows. Here each group is reduced to a handful of exact
sums (partial aggregation spreads the hot group over all map tasks), and the
small statistics table is joined back. Spark broadcasts it when its measured
size allows and otherwise uses a shuffle join whose skewed side AQE splits.

The sum is an exact decimal. The sample deviation is merged from centred
moments, so amounts that are large and close together keep their digits:

    mean = sum / n,   z = (x - mean) / deviation

A group whose values are all equal (min = max) has deviation 0 and scores 0.
A null group key gets no statistics and scores 0, as in a left join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_stats(df: DataFrame, keys: Sequence[str], x: str) -> DataFrame:
    v = F.col(x)
    return (df.groupBy(*keys).agg(
        F.count(v).alias("_n"),
        F.sum(v).alias("_s1"),
        F.stddev_samp(v.cast("double")).alias("_sd"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    ))


def with_zscores(df: DataFrame, keys: Sequence[str], x: str, threshold: float = 3.0,
                 z_col: str = "zscore", flag_col: str = "flag_anomalia") -> DataFrame:
    """Add ``z_col`` and a 0/1 ``flag_col`` (abs(z) >= threshold) to every row."""
    stats = group_stats(df, keys, x)
    # Null-safe keys: no null filter is inferred for the statistics side, so both sides share one
    # subtree and Spark reuses its exchange instead of computing the input twice. Null keys still
    # score 0 below.
    renamed = stats.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_n", "_s1", "_sd", "_min", "_max")
    joined = df.join(renamed, [df[k].eqNullSafe(renamed[f"_s_{k}"]) for k in keys], "left") \
        .drop(*[f"_s_{k}" for k in keys])
    n = F.col("_n").cast("double")
    s1 = F.col("_s1").cast("double")
    usable = (F.col("_n") >= 2) & (F.col("_min") != F.col("_max")) & (F.col("_sd") > 0)
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    z = (F.when(key_null | ~F.coalesce(usable, F.lit(False)), F.lit(0.0))
         .otherwise((F.col(x).cast("double") - s1 / n) / F.col("_sd")))
    out = joined.withColumn(z_col, z)
    out = out.withColumn(flag_col, F.when(F.abs(F.col(z_col)) >= threshold, 1).otherwise(0))
    return out.drop("_n", "_s1", "_sd", "_min", "_max")
