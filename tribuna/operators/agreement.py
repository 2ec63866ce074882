"""Pairwise agreement counted without building pairs.

Within one group (say a caucus and a ballot) with N rows, n_m rows per member,
n_v rows per choice and n_mv rows per member and choice, the pairs of rows of
different members number (N^2 - sum n_m^2) / 2, and the agreeing pairs (same
non-null choice) number (sum n_v^2 - sum n_mv^2) / 2. Every term is a sum of
squared counts at one grain, so the work is a few aggregations, linear in the
rows, however large a group grows.

Where a row belongs to every pool of its member (a vote to all caucuses of its
voter), the terms of single members don't depend on the other members of a
pool. They are summed per member first, and only n_v is counted per pool.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(rows: DataFrame, group: Sequence[str], pool: Sequence[str], member: str,
                choice: str, pools_of: DataFrame | None = None) -> DataFrame:
    """Per ``pool`` key (a prefix of ``group``): compared and equal pairs over all groups.

    ``rows`` has one row per occurrence; ``group`` identifies the sets in
    which pairs are formed, and the counts are summed up to ``pool``. With
    ``pools_of`` (``member`` and ``pool`` columns) rows have no pool columns:
    each occurs once per row that its member has there.
    """
    group = list(group)
    if pools_of is not None:
        return _pair_counts_by_member(rows, [g for g in group if g not in pool], list(pool), member, choice, pools_of)
    cell = rows.dropna(subset=group).groupBy(*group, member, choice).agg(F.count(F.lit(1)).alias("_c"))
    agreeing = F.col(choice).isNotNull()
    by_choice = (cell.groupBy(*group, choice)
                 .agg(F.sum("_c").alias("_nv"), F.sum(F.col("_c") * F.col("_c")).alias("_mv2"))
                 .groupBy(*group).agg(
                     F.sum("_nv").alias("_n"),
                     F.sum(F.when(agreeing, F.col("_nv") * F.col("_nv") - F.col("_mv2")).otherwise(0)).alias("_equal"))
                 .select(*pool, (F.col("_n") * F.col("_n")).alias("_compared"), "_equal"))
    by_member = (cell.groupBy(*group, member).agg(F.sum("_c").alias("_nm"))
                 .select(*pool, (-F.col("_nm") * F.col("_nm")).alias("_compared"), F.lit(0).cast("long").alias("_equal")))
    # Every term is a sum over the groups, so the two meet per pool key, where few rows are left.
    return by_choice.unionByName(by_member).groupBy(*pool).agg(
        (F.sum("_compared") / 2).cast("long").alias("compared"), (F.sum("_equal") / 2).cast("long").alias("equal"))


def _pair_counts_by_member(rows: DataFrame, within: list[str], pool: list[str], member: str, choice: str,
                           pools_of: DataFrame) -> DataFrame:
    links = pools_of.dropna(subset=[member, *pool]).groupBy(member, *pool).agg(F.count(F.lit(1)).alias("_w"))
    # All steps up to the unfolding group by member, so the rows are shuffled once for them.
    cell = (rows.dropna(subset=[member, *within]).select(*within, member, choice).repartition(member)
            .groupBy(*within, member, choice).agg(F.count(F.lit(1)).alias("_c")))
    agreeing = F.col(choice).isNotNull()
    alone = (cell.groupBy(*within, member)
             .agg(F.sum("_c").alias("_nm"), F.sum(F.when(agreeing, F.col("_c") * F.col("_c")).otherwise(0)).alias("_mv2"))
             .groupBy(member).agg(F.sum(F.col("_nm") * F.col("_nm")).alias("_nm2"), F.sum("_mv2").alias("_mv2"))
             .join(links, member)
             .select(*pool, (-F.col("_nm2") * F.col("_w") * F.col("_w")).alias("_compared"),
                     (-F.col("_mv2") * F.col("_w") * F.col("_w")).alias("_equal")))
    # Rows travel with their pools as a list and are unfolded where they are counted. A fixed number of partitions keeps
    # adaptive execution from merging them by their size before that, which would overfill the tasks' memory.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = links.groupBy(member).agg(F.collect_list(F.struct(*pool, "_w")).alias("_pools"))
    together = (cell.join(lists, member).select(*within, choice, "_c", "_pools").repartition(parts, *within)
                .select(*within, choice, "_c", F.inline("_pools"))
                .groupBy(*within, *pool, choice).agg(F.sum(F.col("_c") * F.col("_w")).alias("_nv"))
                .groupBy(*within, *pool)
                .agg(F.sum("_nv").alias("_n"), F.sum(F.when(agreeing, F.col("_nv") * F.col("_nv")).otherwise(0)).alias("_equal"))
                .select(*pool, (F.col("_n") * F.col("_n")).alias("_compared"), "_equal"))
    return together.unionByName(alone).groupBy(*pool).agg(
        (F.sum("_compared") / 2).cast("long").alias("compared"), (F.sum("_equal") / 2).cast("long").alias("equal"))
