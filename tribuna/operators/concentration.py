"""Herfindahl concentration of members over parties, from integer counts.

For a group with N members and n_p members per party, the index is
sum(n_p^2) / N^2. Both sums are integers, so the index needs one division
and does not depend on summation order; rounding is done on the integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def party_counts(edges: DataFrame, group: Sequence[str], party: str, member: str) -> DataFrame:
    """Per group: N distinct members, sum of squared per-party distinct members, non-null parties."""
    distinct = edges.select(*group, party, member).distinct()
    per_party = (distinct.groupBy(*group, party)
                 .agg(F.count(member).alias("_np")))
    sums = per_party.groupBy(*group).agg(
        F.sum(F.col("_np") * F.col("_np")).alias("sum_sq"),
        F.count(party).alias("qtd_partidos"),
    )
    members = distinct.groupBy(*group).agg(F.count_distinct(member).alias("n_members"))
    # Null-safe keys: a group with a null key part (say an unknown caucus title) is still a group.
    cond = [sums[g].eqNullSafe(members[g]) for g in group]
    return sums.join(members, cond, "inner").select(*[sums[g] for g in group], "sum_sq", "qtd_partidos", "n_members")
