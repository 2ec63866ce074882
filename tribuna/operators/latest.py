"""Pick one row per key by a preference order, as a mergeable aggregate.

``min_by`` over a struct keeps one candidate per key in each partial
aggregate, so a key holding a third of all rows is reduced map-side before
the shuffle, unlike a window that would send all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_first(ts: str | Column) -> Column:
    """Sort key putting the greatest timestamp first (nulls last)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(-F.unix_micros(c.cast("timestamp")), F.lit(2 ** 62).cast("long"))


def nulls_last(c: str | Column) -> list[Column]:
    """Sort keys for ascending order with nulls after every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    values = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in values]),
                    F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values]) \
        .select(*df.columns)
