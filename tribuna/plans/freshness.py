"""Which tables need a rebuild, by the run ledger and by what they are built from."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tribuna.sinks.ledger import ERROR, SUCCESS


@dataclass
class Freshness:
    """A table's last success in microseconds since 1970 (null: never) and whether it must be rebuilt."""

    last_success: int | None
    stale: bool


def freshness(ledger: DataFrame, inputs: Mapping[str, Iterable[str]]) -> dict[str, Freshness]:
    """Judge the tables that ``inputs`` maps to what they read, inputs first.

    A table is stale if it never succeeded, failed since (or at the very time), or reads something that is stale or
    succeeded later. Names are compared exactly. The ledger is reduced to one row per table before the driver sees it.
    """
    names = sorted({*inputs, *(i for read in inputs.values() for i in read)})

    def last(status: str):
        return F.max(F.when(F.col("status") == status, F.unix_micros("execution_time")))

    times = {r["table_name"]: (r["success"], r["error"]) for r in
             ledger.where(F.col("table_name").isin(names)).groupBy("table_name")
             .agg(last(SUCCESS).alias("success"), last(ERROR).alias("error")).collect()}
    judged: dict[str, Freshness] = {}
    for name in TopologicalSorter(inputs).static_order():
        if name not in inputs:
            continue
        success, error = times.get(name, (None, None))
        stale = success is None or (error is not None and error >= success)
        for read in inputs[name]:
            newer = times.get(read, (None, None))[0]
            stale = stale or (newer is not None and newer > success) or (read in judged and judged[read].stale)
        judged[name] = Freshness(success, stale)
    return judged
