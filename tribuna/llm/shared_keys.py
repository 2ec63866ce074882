"""Finding keys that several values share, and passing on only rows that a later join can use."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _runs(batches: Iterator[pa.RecordBatch], key: str, value: str) -> Iterator[pa.RecordBatch]:
    """Keep the first row of each (key, value) if the key has two values or more; rows come sorted by both.

    Only the first row of the latest key is held back until a second value of it is seen, however many there are.
    """
    last_key = last_value = waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, values = batch.column(key).to_numpy(), batch.column(value).to_numpy()
        new_key, new_value = np.ones(len(keys), bool), np.ones(len(keys), bool)
        new_key[1:] = keys[1:] != keys[:-1]
        new_value[1:] = new_key[1:] | (values[1:] != values[:-1])
        new_key[0] = last_key is None or keys[0] != last_key
        new_value[0] = new_key[0] or values[0] != last_value
        first = np.flatnonzero(new_value)
        starts = new_key[first]
        last_key, last_value = keys[-1], values[-1]
        if not len(first):
            continue
        if waiting is not None and not starts[0]:
            yield waiting
        followed = np.append(~starts[1:], False)
        kept = first[~starts | followed]
        if len(kept):
            yield batch.take(pa.array(kept))
        waiting = batch.slice(int(first[-1]), 1) if starts[-1] else (None if len(first) else waiting)


def with_shared_keys(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct (`key`, `value`) rows of the keys that have at least two different values; both are longs, not null."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return (rows.repartition(key).sortWithinPartitions(key, value)
            .mapInArrow(lambda batches: _runs(batches, key, value), fields))


SIEVE_BITS = 1 << 26


def sieve(rows: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """A test that holds for every value of a long column and for few others, to be used inside tasks.

    It is a bitmap of fixed size that is built by the executors and sent to them, so tasks can leave out most rows
    before a join. The fuller it is, the more rows pass; the join decides.
    """
    place = F.pmod(F.col(column), F.lit(SIEVE_BITS)) + 1
    parts = (rows.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    whole = bytearray(SIEVE_BITS // 8)
    for r in parts:
        whole[(r["part"] - 1) * len(r["bits"]) : r["part"] * len(r["bits"])] = r["bits"]
    sent = rows.sparkSession.sparkContext.broadcast(bytes(whole))

    def passes(values: np.ndarray) -> np.ndarray:
        bits = np.frombuffer(sent.value, np.uint8)
        at = values.astype(np.int64) % SIEVE_BITS
        return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    return passes
