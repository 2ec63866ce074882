"""Physical layouts: compaction into larger files and Z-order clustering.

Both are rewrites into a new location; rows never change.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def files_for_size(input_bytes: int, target_bytes: int) -> int:
    """Number of output files so that each is near ``target_bytes`` (at least one)."""
    return max(1, math.ceil(input_bytes / max(1, target_bytes)))


@contextmanager
def packed_reads(spark: SparkSession, target_bytes: int) -> Iterator[None]:
    """While this lasts, Spark packs small files into read tasks of up to ``target_bytes``, so what it reads and writes
    without a shuffle in between ends up in files of about that size."""
    wanted = {"spark.sql.files.maxPartitionBytes": str(target_bytes), "spark.sql.files.openCostInBytes": "0",
              "spark.sql.files.minPartitionNum": "1"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def files_of(df: DataFrame) -> DataFrame:
    """Path, size and time of every file that a scan reads; no column is read for it."""
    return df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()


def compacted(df: DataFrame, total_bytes: int, target_bytes: int) -> DataFrame:
    """The rows of a scan, dealt so that a write makes files near ``target_bytes``; use it within ``packed_reads``.

    Small files are packed as they are read. Only where files hold blocks so large that this leaves far fewer tasks than
    files wanted are rows shuffled.
    """
    tasks = df.select(F.spark_partition_id()).distinct().count()
    files = files_for_size(total_bytes, target_bytes)
    return df.repartition(files) if 2 * tasks < files else df


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 16, accuracy: int = 10000) -> Column:
    """Interleave the bits of each column's quantile bucket into one sortable key.

    Each column is mapped to ``2^bits`` buckets by approximate quantile
    boundaries (computed once, a small driver-side array), so skewed columns
    still spread over all buckets. Nulls sort first.
    """
    buckets = []
    for c in columns:
        steps = 2 ** min(bits, 8)
        qs = [i / steps for i in range(1, steps)]
        bounds = df.select(F.percentile_approx(F.col(c), qs, accuracy).alias("q")).first()["q"] or []
        bounds = sorted(set(bounds))
        level_bits = max(1, math.ceil(math.log2(len(bounds) + 2)))
        arr = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast(f"array<{df.schema[c].dataType.simpleString()}>")
        # Bucket = number of boundaries below the value (+1), 0 for null.
        bucket = F.when(F.col(c).isNull(), F.lit(0)).otherwise(
            F.size(F.filter(arr, lambda b: b < F.col(c))) + 1)
        buckets.append((bucket.cast("long"), level_bits))
    width = max(b for _, b in buckets)
    key = F.lit(0).cast("long")
    for bit in range(width - 1, -1, -1):
        for bucket, _ in buckets:
            key = key * 2 + F.shiftright(bucket, bit).bitwiseAND(1)
    return key


def zordered(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """Rows range-partitioned and sorted on the Z-order key of ``columns``."""
    key = zorder_key(df, columns, bits=8)
    return (df.withColumn("_z", key).repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z"))
