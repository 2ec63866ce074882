"""Dense surrogate keys 1..n in key order, without a single-task window.

Rows are range-partitioned and sorted by the key, numbered within each
partition, and offset by the running total of the earlier partitions' sizes.
Only the per-partition counts (one row per partition) meet on one task. The
numbered rows are checkpointed to the shared folder first, so a lost executor
cannot re-sample the ranges and shift the numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tribuna.session import ensure_checkpoint_dir


def dense_keys(df: DataFrame, order_col: str, key_col: str, partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, F.col(order_col))
                .sortWithinPartitions(order_col)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_part").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(running), F.lit(0)))
    keyed = numbered.join(F.broadcast(offsets), "_part")
    key = (F.col("_mono") - F.col("_first") + F.col("_offset") + 1).cast("int")
    return keyed.withColumn(key_col, key).drop("_part", "_mono", "_first", "_size", "_offset")
