"""Running aggregates in a global order, without a single-task window.

An exclusive running maximum over a global order (say, the latest start seen
in all earlier loads) is computed per range partition and offset by the
maximum of all earlier partitions. Only the per-partition maxima, one row per
partition, meet on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tribuna.session import ensure_checkpoint_dir


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows strictly earlier in ``order_col`` (null if none).

    ``order_col`` must be unique. The ranged rows are checkpointed, so the
    partition boundaries used for the offsets are the ones the rows sit in.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(order_col)).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    part_max = ranged.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_max.select("_part", F.max("_pmax").over(earlier_parts).alias("_before_part"))
    earlier_rows = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_before_row", F.max(value_col).over(earlier_rows))
    return (within.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, F.greatest("_before_part", "_before_row"))
            .drop("_part", "_before_part", "_before_row"))
