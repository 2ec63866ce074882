"""Where streams write: Parquet tables partitioned by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tribuna.sinks.warehouse import path_exists


class BatchTable:
    """A table under ``path`` with a partition for every micro-batch that had rows.

    Writing a batch replaces its partition alone, so a batch that is run again leaves one copy. An append-only table is
    all batches together (``read_all``); one that each batch writes anew is its ``latest`` batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path))

    def _batches(self) -> DataFrame:
        schema = StructType([*self.schema.fields]).add("batch", "long")
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def part_for(self, batch_id: int) -> DataFrame:
        return self._batches().where(F.col("batch") == batch_id).drop("batch")

    def read_all(self) -> DataFrame:
        return self._batches().drop("batch")

    def latest(self, before: int | None = None) -> DataFrame:
        """Rows of the last batch, or of the last one before the given one; empty if there is none."""
        batches = self._batches() if before is None else self._batches().where(F.col("batch") < before)
        last = batches.agg(F.max("batch")).first()[0]
        return batches.where(F.col("batch") == F.lit(last)).drop("batch")


def run_stream(spark: SparkSession, source_dir: str, schema, handle, checkpoint: str,
               files_per_batch: int = 1, available_now: bool = True):
    """Stream the Parquet files of ``source_dir`` through ``handle(batch_df, batch_id)``.

    With ``available_now`` the query processes what has landed, in batches of
    ``files_per_batch`` files in landing order, and stops.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
