"""The run ledger: one appended row per load or build step.

The ledger is an append-only Parquet table. Each append writes a folder of its
own and never touches another, so concurrent runs each add their own row. Run
ids are random UUIDs, unique without coordination.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribuna.functions.schemas import LEDGER
from tribuna.session import run_time as _run_time

SUCCESS = "SUCCESS"
ERROR = "ERROR"


def conform(ledger: DataFrame) -> DataFrame:
    """Ledger rows in the canonical column order and types (count widened to long)."""
    return ledger.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER.fields])


def ledger_row(spark: SparkSession, table_name: str, endpoint: str | None, status: str,
               record_count: int | None, error_message: str | None,
               when: _dt.datetime | None = None) -> DataFrame:
    """A one-row DataFrame for a run, with a fresh id."""
    row = (uuid.uuid4().hex, table_name, endpoint, _run_time(when), status,
           None if record_count is None else int(record_count), error_message)
    return spark.createDataFrame([row], LEDGER)


def last_success(ledger: DataFrame) -> DataFrame:
    """Per table name (compared exactly), the latest SUCCESS time or null."""
    return (ledger.groupBy("table_name")
            .agg(F.max(F.when(F.col("status") == SUCCESS, F.col("execution_time"))).alias("last_success")))


def history(ledger: DataFrame) -> DataFrame:
    """All runs, newest first."""
    return ledger.orderBy(F.col("execution_time").desc())


class Ledger:
    """An append-only ledger stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        from tribuna.sinks.warehouse import path_exists
        return path_exists(self.spark, self.path)

    def create(self, seed: DataFrame | None = None) -> None:
        """Create the ledger if absent, optionally with earlier rows.

        They are there once their write has finished; one that was stopped half-way is done again, so no stop loses them.
        """
        from tribuna.sinks.warehouse import path_exists
        earlier = f"{self.path}/earlier"
        if path_exists(self.spark, f"{earlier}/_SUCCESS"):
            return
        rows = conform(seed) if seed is not None else self.spark.createDataFrame([], LEDGER)
        rows.write.mode("overwrite").parquet(earlier)

    def append(self, table_name: str, endpoint: str | None, status: str,
               record_count: int | None = None, error_message: str | None = None,
               when: _dt.datetime | None = None) -> None:
        row = ledger_row(self.spark, table_name, endpoint, status, record_count, error_message, when)
        row.coalesce(1).write.parquet(f"{self.path}/run-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], LEDGER)
        return conform(self.spark.read.schema(LEDGER).option("recursiveFileLookup", "true").parquet(self.path))

    def last_success_time(self, table_name: str):
        """Latest SUCCESS time of one table name, or None. Reads one aggregated row."""
        row = (self.read().where((F.col("table_name") == table_name) & (F.col("status") == SUCCESS))
               .agg(F.max("execution_time").alias("t")).first())
        return row["t"] if row else None
