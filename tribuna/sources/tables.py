"""Reading the landed (raw) tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "raw_members", "raw_parties", "raw_bodies", "raw_caucuses", "raw_events",
    "raw_ballots", "vote_envelopes", "membership_envelopes", "expense_envelopes",
    "raw_attendance", "bill_pages", "run_ledger",
)


class Landing:
    """The landed tables of one load, one Parquet dataset per table.

    ``folder`` holds ``<name>.parquet`` for each table in ``RAW_TABLES``.
    Reads are lazy, so column pruning and filters reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
