"""Published tables in Spark's catalog.

Every write of a table goes to a folder of its own. Once it is complete, the catalog entry is pointed at it, in one step
where columns and types stay, so readers find all old rows or all new ones, and a failed write changes nothing. Data
frames read before go on reading the old files, which are left for the operator's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tribuna.sinks.ledger import ERROR, SUCCESS, Ledger
from tribuna.session import shared_dir


class EmptyInput(Exception):
    """Raised by the 'raise' empty-input policy."""


class SchemaChanged(Exception):
    """Raised when a publish would change a table's schema and replacement is off."""


# Empty-input policies: log success with 0 and stop; stop silently; raise.
EMPTY_LOG = "log"
EMPTY_SKIP = "skip"
EMPTY_RAISE = "raise"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files below ``path``."""
    fs, jpath = _fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def version_id(when: _dt.datetime | None = None) -> str:
    when = when or _dt.datetime.now(_dt.timezone.utc)
    return when.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared one and read it back, so that later passes don't compute it again."""
    path = f"{shared_dir(df.sparkSession)}/{name}/{version_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """Catalog tables addressed as ``layer.table``, with their files under ``root``.

    A layer is a database of that name. With a ``label`` its name ends in it, so that warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, ledger: Ledger | None = None, fmt: str = "parquet",
                 label: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.label = label
        self.ledger = ledger or Ledger(spark, self.root + "/metadata/run_ledger")
        self.last_count: int | None = None

    @classmethod
    def for_session(cls, spark: SparkSession, name: str = "warehouse", **kw) -> "Warehouse":
        """A warehouse below the session's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/{name}", **kw)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        """An empty warehouse with a new folder and databases of its own."""
        new = version_id()
        return cls(spark, f"{shared_dir(spark)}/{name}/{new}", label=new.split("-")[1])

    def catalog_name(self, name: str) -> str:
        """What ``spark.table`` knows ``layer.table`` by."""
        layer, table = name.split(".")
        return f"{layer}_{self.label}.{table}" if self.label else name

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.catalog_name(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.catalog_name(name))

    def location(self, name: str) -> str:
        """Folder that holds the table's current files."""
        described = self.spark.sql(f"DESCRIBE FORMATTED {self.catalog_name(name)}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def property(self, name: str, key: str) -> str | None:
        """A note kept with the table in the catalog, or None."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.catalog_name(name)}").where(F.col("key") == key).collect()
        return rows[0]["value"] if rows else None

    def set_property(self, name: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.catalog_name(name)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def append(self, df: DataFrame, name: str) -> int:
        """Add rows to ``name``, which is created if absent; returns their number."""
        if not self.exists(name):
            self.publish(df, name, log=False)
            return self.last_count
        obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
        rows = df.select(*self.table(name).columns).observe(obs, F.count(F.lit(1)).alias("rows"))
        rows.write.insertInto(self.catalog_name(name))
        return obs.get.get("rows", 0)

    def replace_partitions(self, df: DataFrame, name: str, column: str, when: _dt.datetime | None = None) -> int:
        """Replace the partitions of ``name`` that ``df`` has rows for; returns their number. Others stay untouched."""
        table, location = self.catalog_name(name), f"{self.root}/{name.replace('.', '/')}/{version_id()}"
        obs = Observation(f"replace_{uuid.uuid4().hex[:8]}")
        rows = df.observe(obs, F.count(F.lit(1)).alias("rows")).hint("rebalance", column)
        rows.write.partitionBy(column).format(self.fmt).save(location)
        values = [v for v, in self.spark.read.schema(df.schema).format(self.fmt).load(location).select(column).distinct().collect()]
        if values:
            parts = {v: f"PARTITION ({column} = '{v}')" for v in values}
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(parts.values())}")
            self.spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"{p} LOCATION '{location}/{column}={v}'" for v, p in parts.items()))
        self.ledger.append(name, None, SUCCESS, obs.get.get("rows", 0), None, when)
        return len(values)

    def _enter(self, name: str, location: str, schema: StructType, partition_by: list[str]) -> None:
        """Make the catalog entry of ``name`` stand for the rows in ``location``."""
        table, layer = self.catalog_name(name), name.split(".")[0]
        database = table.split(".")[0]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/catalog/{layer}'")
        if self.exists(name) and not partition_by and self._columns(self.table(name).schema) == self._columns(schema):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(table)
            return
        # Another shape needs a new entry. It is complete before the old one goes; files stay, as the entries don't own them.
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        new = f"{table}_{uuid.uuid4().hex[:8]}"
        self.spark.sql(f"CREATE TABLE {new} ({columns}) USING {self.fmt}{parts} LOCATION '{location}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(new)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"ALTER TABLE {new} RENAME TO {table}")

    @staticmethod
    def _columns(schema: StructType) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in schema]

    def publish(self, df: DataFrame, name: str, *, partition_by: list[str] | None = None,
                replace_schema: bool = True, empty_policy: str | None = None,
                endpoint: str | None = None, log: bool = True, files: int | None = None,
                when: _dt.datetime | None = None) -> DataFrame:
        """Replace the rows of ``name`` by ``df`` and return them read back.

        The row count comes from an observation made during the write, so the
        data is computed once. With an ``empty_policy`` a write without rows
        leaves the old table in place.
        """
        if not replace_schema and self.exists(name):
            old = self.table(name).schema
            if self._columns(old) != self._columns(df.schema):
                raise SchemaChanged(f"{name}: {old.simpleString()} != {df.schema.simpleString()}")
        location = f"{self.root}/{name.replace('.', '/')}/{version_id()}"
        obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if files is not None:
            out = out.repartition(files)
        elif partition_by:
            # Cluster rows by the partition columns so each partition is written by few tasks;
            # AQE splits a skewed (hot) partition value over several tasks.
            out = out.hint("rebalance", *partition_by)
        writer = out.write.mode("errorifexists").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.save(location)
            count = self.last_count = obs.get.get("rows", 0)
            if count or empty_policy is None:
                self._enter(name, location, df.schema, partition_by or [])
        except Exception as exc:
            if log:
                self.ledger.append(name, endpoint, ERROR, None, f"{type(exc).__name__}: {exc}", when)
            raise
        if not count and empty_policy == EMPTY_RAISE:
            raise EmptyInput(name)
        if log and (count or empty_policy != EMPTY_SKIP):
            self.ledger.append(name, endpoint, SUCCESS, count, None, when)
        if not count and empty_policy is not None and self.exists(name):
            return self.table(name)
        return self.spark.read.schema(df.schema).format(self.fmt).load(location).select(*df.columns)
