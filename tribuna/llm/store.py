"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tribuna.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below `spark.checkpoint.dir` and read it back.

    This cuts the lineage, so a lost executor costs only the tasks it ran, and later plans know the table's true size.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# With this setting Spark deletes a query's shuffle files when the query ends, and not when the JVM next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Intermediate tables of one job of which only the latest of each name is needed."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Like `stored`, and delete what nothing reads any more: what this job stored under `name` before, and shuffle files."""
        path = f"{shared_dir(self.spark)}/corpus/{name}-{uuid.uuid4().hex}"
        before = self.spark.conf.get(FREE_SHUFFLES, "false")
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        self.delete(name)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def delete(self, *names: str) -> None:
        """Delete tables of this job that nothing reads any more."""
        for path in [self.paths.pop(n) for n in names if n in self.paths]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` has it (column names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
