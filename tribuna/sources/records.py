"""Landing API records: typed reads of landed JSON and envelopes of whole records.

Records are read with a declared schema, never inferred (inference fails on an
all-null field and changes from run to run). An envelope keeps a whole record
as JSON text beside its parent key, so the cleaned layer can type it later with
a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tribuna.functions.columns import json_text


def land_records(spark: SparkSession, path: str, schema: T.StructType, ingested_at, fmt: str = "json") -> DataFrame:
    """Landed records at ``path`` read with ``schema``, plus the load time ``dt_ingestao``.

    Malformed lines come back as rows of nulls rather than failing the load or
    keeping the fields parsed before the error.
    """
    corrupt = "_corrupt_record"
    with_corrupt = T.StructType(schema.fields + [T.StructField(corrupt, T.StringType())])
    rows = (spark.read.format(fmt).schema(with_corrupt).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt).load(path))
    fields = [F.when(F.col(corrupt).isNull(), F.col(f.name)).alias(f.name) for f in schema.fields]
    return rows.select(*fields, F.lit(ingested_at).cast("timestamp").alias("dt_ingestao"))


def to_envelopes(records: DataFrame, key: str, key_name: str, ingested_at=None,
                 record_cols: list[str] | None = None) -> DataFrame:
    """One envelope per record: the parent key, the record as JSON text (nulls kept) and the load time."""
    cols = record_cols or [c for c in records.columns if c != key]
    out = records.select(F.col(key).alias(key_name), json_text(F.struct(*cols)).alias("payload_json"))
    if ingested_at is not None:
        out = out.withColumn("dt_ingestao", F.lit(ingested_at).cast("timestamp"))
    return out
