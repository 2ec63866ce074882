"""Streaming jobs: typed expenses, member-month spend, roll-call tallies and daily sitting counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tribuna.functions.columns import parse_local_minutes
from tribuna.operators.prefix import running_max_before
from tribuna.plans import clean
from tribuna.streaming.sink import BatchTable, run_stream

EXPENSE_ENVELOPE = T.StructType([T.StructField("id_deputado", T.LongType()),
                                 T.StructField("payload_json", T.StringType()),
                                 T.StructField("dt_ingestao", T.TimestampType())])
VOTE_ENVELOPE = T.StructType([T.StructField("id_votacao", T.StringType()),
                              T.StructField("payload_json", T.StringType()),
                              T.StructField("dt_ingestao", T.TimestampType())])


class ExpenseStream:
    """Typed expenses appended once per identity, plus a running member-month spend.

    De-duplication runs in Spark's state store: a streaming aggregation by
    expense identity keeps its earliest load time and the times of the first
    and latest micro-batches that held it, and emits the identities touched by
    each micro-batch (update mode). An identity is new when both are the same
    batch, so files may have any times and land in any order, and each batch
    costs work in proportion to the batch, never to the table. A batch keeps
    its time when it is run again. ``root`` holds ``expenses`` (append-only)
    and ``member_month`` (written anew by each batch, the previous one merged
    with the batch's new expenses by key).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        expense_schema = clean.typed_expense_rows(spark.createDataFrame([], EXPENSE_ENVELOPE)).schema
        self.expenses = BatchTable(spark, f"{root}/expenses", expense_schema)
        self.member_month = BatchTable(spark, f"{root}/member_month", T.StructType([
            T.StructField("id_deputado", T.LongType()), T.StructField("ano", T.IntegerType()),
            T.StructField("mes", T.IntegerType()), T.StructField("qtd_despesas", T.LongType()),
            T.StructField("vl_liquido_total", T.DecimalType(28, 2))]))

    @staticmethod
    def identities(stream: DataFrame) -> DataFrame:
        """Streaming aggregation: per identity, earliest load and first and latest micro-batch."""
        # The current time is one value for the whole micro-batch.
        typed = clean.typed_expense_rows(stream).withColumn("_batch", F.current_timestamp())
        return typed.groupBy(*clean.EXPENSE_IDENTITY).agg(
            F.min("dt_ingestao").alias("dt_ingestao"), F.min("_batch").alias("_first_batch"),
            F.max("_batch").alias("_latest_batch"))

    def handle(self, touched: DataFrame, batch_id: int) -> None:
        new = touched.where(F.col("_first_batch") == F.col("_latest_batch"))
        self.expenses.write(new.select(*clean.EXPENSE_COLUMNS), batch_id)
        keys = ["id_deputado", "ano", "mes"]
        added = self.expenses.part_for(batch_id).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("qtd_despesas"), F.sum("vl_liquido").alias("vl_liquido_total"))
        merged = self.member_month.latest(before=batch_id).unionByName(added).groupBy(*keys).agg(
            F.sum("qtd_despesas").alias("qtd_despesas"), F.sum("vl_liquido_total").cast("decimal(28,2)").alias("vl_liquido_total"))
        self.member_month.write(merged, batch_id)

    def run(self, source_dir: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
        stream = (self.spark.readStream.schema(EXPENSE_ENVELOPE).option("maxFilesPerTrigger", files_per_batch)
                  .parquet(source_dir))
        writer = (self.identities(stream).writeStream.outputMode("update").foreachBatch(self.handle)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def typed(self) -> DataFrame:
        return self.expenses.read_all().select(*clean.EXPENSE_COLUMNS)

    def spend(self) -> DataFrame:
        return self.member_month.latest()


TALLY_SCHEMA = T.StructType([T.StructField(c, T.StringType() if c == "id_votacao" else T.LongType()) for c in [
    "id_votacao", "qtd_sim", "qtd_nao", "qtd_abstencao", "qtd_obstrucao", "qtd_artigo17", "qtd_outros", "qtd_nulo",
    "qtd_total"]])
BALLOT_STATE = ("members array<bigint>, loaded array<bigint>, payloads array<string>, votes array<string>")


def _tally_ballot():
    """The per-ballot state update, as a closure so it ships by value.

    State is the ballot's latest envelope per member (load time, payload text,
    vote), bounded by the size of the house. New envelopes are merged with a
    vectorised sort, and the ballot's tally is emitted.
    """
    import pandas as pd

    choices = [("qtd_sim", "Sim"), ("qtd_nao", "Não"), ("qtd_abstencao", "Abstenção"),
               ("qtd_obstrucao", "Obstrução"), ("qtd_artigo17", "Artigo 17")]

    def update(key, batches, state):
        frames = [b[["id_deputado", "loaded", "payload_json", "tipo_voto"]] for b in batches]
        if state.exists:
            members, loaded, payloads, votes = state.get
            frames.append(pd.DataFrame({"id_deputado": members, "loaded": loaded, "payload_json": payloads,
                                        "tipo_voto": votes}))
        rows = pd.concat(frames, ignore_index=True)
        latest = (rows.sort_values(["id_deputado", "loaded", "payload_json"])
                  .drop_duplicates("id_deputado", keep="last"))
        state.update((latest["id_deputado"].astype("int64").tolist(), latest["loaded"].astype("int64").tolist(),
                      latest["payload_json"].tolist(), latest["tipo_voto"].where(latest["tipo_voto"].notna(), None)
                      .tolist()))
        votes = latest["tipo_voto"]
        known = votes.isin([label for _, label in choices])
        out = {"id_votacao": [key[0]]}
        for name, label in choices:
            out[name] = [int((votes == label).sum())]
        out["qtd_outros"] = [int((votes.notna() & ~known).sum())]
        out["qtd_nulo"] = [int(votes.isna().sum())]
        out["qtd_total"] = [int(len(latest))]
        yield pd.DataFrame(out)

    return update


class VoteTallyStream:
    """Live roll-call tallies: per ballot, each member's latest vote counted once.

    The latest vote per (ballot, member) lives in Spark's state store, keyed by
    ballot (``applyInPandasWithState``); each micro-batch emits the tallies of
    the ballots it touched, and the sink replaces those ballots' rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tally = BatchTable(spark, f"{root}/tally", TALLY_SCHEMA)

    @staticmethod
    def tallies_stream(stream: DataFrame) -> DataFrame:
        from pyspark.sql.streaming.state import GroupStateTimeout

        from tribuna.functions.schemas import VOTE_PAYLOAD
        p = clean.parse_json("payload_json", VOTE_PAYLOAD)
        rows = (stream.select("id_votacao", "payload_json", "dt_ingestao", p.alias("p"))
                .where(F.col("p").isNotNull() & F.col("p.deputado_.id").isNotNull())
                .select("id_votacao", F.col("p.deputado_.id").alias("id_deputado"),
                        F.unix_micros("dt_ingestao").alias("loaded"), "payload_json",
                        F.col("p.tipoVoto").alias("tipo_voto")))
        return rows.groupBy("id_votacao").applyInPandasWithState(
            _tally_ballot(), TALLY_SCHEMA, BALLOT_STATE, "update", GroupStateTimeout.NoTimeout)

    def handle(self, touched: DataFrame, batch_id: int) -> None:
        # The state store has already counted the batch, so its tallies are read once and kept.
        touched = touched.persist()
        kept = self.tally.latest(before=batch_id).join(touched.select("id_votacao"), "id_votacao", "left_anti")
        self.tally.write(kept.unionByName(touched), batch_id)
        touched.unpersist()

    def run(self, source_dir: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
        stream = (self.spark.readStream.schema(VOTE_ENVELOPE).option("maxFilesPerTrigger", files_per_batch)
                  .parquet(source_dir))
        writer = (self.tallies_stream(stream).writeStream.outputMode("update").foreachBatch(self.handle)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def tallies(self) -> DataFrame:
        return self.tally.latest()


class EventDailyCountStream:
    """Sittings per start day with a 30-day lateness bound; late rows are read apart.

    A load is the set of rows sharing one ``dt_ingestao``. Its watermark is
    the greatest start over all earlier loads minus ``delay_days``; a row whose
    start is null or before its load's watermark is late. Each batch appends
    its rows and the greatest start of its loads. Lateness follows from those
    on reading, so a load may be split over files and batches, and an old load
    may land after newer ones.
    """

    def __init__(self, spark: SparkSession, root: str, delay_days: int = 30):
        self.spark = spark
        self.delay_days = delay_days
        self.rows = BatchTable(spark, f"{root}/rows",
                               "id bigint, dataHoraInicio string, inicio timestamp_ntz, dt_ingestao timestamp")
        self.loads = BatchTable(spark, f"{root}/loads", "dt_ingestao timestamp, ultimo_inicio timestamp_ntz")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.rows.write(batch.select("id", "dataHoraInicio", parse_local_minutes("dataHoraInicio").alias("inicio"),
                                     "dt_ingestao"), batch_id)
        landed = self.rows.part_for(batch_id)
        self.loads.write(landed.groupBy("dt_ingestao").agg(F.max("inicio").alias("ultimo_inicio")), batch_id)

    def run(self, source_dir: str, checkpoint: str, schema, files_per_batch: int = 1, available_now: bool = True):
        return run_stream(self.spark, source_dir, schema, self.handle, checkpoint, files_per_batch, available_now)

    def _marked(self) -> DataFrame:
        """All landed rows, with ``_late``."""
        loads = self.loads.read_all().groupBy("dt_ingestao").agg(F.max("ultimo_inicio").alias("ultimo_inicio"))
        # Loads can be nearly as many as rows, so the running maximum is range-partitioned, not one window.
        seen = running_max_before(loads, "dt_ingestao", "ultimo_inicio", "_seen").select("dt_ingestao", "_seen")
        behind = F.col("inicio") < F.col("_seen") - F.expr(f"INTERVAL {self.delay_days} DAYS")
        return (self.rows.read_all().join(seen, "dt_ingestao")
                .withColumn("_late", F.col("inicio").isNull() | F.coalesce(behind, F.lit(False))))

    def counts(self) -> DataFrame:
        return self._marked().where("not _late").groupBy(F.to_date("inicio").alias("data_evento")).agg(
            F.count_distinct("id").alias("qt_eventos"), F.count(F.lit(1)).alias("qt_linhas"))

    def late_rows(self) -> DataFrame:
        return self._marked().where("_late").select("id", "dataHoraInicio", "dt_ingestao")
