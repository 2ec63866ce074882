"""Stored tables, the ledger and strict parsing, in a session without the recommended settings where that matters."""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from tribuna.operators.graph import connected_components
from tribuna.operators.layout import compacted, files_of, packed_reads, zordered
from tribuna.operators.zscore import with_zscores
from tribuna.plans import clean
from tribuna.sinks.ledger import SUCCESS, Ledger
from tribuna.sinks.warehouse import Warehouse
from tribuna.sources.pages import walk_chains


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark, "storage-tests")


def test_appends_at_once_keep_every_row(spark, warehouse):
    ledger = Ledger(spark, warehouse.root + "/ledger")
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: ledger.append("t", None, SUCCESS, i), range(32)))
    rows = ledger.read().collect()
    assert sorted(r["record_count"] for r in rows) == list(range(32))
    assert len({r["execution_id"] for r in rows}) == 32


def test_the_latest_publish_counts_whatever_its_run_time(spark, warehouse):
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    for value, time in ((1, when), (2, when), (3, when - dt.timedelta(days=400))):
        warehouse.publish(spark.createDataFrame([(value,)], "x int"), "silver.t", when=time)
        assert [r["x"] for r in warehouse.table("silver.t").collect()] == [value]
    assert warehouse.append(spark.createDataFrame([(4,)], "x int"), "silver.t") == 1
    assert sorted(r["x"] for r in warehouse.table("silver.t").collect()) == [3, 4]


def test_a_failed_write_keeps_the_old_rows(spark, warehouse):
    warehouse.publish(spark.range(3), "gold.t")
    with pytest.raises(Exception, match="boom"):
        warehouse.publish(spark.range(9).withColumn("id", F.raise_error(F.lit("boom")).cast("long")), "gold.t")
    assert warehouse.table("gold.t").count() == 3
    last = warehouse.ledger.read().where("status = 'ERROR'").collect()
    assert len(last) == 1 and "boom" in last[0]["error_message"]


def test_tables_change_shape_and_partitions(spark, warehouse):
    days = spark.range(6).select("id", (F.col("id") % 3).cast("int").alias("day"))
    before = warehouse.publish(days, "gold.t", partition_by=["day"])
    assert warehouse.table("gold.t").where("day = 1").count() == 2
    warehouse.publish(days.where("day != 1"), "gold.t", partition_by=["day"])
    assert warehouse.table("gold.t").where("day = 1").count() == 0 and warehouse.table("gold.t").count() == 4
    warehouse.publish(days.select(F.col("id").cast("string").alias("name")), "gold.t")
    assert warehouse.table("gold.t").columns == ["name"] and before.count() == 6


def test_a_stopped_start_does_not_lose_the_ledgers_first_rows(spark, sf0001, warehouse):
    seed = spark.read.parquet(f"{sf0001}/run_ledger.parquet")
    warehouse.ledger.append("t", None, SUCCESS, 1)
    seed.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{warehouse.ledger.path}/earlier")
    warehouse.ledger.create(seed)
    warehouse.ledger.create(seed)
    assert warehouse.ledger.read().count() == seed.count() + 1


def test_payloads_are_one_object_and_amounts_are_numbers(spark):
    texts = ['{"ano":2024,"valorLiquido":1.5}', '{"ano":2024}\n', '{"ano":2024} xyz', '{"ano":2024}}', '{"ano":1}{"ano":2}',
             '{"ano":1},{"ano":2}', "[]", '{"ano":2024,"valorLiquido":"1.5"}', None,
             '{"ano":2024}] xyz', '{"ano":2024}] {}']
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)],
                                 "id_deputado long, payload_json string, dt_ingestao timestamp")
    typed = {r["id_deputado"]: (r["ano"], r["vl_liquido"]) for r in clean.typed_expense_rows(rows).collect()}
    assert [typed[i][0] for i in range(11)] == [2024, 2024, None, None, None, None, None, 2024, None, None, None]
    assert float(typed[0][1]) == 1.5 and typed[7][1] is None


def test_scores_keep_the_digits_of_large_close_amounts(spark):
    rows = spark.createDataFrame([("a", "1000000.00"), ("a", "1000000.01")], "k string, t string")
    rows = with_zscores(rows.withColumn("x", F.col("t").cast("decimal(18,2)")), ["k"], "x")
    assert [round(r["zscore"], 4) for r in rows.orderBy("x").collect()] == [-round(math.sqrt(0.5), 4), round(math.sqrt(0.5), 4)]


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_long_and_looping_page_chains(spark):
    def page(list_name, number, following):
        links = f'[{{"rel":"next","href":"{list_name}?pagina={following}"}}]' if following else "[]"
        return (f"{list_name}?pagina={number}", 200, dt.datetime(2026, 1, 1), f'{{"dados":[],"links":{links}}}')
    rows = [page("long", i, i + 1) for i in range(1, 1000)] + [page("loop", i, i % 6 + 1 if i < 6 else 3) for i in range(1, 7)]
    rows += [page("short", 1, None), page("broken", 1, 2), ("broken?pagina=2", 500, dt.datetime(2026, 1, 1), None)]
    pages = spark.createDataFrame(rows, "url string, http_status int, fetched_at timestamp, body string")
    found = {(r["chain_url"].split("?")[0], r["url"].split("=")[1]): r["page_position"] for r in walk_chains(pages).collect()}
    wanted = {("long", i) for i in range(1, 1000)} | {("loop", i) for i in range(1, 7)} | {("short", 1), ("broken", 1)}
    assert found == {(name, str(i)): i for name, i in wanted}


def test_small_files_are_packed_without_a_shuffle(spark, warehouse):
    folder = warehouse.root + "/many"
    spark.range(20_000, numPartitions=40).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    count, total = files_of(rows).agg(F.count("*"), F.sum("file_size")).first()
    with packed_reads(spark, total // 4):
        packed = compacted(rows, total, total // 4)
        assert "Exchange" not in packed._jdf.queryExecution().executedPlan().toString()
        written = warehouse.publish(packed, "bronze.packed")
    assert count == 40 and 4 <= files_of(written).count() <= 6 and written.exceptAll(rows).isEmpty() and written.count() == 20_000


def test_clustered_files_are_few_for_a_day_and_a_body(spark, warehouse):
    rows = spark.range(40_000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("day"), F.pmod(F.xxhash64(-F.col("id")), F.lit(500)).alias("body"))
    written = warehouse.publish(zordered(rows, ["day", "body"], 32), "gold.clustered")
    ranges = written.groupBy("_metadata.file_path").agg(*[f(c).alias(f"{c}_{f.__name__}") for c in ("day", "body") for f in (F.min, F.max)])
    assert ranges.count() == 32 and ranges.where("400 between day_min and day_max and 100 between body_min and body_max").count() <= 4
