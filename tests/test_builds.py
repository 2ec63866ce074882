"""Publishing the model, rebuilding stale tables, and the attendance and bill reports on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tribuna.jobs import expenses, fetch, runs
from tribuna.plans import attendance, bills
from tribuna.plans.freshness import freshness
from tribuna.sinks.ledger import ERROR, SUCCESS
from tribuna.sinks.warehouse import Warehouse

DAY = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]


def test_model_is_readable_by_name_and_keeps_rows_of_failed_tables(spark, sf0001):
    first = {r["tabela"]: r["qtd_linhas"] for r in runs.publish_dimensional_model(spark, sf0001).collect()}
    assert set(first) == set(runs.MODEL_TABLES) and first["gold.dim_tempo"] == 9496
    again = runs.publish_dimensional_model(spark, sf0001, fail_steps=("gold.dim_deputado",), when=DAY[0])
    assert {r["tabela"]: r["qtd_linhas"] for r in again.collect()} == first
    assert {name: spark.table(name).count() for name in first} == first
    failed = runs.Context(spark, sf0001).warehouse.ledger.read().where((F.col("execution_time") == DAY[0]) & (F.col("status") == ERROR))
    assert {r["table_name"] for r in failed.collect()} == {"gold.dim_deputado", "gold.fato_despesas", "gold.bridge_frente_deputado"}


def test_staleness_follows_failures_and_inputs(spark):
    wh = Warehouse.fresh(spark, "freshness")
    rows = [("raw", SUCCESS, 3), ("a", SUCCESS, 2), ("b", SUCCESS, 5), ("c", SUCCESS, 5), ("c", ERROR, 5), ("d", SUCCESS, 5),
            ("d", ERROR, 4), ("e", ERROR, 1), ("A", SUCCESS, 7), ("f", SUCCESS, 6), ("a", SUCCESS, 2)]
    for name, status, day in rows:
        wh.ledger.append(name, None, status, when=DAY[day])
    graph = {"b": ["a"], "a": ["raw"], "c": ["raw"], "d": ["raw"], "e": [], "f": ["b", "none"], "g": ["d"]}
    judged = freshness(wh.ledger.read(), graph)
    assert {n: j.stale for n, j in judged.items()} == dict(a=True, b=True, c=True, d=False, e=True, f=True, g=True)
    assert judged["e"].last_success is None and judged["d"].last_success == DAY[5].timestamp() * 1e6


def test_only_stale_tables_are_rebuilt(spark, sf0001):
    wh = Warehouse.fresh(spark, "refresh-test")
    first = {r["tabela"]: r for r in runs.refresh_stale_tables(spark, sf0001, wh, fail_steps=("silver.deputados_despesas",)).collect()}
    assert first["silver.deputados_despesas"]["desatualizada"] and first["silver.deputados_despesas"]["qtd_linhas"] is None
    assert not wh.exists("gold.fato_despesas") and first["gold.fato_despesas"]["qtd_linhas"] is None
    failure = wh.ledger.read().where("table_name = 'silver.deputados_despesas' and status = 'ERROR'")
    assert "forced failure" in failure.orderBy(F.desc("execution_time")).first()["error_message"]
    second = {r["tabela"]: r for r in runs.refresh_stale_tables(spark, sf0001, wh).collect()}
    assert second["gold.fato_despesas"]["qtd_linhas"] == second["silver.deputados_despesas"]["qtd_linhas"] > 0
    third = runs.refresh_stale_tables(spark, sf0001, wh).collect()
    assert not any(r["desatualizada"] or r["qtd_linhas"] for r in third) and all(r["ultimo_sucesso"] for r in third)


def test_presence_against_votes(spark):
    lists = [(1, 7, False, DAY[0]), (1, 7, True, DAY[1]), (1, 8, True, DAY[0]), (1, 8, None, DAY[1]), (1, 9, True, DAY[0]),
             (1, 9, False, DAY[0]), (2, 7, False, DAY[0])]
    current = attendance.current_attendance(spark.createDataFrame(lists * 2, "id_evento long, id_deputado long, presente boolean, dt_ingestao timestamp"))
    assert {(r[0], r[1]): r[2] for r in current.collect()} == {(1, 7): True, (1, 8): None, (1, 9): True, (2, 7): False}
    votes = spark.createDataFrame([("x", 7, "Sim"), ("y", 7, "Não"), ("x", 8, "Sim"), ("x", 9, None), ("z", 5, "Sim"), ("w", 5, None)],
                                  "id_votacao string, id_deputado long, tipo_voto string")
    links = spark.createDataFrame([(1, "x"), (1, "y"), (1, "x"), (3, "z"), (4, "w")], "id_evento long, sk_votacao string")
    rows = {r[0]: tuple(r)[1:] for r in attendance.presence_monitor(current, votes, links).collect()}
    assert rows == {1: (2, 2, 2, 1, 1), 2: (0, 0, 0, 0, 0), 3: (0, 1, 1, 1, 0)}


@pytest.mark.parametrize("body, found", [
    ('{"dados":[{"id":1,"uri":"u","ano":2024},{"id":1,"uri":"u","ano":2024}]}', [(1, "u", 2024)]),
    ('{"dados":[{"id":"1","uri":5,"Ano":2024,"ano":2024.5}]}', [(None, None, None)]),
    ('{"dados":[7]}', [(None, None, None)]), ('{"dados":null}', []), ('{"itens":[]}', []), ("[]", []), ("<html>", [])])
def test_bills_keep_types_as_sent(spark, body, found):
    pages = spark.createDataFrame([("p", 200, DAY[0], '{"dados":[{"id":9}]}'), ("p", 200, DAY[1], body), ("p", 500, DAY[2], None)],
                                  "url string, http_status int, fetched_at timestamp, body string")
    assert [(r["id"], r["uri"], r["ano"]) for r in bills.clean_bills(pages).collect()] == found


def test_fetched_collections_land_with_their_failures(spark, sf0001):
    def answer(url, timeout):
        """Made-up answers: one page of two expenses per member, one member per caucus, no votes for any ballot."""
        if "/votacoes/" in url:
            return 404, None
        if "/despesas" in url:
            return 200, '{"dados":[{"ano":2026},{"ano":2025}]}' if "pagina=1&" in url else '{"dados":[]}'
        return 200, '{"dados":[{"id":7}]}' if url.endswith("/membros") else f'{{"dados":{{"id":{url.rsplit("/", 1)[1]}}}}}'

    wh = Warehouse.fresh(spark, "fetched")
    options = dict(base_url="http://api.test", fetch=answer, rate=1e6, warehouse=wh)
    ids = {t: spark.read.parquet(f"{sf0001}/{t}.parquet").select("id").distinct().count() for t in ("raw_members", "raw_caucuses", "raw_ballots")}
    rosters = fetch.fetch_child_collections(spark, sf0001, **options)
    assert {tuple(r) for r in rosters.groupBy("collection", "payload_json").count().collect()} == {("membership", '{"id": 7}', ids["raw_caucuses"])}
    assert wh.table("bronze.votacoes_votos_fetch").where("http_status = 404").count() == ids["raw_ballots"]
    assert fetch.fetch_paged_expenses(spark, sf0001, **options).count() == 2 * ids["raw_members"]
    details = fetch.fetch_caucus_details(spark, sf0001, **options)
    assert details.count() == ids["raw_caucuses"] and details.where("get_json_object(payload_json, '$.id') != parent_key").isEmpty()
