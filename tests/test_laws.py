"""Queries without a fixed SQL answer, checked against brute force, exact round trips or stated laws."""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tribuna.jobs import caucuses, expenses, model, runs, votes
from tribuna.jobs.common import Context
from tribuna.operators.graph import bipartite_pagerank, connected_components
from tribuna.operators.layout import zordered
from tribuna.operators.sketch import approx_quantiles, bernoulli_sample
from tribuna.plans import clean
from tribuna.sinks.warehouse import EMPTY_LOG, EMPTY_RAISE, EMPTY_SKIP, EmptyInput, Warehouse
from tribuna.sources.fetch import fetch_children
from tribuna.streaming.jobs import EventDailyCountStream, ExpenseStream


def test_pagerank_matches_dense_power_iteration(spark):
    rnd = random.Random(3)
    edges = sorted({(rnd.randint(1, 8), rnd.randint(100, 130)) for _ in range(70)})
    df = spark.createDataFrame(edges, "g long, m long")
    got = {r["m"]: r["pagerank"] for r in bipartite_pagerank(df, "m", "g").collect()}
    members = sorted({m for _, m in edges})
    idx = {m: i for i, m in enumerate(members)}
    w = np.zeros((len(members), len(members)))
    for g in {g for g, _ in edges}:
        ms = [m for gg, m in edges if gg == g]
        for a in ms:
            for b in ms:
                if a != b:
                    w[idx[a], idx[b]] += 1
    keep = w.sum(axis=1) > 0
    w = w[keep][:, keep]
    nodes = [m for m, k in zip(members, keep) if k]
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        r = 0.15 / len(nodes) + 0.85 * (w / w.sum(axis=1, keepdims=True)).T @ r
    assert set(got) == set(nodes)
    for m, v in zip(nodes, r):
        assert abs(got[m] - v) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(45)]
    got = {r["id"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {v: min(u for u in parent if find(u) == find(v)) for v in parent}
    assert got == expected


def test_overlap_components_are_consistent_with_overlap(spark, sf001):
    comps = {r["id_frente"]: r["component_id"] for r in caucuses.caucus_overlap_components(spark, sf001, k=5).collect()}
    pairs = caucuses.caucus_overlap(spark, sf001, min_shared=5).collect()
    for p in pairs:
        assert comps[p["id_frente_a"]] == comps[p["id_frente_b"]]
    assert all(c <= i for i, c in comps.items())


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = expenses.stratified_expense_sample(spark, sf001, fraction=0.1, seed=1)
    b = expenses.stratified_expense_sample(spark, sf001, fraction=0.1, seed=1)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    counts = {r[0]: r[1] for r in Context(spark, sf001).expenses().groupBy("tipo_despesa").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("tipo_despesa").count().collect()}
    for cat, n in counts.items():
        mu = n * 0.1
        assert mu - 4 * mu ** 0.5 - 1 <= kept.get(cat, 0) <= mu + 4 * mu ** 0.5 + 1


def test_bernoulli_sample_ignores_partitioning(spark):
    df = spark.range(5000).withColumn("x", F.col("id") % 7)
    a = {r.id for r in bernoulli_sample(df.repartition(3), 0.2, 5).collect()}
    b = {r.id for r in bernoulli_sample(df.repartition(11), 0.2, 5).collect()}
    assert a == b and 800 < len(a) < 1200


def test_approx_distinct_within_error(spark, sf001):
    from tribuna.plans.expenses import with_supplier_key
    got = {(r[0], r[1]): r[2] for r in expenses.approx_distinct_suppliers(spark, sf001).collect()}
    fact = with_supplier_key(Context(spark, sf001).fact_expenses()).where("nr_documento_fornecedor IS NOT NULL")
    exact = {(r[0], r[1]): r[2] for r in fact.groupBy("sg_partido", "ano")
             .agg(F.count_distinct("nr_documento_fornecedor")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 10 else abs(got[k] - n) <= 0.1 * n


def test_quantiles_within_rank_error(spark):
    rnd = random.Random(2)
    rows = [("big", rnd.random()) for _ in range(3000)] + [("small", float(i)) for i in range(1, 51)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in approx_quantiles(df, ["g"], "v", [0.5, 0.9, 0.99]).collect()}
    assert (got["small"]["_p0"], got["small"]["_p1"], got["small"]["_p2"]) == (25.0, 45.0, 50.0)
    big = sorted(v for g, v in rows if g == "big")
    for i, q in enumerate([0.5, 0.9, 0.99]):
        rank = big.index(got["big"][f"_p{i}"]) + 1
        assert abs(rank - q * len(big)) <= 0.01 * len(big)
    assert got[None]["qtd"] == 1


def test_empty_policies_leave_old_table(spark):
    wh = Warehouse.fresh(spark, "empty_test")
    df = spark.createDataFrame([(1,)], "x int")
    wh.publish(df, "t.a")
    wh.publish(df.limit(0), "t.a", empty_policy=EMPTY_LOG)
    wh.publish(df.limit(0), "t.a", empty_policy=EMPTY_SKIP)
    with pytest.raises(EmptyInput):
        wh.publish(df.limit(0), "t.a", empty_policy=EMPTY_RAISE)
    assert wh.table("t.a").count() == 1
    assert [r["record_count"] for r in wh.ledger.read().orderBy("execution_time").collect()] == [1, 0]


def test_clustering_narrows_file_ranges(spark, sf001):
    fact = Context(spark, sf001).fact_ballots()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def spread(path):
        total = 0
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                r = spark.read.parquet(os.path.join(path, f)).agg(
                    F.datediff(F.max("dt_votacao"), F.min("dt_votacao")), F.max("id_orgao") - F.min("id_orgao")).first()
                total += (r[0] or 0) + (r[1] or 0)
        return total
    fact.repartition(4).write.parquet(root + "/plain")
    zordered(fact, ["dt_votacao", "id_orgao"], 4).write.parquet(root + "/z")
    assert spark.read.parquet(root + "/z").count() == fact.count()
    assert spread(root + "/z") < spread(root + "/plain")


def test_nightly_refresh_resumes_after_failure(spark, sf0001):
    wh = Warehouse.fresh(spark, "nightly_test")
    first = {r["table_name"]: r["status"] for r in
             runs.nightly_refresh(spark, sf0001, warehouse=wh, refresh_id="r1",
                                  fail_steps=("gold.fato_despesas",)).collect()}
    assert first["gold.fato_despesas"] == "ERROR" and first["gold.analytics_despesas_anomalias"] == "BLOCKED"
    second = {r["table_name"]: r["status"] for r in
              runs.nightly_refresh(spark, sf0001, warehouse=wh, refresh_id="r1").collect()}
    assert second["gold.fato_despesas"] == "SUCCESS" and second["silver.eventos"] == "SKIPPED_DONE"
    assert second["gold.analytics_despesas_anomalias"] == "SUCCESS"


def _stage(spark, df, folder, slices):
    probs = [i / slices for i in range(1, slices)]
    bounds = df.select(F.unix_micros("dt_ingestao").alias("t")).approxQuantile("t", probs, 0.0) if probs else []
    edges = [None] + sorted(set(int(b) for b in bounds)) + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.unix_micros("dt_ingestao") > lo
        if hi is not None:
            cond &= F.unix_micros("dt_ingestao") <= hi
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def test_expense_stream_restart_gives_batch_result(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = spark.read.parquet(f"{sf0001}/expense_envelopes.parquet")
    # Land half the files, stop, land the rest (with a replayed copy of the first slice), restart.
    _stage(spark, env.where("dt_ingestao < '2023-01-01'"), root + "/landing", 3)
    ExpenseStream(spark, root + "/sink").run(root + "/landing", root + "/chk")
    _stage(spark, env.where("dt_ingestao >= '2023-01-01'"), root + "/landing", 3)
    env.limit(50).coalesce(1).write.mode("append").parquet(root + "/landing")
    job = ExpenseStream(spark, root + "/sink")
    job.run(root + "/landing", root + "/chk")
    expected = clean.clean_expenses(env)
    assert sorted(map(str, job.typed().collect())) == sorted(map(str, expected.collect()))
    month = expected.groupBy("id_deputado", "ano", "mes").agg(F.count(F.lit(1)).alias("n"), F.sum("vl_liquido").alias("s"))
    assert sorted(str(tuple(r)) for r in job.spend().collect()) == sorted(str(tuple(r)) for r in month.collect())


def test_event_stream_batching_does_not_change_result(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    results = []
    for slices in (1, 5):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        _stage(spark, raw, root + "/landing", slices)
        job = EventDailyCountStream(spark, root + "/sink")
        job.run(root + "/landing", root + "/chk", raw.schema)
        results.append(sorted(str(tuple(r)) for r in job.counts().collect()))
        assert job.counts().agg(F.sum("qt_linhas")).first()[0] + job.late_rows().count() == raw.count()
    assert results[0] == results[1]


def test_streams_ignore_file_times_and_splits(spark, sf0001):
    # Newest loads land first, every load is split over two files, and all files carry the same time.
    for table in ("expense_envelopes", "raw_events"):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        middle = F.lit(rows.select(F.median(F.unix_micros("dt_ingestao"))).first()[0])
        newer, half = F.unix_micros("dt_ingestao") > middle, F.xxhash64(*rows.columns) % 2 == 0
        for part in (newer & half, ~newer & half, newer & ~half, ~newer & ~half):
            rows.where(part).coalesce(1).write.mode("append").parquet(root + "/landing")
        for name in os.listdir(root + "/landing"):
            os.utime(f"{root}/landing/{name}", (1_700_000_000, 1_700_000_000))
        if table == "expense_envelopes":
            job = ExpenseStream(spark, root + "/sink")
            job.run(root + "/landing", root + "/chk")
            found, expected = job.typed().drop("dt_ingestao"), clean.clean_expenses(rows).drop("dt_ingestao")
        else:
            job = EventDailyCountStream(spark, root + "/sink")
            job.run(root + "/landing", root + "/chk", rows.schema)
            whole = EventDailyCountStream(spark, root + "/whole")
            whole.handle(rows, 0)
            found, expected = job.counts(), whole.counts()
            assert job.late_rows().count() == whole.late_rows().count()
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_fetch_pages_until_empty_and_keeps_failures(spark):
    # Made-up API answers: member 1 has two full pages then an empty one, member 2 fails on page 2.
    def fake(url, timeout):
        if "/2/" in url and "pagina=2" in url:
            return 503, None
        page = int(url.split("pagina=")[1].split("&")[0])
        items = [{"n": i} for i in range(2)] if page <= 2 else []
        return 200, '{"dados": ' + str(items).replace("'", '"') + "}"
    keys = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    rows = fetch_children(keys, "id", "http://api.test/m/{id}/x", paged=True, page_size=2, rate=1000.0,
                          fetch=fake).collect()
    ok = [r for r in rows if r["error_message"] is None]
    bad = [r for r in rows if r["error_message"] is not None]
    assert len([r for r in ok if r["parent_key"] == "1"]) == 4
    assert len([r for r in ok if r["parent_key"] == "2"]) == 2
    assert [(r["parent_key"], r["page"], r["http_status"]) for r in bad] == [("2", 2, 503)]


def test_vote_alignment_plan_has_no_pair_join_or_python(spark, sf001):
    plan = votes.vote_alignment(spark, sf001, publish=False)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = expenses.category_spend(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id_deputado:bigint,payload_json:string>" in plan
    plan2 = model.events_with_body_type(spark, sf001).select("id")._jdf.queryExecution().executedPlan().toString()
    assert "dataHoraInicio" not in plan2.split("ReadSchema:")[1].split("\n")[0]


def test_member_dimension_keys_are_dense(spark, sf001):
    dim = Context(spark, sf001).dim_member()
    rows = sorted((r["id_deputado"], r["sk_deputado"]) for r in dim.collect())
    assert [k for _, k in rows] == list(range(1, len(rows) + 1))
    assert len({i for i, _ in rows}) == len(rows)


def test_typed_expenses_partial_types(spark):
    # Made-up payloads: a wrong-type year, a wrong-case key and a JSON array.
    env = spark.createDataFrame([(1, '{"ano":"2024","mes":3,"Tipodespesa":"X"}', dt.datetime(2024, 1, 1)),
                                 (1, '[1,2]', dt.datetime(2024, 1, 1))],
                                "id_deputado long, payload_json string, dt_ingestao timestamp")
    rows = sorted(clean.clean_expenses(env).collect(), key=lambda r: r["mes"] or 0)
    assert rows[1]["ano"] is None and rows[1]["mes"] == 3 and rows[1]["tipo_despesa"] is None
    assert rows[0]["mes"] is None




def test_linked_pages_follow_next_and_stop_on_cycles(spark):
    from tribuna.sources.fetch import date_slices, fetch_linked_pages, window_requests
    # Made-up list answers: three linked pages whose last link points back to page 1; page 2 lacks 'dados'.
    def fake(url, timeout):
        page = int(url.rsplit("pagina=", 1)[1])
        nxt = url.rsplit("pagina=", 1)[0] + f"pagina={page % 3 + 1}"
        body = {"links": [{"rel": "self", "href": url}, {"rel": "next", "href": nxt}]}
        if page != 2:
            body["dados"] = [{"id": page * 10 + i} for i in range(2)]
        import json
        return 200, json.dumps(body)
    assert date_slices(spark, "2026-01-01", "2026-01-20", 7).count() == 3
    reqs = window_requests(spark, "http://api.test", "eventos", "2026-01-01", "2026-01-07", 7)
    rows = fetch_linked_pages(reqs, rate=1000.0, fetch=fake).collect()
    assert sorted((r["page_position"], r["item_index"]) for r in rows) == [(1, 0), (1, 1), (3, 0), (3, 1)]


def test_supplier_sharing_components_match_brute_force(spark, sf001):
    import itertools
    from collections import defaultdict
    from tribuna.plans.expenses import with_supplier_key
    got = {r["id_deputado"]: (r["component_id"], r["component_size"]) for r in
           expenses.supplier_sharing_components(spark, sf001).collect()}
    pairs = (with_supplier_key(Context(spark, sf001).expenses()).where("nr_documento_fornecedor IS NOT NULL")
             .select("nr_documento_fornecedor", "id_deputado").distinct().collect())
    by_supplier = defaultdict(set)
    for r in pairs:
        by_supplier[r[0]].add(r[1])
    shared = defaultdict(int)
    for members in by_supplier.values():
        if len(members) <= 20:
            for a, b in itertools.combinations(sorted(members), 2):
                shared[(a, b)] += 1
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), n in shared.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for v in parent:
        root = find(v)
        size = sum(1 for u in parent if find(u) == root)
        expected[v] = (root, size)
    assert got == expected


def test_expense_quantiles_against_exact_ranks(spark, sf001):
    got = {r["tipo_despesa"]: r for r in expenses.expense_amount_quantiles(spark, sf001).collect()}
    rows = Context(spark, sf001).expenses().where("vl_liquido IS NOT NULL").select("tipo_despesa", "vl_liquido").collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r[0], []).append(r[1])
    assert got.keys() == by_cat.keys()
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["qtd"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            if n < 100:
                assert got[cat][col] == values[max(1, -(-int(q * n * 1000) // 1000)) - 1]
            else:
                ranks = [i + 1 for i, v in enumerate(values) if v == got[cat][col]]
                assert any(abs(rk - q * n) <= 0.01 * n for rk in ranks)


def test_voting_blocs_match_brute_force(spark, data_root):
    import itertools
    from tribuna.plans import clean as clean_plans
    folder = os.path.join(data_root, "sf0.1")
    got = {r["id_deputado"]: r["bloc_id"] for r in votes.voting_blocs(spark, folder).collect()}
    latest = clean_plans.latest_votes(spark.read.parquet(f"{folder}/vote_envelopes.parquet")) \
        .where("tipo_voto IS NOT NULL").select("id_votacao", "id_deputado", "tipo_voto").collect()
    by_ballot = {}
    for b, m, v in latest:
        by_ballot.setdefault(b, []).append((m, v))
    shared, equal = {}, {}
    for voters in by_ballot.values():
        for (a, va), (b, vb) in itertools.combinations(sorted(voters), 2):
            shared[(a, b)] = shared.get((a, b), 0) + 1
            equal[(a, b)] = equal.get((a, b), 0) + (va == vb)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for key, n in shared.items():
        if n >= 20 and equal[key] >= 0.9 * n:
            ra, rb = find(key[0]), find(key[1])
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for v in parent} and len(got) > 0


def test_ledger_append_adds_one_row_with_a_fresh_id(spark, sf001):
    from tribuna.jobs import ledger as ledger_jobs
    before = spark.read.parquet(f"{sf001}/run_ledger.parquet")
    after = ledger_jobs.ledger_append(spark, sf001, table_name="gold.x", endpoint=None, status="SUCCESS",
                                      record_count=7, when=dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc))
    assert after.count() == before.count() + 1
    assert dict(after.dtypes)["record_count"] == "bigint"
    new = after.where("table_name = 'gold.x'").collect()
    assert len(new) == 1 and new[0]["record_count"] == 7
    assert new[0]["execution_id"] not in {r[0] for r in before.select("execution_id").collect()}


def test_anomaly_report_rerun_gives_identical_tables(spark, sf0001):
    when = dt.datetime(2027, 1, 5, tzinfo=dt.timezone.utc)
    wh = Warehouse.fresh(spark, "rerun_test")
    first = sorted(map(str, runs.expense_anomaly_report(spark, sf0001, warehouse=wh, when=when).collect()))
    fact1 = sorted(map(str, wh.table("gold.fato_despesas").collect()))
    second = sorted(map(str, runs.expense_anomaly_report(spark, sf0001, warehouse=wh, when=when).collect()))
    fact2 = sorted(map(str, wh.table("gold.fato_despesas").collect()))
    assert first == second and fact1 == fact2
    assert {r["table_name"] for r in wh.ledger.read().collect()} >= {
        "silver.deputados_despesas", "gold.dim_deputado", "gold.dim_partido", "gold.dim_tempo",
        "gold.fato_despesas", "gold.analytics_despesas_anomalias"}


def test_envelopes_round_trip_records(spark):
    from tribuna.sources.records import land_records, to_envelopes
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up landed records, one with a null field, one with accents and one malformed line.
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as fh:
        fh.write('{"id": 1, "nome": "Ação", "ano": 2024}\n{"id": 2, "nome": null, "ano": 2025}\n{"id": 3, "nome"\n')
    schema = "id long, nome string, ano long"
    from pyspark.sql import types as T
    landed = land_records(spark, folder, T._parse_datatype_string(schema), dt.datetime(2027, 1, 1))
    assert landed.count() == 3 and landed.where("id IS NULL").count() == 1
    env = to_envelopes(landed.where("id IS NOT NULL"), "id", "id_registro", record_cols=["id", "nome", "ano"])
    back = env.select(F.from_json("payload_json", schema).alias("r")).select("r.*")
    assert sorted(map(str, back.collect())) == sorted(map(str, landed.where("id IS NOT NULL").drop("dt_ingestao").collect()))
    assert any("Ação" in r[0] and '"nome":null' not in r[0] for r in env.select("payload_json").collect())
    assert any('"nome":null' in r[0] for r in env.select("payload_json").collect())


def test_vote_tally_stream_restart_gives_batch_tally(spark, sf0001):
    from tribuna.plans import votes as vote_plans
    from tribuna.streaming.jobs import VoteTallyStream
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = spark.read.parquet(f"{sf0001}/vote_envelopes.parquet")
    _stage(spark, env.where("dt_ingestao < '2023-01-01'"), root + "/landing", 2)
    VoteTallyStream(spark, root + "/sink").run(root + "/landing", root + "/chk")
    _stage(spark, env.where("dt_ingestao >= '2023-01-01'"), root + "/landing", 2)
    env.limit(40).coalesce(1).write.mode("append").parquet(root + "/landing")
    job = VoteTallyStream(spark, root + "/sink")
    job.run(root + "/landing", root + "/chk")
    expected = vote_plans.ballot_vote_tally(clean.latest_votes(env))
    assert sorted(str(tuple(r)) for r in job.tallies().collect()) == \
        sorted(str(tuple(r)) for r in expected.select(*job.tallies().columns).collect())


def test_chain_walk_stops_at_cycles_and_gaps(spark):
    import json
    from tribuna.sources.pages import walk_chains
    # Made-up landed pages: chain A has 5 pages then links back to its page 3; chain B's page 2 failed;
    # chain C links page 2 -> page 2 itself; chain D's page 1 has no 'dados'.
    def page(url, nxt, status=200):
        body = {"dados": [{"id": 1}], "links": ([{"rel": "next", "href": nxt}] if nxt else [])}
        return (url, "x", 1, status, dt.datetime(2024, 1, 1), json.dumps(body) if status == 200 else None)
    a = [f"a?pagina={i}" for i in range(1, 6)]
    rows = [page(a[i], a[i + 1] if i < 4 else a[2]) for i in range(5)]
    rows += [page("b?pagina=1", "b?pagina=2"), page("b?pagina=2", None, status=503)]
    rows += [page("c?pagina=1", "c?pagina=2"), page("c?pagina=2", "c?pagina=2")]
    rows += [("d?pagina=1", "x", 1, 200, dt.datetime(2024, 1, 1), json.dumps({"links": []}))]
    pages = spark.createDataFrame(rows, "url string, endpoint string, page_number int, http_status int, "
                                        "fetched_at timestamp, body string")
    got = sorted((r["chain_url"], r["page_position"], r["url"]) for r in walk_chains(pages).collect())
    expected = sorted([("a?pagina=1", i + 1, a[i]) for i in range(5)] + [("b?pagina=1", 1, "b?pagina=1")] +
                      [("c?pagina=1", 1, "c?pagina=1"), ("c?pagina=1", 2, "c?pagina=2"), ("d?pagina=1", 1, "d?pagina=1")])
    assert got == expected


def test_running_max_before_matches_python(spark):
    from tribuna.operators.prefix import running_max_before
    rnd = random.Random(8)
    rows = [(i, rnd.choice([None, rnd.randint(0, 1000)])) for i in range(500)]
    df = spark.createDataFrame(rows, "t long, v long").repartition(7)
    got = {r["t"]: r["m"] for r in running_max_before(df, "t", "v", "m", partitions=6).collect()}
    best = None
    for t, v in rows:
        assert got[t] == best
        best = v if best is None else (best if v is None else max(best, v))
