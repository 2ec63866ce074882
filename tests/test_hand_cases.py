"""Hand-worked cases for the scoring rules, on small rows built here (all values made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tribuna.functions.columns import normalize_name, ratio_half_up, supplier_key, uri_tail_id
from tribuna.operators.agreement import pair_counts
from tribuna.operators.zscore import with_zscores
from tribuna.plans import caucuses, clean, expenses, facts, votes
from tribuna.sinks import ledger


def _amounts(spark, values, key=1):
    rows = [(key, None if v is None else Decimal(str(v))) for v in values]
    return spark.createDataFrame(rows, "id_deputado long, vl_liquido decimal(18,2)")


def test_zscore_flags_ten_small_and_one_large(spark):
    out = with_zscores(_amounts(spark, [10] * 10 + [1000]), ["id_deputado"], "vl_liquido").collect()
    top = max(r["zscore"] for r in out)
    assert round(top, 4) == 3.0151
    assert sum(r["flag_anomalia"] for r in out) == 1


def test_zscore_nine_small_and_one_large_is_not_flagged(spark):
    out = with_zscores(_amounts(spark, [10] * 9 + [1000]), ["id_deputado"], "vl_liquido").collect()
    assert round(max(r["zscore"] for r in out), 4) == 2.8460
    assert sum(r["flag_anomalia"] for r in out) == 0


def test_zscore_degenerate_groups_score_zero(spark):
    single = with_zscores(_amounts(spark, [5]), ["id_deputado"], "vl_liquido").collect()
    equal = with_zscores(_amounts(spark, [7, 7, 7]), ["id_deputado"], "vl_liquido").collect()
    null_key = with_zscores(_amounts(spark, [1, 100], key=None), ["id_deputado"], "vl_liquido").collect()
    assert all(r["zscore"] == 0.0 for r in single + equal + null_key)


def test_zscore_null_amount_with_usable_deviation_is_null(spark):
    out = with_zscores(_amounts(spark, [1, 2, 3, None]), ["id_deputado"], "vl_liquido").collect()
    nulls = [r for r in out if r["vl_liquido"] is None]
    assert nulls[0]["zscore"] is None and nulls[0]["flag_anomalia"] == 0


def test_supplier_ranking_counts_null_amounts(spark):
    fact = spark.createDataFrame([("A", Decimal("10")), ("A", Decimal("30")), ("A", None)],
                                 "nm_fornecedor string, vl_liquido decimal(18,2)")
    r = expenses.supplier_ranking(fact).collect()[0]
    assert (r["qtd"], r["total"], r["ticket_medio"], r["score_suspeita"]) == (3, Decimal("40.00"), 20.0, 60.0)


def _bridge(spark, rows):
    return spark.createDataFrame(rows, "id_frente long, nm_frente string, id_deputado long, sg_partido string")


@pytest.mark.parametrize("parties,index,label", [
    (4, 0.25, "Baixa diversidade"), (5, 0.2, "Diversidade moderada"), (7, 0.1429, "Alta diversidade")])
def test_concentration_bands(spark, parties, index, label):
    rows = [(1, "c", i, f"P{i}") for i in range(parties)]
    r = caucuses.caucus_concentration(_bridge(spark, rows)).collect()[0]
    assert (r["indice_herfindahl"], r["classificacao_diversidade"]) == (index, label)


def test_concentration_null_party_has_share_but_is_not_a_party(spark):
    rows = [(1, "c", 1, "A"), (1, "c", 2, "A"), (1, "c", 3, None), (1, "c", 4, None)]
    r = caucuses.caucus_concentration(_bridge(spark, rows)).collect()[0]
    assert (r["indice_herfindahl"], r["qtd_partidos"]) == (0.5, 1)


def test_member_under_two_parties(spark):
    rows = [(1, "c", 1, "A"), (1, "c", 1, "B"), (1, "c", 2, "A")]
    assert caucuses.caucus_concentration(_bridge(spark, rows)).collect()[0]["indice_herfindahl"] == 1.25


def test_caucus_with_unknown_title_is_kept(spark):
    rows = [(1, None, 1, "A"), (1, None, 2, "B")]
    r = caucuses.caucus_concentration(_bridge(spark, rows)).collect()
    assert len(r) == 1 and r[0]["nm_frente"] is None and r[0]["indice_herfindahl"] == 0.5


def _votes(spark, choices, ballot="b1"):
    rows = [(ballot, i, c) for i, c in enumerate(choices)]
    return spark.createDataFrame(rows, "id_votacao string, id_deputado long, tipo_voto string")


@pytest.mark.parametrize("yes,pct,label", [
    (3, 50.0, "Baixo alinhamento"), (4, 60.0, "Médio alinhamento"), (9, 80.0, "Alto alinhamento")])
def test_alignment_bands(spark, yes, pct, label):
    v = _votes(spark, ["Sim"] * yes + ["Não"])
    bridge = spark.createDataFrame([(1, "c", i) for i in range(yes + 1)], "id_frente long, nm_frente string, id_deputado long")
    r = votes.vote_alignment(v, bridge).collect()[0]
    assert (r["percentual_alinhamento"], r["classificacao_alinhamento"]) == (pct, label)


def test_alignment_null_votes_compare_but_never_agree(spark):
    v = _votes(spark, [None, None])
    bridge = spark.createDataFrame([(1, "c", 0), (1, "c", 1)], "id_frente long, nm_frente string, id_deputado long")
    r = votes.vote_alignment(v, bridge).collect()[0]
    assert (r["votos_iguais"], r["votos_comparados"]) == (0, 1)


def test_alignment_single_voter_listed_twice_has_no_row(spark):
    v = spark.createDataFrame([("b1", 1, "Sim"), ("b1", 1, "Não")], "id_votacao string, id_deputado long, tipo_voto string")
    bridge = spark.createDataFrame([(1, "c", 1), (1, "c", 1)], "id_frente long, nm_frente string, id_deputado long")
    assert votes.vote_alignment(v, bridge).count() == 0


def test_pair_counts_match_brute_force(spark):
    import itertools
    import random
    rnd = random.Random(5)
    rows = [("g", rnd.randint(1, 6), rnd.choice(["S", "N", None])) for _ in range(40)]
    df = spark.createDataFrame(rows, "g string, m long, v string")
    r = pair_counts(df, ["g"], ["g"], "m", "v").collect()[0]
    compared = sum(1 for a, b in itertools.combinations(rows, 2) if a[1] != b[1])
    equal = sum(1 for a, b in itertools.combinations(rows, 2) if a[1] != b[1] and a[2] is not None and a[2] == b[2])
    assert (r["compared"], r["equal"]) == (compared, equal)


def test_pair_counts_by_pools_of_members_match_joined_rows(spark):
    import random
    rnd = random.Random(6)
    rows = spark.createDataFrame([(f"b{rnd.randint(1, 3)}", rnd.randint(1, 6), rnd.choice(["S", "N", None])) for _ in range(60)]
                                 + [(None, 1, "S"), ("b1", None, "S")], "b string, m long, v string")
    pools = spark.createDataFrame([(rnd.randint(1, 4), rnd.randint(1, 7)) for _ in range(20)] + [(None, 1), (1, None)],
                                  "p long, m long")
    joined = pair_counts(rows.join(pools, "m"), ["p", "b"], ["p"], "m", "v")
    assert sorted(pair_counts(rows, ["p", "b"], ["p"], "m", "v", pools_of=pools).collect()) == sorted(joined.collect())


def _inquiry(spark, sittings_days):
    rows = []
    for i, (start, end) in enumerate(sittings_days):
        rows.append((i, "d", "t", start, end, "s", None, None, "u", None, "9", "CPI X", "CPIX", "4"))
    schema = ("id_evento long, descricao string, descricaoTipo string, dt_inicio timestamp_ntz, dt_fim timestamp_ntz, "
              "situacao string, localCamara string, localExterno string, uri string, urlRegistro string, "
              "id_orgao string, nome_orgao string, sigla_orgao string, cod_tipo_orgao string")
    return spark.createDataFrame(rows, schema)


def test_uri_ids(spark):
    df = spark.createDataFrame([("http://x/eventos/123",), ("http://x/eventos/",), (None,), ("http://x/e/12a",)], "u string")
    assert [r[0] for r in df.select(uri_tail_id("u")).collect()] == [123, None, None, None]


def test_supplier_key_and_names(spark):
    df = spark.createDataFrame([("12.345.678/0001-90", "  Posto  São João  "), ("123", "posto sao joão")],
                               "t string, n string")
    rows = df.select(supplier_key("t").alias("k"), normalize_name("n").alias("n")).collect()
    assert rows[0]["k"] == "12345678000190" and rows[1]["k"] is None
    assert rows[0]["n"] == rows[1]["n"] == "POSTO SAO JOAO"


def test_ratio_half_up_ties(spark):
    df = spark.createDataFrame([(1, 8), (2975, 10000), (29745, 100000)], "n long, d long")
    assert [r[0] for r in df.select(ratio_half_up("n", "d", 2)).collect()] == [0.13, 0.3, 0.3]


def test_clean_expenses_collapses_replays_and_keeps_bad_rows(spark):
    # Made-up envelopes: two identical payloads at different load times and one truncated payload.
    good = '{"ano":2024,"mes":5,"tipoDespesa":"X","codDocumento":1,"valorLiquido":10.5,"dataDocumento":"2024-05-02T00:00:00"}'
    t1, t2 = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    env = spark.createDataFrame([(1, good, t2), (1, good, t1), (1, '{"ano":2024,"mes', t1)],
                                "id_deputado long, payload_json string, dt_ingestao timestamp")
    rows = clean.clean_expenses(env).collect()
    assert len(rows) == 2
    parsed = [r for r in rows if r["ano"] is not None][0]
    assert parsed["dt_ingestao"] == t1 and parsed["cod_documento"] == "1" and parsed["dt_documento"] == dt.date(2024, 5, 2)
    assert [r for r in rows if r["ano"] is None][0]["vl_liquido"] is None


def test_fact_keeps_orphans_and_nulls_bad_months(spark):
    exp = clean.clean_expenses(spark.createDataFrame(
        [(9, '{"ano":2024,"mes":13,"valorLiquido":1.0}', dt.datetime(2024, 1, 1)),
         (9, '{"ano":2024,"valorLiquido":2.0}', dt.datetime(2024, 1, 1))],
        "id_deputado long, payload_json string, dt_ingestao timestamp"))
    members = spark.createDataFrame([], "id_deputado long, sk_deputado int, sigla_partido string, sigla_uf string")
    parties = spark.createDataFrame([], "id_partido long, sigla string, nome string, uri string")
    rows = facts.fact_expenses(exp, members, parties).collect()
    assert len(rows) == 2 and all(r["dt_referencia"] is None and r["sg_partido"] is None for r in rows)


def test_inquiry_events_unnest(spark):
    raw = spark.createDataFrame([
        (1, "2024-01-01T10:00", [(1, 4), (2, 20), (3, 2)]), (2, "2024-01-02T10:00", None), (3, "2024-01-02T10:00", [])],
        "id long, dataHoraInicio string, orgaos array<struct<id:long,codTipoOrgao:long>>")
    raw = raw.select("id", "dataHoraInicio", F.lit(None).cast("string").alias("dataHoraFim"),
                     *[F.lit(None).cast("string").alias(c) for c in ["descricao", "descricaoTipo", "situacao",
                                                                       "localExterno", "uri", "urlRegistro"]],
                     F.lit(None).cast("struct<nome:string>").alias("localCamara"),
                     F.transform("orgaos", lambda o: F.struct(o["id"].alias("id"), F.lit("n").alias("nome"),
                                                              F.lit("s").alias("sigla"),
                                                              o["codTipoOrgao"].alias("codTipoOrgao"))).alias("orgaos"))
    assert clean.inquiry_events(raw).count() == 2


def test_ledger_last_success(spark):
    rows = [("1", "t", None, dt.datetime(2024, 1, 1, 10), "SUCCESS", 1, None),
            ("2", "t", None, dt.datetime(2024, 1, 1, 11), "ERROR", None, "x"),
            ("3", "u", None, dt.datetime(2024, 1, 1, 11), "ERROR", None, "x")]
    df = spark.createDataFrame(rows, "execution_id string, table_name string, endpoint string, execution_time timestamp, "
                                     "status string, record_count int, error_message string")
    got = {r[0]: r[1] for r in ledger.last_success(df).collect()}
    assert got == {"t": dt.datetime(2024, 1, 1, 10), "u": None}
