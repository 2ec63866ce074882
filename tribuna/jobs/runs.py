"""End-to-end runs: from landed tables through every layer to a mart.

Each run publishes every intermediate table and reads the next step's input
back from what it wrote, so a failure late in a run never recomputes the early
layers and each stage's lineage starts at stored files. Every published table
gets a ledger row.
"""

from __future__ import annotations

from collections.abc import Callable, Container
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribuna.functions.columns import stamp
from tribuna.jobs import sql_common as _q
from tribuna.jobs.common import Context
from tribuna.jobs.expenses import DUPLICATE_EXPENSE_CLAIMS_SQL, SUPPLIER_MEMBER_CONCENTRATION_SQL, SUPPLIER_NAME_RESOLUTION_SQL
from tribuna.jobs.votes import BALLOT_VOTE_TALLY_SQL, member_participation_score
from tribuna.plans import attendance, bills, caucuses, clean, dimensions, expenses, facts, sittings, votes
from tribuna.plans.freshness import freshness
from tribuna.sinks.ledger import ERROR, SUCCESS
from tribuna.sinks.warehouse import EMPTY_LOG, EMPTY_SKIP, Warehouse


def _context(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None, **kw) -> Context:
    ctx = Context(spark, tables_dir, warehouse=warehouse, **kw)
    ctx.warehouse.ledger.create(seed=ctx.table("run_ledger"))
    return ctx


def expense_anomaly_report(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                           **kw) -> DataFrame:
    """Expense envelopes -> typed expenses -> member, party and calendar dimensions -> fact -> member anomalies."""
    ctx = _context(spark, tables_dir, warehouse, **kw)
    wh, t = ctx.warehouse, ctx.when
    typed = wh.publish(ctx.expenses().withColumn("dt_processamento", F.lit(t).cast("timestamp")),
                       "silver.deputados_despesas", empty_policy=EMPTY_SKIP, endpoint="deputados/{id}/despesas", when=t)
    members = wh.publish(ctx.dim_member(), "gold.dim_deputado", when=t)
    parties = wh.publish(ctx.dim_party(), "gold.dim_partido", when=t)
    wh.publish(dimensions.dim_calendar(spark, built_at=t), "gold.dim_tempo", when=t)
    fact = wh.publish(facts.fact_expenses(typed.drop("dt_processamento"), members, parties, t), "gold.fato_despesas",
                      partition_by=["dt_referencia"], when=t)
    mart = expenses.member_anomalies(fact, members)
    return wh.publish(mart, "gold.analytics_despesas_anomalias", when=t)


def caucus_report_run(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, **kw) -> DataFrame:
    """Roster envelopes -> cleaned envelopes -> bridge -> concentration, diversity, counts and overlap."""
    ctx = _context(spark, tables_dir, warehouse, **kw)
    wh, t = ctx.warehouse, ctx.when
    roster = wh.publish(clean.clean_envelopes(ctx.table("membership_envelopes"), t), "silver.frentes_membros",
                        empty_policy=EMPTY_SKIP, endpoint="frentes/{id}/membros", when=t)
    members = wh.publish(ctx.dim_member(), "gold.dim_deputado", when=t)
    parties = wh.publish(ctx.dim_party(), "gold.dim_partido", when=t)
    bridge = wh.publish(facts.bridge_caucus_member(roster, dimensions.caucus_titles(ctx.table("raw_caucuses")),
                                                   members, parties, t), "gold.bridge_frente_deputado", when=t)
    concentration = wh.publish(caucuses.caucus_concentration(bridge), "gold.analytics_frentes", when=t)
    wh.publish(caucuses.caucus_diversity(bridge, members), "gold.analytics_frentes_diversidade", when=t)
    wh.publish(caucuses.member_caucus_counts(bridge), "gold.analytics_frentes_deputados", when=t)
    wh.publish(caucuses.caucus_overlap(bridge), "gold.analytics_frentes_sobreposicao", when=t)
    return concentration


def vote_alignment_run(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, **kw) -> DataFrame:
    """Vote and roster envelopes -> cleaned votes and bridge -> caucus vote alignment."""
    ctx = _context(spark, tables_dir, warehouse, **kw)
    wh, t = ctx.warehouse, ctx.when
    cleaned = wh.publish(clean.clean_envelopes(ctx.table("vote_envelopes"), t), "silver.votacoes_votos",
                         empty_policy=EMPTY_SKIP, endpoint="votacoes/{id}/votos", when=t)
    members = wh.publish(ctx.dim_member(), "gold.dim_deputado", when=t)
    parties = wh.publish(ctx.dim_party(), "gold.dim_partido", when=t)
    bridge = wh.publish(facts.bridge_caucus_member(ctx.table("membership_envelopes"),
                                                   dimensions.caucus_titles(ctx.table("raw_caucuses")),
                                                   members, parties, t), "gold.bridge_frente_deputado", when=t)
    mart = votes.vote_alignment(clean.typed_votes(cleaned), bridge)
    return wh.publish(mart, "gold.analytics_alinhamento_votacoes", when=t)


def inquiry_audit_run(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, **kw) -> DataFrame:
    """Raw sittings -> inquiry sittings -> inquiry dimension and timeline -> audit mart."""
    ctx = _context(spark, tables_dir, warehouse, **kw)
    wh, t = ctx.warehouse, ctx.when
    inq = wh.publish(clean.inquiry_events(ctx.table("raw_events")), "silver.cpi_eventos", endpoint="eventos", when=t)
    dim = wh.publish(dimensions.dim_inquiry(inq, t), "gold.dim_cpi", when=t)
    wh.publish(facts.bridge_inquiry_event(inq, t), "gold.bridge_cpi_eventos", when=t)
    return wh.publish(sittings.inquiry_audit(dim), "gold.analytics_cpi_auditoria", when=t)


def _steps(ctx: Context, wh: Warehouse) -> list[tuple[str, list[str], Callable[[], DataFrame]]]:
    """Every step as (published table, tables it reads from the warehouse, builder), in dependency order."""
    t, spark = ctx.when, ctx.spark
    from tribuna.sources import pages

    def read(name: str) -> DataFrame:
        return wh.table(name)

    return [
        ("bronze.proposicoes", [], lambda: pages.chain_records(ctx.table("bill_pages"))),
        ("silver.eventos", [], lambda: clean.clean_entity(ctx.table("raw_events"), t)),
        ("silver.deputados", [], lambda: clean.clean_entity(ctx.table("raw_members"), t)),
        ("silver.partidos", [], lambda: clean.clean_entity(ctx.table("raw_parties"), t)),
        ("silver.orgaos", [], lambda: clean.clean_entity(ctx.table("raw_bodies"), t)),
        ("silver.frentes", [], lambda: clean.clean_entity(ctx.table("raw_caucuses"), t)),
        ("silver.votacoes", [], lambda: clean.clean_entity(ctx.table("raw_ballots"), t)),
        ("silver.quarentena_payloads", [], lambda: clean.malformed_payloads(
            ctx.table("expense_envelopes"), ctx.table("vote_envelopes"), ctx.table("membership_envelopes"))),
        ("silver.deputados_despesas", [], lambda: ctx.expenses().withColumn("dt_processamento",
                                                                            F.lit(t).cast("timestamp"))),
        ("silver.frentes_membros", [], lambda: clean.clean_envelopes(ctx.table("membership_envelopes"), t)),
        ("silver.votacoes_votos", [], lambda: clean.clean_envelopes(ctx.table("vote_envelopes"), t)),
        ("silver.cpi_eventos", [], lambda: clean.inquiry_events(ctx.table("raw_events"))),
        ("gold.dim_deputado", [], ctx.dim_member),
        ("gold.dim_partido", [], ctx.dim_party),
        ("gold.dim_orgao", [], lambda: dimensions.dim_body(ctx.table("raw_bodies"), t)),
        ("gold.dim_frente", [], lambda: dimensions.dim_caucus(ctx.table("raw_caucuses"))),
        ("gold.dim_tempo", [], lambda: dimensions.dim_calendar(spark, built_at=t)),
        ("gold.dim_cpi", ["silver.cpi_eventos"], lambda: dimensions.dim_inquiry(read("silver.cpi_eventos"), t)),
        ("gold.fato_eventos", [], lambda: facts.fact_events(ctx.table("raw_events"), ctx.as_of, t)),
        ("gold.fato_votacoes", [], lambda: facts.fact_ballots(ctx.table("raw_ballots"), t)),
        ("gold.fato_despesas", ["silver.deputados_despesas", "gold.dim_deputado", "gold.dim_partido"],
         lambda: facts.fact_expenses(read("silver.deputados_despesas").drop("dt_processamento"),
                                     read("gold.dim_deputado"), read("gold.dim_partido"), t)),
        ("gold.bridge_frente_deputado", ["silver.frentes_membros", "gold.dim_deputado", "gold.dim_partido"],
         lambda: facts.bridge_caucus_member(read("silver.frentes_membros"),
                                            dimensions.caucus_titles(ctx.table("raw_caucuses")),
                                            read("gold.dim_deputado"), read("gold.dim_partido"), t)),
        ("gold.bridge_evento_votacao", ["gold.fato_votacoes"],
         lambda: facts.bridge_event_ballot(read("gold.fato_votacoes"), t)),
        ("gold.bridge_cpi_eventos", ["silver.cpi_eventos"],
         lambda: facts.bridge_inquiry_event(read("silver.cpi_eventos"), t)),
        ("gold.analytics_despesas_anomalias", ["gold.fato_despesas", "gold.dim_deputado"],
         lambda: expenses.member_anomalies(read("gold.fato_despesas"), read("gold.dim_deputado"))),
        ("gold.analytics_despesas_categoria_uf", ["gold.fato_despesas"],
         lambda: expenses.category_state_anomalies(read("gold.fato_despesas"))),
        ("gold.analytics_ceap_fornecedores", ["gold.fato_despesas"],
         lambda: expenses.supplier_ranking(read("gold.fato_despesas"))),
        ("gold.analytics_ceap_mensal_partido", ["gold.fato_despesas"],
         lambda: expenses.party_monthly_spend(read("gold.fato_despesas"))),
        ("gold.analytics_frentes", ["gold.bridge_frente_deputado"],
         lambda: caucuses.caucus_concentration(read("gold.bridge_frente_deputado"))),
        ("gold.analytics_frentes_diversidade", ["gold.bridge_frente_deputado", "gold.dim_deputado"],
         lambda: caucuses.caucus_diversity(read("gold.bridge_frente_deputado"), read("gold.dim_deputado"))),
        ("gold.analytics_frentes_deputados", ["gold.bridge_frente_deputado"],
         lambda: caucuses.member_caucus_counts(read("gold.bridge_frente_deputado"))),
        ("gold.analytics_frentes_sobreposicao", ["gold.bridge_frente_deputado"],
         lambda: caucuses.caucus_overlap(read("gold.bridge_frente_deputado"))),
        ("gold.analytics_despesas_categoria", ["gold.fato_despesas"],
         lambda: expenses.category_spend(read("gold.fato_despesas"))),
        ("gold.analytics_alinhamento_votacoes", ["silver.votacoes_votos", "gold.bridge_frente_deputado"],
         lambda: votes.vote_alignment(clean.typed_votes(read("silver.votacoes_votos")),
                                      read("gold.bridge_frente_deputado"))),
        ("gold.analytics_cpi_auditoria", ["gold.dim_cpi"], lambda: sittings.inquiry_audit(read("gold.dim_cpi"))),
        ("gold.analytics_engajamento", ["gold.fato_eventos", "gold.fato_votacoes"],
         lambda: sittings.engagement_score(read("gold.fato_eventos"), read("gold.fato_votacoes"))),
    ]


def build_tables(ctx: Context, warehouse: Warehouse, steps: list[tuple[str, list[str], Callable[[], DataFrame]]],
                 endpoint: str | None = None, done: Container[str] = (), fail_steps: Container[str] = ()
                 ) -> dict[str, tuple[str, int | None, str | None]]:
    """Publish each step's table in order; returns status, rows and error message by table.

    Every attempt gets a ledger row. A table whose step fails keeps its old rows, as do those that need it.
    """
    outcome: dict[str, tuple[str, int | None, str | None]] = {}
    for name, needs, build in steps:
        if name in done:
            outcome[name] = ("SKIPPED_DONE", None, None)
            continue
        blocked = [n for n in needs if outcome.get(n, ("",))[0] not in (SUCCESS, "SKIPPED_DONE")]
        if blocked:
            outcome[name] = ("BLOCKED", None, f"waiting for {', '.join(blocked)}")
            continue
        try:
            if name in fail_steps:
                raise RuntimeError(f"forced failure of {name}")
            warehouse.publish(build(), name, endpoint=endpoint, log=False, when=ctx.when,
                              partition_by=["dt_referencia"] if name == "gold.fato_despesas" else None)
            outcome[name] = (SUCCESS, warehouse.last_count, None)
        except Exception as exc:
            outcome[name] = (ERROR, None, f"{type(exc).__name__}: {exc}")
        warehouse.ledger.append(name, endpoint, *outcome[name], ctx.when)
    return outcome


def nightly_refresh(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                    refresh_id: str | None = None, fail_steps: tuple[str, ...] = (), **kw) -> DataFrame:
    """Run every loader, cleaner, model builder and mart in dependency order.

    Each step publishes one table and logs a ledger row whose endpoint names
    the refresh (``refresh:<id>``). A step that fails is logged as ERROR and
    its dependants are skipped; running the same refresh again skips the
    steps that already succeeded and retries the rest. ``fail_steps`` forces
    named steps to fail, to exercise the resume path. Returns one row per step.
    """
    ctx = _context(spark, tables_dir, warehouse, **kw)
    wh, t = ctx.warehouse, ctx.when
    marker = f"refresh:{refresh_id or t.strftime('%Y-%m-%d')}"
    done = {r["table_name"] for r in wh.ledger.read()
            .where((F.col("endpoint") == marker) & (F.col("status") == SUCCESS))
            .select("table_name").distinct().collect()}
    outcome = build_tables(ctx, wh, _steps(ctx, wh), marker, done, fail_steps)
    rows = [(i, n, s, c, e) for i, (n, (s, c, e)) in enumerate(outcome.items(), start=1)]
    return spark.createDataFrame(rows, "step int, table_name string, status string, record_count long, "
                                       "error_message string")


MODEL_TABLES = ("gold.dim_deputado", "gold.dim_partido", "gold.dim_orgao", "gold.dim_frente", "gold.dim_tempo", "gold.dim_cpi",
                "gold.fato_eventos", "gold.fato_votacoes", "gold.fato_despesas", "gold.bridge_frente_deputado",
                "gold.bridge_evento_votacao", "gold.bridge_cpi_eventos")


def publish_dimensional_model(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                              fail_steps: tuple[str, ...] = (), **kw) -> DataFrame:
    """Publish every dimension, fact and bridge under its catalog name; returns each one's rows, read back by name.

    The cleaned tables that the model reads are published on the way. A table that can't be built keeps its old rows and
    gets an ERROR row in the ledger, and so does every table that needs it.
    """
    ctx = _context(spark, tables_dir, warehouse, **kw)
    wh = ctx.public
    steps = {name: (needs, build) for name, needs, build in _steps(ctx, wh)}
    wanted = {*MODEL_TABLES, *(n for name in MODEL_TABLES for n in steps[name][0])}
    outcome = build_tables(ctx, wh, [(n, *s) for n, s in steps.items() if n in wanted], fail_steps=fail_steps)
    for name, (status, _, message) in outcome.items():
        if status == "BLOCKED":
            wh.ledger.append(name, None, ERROR, None, message, ctx.when)
    counts = [wh.table(n).agg(F.lit(n).alias("tabela"), F.count("*").alias("qtd_linhas")) if wh.exists(n)
              else spark.createDataFrame([(n, 0)], "tabela string, qtd_linhas long") for n in MODEL_TABLES]
    return reduce(DataFrame.union, counts)


REFRESHED = {"silver.eventos": ["bronze.eventos"], "silver.deputados_despesas": ["bronze_deputados_despesas"],
             "gold.dim_orgao": ["bronze.orgaos"], "gold.fato_despesas": ["silver.deputados_despesas", "silver.deputados"]}


def refresh_stale_tables(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                         fail_steps: tuple[str, ...] = (), **kw) -> DataFrame:
    """Rebuild the tables of ``REFRESHED`` whose last load failed or whose inputs were loaded since, inputs first.

    The landed runs start the ledger of ``warehouse``; by default that is a new one, so they alone decide. Returns each
    table's last success before this run, whether it was stale, and the rows of the rebuilt table (null if it failed).
    """
    wh = warehouse or Warehouse.fresh(spark, "refresh")
    ctx = _context(spark, tables_dir, wh, **kw)
    judged = freshness(wh.ledger.read(), REFRESHED)

    def fact() -> DataFrame:
        name = "silver.deputados_despesas"
        typed = wh.table(name).drop("dt_processamento") if wh.exists(name) else ctx.expenses()
        return facts.fact_expenses(typed, ctx.dim_member(), ctx.dim_party(), ctx.when)

    builds = {name: build for name, _, build in _steps(ctx, wh)} | {"gold.fato_despesas": fact}
    steps = [(name, [n for n in REFRESHED[name] if n in judged and judged[n].stale], builds[name])
             for name in judged if judged[name].stale]
    outcome = build_tables(ctx, wh, steps, fail_steps=fail_steps)
    rows = [(name, f.last_success, f.stale, outcome.get(name, (None, None))[1]) for name, f in judged.items()]
    return spark.createDataFrame(rows, "tabela string, t long, desatualizada boolean, qtd_linhas long").select(
        "tabela", F.timestamp_micros("t").alias("ultimo_sucesso"), "desatualizada", "qtd_linhas")


def attendance_report_run(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, **kw) -> DataFrame:
    """Raw attendance and votes -> current attendance -> presence per sitting, and the members' participation scores."""
    ctx = _context(spark, tables_dir, warehouse, **kw)
    wh, t = ctx.warehouse, ctx.when
    present = wh.publish(attendance.current_attendance(ctx.table("raw_attendance")), "silver.presencas", when=t)
    links = facts.bridge_event_ballot(ctx.fact_ballots())
    latest = clean.latest_votes(ctx.table("vote_envelopes"))
    monitor = wh.publish(attendance.presence_monitor(present, latest, links), "gold.analytics_presencas", when=t)
    wh.publish(member_participation_score(spark, tables_dir), "gold.analytics_participacao", when=t)
    return monitor


def clean_bills(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, **kw) -> DataFrame:
    """Landed bill pages -> typed bills, one row per distinct record; without any, the old table stays."""
    ctx = _context(spark, tables_dir, warehouse, **kw)
    typed = bills.clean_bills(ctx.table("bill_pages")).withColumn("dt_processamento", stamp(ctx.when))
    return ctx.warehouse.publish(typed, "silver.proposicoes", empty_policy=EMPTY_LOG, endpoint="proposicoes", when=ctx.when)


def bill_report_run(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, **kw) -> DataFrame:
    """Landed bill pages and ballots -> cleaned bills -> voting record per bill."""
    ctx = _context(spark, tables_dir, warehouse, **kw)
    typed = clean_bills(spark, tables_dir, ctx.warehouse, when=ctx.when)
    tallies = votes.ballot_vote_tally(clean.latest_votes(ctx.table("vote_envelopes")))
    mart = bills.bill_votes(typed, ctx.table("raw_ballots"), tallies)
    return ctx.warehouse.publish(mart, "gold.analytics_proposicoes", when=ctx.when)


def supplier_report_run(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, **kw) -> DataFrame:
    """Expense envelopes -> typed expenses -> supplier names and repeated claims -> one dossier per supplier."""
    ctx = _context(spark, tables_dir, warehouse, **kw)
    wh, t = ctx.warehouse, ctx.when
    typed = wh.publish(ctx.expenses().withColumn("dt_processamento", stamp(t)), "silver.deputados_despesas", when=t)
    names = wh.publish(expenses.supplier_name_resolution(typed), "gold.dim_fornecedor", when=t)
    repeats = wh.publish(expenses.duplicate_expense_claims(typed), "gold.recibos_repetidos", when=t)
    mart = expenses.supplier_dossiers(typed, names, expenses.supplier_member_concentration(typed), repeats)
    return wh.publish(mart, "gold.analytics_fornecedores", when=t)


# Reference SQL (DuckDB, landed tables as views) stating each result independently of the Spark plan.
SUPPLIER_REPORT_RUN_SQL = f"""WITH {_q.clean_expenses()},
keyed AS (SELECT *, regexp_replace(nr_cnpj_cpf, '[^0-9]', '', 'g') AS k FROM clean),
twice AS (SELECT nr_documento_fornecedor, count(*) AS n, sum(vl_liquido * (qtd_codigos - 1)) AS v
          FROM ({DUPLICATE_EXPENSE_CLAIMS_SQL}) GROUP BY ALL)
SELECT k AS nr_documento_fornecedor, any_value(nome_canonico) AS nome_canonico, count(*) AS qtd_despesas,
       count(DISTINCT id_deputado) AS qtd_deputados, CAST(coalesce(sum(vl_liquido), 0) AS DECIMAL(28,2)) AS total_liquido,
       CAST(coalesce(sum(vl_glosa), 0) AS DECIMAL(28,2)) AS total_glosa, any_value(share_top) AS share_top,
       coalesce(any_value(n), 0) AS qtd_recibos_repetidos, CAST(coalesce(any_value(v), 0) AS DECIMAL(28,2)) AS vl_repetido
FROM keyed LEFT JOIN ({SUPPLIER_NAME_RESOLUTION_SQL}) names ON names.nr_documento_fornecedor = k
LEFT JOIN ({SUPPLIER_MEMBER_CONCENTRATION_SQL}) shares ON shares.nr_documento_fornecedor = k
LEFT JOIN twice ON twice.nr_documento_fornecedor = k
WHERE length(k) IN (11, 14) GROUP BY k"""

_BALLOT_EVENTS = f"""links AS (SELECT DISTINCT {_q.uri_id('uriEvento')} AS id_evento, id AS id_votacao FROM raw_ballots
          WHERE {_q.uri_id('uriEvento')} IS NOT NULL)"""

ATTENDANCE_REPORT_RUN_SQL = f"""WITH {_q.latest_votes()}, {_BALLOT_EVENTS},
present AS (SELECT DISTINCT id_evento, id_deputado FROM raw_attendance a WHERE presente AND dt_ingestao =
            (SELECT max(dt_ingestao) FROM raw_attendance b WHERE b.id_evento = a.id_evento AND b.id_deputado = a.id_deputado)),
cast_votes AS (SELECT id_evento, id_votacao, id_deputado FROM latest JOIN links USING (id_votacao) WHERE tipo_voto IS NOT NULL),
voters AS (SELECT DISTINCT id_evento, id_deputado FROM cast_votes),
e AS (SELECT id_evento FROM raw_attendance UNION SELECT id_evento FROM cast_votes)
SELECT id_evento,
  (SELECT count(*) FROM present p WHERE p.id_evento = e.id_evento) AS qtd_presentes,
  (SELECT count(DISTINCT id_votacao) FROM cast_votes v WHERE v.id_evento = e.id_evento) AS qtd_votacoes,
  (SELECT count(*) FROM voters v WHERE v.id_evento = e.id_evento) AS qtd_votantes,
  (SELECT count(*) FROM voters v ANTI JOIN present p USING (id_evento, id_deputado) WHERE v.id_evento = e.id_evento)
    AS qtd_votantes_ausentes,
  (SELECT count(*) FROM present p ANTI JOIN voters v USING (id_evento, id_deputado) WHERE p.id_evento = e.id_evento)
    AS qtd_presentes_sem_voto
FROM e"""

_BILLS = """used AS (SELECT url, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn FROM bill_pages
  WHERE http_status = 200 AND body IS NOT NULL) WHERE rn = 1),
records AS (SELECT fetched_at, unnest(CAST(json_extract(body, '$.dados') AS JSON[])) AS r FROM used
            WHERE json_valid(body) AND json_type(body, '$.dados') = 'ARRAY'),
bills AS (SELECT {fields}, min(fetched_at) AS dt_ingestao FROM records GROUP BY ALL)""".format(fields=", ".join(
    f"CASE WHEN json_type(r, '$.{f}') IN ({kinds}) THEN CAST(r->>'$.{f}' AS {kind}) END AS {f}"
    for f, kind, kinds in [(f, "BIGINT", "'BIGINT', 'UBIGINT'") if k == "bigint" else (f, "VARCHAR", "'VARCHAR'")
                           for f, k in bills.BILL_FIELDS.items()]))

CLEAN_BILLS_SQL = f"WITH {_BILLS} SELECT * FROM bills"

BILL_REPORT_RUN_SQL = f"""WITH {_BILLS}, tally AS ({BALLOT_VOTE_TALLY_SQL}),
listed AS (SELECT id, siglaTipo, numero, ano FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_ingestao DESC,
           siglaTipo DESC NULLS LAST, numero DESC NULLS LAST, ano DESC NULLS LAST) AS rn FROM bills) WHERE rn = 1 AND id IS NOT NULL),
ballots AS (SELECT id AS id_votacao, TRY_CAST(data AS DATE) AS day, aprovacao, {_q.uri_id('uriProposicaoObjeto')} AS bill
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_ingestao DESC, data DESC NULLS LAST, aprovacao DESC NULLS LAST,
        uriProposicaoObjeto DESC NULLS LAST) AS rn FROM raw_ballots) WHERE rn = 1),
voted AS (SELECT bill, count(*) AS n, count(*) FILTER (aprovacao = 1) AS yes, count(*) FILTER (aprovacao = 0) AS no,
                 min(day) AS first_day, max(day) AS last_day, sum(qtd_sim) AS in_favour, sum(qtd_nao) AS against
          FROM ballots LEFT JOIN tally USING (id_votacao) WHERE bill IS NOT NULL GROUP BY bill)
SELECT coalesce(id, bill) AS id, siglaTipo, numero, ano, coalesce(n, 0) AS qtd_votacoes, coalesce(yes, 0) AS qtd_aprovadas,
       coalesce(no, 0) AS qtd_rejeitadas, first_day AS dt_primeira, last_day AS dt_ultima,
       CAST(coalesce(in_favour, 0) AS BIGINT) AS votos_sim, CAST(coalesce(against, 0) AS BIGINT) AS votos_nao
FROM listed FULL JOIN voted ON bill = id"""
