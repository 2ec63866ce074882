"""Sitting, ballot and inquiry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tribuna.jobs import sql_common as _q
from tribuna.jobs.common import Context
from tribuna.plans import dimensions, facts, sittings as plans


def inquiry_audit(spark: SparkSession, tables_dir: str, publish: bool = True, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    mart = plans.inquiry_audit(dimensions.dim_inquiry(ctx.inquiry_events()))
    return ctx.warehouse.publish(mart, "gold.analytics_cpi_auditoria", when=ctx.when) if publish else mart


def engagement_score(spark: SparkSession, tables_dir: str, as_of=None, publish: bool = True, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, as_of=as_of, **kw)
    mart = plans.engagement_score(facts.event_days(ctx.table("raw_events")), facts.ballot_days(ctx.table("raw_ballots")))
    return ctx.warehouse.publish(mart, "gold.analytics_engajamento", when=ctx.when) if publish else mart


def body_event_activity(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.body_event_activity(Context(spark, tables_dir, **kw).table("raw_events"))


def body_ballot_activity(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.body_ballot_activity(facts.ballot_days(Context(spark, tables_dir, **kw).table("raw_ballots")))


def activity_calendar(spark: SparkSession, tables_dir: str, start: str = "2019-01-01", end: str = "2026-12-31",
                      **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    calendar = dimensions.dim_calendar(spark, start, end)
    return plans.activity_calendar(calendar, facts.event_days(ctx.table("raw_events")),
                                   facts.ballot_days(ctx.table("raw_ballots")), ctx.expenses())


def activity_monthly(spark: SparkSession, tables_dir: str, start: str = "2019-01-01", end: str = "2026-12-31",
                     **kw) -> DataFrame:
    """Month totals of the daily activity calendar: days, sittings, ballots, expenses and spend."""
    return plans.activity_rollup(activity_calendar(spark, tables_dir, start, end, **kw), "month")


def ingest_date_window(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None,
                       **kw) -> DataFrame:
    """Raw sittings of the load window; the bounds are recorded with the run in the ledger."""
    ctx = Context(spark, tables_dir, **kw)
    rows = plans.date_window(ctx.table("raw_events"), start, end)
    window = f"dataInicio={start or ''}&dataFim={end or ''}"
    ctx.warehouse.ledger.append("bronze.eventos", f"eventos?{window}", "SUCCESS", None, None, ctx.when)
    return rows


# Reference SQL (DuckDB, landed tables as views) stating each result independently of the Spark plan.
_DIM_INQUIRY = f"""{_q.inquiry_events()},
d AS (SELECT id_orgao, nome_orgao, sigla_orgao, cod_tipo_orgao, min(dt_inicio) AS ini, max(dt_fim) AS fim,
             count(DISTINCT id_evento) AS q FROM inq GROUP BY ALL),
d2 AS (SELECT *, date_diff('day', CAST(ini AS DATE), CAST(fim AS DATE)) AS dur FROM d),
d3 AS (SELECT *, CASE WHEN dur > 120 THEN 1 ELSE 0 END AS flag,
              CASE WHEN dur IS NOT NULL THEN {_q.round_half_up('q', 'CASE WHEN dur > 0 THEN dur ELSE 1 END', 4)} END
                AS prod
       FROM d2)"""

INQUIRY_AUDIT_SQL = f"""WITH {_DIM_INQUIRY}
SELECT id_orgao, nome_orgao, sigla_orgao, cod_tipo_orgao,
       CASE WHEN cod_tipo_orgao = '20' THEN 'CPMI' ELSE 'CPI' END AS tipo_cpi, ini AS dt_inicio_cpi, fim AS dt_fim_cpi,
       q AS qtd_eventos, CAST(dur AS INTEGER) AS duracao_dias, flag AS flag_excedeu_prazo, prod AS score_produtividade,
       CASE WHEN prod >= 1 THEN 'Alta' WHEN prod >= 0.3 THEN 'Média' ELSE 'Baixa' END AS classificacao_cpi,
       CASE WHEN fim IS NOT NULL THEN 1 ELSE 0 END AS flag_concluida,
       CASE WHEN prod IS NOT NULL THEN CAST(round(CAST(0.7 AS DECIMAL(3,2)) * CAST(prod AS DECIMAL(20,4))
                                                  + CAST(0.3 AS DECIMAL(3,2)) * (1 - flag), 4) AS DOUBLE) END
         AS score_final
FROM d3"""

ENGAGEMENT_SCORE_SQL = f"""WITH {_q.fact_events()}, {_q.fact_ballots()},
c AS (SELECT (SELECT count(DISTINCT id_evento) FROM fe) AS qt_eventos,
             (SELECT count(DISTINCT sk_votacao) FROM fb) AS qt_votacoes,
             (SELECT count(DISTINCT data_evento) FROM fe) AS qt_dias_evento)
SELECT *, 1.0 * qt_eventos + 2.0 * qt_votacoes + 0.5 * qt_dias_evento AS score_engajamento FROM c"""

BODY_EVENT_ACTIVITY_SQL = f"""SELECT o.id AS id_orgao, count(DISTINCT e.id) AS qt_eventos,
       count(DISTINCT {_q.date_prefix('e.dataHoraInicio')}) AS qt_dias
FROM raw_events e, unnest(e.orgaos) AS u(o) WHERE o.id IS NOT NULL GROUP BY o.id"""

BODY_BALLOT_ACTIVITY_SQL = f"""WITH {_q.fact_ballots()}
SELECT id_orgao, count(DISTINCT sk_votacao) AS qt_votacoes FROM fb GROUP BY id_orgao"""

ACTIVITY_CALENDAR_SQL = f"""WITH {_q.clean_expenses()}, {_q.fact_events()}, {_q.fact_ballots()},
days AS (SELECT CAST(d AS DATE) AS data FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
e AS (SELECT data_evento AS data, count(DISTINCT id_evento) AS n FROM fe GROUP BY 1),
b AS (SELECT dt_votacao AS data, count(DISTINCT sk_votacao) AS n FROM fb GROUP BY 1),
x AS (SELECT dt_documento AS data, count(*) AS n, sum(vl_liquido) AS v FROM clean GROUP BY 1)
SELECT data, CAST(year(data) * 10000 + month(data) * 100 + day(data) AS INTEGER) AS sk_data,
       CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
       CAST(weekofyear(data) AS INTEGER) AS semana_ano, coalesce(e.n, 0) AS qt_eventos,
       coalesce(b.n, 0) AS qt_votacoes, coalesce(x.n, 0) AS qt_despesas,
       CAST(coalesce(x.v, 0) AS DECIMAL(28,2)) AS vl_despesas
FROM days LEFT JOIN e USING (data) LEFT JOIN b USING (data) LEFT JOIN x USING (data)"""

INGEST_DATE_WINDOW_SQL = f"""SELECT * FROM raw_events WHERE {_q.date_prefix('dataHoraInicio')} >= DATE '2026-01-01'"""

ACTIVITY_MONTHLY_SQL = f"""WITH daily AS ({ACTIVITY_CALENDAR_SQL})
SELECT ano, mes, min(data) AS primeiro_dia, count(*) AS dias, sum(qt_eventos) AS qt_eventos,
       sum(qt_votacoes) AS qt_votacoes, sum(qt_despesas) AS qt_despesas,
       CAST(sum(vl_despesas) AS DECIMAL(38,2)) AS vl_despesas
FROM daily GROUP BY ano, mes"""
