"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tribuna.jobs import sql_common as _q
from tribuna.jobs.common import Context
from tribuna.plans.quality import consistency_report as plan


def consistency_report(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    return plan(ctx.table("raw_events"), ctx.table("raw_ballots"), ctx.table("raw_members"),
                ctx.table("raw_parties"), ctx.table("raw_caucuses"), ctx.table("expense_envelopes"), ctx.expenses())


# Reference SQL (DuckDB, landed tables as views) stating each result independently of the Spark plan.
CONSISTENCY_REPORT_SQL = f"""WITH {_q.clean_expenses()},
latest AS (SELECT m.* FROM raw_members m JOIN (SELECT id, max(dt_ingestao) AS t FROM raw_members GROUP BY id) x
           ON x.id = m.id AND x.t = m.dt_ingestao)
SELECT 'event_end_before_start' AS "check", (SELECT count(DISTINCT id) FROM raw_events
  WHERE {_q.minutes('dataHoraFim')} < {_q.minutes('dataHoraInicio')}) AS faults
UNION ALL SELECT 'ballot_orphan_event', (SELECT count(DISTINCT id) FROM raw_ballots
  WHERE {_q.uri_id('uriEvento')} IS NOT NULL AND {_q.uri_id('uriEvento')} NOT IN (SELECT id FROM raw_events))
UNION ALL SELECT 'expense_orphan_member', (SELECT count(*) FROM clean
  WHERE id_deputado NOT IN (SELECT id FROM raw_members))
UNION ALL SELECT 'party_acronym_repeated', (SELECT count(*) FROM (SELECT sigla FROM raw_parties GROUP BY sigla
  HAVING count(DISTINCT id) > 1))
UNION ALL SELECT 'caucus_title_conflict', (SELECT count(*) FROM (SELECT id FROM raw_caucuses GROUP BY id
  HAVING count(DISTINCT titulo) > 1))
UNION ALL SELECT 'member_party_conflict', (SELECT count(*) FROM (SELECT id FROM latest GROUP BY id
  HAVING count(DISTINCT siglaPartido) > 1 OR (count(DISTINCT siglaPartido) >= 1 AND count(*) FILTER (WHERE siglaPartido IS NULL) > 0)))
UNION ALL SELECT 'expense_repeated_envelopes', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT id_deputado, payload_json FROM expense_envelopes)) FROM expense_envelopes)"""
