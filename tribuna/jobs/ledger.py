"""Ledger jobs: append a run, last success per table, and the run history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tribuna.jobs.common import Context
from tribuna.sinks import ledger as plans
from tribuna.sinks.ledger import Ledger
from tribuna.sinks.warehouse import Warehouse


def ledger_append(spark: SparkSession, tables_dir: str, table_name: str = "gold.dim_deputado",
                  endpoint: str | None = None, status: str = "SUCCESS", record_count: int | None = 0,
                  error_message: str | None = None, ledger: Ledger | None = None,
                  when: _dt.datetime | None = None) -> DataFrame:
    """Append one run to a ledger holding the landed runs and return the ledger after it.

    Without ``ledger``, a new ledger in its own folder is created from the
    landed run table, so the result is those runs plus the new one.
    """
    ctx = Context(spark, tables_dir, when=when)
    target = ledger or Warehouse.fresh(spark, "ledger").ledger
    target.create(seed=ctx.table("run_ledger"))
    target.append(table_name, endpoint, status, record_count, error_message, ctx.when)
    return target.read()


def ledger_last_success(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.last_success(Context(spark, tables_dir, **kw).table("run_ledger"))


def ledger_history(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.history(Context(spark, tables_dir, **kw).table("run_ledger"))


# Reference SQL (DuckDB, landed tables as views) stating each result independently of the Spark plan.
LEDGER_LAST_SUCCESS_SQL = """SELECT table_name, max(execution_time) FILTER (WHERE status = 'SUCCESS') AS last_success
FROM run_ledger GROUP BY table_name"""

LEDGER_HISTORY_SQL = "SELECT * FROM run_ledger ORDER BY execution_time DESC"
