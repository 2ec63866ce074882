"""API fetch jobs: caucus rosters, ballot votes, member expenses and caucus details.

Each job takes the parent keys from a landed table, fetches on the executors,
and lands envelopes and failures as tables before returning the envelopes, so
the requests run once. ``fetch`` is injectable (see ``tribuna.sources.fetch``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribuna.jobs.common import Context
from tribuna.sources import fetch as api
from tribuna.sinks.ledger import ERROR, SUCCESS

def _land(ctx: Context, results: DataFrame, name: str, key: str, key_type: str, endpoint: str) -> DataFrame:
    landed = ctx.warehouse.publish(results, f"bronze.{name}_fetch", log=False, when=ctx.when)
    env = ctx.warehouse.publish(api.envelopes(landed, key, key_type), f"bronze.{name}", endpoint=endpoint,
                                when=ctx.when)
    failed = api.failures(landed).count()
    if failed:
        ctx.warehouse.ledger.append(f"bronze.{name}", endpoint, ERROR, None, f"{failed} requests failed", ctx.when)
    return env


def fetch_child_collections(spark: SparkSession, tables_dir: str, *, base_url: str, fetch=api.http_fetch,
                            rate: float = 5.0, **kw) -> DataFrame:
    """Caucus rosters and ballot votes, one request per distinct caucus and ballot."""
    ctx = Context(spark, tables_dir, **kw)
    rosters = api.fetch_children(ctx.table("raw_caucuses"), "id", base_url + "/frentes/{id}/membros",
                                 rate=rate, timeout=30.0, fetch=fetch)
    votes = api.fetch_children(ctx.table("raw_ballots"), "id", base_url + "/votacoes/{id}/votos",
                               rate=rate, timeout=30.0, fetch=fetch)
    r = _land(ctx, rosters, "frentes_membros", "id_frente", "long", "frentes/{id}/membros")
    v = _land(ctx, votes, "votacoes_votos", "id_votacao", "string", "votacoes/{id}/votos")
    return (r.select(F.lit("membership").alias("collection"), F.col("id_frente").cast("string").alias("parent_key"),
                     "payload_json", "dt_ingestao")
            .unionByName(v.select(F.lit("vote").alias("collection"), F.col("id_votacao").alias("parent_key"),
                                  "payload_json", "dt_ingestao")))


def fetch_paged_expenses(spark: SparkSession, tables_dir: str, *, base_url: str, fetch=api.http_fetch,
                         rate: float = 5.0, **kw) -> DataFrame:
    """Every member's expense pages of 100 items until an empty page or an error; failures kept as rows."""
    ctx = Context(spark, tables_dir, **kw)
    results = api.fetch_children(ctx.table("raw_members"), "id", base_url + "/deputados/{id}/despesas",
                                 paged=True, page_size=100, rate=rate, timeout=60.0, fetch=fetch)
    landed = ctx.warehouse.publish(results, "bronze.deputados_despesas_fetch", log=False, when=ctx.when)
    ctx.warehouse.publish(api.envelopes(landed, "id_deputado", "long"), "bronze.deputados_despesas",
                          endpoint="deputados/{id}/despesas", when=ctx.when)
    return landed


def fetch_caucus_details(spark: SparkSession, tables_dir: str, *, base_url: str, fetch=api.http_fetch,
                         rate: float = 5.0, **kw) -> DataFrame:
    """One detail object per distinct caucus id, keyed by the payload id; failures as rows."""
    ctx = Context(spark, tables_dir, **kw)
    results = api.fetch_children(ctx.table("raw_caucuses"), "id", base_url + "/frentes/{id}", detail=True,
                                 rate=rate, timeout=20.0, fetch=fetch)
    landed = ctx.warehouse.publish(results, "bronze.frentes_detalhes_fetch", log=False, when=ctx.when)
    ctx.warehouse.publish(api.envelopes(landed, "id_frente", "long"), "bronze.frentes_detalhes",
                          endpoint="frentes/{id}", when=ctx.when)
    ctx.warehouse.ledger.append("bronze.frentes_detalhes", "frentes/{id}", SUCCESS,
                                api.envelopes(landed, "id_frente", "long").count(), None, ctx.when)
    return landed
