"""Bills from landed list pages, and how the house voted on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribuna.functions.columns import date_prefix, uri_tail_id

BILL_FIELDS = {"id": "bigint", "uri": "string", "siglaTipo": "string", "codTipo": "bigint", "numero": "bigint",
               "ano": "bigint", "ementa": "string"}


def _as_sent(record: str, field: str, kind: str) -> Column:
    """A field of a variant if it was sent with that very type, else null."""
    value = F.try_variant_get(record, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == kind.upper(), F.try_variant_get(record, f"$.{field}", kind))


def clean_bills(pages: DataFrame) -> DataFrame:
    """One row per distinct record of the pages' latest good fetches, with the earliest fetch that holds it."""
    good = pages.where("http_status = 200 and body is not null")
    latest = good.groupBy("url").agg(F.max(F.struct("fetched_at", "body")).alias("latest"))
    records = F.try_variant_get(F.try_parse_json("latest.body"), "$.dados", "array<variant>")
    rows = latest.select("latest.fetched_at", F.explode(records).alias("record"))
    typed = rows.select("fetched_at", *[_as_sent("record", f, kind).alias(f) for f, kind in BILL_FIELDS.items()])
    return typed.groupBy(*BILL_FIELDS).agg(F.min("fetched_at").alias("dt_ingestao"))


def bill_votes(bills: DataFrame, raw_ballots: DataFrame, tallies: DataFrame) -> DataFrame:
    """One row per bill listed or voted on: its ballots, their outcomes and days, and the votes for and against.

    Of a bill's versions the latest names it; of a ballot's loads the latest counts. Ties go to the greatest values.
    """
    name = ["siglaTipo", "numero", "ano"]
    listed = bills.where("id is not null").groupBy("id").agg(F.max(F.struct("dt_ingestao", *name)).alias("latest")).select(
        "id", *[f"latest.{c}" for c in name])
    latest = F.max(F.struct("dt_ingestao", "data", "aprovacao", "uriProposicaoObjeto")).alias("latest")
    ballots = (raw_ballots.groupBy(F.col("id").alias("id_votacao")).agg(latest)
               .select("id_votacao", uri_tail_id("latest.uriProposicaoObjeto").alias("id"), "latest.aprovacao",
                       date_prefix("latest.data").alias("day")).where("id is not null"))
    day = F.col("day")
    voted = ballots.join(tallies.select("id_votacao", "qtd_sim", "qtd_nao"), "id_votacao", "left").groupBy("id").agg(
        F.count("*").alias("qtd_votacoes"), F.count_if(F.col("aprovacao") == 1).alias("qtd_aprovadas"),
        F.count_if(F.col("aprovacao") == 0).alias("qtd_rejeitadas"), F.min(day).alias("dt_primeira"),
        F.max(day).alias("dt_ultima"), F.sum("qtd_sim").alias("votos_sim"), F.sum("qtd_nao").alias("votos_nao"))
    zero = ["qtd_votacoes", "qtd_aprovadas", "qtd_rejeitadas", "votos_sim", "votos_nao"]
    return listed.join(voted, "id", "full").na.fill(0, zero).select(
        "id", *name, "qtd_votacoes", "qtd_aprovadas", "qtd_rejeitadas", "dt_primeira", "dt_ultima", "votos_sim", "votos_nao")
