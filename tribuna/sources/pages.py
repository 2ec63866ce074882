"""Landed pages of a paginated list endpoint.

A page body is ``{"dados": [records], "links": [{"rel", "href"}]}``. Fetches
are landed as rows (url, status, fetch time, body); a page may be fetched
several times and a fetch may fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tribuna.functions.schemas import JSON_OPTIONS, LINK
from tribuna.session import ensure_checkpoint_dir

PAGE_BODY = T.StructType([
    T.StructField("dados", T.ArrayType(T.StringType())),
    T.StructField("links", T.ArrayType(LINK)),
])


def usable_pages(pages: DataFrame) -> DataFrame:
    """Per url, the latest fetch with status 200 and a body, parsed.

    Returns url, fetched_at, records (each record as its JSON text; a missing
    or null ``dados`` is empty) and next (href of the last 'next' link).
    """
    ok = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    latest = ok.groupBy("url").agg(F.max_by(F.struct("fetched_at", "body"), F.col("fetched_at")).alias("_f"))
    body = F.from_json(F.col("_f.body"), PAGE_BODY, JSON_OPTIONS)
    parsed = latest.select("url", F.col("_f.fetched_at").alias("fetched_at"), body.alias("_b"))
    nexts = F.filter(F.coalesce(F.col("_b.links"), F.array().cast(T.ArrayType(LINK))), lambda l: l["rel"] == "next")
    return parsed.select(
        "url", "fetched_at",
        F.coalesce(F.col("_b.dados"), F.array().cast(T.ArrayType(T.StringType()))).alias("records"),
        F.when(F.size(nexts) > 0, F.element_at(nexts, -1)["href"]).alias("next"))


def record_rows(pages: DataFrame) -> DataFrame:
    """One row per record of each page: position in the page, record id and JSON text."""
    return pages.select("*", F.posexplode("records").alias("item_index", "record_json")) \
        .withColumn("bill_id", F.get_json_object("record_json", "$.id").try_cast("long"))


def walk_chains(pages: DataFrame, start_pattern: str = r"pagina=1$") -> DataFrame:
    """Follow 'next' links from every first page; returns chain_url, url, page_position.

    A chain stops at a url without a usable fetch, without a 'next' link, or
    at a url it already visited. Links are doubled: after k rounds they lead
    2^k pages on, and every page found so far finds the one that far behind it,
    so a chain of L pages takes about log2(L) rounds and rows never grow. The
    driver reads one count per round.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    usable = usable_pages(pages).select("url", "next").checkpoint()
    links = usable.join(usable.select(F.col("url").alias("next")), "next").select("url", "next")
    visits = usable.where(F.col("url").rlike(start_pattern)).select(
        F.col("url").alias("chain_url"), "url", F.lit(1).alias("page_position"))
    known, distance = 0, 1
    while (found := (visits := visits.checkpoint()).count()) > known:
        links = links.checkpoint()
        further = visits.join(links, "url").select("chain_url", F.col("next").alias("url"), F.col("page_position") + distance)
        # A link back to an earlier page finds pages again, always at a later position.
        visits = visits.union(further).groupBy("chain_url", "url").agg(F.min("page_position").alias("page_position"))
        links = links.join(links.select(F.col("url").alias("next"), F.col("next").alias("beyond")), "next").select(
            "url", F.col("beyond").alias("next"))
        known, distance = found, 2 * distance
    return visits


def chain_records(pages: DataFrame) -> DataFrame:
    """Records of every page visited by a chain, with chain, page position and item index."""
    visits = walk_chains(pages)
    rows = record_rows(usable_pages(pages))
    return (visits.join(rows, "url", "inner")
            .select("chain_url", F.col("page_position").cast("int"), F.col("item_index").cast("int"), "bill_id",
                    "record_json", "fetched_at"))


def failed_urls(pages: DataFrame) -> DataFrame:
    """Urls none of whose fetches succeeded, with attempts and the last status."""
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    return (pages.groupBy("url").agg(F.count_if(ok).alias("_ok"), F.count(F.lit(1)).alias("attempts"),
                                     F.max_by("http_status", "fetched_at").alias("last_status"),
                                     F.max("fetched_at").alias("last_fetched_at"))
            .where(F.col("_ok") == 0).drop("_ok"))


def bill_envelopes(pages: DataFrame) -> DataFrame:
    """Each record of every usable page as an envelope: bill id, record JSON text, fetch time."""
    rows = record_rows(usable_pages(pages))
    return rows.select(F.col("bill_id").alias("id_proposicao"), F.col("record_json").alias("payload_json"),
                       F.col("fetched_at").alias("dt_ingestao"))
