"""Fetching child collections from the REST API on the executors.

The parent keys are a DataFrame; they are de-duplicated and spread over tasks,
and each task requests its keys with ``mapInPandas``, pausing between requests
so the whole job stays under ``rate`` requests per second. Failures come back
as rows, never as exceptions, and nothing is capped: every parent is fetched.

The fetch function is injected: ``fetch(url, timeout) -> (status, text)``. The
default uses ``requests``; tests pass a function that reads recorded answers.
Since task retries repeat requests, callers land the result once (write it)
before any further action.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_RESULT = T.StructType([
    T.StructField("parent_key", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("item_index", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload_json", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("dt_ingestao", T.TimestampType()),
])


def http_fetch(url: str, timeout: float) -> tuple[int, str | None]:
    """GET ``url`` as JSON; returns (status, body text or None)."""
    import requests
    resp = requests.get(url, headers={"Accept": "application/json"}, timeout=timeout)
    return resp.status_code, resp.text if resp.ok else None


def _fetch_partitions(url_template: str, paged: bool, page_size: int, pause: float, timeout: float,
                      fetch: Callable[[str, float], tuple[int, str | None]], detail: bool):
    """The per-partition function, built as a closure so it ships by value."""

    columns = [f.name for f in FETCH_RESULT.fields]

    def one_page(key: str, page: int) -> tuple[list[tuple], bool]:
        """Rows of one answer, and whether another page may follow."""
        url = url_template.format(id=key)
        if paged:
            url += ("&" if "?" in url else "?") + f"pagina={page}&itens={page_size}"
        now, status, data = _dt.datetime.now(_dt.timezone.utc), None, None
        try:
            status, text = fetch(url, timeout)
            error = None if status == 200 and text is not None else f"HTTP {status}"
            if error is None:
                data = json.loads(text).get("dados")
                if detail and data is None:
                    error = "bad body: no dados"
        except (ValueError, AttributeError) as exc:
            error = f"bad body: {exc}"
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        if error is not None:
            return [(key, page, None, status, None, error, now)], False
        if detail:
            out_key = str(data.get("id", key)) if isinstance(data, dict) else key
            return [(out_key, page, 0, status, json.dumps(data, ensure_ascii=False), None, now)], False
        items = data or []
        return [(key, page, i, status, json.dumps(item, ensure_ascii=False), None, now)
                for i, item in enumerate(items)], paged and bool(items)

    def run(batches):
        # One frame for each page, so memory does not grow with a task's parents.
        for keys in batches:
            for key in keys["parent_key"].tolist():
                page, more = 1, True
                while more:
                    rows, more = one_page(key, page)
                    yield pd.DataFrame(rows, columns=columns)
                    page += 1
                    time.sleep(pause)
    return run


def fetch_children(keys: DataFrame, key_col: str, url_template: str, *, paged: bool = False, detail: bool = False,
                   page_size: int = 100, rate: float = 5.0, tasks: int | None = None, timeout: float = 30.0,
                   fetch: Callable[[str, float], tuple[int, str | None]] = http_fetch) -> DataFrame:
    """One request (or page chain) per distinct parent key, run on the executors.

    ``paged`` follows pages 1, 2, ... of ``page_size`` items until an empty
    page or an error, keeping earlier pages; ``detail`` expects one object in
    ``dados`` and keys the row by the payload's ``id``. Returns FETCH_RESULT
    rows: items with their payload, and one row per failure.
    """
    spark = keys.sparkSession
    parents = keys.select(F.col(key_col).cast("string").alias("parent_key")).where("parent_key IS NOT NULL").distinct()
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pause = n / rate
    run = _fetch_partitions(url_template, paged, page_size, pause, timeout, fetch, detail)
    return parents.repartition(n, "parent_key").mapInPandas(run, FETCH_RESULT)


def envelopes(results: DataFrame, key_name: str, key_type: str = "string") -> DataFrame:
    """Successful items as envelopes: parent key, payload JSON and fetch time."""
    return (results.where(F.col("error_message").isNull())
            .select(F.col("parent_key").cast(key_type).alias(key_name), "payload_json", "dt_ingestao"))


def failures(results: DataFrame) -> DataFrame:
    return results.where(F.col("error_message").isNotNull())


def date_slices(spark, start: str, end: str, days: int = 7) -> DataFrame:
    """Request windows [slice_start, slice_end] covering start..end, ``days`` long (the last may be shorter).

    The number of slices is fixed by the window, not by the data; each slice
    becomes one request chain, so long windows load in parallel.
    """
    starts = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr(f"INTERVAL {int(days)} DAYS"))
    return (spark.range(1).select(F.explode(starts).alias("slice_start"))
            .select("slice_start", F.least(F.date_add("slice_start", days - 1), F.to_date(F.lit(end)))
                    .alias("slice_end")))


LIST_RESULT = T.StructType([
    T.StructField("request_url", T.StringType()),
    T.StructField("page_position", T.IntegerType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("item_index", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload_json", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("dt_ingestao", T.TimestampType()),
])


def _follow_links(pause: float, timeout: float, fetch):
    def run(batches):
        columns = [f.name for f in LIST_RESULT.fields]
        for requests in batches:
            for first in requests["request_url"].tolist():
                url, position, seen = first, 1, set()
                while url is not None and url not in seen:
                    seen.add(url)
                    now = _dt.datetime.now(_dt.timezone.utc)
                    try:
                        status, text = fetch(url, timeout)
                        body = json.loads(text) if status == 200 and text is not None else None
                        error = None if body is not None else f"HTTP {status}"
                    except Exception as exc:
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    if error is not None:
                        yield pd.DataFrame([(first, position, url, None, status, None, error, now)], columns=columns)
                        break
                    yield pd.DataFrame([(first, position, url, i, status, json.dumps(item, ensure_ascii=False), None, now)
                                        for i, item in enumerate(body.get("dados") or [])], columns=columns)
                    nexts = [link.get("href") for link in (body.get("links") or []) if link.get("rel") == "next"]
                    url = nexts[-1] if nexts else None
                    position += 1
                    time.sleep(pause)
    return run


def fetch_linked_pages(requests: DataFrame, url_col: str = "request_url", *, rate: float = 5.0,
                       tasks: int | None = None, timeout: float = 60.0,
                       fetch: Callable[[str, float], tuple[int, str | None]] = http_fetch) -> DataFrame:
    """Follow each request's chain of 'next' links on the executors, one row per record.

    A chain ends at a page without a 'next' link, at a link back to a page
    already visited, or at a failure, which is returned as a row. Parameters
    belong in the first url only, as later links carry them.
    """
    spark = requests.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    firsts = requests.select(F.col(url_col).alias("request_url")).distinct().repartition(n, "request_url")
    return firsts.mapInPandas(_follow_links(n / rate, timeout, fetch), LIST_RESULT)


def window_requests(spark, base_url: str, endpoint: str, start: str, end: str, days: int = 7,
                    page_size: int = 100) -> DataFrame:
    """First-page request urls for ``endpoint`` over date slices of [start, end]."""
    slices = date_slices(spark, start, end, days)
    url = F.concat(F.lit(f"{base_url}/{endpoint}?dataInicio="), F.col("slice_start").cast("string"),
                   F.lit("&dataFim="), F.col("slice_end").cast("string"),
                   F.lit(f"&ordem=ASC&itens={page_size}&pagina=1"))
    return slices.select(url.alias("request_url"))
