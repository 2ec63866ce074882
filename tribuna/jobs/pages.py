"""Jobs over landed list pages: following page chains and wrapping records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tribuna.jobs.common import Context
from tribuna.sources import pages as plans


def ingest_linked_pages(spark: SparkSession, tables_dir: str, endpoint: str = "proposicoes", **kw) -> DataFrame:
    """Records of every page chain of the bills list, landed as a snapshot table.

    Urls whose fetches all failed are landed as failure rows, and one ledger
    row records the record count.
    """
    ctx = Context(spark, tables_dir, **kw)
    pages = ctx.table("bill_pages").where(f"endpoint = '{endpoint}'")
    records = plans.chain_records(pages)
    landed = ctx.warehouse.publish(records, f"bronze.{endpoint}", endpoint=endpoint, when=ctx.when)
    ctx.warehouse.publish(plans.failed_urls(pages), f"bronze.{endpoint}_falhas", log=False, when=ctx.when)
    return landed.select("chain_url", "page_position", "item_index", "bill_id", "record_json")


def envelope_bill_records(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.bill_envelopes(Context(spark, tables_dir, **kw).table("bill_pages"))


# Reference SQL (DuckDB, landed tables as views) stating each result independently of the Spark plan.
_USABLE = """usable AS (
  SELECT url, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM bill_pages
    WHERE http_status = 200 AND body IS NOT NULL) WHERE rn = 1),
parsed AS (
  SELECT url, fetched_at, coalesce(from_json(json_extract(body, '$.dados'), '["JSON"]'), []) AS records,
         list_filter(coalesce(from_json(json_extract(body, '$.links'), '[{"rel":"VARCHAR","href":"VARCHAR"}]'), []),
                     lambda l: l.rel = 'next') AS nexts
  FROM usable)"""

ENVELOPE_BILL_RECORDS_SQL = f"""WITH {_USABLE}
SELECT TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id_proposicao, CAST(r AS VARCHAR) AS payload_json,
       fetched_at AS dt_ingestao
FROM parsed, unnest(records) AS t(r)"""

INGEST_LINKED_PAGES_SQL = f"""WITH RECURSIVE {_USABLE},
pages AS (SELECT url, records, CASE WHEN len(nexts) > 0 THEN nexts[len(nexts)].href END AS next FROM parsed),
chain(chain_url, url, page_position, visited) AS (
  SELECT p.url, p.url, 1, [p.url] FROM pages p
  WHERE p.url IN (SELECT DISTINCT url FROM bill_pages WHERE endpoint = 'proposicoes') AND regexp_matches(p.url, 'pagina=1$')
  UNION ALL
  SELECT c.chain_url, p.url, c.page_position + 1, list_append(c.visited, p.url)
  FROM chain c JOIN pages cur ON cur.url = c.url JOIN pages p ON p.url = cur.next
  WHERE NOT list_contains(c.visited, cur.next))
SELECT c.chain_url, CAST(c.page_position AS INTEGER) AS page_position, CAST(t.i - 1 AS INTEGER) AS item_index,
       TRY_CAST(json_extract_string(t.r, '$.id') AS BIGINT) AS bill_id, CAST(t.r AS VARCHAR) AS record_json
FROM chain c JOIN pages p ON p.url = c.url, unnest(p.records) WITH ORDINALITY AS t(r, i)"""
