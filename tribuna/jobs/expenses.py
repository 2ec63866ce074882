"""Expense jobs: typed expenses, the expense fact and its marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribuna.functions.columns import stamp
from tribuna.jobs import sql_common as _q
from tribuna.jobs.common import Context
from tribuna.plans import clean, expenses as plans
from tribuna.sinks.warehouse import EMPTY_SKIP

TYPED_EXPENSES = "silver.deputados_despesas"


def clean_expenses(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Type and de-duplicate expense envelopes, then publish the typed table.

    An empty input stops the step without writing; the ledger records the
    output count.
    """
    ctx = Context(spark, tables_dir, **kw)
    typed = ctx.expenses().withColumn("dt_processamento", stamp(ctx.when))
    return ctx.warehouse.publish(typed, TYPED_EXPENSES, empty_policy=EMPTY_SKIP, endpoint="deputados/{id}/despesas",
                                 when=ctx.when)


def fact_expenses(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The expense fact with member, party and month keys, published by accounting month."""
    ctx = Context(spark, tables_dir, **kw)
    return ctx.warehouse.publish(ctx.fact_expenses(keyed=True), "gold.fato_despesas",
                                 partition_by=["dt_referencia"], when=ctx.when)


def expense_zscores(spark: SparkSession, tables_dir: str, threshold: float = 3.0, **kw) -> DataFrame:
    return plans.expense_zscores(Context(spark, tables_dir, **kw).fact_expenses(), threshold)


def member_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.0, publish: bool = True,
                     **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    mart = plans.member_anomalies(ctx.fact_expenses(), ctx.member_attributes(), threshold)
    return ctx.warehouse.publish(mart, "gold.analytics_despesas_anomalias", when=ctx.when) if publish else mart


def category_state_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.0, publish: bool = True,
                             **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    mart = plans.category_state_anomalies(ctx.fact_expenses(), threshold)
    return ctx.warehouse.publish(mart, "gold.analytics_despesas_categoria_uf", when=ctx.when) if publish else mart


def supplier_ranking(spark: SparkSession, tables_dir: str, publish: bool = True, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    mart = plans.supplier_ranking(ctx.fact_expenses())
    return ctx.warehouse.publish(mart, "gold.analytics_ceap_fornecedores", when=ctx.when) if publish else mart


def party_monthly_spend(spark: SparkSession, tables_dir: str, publish: bool = True, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    mart = plans.party_monthly_spend(ctx.fact_expenses())
    return ctx.warehouse.publish(mart, "gold.analytics_ceap_mensal_partido", when=ctx.when) if publish else mart


def category_spend(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.category_spend(Context(spark, tables_dir, **kw).fact_expenses())


def member_monthly_spend(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.member_monthly_spend(Context(spark, tables_dir, **kw).expenses())


def expense_lookup(spark: SparkSession, tables_dir: str, member_id: int | None = None,
                   document_code: str | None = None, **kw) -> DataFrame:
    """Cleaned expenses of one member and document code (at most 100 rows).

    Without arguments it looks up the pair of the first expense in
    (member, code) order, which exists in any non-empty table.
    """
    exp = Context(spark, tables_dir, **kw).expenses()
    if member_id is None or document_code is None:
        first = (exp.where(F.col("cod_documento").isNotNull())
                 .select("id_deputado", "cod_documento").orderBy("id_deputado", "cod_documento").first())
        if first is None:
            return exp.limit(0)
        member_id, document_code = first["id_deputado"], first["cod_documento"]
    return clean.expense_lookup(exp, member_id, document_code)


def supplier_name_resolution(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.supplier_name_resolution(Context(spark, tables_dir, **kw).expenses())


def duplicate_expense_claims(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.duplicate_expense_claims(Context(spark, tables_dir, **kw).expenses())


def supplier_member_concentration(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.supplier_member_concentration(Context(spark, tables_dir, **kw).expenses())


def approx_distinct_suppliers(spark: SparkSession, tables_dir: str, rsd: float = 0.02, **kw) -> DataFrame:
    """Estimated distinct supplier tax ids paid per (party, year); small groups exact."""
    from tribuna.operators.sketch import approx_distinct
    keyed = plans.with_supplier_key(Context(spark, tables_dir, **kw).fact_expenses()) \
        .where(F.col("nr_documento_fornecedor").isNotNull())
    est = approx_distinct(keyed, ["sg_partido", "ano"], "nr_documento_fornecedor", rsd)
    return est.select("sg_partido", "ano", F.col("_n").cast("long").alias("fornecedores_aprox"))


def expense_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000, **kw) -> DataFrame:
    """Median, 90th and 99th percentile of net amounts per category (exact under 100 rows)."""
    from tribuna.operators.sketch import approx_quantiles
    exp = Context(spark, tables_dir, **kw).expenses().where(F.col("vl_liquido").isNotNull())
    q = approx_quantiles(exp, ["tipo_despesa"], "vl_liquido", [0.5, 0.9, 0.99], accuracy)
    return q.select("tipo_despesa", "qtd", *[F.col(f"_p{i}").cast("decimal(18,2)").alias(n)
                                             for i, n in enumerate(["p50", "p90", "p99"])])


def frequent_suppliers(spark: SparkSession, tables_dir: str, min_share: float = 0.01, **kw) -> DataFrame:
    """Supplier tax ids holding at least ``min_share`` of all expense rows."""
    from tribuna.operators.sketch import heavy_hitters
    keyed = plans.with_supplier_key(Context(spark, tables_dir, **kw).expenses())
    hh = heavy_hitters(keyed, "nr_documento_fornecedor", min_share)
    return hh.select("nr_documento_fornecedor", F.col("qtd").alias("qtd_aprox"), F.col("share").alias("share_aprox"))


def stratified_expense_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42,
                              **kw) -> DataFrame:
    """A reproducible audit sample: each expense kept with probability ``fraction``, in every category alike."""
    from tribuna.operators.sketch import bernoulli_sample
    return bernoulli_sample(Context(spark, tables_dir, **kw).expenses(), fraction, seed)


def supplier_sharing_components(spark: SparkSession, tables_dir: str, max_members: int = 20, k: int = 3,
                                **kw) -> DataFrame:
    """Clusters of members linked by sharing at least ``k`` uncommon suppliers.

    Suppliers paid by more than ``max_members`` members are ignored, so each
    remaining supplier yields at most max_members^2 / 2 member pairs.
    """
    from tribuna.operators.graph import connected_components, with_component_sizes
    keyed = plans.with_supplier_key(Context(spark, tables_dir, **kw).expenses()) \
        .where(F.col("nr_documento_fornecedor").isNotNull()) \
        .select("nr_documento_fornecedor", "id_deputado").distinct()
    sizes = keyed.groupBy("nr_documento_fornecedor").agg(F.count(F.lit(1)).alias("_m"))
    uncommon = keyed.join(sizes.where(F.col("_m") <= max_members).select("nr_documento_fornecedor"),
                          "nr_documento_fornecedor", "left_semi")
    a = uncommon.withColumnRenamed("id_deputado", "a")
    b = uncommon.withColumnRenamed("id_deputado", "b")
    links = (a.join(b, "nr_documento_fornecedor").where(F.col("a") < F.col("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("_shared")).where(F.col("_shared") >= k))
    return with_component_sizes(connected_components(links, "a", "b"), "id_deputado")


# Reference SQL (DuckDB, landed tables as views) stating each result independently of the Spark plan.

_FACT_PRELUDE = f"WITH {_q.clean_expenses()},\n{_q.MEMBERS},\n{_q.FACT}"

EXPENSE_ZSCORES_SQL = f"""{_FACT_PRELUDE},
scored AS ({_q.zscored('fact', ['id_deputado'])})
SELECT id_deputado, cod_documento, num_documento, dt_documento, nm_fornecedor, tipo_despesa, sigla_uf, vl_liquido,
       zscore, CAST(flag_anomalia AS INTEGER) AS flag_anomalia FROM scored"""

MEMBER_ANOMALIES_SQL = f"""{_FACT_PRELUDE},
scored AS ({_q.zscored('fact', ['id_deputado'])}),
per AS (SELECT id_deputado, count(*) AS qtd_despesas, CAST(sum(vl_liquido) AS DECIMAL(28,2)) AS total_gasto,
               CAST(sum(flag_anomalia) AS BIGINT) AS qtd_anomalias, round(avg(zscore), 6) AS zscore_medio,
               avg(abs(zscore)) AS zscore_abs_medio, max(abs(zscore)) AS zscore_abs_max
        FROM scored GROUP BY id_deputado)
SELECT p.id_deputado, m.sigla_partido AS sg_partido, m.sigla_uf, qtd_despesas, total_gasto, qtd_anomalias,
       zscore_medio, round(qtd_anomalias * abs(zscore_medio), 6) AS score_anomalia, zscore_abs_medio, zscore_abs_max,
       qtd_anomalias * zscore_abs_medio AS score_abs
FROM per p LEFT JOIN members m USING (id_deputado)"""

CATEGORY_STATE_ANOMALIES_SQL = f"""{_FACT_PRELUDE},
scored AS ({_q.zscored('fact', ['tipo_despesa', 'sigla_uf'])})
SELECT tipo_despesa, sigla_uf, count(*) AS qtd_despesas, CAST(sum(flag_anomalia) AS BIGINT) AS qtd_anomalias,
       round(avg(zscore), 6) AS score_medio, avg(abs(zscore)) AS zscore_abs_medio
FROM scored GROUP BY tipo_despesa, sigla_uf"""

SUPPLIER_RANKING_SQL = f"""{_FACT_PRELUDE}
SELECT nm_fornecedor, count(*) AS qtd, CAST(sum(vl_liquido) AS DECIMAL(28,2)) AS total,
       sum(vl_liquido)::DOUBLE / count(vl_liquido) AS ticket_medio,
       count(*) * (sum(vl_liquido)::DOUBLE / count(vl_liquido)) AS score_suspeita
FROM fact GROUP BY nm_fornecedor"""

PARTY_MONTHLY_SPEND_SQL = f"""{_FACT_PRELUDE}
SELECT sg_partido, ano, mes, CAST(sum(vl_liquido) AS DECIMAL(28,2)) AS total_gasto, count(*) AS qtd_despesas,
       sum(vl_liquido)::DOUBLE / count(vl_liquido) AS ticket_medio
FROM fact GROUP BY sg_partido, ano, mes"""

CATEGORY_SPEND_SQL = f"""{_FACT_PRELUDE}
SELECT tipo_despesa, CAST(sum(vl_liquido) AS DECIMAL(28,2)) AS vl_total FROM fact GROUP BY tipo_despesa"""

MEMBER_MONTHLY_SPEND_SQL = f"""WITH {_q.clean_expenses()}
SELECT id_deputado, ano, mes, count(*) AS qtd_despesas, CAST(sum(vl_liquido) AS DECIMAL(28,2)) AS vl_liquido_total,
       CAST(sum(vl_glosa) AS DECIMAL(28,2)) AS vl_glosa_total
FROM clean GROUP BY id_deputado, ano, mes"""

EXPENSE_LOOKUP_SQL = f"""WITH {_q.clean_expenses()},
pick AS (SELECT id_deputado, cod_documento FROM clean WHERE cod_documento IS NOT NULL
         ORDER BY id_deputado, cod_documento LIMIT 1)
SELECT c.* FROM clean c JOIN pick p ON c.id_deputado = p.id_deputado AND c.cod_documento = p.cod_documento
LIMIT 100"""

SUPPLIER_NAME_RESOLUTION_SQL = f"""WITH {_q.clean_expenses()},
keyed AS (SELECT {_q.supplier_key('nr_cnpj_cpf')} AS k, nm_fornecedor,
                 upper(strip_accents(trim(regexp_replace(nm_fornecedor, '\\s+', ' ', 'g')))) AS norm FROM clean),
named AS (SELECT k, norm, count(*) AS n FROM keyed WHERE k IS NOT NULL AND norm IS NOT NULL GROUP BY k, norm),
canon AS (SELECT k, norm FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, norm ASC) AS rn
                               FROM named) WHERE rn = 1)
SELECT g.k AS nr_documento_fornecedor, qtd_despesas, qtd_variantes, qtd_normalizados, c.norm AS nome_canonico
FROM (SELECT k, count(*) AS qtd_despesas, count(DISTINCT nm_fornecedor) AS qtd_variantes,
             count(DISTINCT norm) AS qtd_normalizados FROM keyed WHERE k IS NOT NULL GROUP BY k) g
LEFT JOIN canon c USING (k)"""

DUPLICATE_EXPENSE_CLAIMS_SQL = f"""WITH {_q.clean_expenses()},
keyed AS (SELECT id_deputado, {_q.supplier_key('nr_cnpj_cpf')} AS k, num_documento, dt_documento, vl_liquido,
                 cod_documento FROM clean)
SELECT id_deputado, k AS nr_documento_fornecedor, num_documento, dt_documento, vl_liquido,
       count(DISTINCT cod_documento) AS qtd_codigos, list_sort(list(DISTINCT cod_documento)) AS codigos
FROM keyed
WHERE id_deputado IS NOT NULL AND k IS NOT NULL AND num_documento IS NOT NULL AND dt_documento IS NOT NULL
  AND vl_liquido IS NOT NULL AND trim(num_documento) <> 'S/N'
GROUP BY ALL HAVING count(DISTINCT cod_documento) >= 2"""

SUPPLIER_MEMBER_CONCENTRATION_SQL = f"""WITH {_q.clean_expenses()},
per AS (SELECT {_q.supplier_key('nr_cnpj_cpf')} AS k, id_deputado, sum(vl_liquido) AS s FROM clean
        WHERE vl_liquido IS NOT NULL AND {_q.supplier_key('nr_cnpj_cpf')} IS NOT NULL GROUP BY ALL),
top AS (SELECT k, id_deputado, s FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY s DESC, id_deputado)
                                       AS rn FROM per) WHERE rn = 1)
SELECT t.k AS nr_documento_fornecedor, count(*) AS qtd_deputados, CAST(sum(p.s) AS DECIMAL(28,2)) AS total,
       any_value(t.id_deputado) AS id_deputado_top,
       CASE WHEN sum(p.s) > 0 THEN any_value(t.s)::DOUBLE / sum(p.s)::DOUBLE END AS share_top
FROM per p JOIN top t USING (k) GROUP BY t.k"""

FREQUENT_SUPPLIERS_SQL = f"""WITH {_q.clean_expenses()},
keyed AS (SELECT {_q.supplier_key('nr_cnpj_cpf')} AS k FROM clean),
total AS (SELECT count(*) AS n FROM keyed)
SELECT k AS nr_documento_fornecedor, count(*) AS qtd_aprox, count(*) / any_value(total.n) AS share_aprox
FROM keyed, total WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 0.01 * any_value(total.n)"""

# Typed expenses and the expense fact, without the run-time stamps.
CLEAN_EXPENSES_SQL = f"WITH {_q.clean_expenses()} SELECT * FROM clean"

FACT_EXPENSES_SQL = f"""{_FACT_PRELUDE},
keys AS (SELECT id_deputado, CAST(row_number() OVER (ORDER BY id_deputado) AS INTEGER) AS sk_deputado FROM members)
SELECT f.{_q.EXPENSE_IDENTITY.replace(', ', ', f.')}, f.dt_ingestao, k.sk_deputado, f.sg_partido, f.sigla_uf,
       f.id_partido, f.dt_referencia,
       CASE WHEN year(f.dt_referencia) BETWEEN 2010 AND 2035
            THEN CAST(year(f.dt_referencia) * 10000 + month(f.dt_referencia) * 100 + 1 AS INTEGER) END AS sk_data
FROM fact f LEFT JOIN keys k USING (id_deputado)"""
