"""Caucus jobs: concentration, diversity, counts, overlap, make-up and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribuna.jobs import sql_common as _q
from tribuna.jobs.common import Context
from tribuna.operators.graph import bipartite_pagerank, connected_components, with_component_sizes
from tribuna.plans import caucuses as plans


def caucus_concentration(spark: SparkSession, tables_dir: str, publish: bool = True, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    mart = plans.caucus_concentration(ctx.bridge())
    return ctx.warehouse.publish(mart, "gold.analytics_frentes", when=ctx.when) if publish else mart


def caucus_diversity(spark: SparkSession, tables_dir: str, publish: bool = True, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    mart = plans.caucus_diversity(ctx.bridge(), ctx.member_attributes())
    return ctx.warehouse.publish(mart, "gold.analytics_frentes_diversidade", when=ctx.when) if publish else mart


def member_caucus_counts(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.member_caucus_counts(Context(spark, tables_dir, **kw).bridge())


def caucus_overlap(spark: SparkSession, tables_dir: str, min_shared: int = 1, **kw) -> DataFrame:
    return plans.caucus_overlap(Context(spark, tables_dir, **kw).bridge(), min_shared)


def caucus_counts_by_name(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.caucus_counts_by_name(Context(spark, tables_dir, **kw).bridge())


def caucus_party_state_makeup(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.caucus_party_state_makeup(Context(spark, tables_dir, **kw).bridge())


def caucus_overlap_components(spark: SparkSession, tables_dir: str, k: int = 10, **kw) -> DataFrame:
    """Clusters of caucuses linked by at least ``k`` shared members."""
    pairs = plans.caucus_overlap(Context(spark, tables_dir, **kw).bridge(), min_shared=k)
    labels = connected_components(pairs, "id_frente_a", "id_frente_b")
    return with_component_sizes(labels, "id_frente")


def member_comembership_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85, tol: float = 1e-10,
                                 **kw) -> DataFrame:
    """PageRank of members in the graph weighted by shared caucuses."""
    bridge = Context(spark, tables_dir, **kw).bridge()
    ranks = bipartite_pagerank(bridge, "id_deputado", "id_frente", damping=damping, tol=tol)
    return ranks.select(F.col("id_deputado").cast("long"), "pagerank")


# Reference SQL (DuckDB, landed tables as views) stating each result independently of the Spark plan.
_BRIDGE = f"WITH {_q.MEMBERS},\n{_q.bridge()}"

CAUCUS_CONCENTRATION_SQL = f"""{_BRIDGE},
d AS (SELECT DISTINCT id_frente, nm_frente, sg_partido, id_deputado FROM bridge),
pp AS (SELECT id_frente, nm_frente, sg_partido, count(id_deputado) AS np FROM d GROUP BY ALL),
s AS (SELECT id_frente, nm_frente, CAST(sum(np * np) AS BIGINT) AS sq, count(sg_partido) AS qp FROM pp GROUP BY ALL),
n AS (SELECT id_frente, nm_frente, count(DISTINCT id_deputado) AS nm FROM d GROUP BY ALL),
j AS (SELECT s.id_frente, s.nm_frente, n.nm, s.qp, {_q.round_half_up('s.sq', 'n.nm * n.nm', 4)} AS idx
      FROM s JOIN n ON s.id_frente IS NOT DISTINCT FROM n.id_frente AND s.nm_frente IS NOT DISTINCT FROM n.nm_frente)
SELECT id_frente, nm_frente, nm AS qtd_deputados, qp AS qtd_partidos, idx AS indice_herfindahl,
       CASE WHEN idx >= 0.25 THEN 'Baixa diversidade' WHEN idx >= 0.15 THEN 'Diversidade moderada'
            ELSE 'Alta diversidade' END AS classificacao_diversidade
FROM j"""

CAUCUS_DIVERSITY_SQL = f"""{_BRIDGE},
e AS (SELECT DISTINCT id_frente, id_deputado FROM bridge WHERE id_frente IS NOT NULL AND id_deputado IS NOT NULL),
pp AS (SELECT e.id_frente, m.sigla_partido, count(*) AS np FROM e JOIN members m USING (id_deputado) GROUP BY ALL),
pc AS (SELECT id_frente, CAST(sum(np) AS BIGINT) AS qd, count(sigla_partido) AS qp, CAST(sum(np * np) AS BIGINT) AS sq
       FROM pp GROUP BY id_frente),
names AS (SELECT id_frente, max(nm_frente) AS nm_frente FROM bridge GROUP BY id_frente)
SELECT id_frente, nm_frente, qd AS qtd_deputados, qp AS qtd_partidos, sq::DOUBLE / (qd * qd)::DOUBLE AS indice_hhi,
       CASE WHEN sq::DOUBLE / (qd * qd)::DOUBLE >= 0.25 THEN 'BAIXA'
            WHEN sq::DOUBLE / (qd * qd)::DOUBLE >= 0.15 THEN 'MEDIA' ELSE 'ALTA' END AS nivel_diversidade
FROM pc LEFT JOIN names USING (id_frente)"""

MEMBER_CAUCUS_COUNTS_SQL = f"""{_BRIDGE}
SELECT id_deputado, nm_deputado, sg_partido, sg_uf, count(DISTINCT id_frente) AS qtd_frentes FROM bridge GROUP BY ALL"""

CAUCUS_OVERLAP_SQL = f"""{_BRIDGE},
e AS (SELECT DISTINCT id_frente, id_deputado FROM bridge WHERE id_frente IS NOT NULL AND id_deputado IS NOT NULL),
names AS (SELECT id_frente, max(nm_frente) AS nm_frente FROM bridge GROUP BY id_frente)
SELECT a.id_frente AS id_frente_a, na.nm_frente AS nm_frente_a, b.id_frente AS id_frente_b, nb.nm_frente AS nm_frente_b,
       count(*) AS qtd_deputados_comuns
FROM e a JOIN e b ON a.id_deputado = b.id_deputado AND a.id_frente < b.id_frente
LEFT JOIN names na ON na.id_frente = a.id_frente LEFT JOIN names nb ON nb.id_frente = b.id_frente
GROUP BY ALL"""

CAUCUS_COUNTS_BY_NAME_SQL = f"""{_BRIDGE}
SELECT nm_deputado, count(DISTINCT id_frente) AS qtd_frentes FROM bridge GROUP BY nm_deputado"""

CAUCUS_PARTY_STATE_MAKEUP_SQL = f"""{_BRIDGE},
t AS (SELECT id_frente, count(DISTINCT id_deputado) AS total FROM bridge GROUP BY id_frente)
SELECT b.id_frente, sg_partido, sg_uf, count(DISTINCT id_deputado) AS qtd_deputados,
       CASE WHEN any_value(t.total) > 0 THEN count(DISTINCT id_deputado)::DOUBLE / any_value(t.total) END AS share
FROM bridge b LEFT JOIN t ON t.id_frente IS NOT DISTINCT FROM b.id_frente
GROUP BY b.id_frente, sg_partido, sg_uf"""
