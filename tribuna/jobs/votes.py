"""Voting jobs: alignment, tallies, party lines, similarity, blocs and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribuna.functions.columns import date_prefix, uri_tail_id
from tribuna.jobs import sql_common as _q
from tribuna.jobs.common import Context
from tribuna.plans import clean, votes as plans


def vote_alignment(spark: SparkSession, tables_dir: str, publish: bool = True, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    mart = plans.vote_alignment(clean.typed_votes(ctx.table("vote_envelopes")), ctx.bridge())
    return ctx.warehouse.publish(mart, "gold.analytics_alinhamento_votacoes", when=ctx.when) if publish else mart


def _latest(ctx: Context) -> DataFrame:
    return clean.latest_votes(ctx.table("vote_envelopes"))


def ballot_vote_tally(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.ballot_vote_tally(_latest(Context(spark, tables_dir, **kw)))


def party_line_agreement(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.party_line_agreement(_latest(Context(spark, tables_dir, **kw)))


def member_voting_activity(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return plans.member_voting_activity(_latest(Context(spark, tables_dir, **kw)))


def member_vote_similarity_topk(spark: SparkSession, tables_dir: str, k: int = 10, min_shared: int = 20,
                                **kw) -> DataFrame:
    return plans.member_vote_similarity_topk(_latest(Context(spark, tables_dir, **kw)), k, min_shared)


def voting_blocs(spark: SparkSession, tables_dir: str, min_agreement: float = 0.9, min_shared: int = 20,
                 **kw) -> DataFrame:
    return plans.voting_blocs(_latest(Context(spark, tables_dir, **kw)), min_agreement, min_shared)


def member_participation_score(spark: SparkSession, tables_dir: str, sitting_weight: float = 1.0,
                               ballot_weight: float = 2.0, day_weight: float = 0.5, **kw) -> DataFrame:
    """Per member: sittings attended, ballots voted and active days, with a weighted score.

    A member takes part in a sitting by voting in a ballot held in it (the
    ballot's event URI); being on its attendance list isn't enough. Active
    days are the distinct days of those sittings and of the member's votes.
    Weights follow the house engagement score.
    """
    ctx = Context(spark, tables_dir, **kw)
    voted = _latest(ctx).where(F.col("tipo_voto").isNotNull())
    ballots = ctx.table("raw_ballots").select(F.col("id").alias("id_votacao"),
                                              uri_tail_id("uriEvento").alias("id_evento")).distinct()
    events = ctx.table("raw_events").select(F.col("id").alias("id_evento"),
                                            date_prefix("dataHoraInicio").alias("_event_day")) \
        .groupBy("id_evento").agg(F.min("_event_day").alias("_event_day"))
    rows = (voted.join(ballots, "id_votacao", "left").join(events, "id_evento", "left")
            .withColumn("_vote_day", date_prefix("dt_registro")))
    days = F.array_compact(F.array("_vote_day", "_event_day"))
    per = rows.select("id_deputado", "id_votacao", "id_evento", F.explode_outer(days).alias("_day")) \
        .groupBy("id_deputado").agg(
            F.count_distinct("id_evento").alias("qtd_sessoes"), F.count_distinct("id_votacao").alias("qtd_votacoes"),
            F.count_distinct("_day").alias("qtd_dias_ativos"))
    return per.withColumn("score_participacao", sitting_weight * F.col("qtd_sessoes") +
                          ballot_weight * F.col("qtd_votacoes") + day_weight * F.col("qtd_dias_ativos"))


# Reference SQL (DuckDB, landed tables as views) stating each result independently of the Spark plan.
VOTE_ALIGNMENT_SQL = f"""WITH {_q.MEMBERS},
{_q.bridge()},
{_q.typed_votes()},
r AS (SELECT v.id_votacao, v.id_deputado, v.tipo_voto, b.id_frente
      FROM typed_votes v JOIN bridge b ON b.id_deputado = v.id_deputado
      WHERE v.id_votacao IS NOT NULL AND v.id_deputado IS NOT NULL AND b.id_frente IS NOT NULL),
pairs AS (SELECT a.id_frente, count(*) AS compared,
                 count(*) FILTER (WHERE a.tipo_voto = b.tipo_voto) AS equal
          FROM r a JOIN r b ON a.id_frente = b.id_frente AND a.id_votacao = b.id_votacao
                           AND a.id_deputado < b.id_deputado
          GROUP BY a.id_frente),
names AS (SELECT id_frente, max(nm_frente) AS nm_frente FROM bridge GROUP BY id_frente)
SELECT id_frente, nm_frente, votos_iguais, votos_comparados, percentual_alinhamento,
       CASE WHEN percentual_alinhamento >= 80 THEN 'Alto alinhamento'
            WHEN percentual_alinhamento >= 60 THEN 'Médio alinhamento' ELSE 'Baixo alinhamento' END
         AS classificacao_alinhamento
FROM (SELECT p.id_frente, n.nm_frente, equal AS votos_iguais, compared AS votos_comparados,
             {_q.round_half_up('equal * 100', 'compared', 2)} AS percentual_alinhamento
      FROM pairs p LEFT JOIN names n USING (id_frente) WHERE compared > 0)"""

BALLOT_VOTE_TALLY_SQL = f"""WITH {_q.latest_votes()}
SELECT id_votacao,
  count(*) FILTER (WHERE tipo_voto = 'Sim') AS qtd_sim, count(*) FILTER (WHERE tipo_voto = 'Não') AS qtd_nao,
  count(*) FILTER (WHERE tipo_voto = 'Abstenção') AS qtd_abstencao,
  count(*) FILTER (WHERE tipo_voto = 'Obstrução') AS qtd_obstrucao,
  count(*) FILTER (WHERE tipo_voto = 'Artigo 17') AS qtd_artigo17,
  count(*) FILTER (WHERE tipo_voto NOT IN ('Sim', 'Não', 'Abstenção', 'Obstrução', 'Artigo 17')) AS qtd_outros,
  count(*) FILTER (WHERE tipo_voto IS NULL) AS qtd_nulo, count(*) AS qtd_total
FROM latest GROUP BY id_votacao"""

PARTY_LINE_AGREEMENT_SQL = f"""WITH {_q.latest_votes()},
lines AS (SELECT id_votacao, sigla_partido,
                 CASE WHEN count(*) FILTER (WHERE tipo_voto = 'Sim') > count(*) FILTER (WHERE tipo_voto = 'Não')
                      THEN 'Sim' ELSE 'Não' END AS line
          FROM latest WHERE sigla_partido IS NOT NULL GROUP BY ALL
          HAVING count(*) FILTER (WHERE tipo_voto = 'Sim') <> count(*) FILTER (WHERE tipo_voto = 'Não')),
per AS (SELECT l.id_deputado, l.sigla_partido, count(*) AS votos_com_linha,
               count(*) FILTER (WHERE l.tipo_voto = p.line) AS votos_alinhados
        FROM latest l JOIN lines p ON p.id_votacao = l.id_votacao AND p.sigla_partido = l.sigla_partido
        WHERE l.tipo_voto IN ('Sim', 'Não') GROUP BY ALL)
SELECT *, {_q.round_half_up('votos_alinhados * 100', 'votos_com_linha', 2)} AS percentual FROM per"""

MEMBER_VOTING_ACTIVITY_SQL = f"""WITH {_q.latest_votes()}
SELECT id_deputado, count(*) AS qtd_votacoes,
       count(DISTINCT CASE WHEN regexp_matches(dt_registro, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN substr(dt_registro, 1, 10) END)
         AS qtd_dias,
       2.0 * count(*) + 0.5 * count(DISTINCT CASE WHEN regexp_matches(dt_registro, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
                                                THEN substr(dt_registro, 1, 10) END) AS score
FROM latest WHERE tipo_voto IS NOT NULL GROUP BY id_deputado"""

MEMBER_VOTE_SIMILARITY_TOPK_SQL = f"""WITH {_q.latest_votes()},
v AS (SELECT id_votacao, id_deputado, tipo_voto FROM latest WHERE tipo_voto IS NOT NULL),
p AS (SELECT a.id_deputado AS a, b.id_deputado AS b, count(*) AS shared,
             count(*) FILTER (WHERE a.tipo_voto = b.tipo_voto) AS equal
      FROM v a JOIN v b ON a.id_votacao = b.id_votacao AND a.id_deputado <> b.id_deputado
      GROUP BY ALL HAVING count(*) >= 20),
r AS (SELECT *, equal::DOUBLE / shared::DOUBLE AS agreement,
             row_number() OVER (PARTITION BY a ORDER BY equal::DOUBLE / shared::DOUBLE DESC, shared DESC, b ASC) AS rk
      FROM p)
SELECT a AS id_deputado, CAST(rk AS INTEGER) AS rank, b AS id_deputado_par, shared, agreement FROM r WHERE rk <= 10"""

TYPED_VOTES_SQL = f"""WITH {_q.typed_votes()} SELECT * FROM typed_votes"""

MEMBER_PARTICIPATION_SCORE_SQL = f"""WITH {_q.latest_votes()},
b AS (SELECT DISTINCT id AS id_votacao, {_q.uri_id('uriEvento')} AS id_evento FROM raw_ballots),
e AS (SELECT id AS id_evento, min({_q.date_prefix('dataHoraInicio')}) AS event_day FROM raw_events GROUP BY id),
r AS (SELECT l.id_deputado, l.id_votacao, b.id_evento, e.event_day,
             {_q.date_prefix('l.dt_registro')} AS vote_day
      FROM latest l LEFT JOIN b USING (id_votacao) LEFT JOIN e USING (id_evento) WHERE l.tipo_voto IS NOT NULL),
days AS (SELECT id_deputado, vote_day AS d FROM r UNION ALL SELECT id_deputado, event_day FROM r)
SELECT p.id_deputado, p.qtd_sessoes, p.qtd_votacoes, coalesce(a.n, 0) AS qtd_dias_ativos,
       1.0 * p.qtd_sessoes + 2.0 * p.qtd_votacoes + 0.5 * coalesce(a.n, 0) AS score_participacao
FROM (SELECT id_deputado, count(DISTINCT id_evento) AS qtd_sessoes, count(DISTINCT id_votacao) AS qtd_votacoes
      FROM r GROUP BY id_deputado) p
LEFT JOIN (SELECT id_deputado, count(DISTINCT d) AS n FROM days GROUP BY id_deputado) a USING (id_deputado)"""
