"""Cleaning and model-building jobs: cleaned tables, dimensions, facts and bridges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribuna.jobs import sql_common as _q
from tribuna.jobs.common import Context
from tribuna.operators.layout import compacted, files_of, packed_reads, zordered
from tribuna.plans import clean, dimensions, facts
from tribuna.sinks.warehouse import EMPTY_LOG, EMPTY_SKIP


def clean_entity_events(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Flatten raw sittings (nested values as JSON text), drop whole-row repeats, publish."""
    ctx = Context(spark, tables_dir, **kw)
    cleaned = clean.clean_entity(ctx.table("raw_events"), ctx.when)
    return ctx.warehouse.publish(cleaned, "silver.eventos", empty_policy=EMPTY_LOG, endpoint="eventos", when=ctx.when)


def clean_membership_envelopes(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    cleaned = clean.clean_envelopes(ctx.table("membership_envelopes"), ctx.when)
    return ctx.warehouse.publish(cleaned, "silver.frentes_membros", empty_policy=EMPTY_SKIP,
                                 endpoint="frentes/{id}/membros", when=ctx.when)


def clean_vote_envelopes(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    cleaned = clean.clean_envelopes(ctx.table("vote_envelopes"), ctx.when)
    return ctx.warehouse.publish(cleaned, "silver.votacoes_votos", empty_policy=EMPTY_SKIP,
                                 endpoint="votacoes/{id}/votos", when=ctx.when)


def typed_votes(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return clean.typed_votes(Context(spark, tables_dir, **kw).table("vote_envelopes"))


def inquiry_events(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Sittings per hosting inquiry body, published as the cleaned inquiry sitting table."""
    ctx = Context(spark, tables_dir, **kw)
    return ctx.warehouse.publish(ctx.inquiry_events(), "silver.cpi_eventos", when=ctx.when)


def events_with_body_type(spark: SparkSession, tables_dir: str, code: int = 4, **kw) -> DataFrame:
    return clean.events_with_body_type(Context(spark, tables_dir, **kw).table("raw_events"), code)


def malformed_payloads(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Envelopes whose payload is not a JSON object, written as a quarantine table."""
    ctx = Context(spark, tables_dir, **kw)
    bad = clean.malformed_payloads(ctx.table("expense_envelopes"), ctx.table("vote_envelopes"),
                                   ctx.table("membership_envelopes"))
    return ctx.warehouse.publish(bad, "silver.quarentena_payloads", when=ctx.when)


def dim_member(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    return ctx.warehouse.publish(ctx.dim_member(), "gold.dim_deputado", when=ctx.when)


def dim_party(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    return ctx.warehouse.publish(ctx.dim_party(), "gold.dim_partido", when=ctx.when)


def dim_body(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    return ctx.warehouse.publish(dimensions.dim_body(ctx.table("raw_bodies"), ctx.when), "gold.dim_orgao",
                                 when=ctx.when)


def dim_caucus(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    return ctx.warehouse.publish(dimensions.dim_caucus(ctx.table("raw_caucuses")), "gold.dim_frente", when=ctx.when)


def dim_calendar(spark: SparkSession, tables_dir: str, start: str = "2010-01-01", end: str = "2035-12-31",
                 **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    return ctx.warehouse.publish(dimensions.dim_calendar(spark, start, end, ctx.when), "gold.dim_tempo",
                                 when=ctx.when)


def dim_inquiry(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    return ctx.warehouse.publish(dimensions.dim_inquiry(ctx.inquiry_events(), ctx.when), "gold.dim_cpi",
                                 when=ctx.when)


def fact_events(spark: SparkSession, tables_dir: str, as_of=None, target_file_bytes: int = 128 << 20,
                **kw) -> DataFrame:
    """The sitting fact relative to ``as_of``, published and compacted into few files."""
    ctx = Context(spark, tables_dir, as_of=as_of, **kw)
    fact = facts.fact_events(ctx.table("raw_events"), ctx.as_of, ctx.when)
    ctx.warehouse.publish(fact, "gold.fato_eventos", when=ctx.when)
    return compact_published(ctx, "gold.fato_eventos", target_file_bytes)


def compact_published(ctx: Context, name: str, target_file_bytes: int) -> DataFrame:
    """Pack a published table's small files into files near the target size; with one small file at most, nothing is written."""
    current = ctx.warehouse.table(name)
    small, total = files_of(current).agg(F.count_if(F.col("file_size") < target_file_bytes // 2), F.sum("file_size")).first()
    if small < 2:
        return current
    with packed_reads(ctx.spark, target_file_bytes):
        return ctx.warehouse.publish(compacted(current, total, target_file_bytes), name, log=False, when=ctx.when)


def fact_ballots(spark: SparkSession, tables_dir: str, files: int | None = None, **kw) -> DataFrame:
    """The ballot fact, published clustered by (ballot date, body), in files sized by the input unless told otherwise."""
    ctx = Context(spark, tables_dir, **kw)
    files = files or ctx.files_for("raw_ballots")
    fact = facts.fact_ballots(ctx.table("raw_ballots"), ctx.when)
    return ctx.warehouse.publish(zordered(fact, ["dt_votacao", "id_orgao"], files), "gold.fato_votacoes",
                                 when=ctx.when)


def bridge_event_ballot(spark: SparkSession, tables_dir: str, files: int | None = None, **kw) -> DataFrame:
    """Sitting-ballot links, published clustered by (event, ballot)."""
    ctx = Context(spark, tables_dir, **kw)
    files = files or ctx.files_for("raw_ballots")
    bridge = facts.bridge_event_ballot(ctx.fact_ballots(), ctx.when)
    return ctx.warehouse.publish(
        bridge.repartitionByRange(files, "id_evento", "sk_votacao").sortWithinPartitions("id_evento", "sk_votacao"),
        "gold.bridge_evento_votacao", when=ctx.when)


def bridge_inquiry_event(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    return ctx.warehouse.publish(facts.bridge_inquiry_event(ctx.inquiry_events(), ctx.when),
                                 "gold.bridge_cpi_eventos", when=ctx.when)


def bridge_caucus_member(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ctx = Context(spark, tables_dir, **kw)
    return ctx.warehouse.publish(ctx.bridge(keyed=True), "gold.bridge_frente_deputado", when=ctx.when)


def member_history(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    from tribuna.plans.history import member_history as plan
    ctx = Context(spark, tables_dir, **kw)
    return ctx.warehouse.publish(plan(ctx.table("raw_members")), "gold.dim_deputado_historico", when=ctx.when)


def party_switches(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    from tribuna.plans.history import member_history as history, party_switches as plan
    return plan(history(Context(spark, tables_dir, **kw).table("raw_members")))


def member_party_at_expense(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    from tribuna.plans.history import member_history as history, party_at_expense
    ctx = Context(spark, tables_dir, **kw)
    return party_at_expense(ctx.expenses(), history(ctx.table("raw_members")))




# Reference SQL (DuckDB, landed tables as views) stating each result independently of the Spark plan.
INQUIRY_EVENTS_SQL = f"""WITH {_q.inquiry_events()} SELECT * FROM inq"""

EVENTS_WITH_BODY_TYPE_SQL = """SELECT * FROM raw_events WHERE len(list_filter(orgaos, lambda o: o.codTipoOrgao = 4)) > 0"""

MALFORMED_PAYLOADS_SQL = f"""
SELECT 'expense' AS source, CAST(id_deputado AS VARCHAR) AS envelope_key, dt_ingestao, payload_json
FROM expense_envelopes WHERE {_q.json_object('payload_json')} IS NULL
UNION ALL
SELECT 'vote', CAST(id_votacao AS VARCHAR), dt_ingestao, payload_json
FROM vote_envelopes WHERE {_q.json_object('payload_json')} IS NULL
UNION ALL
SELECT 'membership', CAST(id_frente AS VARCHAR), dt_ingestao, payload_json
FROM membership_envelopes WHERE {_q.json_object('payload_json')} IS NULL"""

_HISTORY = """loads AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, dt_ingestao ORDER BY siglaPartido ASC NULLS LAST,
                                              email ASC NULLS LAST, nome ASC NULLS LAST) AS rn FROM raw_members)
  WHERE rn = 1),
marked AS (
  SELECT *, row_number() OVER w AS k, lag(nome) OVER w AS p1, lag(siglaPartido) OVER w AS p2, lag(siglaUf) OVER w AS p3,
         lag(idLegislatura) OVER w AS p4, lag(email) OVER w AS p5, lag(urlFoto) OVER w AS p6
  FROM loads WINDOW w AS (PARTITION BY id ORDER BY dt_ingestao)),
history AS (
  SELECT id AS id_deputado, nome, siglaPartido AS sigla_partido, siglaUf AS sigla_uf, idLegislatura AS id_legislatura,
         email, urlFoto AS url_foto, dt_ingestao AS valid_from,
         lead(dt_ingestao) OVER (PARTITION BY id ORDER BY dt_ingestao) AS valid_to
  FROM marked
  WHERE k = 1 OR nome IS DISTINCT FROM p1 OR siglaPartido IS DISTINCT FROM p2 OR siglaUf IS DISTINCT FROM p3
     OR idLegislatura IS DISTINCT FROM p4 OR email IS DISTINCT FROM p5 OR urlFoto IS DISTINCT FROM p6)"""

MEMBER_HISTORY_SQL = f"""WITH {_HISTORY} SELECT *, valid_to IS NULL AS is_current FROM history"""

PARTY_SWITCHES_SQL = f"""WITH {_HISTORY},
s AS (SELECT id_deputado, valid_from, sigla_partido,
             lag(sigla_partido) OVER (PARTITION BY id_deputado ORDER BY valid_from) AS prev,
             row_number() OVER (PARTITION BY id_deputado ORDER BY valid_from) AS k FROM history)
SELECT id_deputado, valid_from AS dt_mudanca, prev AS partido_de, sigla_partido AS partido_para
FROM s WHERE k > 1 AND sigla_partido IS DISTINCT FROM prev"""

MEMBER_PARTY_AT_EXPENSE_SQL = f"""WITH {_q.clean_expenses()}, {_HISTORY},
h AS (SELECT *, row_number() OVER (PARTITION BY id_deputado ORDER BY valid_from) AS k FROM history),
x AS (SELECT c.*, coalesce(to_timestamp(epoch(CAST(c.dt_documento AS TIMESTAMP))),
                           CASE WHEN c.mes BETWEEN 1 AND 12 AND c.ano BETWEEN 1 AND 9999
                                THEN to_timestamp(epoch(CAST(make_date(c.ano, c.mes, 1) AS TIMESTAMP))) END) AS as_of_ts
      FROM clean c)
SELECT x.* EXCLUDE (as_of_ts), h.sigla_partido AS sg_partido_data, h.sigla_uf AS sigla_uf_data
FROM x LEFT JOIN h ON h.id_deputado = x.id_deputado AND x.as_of_ts IS NOT NULL
  AND (h.valid_to IS NULL OR x.as_of_ts < h.valid_to) AND (x.as_of_ts >= h.valid_from OR h.k = 1)"""

# Tables stamped with the run time: their reference SQL leaves the stamp columns out.
DIM_MEMBER_SQL = f"""WITH {_q.MEMBERS}
SELECT CAST(row_number() OVER (ORDER BY id_deputado) AS INTEGER) AS sk_deputado, id_deputado, nome, sigla_partido,
       sigla_uf, email, url_foto, id_legislatura, NULL::TIMESTAMPTZ AS dt_fim_vigencia, true AS registro_ativo
FROM members"""

DIM_PARTY_SQL = "SELECT DISTINCT id AS id_partido, sigla, nome, uri FROM raw_parties"

DIM_BODY_SQL = """SELECT DISTINCT id AS id_orgao, sigla AS sigla_orgao, nome AS nome_orgao, uri AS uri_orgao, codTipoOrgao
FROM raw_bodies"""

DIM_CAUCUS_SQL = """SELECT DISTINCT id AS sk_frente, titulo AS nm_frente, idLegislatura AS id_legislatura, uri AS url_api,
       dt_ingestao FROM raw_caucuses"""

DIM_INQUIRY_SQL = f"""WITH {_q.inquiry_events()},
d AS (SELECT id_orgao, nome_orgao, sigla_orgao, cod_tipo_orgao, min(dt_inicio) AS ini, max(dt_fim) AS fim,
             count(DISTINCT id_evento) AS q FROM inq GROUP BY ALL),
d2 AS (SELECT *, date_diff('day', CAST(ini AS DATE), CAST(fim AS DATE)) AS dur FROM d)
SELECT id_orgao, nome_orgao, sigla_orgao, cod_tipo_orgao, CASE WHEN cod_tipo_orgao = '20' THEN 'CPMI' ELSE 'CPI' END
         AS tipo_cpi, ini AS dt_inicio_cpi, fim AS dt_fim_cpi, q AS qtd_eventos, CAST(dur AS INTEGER) AS duracao_dias,
       CASE WHEN dur > 120 THEN 1 ELSE 0 END AS flag_excedeu_prazo,
       CASE WHEN dur IS NOT NULL THEN {_q.round_half_up('q', 'CASE WHEN dur > 0 THEN dur ELSE 1 END', 4)} END
         AS score_produtividade
FROM d2"""


def fact_events_sql(as_of: str) -> str:
    """The sitting fact relative to the date ``as_of`` ('YYYY-MM-DD'), without its stamp."""
    start = _q.minutes('dataHoraInicio')
    return f"""SELECT DISTINCT id AS id_evento, {start} AS dt_inicio, {_q.minutes('dataHoraFim')} AS dt_fim, situacao,
       descricaoTipo, descricao, to_json(localCamara)::VARCHAR AS localCamara, CAST({start} AS DATE) AS data_evento,
       CAST(year({start}) AS INTEGER) AS ano, CAST(month({start}) AS INTEGER) AS mes,
       CAST(weekofyear({start}) AS INTEGER) AS semana_ano,
       CASE WHEN CAST({start} AS DATE) > DATE '{as_of}' THEN 1 ELSE 0 END AS flag_evento_futuro
FROM raw_events"""


FACT_BALLOTS_SQL = f"""SELECT DISTINCT CAST(id AS VARCHAR) AS sk_votacao, {_q.date_prefix('data')} AS dt_votacao,
       {_q.seconds('dataHoraRegistro')} AS dt_hora_registro, descricao, aprovacao, proposicaoObjeto, siglaOrgao,
       {_q.uri_id('uriEvento')} AS id_evento, {_q.uri_id('uriOrgao')} AS id_orgao, uri, uriEvento, uriOrgao,
       uriProposicaoObjeto
FROM raw_ballots"""

BRIDGE_EVENT_BALLOT_SQL = f"""WITH {_q.fact_ballots()}
SELECT DISTINCT id_evento, sk_votacao, dt_votacao, id_orgao FROM fb WHERE id_evento IS NOT NULL"""

BRIDGE_INQUIRY_EVENT_SQL = f"""WITH {_q.inquiry_events()}
SELECT DISTINCT id_evento, id_orgao, nome_orgao, descricao, descricaoTipo, dt_inicio, dt_fim, situacao, localCamara,
       localExterno, urlRegistro FROM inq"""

BRIDGE_CAUCUS_MEMBER_SQL = f"""WITH {_q.MEMBERS},
{_q.bridge()},
keys AS (SELECT id_deputado, CAST(row_number() OVER (ORDER BY id_deputado) AS INTEGER) AS sk_deputado FROM members)
SELECT b.id_frente, b.id_deputado, b.nm_deputado, b.sg_partido, b.sg_uf, b.id_legislatura, b.email, b.nm_frente,
       k.sk_deputado, b.id_partido
FROM bridge b LEFT JOIN keys k USING (id_deputado)"""

CLEAN_ENTITY_EVENTS_SQL = """SELECT DISTINCT id, uri, dataHoraInicio, dataHoraFim, situacao, descricaoTipo, descricao,
       to_json(localCamara)::VARCHAR AS localCamara, localExterno, urlRegistro, to_json(orgaos)::VARCHAR AS orgaos,
       dt_ingestao FROM raw_events"""

CLEAN_MEMBERSHIP_ENVELOPES_SQL = "SELECT DISTINCT id_frente, payload_json, dt_ingestao FROM membership_envelopes"

CLEAN_VOTE_ENVELOPES_SQL = "SELECT DISTINCT id_votacao, payload_json, dt_ingestao FROM vote_envelopes"
