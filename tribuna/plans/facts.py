"""Facts and bridges: expenses, sittings, ballots and their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tribuna.functions.columns import (date_prefix, first_day_of_month, json_text, parse_local_minutes,
                                       parse_local_seconds, stamp, uri_tail_id, yyyymmdd)
from tribuna.functions.schemas import MEMBERSHIP_PAYLOAD
from tribuna.plans.clean import EXPENSE_COLUMNS, parse_json
from tribuna.plans.dimensions import party_ids


def fact_expenses(expenses: DataFrame, members: DataFrame, parties: DataFrame, built_at=None) -> DataFrame:
    """Each cleaned expense once, with member, party, state and accounting-month keys.

    ``members`` is the member dimension (one row per id) and ``parties`` the
    party dimension; orphans keep null attributes. The planner broadcasts
    either side only when its measured size allows.
    """
    member_cols = members.select("id_deputado", "sk_deputado", F.col("sigla_partido").alias("sg_partido"), "sigla_uf")
    ids = party_ids(parties).withColumnRenamed("sigla", "sg_partido")
    ref = first_day_of_month("ano", "mes")
    out = (expenses.select(*EXPENSE_COLUMNS)
           .join(member_cols, "id_deputado", "left")
           .join(ids, "sg_partido", "left")
           .withColumn("dt_referencia", ref)
           .withColumn("sk_data", F.when(F.year("dt_referencia").between(2010, 2035), yyyymmdd("dt_referencia"))))
    cols = EXPENSE_COLUMNS + ["sk_deputado", "sg_partido", "sigla_uf", "id_partido", "dt_referencia", "sk_data"]
    out = out.select(*cols)
    if built_at is not None:
        out = out.withColumn("dt_criacao_gold", stamp(built_at))
    return out


def fact_events(raw_events: DataFrame, as_of, built_at=None) -> DataFrame:
    """Sittings with parsed times, date parts and a future flag relative to ``as_of``."""
    start = parse_local_minutes("dataHoraInicio")
    base = raw_events.select(
        F.col("id").alias("id_evento"), start.alias("dt_inicio"),
        parse_local_minutes("dataHoraFim").alias("dt_fim"), "situacao", "descricaoTipo", "descricao",
        json_text("localCamara").alias("localCamara"))
    out = (base.withColumn("data_evento", F.to_date("dt_inicio"))
           .withColumn("ano", F.year("data_evento")).withColumn("mes", F.month("data_evento"))
           .withColumn("semana_ano", F.weekofyear("data_evento"))
           .withColumn("flag_evento_futuro",
                       F.when(F.col("data_evento") > F.lit(as_of).cast("date"), 1).otherwise(0))
           .distinct())
    if built_at is not None:
        out = out.withColumn("dt_criacao_gold", stamp(built_at))
    return out


def event_days(raw_events: DataFrame) -> DataFrame:
    """Sitting ids and start days only, for counting; repeated loads stay."""
    return raw_events.select(F.col("id").alias("id_evento"), F.to_date(parse_local_minutes("dataHoraInicio")).alias("data_evento"))


def ballot_days(raw_ballots: DataFrame) -> DataFrame:
    """Ballot ids, days and bodies only, for counting; repeated loads stay."""
    return raw_ballots.select(F.col("id").cast("string").alias("sk_votacao"), date_prefix("data").alias("dt_votacao"),
                              uri_tail_id("uriOrgao").alias("id_orgao"))


def fact_ballots(raw_ballots: DataFrame, built_at=None) -> DataFrame:
    """Ballots with parsed dates and event and body ids from URI tails; plain reloads collapse."""
    out = raw_ballots.select(
        F.col("id").cast("string").alias("sk_votacao"), date_prefix("data").alias("dt_votacao"),
        parse_local_seconds("dataHoraRegistro").alias("dt_hora_registro"), "descricao",
        F.col("aprovacao").cast("long").alias("aprovacao"), "proposicaoObjeto", "siglaOrgao",
        uri_tail_id("uriEvento").alias("id_evento"), uri_tail_id("uriOrgao").alias("id_orgao"),
        "uri", "uriEvento", "uriOrgao", "uriProposicaoObjeto").distinct()
    if built_at is not None:
        out = out.withColumn("dt_criacao_gold", stamp(built_at))
    return out


def bridge_event_ballot(ballots: DataFrame, built_at=None) -> DataFrame:
    out = (ballots.where(F.col("id_evento").isNotNull())
           .select("id_evento", "sk_votacao", "dt_votacao", "id_orgao").distinct())
    if built_at is not None:
        out = out.withColumn("dt_criacao_gold", stamp(built_at))
    return out


def bridge_inquiry_event(inquiry_events: DataFrame, built_at=None) -> DataFrame:
    out = inquiry_events.select("id_evento", "id_orgao", "nome_orgao", "descricao", "descricaoTipo", "dt_inicio",
                                "dt_fim", "situacao", "localCamara", "localExterno", "urlRegistro").distinct()
    if built_at is not None:
        out = out.withColumn("dt_criacao_gold", stamp(built_at))
    return out


BRIDGE_COLUMNS = ["id_frente", "id_deputado", "nm_deputado", "sg_partido", "sg_uf", "id_legislatura", "email",
                  "nm_frente", "sk_deputado", "id_partido"]


def bridge_caucus_member(memberships: DataFrame, titles: DataFrame, members: DataFrame, parties: DataFrame,
                         built_at=None) -> DataFrame:
    """Caucus roster rows with roster attributes, caucus title, member key and party id; distinct.

    ``titles`` maps id_frente to nm_frente (one row per caucus).
    """
    p = parse_json("payload_json", MEMBERSHIP_PAYLOAD)
    roster = memberships.select(F.col("id_frente").cast("long").alias("id_frente"), p.alias("p")).select(
        "id_frente", F.col("p.id").alias("id_deputado"), F.col("p.nome").alias("nm_deputado"),
        F.col("p.siglaPartido").alias("sg_partido"), F.col("p.siglaUf").alias("sg_uf"),
        F.col("p.idLegislatura").alias("id_legislatura"), F.col("p.email").alias("email")).distinct()
    ids = party_ids(parties).withColumnRenamed("sigla", "sg_partido")
    out = (roster.join(titles, "id_frente", "left")
           .join(members.select("id_deputado", "sk_deputado"), "id_deputado", "left")
           .join(ids, "sg_partido", "left")
           .select(*BRIDGE_COLUMNS).distinct())
    if built_at is not None:
        out = out.withColumn("dt_criacao_gold", stamp(built_at))
    return out
