"""Data-quality checks over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tribuna.functions.columns import parse_local_minutes, uri_tail_id


def consistency_report(raw_events: DataFrame, raw_ballots: DataFrame, raw_members: DataFrame,
                       raw_parties: DataFrame, raw_caucuses: DataFrame, expense_envelopes: DataFrame,
                       expenses: DataFrame) -> DataFrame:
    """One row per named check with its fault count; each check is one aggregate or anti-join.

    ``expenses`` are the cleaned expenses.
    """
    spark = raw_events.sparkSession

    def one(name: str, df: DataFrame, expr) -> DataFrame:
        return df.agg(expr.cast("long").alias("faults")).select(F.lit(name).alias("check"), "faults")

    end_before = raw_events.where(parse_local_minutes("dataHoraFim") < parse_local_minutes("dataHoraInicio"))
    ev = one("event_end_before_start", end_before, F.count_distinct("id"))

    event_ids = raw_events.select(F.col("id").alias("_eid")).distinct()
    named = raw_ballots.select("id", uri_tail_id("uriEvento").alias("_eid")).where(F.col("_eid").isNotNull())
    orphans_b = named.join(event_ids, "_eid", "left_anti")
    ob = one("ballot_orphan_event", orphans_b, F.count_distinct("id"))

    member_ids = raw_members.select(F.col("id").alias("id_deputado")).distinct()
    oe = one("expense_orphan_member", expenses.join(member_ids, "id_deputado", "left_anti"), F.count(F.lit(1)))

    per_acronym = raw_parties.groupBy("sigla").agg(F.count_distinct("id").alias("_ids"))
    pa = one("party_acronym_repeated", per_acronym, F.count_if(F.col("_ids") > 1))

    per_caucus = raw_caucuses.groupBy("id").agg(F.count_distinct("titulo").alias("_titles"))
    ct = one("caucus_title_conflict", per_caucus, F.count_if(F.col("_titles") > 1))

    latest_time = raw_members.groupBy("id").agg(F.max("dt_ingestao").alias("dt_ingestao"))
    at_latest = raw_members.join(latest_time, ["id", "dt_ingestao"], "inner")
    party_variants = at_latest.groupBy("id").agg(
        F.count_distinct("siglaPartido").alias("_values"), F.count_if(F.col("siglaPartido").isNull()).alias("_nulls"))
    conflict = (F.col("_values") > 1) | ((F.col("_values") >= 1) & (F.col("_nulls") > 0))
    mp = one("member_party_conflict", party_variants, F.count_if(conflict))

    repeated = expense_envelopes.groupBy("id_deputado", "payload_json").agg(F.count(F.lit(1)).alias("_n"))
    er = one("expense_repeated_envelopes", repeated, F.sum(F.col("_n") - 1))

    out = ev.unionByName(ob).unionByName(oe).unionByName(pa).unionByName(ct).unionByName(mp).unionByName(er)
    return out.select("check", F.coalesce("faults", F.lit(0)).cast("long").alias("faults"))


