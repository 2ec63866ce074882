"""Member history: attribute versions from successive snapshots, and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tribuna.operators.latest import nulls_last, pick_one

TRACKED = ["nome", "siglaPartido", "siglaUf", "idLegislatura", "email", "urlFoto"]


def member_history(raw_members: DataFrame) -> DataFrame:
    """Versions of each member's attributes with validity intervals.

    One row per (member, load time), ties resolved to the least (party, email,
    name), nulls last. A version starts at the first load and at every load
    whose tracked attributes differ from the previous load (nulls equal). The
    window is partitioned by member, whose loads are few.
    """
    loads = pick_one(raw_members.select("id", "dt_ingestao", *TRACKED), ["id", "dt_ingestao"],
                     [*nulls_last("siglaPartido"), *nulls_last("email"), *nulls_last("nome")])
    w = Window.partitionBy("id").orderBy("dt_ingestao")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = loads.withColumn("_first", F.row_number().over(w) == 1).withColumn("_changed", changed) \
        .where(F.col("_first") | F.col("_changed"))
    wv = Window.partitionBy("id").orderBy("dt_ingestao")
    return starts.select(
        F.col("id").alias("id_deputado"), "nome", F.col("siglaPartido").alias("sigla_partido"),
        F.col("siglaUf").alias("sigla_uf"), F.col("idLegislatura").alias("id_legislatura"), "email",
        F.col("urlFoto").alias("url_foto"), F.col("dt_ingestao").alias("valid_from"),
        F.lead("dt_ingestao").over(wv).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def party_switches(history: DataFrame) -> DataFrame:
    """Consecutive versions whose party differs (null unequal to a value)."""
    w = Window.partitionBy("id_deputado").orderBy("valid_from")
    prev = F.lag("sigla_partido").over(w)
    return (history.select("id_deputado", "valid_from", "sigla_partido", prev.alias("_prev"),
                           F.row_number().over(w).alias("_n"))
            .where((F.col("_n") > 1) & ~F.col("sigla_partido").eqNullSafe(F.col("_prev")))
            .select("id_deputado", F.col("valid_from").alias("dt_mudanca"), F.col("_prev").alias("partido_de"),
                    F.col("sigla_partido").alias("partido_para")))


def party_at_expense(expenses: DataFrame, history: DataFrame) -> DataFrame:
    """Each expense with the member's party and state valid at its document date.

    The as-of time is the document date at midnight UTC, else the first day of the
    accounting month. An as-of before the first version takes the first version.
    The equi-join on member keeps each member's versions together and the
    interval test is a filter on the joined rows; versions per member are few.
    """
    def utc_midnight(d):
        return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)
    as_of = F.coalesce(utc_midnight(F.col("dt_documento")),
                       F.when(F.col("mes").between(1, 12) & F.col("ano").between(1, 9999),
                              utc_midnight(F.make_date("ano", "mes", F.lit(1)))))
    rows = expenses.withColumn("_asof", as_of)
    w = Window.partitionBy("id_deputado").orderBy("valid_from")
    versions = history.select("id_deputado", "valid_from", "valid_to", "sigla_partido", "sigla_uf",
                              (F.row_number().over(w) == 1).alias("_first"))
    cond = ((rows["id_deputado"] == versions["id_deputado"]) & rows["_asof"].isNotNull() &
            ((versions["valid_to"].isNull()) | (rows["_asof"] < versions["valid_to"])) &
            ((rows["_asof"] >= versions["valid_from"]) | versions["_first"]))
    matched = rows.join(versions, cond, "left").select(rows["*"], versions["sigla_partido"].alias("sg_partido_data"),
                                                        versions["sigla_uf"].alias("sigla_uf_data"))
    return matched.drop("_asof")
