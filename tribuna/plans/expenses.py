"""Expense analytics: anomaly scores, rankings and monthly sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribuna.functions.columns import normalize_name, supplier_key
from tribuna.operators.moments import deviation, mean
from tribuna.operators.zscore import with_zscores


def _mean(x: str):
    """Mean of the non-null amounts as a double: exact sum over count, rounded once."""
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def expense_zscores(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Each fact row scored against its member's own amounts."""
    scored = with_zscores(fact, ["id_deputado"], "vl_liquido", threshold)
    return scored.select("id_deputado", "cod_documento", "num_documento", "dt_documento", "nm_fornecedor",
                         "tipo_despesa", "sigla_uf", "vl_liquido", "zscore", "flag_anomalia")


def member_anomalies(fact: DataFrame, members: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per member: expenses, spend, flagged expenses and z-score summaries.

    ``score_abs`` (flags x mean abs(z)) is the ranking score; ``zscore_medio``
    is the mean of a group's own z-scores and so 0 up to rounding.
    """
    scored = with_zscores(fact.select("id_deputado", "vl_liquido"), ["id_deputado"], "vl_liquido", threshold)
    per_member = scored.groupBy("id_deputado").agg(
        F.count(F.lit(1)).alias("qtd_despesas"), F.sum("vl_liquido").alias("total_gasto"),
        F.sum("flag_anomalia").cast("long").alias("qtd_anomalias"),
        F.round(F.avg("zscore"), 6).alias("zscore_medio"),
        F.avg(F.abs("zscore")).alias("zscore_abs_medio"), F.max(F.abs("zscore")).alias("zscore_abs_max"))
    attrs = members.select("id_deputado", F.col("sigla_partido").alias("sg_partido"), "sigla_uf")
    return (per_member.join(attrs, "id_deputado", "left")
            .withColumn("score_anomalia", F.round(F.col("qtd_anomalias") * F.abs("zscore_medio"), 6))
            .withColumn("score_abs", F.col("qtd_anomalias") * F.col("zscore_abs_medio"))
            .select("id_deputado", "sg_partido", "sigla_uf", "qtd_despesas", "total_gasto", "qtd_anomalias",
                    "zscore_medio", "score_anomalia", "zscore_abs_medio", "zscore_abs_max", "score_abs"))


def category_state_anomalies(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per (category, state): expenses and flags, each scored against its own group."""
    keys = ["tipo_despesa", "sigla_uf"]
    scored = with_zscores(fact.select(*keys, "vl_liquido"), keys, "vl_liquido", threshold)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("qtd_despesas"), F.sum("flag_anomalia").cast("long").alias("qtd_anomalias"),
        F.round(F.avg("zscore"), 6).alias("score_medio"), F.avg(F.abs("zscore")).alias("zscore_abs_medio"))


def supplier_ranking(fact: DataFrame) -> DataFrame:
    """Per supplier name as written: rows, total, mean ticket and rows x mean."""
    return (fact.groupBy("nm_fornecedor").agg(
        F.count(F.lit(1)).alias("qtd"), F.sum("vl_liquido").alias("total"), _mean("vl_liquido").alias("ticket_medio"))
        .withColumn("score_suspeita", F.col("qtd") * F.col("ticket_medio")))


def party_monthly_spend(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sg_partido", "ano", "mes").agg(
        F.sum("vl_liquido").alias("total_gasto"), F.count(F.lit(1)).alias("qtd_despesas"),
        _mean("vl_liquido").alias("ticket_medio"))


def category_spend(fact: DataFrame) -> DataFrame:
    return fact.groupBy("tipo_despesa").agg(F.sum("vl_liquido").alias("vl_total"))


def member_monthly_spend(expenses: DataFrame) -> DataFrame:
    return expenses.groupBy("id_deputado", "ano", "mes").agg(
        F.count(F.lit(1)).alias("qtd_despesas"), F.sum("vl_liquido").alias("vl_liquido_total"),
        F.sum("vl_glosa").alias("vl_glosa_total"))


def with_supplier_key(expenses: DataFrame) -> DataFrame:
    return expenses.withColumn("nr_documento_fornecedor", supplier_key("nr_cnpj_cpf"))


def supplier_name_resolution(expenses: DataFrame) -> DataFrame:
    """Per supplier tax id: rows, raw and normalised name variants, and the canonical name.

    The canonical name is the normalised name with most rows, ties to the least.
    """
    keyed = with_supplier_key(expenses).where(F.col("nr_documento_fornecedor").isNotNull())
    keyed = keyed.withColumn("_norm", normalize_name("nm_fornecedor"))
    per_name = keyed.where(F.col("_norm").isNotNull()).groupBy("nr_documento_fornecedor", "_norm").agg(
        F.count(F.lit(1)).alias("_rows"))
    canonical = per_name.groupBy("nr_documento_fornecedor").agg(
        F.min_by("_norm", F.struct(-F.col("_rows"), F.col("_norm"))).alias("nome_canonico"))
    counts = keyed.groupBy("nr_documento_fornecedor").agg(
        F.count(F.lit(1)).alias("qtd_despesas"), F.count_distinct("nm_fornecedor").alias("qtd_variantes"),
        F.count_distinct("_norm").alias("qtd_normalizados"))
    return counts.join(canonical, "nr_documento_fornecedor", "left").select(
        "nr_documento_fornecedor", "qtd_despesas", "qtd_variantes", "qtd_normalizados", "nome_canonico")


def duplicate_expense_claims(expenses: DataFrame) -> DataFrame:
    """Receipts claimed under two or more document codes.

    Same member, supplier tax id, receipt number, date and amount; rows with a
    missing part or a receipt number 'S/N' are left out.
    """
    keys = ["id_deputado", "nr_documento_fornecedor", "num_documento", "dt_documento", "vl_liquido"]
    keyed = with_supplier_key(expenses)
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    ok = ok & (F.trim(F.col("num_documento")) != "S/N")
    groups = (keyed.where(ok).groupBy(*keys)
              .agg(F.array_sort(F.collect_set("cod_documento")).alias("codigos")))
    return (groups.withColumn("qtd_codigos", F.size("codigos").cast("long"))
            .where(F.col("qtd_codigos") >= 2)
            .select(*keys, "qtd_codigos", "codigos"))


def supplier_member_concentration(expenses: DataFrame) -> DataFrame:
    """Per supplier tax id: members paid, total, the top member and the top member's share."""
    keyed = with_supplier_key(expenses).where(
        F.col("nr_documento_fornecedor").isNotNull() & F.col("vl_liquido").isNotNull())
    per_member = keyed.groupBy("nr_documento_fornecedor", "id_deputado").agg(F.sum("vl_liquido").alias("_sum"))
    per_supplier = per_member.groupBy("nr_documento_fornecedor").agg(
        F.count(F.lit(1)).alias("qtd_deputados"), F.sum("_sum").alias("total"),
        F.min_by(F.struct("id_deputado", "_sum"), F.struct(-F.col("_sum"), F.col("id_deputado"))).alias("_top"))
    return per_supplier.select(
        "nr_documento_fornecedor", "qtd_deputados", F.col("total").cast("decimal(28,2)").alias("total"),
        F.col("_top.id_deputado").alias("id_deputado_top"),
        F.when(F.col("total") > 0, F.col("_top._sum").cast("double") / F.col("total").cast("double"))
        .alias("share_top"))


def unusual_new_expenses(new: DataFrame, baseline: DataFrame, threshold: float = 3.0) -> DataFrame:
    """New expenses at least ``threshold`` deviations from what their member spent before.

    ``baseline`` holds one part of moments per member, made from earlier expenses alone.
    """
    before = baseline.select("id_deputado", F.col("n_rows").alias("qtd_anterior"), mean().alias("media_anterior"),
                             deviation().alias("desvio_anterior")).where("desvio_anterior > 0")
    z = (F.col("vl_liquido").cast("double") - F.col("media_anterior")) / F.col("desvio_anterior")
    return new.join(before, "id_deputado").withColumn("zscore", z).where(F.abs("zscore") >= threshold).select(
        "id_deputado", "cod_documento", "num_documento", "dt_documento", "tipo_despesa", "nm_fornecedor", "vl_liquido",
        "dt_ingestao", "qtd_anterior", "media_anterior", "desvio_anterior", "zscore")


def restated_months(expenses: DataFrame, is_new: Column) -> DataFrame:
    """Per accounting month with new expenses: count and sum before and of the new ones, and the members concerned."""
    def total(kind: Column) -> Column:
        return F.coalesce(F.sum(F.when(kind, F.col("vl_liquido"))), F.lit(0)).cast("decimal(28,2)")
    return expenses.groupBy("ano", "mes").agg(
        F.count_if(~is_new).alias("qtd_antes"), total(~is_new).alias("vl_antes"), F.count_if(is_new).alias("qtd_novas"),
        total(is_new).alias("vl_novas"), F.count_distinct(F.when(is_new, F.col("id_deputado"))).alias("qtd_deputados")
    ).where("qtd_novas > 0")


def supplier_dossiers(expenses: DataFrame, names: DataFrame, shares: DataFrame, repeats: DataFrame) -> DataFrame:
    """One row per supplier tax id: name, income, disallowed amounts, dependence on one member, receipts claimed twice.

    ``names``, ``shares`` and ``repeats`` are the results of ``supplier_name_resolution``,
    ``supplier_member_concentration`` and ``duplicate_expense_claims`` over the same expenses.
    """
    key, money = "nr_documento_fornecedor", "decimal(28,2)"
    income = with_supplier_key(expenses).where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count("*").alias("qtd_despesas"), F.count_distinct("id_deputado").alias("qtd_deputados"),
        F.sum("vl_liquido").alias("total_liquido"), F.sum("vl_glosa").alias("total_glosa"))
    twice = repeats.groupBy(key).agg(F.count("*").alias("qtd_recibos_repetidos"),
                                     F.sum(F.col("vl_liquido") * (F.col("qtd_codigos") - 1)).alias("vl_repetido"))
    found = (income.join(names.select(key, "nome_canonico"), key, "left").join(shares.select(key, "share_top"), key, "left")
             .join(twice, key, "left"))
    total = {c: F.coalesce(c, F.lit(0)).cast(money).alias(c) for c in ("total_liquido", "total_glosa", "vl_repetido")}
    return found.select(key, "nome_canonico", "qtd_despesas", "qtd_deputados", total["total_liquido"], total["total_glosa"],
                        "share_top", F.coalesce("qtd_recibos_repetidos", F.lit(0)).alias("qtd_recibos_repetidos"), total["vl_repetido"])
