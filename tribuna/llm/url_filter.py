"""Judging URLs by rules and, where no rule fits, by two character language models, with DataFrame functions only.

The URLs that rules allow or block teach one smoothed variable-order Markov model each (up to four characters of
context, each order interpolated with the next lower one by its number of distinct followers). A URL's score is the
difference of its two log likelihoods per character. The least score to allow is set between the scores that URLs of
both kinds reach which were kept out of training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribuna.llm.store import free_name, stored

ORDER = 4
START = "\x02"
Rule = tuple[str, str, str]  # verdict, host, path


def host_of(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; empty without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule whose host is the URL's or above it and whose path starts the URL's; null if there is none."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """One row for each character of `text`, as a window of it and the `ORDER` characters before it."""
    chars = F.concat(F.array_repeat(F.lit(START), ORDER), F.split("text", ""))
    windows = F.transform(F.sequence(F.lit(1), F.length("text")),
                          lambda i: F.concat(*[F.element_at("chars", i + k) for k in range(ORDER + 1)]))
    return (urls.where(F.length("text") > 0).withColumn("chars", chars)
            .withColumn("gram", F.explode(windows)).drop("chars"))


def _log_ratios(grams: DataFrame) -> DataFrame:
    """`gram`, `ratio`: log P(last character | the rest) in the model of allowed URLs less that of blocked ones."""
    alphabet = grams.select(F.substring("gram", ORDER + 1, 1)).distinct().count() + 1
    lower = None
    for k in range(ORDER + 1):
        level = (grams.groupBy(F.substring("gram", ORDER + 1 - k, k + 1).alias("s"))
                 .agg(F.sum("allowed").alias("allow"), F.sum("blocked").alias("block")))
        context = F.substring("s", 1, k)
        contexts = level.groupBy(context.alias("context")).agg(
            *[e for c in ("allow", "block") for e in (
                F.sum(c).alias(f"{c}_all"), F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_kinds"))])
        level = level.withColumn("context", context).join(contexts, "context")
        if lower is None:
            level = level.withColumns({f"{c}_lower": F.lit(1.0 / alphabet) for c in ("allow", "block")})
        else:
            level = level.withColumn("suffix", F.substring("s", 2, k)).join(lower, "suffix")
        lower = level.select(
            F.col("s").alias("suffix"),
            *[F.when(F.col(f"{c}_all") > 0, (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_lower"))
                     / (F.col(f"{c}_all") + F.col(f"{c}_kinds"))).otherwise(F.col(f"{c}_lower")).alias(f"{c}_lower")
              for c in ("allow", "block")])
    return lower.select(F.col("suffix").alias("gram"), (F.log("allow_lower") - F.log("block_lower")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add `judged` to every row: a struct of host, path, rule, verdict (allow or block) and score.

    Every fifth URL that a rule decides, by hash, is kept out of training and sets the threshold; without URLs of both
    kinds there it is 0. A null URL or one without `://` has an empty host and path, fits no rule, scores 0 and is
    allowed if 0 reaches the threshold. Repeated URLs count as often as they occur and get equal verdicts.
    If `pages` has a column `judged`, the new one gets underscores.
    """
    address = F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    known = (pages.select(address.alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("rule", rule_of(F.col("a.host"), F.col("a.path"), rules))
             .withColumn("text", F.concat("a.host", "a.path")))
    known = stored(known.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(5)) == 0), "urls")
    taught = lambda verdict: F.sum(F.when(~F.col("held") & (F.col("rule.verdict") == verdict), F.col("n")).otherwise(0))
    grams = stored(_grams(known).groupBy("gram").agg(taught("allow").alias("allowed"), taught("block").alias("blocked")),
                   "url-grams")
    ratios = stored(_log_ratios(grams), "url-ratios")
    sums = (_grams(known.select("a", "text")).join(ratios, "gram").groupBy("a")
            .agg((F.sum("ratio") / F.count(F.lit(1))).alias("score")))
    scored = stored(known.join(sums, "a", "left").select("a", "rule", "held", "n", F.coalesce("score", F.lit(0.0)).alias("score")),
                    "url-scores")

    kinds = {r["verdict"]: r for r in scored.where("held and rule is not null").groupBy("rule.verdict")
             .agg(F.avg("score").alias("mean"), F.coalesce(F.stddev_pop("score"), F.lit(0.0)).alias("spread")).collect()}
    threshold = 0.0
    if len(kinds) == 2:
        a, b = kinds["allow"], kinds["block"]
        threshold = (a["mean"] * (b["spread"] + 1e-6) + b["mean"] * (a["spread"] + 1e-6)) / (a["spread"] + b["spread"] + 2e-6)
    judged = scored.select(
        "a", F.struct("a.host", "a.path", F.col("rule.rule").alias("rule"),
                      F.coalesce("rule.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"),
                      "score").alias("judged"))
    return (pages.select(F.struct(*pages.columns).alias("row"), address.alias("a"))
            .join(judged, "a").select("row.*", F.col("judged").alias(free_name(pages, "judged"))))
