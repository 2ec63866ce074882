"""Mixing sources to target sizes by weighted sampling without replacement, with DataFrame functions only.

Each source gets a share of the mix by its weight, at most `most` times its own size; what it cannot take goes to the
others by weight. A source first gives whole epochs. What is left of its target is drawn by exponential keys scaled
with the document's quality weight (Efraimidis and Spirakis): documents in key order, until their sizes fill the rest.

Only the documents whose keys lie next to the cut are sorted. Sizes summed over ranges of keys tell the range in which
the target is reached, so no task ever holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tribuna.llm.store import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
KEY_RANGES = 256  # for each factor of e between keys: no range has more than 1 in 690 rows of a source


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """Quality weight of a text: 1 without markup symbols, falling to 0.05 as they grow to a fifth of it."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets per source from (`source`, `source_size`): adds `target`.

    Weights are dealt out to the sources in code-point order, null last, again from the start when they run out. The
    level of the water: a source takes the least of its cap and its weight times one common level.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    by_room = Window.orderBy("room", "turn", "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (sizes.withColumn("turn", turn)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1))
            .withColumn("cap", most * F.col("source_size")).withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "turn", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def mix_sources(docs: DataFrame, size: Column, quality: Column, weights: Sequence[float] = (5, 2, 1),
                share: float = 1.5, most: float = 2.0, source: str = "source", key: Sequence[str] = ("doc_id",),
                seed: int = 17) -> DataFrame:
    """Add `mix` to every row: a struct of size, source_size, target, epochs (times the row is taken) and taken.

    The mix is `share` times the size of all rows. Sources by code point weigh `weights`, repeating, null last. The
    fractional part keeps whole documents: the one that crosses the target stays if more than half of it fits.
    Draws depend only on `key` and `seed`, so reruns agree; rows with equal keys count one after the other,
    the smallest first. If `docs` has a column `mix`, the new one gets underscores. Null or
    empty texts have size 0 and take nothing. An empty table gives an empty result.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), 11) + 0.5) / float(1 << 53)
    order = F.log(uniform) / quality  # the exponential key, negated: the largest come first
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source"), size.alias("size"),
                       order.alias("order"))
    rows = rows.withColumn("range", F.floor(F.log(F.greatest(-F.col("order"), F.lit(1e-300))) * KEY_RANGES).cast("int"))

    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("in_range")), "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("in_range").alias("source_size"))
    targets = (source_targets(sizes, weights, share, most)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0).cast("long"))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    filled = ranges.withColumn("filled", F.sum("in_range").over(running))
    cuts = (filled.join(targets, filled["source"].eqNullSafe(targets["source"])).drop(filled["source"])
            .groupBy("source", "source_size", "target", "epochs", "rest")
            .agg(F.min(F.when(F.col("filled") > F.col("rest"), F.struct("range", F.col("filled") - F.col("in_range"))))
                 .alias("cut"))
            .select(F.col("source").alias("cut_source"), "source_size", "target", "epochs", "rest",
                    F.col("cut")["range"].alias("cut_range"), F.col("cut")["col2"].alias("before_cut")))
    cuts = stored(cuts, "mix-cuts")  # one row per source: Spark broadcasts it if its size allows

    placed = rows.join(cuts, rows["source"].eqNullSafe(cuts["cut_source"]))
    in_order = (Window.partitionBy("source").orderBy(F.desc("order"), *[f"row.{k}" for k in key], "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    at_cut = placed.where("range = cut_range").withColumn(
        "drawn", F.col("before_cut") + F.coalesce(F.sum("size").over(in_order), F.lit(0)) + F.col("size") / 2
        <= F.col("rest"))
    clear = placed.where("cut_range is null or range != cut_range").withColumn(
        "drawn", F.coalesce(F.col("range") < F.col("cut_range"), F.lit(False)))
    times = F.when(F.col("size") > 0, F.col("epochs") + F.col("drawn").cast("long")).otherwise(0)
    return at_cut.unionByName(clear).select(
        "row.*", F.struct("size", "source_size", "target", times.alias("epochs"),
                          (times * F.col("size")).alias("taken")).alias(free_name(docs, "mix")))
