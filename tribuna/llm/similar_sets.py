"""Documents that share most of their five-word runs: an exact Jaccard join by light and heavy sets.

A document is the set of its distinct word runs (shingles). Two sets are linked if their intersection is at least
`share` percent of their union. Equal sets are one set from the start, so copies cost nothing further.

1. Each set shows the part of its shingles with the smallest hashes that any linked set must share a known number of.
   Sets that find too few of them in other sets have no partner and drop out; that is nearly all of a corpus.
2. The rest meet under keys. Of the shown shingles, the rarest suffice. Light (small) sets enumerate their subsets of
   two shingles; heavy ones are listed under single shingles. The size that parts them is the one with the least
   estimated work.
3. All sets under a key belong to the group of its smallest set. Inside a group overlaps are counted by scanning the
   inverted lists of the shingles, and only links that join two clusters leave the task. Large groups are cut into
   slices that meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tribuna.llm.shared_keys import sieve, with_shared_keys
from tribuna.llm.store import stored
from tribuna.llm.words import MIX, mixed, shingles_of, small_batches, words_of
from tribuna.operators.graph import connected_components

SPARE = 0.1
# Meeting a set in a list costs this part of sending one row: two sets meet in many lists but are compared once.
SCAN_COST = 0.03
# Light sets send at most so many subsets for each of their shingles.
MOST_SUBSETS = 8
SHINGLES_IN_SLICE = 1_000_000


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by row and hash, first position of each row, and an id of each row's set (0 if empty)."""
    row, key = shingles_of(words_of(column), len(column), size)
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    row, key = row[new], key[new]
    starts = np.searchsorted(row, np.arange(len(column) + 1))
    sums = np.zeros(len(key) + 1, np.uint64)
    np.cumsum(mixed(key + MIX), out=sums[1:])
    ids = mixed(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64))
    return row, key, starts, np.where(np.diff(starts) > 0, ids, 0).astype(np.uint64)


def least_shared(n: np.ndarray, share: int) -> np.ndarray:
    """Shingles that a set of `n` has in common with any linked one."""
    return -(-share * n // 100)


def shown(n: np.ndarray, share: int) -> np.ndarray:
    """How many of its smallest hashes a set of `n` shows."""
    return np.minimum(n, n - least_shared(n, share) + 2 + np.floor(SPARE * n).astype(np.int64))


def _met(n: Column, share: int) -> Column:
    """Shown shingles that a set of `n` shares at least with those that a linked set shows."""
    return 2 + F.floor(SPARE * F.ceil(share * n / 100))


def _light_limit(sizes: DataFrame, share: int) -> int:
    """The set size up to which enumerating pairs of shingles costs less than scanning lists."""
    rows = sorted((r["class"], r["pairs"], r["singles"] + SCAN_COST * r["scans"], r["singles"]) for r in sizes.collect())
    limits = [0, *[2 ** (c / 4) for c, p, _, n in rows if p <= MOST_SUBSETS * n]]
    cost = [sum(p for c, p, *_ in rows if 2 ** (c / 4) <= b) + sum(s for c, _, s, _ in rows if 2 ** (c / 4) > b * share / 100)
            for b in limits]
    return int(limits[int(np.argmin(cost))])


def _clusters(sets: list[np.ndarray], side: np.ndarray, share: int) -> Iterator[tuple[int, int]]:
    """Links that join clusters of a group; with two sides, only those across."""
    sizes = np.array([len(s) for s in sets])
    owner, tokens = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    owner, tokens = owner[order], tokens[order]
    cluster, count = np.arange(len(sets)), len(sets)
    across = side.any() and not side.all()
    for i, own in enumerate(sets):
        if count == 1:
            return
        if across and side[i]:
            continue
        low, high = np.searchsorted(tokens, own), np.searchsorted(tokens, own, "right")
        runs = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        linked = 100 * common >= share * (sizes + sizes[i] - common)
        linked &= side if across else np.arange(len(sets)) > i
        for j in np.flatnonzero(linked & (cluster != cluster[i])):
            if cluster[j] != cluster[i]:
                yield i, int(j)
                cluster[cluster == cluster[j]] = cluster[i]
                count -= 1


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, share: int = 75) -> DataFrame:
    """`key`, n_shingles and component_id (the smallest key that links lead to) of every row.

    A text with fewer than `size` words is one shingle; one without words, or null, has none and is linked with
    nothing, its component being itself. Repeated rows are copies of each other. Keys are whole numbers; rows without
    one count as copies but never name a component. An empty table gives an empty result.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            _, _, starts, ids = _sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(ids.astype(np.int64)), pa.array(np.diff(starts))],
                                             ["doc", "set", "n"])

    def showing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            row, token, starts, ids = _sets(batch.column("text"), size)
            n = np.diff(starts)
            first = np.zeros(len(n), bool)
            first[np.unique(ids, return_index=True)[1]] = True
            # Sets of one or two shingles are linked with equal ones only.
            kept = (np.arange(len(row)) - starts[row] < shown(n, share)[row]) & first[row] & (n[row] > 2)
            yield pa.RecordBatch.from_arrays([pa.array(token[kept].astype(np.int64)), pa.array(ids[row[kept]].astype(np.int64)),
                                              pa.array(n[row[kept]].astype(np.int32))], ["token", "set", "n"])

    members = stored(rows.mapInArrow(numbered, "doc long, set long, n long"), "sets")
    met = stored(with_shared_keys(rows.select("text").mapInArrow(showing, "token long, set long, n int"), "token", "set"),
                 "shared-shingles")
    busy = met.groupBy("set").agg(F.count(F.lit(1)).alias("found"), F.first("n").alias("n")).where(F.col("found") >= _met(F.col("n"), share))
    lists = met.join(busy.select("set"), "set", "left_semi")
    lengths = lists.groupBy("token").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    by_length = Window.partitionBy("set").orderBy(F.desc("length"), "token")
    # What a set shares at least, less the number of shingles in a key, may be left out: the most common ones.
    rare = stored(lists.join(lengths, "token")
                  .withColumn("rank", F.row_number().over(by_length))
                  .withColumn("lost", F.greatest(F.lit(0), _met(F.col("n"), share)))
                  .where("rank > lost - 2").select("set", "n", "token", "length", (F.col("rank") > F.col("lost") - 1).alias("single")),
                  "rare-shingles")
    per_set = rare.groupBy("set", "n").agg(F.count(F.lit(1)).alias("k"), F.count_if("single").alias("singles"),
                                          F.sum(F.when(F.col("single"), F.col("length")).otherwise(0)).alias("scans"))
    classes = per_set.groupBy(F.ceil(4 * F.log2("n")).cast("int").alias("class")).agg(
        F.sum(F.col("k") * (F.col("k") - 1) / 2).alias("pairs"), F.sum("singles").alias("singles"), F.sum("scans").alias("scans"))
    limit = _light_limit(classes, share)

    light = (rare.where(F.col("n") <= limit).groupBy("set").agg(F.sort_array(F.collect_list("token")).alias("t"))
             .select("set", F.explode(F.flatten(F.transform("t", lambda x, i: F.transform(
                 F.slice("t", i + 2, F.size("t")), lambda y: F.xxhash64(x, y))))).alias("key")))
    heavy = rare.where(F.col("single") & (F.col("n") > limit * share / 100)).select("set", F.xxhash64("token").alias("key"))
    keyed = light.unionByName(heavy)
    leader = F.min("set").over(Window.partitionBy("key"))
    groups = stored(keyed.withColumn("leader", leader).select("leader", "set").distinct(), "set-groups")
    wanted = groups.where("leader != set").select("set").unionByName(groups.where("leader != set").select(F.col("leader").alias("set"))).distinct()
    wanted = stored(wanted, "wanted-sets")
    is_wanted = sieve(wanted, "set")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            _, token, starts, ids = _sets(batch.column("text"), size)
            first = np.unique(ids, return_index=True)[1]
            first = first[is_wanted(ids[first].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[first].astype(np.int64)), pa.array([token[starts[i] : starts[i + 1]].tobytes() for i in first], pa.binary())],
                ["set", "tokens"])

    contents = stored(rows.select("text").mapInArrow(whole, "set long, tokens binary").join(wanted, "set", "left_semi")
                      .dropDuplicates(["set"]), "set-contents")
    sized = groups.join(contents.select("set", (F.octet_length("tokens") / 8).alias("n")), "set")
    slices = sized.groupBy("leader").agg(F.ceil(F.sum("n") / SHINGLES_IN_SLICE).alias("slices"), F.count(F.lit(1)).alias("m")).where("m > 1")
    spread = (groups.join(slices, "leader").withColumn("home", F.pmod(F.xxhash64("set"), "slices"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
              .select("leader", F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high"),
                      (F.col("home") > F.col("other")).alias("side"), "set"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(sets: list[int], tokens: list[np.ndarray], side: list[bool]) -> pa.RecordBatch:
            found = [(sets[i], sets[j]) for i, j in _clusters(tokens, np.array(side), share)] if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        group, held = None, ([], [], [])
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("leader", "low", "high")))
            for now, number, side, tokens in zip(keys, batch.column("set").to_pylist(), batch.column("side").to_pylist(), batch.column("tokens")):
                if now != group:
                    yield links_of(held[0], held[1], held[2])
                    group, held = now, ([], [], [])
                held[0].append(number)
                held[1].append(np.frombuffer(tokens.as_py(), np.uint64))
                held[2].append(side)
        yield links_of(held[0], held[1], held[2])

    links = (spread.join(contents, "set").repartition("leader", "low", "high").sortWithinPartitions("leader", "low", "high", "set")
             .select("leader", "low", "high", "side", "set", "tokens").mapInArrow(counted, "a long, b long"))
    firsts = members.where("n > 0").groupBy("set").agg(F.min("doc").alias("first")).where("first is not null")
    named = (links.join(firsts.withColumnRenamed("set", "a"), "a").withColumnRenamed("first", "x")
             .join(firsts.withColumnRenamed("set", "b"), "b").select("x", F.col("first").alias("y")))
    components = connected_components(named, "x", "y").withColumnRenamed("id", "first")
    by_set = stored(firsts.join(components, "first", "left").select("set", F.coalesce("component", "first").alias("component")), "set-components")
    return members.join(by_set, "set", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc")).alias("component_id"))
