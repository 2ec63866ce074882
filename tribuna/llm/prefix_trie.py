"""The trie of conversation prefixes, with totals per subtree.

Conversations that begin with the same turns share that part of their computation. Every distinct beginning is a node;
its name is the combined hash of its turns, so equal beginnings meet by grouping, and a node knows its parent's name.

Totals are rolled up by centroid decomposition. A component (first the whole trie) is split at its centroid, the deepest
node with at least half of the component's turns below it. What lies below goes, as one total, to every node on the path
from the centroid to the component's top; the pieces are split in turn. Each split halves what is left, however deep or
wide the trie is. Components too large for one task are split by joins, all others inside tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tribuna.llm.store import stored

RUN = 4096  # turns of one conversation that are hashed together
NODES_IN_TASK = 50_000
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill in `place`, the row's number within its conversation and task; rows come sorted."""
    last, reached = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        new = np.append(last is None or ids[0] != last, ids[1:] != ids[:-1])
        at = np.arange(len(ids))
        place = at - np.maximum.accumulate(np.where(new, at, -reached if not new[0] else 0)) + 1
        last, reached = ids[-1], int(place[-1])
        yield batch.set_column(batch.schema.get_field_index("place"), "place", pa.array(place, pa.int64()))


def number_turns(turns: DataFrame) -> DataFrame:
    """(`conv_id`, `place`, `role`, `text`) of every turn, with places from 1 in the order of `turn`, null first.

    Equal turn numbers are ordered by role and text; null roles and texts become empty. Rows without a conversation are
    left out. A conversation may reach over several tasks, so none has to hold a long one.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "role", "text", F.spark_partition_id().alias("part"), F.lit(0).cast("long").alias("place"))
    ranged = stored(ranged.mapInArrow(_places, ranged.schema), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("conv_id", "part").agg(F.max("place").alias("turns"))
               .select("conv_id", "part", F.sum("turns").over(earlier).alias("before")).where("before is not null"))
    return (ranged.join(stored(carried, "carried"), ["conv_id", "part"], "left")  # at most one row per task
            .select("conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"), "role", "text"))


def _prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation and depth: `node` and `parent` (names), `size` of the last text, `below` (turns from here on)."""
    def name(seed: int) -> Column:
        return F.xxhash64(F.lit(seed), "place", "role", "text")

    run = F.floor(F.col("place") / RUN).alias("run")
    none = F.lit(0).cast("long")
    rows = (number_turns(turns).select("conv_id", run, "place", name(1).alias("a"), name(2).alias("b"),
                                       F.octet_length("text").cast("long").alias("size"))
            .union(members.select("conv_id", none, none, none, none, none)))
    rows = stored(rows, "hashed-turns")
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy("conv_id", "run").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("place").alias("last"))
            .select("conv_id", "run", *[F.coalesce(F.bit_xor(c).over(earlier), none).alias(f"{c}0") for c in "ab"],
                    F.max("last").over(Window.partitionBy("conv_id")).alias("last")))
    so_far = Window.partitionBy("conv_id", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    a, b = (F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}0")) for c in "ab")
    named = rows.join(runs, ["conv_id", "run"]).select("*", a.alias("na"), b.alias("nb"))
    return named.select(
        "conv_id", F.col("place").alias("depth"), F.struct(F.col("na").alias("a"), F.col("nb").alias("b")).alias("node"),
        F.when(F.col("place") > 0, F.struct(*[F.col(f"n{c}").bitwiseXOR(F.col(c)).alias(c) for c in "ab"])).alias("parent"),
        "size", (F.col("last") - F.col("place") + 1).alias("below"))


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Join batches sorted by `key` into tables of about `rows` rows that cut no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            keys = _names(table, key)
            last = int(np.searchsorted((keys == keys[-1]).all(axis=1), True))
            if last:
                yield table.slice(0, last)
            held = table.slice(last).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _names(table: pa.Table, column: str) -> np.ndarray:
    """Names of nodes as rows of two numbers; a missing one is zero, like the root's."""
    parts = table.column(column).combine_chunks()
    return np.stack([parts.field(i).fill_null(0).to_numpy(zero_copy_only=False) for i in (0, 1)], axis=1)


def _tops(parent: np.ndarray) -> np.ndarray:
    """The top of every node's component; `parent` is -1 there. Paths are halved until all point at their ends."""
    at = np.where(parent < 0, np.arange(len(parent)), parent)
    while (at != at[at]).any():
        at = at[at]
    return at


def centroid_sums(parent: np.ndarray, weight: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Sums of `own` (one row per node) over every node's subtree.

    `parent` holds positions, -1 for tops; `weight` is any total over subtrees to which each node itself adds at least 1.
    """
    parent, weight, sums = parent.copy(), weight.copy(), own.copy()
    open_, top = np.arange(len(parent)), _tops(parent)
    while len(open_):
        heavy = open_[2 * weight[open_] >= weight[top[open_]]]  # in each component, the upper end of one path
        heavy = heavy[np.lexsort((weight[heavy], top[heavy]))]
        centre = heavy[np.append(True, top[heavy[1:]] != top[heavy[:-1]])]
        place = np.full(len(parent), -1)
        place[centre] = np.arange(len(centre))

        path, above = parent[centre], parent[open_]
        child = open_[(above >= 0) & (place[above] >= 0)]
        of = place[parent[child]]
        parent[child] = parent[centre] = -1
        top = _tops(parent)
        pieces = np.zeros_like(own)
        np.add.at(pieces, top[open_], own[open_])
        total = own[centre]
        np.add.at(total, of, pieces[child])

        sums[centre] += total - own[centre]
        lost = weight[centre]
        while len(path := path[(on := path >= 0)]):
            total, lost = total[on], lost[on]
            sums[path] += total
            weight[path] -= lost
            path = parent[path]
        open_ = open_[place[open_] < 0]
    return sums


def _sum_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish `leaves` and `saved` of whole components."""
    for table in _whole_groups(batches, "top", NODES_IN_TASK):
        nodes, parents, tops = (_names(table, c) for c in ("node", "parent", "top"))
        both, place = np.unique(np.concatenate([nodes, parents]), axis=0, return_inverse=True)
        at = np.full(len(both), -1)
        at[place[: len(nodes)]] = np.arange(len(nodes))
        parent = np.where((nodes == tops).all(axis=1), -1, at[place[len(nodes) :]])
        own = np.stack([table.column(c).to_numpy() for c in ("own_leaves", "own_saved")], axis=1)
        more = centroid_sums(parent, table.column("below").to_numpy(), own) - own
        for i, column in enumerate(("leaves", "saved")):
            done = pa.array(table.column(column).to_numpy() + more[:, i])
            table = table.set_column(table.schema.get_field_index(column), column, done)
        yield from table.to_batches()


def _split_large(nodes: DataFrame, prefixes: DataFrame, most: int) -> DataFrame:
    """Split components of more than `most` nodes at their centroids until none is left.

    A centroid becomes a component of its own, with its sums done but for what the last step adds to any component: the
    sums inside it, which here are none.
    """
    while True:
        large = stored(nodes.groupBy("top").agg(F.count("*").alias("nodes"), F.max("below").alias("whole"))
                       .where(F.col("nodes") > most).drop("nodes"), "large-components")
        if large.isEmpty():
            return nodes
        centre = F.min_by(F.struct("node", "conv_id", "depth", "below"), "below").alias("centre")
        centres = stored(nodes.join(large, "top").where("2 * below >= whole").groupBy("top").agg(centre), "centroids")

        # The branch that a node lies in is named by its conversation's prefix one turn longer than the centroid.
        split = nodes.join(centres, "top", "left").withColumn(
            "turns", F.when(F.col("depth") > F.col("centre.depth"), F.col("centre.depth") + 1))
        branch = prefixes.select(F.col("conv_id").alias("of"), F.col("depth").alias("turns"), F.col("node").alias("branch"),
                                 F.col("parent").alias("fork"))
        split = (split.join(branch, (split["conv_id"] == branch["of"]) & (split["turns"] == branch["turns"]), "left")
                 .drop("of", "turns")
                 .withColumn("under", F.coalesce(F.col("fork") == F.col("centre.node"), F.lit(False)))
                 .withColumn("is_centre", F.coalesce(F.col("node") == F.col("centre.node"), F.lit(False))))
        split = stored(split, "split-components")
        totals = stored(split.where("under or is_centre").groupBy("top").agg(
            F.max("centre").alias("centre"), F.sum("own_leaves").alias("more_leaves"), F.sum("own_saved").alias("more_saved"))
            .withColumn("lost", F.col("centre.below")), "centroid-totals")
        paths = (prefixes.join(totals.withColumn("conv_id", F.col("centre.conv_id")), "conv_id")
                 .where("depth <= centre.depth").select("node", "top", "more_leaves", "more_saved", "lost"))
        here = F.col("is_centre").cast("long")
        moved = split.join(paths, ["node", "top"], "left").na.fill(0, ["more_leaves", "more_saved", "lost"])
        nodes = stored(moved.select(
            F.when(F.col("is_centre"), F.col("node")).when(F.col("under"), F.col("branch")).otherwise(F.col("top")).alias("top"),
            *[c for c in nodes.columns if c not in ("top", "leaves", "saved", "below")],
            *[(F.col(c) + F.col(f"more_{c}") - here * F.col(f"own_{c}")).alias(c) for c in ("leaves", "saved")],
            F.when(F.col("is_centre"), F.lit(1)).otherwise(F.col("below") - F.col("lost")).cast("long").alias("below")), "components")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of each run of equal nodes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes, ids = _names(pa.Table.from_batches([batch]), "node"), batch.column("conv_id").to_pylist()
        first = np.flatnonzero(np.append(True, (nodes[1:] != nodes[:-1]).any(axis=1)))
        texts = [",".join(map(str, ids[i:j])) for i, j in zip(first.tolist(), [*first[1:].tolist(), len(ids)])]
        yield pa.RecordBatch.from_arrays([*[c.take(pa.array(first)) for c in batch.columns], pa.array(texts)], [*batch.schema.names, "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's whole list, read piece by piece."""
    node = digest = None
    for batch in batches:
        nodes, found = [], []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                digest.update(f",{ids}".encode())
                continue
            if node is not None:
                nodes.append(node)
                found.append(digest.hexdigest())
            node, digest = name, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, batch.schema.field("node").type), pa.array(found, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])


def _ends(prefixes: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node, by ascending id. Long lists are joined in pieces by many tasks."""
    name = "node struct<a: long, b: long>"
    ends = prefixes.where("below = 1").select("node", "conv_id")
    lists = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _listed, f"{name}, conv_id long, ids string")
    return lists.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digests, f"{name}, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, nodes_in_task: int = NODES_IN_TASK) -> DataFrame:
    """Every distinct beginning of the conversations in `turns` (`conv_id`, `turn`, `role`, `text`), the empty one included.

    `members` lists the conversations (`conv_id`) if some have no turns. Returned per node: `conv_id` (smallest member),
    `depth`, `parent_conv_id`, `n_convs` (members), `n_children`, `n_leaves` (childless nodes in its subtree),
    `saved_tokens` (bytes that need no second computation in its subtree: each node's last text times its members but one)
    and `ends_sha256` (SHA-256 of the comma-joined ids of the conversations that end there). See `number_turns` for nulls and
    ties. Other columns are ignored. Without conversations there is no node.
    """
    members = (turns if members is None else members).where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    prefixes = stored(_prefixes(turns, members), "prefixes")
    nodes = stored(prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("size").alias("size"), F.sum("below").alias("below")), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved, leaf = (F.col("n_convs") - 1) * F.col("size"), F.col("n_children").isNull().cast("long")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    tree = stored(nodes.join(children, "node", "left").join(above, "parent", "left").select(
        root.alias("top"), "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), leaf.alias("own_leaves"), saved.alias("own_saved"),
        leaf.alias("leaves"), saved.alias("saved"), "below"), "tree")
    parts = _split_large(tree, prefixes, nodes_in_task)
    summed = parts.repartition("top").sortWithinPartitions("top").mapInArrow(_sum_components, parts.schema)
    return summed.join(_ends(prefixes), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
