"""Approximate nearest neighbours by multiprobe p-stable hashing, with exact reranking.

Vectors of unit length are projected on random normal directions, shifted and cut into cells of one width; a few such
cells together name a bucket, and every table has its own directions. A query looks into its own bucket and then into
the ones reached by moving single cells up or down, the most promising first: the closer its projection lies to a
cell's edge, the likelier a neighbour fell just beyond it. Everything found in any table is ranked by exact cosine.

Rows and visits of a bucket meet in one task, which multiplies them as matrices and passes on each query's best only.
Large buckets are cut into slices that a query visits all, so a task never holds more than a bounded part of one.

Copies of a vector tie, so beyond the smallest ids that any result can need they take no part in the search, and
queries with equal vectors are answered once. That keeps large groups of copies out of the join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tribuna.llm.store import stored
from tribuna.llm.words import MIX, mixed


def probe_order(cells: int, probes: int) -> list[tuple[int, ...]]:
    """The first `probes` sets of moves, by expected cost; numbers are ranks of the 2 * cells edges by distance.

    Rank r and rank 2 * cells - 1 - r are the two edges of one cell, so no set holds both.
    """
    m = cells
    cost = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    cost += [1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2))
             for j in range(m + 1, 2 * m + 1)]
    found, heap = [()], [(cost[0], (0,))]
    while heap and len(found) < probes:
        _, moves = heapq.heappop(heap)
        if all(2 * m - 1 - r not in moves for r in moves):
            found.append(moves)
        last = moves[-1] + 1
        if last < 2 * m:
            for following in (moves[:-1] + (last,), moves + (last,)):
                heapq.heappush(heap, (sum(cost[r] for r in following), following))
    return found


class Tables:
    """The hash functions of all tables, the same in every task."""

    def __init__(self, dimensions: int, tables: int, cells: int, width: float, seed: int = 11):
        random = np.random.default_rng(seed)
        self.tables, self.cells, self.width = tables, cells, width
        self.directions = random.standard_normal((dimensions, tables * cells))
        self.shifts = random.uniform(0, width, tables * cells)
        self.salts = random.integers(1, 1 << 62, (tables, cells)).astype(np.uint64) | np.uint64(1)

    def _keys(self, cells: np.ndarray) -> np.ndarray:
        keys = mixed((cells.astype(np.int64).astype(np.uint64) * self.salts).sum(-1) + self.salts[:, 0] * MIX)
        return keys.astype(np.int64)

    def places(self, unit: np.ndarray) -> np.ndarray:
        return ((unit @ self.directions + self.shifts) / self.width).reshape(len(unit), self.tables, self.cells)

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """Bucket of each vector (rows) in each table (columns)."""
        return self._keys(np.floor(self.places(unit)))

    def probes(self, unit: np.ndarray, order: list[tuple[int, ...]]) -> np.ndarray:
        """Buckets to visit, most promising first: vectors x tables x len(order)."""
        places = self.places(unit)
        cells = np.floor(places)
        below = places - cells
        ranks = np.argsort(np.concatenate([below, 1 - below], -1), -1, kind="stable")
        out = np.empty((*cells.shape[:2], len(order)), np.int64)
        for i, moves in enumerate(order):
            moved = cells.copy()
            for r in moves:
                edge = ranks[..., r]
                np.put_along_axis(moved, edge[..., None] % self.cells, np.take_along_axis(
                    moved, edge[..., None] % self.cells, -1) + np.where(edge >= self.cells, 1, -1)[..., None], -1)
            out[..., i] = self._keys(moved)
        return out


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), dimensions)


class Best:
    """The best candidates of each query among those offered so far."""

    def __init__(self, most: int):
        self.most, self.held, self.rows = most, [], 0

    def offer(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        self.held.append((query, found, score))
        self.rows += len(query)

    def take(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, found, score = (np.concatenate(x) for x in zip(*self.held))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1])
        query, found, score = query[new], found[new], score[new]
        top = np.arange(len(query)) - np.searchsorted(query, query) < self.most
        self.held, self.rows = [], 0
        return query[top], found[top], score[top]


def _meet(batches: Iterator[pa.RecordBatch], dimensions: int, most: int) -> Iterator[pa.RecordBatch]:
    """Score visits against the rows of their bucket; batches come sorted by bucket, rows before visits."""
    best, bucket, ids, rows = Best(most), None, [], []

    def batch_of(held: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["q", "id", "score"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys, visit = batch.column("bucket").to_numpy(), batch.column("visit").to_numpy(zero_copy_only=False)
        number, values = batch.column("id").to_numpy(), _matrix(batch.column("v"), dimensions)
        values /= np.abs(values).max(1, keepdims=True)
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (visit[1:] != visit[:-1])) + 1
        for part in np.split(np.arange(len(keys)), cuts):
            if keys[part[0]] != bucket:
                bucket, ids, rows = keys[part[0]], [], []
            if not visit[part[0]]:
                ids.append(number[part])
                rows.append(values[part])
                continue
            if not ids:
                continue
            if len(ids) > 1:
                ids, rows = [np.concatenate(ids)], [np.concatenate(rows)]
            step = max(1, min(256, (1 << 22) // len(ids[0])))
            for at in range(0, len(part), step):
                asking = part[at : at + step]
                score = values[asking] @ rows[0].T
                # One more than needed: products of matrices round differently from row to row.
                few = min(2 * most, len(ids[0]))
                top = np.argpartition(-score, few - 1, 1)[:, :few]
                best.offer(np.repeat(number[asking], few), ids[0][top].ravel(), np.take_along_axis(score, top, 1).ravel())
        if best.rows > 500_000:
            held = best.take()
            if len(held[0]) > 250_000:
                yield batch_of(held)
            else:
                best.offer(*held)
    if best.rows:
        yield batch_of(best.take())


def nearest(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            tables: int = 2, cells: int = 6, probes: int = 240, width: float = 2.0,
            rows_in_slice: int = 100_000) -> DataFrame:
    """The `k` nearest rows found for each row that `queries` marks, by cosine in double precision.

    Returns query_id, rank (from 1), key and score, nearest first, ties to the smaller key. More `probes` find more of
    the true neighbours and read more rows. Buckets of more than `rows_in_slice` rows are cut. Keys must be whole numbers; rows without one take no part, nor do vectors
    that are null, zero, of another length than most, or hold nulls or values that are not finite. Rows repeated with
    their key count once. An empty table gives an empty result.
    """
    schema = f"query_id long, rank int, `{key}` long, score double"
    sizes = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dimensions = sizes["n"]
    functions, order = Tables(dimensions, tables, cells, width), probe_order(cells, probes)

    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where((F.size(vector) == dimensions) & whole & F.exists(vector, lambda x: x != 0) & F.col(key).isNotNull())
              .select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), queries.alias("asks"))
              .withColumn("same", F.xxhash64("v")))
    # Of equal vectors, the k + 1 smallest ids are all that a result can name.
    needed = (usable.select("id", "v", "same").distinct()
              .withColumn("copy", F.row_number().over(Window.partitionBy("same", "v").orderBy("id")))
              .where(F.col("copy") <= k + 1).select("id", "v"))
    asked = usable.where("asks").groupBy("same", "v").agg(F.min("id").alias("q"))
    kind = usable.schema["v"].dataType.simpleString()

    def hashed(to_keys):
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    values = _matrix(part.column("v"), dimensions)
                    values /= np.abs(values).max(1, keepdims=True)
                    keys = to_keys(values / np.linalg.norm(values, axis=1, keepdims=True)).reshape(len(values), -1)
                    offsets = np.arange(len(values) + 1, dtype=np.int32) * keys.shape[1]
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))
                    yield pa.RecordBatch.from_arrays([part.column("id"), part.column("v"), lists], ["id", "v", "buckets"])
        return added

    with_buckets = f"id long, v {kind}, buckets array<long>"
    index = needed.mapInArrow(hashed(functions.buckets), with_buckets).select("id", "v", F.explode("buckets").alias("bucket"))
    visits = (asked.select(F.col("q").alias("id"), "v").mapInArrow(hashed(lambda u: functions.probes(u, order)), with_buckets)
              .select("id", "v", F.explode(F.array_distinct("buckets")).alias("bucket")))
    large = F.broadcast(index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / rows_in_slice).alias("slices")).where("slices > 1"))
    slices = F.coalesce("slices", F.lit(1).cast("long"))
    index = (index.join(large, "bucket", "left")
             .select("id", "v", "bucket", F.pmod(F.xxhash64("id"), slices).alias("slice"), F.lit(False).alias("visit")))
    visits = (visits.join(large, "bucket", "left")
              .select("id", "v", "bucket", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"), F.lit(True).alias("visit")))
    best = (index.unionByName(visits).withColumn("bucket", F.xxhash64("bucket", "slice")).drop("slice")
            .repartition("bucket").sortWithinPartitions("bucket", "visit")
            .mapInArrow(lambda batches: _meet(batches, dimensions, k + 1), "q long, id long, score double")
            .groupBy("q", "id").agg(F.max("score").alias("score")))
    rough = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    best = best.withColumn("place", F.row_number().over(rough)).where(F.col("place") <= 2 * (k + 1)).select("q", "id")

    # The exact measure on the vectors as given decides order and ties.
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = _matrix(batch.column("query"), dimensions), _matrix(batch.column("v"), dimensions)
                score = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
                yield pa.RecordBatch.from_arrays([batch.column("q"), batch.column("id"), pa.array(score)], ["q", "id", "score"])

    scored = (best.join(needed, "id").join(asked.select("q", F.col("v").alias("query")), "q").select("q", "id", "query", "v")
              .mapInArrow(exact, "q long, id long, score double"))
    answers = stored(scored.groupBy("q").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id", "score")))
                                             .alias("found")), "neighbours")
    asking = (usable.where("asks").select("id", "same", "v").distinct()
              .join(asked, ["same", "v"]).select(F.col("id").alias("query_id"), "q"))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (asking.join(answers, "q").select("query_id", F.posexplode(others).alias("rank", "found"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("found.id").alias(key), "found.score"))
