"""Removing lines that repeat, exactly or with a few edits, across all documents.

Two lines within `edits` edits of each other share at least one of `edits + 1` equal segments, at nearly the same
place. So every line is indexed by the hashes of its segments, together with its length, and looks up those of its own
substrings that could be a segment of a line as long as it or a little shorter. Lines that meet under a key are
compared by their edit distance. The first line of a kind stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tribuna.llm.shared_keys import sieve, with_shared_keys
from tribuna.llm.store import free_name, stored
from tribuna.llm.words import BLOCK_BYTES, EXACT, INVERSE_POWERS, MIX, POWERS, lines_of, mixed, small_batches, span_hashes

LINES_IN_TASK = 20_000


def _shared_start(a: str, b: str, i: int, j: int) -> int:
    """How many characters are the same in `a` from `i` on and in `b` from `j` on."""
    most, done, step = min(len(a) - i, len(b) - j), 0, 16
    while done < most and a[i + done : i + done + step] == b[j + done : j + done + step]:
        done, step = done + step, 2 * step
    if done >= most:
        return most
    while step > 1:  # they differ within the next `step` characters
        step = (step + 1) // 2
        if a[i + done : i + done + step] == b[j + done : j + done + step]:
            done += step
    return min(done, most)


def edit_distance_within(a: str, b: str, most: int) -> bool:
    """Whether at most `most` insertions, deletions and replacements turn one text into the other.

    For each number of edits and each shift between the texts, only the furthest place reached is kept, so the work
    hardly grows with the length of the texts.
    """
    end = len(a) - len(b)
    if abs(end) > most:
        return False
    reached = {0: _shared_start(a, b, 0, 0)}
    for edits in range(most + 1):
        if reached.get(end, -1) >= len(a):
            return True
        if edits == most:
            return False
        further = {}
        for shift in range(-edits - 1, edits + 2):
            i = max(reached.get(shift, -2) + 1, reached.get(shift - 1, -2) + 1, reached.get(shift + 1, -2))
            i = min(i, len(a), len(b) + shift)
            if i >= max(0, shift):
                further[shift] = i + _shared_start(a, b, i, i - shift)
        reached = further
    return False


def odd_characters(text: str) -> np.uint64:
    """A bit for each of 64 classes of characters: whether the text has an odd number of them.

    An edit changes two bits at most, so lines whose bits differ in more places need no comparison.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.packbits((np.bincount(points & 63, minlength=64) & 1).astype(np.uint8)).view(np.uint64)[0]


def _long_hash(points: np.ndarray) -> int:
    """The hash that a substring has within a block, summed piece by piece."""
    total = 0
    for at in range(0, len(points), BLOCK_BYTES):
        piece = points[at : at + BLOCK_BYTES].astype(np.uint64)
        total += int((mixed(piece + MIX) * POWERS[: len(piece)]).sum()) * pow(int(POWERS[1]), at, 1 << 64)
    return total % (1 << 64)


def line_keys(texts: list[str], edits: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) of all segments and of all substrings to look up, for a hash block of lines or one longer line."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    lengths = np.array([len(t) for t in texts], np.int64)
    line_start = np.cumsum(lengths) - lengths
    parts, out = edits + 1, []
    if len(points) <= BLOCK_BYTES:
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(mixed(points.astype(np.uint64) + MIX) * POWERS[: len(points)], out=sums[1:])

    def hashed(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        if len(points) <= BLOCK_BYTES:
            return (sums[begin + size] - sums[begin]) * INVERSE_POWERS[begin]
        return np.array([_long_hash(points[b : b + n]) for b, n in zip(begin, size)], np.uint64)

    def add(lines: np.ndarray, start: np.ndarray, size: np.ndarray, length: np.ndarray, part: int) -> None:
        begin = line_start[lines] + start
        key = mixed(hashed(begin, size))
        out.append((lines, mixed(key * MIX + (length * parts + part).astype(np.uint64))))

    every = np.arange(len(texts))
    for shorter in range(edits + 1):
        length = lengths - shorter  # of the line that is looked for
        for part in range(parts):
            # The last segments are one character longer where the length does not divide evenly.
            small, longer = length // parts, length % parts
            size = small + (part >= parts - longer)
            place = part * small + np.maximum(0, part - (parts - longer))
            # Edits left of the segment shift it by at most `part`, those right of it by at most the rest.
            for shift in range(-edits, edits + 1):
                if abs(shift) > part or abs(shift - shorter) > edits - part:
                    continue
                start = place + shift
                fits = (start >= 0) & (start + size <= lengths) & (length > 0)
                add(every[fits], start[fits], size[fits], length[fits], part)
    lines, keys = (np.concatenate(x) for x in zip(*out))
    return lines, keys


def _blocks(lengths: list[int]) -> Iterator[slice]:
    at = total = 0
    for i, n in enumerate(lengths):
        if total + n > BLOCK_BYTES:
            yield slice(at, i)
            at, total = i, 0
        total += n
    yield slice(at, len(lengths))


def similar_lines(docs: DataFrame, text: str, edits: int, least_length: int, firsts: DataFrame) -> DataFrame:
    """`line` hashes that have an earlier line within `edits` edits; equal lines have equal hashes.

    `firsts` has the `first` place of every `line`, which tells what is earlier.
    """
    def long_lines(column: pa.Array) -> tuple[np.ndarray, list[str]]:
        data, start, end, _, _ = lines_of(column)
        fit = end - start >= least_length
        start, end = start[fit], end[fit]
        hashes, first = np.unique(span_hashes(data, start, end, EXACT), return_index=True)
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start[first], end[first])]
        return hashes.astype(np.int64), texts

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text, BLOCK_BYTES):
            hashes, texts = long_lines(batch.column(text))
            for part in _blocks([len(t) for t in texts]):
                if texts[part]:
                    lines, keys = line_keys(texts[part], edits)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(hashes[part][lines])], ["key", "line"])

    met = stored(with_shared_keys(docs.select(text).mapInArrow(keyed, "key long, line long"), "key", "line"), "line-keys")
    wanted = met.select("line").distinct()
    is_wanted = sieve(met, "line")

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            hashes, texts = long_lines(batch.column(text))
            kept = np.flatnonzero(is_wanted(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[kept]), pa.array([texts[i] for i in kept], pa.string())], ["line", "text"])

    texts = stored(docs.select(text).mapInArrow(spelled, "line long, text string").join(wanted, "line", "left_semi")
                   .groupBy("line").agg(F.first("text").alias("text")).join(firsts.select("line", "first"), "line"), "line-texts")
    # Large groups are cut: each earlier line lies in one slice, each later one visits all slices.
    slices = (met.groupBy("key").count().where(F.col("count") > LINES_IN_TASK)
              .select("key", F.ceil(F.col("count") / LINES_IN_TASK).alias("slices")))
    rows = met.join(slices, "key", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    rows = (rows.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
            .withColumn("earlier", F.pmod("line", "slices") == F.col("slice")).drop("slices").join(texts, "line"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, bits = None, [], np.zeros(64, np.uint64)
        for batch in batches:
            found = set()
            for key, part, line, earlier, value in zip(*(batch.column(c).to_pylist() for c in ("key", "slice", "line", "earlier", "text"))):
                if (key, part) != group:
                    group, held = (key, part), []
                own = odd_characters(value)
                if line not in found:
                    close = np.flatnonzero(np.bitwise_count(bits[: len(held)] ^ own) <= 2 * edits)
                    if any(edit_distance_within(value, held[i], edits) for i in close):
                        found.add(line)
                if earlier:
                    if len(held) == len(bits):
                        bits = np.concatenate([bits, np.zeros_like(bits)])
                    bits[len(held)] = own
                    held.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.int64())], ["line"])

    return (rows.select("key", "slice", "first", "line", "earlier", "text").repartition("key", "slice")
            .sortWithinPartitions("key", "slice", "first", "line").drop("first").mapInArrow(compared, "line long").distinct())


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = 2,
                        least_length: int = 24) -> DataFrame:
    """Take out every line that repeats another one; adds a struct `lines` with the numbers `all` and `dropped`.

    Of equal lines the first stays, by key (null last) and place; a line of `least_length` bytes or more also goes if
    it is within `edits` edits of a line whose first place is earlier. Blank lines stay. A null text stays null. Rows with equal key and text are one document and stay alike. An
    empty table gives an empty result.
    """
    doc = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.xxhash64(text).alias("digest"))
    kind = docs.select(doc.alias("doc")).schema["doc"].dataType.simpleString()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            data, start, end, row, number = lines_of(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(row)), pa.array(number.astype(np.int32)),
                 pa.array(span_hashes(data, start, end, EXACT).astype(np.int64))], ["doc", "number", "line"])

    places = stored(docs.select(doc.alias("doc"), text).mapInArrow(listed, f"doc {kind}, number int, line long"), "lines")
    firsts = places.groupBy("line").agg(F.min(F.struct("doc", "number")).alias("first"), F.count(F.lit(1)).alias("n"))
    near = similar_lines(docs, text, edits, least_length, firsts).withColumn("near", F.lit(True))
    repeated = stored(firsts.join(near, "line", "left").where("near or n > 1")
                      .select("line", F.when(F.col("near").isNull(), F.col("first")).alias("first")), "repeated-lines")
    gone = (places.join(repeated, "line").where(F.col("first").isNull() | (F.struct("doc", "number") != F.col("first")))
            .groupBy("doc").agg(F.collect_set("number").alias("gone")))
    row, at, out = "row", free_name(docs, "gone"), free_name(docs, "lines")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value, numbers in zip(batch.column(text).to_pylist(), batch.column(at).to_pylist()):
                lines, gone = (value or "").split("\n"), set(numbers or ())
                texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else value)
                counts.append({"all": len(lines) if value else 0, "dropped": len(gone)})
            names = [n for n in batch.schema.names if n != at]
            columns = [pa.array(texts, pa.string()) if n == text else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.struct([("all", pa.int32()), ("dropped", pa.int32())]))],
                                             [*names, out])

    marked = (docs.select(F.struct(*docs.columns).alias(row), doc.alias("doc")).join(gone, "doc", "left")
              .select(f"{row}.*", F.col("gone").alias(at)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return marked.mapInArrow(cut, f"{fields}, `{out}` struct<all:int,dropped:int>")
