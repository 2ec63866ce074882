"""Packing token sequences: deficit round-robin over source queues.

The documents of each source form a queue. Every sequence is one round: each queue gets credit for its target share of
the sequence, spends it in whole tokens, and carries what is left over into the next round. Queues that run dry leave
their share to the others. The state of that walk after any number of tokens follows from the queues' lengths alone
(the next token always comes from the queue that is furthest behind), so tasks need no hand-over: each one knows where
its documents lie in their queues and derives which sequences they reach, across batches and partitions alike.

No sequence holds padding: the tokens behind the last full one go to sequences whose lengths are powers of two.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tribuna.llm.store import stored
from tribuna.llm.words import small_batches

PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_CACHED = 300_000


class ByteTokenizer:
    """Token ids of a byte-level BPE file of the `tokenizers` library, whose ids are the ranks of its merges.

    Texts are cut before single blanks, where no token of this kind of vocabulary can reach across, and the ids of each
    piece are remembered, so repeated words are encoded once in a task.
    """

    def __init__(self, path: str):
        import regex
        import tiktoken
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encode = tiktoken.Encoding("corpus", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._unsafe = regex.compile(r"\s \s|\s \Z")
        self._ids: dict[str, bytes] = {}
        self._special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self._markers = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def ids(self, text: str) -> bytes:
        """The ids as unsigned 32-bit little-endian numbers; a special token written out in the text is that token."""
        out, at = [], 0
        for marker in self._markers.finditer(text):
            out += [self._plain_ids(text[at : marker.start()]), self._special[marker[0]]]
            at = marker.end()
        return b"".join([*out, self._plain_ids(text[at:])]) if out else self._plain_ids(text)

    def _plain_ids(self, text: str) -> bytes:
        if not text:
            return b""
        if self._unsafe.search(text):
            return np.array(self._encode(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        known, encode = self._ids, self._encode
        out = [np.array(encode(first), "<u4").tobytes()]
        for piece in rest:
            ids = known.get(piece)
            if ids is None:
                ids = np.array(encode(" " + piece), "<u4").tobytes()
                if len(piece) < 40:
                    if len(known) >= MOST_CACHED:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = 0, text: str = "text", source: str = "source") -> DataFrame:
    """Replace `text` by `ids` (16- or 32-bit numbers), `n_ids`, and the place in the task's own queue: `part`, `place`.

    Every document ends with `end_id`; a null or empty text is that id alone.
    """
    rest = [c for c in docs.columns if c != text]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteTokenizer(tokenizer).ids
        end = np.array([end_id], "<u4").tobytes()
        part, reached = TaskContext.get().partitionId(), {}
        for batch in small_batches(batches, text):
            ids, counts, places = [], [], []
            for value, queue in zip(batch.column(text), batch.column(source).to_pylist()):
                found = np.frombuffer(encode(value.as_py() or "") + end, "<u4")
                place = reached.get(queue, 0)
                reached[queue] = place + len(found)
                ids.append((found.astype("<u2") if found.max() < 65536 else found).tobytes())
                counts.append(len(found))
                places.append(place)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], pa.array(ids, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array([part] * len(ids), pa.int64()), pa.array(places, pa.int64())],
                [*rest, "ids", "n_ids", "part", "place"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text]
    return docs.mapInArrow(encoded, ", ".join([*fields, "ids binary", "n_ids long", "part long", "place long"]))


class Schedule:
    """Which tokens of each queue come before any point of the packed stream.

    While queues with lengths `n` share a stretch of the stream, token i of a queue is due at (i + 1/2) / n of it. That
    is round-robin by deficits: the queue furthest behind its share is served next.
    """

    def __init__(self, lengths: list[int], shares: list[float]):
        left, shares = np.array(lengths, np.int64), np.array(shares, np.float64)
        shares = np.where(shares > 0, shares, 1e-9)
        self.total = int(left.sum())
        self.starts, self.bases, self.quotas = [0], [np.zeros(len(left), np.int64)], []
        while left.any():
            rounds = np.min(left[left > 0] / shares[left > 0])
            quota = np.minimum(left, np.rint(rounds * shares).astype(np.int64))
            quota[(left / shares <= rounds * (1 + 1e-12))] = left[(left / shares <= rounds * (1 + 1e-12))]
            self.quotas.append(quota)
            left = left - quota
            self.bases.append(self.bases[-1] + quota)
            self.starts.append(self.starts[-1] + int(quota.sum()))

    def before(self, points: np.ndarray) -> np.ndarray:
        """Tokens of each queue (columns) among the first `points` tokens of the stream (rows)."""
        out = np.zeros((len(points), len(self.bases[0])), np.int64)
        stretch = np.searchsorted(self.starts, points, "right") - 1
        for s in np.unique(stretch):
            rows = np.flatnonzero(stretch == s)
            if s == len(self.quotas):
                out[rows] = self.bases[s]
                continue
            quota, due = self.quotas[s], points[rows] - self.starts[s]
            live = quota > 0
            taken = np.zeros((len(rows), len(quota)), np.int64)
            taken[:, live] = np.floor(due[:, None] / quota.sum() * quota[live] + 0.5)
            taken = np.minimum(taken, quota)
            lengths = np.where(live, quota, 1)
            while (over := taken.sum(1) - due).any():
                # Give back the tokens that are due last, or take the ones due next, one for each row at a time.
                more, less = np.flatnonzero(over < 0), np.flatnonzero(over > 0)
                last = np.where(taken[less] > 0, (taken[less] - 0.5) / lengths, -1)
                taken[less, last.shape[1] - 1 - last[:, ::-1].argmax(1)] -= 1
                following = np.where(taken[more] < quota, (taken[more] + 0.5) / lengths, np.inf)
                taken[more, following.argmin(1)] += 1
            out[rows] = self.bases[s] + taken
        return out

    def edges(self, first: int, last: int, length: int) -> np.ndarray:
        """Start points of the sequences `first` to `last`, both included; the end of the stream follows the last one."""
        numbers = np.arange(first, last + 1)
        full, rest = divmod(self.total, length)
        points, tail = numbers * length, full * length
        sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        tails = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return np.where(numbers <= full, points, tail + tails[np.clip(numbers - full, 0, len(sizes))]).astype(np.int64)

    def sequences(self, length: int) -> int:
        full, rest = divmod(self.total, length)
        return full + rest.bit_count()


def _cuts(schedule: Schedule, queue: int, start: int, end: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences that hold tokens `start` to `end` of a queue: number, first token of the queue there, and offset of it."""
    count = schedule.sequences(length)

    def holding(token: int) -> int:
        low, high = 0, count  # the last sequence that starts at or before the token
        while high - low > 1:
            middle = (low + high) // 2
            reached = schedule.before(schedule.edges(middle, middle, length))[0, queue]
            low, high = (middle, high) if reached <= token else (low, middle)
        return low

    first, last = holding(start), holding(end - 1)
    before = schedule.before(schedule.edges(first, last + 1, length))
    # Inside a sequence the queues follow each other in a fixed order.
    offset = (before[1:, :queue] - before[:-1, :queue]).sum(1)
    return np.arange(first, last + 2), before[:, queue], offset


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, key: str = "doc_id", text: str = "text",
         source: str = "source", targets: Mapping[str | None, float] | None = None) -> DataFrame:
    """Pieces of documents with their places in sequences of at most `length` tokens.

    `targets` weighs the sources' shares of every sequence; without it they share by their numbers of tokens, which
    empties all queues together. Columns: key, start, length, ids (binary), ids_crc32, doc_tokens, sequence_id, offset.
    Each token lies in exactly one piece. A null source is a queue of its own, repeated rows are packed each for
    itself, and an empty table gives no pieces.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    tokens = stored(tokenize(rows, tokenizer, end_id), "tokens")
    parts = tokens.groupBy("part", "source").agg(F.sum("n_ids").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(parts.select(F.col("part").alias("p"), F.col("source").alias("s"), "n",
                                 F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("queued")), "token-queues")
    totals = {r["s"]: r["n"] for r in starts.groupBy("s").agg(F.sum("n").alias("n")).collect()}
    queues = sorted(totals, key=lambda s: (s is None, s or ""))
    shares = [float((targets or totals).get(q, 0)) for q in queues]
    lengths, number = [totals[q] for q in queues], {q: i for i, q in enumerate(queues)}

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule = Schedule(lengths, shares)
        for batch in batches:
            place = batch.column("place").to_numpy() + batch.column("queued").to_numpy()
            counts, keys = batch.column("n_ids").to_numpy(), batch.column("key")
            queue = np.array([number[s] for s in batch.column("source").to_pylist()])
            ids = [np.frombuffer(b.as_buffer(), f"<u{len(b.as_buffer()) // n}").astype("<u4")
                   for b, n in zip(batch.column("ids"), counts)]
            doc, cols = [], [[] for _ in range(4)]
            for q in np.unique(queue):
                of_queue = np.flatnonzero(queue == q)
                of_queue = of_queue[np.argsort(place[of_queue], kind="stable")]
                # Documents that follow each other in the queue share one look at the schedule.
                breaks = np.flatnonzero(place[of_queue][1:] != (place + counts)[of_queue][:-1]) + 1
                for run in np.split(of_queue, breaks):
                    low, high = place[run[0]], place[run[-1]] + counts[run[-1]]
                    sequence, at, offset = _cuts(schedule, int(q), int(low), int(high), length)
                    edges = np.unique(np.concatenate([place[run], at[(at > low) & (at < high)], [high]]))
                    start, size = edges[:-1], np.diff(edges)
                    owner = np.searchsorted(place[run], start, "right") - 1
                    inside = np.searchsorted(at, start, "right") - 1
                    doc.append(run[owner])
                    for col, values in zip(cols, (start - place[run][owner], size, sequence[inside],
                                                  offset[inside] + start - at[inside])):
                        col.append(values)
            if not doc:
                continue
            doc = np.concatenate(doc)
            start, size, sequence, offset = (np.concatenate(c) for c in cols)
            bodies = [ids[d][a : a + n].tobytes() for d, a, n in zip(doc, start, size)]
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(doc)), pa.array(start), pa.array(size), pa.array(bodies, pa.binary()),
                 pa.array([zlib.crc32(b) for b in bodies], pa.int64()), pa.array(counts[doc]), pa.array(sequence),
                 pa.array(offset)],
                [key, "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    placed = (tokens.join(starts.drop("n"), (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
              .select("key", "source", "ids", "n_ids", "place", "queued"))
    return placed.mapInArrow(pieces, f"`{key}` {rows.schema['key'].dataType.simpleString()}, start long, length long, "
                             "ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
