"""Quality classifier: logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates.

A text is the unit vector of its counts of words and word pairs, hashed to a fixed number of weights. Training reads a
bounded number of labelled texts in one task, in an order given by a hash; scoring is a sparse dot product in every
task, with the weights sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tribuna.llm.store import free_name, stored
from tribuna.llm.words import EXACT, MIX, mixed, small_batches, words_of

BITS = 20


def text_features(column: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, weight number, value) of every distinct n-gram, rows ascending and of unit length."""
    words = words_of(column, EXACT)
    pair = mixed(words.key[:-1] * MIX + words.key[1:])
    same = np.flatnonzero(words.row[:-1] == words.row[1:])
    row = np.concatenate([words.row, words.row[same]])
    slot = np.concatenate([words.key, pair[same]]) >> np.uint64(64 - bits)
    both, counts = np.unique((row.astype(np.uint64) << np.uint64(bits)) | slot, return_counts=True)
    row = (both >> np.uint64(bits)).astype(np.int64)
    value = np.sqrt(counts.astype(np.float64))
    length = np.sqrt(np.bincount(row, counts, minlength=len(column)))
    return row, (both & np.uint64((1 << bits) - 1)).astype(np.int64), value / length[row]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Leader:
    """Follow the regularised leader, with one learning rate for each weight; the last weight is the constant."""

    def __init__(self, bits: int = BITS, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        kept = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, kept / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, slot: np.ndarray, value: np.ndarray, label: int) -> None:
        slot, value = np.append(slot, len(self.z) - 1), np.append(value, 1.0)
        w, n = self.weights(slot), self.n[slot]
        gradient = (_sigmoid(w @ value) - label) * value
        self.n[slot] = n + gradient**2
        self.z[slot] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w


def train(labelled: DataFrame, text: str = "text", label: str = "label", passes: int = 4, bits: int = BITS) -> np.ndarray:
    """Weights learned from `labelled`, one after the other in one task; callers bound its rows.

    Null texts count as empty. Without rows all weights are 0, so every score is a half.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            row, slot, value = text_features(batch.column(text), bits)
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            slots = pa.ListArray.from_arrays(pa.array(cuts), pa.array(slot.astype(np.int32)))
            values = pa.ListArray.from_arrays(pa.array(cuts), pa.array(value.astype(np.float32)))
            yield pa.RecordBatch.from_arrays([batch.column("turn"), batch.column(label).cast(pa.int32()), slots, values],
                                             ["turn", "label", "slots", "values"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            labels = batch.column("label").to_pylist()
            at = batch.column("slots").offsets.to_numpy()
            slots, values = batch.column("slots").values.to_numpy(), batch.column("values").values.to_numpy()
            examples += [(slots[a:b].copy(), values[a:b].copy(), y) for a, b, y in zip(at, at[1:], labels)]
        leader = Leader(bits)
        for _ in range(passes):
            for slot, value, y in examples:
                leader.learn(slot, value.astype(np.float64), y)
        yield pa.RecordBatch.from_arrays([pa.array([leader.weights().astype(np.float32).tobytes()])], ["weights"])

    rows = labelled.withColumn("turn", F.xxhash64(text, label)).mapInArrow(
        features, "turn long, label int, slots array<int>, values array<float>")
    found = (stored(rows, "quality-examples").coalesce(1).sortWithinPartitions("turn", "label")
             .mapInArrow(learn, "weights binary").first())
    return np.frombuffer(found[0], np.float32) if found else np.zeros((1 << bits) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score") -> DataFrame:
    """Replace `text` by the probability that its label is 1; a null or empty text gets that of the constant alone.

    If another column is named `name` already, the new one gets underscores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(np.asarray(weights, np.float32))
    bits = (len(weights) - 1).bit_length() - 1 if len(weights) > 2 else 1
    rest = [c for c in docs.columns if c != text]
    name = free_name(docs.drop(text), name)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = sent.value
        for batch in small_batches(batches, text):
            row, slot, value = text_features(batch.column(text), bits)
            sums = np.bincount(row, w[slot] * value, minlength=batch.num_rows) + w[-1]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], pa.array(_sigmoid(sums))], [*rest, name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text]
    return docs.mapInArrow(scored, ", ".join([*fields, f"`{name}` double"]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(`text`, label) of at most `most` labelled rows, chosen by a hash of their key.

    Keys with a null or contradicting labels are left out.
    """
    sure = (labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias("label"), F.max(label).alias("other"))
            .where("label = other").select(key, "label"))
    chosen = stored(sure.orderBy(F.xxhash64(key), key).limit(most), "quality-labels")
    return docs.select(key, text).join(chosen, key).select(text, "label")
