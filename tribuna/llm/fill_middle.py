"""Turning texts into fill-in-the-middle examples: a text is cut twice, and its middle moves to the end.

A text's units are its words, each with the white space before it, and the white space at the end. Cuts are drawn as
numbers of units and have to be found in the text. A wavelet matrix over the classes of its bytes (does a character start
here, does a unit end here) answers how many units or characters lie before any place; bisection on those ranks finds the
place of a cut. One matrix serves all texts of a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribuna.llm.store import free_name
from tribuna.llm.words import IS_WHITE, small_batches, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
CHARACTER, UNIT_END = 1, 2


class WaveletMatrix:
    """How often each of 2**bits classes occurs before any place of a sequence, in bits / 4 bytes per element."""

    def __init__(self, classes: np.ndarray, bits: int):
        self._planes = []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(classes) // 64 + 1, "<u8")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.cumsum(np.append(np.uint64(0), np.bitwise_count(words[:-1])), dtype=np.int64)
            self._planes.append((words, before, len(classes) - int(ones.sum())))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """Occurrences of class `value` before each place `at`."""
        low, high = np.zeros_like(at), at
        for bit, (words, before, zeros) in zip(reversed(range(len(self._planes))), self._planes):
            ones = [before[x >> 6] + np.bitwise_count(words[x >> 6] & ((np.uint64(1) << (x & 63).astype(np.uint64)) - np.uint64(1)))
                    for x in (low, high)]
            low, high = (zeros + o if value >> bit & 1 else x - o for x, o in zip((low, high), ones))
        return high - low


class Cuts:
    """Numbers of units and characters in the texts of one batch, and the places of cuts."""

    def __init__(self, column: pa.Array):
        self.data, offsets = text_bytes(column)
        self.start, self.end = offsets[:-1], offsets[1:]
        white = IS_WHITE[self.data]
        ends = ~white & np.append(white[1:], True)
        ends[self.end[self.end > self.start] - 1] = True
        character = (self.data & 0xC0) != 0x80
        self._classes = WaveletMatrix(character * np.uint8(CHARACTER) + ends * np.uint8(UNIT_END), 2)
        self.units = self._units_before(self.end) - self._units_before(self.start)

    def _units_before(self, at: np.ndarray) -> np.ndarray:
        return self._classes.rank(UNIT_END, at) + self._classes.rank(UNIT_END | CHARACTER, at)

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        before = [self._classes.rank(CHARACTER, x) + self._classes.rank(UNIT_END | CHARACTER, x) for x in (start, end)]
        return before[1] - before[0]

    def after(self, units: np.ndarray) -> np.ndarray:
        """The place behind that many units of each text: the first one with as many unit ends before it."""
        wanted = self._units_before(self.start) + units
        low, high = self.start.copy(), self.end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._units_before(middle) >= wanted
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low


def move_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 50, suffix_first: int = 80,
                seed: int = 42, out: str = "example") -> DataFrame:
    """Add `out`: a struct of `n` (units), `form`, `prefix_chars`, `middle_chars` and `output`, the example itself.

    `percent` of the texts are cut, the others stay `plain`; of the cut ones `suffix_first` per cent have the suffix before
    the prefix (`spm`), the others after it (`psm`). Draws depend on `seed` and `key` alone, so reruns agree, and repeated
    rows are cut alike. Empty texts and texts that hold a marker stay plain; a null text counts as empty, a null key as an
    empty one. If a column is called `out` already, underscores are added to the new name.
    """
    out = free_name(docs, out)

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            cuts = Cuts(batch.column(text))
            keys = ["" if k is None else k for k in batch.column(key).to_pylist()]
            draws = np.array([np.frombuffer(hashlib.sha256(f"{seed}:{k}".encode()).digest()[:16], ">u4") for k in keys], np.int64)
            first, second = (draws[:, i] % (cuts.units + 1) for i in (0, 1))
            left, right = cuts.after(np.minimum(first, second)), cuts.after(np.maximum(first, second))
            forms, outputs = [], []
            data = cuts.data
            for i, (start, end) in enumerate(zip(cuts.start.tolist(), cuts.end.tolist())):
                whole = data[start:end].tobytes()
                if draws[i, 2] % 100 >= percent or not whole or any(m in whole for m in (PREFIX, SUFFIX, MIDDLE)):
                    forms.append("plain")
                    outputs.append(whole)
                    continue
                a, b = int(left[i]) - start, int(right[i]) - start
                front, back = (PREFIX, whole[:a]), (SUFFIX, whole[b:])
                forms.append("spm" if draws[i, 3] % 100 < suffix_first else "psm")
                outputs.append(b"".join([*(back + front if forms[-1] == "spm" else front + back), MIDDLE, whole[a:b]]))
            plain = np.array([f == "plain" for f in forms], bool)
            example = pa.StructArray.from_arrays(
                [pa.array(cuts.units), pa.array(forms, pa.string()), pa.array(cuts.characters(cuts.start, left), mask=plain),
                 pa.array(cuts.characters(left, right), mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
                ["n", "form", "prefix_chars", "middle_chars", "output"])
            yield pa.RecordBatch.from_arrays([*batch.columns, example], [*batch.schema.names, out])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    struct = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>"
    return docs.mapInArrow(moved, ", ".join([*fields, f"`{out}` {struct}"]))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "<P>|<S>|<M>", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
