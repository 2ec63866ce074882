"""Words of text columns as arrays: where each word lies, which row it belongs to, and a 64-bit hash of it.

A word is a run of bytes other than the six ASCII white-space characters (blank and 0x09-0x0D). Hashes take A-Z as a-z
unless told to keep the case.
Everything works on Arrow string buffers with numpy, so a task never builds a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables() -> tuple[np.ndarray, ...]:
    codes = np.arange(256, dtype=np.uint64)
    exact = mixed((codes + np.uint64(1)) * MIX)
    folded = exact[np.where((codes >= 65) & (codes <= 90), codes + np.uint64(32), codes)]
    white = (codes == 32) | ((codes >= 9) & (codes <= 13))
    base = 0x5851F42D4C957F2D
    inverse = pow(base, -1, 1 << 64)
    powers = np.ones(BLOCK_BYTES + 1, np.uint64)
    inverses = np.ones(BLOCK_BYTES + 1, np.uint64)
    powers[1:], inverses[1:] = np.uint64(base), np.uint64(inverse)
    return exact, folded, white, np.multiply.accumulate(powers), np.multiply.accumulate(inverses)


EXACT, FOLDED, IS_WHITE, POWERS, INVERSE_POWERS = _tables()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words in reading order: `start` and `end` byte, `row` of the column, 64-bit `key`."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    key: np.ndarray

    def bounds(self, rows: int) -> np.ndarray:
        """Position of the first word of each row, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(rows + 1))


def _hash_block(data: np.ndarray, start: np.ndarray, end: np.ndarray, base: int, values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the spans of one block, by differences of a running sum."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * POWERS[: len(data)], out=sums[1:])
    spans = (sums[end - base] - sums[start - base]) * INVERSE_POWERS[start - base]
    return mixed(spans + (end - start).astype(np.uint64) * MIX)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
    """64-bit hashes of ascending byte spans by the `values` of their bytes; spans longer than a block are hashed piece by piece."""
    keys = np.zeros(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = int(start[i])
        j = int(np.searchsorted(end, base + BLOCK_BYTES, "right"))
        if j <= i:
            key = np.uint64(0)
            for at in range(base, int(end[i]), BLOCK_BYTES):
                to = min(int(end[i]), at + BLOCK_BYTES)
                piece = _hash_block(data[at:to], np.array([at]), np.array([to]), at, values)
                key = mixed(np.array([key]) * MIX + piece)[0]
            keys[i] = key
            i += 1
            continue
        keys[i:j] = _hash_block(data[base : int(end[j - 1])], start[i:j], end[i:j], base, values)
        i = j
    return keys


def words_of(column: pa.Array, values: np.ndarray = FOLDED) -> Words:
    """All words of a string column; `values=EXACT` tells upper from lower case."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_WHITE[data]
    if len(data):
        change = np.diff(inside)
        first, last = change[:-1] == 1, change[1:] == -1
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        joined = edges[(inside[edges] == 1) & (inside[edges + 1] == 1)]  # a word ends where its row does
        first[joined], last[joined - 1] = True, True
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    else:
        start = end = np.zeros(0, np.int64)
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, row, span_hashes(data, start, end, values))


def lines_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, and for each line with a word: start, end, row and number in its text."""
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 10)
    start = np.concatenate([offsets[:-1], breaks + 1])
    row = np.concatenate([np.arange(len(column)), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    ends = np.append(start[1:], 0)
    same = np.append(row[1:] == row[:-1], False)
    end = np.where(same, ends - 1, offsets[row + 1])
    number = np.arange(len(row)) - np.searchsorted(row, row)
    ink = np.concatenate([[0], np.cumsum(~IS_WHITE[data])])
    kept = ink[end] > ink[start]
    return data, start[kept], end[kept], row[kept], number[kept]


def shingles_of(words: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every run of `size` words; a row with fewer words gives its whole sequence as one."""
    bounds = words.bounds(rows)
    count = np.diff(bounds)
    total = len(words.key)
    keys = np.zeros(max(0, total - size + 1), np.uint64)
    for i in range(size):
        keys = mixed(keys * MIX + words.key[i : i + len(keys)])
    inside = np.flatnonzero(words.row[: len(keys)] == words.row[size - 1 :]) if len(keys) else np.zeros(0, np.int64)
    row, key = words.row[inside], keys[inside]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = []
        for r in short:
            key_of_row = np.array([count[r]], np.uint64)
            for k in words.key[bounds[r] : bounds[r + 1]]:
                key_of_row = mixed(key_of_row * MIX + k)
            whole.append(key_of_row[0])
        row, key = np.concatenate([row, short]), np.concatenate([key, np.array(whole, np.uint64)])
        order = np.argsort(row, kind="stable")
        row, key = row[order], key[order]
    return row, key


def small_batches(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about `most_bytes` of text, so that a task's arrays stay small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
