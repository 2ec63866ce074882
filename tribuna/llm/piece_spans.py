"""Encoding texts with a SentencePiece model, with the bytes of the original text that every piece stands for.

A text is first normalised by the model's own character map: at each place the longest entry that fits is replaced, and
each byte of the result keeps the place it came from. The pieces of the normalised text then project to spans of the
original. The library only splits text that is normalised already, in blocks that no piece can reach across, so memory
stays bounded for texts of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tribuna.llm.store import free_name
from tribuna.llm.words import small_batches

BLANK = "▁".encode()
BLOCK = 1 << 16


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a serialised protocol buffer."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            length = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at : at + length]
            at += length


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 bytes, whose values point at replacement strings."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = memoryview(compiled[4 : 4 + size]).cast("I") if size else memoryview(b"")
        self._replacements = compiled[4 + size :]
        self._starts: dict[tuple[str, str], bool] = {}

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    def longest(self, text: bytes, at: int = 0) -> tuple[int, bytes, bool]:
        """End and replacement of the longest entry that `text` has at `at` (end -1: none), and whether more text could fit."""
        units, end, value = self._units, -1, 0
        place = self._children(units[0])
        for i in range(at, len(text)):
            place ^= text[i]
            unit = units[place]
            if unit & 0x800000FF != text[i]:
                break
            place ^= self._children(unit)
            if unit & 256:
                end, value = i + 1, units[place] & 0x7FFFFFFF
        else:
            return end, self._string(value) if end >= 0 else b"", True
        return end, self._string(value) if end >= 0 else b"", False

    def _string(self, start: int) -> bytes:
        return self._replacements[start : self._replacements.index(0, start)]

    def _may_start(self, pair: tuple[str, str]) -> bool:
        """Whether an entry can begin with the first character when the second one follows."""
        known = self._starts.get(pair)
        if known is None:
            end, _, open_end = self.longest("".join(pair).encode())
            known = self._starts[pair] = end >= 0 or open_end
        return known

    def matches(self, text: str) -> list[tuple[int, int, bytes]]:
        """First byte, end and replacement of every entry met when reading `text` from left to right."""
        if not len(self._units) or not text:
            return []
        points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        pairs, which = np.unique(points << 21 | np.append(points[1:], 0), return_inverse=True)
        starts = np.array([self._may_start((chr(p >> 21), chr(p & 0x1FFFFF) if p & 0x1FFFFF else "")) for p in pairs.tolist()])
        ends = np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        data, reached, found = text.encode(), 0, []
        for i in np.flatnonzero(starts[which]).tolist():
            first = int(ends[i - 1]) if i else 0
            if first >= reached:
                end, replacement, _ = self.longest(data, first)
                if end >= 0:
                    found.append((first, end, replacement))
                    reached = end
        return found


class SpanEncoder:
    """Ids and byte spans by one model file. User-defined symbols, which escape the character map, are not supported."""

    def __init__(self, path: str):
        import sentencepiece
        with open(path, "rb") as file:
            model = file.read()
        rules = dict(_fields(next((value for field, value in _fields(model) if field == 3), b"")))
        self.map = CharacterMap(rules.get(2, b"") or bytes(4))
        self.prefix, self.trim, self.escape = (bool(rules.get(i, 1)) for i in (3, 4, 5))
        as_it_is = b"\x12\x00\x18\x00\x20\x00\x28\x00"  # no map, no leading blank, no trimming, no escapes
        self._split = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a" + bytes([len(as_it_is)]) + as_it_is)
        self.begin, self.end, self.unknown = self._split.bos_id(), self._split.eos_id(), self._split.unk_id()
        pieces = [self._split.id_to_piece(i) for i in range(self._split.get_piece_size())]
        self._lengths = np.array([1 if self._split.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        blank = BLANK.decode()
        self._cut = None if any(blank in p.lstrip(blank) for p in pieces) else re.compile(b"(?<!" + BLANK + b")" + BLANK)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in the original that it stands for."""
        data = text.encode()
        parts, places, at = [], [], 0
        for first, end, replacement in [*self.map.matches(text), (len(data), len(data), b"")]:
            parts += [data[at:first], replacement]
            places += [np.arange(at, first), np.full(len(replacement), first)]
            at = end
        out, source = np.frombuffer(b"".join(parts), np.uint8), np.concatenate(places)
        blank = out == 32
        if self.trim:
            first = ~blank | ~np.append(True, blank[:-1])
            out, source, blank = out[first], source[first], blank[first]
        if self.prefix and len(data) and (len(out) or not self.trim):
            out, blank = np.append(np.uint8(32), out), np.append(True, blank)
            source = np.append(source[:1] if len(source) else 0, source)
        if self.escape:
            width = np.where(blank, len(BLANK), 1)
            first = (np.cumsum(width) - width)[blank]
            out, source = np.repeat(out, width), np.repeat(source, width)
            for i, byte in enumerate(BLANK):
                out[first + i] = byte
        normal, last = out.tobytes(), BLANK if self.escape else b" "
        source = np.append(source, len(data) if len(out) else 0)
        while self.trim and normal.endswith(last):
            normal = normal[: -len(last)]
        return normal, source[: len(normal) + 1]

    def _blocks(self, text: bytes) -> Iterator[bytes]:
        at = 0
        while self._cut and len(text) - at > BLOCK:
            found = self._cut.search(text, at + BLOCK)
            if not found:
                break
            yield text[at : found.start()]
            at = found.start()
        yield text[at:]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids between begin and end id, and the places that part them: id i stands for bytes [places[i], places[i + 1])."""
        normal, source = self.normalise(text)
        ids, lengths = [], []
        for block in self._blocks(normal):
            found = np.array(self._split.encode(block.decode()), np.int64)
            size = self._lengths[found]
            if (found == self.unknown).any():
                named = self._split.encode(block.decode(), out_type=str)  # an unknown piece is its own text
                size = np.where(found == self.unknown, [len(p.encode()) for p in named], size)
            ids.append(found)
            lengths.append(size)
        edges = np.cumsum(np.concatenate([[0], *lengths]))
        places = source[edges]
        return np.concatenate([[self.begin], *ids, [self.end]]), np.concatenate([places[:1], places, places[-1:]])


def encode_spans(docs: DataFrame, model: str, text: str = "text", out: str = "pieces") -> DataFrame:
    """Add `out`: a struct of `ids` (unsigned 32-bit little-endian numbers), `n_ids`, and `places` (array of int).

    Id i stands for bytes places[i] to places[i + 1] of the UTF-8 text; begin and end ids stand for none. A null or empty
    text is those two ids alone. If a column is called `out` already, underscores are added to the new name. `model` is a
    file that every executor has. An empty table gives an empty result; repeated rows are encoded one by one.
    """
    out = free_name(docs, out)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpanEncoder(model)
        for batch in small_batches(batches, text):
            ids, counts, places = [], [], []
            for value in batch.column(text):
                found, at = encoder.encode(value.as_py() or "")
                ids.append(found.astype("<u4").tobytes())
                counts.append(len(found))
                places.append(at.astype(np.int32))
            offsets = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
            spans = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(places)))
            pieces = pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(counts, pa.int64()), spans],
                                                ["ids", "n_ids", "places"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces], [*batch.schema.names, out])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(encoded, ", ".join([*fields, f"`{out}` struct<ids: binary, n_ids: long, places: array<int>>"]))


def decode_ids(docs: DataFrame, model: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Replace `ids`, a binary column as `encode_spans` makes it, by the text that the ids stand for; null stays null."""
    rest = [c for c in docs.columns if c != ids]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece
        processor = sentencepiece.SentencePieceProcessor(model_file=model)
        for batch in batches:
            texts = [None if v is None else processor.decode(np.frombuffer(v, "<u4").tolist()) for v in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], pa.array(texts, pa.string())], [*rest, out])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != ids]
    return docs.mapInArrow(decoded, ", ".join([*fields, f"`{out}` string"]))
