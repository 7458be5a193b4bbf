"""Texts rearranged for fill-in-the-middle training, and put together again.

A text is cut at two line ends, drawn by a hash of its key, into prefix, middle and suffix. These
are written in another order with a mark before each, so that a model learns to fill the middle in.

No text is handled as a whole after it is cut. It becomes pieces of whole lines, keyed by document
and position in the output; Spark deals them by document and sorts them within each partition, and
a worker reads them in order with one running digest. The marks found on the way tell where each
piece stood in the text, so a second sort within the same partitions restores it, without another
shuffle. A document's length is therefore bounded by disk and not by memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbertrace.llm.text_arrays import text_blocks

PIECE_BYTES = 1 << 16
BATCH_BYTES = 1 << 22
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class FillInMiddle:
    """The marks, and how many of a hundred texts are rearranged, and of those with the suffix first."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rearranged: int = 100
    suffix_first: int = 50
    seed: int = 7

    def marks(self) -> list[bytes]:
        """In the order of the text."""
        return [m.encode() for m in (self.prefix, self.middle, self.suffix)]

    def draws(self, key: object) -> list[int]:
        """Four whole numbers below 2 ** 32 that the key and the seed decide; a null key is an empty one."""
        digest = hashlib.sha256(f"{self.seed}:{'' if key is None else key}".encode()).digest()
        return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def _runs(ends: np.ndarray, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Cut [start, stop) into runs of whole lines up to PIECE_BYTES; a longer line is cut itself."""
    while start < stop:
        last = int(ends[np.searchsorted(ends, start + PIECE_BYTES, side="right") - 1])
        after = min(stop, last if last > start else start + PIECE_BYTES)
        yield start, after
        start = after


def arranged(key: object, data: np.ndarray, rule: FillInMiddle) -> tuple[tuple, list[bytes]]:
    """The facts (lines, form, code points of prefix and middle) and output pieces of one text's bytes."""
    ends = np.append(0, np.flatnonzero(data == 10) + 1)
    if ends[-1] < len(data):
        ends = np.append(ends, len(data))
    first, second, chosen, order = rule.draws(key)
    content, marks = data.tobytes(), rule.marks()
    if not content or chosen % 100 >= rule.rearranged or any(m in content for m in marks):
        return (len(ends) - 1, PLAIN, None, None), [content[a:b] for a, b in _runs(ends, 0, len(data))] or [b""]
    low, high = sorted(int(ends[draw % len(ends)]) for draw in (first, second))
    signs = (data & 0xC0) != 0x80
    spans = [(0, low), (low, high), (high, len(data))]
    suffix_first = order % 100 < rule.suffix_first
    pieces = []
    for part in (2, 0, 1) if suffix_first else (0, 2, 1):
        own = [content[a:b] for a, b in _runs(ends, *spans[part])] or [b""]
        pieces += [marks[part] + own[0], *own[1:]]
    return (len(ends) - 1, SPM if suffix_first else PSM, int(signs[:low].sum()), int(signs[low:high].sum())), pieces


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, content: int) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; content is the number of their binary column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[content] or b"") + 64
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _fields(key: pa.DataType, *others: tuple[str, pa.DataType]) -> pa.Schema:
    facts = [("n_lines", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
    return pa.schema([("key", key), ("row", pa.int64()), *facts, *others])


FACTS = "row long, n_lines long, form string, prefix_chars long, middle_chars long"


def rearrange(documents: DataFrame, rule: FillInMiddle = FillInMiddle(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rearranged texts as pieces in order: key, row, n_lines, form, prefix_chars, middle_chars,
    position and piece (bytes).

    row tells documents with the same key apart. A null text is an empty one. An empty text, one that
    holds a mark, and those that are not drawn stay as they are: their form is plain, and their
    prefix_chars and middle_chars are null. Other columns of documents are ignored.
    """
    kind = documents.schema[key].dataType.simpleString()

    def cut(batches):
        def rows():
            for batch in batches:
                keys, numbers = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for row, data, offsets in text_blocks(batch.column(2)):
                    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()), row):
                        facts, pieces = arranged(keys[i], data[a:b], rule)
                        yield from ((keys[i], numbers[i], *facts, place, piece) for place, piece in enumerate(pieces))

        first = next(batches, None)
        if first is not None:
            schema = _fields(first.schema.types[0], ("position", pa.int64()), ("piece", pa.binary()))
            batches = _with_first(first, batches)
            yield from _in_batches(rows(), schema, 7)

    texts = documents.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    pieces = texts.mapInArrow(cut, f"key {kind}, {FACTS}, position long, piece binary")
    return pieces.repartition("key", "row").sortWithinPartitions("key", "row", "position")


def _with_first(first, rest):
    yield first
    yield from rest


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def restore(pieces: DataFrame, rule: FillInMiddle = FillInMiddle()) -> DataFrame:
    """The pieces that rearrange made, without marks and in the order of the text again.

    Only the bytes of the output and its form are used. Each document's last row has no piece and
    holds output_sha256, the digest of the whole output. part and position give the order.
    """
    marks = rule.marks()

    def taken_apart(rows):
        document, digest, part = None, None, 0
        for key, row, *facts, position, piece in rows:
            if document is None or document[1] != row:
                if document:
                    yield (*document, len(marks), 0, None, digest.hexdigest())
                document, digest, part = (key, row, *facts), hashlib.sha256(), 0
            digest.update(piece)
            if facts[1] != PLAIN:
                begun = next((i for i, mark in enumerate(marks) if piece.startswith(mark)), None)
                if begun is not None:
                    part, piece = begun, piece[len(marks[begun]) :]
            yield (key, row, *facts, part, position, piece, None)
        if document:
            yield (*document, len(marks), 0, None, digest.hexdigest())

    def apart(batches):
        first = next(batches, None)
        if first is not None:
            schema = _fields(first.schema.types[0], ("part", pa.int32()), ("position", pa.int64()), ("piece", pa.binary()), ("output_sha256", pa.string()))
            yield from _in_batches(taken_apart(_rows(_with_first(first, batches))), schema, 8)

    kind = pieces.schema["key"].dataType.simpleString()
    found = pieces.mapInArrow(apart, f"key {kind}, {FACTS}, part int, position long, piece binary, output_sha256 string")
    return found.sortWithinPartitions("key", "row", "part", "position")


def digests(restored: DataFrame) -> DataFrame:
    """One row for each document that restore returns: its facts, output_sha256 and restored_sha256."""

    def summed(rows):
        digest = hashlib.sha256()
        for *document, part, position, piece, output in rows:
            if output is None:
                digest.update(piece)
            else:
                yield (*document, output.encode(), digest.hexdigest())
                digest = hashlib.sha256()

    def digested(batches):
        first = next(batches, None)
        if first is not None:
            schema = _fields(first.schema.types[0], ("output_sha256", pa.string()), ("restored_sha256", pa.string()))
            yield from _in_batches(summed(_rows(_with_first(first, batches))), schema, 6)

    kind = restored.schema["key"].dataType.simpleString()
    return restored.mapInArrow(digested, f"key {kind}, {FACTS}, output_sha256 string, restored_sha256 string")


def whole_texts(pieces: DataFrame) -> DataFrame:
    """key, row and text of pieces in either order, for texts that fit into memory."""
    place = F.struct("part", "position") if "part" in pieces.columns else F.struct("position")
    held = pieces.where("piece is not null").groupBy("key", "row").agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), "piece"))).alias("pieces"))
    joined = F.aggregate("pieces", F.lit(b""), lambda text, p: F.concat(text, p["piece"]))
    return held.select("key", "row", F.decode(joined, "UTF-8").alias("text"))
