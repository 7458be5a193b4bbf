"""Words and tokens of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19  # the arrays made of a block take some 60 times its size
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of whole texts of about `limit` bytes.

    Yields the first row's number, the bytes, and the rows' offsets in them. A null is an
    empty text; a text longer than the limit is a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end), equal for equal bytes."""
    global _powers
    if len(_powers[0]) <= len(data):
        size = max(len(data) + 1, BLOCK_BYTES + 1)
        _powers = tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, x)))) for x in (_BASE, _INVERSE))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a run of texts, and each text's first word's number.

    A word is a longest run of bytes other than space and 9 to 13; only A-Z are lower-cased.
    The second array has one entry more than there are texts.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= blank[:-1]
    after = edge[1:].copy()
    after[:-1] |= blank[1:]
    starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
    lowered = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    return span_hashes(lowered, starts, ends), np.searchsorted(starts, offsets)


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs values[start : start + length], one after another."""
    first = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - first, lengths) + np.arange(int(lengths.sum()))]
