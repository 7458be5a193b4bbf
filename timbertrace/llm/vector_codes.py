"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are scaled to whole numbers, so that all sums are exact and no grouping of rows changes a
codebook. Codebooks are refined in rounds of one pass each, in which every task sums up the parts of
each entry; only these sums are shuffled, and one row for each entry reaches the driver.

The nearest entry is sought through a coarse grid. The first part that falls into a cell finds which
entries can be nearest anywhere in it: an entry whose least distance from the cell's box is more than
another one's greatest distance is dominated. The rest are remembered for the cell, and only those
are compared exactly, for this part and all others in the cell.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbertrace.llm.shared_files import write_once

SCALE = 1024
LARGEST = 1 << 24  # scaled components beyond it count as this, so that squares fit into 64 bits
CELL_BITS = 4  # a grid cell is 2 ** 4 scaled units wide
CELLS = 200_000  # remembered at once
ROWS = 1024  # of a batch that are compared at once


class Grid:
    """The nearest entries of one codebook, with the candidates of each grid cell remembered."""

    def __init__(self, entries: np.ndarray, cell_bits: int = CELL_BITS):
        self.entries, self.bits = entries, cell_bits
        self.known: dict[bytes, np.ndarray] = {}

    def candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell the entries that no other one dominates in its whole box, in order.

        The box's distances are bounded through its centre and its half diagonal.
        """
        side = 1 << self.bits
        centres = (cells << self.bits) + (side - 1) / 2
        squares = (centres**2).sum(axis=1)[:, None] - 2 * centres @ self.entries.T + (self.entries.astype(float) ** 2).sum(axis=1)
        away = np.sqrt(np.maximum(squares, 0))
        reach = (side - 1) / 2 * np.sqrt(cells.shape[1])
        slack = 1e-6 * (1 + away.max(initial=0))  # more than rounding can be off
        return [np.flatnonzero(row) for row in away - reach <= away.min(axis=1, keepdims=True) + reach + slack]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equally near ones, and its squared distance."""
        cells = parts >> self.bits
        names = [row.tobytes() for row in cells]
        if len(self.known) > CELLS:
            self.known.clear()
        new = {name: i for i, name in enumerate(names) if name not in self.known}
        if new:
            self.known.update(zip(new, self.candidates(cells[list(new.values())])))
        chosen = [self.known[name] for name in names]
        counts = np.array([len(c) for c in chosen])
        entry, row = np.concatenate(chosen), np.repeat(np.arange(len(parts)), counts)
        apart = parts[row] - self.entries[entry]
        distance = np.einsum("ij,ij->i", apart, apart)
        least = np.minimum.reduceat(distance, np.cumsum(counts) - counts)
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.unique(row[hits], return_index=True)[1]]], least


@dataclass(frozen=True)
class Codebooks:
    """The entries by part, entry and position within the part, as scaled whole numbers."""

    entries: np.ndarray

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def scaled(vectors: DataFrame, parts: int, vector: str = "embedding") -> DataFrame:
    """Replace the vector by scaled, its components times SCALE rounded down.

    Vectors that are null or hold a null, NaN or infinite component are dropped. Shorter vectors than
    the longest, and lengths that the parts do not divide, are filled up with zeros.
    """
    limit = float(LARGEST)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector).isNotNull() & finite)
    longest = kept.agg(F.max(F.size(vector))).first()[0] or 1
    width = -(-longest // parts) * parts
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(limit)), F.lit(-limit))).cast("int"))
    filled = F.concat(whole, F.array_repeat(F.lit(0), width - F.size(vector)))
    return kept.select(*[c for c in vectors.columns if c not in (vector, "scaled")], filled.alias("scaled"))


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Rows of scaled vectors as an array by row, part and position."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), parts, -1)


def train(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, key: str = "vec_id") -> Codebooks:
    """Refine codebooks that start as the parts of the vectors with the smallest keys.

    vectors has been through `scaled` and is read once a round. With fewer vectors than entries there
    are as many entries as vectors; without any there is one, of zeros.
    """
    first = [r["scaled"] for r in vectors.select(key, "scaled").orderBy(key, "scaled").limit(entries).collect()]
    books = np.array(first or [[0] * parts], dtype=np.int64).reshape(len(first) or 1, parts, -1).transpose(1, 0, 2)
    width = books.shape[2]
    names = [f"s{i}" for i in range(width)]
    for _ in range(rounds):
        current = books.copy()

        def summed(batches, current=current):
            grids = [Grid(book) for book in current]
            sums, counts = np.zeros(current.shape, dtype=np.int64), np.zeros(current.shape[:2], dtype=np.int64)
            for batch in batches:
                rows = _matrix(batch.column(0), parts)
                for start in range(0, len(rows), ROWS):
                    for p, grid in enumerate(grids):
                        own = rows[start : start + ROWS, p]
                        at, _ = grid.nearest(own)
                        np.add.at(sums[p], at, own)
                        counts[p] += np.bincount(at, minlength=counts.shape[1])
            p, entry = np.nonzero(counts)
            if len(p):
                yield pa.RecordBatch.from_arrays([pa.array(p, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[p, entry]), *map(pa.array, sums[p, entry].T)], ["part", "entry", "n", *names])

        partial = vectors.select("scaled").mapInArrow(summed, "part int, entry int, n long, " + ", ".join(f"{c} long" for c in names))
        for row in partial.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(c) for c in names]).collect():  # one for each entry at most
            books[row[0], row[1]] = np.array(row[3:], dtype=np.int64) // row[2]
    return Codebooks(books)


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace scaled by code, the parts' entries with a byte for each (two beyond 256 entries), and
    error, the sum of their squared distances."""
    others = [c for c in vectors.columns if c not in ("scaled", "code", "error")]
    books = codebooks.entries
    kind = np.uint8 if books.shape[1] <= 256 else np.dtype(">u2")

    def coded(batches):
        grids = [Grid(book) for book in books]
        for batch in batches:
            rows = _matrix(batch.column(0), len(books))
            codes, errors = np.zeros(rows.shape[:2], dtype=kind), np.zeros(len(rows), dtype=np.int64)
            for start in range(0, len(rows), ROWS):
                for p, grid in enumerate(grids):
                    codes[start : start + ROWS, p], distance = grid.nearest(rows[start : start + ROWS, p])
                    errors[start : start + ROWS] += distance
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)], [*batch.schema.names[1:], "code", "error"])

    return vectors.select("scaled", *others).mapInArrow(coded, vectors.select(*others).schema.add("code", "binary").add("error", "long"))


def compress(spark: SparkSession, vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors and encode them: the codes, stored, and the codebooks."""
    kept = write_once(spark, scaled(vectors, parts, vector), "scaled")
    codebooks = train(kept, parts, entries, rounds, key)
    return write_once(spark, encode(kept, codebooks), "codes"), codebooks
