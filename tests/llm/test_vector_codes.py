"""Vector codes against plain loops over all entries."""

from __future__ import annotations

import math

import numpy as np

from timbertrace.llm import vector_codes


def plainly(rows: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = {k: [math.floor(1024 * x) for x in v] for k, v in rows.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(whole[k], p) for k in sorted(whole)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in whole.values():
                members.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e for i, e in enumerate(book)]
    found = {k: [nearest(cut(v, p), books[p]) for p in range(parts)] for k, v in whole.items()}
    return {k: (bytes(i for _, i in f).hex(), sum(d for d, _ in f)) for k, f in found.items()}, books


def test_codes_equal_plain_loops(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(scale=0.2, size=(60, 8))
    vectors = [*base, *(base[:30] + rng.normal(scale=0.003, size=(30, 8))), *base[:10], *np.round(base[:20], 1)]  # near copies, copies and ties
    rows = {i * 3: v.tolist() for i, v in enumerate(vectors)}
    odd = [(1, None), (2, [None] * 8), (4, [float("nan")] * 8), (5, [float("-inf")] + [0.0] * 7)]
    frame = spark.createDataFrame([(k, "x", v) for k, v in [*rows.items(), *odd]], "vec_id long, code string, embedding array<double>").repartition(5)
    codes, codebooks = vector_codes.compress(spark, frame, parts=2, entries=12, rounds=3)
    wanted, books = plainly(rows, 2, 12, 3)
    assert {r["vec_id"]: (r["code"].hex(), r["error"]) for r in codes.collect()} == wanted
    assert codebooks.entries.tolist() == books


def test_no_nearest_entry_is_dominated_and_cells_are_used_again():
    rng = np.random.default_rng(4)
    entries = rng.integers(-300, 300, size=(64, 6))
    parts = np.concatenate([rng.integers(-400, 400, size=(500, 6)), entries, entries + 1])
    for bits in (0, 4, 8):
        grid = vector_codes.Grid(entries, bits)
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        for _ in range(2):
            at, apart = grid.nearest(parts)
            assert at.tolist() == distances.argmin(axis=1).tolist() and apart.tolist() == distances.min(axis=1).tolist()
        assert len(grid.known) == len(np.unique(parts >> bits, axis=0))


def test_odd_lengths_are_filled_up_and_large_numbers_bounded(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0]), (3, []), (4, [1e300, -1e300]), (4, [0.5, 0.5])]
    codes, codebooks = vector_codes.compress(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=2)
    assert codebooks.entries.shape == (2, 5, 2)
    assert sorted((r["vec_id"], r["error"]) for r in codes.collect()) == [(1, 0), (2, 0), (3, 0), (4, 0), (4, 0)]


def test_an_empty_table_has_no_codes(spark):
    codes, _ = vector_codes.compress(spark, spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert codes.isEmpty()
