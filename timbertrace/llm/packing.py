"""Packing of token sequences of bounded length, by bounded-space online best-fit.

Pieces arrive one by one. Each goes into the open bin that it fills best; without room it opens
a new one. At most `open_bins` bins are open: beyond that the fullest closes first. The open
bins are found in a bitset keyed by free space, so a piece takes a few integer operations,
whatever the number of bins.

The pieces are dealt by hash into groups of about `group_rows`, each packed by one task in hash
order, with the longest first in each short run of them. That makes the result the same on every run, bounds the memory, and leaves at most
`open_bins` bins less full than they could be in each group.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_BINS = 2048
GROUP_ROWS = 100_000
SORTED_RUN = 2000


def best_fit(lengths: Iterable[int], capacity: int, open_bins: int = OPEN_BINS) -> tuple[list[int], list[int]]:
    """The bin of each piece and the place in it. A piece of no length or beyond capacity is an error."""
    by_free: dict[int, list[int]] = {}
    mask = bins = opened = 0
    chosen, places = [], []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} does not fit a bin of {capacity}")
        roomy = mask >> length
        if roomy:
            free = length + (roomy & -roomy).bit_length() - 1
            number = by_free[free].pop()
            if not by_free[free]:
                mask &= ~(1 << free)
            opened -= 1
        else:
            free, number, bins = capacity, bins, bins + 1
        chosen.append(number)
        places.append(capacity - free)
        if free > length:
            if opened == open_bins:
                fullest = (mask & -mask).bit_length() - 1
                by_free[fullest].pop(0)
                if not by_free[fullest]:
                    mask &= ~(1 << fullest)
                opened -= 1
            by_free.setdefault(free - length, []).append(number)
            mask |= 1 << (free - length)
            opened += 1
    return chosen, places


def cut(encoded: DataFrame, capacity: int, end_id: int | None = None, ids: str = "ids") -> DataFrame:
    """Cut each row's token ids into pieces of `capacity`, the first being what remains.

    ids holds little-endian unsigned 32-bit integers; end_id, if given, is added to each row.
    Adds piece, start and length, and replaces ids by the piece's own. A row without ids has no
    piece.
    """
    others = [c for c in encoded.columns if c not in (ids, "piece", "start", "length")]
    closing = F.lit(b"" if end_id is None else end_id.to_bytes(4, "little"))
    whole = encoded.select(*others, F.concat(F.coalesce(ids, F.lit(b"")), closing).alias("_ids"))
    n = (F.length("_ids") / 4).cast("long")
    head = F.pmod(n - 1, F.lit(capacity)) + 1
    whole = whole.where(n > 0).withColumn("_head", head)
    pieces = whole.select("*", F.explode(F.sequence(F.lit(0), ((n - F.col("_head")) / capacity).cast("int"))).alias("piece"))
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("_head") + (F.col("piece") - 1) * capacity).cast("long")
    length = F.when(F.col("piece") == 0, F.col("_head")).otherwise(F.lit(capacity)).cast("long")
    pieces = pieces.withColumn("start", start).withColumn("length", length)
    own = F.substring(F.col("_ids"), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return pieces.select(*others, "piece", "start", "length", own.alias(ids))


def pack(pieces: DataFrame, capacity: int, keys: list[str], open_bins: int = OPEN_BINS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add sequence_id and offset to pieces, which are identified by `keys` and have a length.

    pieces is read twice, for its size and for its rows, and should be stored. Sequence ids are
    distinct but not gapless.
    """
    groups = max(1, -(-pieces.count() // group_rows))
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    order = F.xxhash64(*keys)
    dealt = pieces.select(*names, F.pmod(order, F.lit(groups)).alias("_group"), order.alias("_order"))

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_order", *keys], kind="stable").reset_index(drop=True)
        rows = rows.iloc[np.lexsort([rows.index, -rows["length"], rows.index // SORTED_RUN])]
        chosen, places = best_fit(rows["length"].tolist(), capacity, open_bins)
        return rows[names].assign(sequence_id=[int(key[0]) << 32 | n for n in chosen], offset=places)

    schema = pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("_group").applyInPandas(packed, schema)
