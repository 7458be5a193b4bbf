"""Stacking differently shaped DataFrames under a segment tag."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_segments(segments: Mapping[str, DataFrame], columns: Sequence[str] | None = None,
                   segment_column: str = "segment") -> DataFrame:
    """``UNION ALL`` of the frames, each tagged with its segment name.

    Columns missing from a frame are padded with NULLs typed like the column in
    the frames that have it; duplicates are kept. ``columns`` fixes the output
    order (default: the union of all columns in first-seen order).
    """
    types: dict[str, str] = {}
    for df in segments.values():
        for field in df.schema.fields:
            types.setdefault(field.name, field.dataType.simpleString())
    order = list(columns) if columns is not None else [segment_column, *types]
    parts = []
    for name, df in segments.items():
        present = set(df.columns)
        parts.append(df.select(*[
            F.lit(name).alias(c) if c == segment_column
            else (F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c))
            for c in order]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
