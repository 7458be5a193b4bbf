"""Stacking differently shaped frames."""

from __future__ import annotations

from timbertrace.operators.sets import stack_segments


def test_stack_pads_with_typed_nulls_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "n int, s string")
    b = spark.createDataFrame([(2.5,)], "d double")
    out = stack_segments({"left": a, "right": b})
    assert out.columns == ["segment", "n", "s", "d"]
    assert dict(out.dtypes) == {"segment": "string", "n": "int", "s": "string", "d": "double"}
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [("left", 1, "x", None), ("left", 1, "x", None), ("right", None, None, 2.5)]
