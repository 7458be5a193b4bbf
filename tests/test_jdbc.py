"""Columns as they are handed to a serving database (no database is needed to check it)."""

from __future__ import annotations

from timbertrace.sources.jdbc import serving_columns


def test_whole_numbers_are_written_as_bigints_and_the_rest_unchanged(spark):
    df = spark.createDataFrame([(1, 2, "a b", None, True)], "a int, bc smallint, d string, e decimal(8,1), f boolean")
    out = serving_columns(df)
    assert out.dtypes == [("a", "bigint"), ("bc", "bigint"), ("d", "string"), ("e", "decimal(8,1)"), ("f", "boolean")]
    assert [tuple(r) for r in out.collect()] == [(1, 2, "a b", None, True)]
