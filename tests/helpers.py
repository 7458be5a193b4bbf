"""Small-table builders and comparison helpers for the tests."""

from __future__ import annotations

import decimal
from collections.abc import Iterable, Mapping

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbertrace.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from timbertrace.sources.tables import Sources


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """A source relation from partial rows: unnamed columns are NULL."""
    schema = SOURCE_SCHEMAS[name]
    data = [tuple(_value(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def _value(v, dtype):
    from pyspark.sql import types as T
    import datetime as dt
    if v is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(str(v))
    if isinstance(dtype, T.DateType) and isinstance(v, str):
        return dt.date.fromisoformat(v)
    if isinstance(dtype, T.TimestampNTZType) and isinstance(v, str):
        return dt.datetime.fromisoformat(v)
    return v


def sources(spark: SparkSession, **tables: Iterable[Mapping]) -> Sources:
    """Sources where unnamed relations are empty."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in SOURCE_TABLES}
    return Sources(spark, "unused", overrides=frames)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    cols = columns or tuple(df.columns)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def by_key(df: DataFrame, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}


def duckdb_over(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{directory}/{name}.parquet')")
    return con


def normalised(values: Iterable[tuple]) -> list[tuple]:
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, decimal.Decimal):
            return v.normalize()
        return v
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


__all__ = ["F", "by_key", "duckdb_over", "normalised", "plan_text", "rows", "sources", "table"]
