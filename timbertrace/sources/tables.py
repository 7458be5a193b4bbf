"""Reading the ERP source relations into DataFrames with their declared schemas.

Sources can be Parquet folders (one ``<name>.parquet`` per relation under a
root path) or a JDBC database. Column names are lower-cased, declared columns
are selected and checked for type, and extra columns are ignored. Nothing is
filtered, repaired or de-duplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SourceSchemaError(ValueError):
    """A source relation lacks a declared column or holds it with another type."""


# Types a declared column may be read from without losing information; the value
# is then cast to the declared type.
_WIDENING: dict[type, tuple[type, ...]] = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.ShortType, T.ByteType),
    T.TimestampNTZType: (),
}


def _fits(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, T.DecimalType) and isinstance(actual, T.DecimalType):
        int_digits_ok = (actual.precision - actual.scale) <= (declared.precision - declared.scale)
        return int_digits_ok and actual.scale <= declared.scale
    return isinstance(actual, _WIDENING.get(type(declared), ()))


def conform(df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Lower-cases column names and projects ``df`` onto the declared schema of ``name``.

    Raises :class:`SourceSchemaError` naming the table and column when a declared
    column is missing or has a type that does not fit the declared one.
    """
    schema = schema or SOURCE_SCHEMAS[name]
    lowered = df.toDF(*[c.lower() for c in df.columns])
    actual = {f.name: f.dataType for f in lowered.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name not in actual:
            raise SourceSchemaError(f"{name}.{field.name}: declared column is missing")
        if not _fits(actual[field.name], field.dataType):
            raise SourceSchemaError(
                f"{name}.{field.name}: found {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        col = F.col(field.name)
        if actual[field.name] != field.dataType:
            col = col.cast(field.dataType)
        columns.append(col.alias(field.name))
    return lowered.select(*columns)


def read_source(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    *,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reads one source relation and conforms it to its declared schema.

    ``fmt="parquet"`` reads ``<location>/<name>.parquet``. ``fmt="jdbc"`` reads the
    table or query given in ``options['dbtable']`` / ``options['query']`` (default:
    the relation name) through Spark's JDBC source; partitioned reads take the usual
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` options.
    """
    opts = dict(options or {})
    if fmt == "parquet":
        if location is None:
            raise ValueError("a Parquet source needs a location")
        path = f"{location.rstrip('/')}/{name}.parquet"
        try:
            return conform(spark.read.options(**opts).parquet(path), name)
        except SourceSchemaError as error:
            raise SourceSchemaError(f"{path}: {error}") from error
    if fmt == "jdbc":
        if "query" not in opts:
            opts.setdefault("dbtable", name)
        opts.setdefault("fetchsize", "10000")
        df = spark.read.format("jdbc").options(**opts).load()
    else:
        df = spark.read.format(fmt).options(**opts).load(f"{location.rstrip('/')}/{name}")
    return conform(df, name)


class Sources(dict):
    """The source relations of one extract, by name, read lazily and once."""

    def __init__(self, spark: SparkSession, location: str, *, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None,
                 overrides: Mapping[str, DataFrame] | None = None):
        super().__init__()
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.options = dict(options or {})
        for key, df in (overrides or {}).items():
            self[key] = df

    def __missing__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(name)
        df = read_source(self.spark, name, self.location, fmt=self.fmt,
                                options=self.options)
        self[name] = df
        return df

    def replaced(self, **frames: DataFrame) -> "Sources":
        """A copy in which the named relations are replaced by the given frames."""
        copy = Sources(self.spark, self.location, fmt=self.fmt, options=self.options)
        copy.update(self)
        copy.update(frames)
        return copy


def load_sources(spark: SparkSession, location: str, *, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None) -> Sources:
    """Returns a lazily reading :class:`Sources` for an extract at ``location``."""
    return Sources(spark, location, fmt=fmt, options=options)


def source_inventory(sources: Sources, tables: Iterable[str] = SOURCE_TABLES) -> DataFrame:
    """Reads every source table and reports ``table_name, row_count, column_count``.

    Reading conforms each table, so a missing or mistyped column fails here with
    the table and column named. The row count is the greatest of the columns'
    counts and that of all rows, which makes the scan read every value: one that
    does not fit, in whichever file, fails the run.
    """
    spark = sources.spark
    parts = []
    for name in tables:
        df = sources[name]
        counts = [F.count(F.col(c)) for c in df.columns]
        checked = df.agg(F.greatest(F.count(F.lit(1)), *counts).alias("row_count"))
        parts.append(checked.select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
