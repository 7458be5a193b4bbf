"""Writing facts to a relational serving database over JDBC.

Whole numbers are written as bigints, the database's dialect maps the other types,
rows are inserted in batches, and the fact's key becomes the table's primary key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BATCH_SIZE = 2000


def serving_columns(df: DataFrame) -> DataFrame:
    """``df`` with every whole number as a bigint, so that a column keeps its type
    when a later load holds larger numbers. The other types are the dialect's to map."""
    narrow = (T.ByteType, T.ShortType, T.IntegerType)
    return df.select(*[F.col(f.name).cast("bigint").alias(f.name) if isinstance(f.dataType, narrow) else F.col(f.name)
                       for f in df.schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, *, primary_key: Sequence[str] = (),
               namespace: str | None = None, batch_size: int = DEFAULT_BATCH_SIZE,
               properties: Mapping[str, str] | None = None) -> None:
    """Replaces ``table`` with ``df``: batched inserts from
    every partition in parallel, then the primary key and namespace statements
    run once over a driver-side connection."""
    options = {"url": url, "dbtable": table, "batchsize": str(batch_size), **(properties or {})}
    spark = df.sparkSession
    if namespace:
        _execute(spark, url, properties, f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    serving_columns(df).write.format("jdbc").mode("overwrite").options(**options).save()
    if primary_key:
        _execute(spark, url, properties,
                 f"ALTER TABLE {table} ADD PRIMARY KEY ({', '.join(primary_key)})")


def _execute(spark, url: str, properties: Mapping[str, str] | None, statement: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.createStatement().execute(statement)
    finally:
        connection.close()
