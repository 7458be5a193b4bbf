"""Stored mart tables with atomic replacement.

A stored table is a folder holding complete versions, each written by Spark's
Parquet writer into its own sub-folder, plus an append-only commit log. A new
version becomes current only when its commit record is appended after the data
write has finished, so readers always see either the previous complete version
or the new complete one. A write that stops part-way leaves an uncommitted
folder that no reader ever resolves to; a rerun simply writes a new version.
Nothing is removed here: committed versions stay until an operator's retention
job clears them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at_us", T.LongType()),
    T.StructField("label", T.StringType()),
])


class MartStore:
    """The stored mart at ``location`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def table_folder(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _commits(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.table_folder(name)}/_commits")
        except AnalysisException:
            return None

    def _latest(self, name: str):
        """The latest commit record, or None for a missing table."""
        commits = self._commits(name)
        return commits and commits.orderBy(F.col("committed_at_us").desc(), F.col("version").desc()).first()

    def current_version(self, name: str) -> str | None:
        """The version folder of the latest commit, or None for a missing table."""
        latest = self._latest(name)
        return latest and latest["version"]

    def latest_label(self, name: str) -> str | None:
        """What the latest commit says about its version, such as the time of a load."""
        latest = self._latest(name)
        return latest and latest["label"]

    def versions(self, name: str) -> list[str]:
        """All committed versions, oldest first: one for each load."""
        commits = self._commits(name)
        return [] if commits is None else [r["version"] for r in commits.orderBy("committed_at_us", "version").select("version").collect()]

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def path(self, name: str) -> str:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no stored table {name} under {self.location}")
        return f"{self.table_folder(name)}/{version}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of a stored table."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, *, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), range_partitions: int | None = None) -> str:
        """Writes ``df`` as a new version and then commits it; returns the version.

        With ``partition_by`` the version is laid out in one folder per value;
        with ``sort_by`` rows are range-partitioned on the partition and sort
        columns (so a dominant partition value is still spread over many tasks)
        and sorted within each file.
        """
        version = self.stage(name, df, partition_by=partition_by, sort_by=sort_by,
                             range_partitions=range_partitions)
        self.commit(name, version)
        return version

    def stage(self, name: str, df: DataFrame, *, partition_by: Sequence[str] = (),
              sort_by: Sequence[str] = (), range_partitions: int | None = None) -> str:
        """Writes ``df`` as a new, not yet visible version; returns the version."""
        version = f"v-{time.time_ns() // 1000:016d}-{uuid.uuid4().hex[:12]}"
        out = df
        keys = [*partition_by, *sort_by]
        if sort_by:
            n = range_partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_folder(name)}/{version}")
        return version

    def commit(self, name: str, version: str, label: str | None = None) -> None:
        """Makes a staged version the current one."""
        record = self.spark.createDataFrame([(name, version, time.time_ns() // 1000, label)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.table_folder(name)}/_commits")
