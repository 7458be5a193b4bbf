"""Stored tables that are merged into bucket by bucket.

A bucket holds the rows of a fixed number of consecutive ids and has versions of its own. A merge writes
new versions of the buckets that hold a changed id and leaves the files of all others as they are. As new
and recently changed rows mostly have the highest ids, it rewrites the end of the table and little else.
One commit names the new versions of all its buckets, so a reader sees either none or all of a merge, and
what a stopped merge has written is never read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "id_range bigint, version string, committed_at_us bigint, filled boolean"


class BucketedTable:
    """The table in ``folder``, with ``ids_per_bucket`` values of the whole number ``key`` in each bucket.

    The width stays the same for the life of a table. A bucket is written by one task, so choose it such
    that the rows of so many ids make up a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, ids_per_bucket: int = 1_000_000):
        self.spark, self.folder, self.key, self.width = spark, folder.rstrip("/"), key, ids_per_bucket

    def _bucket(self) -> Column:
        return F.coalesce(F.floor(F.col(self.key) / self.width), F.lit(-1)).cast("bigint").alias("id_range")

    def files(self) -> dict[int, str]:
        """The folder of each bucket's current version; buckets without rows have none."""
        try:
            commits = self.spark.read.schema(COMMITS).json(f"{self.folder}/_commits")
        except AnalysisException:  # nothing is stored yet
            return {}
        last = commits.groupBy("id_range").agg(F.max(F.struct("committed_at_us", "version", "filled")).alias("last"))
        current = last.filter("last.filled").select("id_range", "last.version").collect()  # one row for each bucket
        return {r["id_range"]: f"{self.folder}/{r['version']}/id_range={r['id_range']}" for r in current}

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The current rows. A table without any is empty if its schema is given, else an error."""
        files = self.files()
        if not files and schema is not None:
            return self.spark.createDataFrame([], schema)
        if not files:
            raise FileNotFoundError(f"no stored rows under {self.folder}")
        return self.spark.read.parquet(*files.values())

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """The rows with their bucket, each bucket in one partition."""
        return rows.withColumn("id_range", self._bucket()).repartition("id_range")

    def _write(self, rows: DataFrame, buckets: set[int]) -> None:
        """Store ``rows``, which are dealt, as the whole content of ``buckets`` and of any other bucket they fall into."""
        version = f"v-{time.time_ns() // 1000:016d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.folder}/{version}"
        rows.write.partitionBy("id_range").parquet(path)
        filled = {r[0] for r in self.spark.read.schema("id_range bigint").parquet(path).distinct().collect()}
        now = time.time_ns() // 1000
        records = [(bucket, version, now, bucket in filled) for bucket in sorted(buckets | filled)]
        if records:
            self.spark.createDataFrame(records, COMMITS).coalesce(1).write.mode("append").json(f"{self.folder}/_commits")

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table."""
        self._write(self._dealt(rows), set(self.files()))

    def _merged(self, stored: DataFrame, current: DataFrame, ids: DataFrame) -> DataFrame:
        """The stored rows of all ids but ``ids``, and the ``current`` ones.

        Rows and ids are dealt to their buckets together and compared there. A join would move the stored rows once
        for itself and once more for the buckets.
        """
        known = ids.filter(F.col(self.key).isNotNull())  # a row without an id is never replaced
        parts = [frame.withColumn("_part", F.lit(part)) for part, frame in enumerate([stored, known, current])]
        dealt = self._dealt(parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2]))
        replaced = F.max(F.col("_part") == 1).over(Window.partitionBy("id_range", self.key))
        return dealt.withColumn("_replaced", replaced).filter("_part = 2 OR NOT _replaced").drop("_part", "_replaced")

    def merge(self, current: DataFrame, changed: DataFrame) -> DataFrame:
        """Replace the stored rows of the ids in ``changed``, its only column, by their ``current`` rows.

        Returns the number of rows removed and inserted for each id that has any. It reads the versions
        from before the merge, whose files stay.
        """
        ids = changed.toDF(self.key).distinct()
        touched = {r[0] for r in ids.select(self._bucket()).distinct().collect()}
        files = self.files()
        before = [path for bucket, path in files.items() if bucket in touched]
        stored = self.spark.read.parquet(*before) if before else current.limit(0)
        if touched:
            self._write(self._merged(stored, current.select(*stored.columns), ids), touched)
        removed = stored.join(ids, self.key, "left_semi").select(self.key, F.lit(1).alias("removed"), F.lit(0).alias("inserted"))
        inserted = current.select(self.key, F.lit(0).alias("removed"), F.lit(1).alias("inserted"))
        return removed.unionByName(inserted).groupBy(self.key).agg(
            F.sum("removed").alias("rows_removed"), F.sum("inserted").alias("rows_inserted"))
