"""Structured Streaming jobs over the audit log (``product_log``).

Log rows arrive in id order, so back-dated rows arrive late; no job drops a
late row. Outputs are exactly once across stops and restarts:

* plain appends use Spark's file sink, whose commit log lists only the files
  of completed batches;
* aggregated outputs are written per micro-batch by ``foreachBatch`` into an
  :class:`EpochTable`, which records each batch attempt and lets readers take
  exactly one committed attempt per batch, so a batch replayed after a restart
  is never counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import timestamp_literal
from ..operators.quality import late_rows
from ..sources.buckets import BucketedTable
from ..sources.schemas import SOURCE_SCHEMAS

LOG_SCHEMA = SOURCE_SCHEMAS["product_log"]
WORK_ENTRY_PHRASES = ("added to work", "lisatud töösse")

_COMMITS = T.StructType([T.StructField("epoch", T.LongType()),
                         T.StructField("attempt", T.StringType())])


class EpochTable:
    """Append-only table of per-batch outputs with exactly-once reads.

    Each batch attempt writes its rows to its own folder and then appends a
    commit record. Readers keep, per batch, the first committed attempt: a
    batch that is run again after a restart adds an identical attempt that is
    ignored, and a stopped attempt without a commit record is never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, epoch: int) -> None:
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.path}/data/epoch={epoch}/attempt={attempt}")
        (self.spark.createDataFrame([(epoch, attempt)], _COMMITS).coalesce(1)
         .write.mode("append").json(f"{self.path}/_commits"))

    def committed_epochs(self) -> DataFrame:
        try:
            commits = self.spark.read.schema(_COMMITS).json(f"{self.path}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], _COMMITS)
        return commits.groupBy("epoch").agg(F.min("attempt").alias("attempt"))

    def read(self) -> DataFrame:
        """All committed rows, with their ``epoch``."""
        schema = T.StructType([*self.schema.fields, *_COMMITS.fields])
        try:
            data = self.spark.read.schema(schema).parquet(f"{self.path}/data")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return data.join(self.committed_epochs(), ["epoch", "attempt"], "left_semi").drop("attempt")


def log_stream(spark: SparkSession, path: str, *, base_path: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The audit log as a stream of new Parquet files under ``path`` (a folder or
    glob); each micro-batch takes the files that arrived since the last one."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start_batches(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                   available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --------------------------------------------------------------------------- log to table

def append_log_to_table(stream: DataFrame, table_path: str, checkpoint: str, *,
                        available_now: bool = True) -> StreamingQuery:
    """Appends every arriving log row, unchanged, to a Parquet table partitioned
    by calendar day of ``wr_created``; exactly once through the file sink.

    Each batch is range-partitioned on (day, id): every task writes a contiguous
    run of days, so the day folders are written in parallel with about one file
    per day, and a day holding most of a batch is still split by id.
    """
    parts = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (stream.withColumn("day", F.to_date("wr_created"))
            .repartitionByRange(parts, "day", "id"))
    writer = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("day").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(table_path)
    if available_now:
        _run(query)
    return query


def read_log_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored log table (only files of completed batches)."""
    schema = T.StructType([*LOG_SCHEMA.fields, T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(table_path).select(*LOG_SCHEMA.fieldNames())


# --------------------------------------------------------------------------- daily activity

_ACTIVITY = T.StructType([T.StructField("day", T.DateType()), T.StructField("kind", T.StringType()),
                          T.StructField("ref", T.LongType()), T.StructField("n", T.LongType())])


def daily_activity_partials(batch: DataFrame) -> DataFrame:
    """Per batch: row counts per day and the distinct (day, pack) and (day, user)
    pairs. Pairs, not counts, are kept so distinct counts stay exact across batches."""
    rows = batch.withColumn("day", F.to_date("wr_created"))
    counts = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select(
        "day", F.lit("rows").alias("kind"), F.lit(None).cast("bigint").alias("ref"), "n")
    packs = rows.filter(F.col("product_id").isNotNull()).select(
        "day", F.lit("product").alias("kind"), F.col("product_id").alias("ref"),
        F.lit(None).cast("bigint").alias("n")).distinct()
    users = rows.filter(F.col("user_id").isNotNull()).select(
        "day", F.lit("user").alias("kind"), F.col("user_id").alias("ref"),
        F.lit(None).cast("bigint").alias("n")).distinct()
    return counts.unionByName(packs).unionByName(users)


def daily_activity(partials: DataFrame) -> DataFrame:
    """Current daily activity from all committed partials.

    Pairs repeated across batches are made distinct once, after which both
    distinct counts are plain conditional counts (no row-multiplying expand).
    """
    counts = (partials.filter(F.col("kind") == "rows").groupBy("day")
              .agg(F.sum("n").cast("bigint").alias("log_rows")))
    pairs = (partials.filter(F.col("kind") != "rows").select("day", "kind", "ref").distinct()
             .groupBy("day")
             .agg(F.count_if(F.col("kind") == "product").alias("products"),
                  F.count_if(F.col("kind") == "user").alias("users")))
    out = counts.join(pairs, "day", "full_outer")
    return out.select("day", F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows"),
                      F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                      F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def run_daily_activity(stream: DataFrame, output: str, checkpoint: str, *,
                       available_now: bool = True) -> EpochTable:
    table = EpochTable(stream.sparkSession, output, _ACTIVITY)
    query = _start_batches(stream, checkpoint,
                           lambda df, epoch: table.write(daily_activity_partials(df), epoch),
                           available_now)
    if available_now:
        _run(query)
    return table


# --------------------------------------------------------------------------- work entries

ENTRY_SCHEMA = T.StructType([T.StructField("product_id", T.LongType()),
                         T.StructField("entries", T.LongType()),
                         T.StructField("first_entry_at", T.TimestampNTZType()),
                         T.StructField("last_entry_at", T.TimestampNTZType())])


def work_entry_updates(stream: DataFrame) -> DataFrame:
    """Stateful per-pack aggregate of job-entry rows; in update mode each batch
    emits the new totals of the packs it touched. The state lives in Spark's
    state store under the checkpoint, so it survives restarts."""
    text = F.lower(F.col("description"))
    match = None
    for phrase in WORK_ENTRY_PHRASES:
        term = text.contains(phrase)
        match = term if match is None else match | term
    return (stream.filter(F.col("product_id").isNotNull() & match)
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.min("wr_created").alias("first_entry_at"),
                 F.max("wr_created").alias("last_entry_at")))


def latest_per_key(changes: DataFrame, key: str) -> DataFrame:
    """The row of the latest batch per key from an update-mode change log."""
    w = Window.partitionBy(key)
    return (changes.withColumn("_latest", F.max("epoch").over(w))
            .filter(F.col("epoch") == F.col("_latest")).drop("_latest", "epoch"))


def run_update_stream(updates: DataFrame, schema: T.StructType, output: str, checkpoint: str, *,
                      available_now: bool = True) -> EpochTable:
    table = EpochTable(updates.sparkSession, output, schema)
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: table.write(df.select(*schema.fieldNames()), epoch)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        _run(query)
    return table


# --------------------------------------------------------------------------- latest event

LATEST_SCHEMA = T.StructType([T.StructField("product_id", T.LongType()),
                        T.StructField("last_log_id", T.LongType()),
                        T.StructField("description", T.StringType()),
                        T.StructField("user_id", T.LongType()),
                        T.StructField("wr_created", T.TimestampNTZType()),
                        T.StructField("events", T.LongType())])


def latest_event_updates(stream: DataFrame) -> DataFrame:
    """Stateful per-pack latest entered row (greatest id) and event count."""
    last = F.max(F.struct("id", "description", "user_id", "wr_created"))
    return (stream.filter(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("events"))
            .select("product_id", F.col("_last.id").alias("last_log_id"),
                    F.col("_last.description").alias("description"),
                    F.col("_last.user_id").alias("user_id"),
                    F.col("_last.wr_created").alias("wr_created"), "events"))


def run_latest_events(stream: DataFrame, output: str, checkpoint: str, *, ids_per_bucket: int = 1_000_000,
                      available_now: bool = True) -> BucketedTable:
    """Keeps one stored row per pack: each batch replaces the rows of the packs it touches.

    A batch brings whole totals, not differences, so one that is repeated after a stop stores the same rows again.
    The table is in the folder table of ``output``; the rows that each batch brought stay in changes.
    """
    table = BucketedTable(stream.sparkSession, f"{output}/table", "product_id", ids_per_bucket)

    def handle(batch: DataFrame, epoch: int) -> None:
        path = f"{output}/changes/{epoch}-{uuid.uuid4().hex}"  # the merge reads the rows more than once
        batch.select(*LATEST_SCHEMA.fieldNames()).write.parquet(path)
        rows = stream.sparkSession.read.schema(LATEST_SCHEMA).parquet(path)
        table.merge(rows, rows.select("product_id"))

    writer = latest_event_updates(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        _run(query)
    return table


# --------------------------------------------------------------------------- late rows

_LATE = T.StructType([T.StructField("id", T.LongType()), T.StructField("product_id", T.LongType()),
                      T.StructField("wr_created", T.TimestampNTZType()),
                      T.StructField("max_prior", T.TimestampNTZType()),
                      T.StructField("lag_seconds", T.LongType())])
_HIGH = T.StructType([T.StructField("high_water", T.TimestampNTZType())])


def run_late_rows(stream: DataFrame, output: str, checkpoint: str, *, lateness_seconds: int = 86400,
                  available_now: bool = True) -> EpochTable:
    """Flags rows dated more than ``lateness_seconds`` before the latest row
    entered earlier. The latest time of all earlier batches is the carried
    state, kept as one committed row per batch."""
    spark = stream.sparkSession
    late = EpochTable(spark, f"{output}/late", _LATE)
    highs = EpochTable(spark, f"{output}/high_water", _HIGH)

    def handle(batch: DataFrame, epoch: int) -> None:
        earlier = highs.read().filter(F.col("epoch") < epoch)
        prior = earlier.agg(F.max("high_water")).first()[0]
        prior_col = timestamp_literal(prior) if prior is not None else None
        late.write(late_rows(batch, lateness_seconds, prior_max=prior_col), epoch)
        highs.write(batch.agg(F.max("wr_created").alias("high_water")), epoch)

    query = _start_batches(stream, checkpoint, handle, available_now)
    if available_now:
        _run(query)
    return late
