"""Audit-log streams: results equal batch answers, also across a stop and a
restart with more files arriving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from timbertrace.operators.quality import late_rows
from timbertrace.streaming import log_streams as ls


def _land(spark, small, landing):
    """Writes the extract's audit log as three files in id order."""
    log = spark.read.parquet(f"{small}/product_log.parquet")
    bounds = log.approxQuantile("id", [1 / 3, 2 / 3], 0.0)
    parts = [log.filter(F.col("id") <= bounds[0]),
             log.filter((F.col("id") > bounds[0]) & (F.col("id") <= bounds[1])),
             log.filter(F.col("id") > bounds[1])]
    return log, parts


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_survive_restart(spark, small, scratch):
    log, parts = _land(spark, small, scratch)
    landing = f"{scratch}/landing"
    parts[0].coalesce(1).write.parquet(f"{landing}/p0")
    parts[1].coalesce(1).write.parquet(f"{landing}/p1")

    def run():
        stream = ls.log_stream(spark, f"{landing}/*", max_files_per_trigger=1)
        ls.append_log_to_table(stream, f"{scratch}/table", f"{scratch}/ck_table")
        activity = ls.run_daily_activity(ls.log_stream(spark, f"{landing}/*", max_files_per_trigger=1),
                                         f"{scratch}/activity", f"{scratch}/ck_activity")
        entries = ls.run_update_stream(
            ls.work_entry_updates(ls.log_stream(spark, f"{landing}/*", max_files_per_trigger=1)),
            ls.ENTRY_SCHEMA, f"{scratch}/entries", f"{scratch}/ck_entries")
        late = ls.run_late_rows(ls.log_stream(spark, f"{landing}/*", max_files_per_trigger=1),
                                f"{scratch}/late", f"{scratch}/ck_late")
        return activity, entries, late

    run()
    parts[2].coalesce(1).write.parquet(f"{landing}/p2")
    activity, entries, late = run()

    assert _same(ls.read_log_table(spark, f"{scratch}/table"), log)
    batch_activity = (log.groupBy(F.to_date("wr_created").alias("day"))
                      .agg(F.count(F.lit(1)).alias("log_rows"),
                           F.count_distinct("product_id").alias("products"),
                           F.count_distinct("user_id").alias("users")))
    assert _same(ls.daily_activity(activity.read()), batch_activity)
    batch_entries = ls.work_entry_updates(log)
    assert _same(ls.latest_per_key(entries.read(), "product_id"), batch_entries)
    assert _same(late.read().drop("epoch"), late_rows(log))
    assert activity.committed_epochs().count() == 3


def test_replayed_batch_is_read_once(spark, scratch):
    table = ls.EpochTable(spark, scratch, ls.ENTRY_SCHEMA)
    rows = spark.createDataFrame([(1, 2, None, None)], ls.ENTRY_SCHEMA)
    table.write(rows, 0)
    table.write(rows, 0)
    table.write(rows, 1)
    assert table.read().count() == 2


def test_latest_events_are_updated_in_place(spark, scratch):
    moment = lambda day: dt.datetime(2026, 5, day)
    batches = [
        [(1, 7, "cut", 1, moment(3)), (2, 8, "moved", 2, moment(3)), (3, None, "login", 2, moment(3)), (4, 7, "dried", 1, moment(4))],
        [(5, 7, "dated back", 3, moment(1)), (6, 25, None, None, moment(5))],
        [(7, 25, "sold", 1, moment(6)), (8, 9, "cut", 1, moment(6))],
    ]
    columns = "id bigint, product_id bigint, description string, user_id bigint, wr_created timestamp_ntz"
    for rows in batches:  # the stream stops after each file and is started again
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = spark.readStream.schema(columns).parquet(f"{scratch}/log")
        table = ls.run_latest_events(stream, f"{scratch}/latest", f"{scratch}/checkpoint", ids_per_bucket=10)
    assert sorted(tuple(r) for r in table.read().collect()) == [
        (7, 5, "dated back", 3, moment(1), 3), (8, 2, "moved", 2, moment(3), 1),
        (9, 8, "cut", 1, moment(6), 1), (25, 7, "sold", 1, moment(6), 2)]
