"""Merging into a table stored in buckets of ids."""

from __future__ import annotations

import os

import pytest

from timbertrace.sources.buckets import BucketedTable

from .helpers import rows


def _frame(spark, *values):
    return spark.createDataFrame(values, "pack bigint, part int, state string")


def _stored_files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_merge_rewrites_only_buckets_with_changes(spark, scratch):
    table = BucketedTable(spark, scratch, "pack", ids_per_bucket=10)
    table.replace(_frame(spark, (1, 1, "old"), (2, 1, "old"), (11, 1, "old"), (11, 2, "old"), (12, 1, None), (25, 1, "old")))
    before, files = table.files(), _stored_files(scratch)
    # Pack 11 loses a row, 25 loses its only one, 31 is new, and 13 has never had any.
    current, changed = _frame(spark, (11, 1, "new"), (31, 1, "new"), (31, 2, "new")), spark.createDataFrame([(11,), (13,), (25,), (31,), (31,)], "id bigint")
    for removed in ([(11, 2, 1), (25, 1, 0), (31, 0, 2)], [(11, 1, 1), (31, 2, 2)]):  # a second merge changes no row
        assert rows(table.merge(current, changed)) == removed
        assert rows(table.read()) == rows(_frame(spark, (1, 1, "old"), (2, 1, "old"), (11, 1, "new"), (12, 1, None), (31, 1, "new"), (31, 2, "new")))
    after = table.files()
    assert after[0] == before[0] and after[1] != before[1] and sorted(after) == [0, 1, 3]
    assert files.items() <= _stored_files(scratch).items()


def test_unfinished_merge_is_never_read(spark, scratch):
    table = BucketedTable(spark, scratch, "pack", ids_per_bucket=10)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(_frame(spark, (1, 1, "old")))
    _frame(spark, (1, 1, "lost")).withColumnRenamed("part", "id_range").write.partitionBy("id_range").parquet(f"{scratch}/v-9999999999999999-stopped")
    assert rows(table.read()) == [(1, 1, "old")]
    table.merge(_frame(spark), spark.createDataFrame([], "id bigint"))
    assert rows(table.read()) == [(1, 1, "old")]


def test_merge_moves_stored_rows_once_and_keeps_those_without_an_id(spark, scratch, monkeypatch):
    table = BucketedTable(spark, scratch, "pack", ids_per_bucket=10)
    table.replace(_frame(spark, (None, 1, "old"), (1, 1, "old"), (2, 1, "old")))
    plans, write = [], BucketedTable._write

    def noted(self, rows, buckets):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(self, rows, buckets)

    monkeypatch.setattr(BucketedTable, "_write", noted)
    table.merge(_frame(spark, (1, 1, "new")), spark.createDataFrame([(1,), (None,)], "id bigint"))
    assert rows(table.read()) == rows(_frame(spark, (None, 1, "old"), (1, 1, "new"), (2, 1, "old")))
    assert "Join" not in plans[0] and plans[0].count("hashpartitioning(id_range") == 1
