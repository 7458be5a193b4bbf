"""Profiling and validation operators."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from timbertrace.operators import quality
from timbertrace.sources.tables import SourceSchemaError, conform, load_sources, source_inventory



def test_null_profile(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "id int, t string")
    rows = quality.null_profile(df, ["id", "t"]).collect()
    assert [(r.column_name, r.total_rows, r.null_count, r.null_pct) for r in rows] == [
        ("id", 3, 0, Decimal("0.0")), ("t", 3, 1, Decimal("33.3"))]
    assert quality.null_profile(df.limit(0), ["id"]).count() == 0


def test_keyword_frequency_is_case_insensitive(spark):
    # Audit descriptions made up for the test.
    df = spark.createDataFrame([("ADDED TO WORK",), ("Lisatud TÖÖSSE",), ("ADDED TO WORK",),
                                ("moved",), (None,)], "description string")
    rows = quality.keyword_frequency(df, "description", ["work", "töö"]).collect()
    assert [(r.description, r.cnt) for r in rows] == [("ADDED TO WORK", 2), ("Lisatud TÖÖSSE", 1)]


def test_sequence_is_independent_of_segment_width(spark, small):
    log = spark.read.parquet(f"{small}/product_log.parquet")
    wide = quality.pack_log_sequence(log)
    narrow = quality.pack_log_sequence(log, segment_width=7)
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0


def test_late_rows_brute_force(spark):
    rows = [(1, 1, "2024-01-05 00:00:00"), (2, 1, "2024-01-10 00:00:00"),
            (3, 2, "2024-01-08 23:59:59.5"), (4, 2, "2024-01-02 00:00:00"),
            (5, None, "2024-01-11 00:00:00")]
    df = spark.createDataFrame(rows, "id long, product_id long, s string").selectExpr(
        "id", "product_id", "cast(s as timestamp_ntz) as wr_created")
    got = {r.id: r.lag_seconds for r in quality.late_rows(df, segment_width=2).collect()}
    assert got == {3: 86400, 4: 8 * 86400}


def test_reconcile_volumes(spark):
    products = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None)], "id long, volume double") \
        .selectExpr("id", "cast(volume as decimal(18,4)) volume")
    pieces = spark.createDataFrame([(1, 0.5), (1, 0.5), (2, 1.0), (4, 1.0)],
                                   "product_id long, v double") \
        .selectExpr("product_id", "cast(v as decimal(18,4)) volume_purchase")
    mart = pieces.selectExpr("product_id", "volume_purchase as actual_volume_m3").filter("product_id < 4")
    got = {r.product_id: r.verdict for r in quality.reconcile_volumes(products, pieces, mart).collect()}
    assert got == {1: "match", 2: "mismatch", 3: "missing", 4: "missing"}


def test_key_violations(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 3)], "a int, b int")
    got = sorted((r.a, r.b, r.row_count) for r in quality.key_violations(df, ["a", "b"]).collect())
    assert got == [(1, 1, 2), (2, None, 1)]


def test_conform_names_the_bad_column(spark):
    df = spark.createDataFrame([(1, "x")], "ID long, Name string")
    with pytest.raises(SourceSchemaError, match="account.account_type"):
        conform(df, "account")
    bad = spark.createDataFrame([("x", "y", "z")], "id string, name string, account_type string")
    with pytest.raises(SourceSchemaError, match="account.id"):
        conform(bad, "account")
    ok = spark.createDataFrame([(1, "y", "z", 5)], "ID int, NAME string, account_type string, extra int")
    assert conform(ok, "account").columns == ["id", "name", "account_type"]


def test_a_file_with_another_type_fails_the_inventory_by_name(spark, small, scratch):
    """The second file holds text where the declared column is boolean."""
    for name in ("contract", "account"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    sound = source_inventory(load_sources(spark, scratch), ["contract", "account"])
    assert {r.table_name: r.row_count for r in sound.collect()} == {n: spark.read.parquet(f"{small}/{n}.parquet").count() for n in ("contract", "account")}
    spark.read.parquet(f"{small}/contract.parquet").limit(5).withColumn("archived", F.lit("no")).write.mode("append").parquet(f"{scratch}/contract.parquet")
    with pytest.raises(Exception, match=r"(?s)contract\.parquet.*archived"):
        source_inventory(load_sources(spark, scratch), ["contract"]).collect()
