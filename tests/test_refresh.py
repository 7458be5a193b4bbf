"""Loading the mart: refresh, key checks, atomic replacement, dry runs,
clustered layouts and incremental merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from timbertrace.plans import facts, refresh
from timbertrace.sources.buckets import BucketedTable
from timbertrace.sources.store import MartStore
from timbertrace.sources.tables import load_sources

LOADED = "2026-07-01 13:00:00"


def _summary(df):
    return {r.table_name: (r.row_count, r.column_count, r.violating_keys, r.written)
            for r in df.collect()}


def test_refresh_writes_both_and_restores_views(spark, small, scratch):
    s = _key_clean(load_sources(spark, small))
    out = _summary(refresh.refresh_mart(spark, s, scratch, loaded_at=LOADED))
    lines, packs = out["purchase_order_lines"], out["purchase_material_products"]
    assert lines[1:] == (64, 0, True)
    assert packs[1:] == (67, 0, True)
    store = MartStore(spark, scratch)
    assert store.read("purchase_order_lines").count() == lines[0]
    stamps = store.read("purchase_order_lines").select("etl_loaded_at").distinct().collect()
    assert len(stamps) == 1
    overdue = facts.purchase_order_lines(s).filter("is_overdue = 1").count()
    assert spark.table("v_overdue_orders").count() == overdue


def test_key_violation_keeps_previous_table(spark, small, scratch):
    s = load_sources(spark, small)
    store = MartStore(spark, scratch)
    store.replace("purchase_material_products", spark.range(3).withColumnRenamed("id", "product_id"))
    before = store.current_version("purchase_material_products")
    # Every piece row twice: each pack length now breaks the key.
    doubled = s.replaced(product_piece=s["product_piece"].unionAll(s["product_piece"]))
    out = _summary(refresh.refresh_mart(spark, doubled, scratch, loaded_at=LOADED,
                                        tables="products"))
    assert out["purchase_material_products"][3] is False
    assert out["purchase_material_products"][2] > 0
    assert store.current_version("purchase_material_products") == before
    assert store.read("purchase_material_products").count() == 3


def test_line_violation_stops_before_packs(spark, small, scratch):
    s = load_sources(spark, small)
    doubled = s.replaced(delivery_fill=s["delivery_fill"].unionAll(s["delivery_fill"]))
    out = _summary(refresh.refresh_mart(spark, doubled, scratch, loaded_at=LOADED))
    assert list(out) == ["purchase_order_lines"] and out["purchase_order_lines"][3] is False
    assert not MartStore(spark, scratch).exists("purchase_order_lines")


def _key_clean(s):
    """The extract with one piece row per pack and truncated length, so both keys hold."""
    pieces = (s["product_piece"].filter(F.col("length").isNotNull())
              .withColumn("_mm", F.col("length").cast("int"))
              .dropDuplicates(["product_id", "_mm"]).drop("_mm"))
    return s.replaced(product_piece=pieces)


def test_rerun_after_stop_matches_single_run(spark, small, scratch):
    s = _key_clean(load_sources(spark, small))
    broken = s.replaced(product_piece=s["product_piece"].withColumn(
        "length", F.raise_error(F.lit("stopped")).cast("decimal(18,4)")))
    try:
        refresh.refresh_mart(spark, broken, scratch, loaded_at=LOADED)
    except Exception:
        pass
    store = MartStore(spark, scratch)
    assert store.exists("purchase_order_lines") and not store.exists("purchase_material_products")
    again = _summary(refresh.refresh_mart(spark, s, scratch, loaded_at=LOADED))
    clean = _summary(refresh.refresh_mart(spark, s, scratch + "-clean", loaded_at=LOADED))
    assert again == clean and all(v[3] for v in again.values())
    a = store.read("purchase_material_products")
    b = MartStore(spark, scratch + "-clean").read("purchase_material_products")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dry_run_writes_nothing(spark, small, scratch):
    out = {r.table_name: (r.row_count, r.column_count)
           for r in refresh.refresh_dry_run(spark, load_sources(spark, small)).collect()}
    assert out["purchase_order_lines"][1] == 63 and out["purchase_material_products"][1] == 66
    assert os.listdir(scratch) == []


def test_clustered_layout_reads_back_and_prunes(spark, small, scratch):
    s = load_sources(spark, small)
    counts = refresh.write_clustered_facts(spark, s, scratch)
    store = MartStore(spark, scratch)
    packs = facts.purchase_material_products(s)
    stored = store.read("purchase_material_products", schema=packs.schema).select(*packs.columns)
    assert stored.exceptAll(packs).count() == 0 and packs.exceptAll(stored).count() == 0
    total = counts.filter(F.col("table_name") == "purchase_material_products").agg(F.sum("row_count"))
    assert total.first()[0] == packs.count()
    folders = os.listdir(store.path("purchase_material_products").replace("file:", ""))
    assert "material_status=vaba" in folders
    plan = store.read("purchase_material_products").filter(F.col("material_status") == "vaba")
    from .helpers import plan_text
    assert "PartitionFilters: [isnotnull(material_status" in plan_text(plan)


def test_upsert_equals_full_rebuild(spark, small, scratch):
    s = load_sources(spark, small)
    cutoff = "2026-06-01 00:00:00"
    table = BucketedTable(spark, scratch, "product_id", ids_per_bucket=50)
    changed = refresh.changed_products(s["product"], cutoff).select("id")
    # The stored state lacks the changed packs entirely, so every changed pack is inserted.
    stale = facts.purchase_material_products(s).join(
        changed.withColumnRenamed("id", "product_id"), "product_id", "left_anti")
    table.replace(stale)
    report = refresh.upsert_material_products(table, s, cutoff)
    assert report.filter("rows_removed > 0").count() == 0
    full = facts.purchase_material_products(s)
    merged = table.read().select(*full.columns)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    refresh.upsert_material_products(table, s, cutoff)
    again = table.read().select(*full.columns)
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def test_command_line_dry_run(capsys, small):
    from timbertrace.__main__ import main
    assert main(["refresh", "--source", small, "--dry-run"]) == 0
    out = capsys.readouterr().out
    assert "'purchase_order_lines'" in out and "'column_count': 66" in out
