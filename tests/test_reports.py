"""Report rules on hand-built rows (invented for the test) and report order on
a real extract."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from timbertrace import jobs
from timbertrace.functions import merged_text
from timbertrace.plans import facts, reports

from .helpers import sources


def test_supplier_performance_counts_packs_and_weighs_rows(spark):
    s = sources(
        spark,
        product=[{"id": 1, "purchase_contract_row_id": 1, "purchase_waybill_id": 10,
                  "wr_created": "2024-01-01 00:00:00"},
                 {"id": 2, "purchase_contract_row_id": 1, "purchase_waybill_id": 11,
                  "wr_created": "2024-01-01 00:00:00"}],
        product_piece=[{"product_id": 1, "length": 3000}, {"product_id": 1, "length": 3300},
                       {"product_id": 2, "length": 3000}],
        contract_delivery=[{"id": 1, "due": "2024-03-01", "contract_goods_id": 5}],
        contract_goods=[{"id": 5, "contract_id": 6}],
        contract=[{"id": 6, "account_id_supplier": 1001}],
        account=[{"id": 1001, "name": "Mill"}],
        purchase_waybill=[{"id": 10, "arrival_date": "2024-03-05"},
                          {"id": 11, "arrival_date": "2024-02-28"}],
    )
    row = reports.supplier_delivery_performance(facts.purchase_material_products(s)).first()
    assert (row.total_received_packs, row.on_time_packs, row.late_packs) == (2, 1, 1)
    assert row.on_time_pct == Decimal("50.0")
    # (4 + 4 - 2) / 3 rows, rounded to one place.
    assert row.avg_days_late == Decimal("2.0") and row.max_days_late == 4


def test_merged_comments(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, ""), (1, None), (2, ""),
                                (2, None)], "g int, c string")
    out = {r.g: r.m for r in df.groupBy("g").agg(merged_text("c").alias("m")).collect()}
    assert out == {1: "a | b", 2: None}


def _ordered(values, descending=False, nulls_last=True):
    present = [v for v in values if v is not None]
    expected = sorted(present, reverse=descending)
    if nulls_last:
        expected += [None] * (len(values) - len(present))
    return values == expected


def test_report_orders(spark, small):
    overdue = [r.days_since_due for r in jobs.overdue_orders(spark, small).collect()]
    assert _ordered(overdue, descending=True) and min(overdue) >= 0
    perf = [r.on_time_pct for r in jobs.supplier_delivery_performance(spark, small).collect()]
    assert _ordered(perf)
    article = [r.species_name for r in jobs.free_stock_by_article(spark, small).collect()]
    assert _ordered(article)
    avail = jobs.material_availability(spark, small).collect()
    assert _ordered([r.species_name for r in avail])


def test_journey_keeps_every_pack_row(spark, small):
    s = jobs._sources(spark, small)
    packs, lines = facts.purchase_material_products(s), facts.purchase_order_lines(s)
    assert reports.material_journey(packs, lines).count() == packs.count()


def test_supplier_laws(spark, small):
    perf = jobs.supplier_delivery_performance(spark, small)
    assert perf.filter(F.col("on_time_packs") + F.col("late_packs")
                       != F.col("total_received_packs")).count() == 0
    aging = jobs.overdue_aging_by_supplier(spark, small).agg(F.sum("lines")).first()[0]
    assert aging == jobs.overdue_orders(spark, small).count()


def test_line_fact_law(spark, small):
    lines = jobs.purchase_order_lines(spark, small)
    assert len(lines.columns) == 63
    broken = lines.filter(F.col("received_meters") + F.col("pending_meters") != F.col("ordered_meters"))
    assert broken.count() == 0


def test_register_reports_counts_match(spark, small):
    counts = {r.view_name: r.row_count for r in jobs.register_reports(spark, small).collect()}
    assert counts["v_overdue_orders"] == jobs.overdue_orders(spark, small).count()
    assert spark.table("v_material_journey").count() == counts["v_material_journey"]


def test_material_journey_adds_the_state_of_the_order_line(spark):
    columns = [*reports.JOURNEY_PACK_COLUMNS, "order_line_id"]
    packs = spark.createDataFrame([tuple(f"{c}-{i}" if c != "order_line_id" else line for c in columns) for i, line in enumerate((5, 5, 9, None))],
                                  ", ".join(f"{c} {'int' if c == 'order_line_id' else 'string'}" for c in columns))
    lines = spark.createDataFrame([(5, 1, 12, 40), (6, 0, -3, 100)], "order_line_id int, is_overdue int, days_since_due int, fulfillment_pct int")
    found = {r.product_id: tuple(r)[1:] for r in reports.material_journey(packs, lines).collect()}
    state = {0: (1, 12, 40), 1: (1, 12, 40), 2: (None,) * 3, 3: (None,) * 3}
    assert found == {f"product_id-{i}": (*[f"{c}-{i}" for c in reports.JOURNEY_PACK_COLUMNS[1:]], *s) for i, s in state.items()}
