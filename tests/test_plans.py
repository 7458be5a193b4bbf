"""Physical-plan properties of the jobs: no Python UDFs, no cartesian or
nested-loop joins, filters reaching the Parquet scan and unused lookups pruned."""

from __future__ import annotations

import re

import pytest

from timbertrace import jobs

from .helpers import plan_text

BATCH_JOBS = [
    "purchase_order_lines", "purchase_material_products", "free_stock_by_article",
    "overdue_orders", "supplier_delivery_performance", "material_journey", "material_availability",
    "supplier_scorecard", "delivery_fulfilment_ledger", "contract_goods_report",
    "pack_log_sequence", "late_log_rows", "lookup_coverage", "pack_volume_reconciliation",
    "source_null_profile", "customer_allocations", "supplier_lateness_quantiles",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm_and_joins_on_keys(spark, small, name):
    plan = plan_text(getattr(jobs, name)(spark, small))
    for operator in FORBIDDEN:
        assert operator not in plan


def test_purchase_filter_reaches_the_scan(spark, small):
    plan = plan_text(jobs.overdue_orders(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*EqualNullSafe\(purchase,true\)", plan)


def test_summary_reads_only_the_relations_it_needs(spark, small):
    plan = plan_text(jobs.stock_by_location_status(spark, small))
    scans = set(re.findall(r"Location: InMemoryFileIndex \[\S*/(\w+)\.parquet\]", plan))
    assert scans == {"product", "product_piece", "account"}
    assert plan.count("/product_piece.parquet]") == 1  # the unread mixed-length flag needs no second scan


def test_registered_reports_read_stored_facts(spark, small):
    jobs.register_reports(spark, small)
    for view in ("v_material_availability", "v_material_journey", "v_overdue_orders"):
        assert not re.search(r"/(product|contract_delivery)\.parquet\]", plan_text(spark.table(view)))


def test_packs_are_shuffled_without_the_columns_of_their_order_line(spark, small):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "500"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = plan_text(jobs.purchase_material_products(spark, small))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    packs = [columns for columns in moved if "purchase_waybill_id#" in columns]
    # Only the lookups in code lists, which are small enough to be broadcast as a rule, may come later.
    assert packs and not any("purchase_order_number#" in columns and "cert_id#" not in columns for columns in packs)
