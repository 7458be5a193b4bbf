"""Pack rules on hand-built rows (invented for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from timbertrace.operators.lookups import sparse_lookup
from timbertrace.operators.quality import explain_status, key_violations
from timbertrace.plans import facts

from .helpers import by_key, plan_text, sources


def pack(i, **kw):
    row = {"id": i, "purchase_contract_row_id": 1, "wr_created": "2024-01-01 00:00:00",
           "account_id_stock": 1}
    row.update(kw)
    return row


@pytest.fixture()
def src(spark):
    return sources(
        spark,
        product=[
            pack(1, wrote_off=True, actual_used="2024-02-01 00:00:00", shipment_id=5),
            pack(2, bron=True, account_id_stock=2),
            pack(3, contract_id=900),
            pack(4, processing_work_id_in=77, account_id_stock=2),
            pack(5, purchase_contract_row_id=None, purchase_waybill_id=50, account_id_stock=1),
            pack(6, purchase_contract_row_id=None, purchase_waybill_id=50, account_id_stock=2),
            pack(7, purchase_contract_row_id=None, purchase_waybill_id=50, account_id_stock=None),
            pack(8, purchase_waybill_id=51),
            pack(9, purchase_waybill_id=52),
            pack(10, purchase_contract_row_id=2, purchase_waybill_id=51),
            pack(11, purchase_contract_row_id=None, purchase_waybill_id=None),
            pack(12, comment="  hello world  "),
            pack(13, comment="   "),
        ],
        product_piece=[{"product_id": 12, "length": 3600.9, "volume_purchase": 0.1},
                       {"product_id": 12, "length": 4200, "volume_purchase": 0.2},
                       {"product_id": 13, "length": 3600.2},
                       {"product_id": 13, "length": 3600.9}],
        contract_delivery=[{"id": 1, "due": "2024-03-01"}, {"id": 2, "due": None}],
        purchase_waybill=[{"id": 50, "number": 1},
                          {"id": 51, "sentdate": "2024-02-28", "arrival_date": "2024-03-03"},
                          {"id": 52, "sentdate": "2024-03-01", "number_prefix": "W", "number": 9}],
    )


def test_status_rules(src):
    status = by_key(facts.pack_status(src), "product_id")
    assert status[1]["material_status"] == "maha_kantud"
    assert status[2]["material_status"] == "reserveeritud" and status[2]["is_allocated"] == 1
    assert status[3]["material_status"] == "reserveeritud" and status[3]["is_allocated"] == 0
    assert status[4]["material_status"] == "tootmises"
    assert [status[i]["material_status"] for i in (5, 6, 7)] == ["vaba", "ekspedeeritud", "vaba"]
    assert 11 not in status
    assert status[1]["is_consumed"] == 1 and status[1]["is_shipped"] == 1


def test_rule_numbers(src):
    rules = by_key(explain_status(src["product"]), "product_id")
    assert [rules[i]["rule_number"] for i in (1, 2, 3, 4, 5, 6, 7)] == [1, 4, 5, 6, 9, 7, 9]


def test_arrival_punctuality(src):
    arrival = by_key(facts.pack_arrival(src), "product_id")
    assert arrival[8]["days_late"] == 2 and arrival[8]["is_on_time"] == 0
    assert arrival[9]["days_late"] == 0 and arrival[9]["is_on_time"] == 1
    assert arrival[9]["waybill_number"] == "W9"
    assert arrival[10]["days_late"] is None and arrival[10]["is_on_time"] == 0
    assert arrival[1]["waybill_number"] == "" and arrival[1]["is_on_time"] is None


def test_lengths_truncate_and_mix(src):
    rows = sorted((r.product_id, r.actual_length_mm, r.is_mixed_length)
                  for r in facts.pack_lengths(src).collect())
    assert rows == [(12, 3600, 1), (12, 4200, 1), (13, 3600, 1), (13, 3600, 1)]


def test_same_truncated_length_breaks_the_key(src):
    bad = key_violations(facts.purchase_material_products(src), facts.PRODUCT_KEY).collect()
    assert [(r.product_id, r.actual_length_mm, r.row_count) for r in bad] == [(13, 3600, 2)]


def test_comment_trimmed_to_null(src):
    sale = by_key(facts.pack_sale_and_work(src), "product_id")
    assert sale[12]["product_comment"] == "hello world"
    assert sale[13]["product_comment"] is None


def test_fact_has_66_columns_and_no_pieceless_packs(src):
    fact = facts.purchase_material_products(src)
    assert len(fact.columns) == 66
    assert {r.product_id for r in fact.select("product_id").distinct().collect()} == {12, 13}


def test_packs_without_a_job_or_a_sale_are_spread_over_the_tasks(spark):
    """Nine packs of ten lack the ids that the joins go by."""
    packs = spark.range(20_000).select(F.col("id").alias("product_id"), F.when(F.col("id") % 10 == 0, F.col("id") % 700).alias("ref"))
    dim = spark.range(700).select(F.col("id").alias("key"), F.concat(F.lit("n"), "id").alias("name"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = sparse_lookup(packs, "ref", dim, "key")
        tasks = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == 20_000 and max(tasks) <= 2 * 20_000 / 16
        assert out.filter("NOT name <=> if(ref IS NULL, NULL, concat('n', ref))").isEmpty()
        assert "SortMergeJoin" in plan_text(out) and "SortMergeJoin" not in plan_text(out.select("product_id"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
