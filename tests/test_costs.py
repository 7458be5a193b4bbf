"""Costs of produced packs on job graphs worked out by hand."""

from __future__ import annotations

from timbertrace import jobs
from timbertrace.operators.costs import produced_pack_cost

from .helpers import plan_text, table


def costs(spark, packs, prices=((1, 100), (2, 50), (3, None))):
    rows = [dict(zip(("id", "purchase_contract_row_id", "processing_work_id_in", "processing_work_id_out", "volume"), p)) for p in packs]
    lines = table(spark, "contract_delivery", [{"id": i, "price_m3": price} for i, price in prices])
    return {r.product_id: (r.job_id, r.cost, r.complete) for r in produced_pack_cost(table(spark, "product", rows), lines).collect()}


def test_costs_pass_through_a_chain_and_are_split_by_volume(spark):
    found = costs(spark, [
        (1, 1, 10, None, 2), (2, 2, 10, None, 4),                     # job 10 takes in 200 + 200
        (3, None, 11, 10, 1), (4, None, None, 10, 3),                 # and makes packs of 100 and 300
        (5, 1, 11, None, 1), (6, None, None, 11, 5), (7, None, 12, 11, 5),  # job 11: 100 + 100, halved
        (8, None, None, 12, 1)])
    assert found == {3: (10, 100, True), 4: (10, 300, True), 6: (11, 100, True), 7: (11, 100, True), 8: (12, 100, True)}


def test_jobs_in_a_cycle_and_after_it_have_no_cost(spark):
    found = costs(spark, [
        (1, 1, 20, None, 1), (2, None, 21, 20, 1), (3, None, 20, 21, 1),  # 20 and 21 feed each other
        (4, None, 22, 21, 1), (5, 1, 22, None, 1), (6, None, None, 22, 1),
        (7, 1, 23, None, 1), (8, None, 23, 23, 1), (9, 2, 24, None, 2), (10, None, None, 24, 1)])
    assert {i: c[1:] for i, c in found.items()} == {**dict.fromkeys((2, 3, 4, 6, 8), (None, False)), 10: (100, True)}


def test_unknown_costs_are_left_out_and_reported(spark):
    found = costs(spark, [
        (1, 3, 30, None, 1), (2, 1, 30, None, 1), (3, None, 31, 30, 1), (4, None, None, 30, None),  # one unpriced input, one pack unmeasured
        (5, None, None, 31, 2),
        (6, 3, 32, None, 1), (7, None, None, 32, 1),   # nothing known
        (8, None, None, 33, 1),                        # nothing went in
        (9, 1, 34, None, 1), (10, None, None, 34, 0),  # no volume to share by
        (11, None, 35, None, 1), (12, 1, 35, None, 1), (13, None, None, 35, 1)])  # a pack from nowhere
    assert {i: c[1:] for i, c in found.items()} == {
        3: (100, False), 4: (None, False), 5: (100, False), 7: (None, False), 8: (None, False), 10: (None, False), 13: (100, False)}


def test_every_produced_pack_of_an_extract_has_one_row(spark, small):
    made = spark.read.parquet(f"{small}/product.parquet").filter(
        "purchase_contract_row_id IS NULL AND purchase_waybill_id IS NULL AND processing_work_id_out IS NOT NULL")
    rows = jobs.produced_pack_cost(spark, small).collect()
    assert sorted(r.product_id for r in rows) == sorted(r.id for r in made.collect())
    assert any(r.complete for r in rows) and all(r.cost is not None for r in rows if r.complete)


def test_no_table_of_jobs_is_collected_for_a_broadcast(spark, small):
    assert "Broadcast" not in plan_text(jobs.produced_pack_cost(spark, small))
