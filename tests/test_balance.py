"""The running balance of an article worked out by hand, and demand by its rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from timbertrace import jobs
from timbertrace.plans import balance

from .helpers import sources

SCHEMA = "species_name string, grade_name string, height decimal(18,4), width decimal(18,4), date date, m3 decimal(18,3)"
PINE = ("pine", None, 50, 100)


def flow(spark, rows):
    return spark.createDataFrame(rows, "species_name string, grade_name string, height int, width int, date date, m3 int").select(
        *[F.col(f.split()[0]).cast(f.split(" ", 1)[1]) for f in SCHEMA.split(", ")])


def test_an_article_runs_short_and_recovers(spark):
    day = lambda d: dt.date(2026, 7, d)
    supply = flow(spark, [(*PINE, day(1), 5), (*PINE, dt.date(2026, 1, 1), 1), (*PINE, day(20), 10), (*PINE, None, 2), ("oak", "A", 50, 100, day(5), None)])
    demand = flow(spark, [(*PINE, day(10), 8), (*PINE, day(10), 1), (*PINE, day(20), 1)])
    rows = balance.running_balance(supply, demand, F.lit(day(1))).collect()
    found = {(r.species_name, r.balance_date): (int(r.supply_m3), int(r.demand_m3), int(r.balance_m3)) for r in rows}
    assert found == {("pine", day(1)): (6, 0, 6), ("pine", day(10)): (0, 9, -3), ("pine", day(20)): (10, 1, 6), ("pine", None): (2, 0, 8), ("oak", day(5)): (0, 0, 0)}


def test_only_open_sales_that_packs_do_not_cover_are_demand(spark):
    sale = dict(purchase=False, archived=False, contract_goods_id=1, volume=10, due="2026-08-01")
    s = sources(
        spark, code_value=[dict(id=7, kind="species", name="pine")],
        contract=[dict(id=1), dict(id=2, archived=True)],
        contract_goods=[dict(id=1, contract_id=1, species_id=7, height=50, width=100), dict(id=2, contract_id=2), dict(id=3, contract_id=9)],
        contract_delivery=[dict(sale, id=1), dict(sale, id=2, finished=True), dict(sale, id=3, purchase=True), dict(sale, id=4, archived=None), dict(sale, id=5, contract_goods_id=2),
                           dict(sale, id=6, contract_goods_id=3), dict(sale, id=7), dict(sale, id=8, volume=None)],
        product=[dict(id=1, contract_delivery_id=1, volume=4), dict(id=2, contract_delivery_id=1), dict(id=3, contract_delivery_id=7, volume=10)])
    rows = balance.open_sales_demand(s).collect()
    assert [(r.species_name, r.grade_name, int(r.height), r.date, int(r.m3)) for r in rows] == [("pine", None, 50, dt.date(2026, 8, 1), 6)]


def test_last_balances_add_up_to_all_flows(spark, small):
    out = jobs.supply_demand_balance(spark, small)
    assert out.columns == ["species_name", "grade_name", "height", "width", "balance_date", "supply_m3", "demand_m3", "balance_m3"]
    rows = out.collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r.balance_date is None, r.balance_date or dt.date.min)):
        last[tuple(r)[:4]] = r.balance_m3
    assert rows and sum(last.values()) == sum(r.supply_m3 - r.demand_m3 for r in rows)
