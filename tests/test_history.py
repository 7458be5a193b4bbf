"""Stored status periods and the month-end backlog, against plain counting."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest

from timbertrace.plans import history
from timbertrace.sources.store import MartStore
from timbertrace.sources.tables import load_sources

from .helpers import sources


def periods(store):
    rows = history.status_history(store).collect()
    return {(r.product_id, r.material_status, r.valid_from.month, r.valid_to and r.valid_to.month) for r in rows}


def test_periods_close_and_open_load_by_load(spark, scratch):
    store = MartStore(spark, scratch)
    loads = {1: {1: "vaba", 2: "vaba", 3: "vaba"}, 2: {1: "vaba", 2: "tarbitud", 4: "vaba"}, 3: {1: "vaba", 2: "vaba", 3: "vaba", 4: None}}
    load = lambda month: history.extend_status_history(store, spark.createDataFrame(list(loads[month].items()), "product_id bigint, material_status string"), f"2026-0{month}-01")
    assert not periods(store)
    assert load(1) and load(2)
    after_two = periods(store)
    assert after_two == {(1, "vaba", 1, None), (2, "tarbitud", 2, None), (2, "vaba", 1, 2), (3, "vaba", 1, 2), (4, "vaba", 2, None)}
    assert not load(2) and periods(store) == after_two
    assert load(3)
    assert periods(store) == {p for p in after_two if p[3]} | {
        (1, "vaba", 1, None), (2, "tarbitud", 2, 3), (2, "vaba", 3, None), (3, "vaba", 3, None), (4, "vaba", 2, 3), (4, None, 3, None)}
    with pytest.raises(ValueError):
        load(1)


def month_ends(first: dt.date, last: dt.date):
    year, month = first.year, first.month
    while (end := dt.date(year, month, calendar.monthrange(year, month)[1])) <= last:
        yield end
        year, month = (year, month + 1) if month < 12 else (year + 1, 1)


@pytest.mark.parametrize("as_of", ["2026-07-01 12:00:00", "2025-02-28 00:00:00"])
def test_backlog_equals_a_count_at_each_month_end(spark, small, as_of):
    s = load_sources(spark, small)
    today = dt.date.fromisoformat(as_of[:10])
    accounts = {r.id for r in s["account"].collect()}
    contracts, goods = {r.id: r for r in s["contract"].collect()}, {r.id: r for r in s["contract_goods"].collect()}
    waybills = {r.id: r.arrival_date or r.sentdate for r in s["purchase_waybill"].collect()}
    arrivals = {}
    for p in s["product"].collect():
        if p.purchase_contract_row_id is not None and waybills.get(p.purchase_waybill_id):
            arrivals.setdefault(p.purchase_contract_row_id, []).append(waybills[p.purchase_waybill_id])
    wanted = {}
    for line in s["contract_delivery"].collect():
        contract = contracts.get(goods[line.contract_goods_id].contract_id) if line.contract_goods_id in goods else None
        if not line.purchase or line.archived is not False or not contract or contract.account_id_supplier not in accounts or (line.packs or 0) <= 0 or not contract.sentdate:
            continue
        came = arrivals.get(line.id, [])
        closed = max([d for d in (line.due, *came) if d], default=dt.date.min) if line.finished else dt.date.max
        for end in month_ends(contract.sentdate, today):
            left = line.packs - sum(d <= end for d in came)
            if left > 0 and end < closed:
                late = line.due is not None and line.due < end
                row = wanted.setdefault((end, contract.account_id_supplier), [0] * 4)
                wanted[end, contract.account_id_supplier] = [a + b for a, b in zip(row, (1, left, late, left * late))]
    found = {(r.month_end, r.supplier_id): list(r)[2:] for r in history.order_backlog_history(s, as_of).collect()}
    assert found == wanted and len(found) > 10


def test_no_lines_no_backlog(spark):
    assert history.order_backlog_history(sources(spark)).isEmpty()
