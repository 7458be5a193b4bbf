"""Proposals for packs without an order line, and the value of packs not billed yet, on hand-worked waybills."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from timbertrace.plans.receipts import orphan_line_proposals, unbilled_receipts

from .helpers import rows, sources

ORDERS = {
    "account": [{"id": 50}, {"id": 60}],
    "contract": [{"id": 5, "account_id_supplier": 50}, {"id": 6, "account_id_supplier": 60}],
    "contract_goods": [{"id": 15, "contract_id": 5}, {"id": 16, "contract_id": 6}],
    "contract_delivery": [
        {"id": 1, "contract_goods_id": 15, "price_m3": "200.5"}, {"id": 2, "contract_goods_id": 15},
        {"id": 3, "contract_goods_id": 16, "price_m3": "100"}, {"id": 4}],
}


def _pack(number, waybill=None, line=None, **more):
    return {"id": number, "purchase_waybill_id": waybill, "purchase_contract_row_id": line, **more}


def test_lines_are_proposed_from_the_waybill(spark):
    packs = [
        _pack(1, 100), _pack(2, 100, 1), _pack(3, 100, 1),  # one candidate, named twice
        _pack(4, 200), _pack(5, 200, 1), _pack(6, 200, 2),  # two lines of one supplier
        _pack(7, 300, 99), _pack(8, 300, 1), _pack(9, 300, 3),  # two suppliers; the pack's own line is missing
        _pack(10, 400), _pack(11, 400, 98),  # nobody on the waybill has a line
        _pack(12, None, 97), _pack(13, None, 1),  # no waybill
        _pack(14, 500), _pack(15, 500, 4), _pack(16, 500, 3),  # a line without a supplier has no say in it
        _pack(17),  # not purchased
    ]
    found = orphan_line_proposals(sources(spark, product=packs, **ORDERS))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 1, 50), (4, 2, None, 50), (7, 2, None, None), (10, 0, None, None), (11, 0, None, None),
        (12, 0, None, None), (14, 2, None, 60)]


def test_unbilled_packs_are_valued_by_their_line(spark):
    waybills = [{"id": 100, "arrival_date": "2026-05-02", "sentdate": "2026-04-01"}, {"id": 200, "sentdate": "2026-07-01"},
                {"id": 300, "arrival_date": "2026-07-02"}, {"id": 400}]
    packs = [
        _pack(1, 100, 1, volume="2"), _pack(2, 200, 1, volume="1.5", wrote_off=True), _pack(3, 200, 1),
        _pack(4, 100, 2, volume="4"),  # its line has no price
        _pack(5, 100, 1, volume="9", invoice_id=7), _pack(6, 300, 1, volume="9"), _pack(7, 400, 1, volume="9"),
        _pack(8, 200, 99), _pack(9, 200),  # no usable line
    ]
    found = unbilled_receipts(sources(spark, product=packs, purchase_waybill=waybills, **ORDERS), "2026-07-01 12:00:00")
    assert rows(found) == sorted([
        (50, 5, 4, Decimal("7.5"), Decimal("701.75"), 2, dt.date(2026, 5, 2)),
        (None, None, 2, None, None, 2, dt.date(2026, 7, 1))], key=repr)
