"""Order-line rules on hand-built rows (invented for the test), snapshot at
2024-03-10 12:00:00."""

from __future__ import annotations

from decimal import Decimal

import pytest

from timbertrace.plans import facts, ledgers

from .helpers import by_key, sources

AS_OF = "2024-03-10 12:00:00"


def line(i, **kw):
    row = {"id": i, "contract_goods_id": 10, "contract_id": 100, "purchase": True,
           "archived": False, "packs": 5, "meters": 100, "volume": 1.0, "volume_coef": 0.004,
           "finished": False}
    row.update(kw)
    return row


def fill(i, **kw):
    return {"contract_delivery_id": i, **kw}


@pytest.fixture()
def lines(spark):
    s = sources(
        spark,
        contract_delivery=[
            line(1, due="2024-03-01"),
            line(2, due="2024-03-10"),
            line(3, due="2024-03-15"),
            line(4, due="2024-03-01"),
            line(5, due=None),
            line(6, due=None, finished=True),
            line(7, meters=0, due="2024-03-01"),
            line(8, meters=400, due="2024-03-20"),
            line(9, packs=5, due="2024-03-20"),
            line(10, packs=None, due="2024-03-20"),
            line(11, meters=200, due="2024-03-20"),
            line(12, archived=None),
            line(13, purchase=None),
            line(14, contract_goods_id=11),
        ],
        delivery_fill=[fill(2, meters_done=40), fill(4, meters_done=120), fill(8, meters_done=49),
                       fill(9, packs_shipped=2, packs_stock=3), fill(11, meters_done=50)],
        contract_goods=[{"id": 10, "contract_id": 100}, {"id": 11, "contract_id": 101}],
        contract=[{"id": 100, "account_id_supplier": 1001, "number": 7, "number_prefix": "P-"},
                  {"id": 101, "account_id_supplier": None}],
        account=[{"id": 1001, "name": "Mill"}],
    )
    return by_key(facts.purchase_order_lines(s, AS_OF), "order_line_id"), s


def test_no_fill_row_is_pending_and_overdue(lines):
    row = lines[0][1]
    assert row["received_meters"] == 0 and row["pending_meters"] == 100
    assert row["fulfillment_pct"] == Decimal("0.0")
    assert row["is_overdue"] == 1 and row["days_since_due"] == 9


def test_due_today_is_overdue_with_zero_days(lines):
    row = lines[0][2]
    assert row["fulfillment_pct"] == Decimal("40.0")
    assert row["is_overdue"] == 1 and row["days_since_due"] == 0


def test_future_due_is_not_overdue(lines):
    row = lines[0][3]
    assert row["is_overdue"] == 0 and row["days_since_due"] == -5


def test_over_delivery_is_not_clamped(lines):
    row = lines[0][4]
    assert row["pending_meters"] == -20 and row["fulfillment_pct"] == Decimal("120.0")
    assert row["is_overdue"] == 0


def test_missing_due_date(lines):
    assert lines[0][5]["is_overdue"] is None
    assert lines[0][6]["is_overdue"] == 0


def test_zero_metres_has_no_percentage(lines):
    assert lines[0][7]["fulfillment_pct"] is None


def test_percentage_tie_rounds_up(lines):
    assert lines[0][8]["fulfillment_pct"] == Decimal("12.3")


def test_activity_by_pack_counts(lines):
    assert lines[0][9]["is_active"] == 0
    assert lines[0][10]["is_active"] == 1


def test_pending_volume_starts_from_ordered_volume(lines):
    assert lines[0][11]["pending_volume"] == Decimal("0.8000")


def test_ledger_needed_volume_starts_from_metres(spark, lines):
    ledger = by_key(ledgers.delivery_ledger_quantities(lines[1]), "id")
    assert ledger[11]["volume_needed"] == Decimal("0.6")


def test_dropped_lines(lines):
    assert not {12, 13, 14} & set(lines[0])


def test_contract_number_and_supplier(lines):
    row = lines[0][1]
    assert row["purchase_contract_number"] == "P-7" and row["supplier_name"] == "Mill"
