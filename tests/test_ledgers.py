"""Ledger and roll-up rules on hand-built rows (invented for the test)."""

from __future__ import annotations

from decimal import Decimal

from timbertrace.plans import facts, ledgers, reports

from .helpers import by_key, sources


def _ledger_sources(spark, **extra):
    base = dict(
        contract=[{"id": 1, "user_id_trader": 50, "user_id_trader_seller": 99,
                   "payment_condition_id": 60}],
        code_value=[{"id": 50, "kind": "user", "name": "Anna"},
                    {"id": 60, "kind": "payment_condition", "name": "30 days"}],
    )
    base.update(extra)
    return sources(spark, **base)


def test_bundles(spark):
    s = _ledger_sources(
        spark,
        contract_delivery=[{"id": i, "contract_id": 1, "purchase": True, "pieces": 25,
                            "bundle_size": size} for i, size in ((1, 4), (2, 1), (3, 0), (4, None))],
        delivery_fill=[{"contract_delivery_id": i, "pieces_done": 7} for i in (1, 2, 3, 4)],
    )
    out = by_key(ledgers.delivery_ledger_bundles(s), "id")
    assert (out[1]["bundles"], out[1]["bundles_needed"], out[1]["bundles_done"]) == (6, 4, 1)
    assert all(out[i]["bundles"] is None and out[i]["bundles_done"] is None for i in (2, 3, 4))


def test_load_shipments_count_in_metres_only(spark):
    s = _ledger_sources(
        spark,
        contract_delivery=[{"id": 1, "contract_id": 1, "purchase": True, "meters": 100,
                            "volume_coef": 0.01, "packs": 3}],
        delivery_fill=[{"contract_delivery_id": 1, "meters_shipped": 30, "load_meters_shipped": 20}],
    )
    row = by_key(ledgers.delivery_ledger_quantities(s), "id")[1]
    assert row["meters_shipped"] == 50 and row["meters_balance"] == 50
    assert row["volume_shipped"] == Decimal("0.3")


def test_trader_falls_back_on_null_id_only(spark):
    s = _ledger_sources(
        spark,
        contract_delivery=[{"id": 1, "contract_id": 1, "purchase": True, "packs": 5}],
    )
    row = by_key(ledgers.delivery_ledger_terms(s), "id")[1]
    assert row["trader"] is None and row["payment_condition"] == "30 days"
    assert row["active"] is True


def test_goods_rollup_skips_null_metre_lines_in_balance(spark):
    s = sources(
        spark,
        contract_delivery=[{"id": 1, "contract_goods_id": 7, "purchase": True, "meters": 100},
                           {"id": 2, "contract_goods_id": 7, "purchase": True, "meters": None}],
        delivery_fill=[{"contract_delivery_id": 1, "meters_shipped": 30},
                       {"contract_delivery_id": 2, "meters_shipped": 10}],
    )
    row = by_key(ledgers.goods_rollup(s["contract_delivery"], s["delivery_fill"]), "contract_goods_id")[7]
    assert (row["meters"], row["meters_shipped"], row["meters_balance"]) == (100, 40, 70)


def test_free_orphan_dimensions(spark):
    s = sources(
        spark,
        product=[{"id": 1, "purchase_waybill_id": 5, "height_purchase": 32, "width_purchase": 125,
                  "account_id_stock": 1, "wr_created": "2024-01-01 00:00:00"}],
        product_piece=[{"product_id": 1, "length": 3000, "volume_purchase": 0.012},
                       {"product_id": 1, "length": 3300, "volume_purchase": 0.013}],
        purchase_waybill=[{"id": 5}],
    )
    packs = facts.purchase_material_products(s)
    lines = facts.purchase_order_lines(s)
    article = reports.free_stock_by_article(packs, lines).collect()
    assert len(article) == 1 and article[0].free_packs == 1 and article[0].spec_height is None
    avail = reports.material_availability(packs, lines).collect()
    assert [(r.height, r.width, r.actual_length_mm, r.packs) for r in avail] == [
        (32, 125, 3000, 1), (32, 125, 3300, 1)]
    assert avail[0].erp_url.endswith("wt_f_height_purchase=%2232%22&wt_f_width_purchase=%22125%22"
                                      "&wt_f_length=3000&wt_f_comment=-&")
