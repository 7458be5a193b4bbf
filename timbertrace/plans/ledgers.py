"""Delivery fulfilment ledger and contract goods report.

The ledger covers every purchase delivery whose contract exists, archived
included, in six units (packs, metres, m², pieces, m³, bundles). The goods
report rolls purchase deliveries up to their goods row before joining the
goods row, its contract and both parties, so it keeps the goods grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import is_true, z
from ..operators.lines import attach_fill
from ..operators.lookups import (
    CERT, PAYMENT_CONDITION, TREATMENT, USER, codes_of_kind, decode, left_lookup,
)
from ..sources.tables import Sources

UNITS = ("packs", "meters", "square_meters", "pieces", "volume", "bundles")
PLACEHOLDERS = ("finished", "semi", "unpacked")
VOLUME_TYPE = "decimal(38,13)"


def ledger_lines(sources: Sources) -> DataFrame:
    """Purchase deliveries (archived included) whose contract exists, with their
    fill totals (one row per line and fill row)."""
    deliveries = sources["contract_delivery"].filter(is_true("purchase"))
    contracts = sources["contract"].select(
        F.col("id").alias("_contract_id"),
        F.coalesce("user_id_trader_seller", "user_id_trader").alias("_trader_id"),
        F.coalesce("payment_condition_id_seller", "payment_condition_id").alias("_terms_id"))
    lines = deliveries.join(contracts, F.col("contract_id") == F.col("_contract_id"), "inner") \
        .drop("_contract_id")
    return attach_fill(lines, sources["delivery_fill"])


def unit_ledger_columns() -> dict[str, Column]:
    """Needed, done, stock, shipped and balance per unit, with load shipments
    added to metres shipped and balance only."""
    out: dict[str, Column] = {}
    for unit, kind in (("packs", "int"), ("meters", "decimal(18,4)"),
                       ("square_meters", "decimal(18,4)")):
        line = F.col(unit)
        done, stock, shipped = (z(f"fill_{unit}_{x}") for x in ("done", "stock", "shipped"))
        if unit == "meters":
            loads = z("fill_load_meters_shipped")
            out.update({
                "meters_needed": (line - done).cast(kind),
                "meters_done": done.cast(kind),
                "meters_stock": stock.cast(kind),
                "meters_shipped": (shipped + loads).cast(kind),
                "meters_balance": (line - shipped - loads).cast(kind),
            })
        else:
            out.update({
                f"{unit}_needed": (line - done).cast(kind),
                f"{unit}_balance": (line - shipped).cast(kind),
                f"{unit}_done": done.cast(kind),
                f"{unit}_stock": stock.cast(kind),
                f"{unit}_shipped": shipped.cast(kind),
            })
    pieces = F.col("pieces")
    has_pieces = pieces.isNotNull()
    for name, expr in (("pieces_needed", pieces - z("fill_pieces_done")),
                       ("pieces_done", z("fill_pieces_done")),
                       ("pieces_stock", z("fill_pieces_stock")),
                       ("pieces_shipped", z("fill_pieces_shipped")),
                       ("pieces_balance", pieces - z("fill_pieces_shipped"))):
        out[name] = F.when(has_pieces, expr).cast("int")
    coef, meters = F.col("volume_coef"), F.col("meters")
    out.update({
        "volume_needed": (coef * (meters - z("fill_meters_done"))).cast(VOLUME_TYPE),
        "volume_done": (coef * z("fill_meters_done")).cast(VOLUME_TYPE),
        "volume_stock": (coef * z("fill_meters_stock")).cast(VOLUME_TYPE),
        "volume_shipped": (coef * z("fill_meters_shipped")).cast(VOLUME_TYPE),
        "volume_balance": (coef * (meters - z("fill_meters_shipped"))).cast(VOLUME_TYPE),
    })
    return out


QUANTITY_COLUMNS = [
    "packs_needed", "packs_balance", "packs_done", "packs_stock", "packs_shipped",
    "meters_needed", "meters_done", "meters_stock", "meters_shipped", "meters_balance",
    "square_meters_needed", "square_meters_balance", "square_meters_done", "square_meters_stock",
    "square_meters_shipped", "pieces_needed", "pieces_done", "pieces_stock", "pieces_shipped",
    "pieces_balance", "volume_needed", "volume_done", "volume_stock", "volume_shipped",
    "volume_balance",
]


def bundle_ledger_columns() -> dict[str, Column]:
    """Pieces in whole bundles (integer division toward zero); NULL when the
    bundle size is NULL, 0 or 1, or the line has no piece count."""
    size = F.col("bundle_size")
    valid = size.isNotNull() & ~size.isin(0, 1) & F.col("pieces").isNotNull()
    pieces = F.col("pieces")

    def per_bundle(expr: Column) -> Column:
        return F.when(valid, _div(expr, size)).cast("int")

    return {
        "bundles": per_bundle(pieces),
        "bundles_needed": per_bundle(pieces - z("fill_pieces_done")),
        "bundles_done": per_bundle(z("fill_pieces_done")),
        "bundles_stock": per_bundle(z("fill_pieces_stock")),
        "bundles_shipped": per_bundle(z("fill_pieces_shipped")),
        "bundles_balance": per_bundle(pieces - z("fill_pieces_shipped")),
    }


def _div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero.

    Both operands are 32-bit integers, so their quotient in double precision is
    exact enough that truncating it gives the integer quotient.
    """
    return (numerator.cast("double") / denominator.cast("double")).cast("long")


BUNDLE_COLUMNS = ["bundles", "bundles_needed", "bundles_done", "bundles_stock", "bundles_shipped",
                  "bundles_balance"]


def _with_terms(df: DataFrame, code_value: DataFrame) -> DataFrame:
    """Trader and payment terms by the seller-side id, else the default id. The
    fallback is on a NULL id: a set but unmatched seller-side id gives NULL."""
    out = left_lookup(df, "_trader_id", codes_of_kind(code_value, USER), "id", {"name": "trader"},
                      prefix="trader")
    return left_lookup(out, "_terms_id", codes_of_kind(code_value, PAYMENT_CONDITION), "id",
                       {"name": "payment_condition"}, prefix="terms")


def term_columns() -> dict[str, Column]:
    remaining = F.col("packs") - F.col("fill_packs_shipped") - F.col("fill_packs_stock")
    inactive = is_true("finished") | (remaining <= 0)
    return {
        "length_min2": F.coalesce("length_min", "length"),
        "active": ~inactive.eqNullSafe(True),
        "total_needed": ((F.col("meters") - z("fill_meters_done")) * F.col("meter_price"))
        .cast("decimal(38,8)"),
    }


TERM_COLUMNS = ["length_min2", "active", "trader", "payment_condition", "total_needed"]


def delivery_ledger_quantities(sources: Sources) -> DataFrame:
    return ledger_lines(sources).withColumns(unit_ledger_columns()).select("id", *QUANTITY_COLUMNS)


def delivery_ledger_bundles(sources: Sources) -> DataFrame:
    return ledger_lines(sources).withColumns(bundle_ledger_columns()).select("id", *BUNDLE_COLUMNS)


def delivery_ledger_terms(sources: Sources) -> DataFrame:
    out = _with_terms(ledger_lines(sources), sources["code_value"]).withColumns(term_columns())
    return out.select("id", *TERM_COLUMNS)


def _placeholder_type(unit: str) -> str:
    return {"packs": "int", "pieces": "int", "bundles": "int",
            "volume": VOLUME_TYPE}.get(unit, "decimal(18,4)")


def delivery_fulfilment_ledger(sources: Sources) -> DataFrame:
    """Every delivery column, the six-unit ledger, bundles, activity, trader,
    terms, outstanding value and typed, always-NULL placeholder columns."""
    base_columns = sources["contract_delivery"].columns
    out = _with_terms(ledger_lines(sources), sources["code_value"])
    out = out.withColumns({**unit_ledger_columns(), **bundle_ledger_columns(), **term_columns()})
    placeholders = {f"{unit}_{kind}": F.lit(None).cast(_placeholder_type(unit))
                    for unit in UNITS for kind in PLACEHOLDERS}
    out = out.withColumns(placeholders)
    ledger = []
    for unit in UNITS:
        measures = BUNDLE_COLUMNS if unit == "bundles" else [
            c for c in QUANTITY_COLUMNS if c.rsplit("_", 1)[0] == unit]
        ledger += measures + [f"{unit}_{kind}" for kind in PLACEHOLDERS]
    return out.select(*base_columns, "length_min2", *ledger, "active", "trader",
                      "payment_condition", "total_needed")


def goods_rollup(deliveries: DataFrame, fill: DataFrame) -> DataFrame:
    """Per goods row over its purchase deliveries (archived included): due range,
    summed volumes and metres, shipped, stock and balance metres."""
    rows = attach_fill(deliveries.filter(is_true("purchase")), fill)
    qty = "decimal(18,4)"
    return (rows.groupBy("contract_goods_id")
            .agg(F.min("due").alias("from_date"), F.max("due").alias("to_date"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast(qty).alias(c)
                   for c in ("volume", "volume2", "volume3", "meters")],
                 F.sum(z("fill_meters_shipped")).cast(qty).alias("meters_shipped"),
                 F.sum(z("fill_meters_stock")).cast(qty).alias("meters_stock"),
                 F.sum(F.col("meters") - z("fill_meters_shipped")).cast(qty).alias("meters_balance")))


GOODS_REPORT_COLUMNS = [
    "id", "contract_id", "contract", "row_number", "height", "width", "height2", "width2",
    "height3", "width3", "length_min", "length", "article_group_id", "article_group", "treatment",
    "cert", "invoices", "status_to_customer", "account_id", "volume", "volume2", "volume3",
    "meters", "meters_shipped", "meters_balance", "meters_stock", "volume_shipped",
    "volume_balance", "volume_stock", "volume2_shipped", "volume2_balance", "volume2_stock",
    "volume3_shipped", "volume3_balance", "volume3_stock", "from_date", "to_date",
    "last_invoice_date", "last_invoice_or_start", "account", "supplier", "direction", "archived",
]


def volume_bases() -> dict[str, Column]:
    """Shipped, balance and stock metres times the three volume coefficients."""
    return {f"{vol}_{m}": (F.col(f"meters_{m}") * F.col(f"g_{vol}_coef")).cast(VOLUME_TYPE)
            for vol in ("volume", "volume2", "volume3") for m in ("shipped", "balance", "stock")}


def contract_goods_report(sources: Sources) -> DataFrame:
    """One row per purchased goods row with quantities, nine volume bases, due
    range, invoices and party names (43 columns)."""
    rollup = goods_rollup(sources["contract_delivery"], sources["delivery_fill"])
    goods = sources["contract_goods"].select(
        F.col("id").alias("g_id"), F.col("contract_id").alias("g_contract_id"),
        F.col("row_number").alias("g_row_number"), F.col("height").alias("g_height"),
        F.col("width").alias("g_width"), F.col("height2_fixed").alias("height2"),
        F.col("width2_fixed").alias("width2"), F.col("height3_fixed").alias("height3"),
        F.col("width3_fixed").alias("width3"), F.col("length_min").alias("g_length_min"),
        F.col("length").alias("g_length"), F.col("article_id").alias("g_article_id"),
        F.col("treatment_id").alias("g_treatment_id"), F.col("cert_id").alias("g_cert_id"),
        "status_to_customer", *[F.col(f"{v}_coef").alias(f"g_{v}_coef")
                                for v in ("volume", "volume2", "volume3")])
    contracts = sources["contract"].select(
        F.col("id").alias("c_id"), F.col("number_full").alias("contract"),
        F.col("account_id").alias("account_id"), F.col("account_id_supplier").alias("c_supplier_id"),
        "direction", "archived")
    accounts = sources["account"]
    buyer = accounts.select(F.col("id").alias("a_id"), F.col("name").alias("account"))
    seller = accounts.select(F.col("id").alias("s_id"), F.col("name").alias("supplier"))
    invoices = (sources["goods_invoice"].filter(F.col("contract_goods_id").isNotNull())
                .groupBy(F.col("contract_goods_id").alias("i_goods_id"))
                .agg(F.count(F.lit(1)).alias("invoices"),
                     F.max("invoice_date").alias("last_invoice_date")))
    out = (rollup.join(goods, F.col("contract_goods_id") == F.col("g_id"), "inner")
           .join(contracts, F.col("g_contract_id") == F.col("c_id"), "inner")
           .join(buyer, F.col("account_id") == F.col("a_id"), "inner")
           .join(seller, F.col("c_supplier_id") == F.col("s_id"), "inner")
           .join(invoices, F.col("g_id") == F.col("i_goods_id"), "left"))
    out = decode(out, sources["code_value"], TREATMENT, "g_treatment_id", "treatment")
    out = decode(out, sources["code_value"], CERT, "g_cert_id", "cert")
    articles = codes_of_kind(sources["code_value"], "article")
    out = left_lookup(out, "g_article_id", articles, "id",
                      {"group_id": "article_group_id", "group_name": "article_group"},
                      prefix="article")
    out = out.withColumns({
        "id": F.col("g_id"), "contract_id": F.col("g_contract_id"),
        "row_number": F.col("g_row_number"), "height": F.col("g_height"),
        "width": F.col("g_width"), "length_min": F.col("g_length_min"),
        "length": F.col("g_length"),
        "last_invoice_or_start": F.coalesce("last_invoice_date", "from_date"),
        **volume_bases(),
    })
    return out.select(*GOODS_REPORT_COLUMNS)
