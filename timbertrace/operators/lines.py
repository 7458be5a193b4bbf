"""Order-line operators: which deliveries are purchase lines and how far each is filled.

A purchase line is a ``contract_delivery`` row flagged as a purchase, not archived
(a NULL flag counts as archived), whose goods row, contract and supplier account
all exist. Fill totals come from ``delivery_fill``; a line without a fill row is
kept with its fill values missing, which ``z`` treats as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import contract_number, flag, is_true, percentage, round_half_up, z

FILL_COLUMNS = (
    "packs_done", "packs_stock", "packs_shipped", "pieces_done", "pieces_stock",
    "pieces_shipped", "meters_done", "meters_stock", "meters_shipped", "square_meters_done",
    "square_meters_stock", "square_meters_shipped", "load_meters_shipped",
)

DEFAULT_AS_OF = "2026-07-01 12:00:00"


def purchase_lines(deliveries: DataFrame) -> DataFrame:
    """Unarchived deliveries flagged as purchases (NULL flags fail both tests)."""
    return deliveries.filter(is_true("purchase") & (F.col("archived") == F.lit(False)))


def goods_context(goods: DataFrame, contracts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Goods row → contract → supplier account, inner: ``cg_*`` goods columns,
    ``c_*`` contract columns and ``supplier_*``, one row per goods row.

    Joined among the dimension tables, so the more numerous lines meet the
    whole chain in a single join.
    """
    cg = goods.select(*[F.col(c).alias(f"cg_{c}") for c in goods.columns])
    c = contracts.select(*[F.col(x).alias(f"c_{x}") for x in contracts.columns])
    sup = accounts.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return (cg.join(c, F.col("cg_contract_id") == F.col("c_id"), "inner")
            .join(sup, F.col("c_account_id_supplier") == F.col("supplier_id"), "inner"))


def line_contract_chain(lines: DataFrame, goods: DataFrame, contracts: DataFrame,
                        accounts: DataFrame) -> DataFrame:
    """Line → goods row → contract → supplier account, all inner: a missing
    link drops the line."""
    return lines.join(goods_context(goods, contracts, accounts),
                      F.col("contract_goods_id") == F.col("cg_id"), "inner")


def attach_fill(lines: DataFrame, fill: DataFrame, key: str = "id") -> DataFrame:
    """Left-joins the fill totals (``fill_*`` columns) of each line.

    A line with several fill rows appears once per fill row.
    """
    f = fill.select(F.col("contract_delivery_id").alias("fill_line_id"),
                    *[F.col(c).alias(f"fill_{c}") for c in FILL_COLUMNS])
    return lines.join(f, F.col(key) == F.col("fill_line_id"), "left").drop("fill_line_id")


def fulfilment_balances(df: DataFrame) -> DataFrame:
    """Received, stock, shipped, pending (ordered − received) and balance
    (ordered − shipped) in packs and metres; never clamped."""
    return df.withColumns({
        "received_packs": z("fill_packs_done").cast("int"),
        "received_meters": z("fill_meters_done").cast("decimal(18,4)"),
        "stock_packs": z("fill_packs_stock").cast("int"),
        "stock_meters": z("fill_meters_stock").cast("decimal(18,4)"),
        "shipped_packs": z("fill_packs_shipped").cast("int"),
        "shipped_meters": z("fill_meters_shipped").cast("decimal(18,4)"),
        "pending_packs": (F.col("packs") - z("fill_packs_done")).cast("int"),
        "pending_meters": (F.col("meters") - z("fill_meters_done")).cast("decimal(18,4)"),
        "balance_packs": (F.col("packs") - z("fill_packs_shipped")).cast("int"),
        "balance_meters": (F.col("meters") - z("fill_meters_shipped")).cast("decimal(18,4)"),
    })


def fulfilment_volumes(df: DataFrame) -> DataFrame:
    """Received and stock m³ = coefficient × metres; pending m³ = ordered volume −
    coefficient × received metres; each rounded once to 4 places."""
    coef = F.col("volume_coef")
    return df.withColumns({
        "received_volume": round_half_up(coef * z("fill_meters_done"), 4),
        "stock_volume": round_half_up(coef * z("fill_meters_stock"), 4),
        "pending_volume": round_half_up(F.col("volume") - coef * z("fill_meters_done"), 4),
    })


def fulfilment_pct(df: DataFrame) -> DataFrame:
    """100 × received / ordered metres to one place; NULL unless ordered > 0."""
    return df.withColumn("fulfillment_pct", percentage(z("fill_meters_done"), "meters"))


def overdue_aging(df: DataFrame, as_of: Column) -> DataFrame:
    """``snapshot_date``, ``is_overdue`` and the signed ``days_since_due`` at ``as_of``.

    Overdue is tested against the moment, so a line due at midnight today is
    overdue with 0 days.
    """
    due = F.col("due")
    overdue = (F.when(is_true("finished"), F.lit(0))
               .when(due.isNull(), F.lit(None))
               .when((due.cast("timestamp_ntz") < as_of) & (F.col("meters") > z("fill_meters_done")),
                     F.lit(1))
               .otherwise(F.lit(0)))
    return df.withColumns({
        "snapshot_date": as_of,
        "is_overdue": overdue.cast("int"),
        "days_since_due": F.datediff(F.to_date(as_of), due).cast("int"),
    })


def line_activity(df: DataFrame) -> DataFrame:
    """``is_active`` = 0 if finished or nothing is left to ship by pack count; a
    NULL pack count stays active."""
    remaining = F.col("packs") - z("fill_packs_shipped") - z("fill_packs_stock")
    return df.withColumn(
        "is_active",
        F.when(is_true("finished"), F.lit(0)).when(remaining <= 0, F.lit(0)).otherwise(F.lit(1))
        .cast("int"))


def arrival_span(products: DataFrame, waybills: DataFrame) -> DataFrame:
    """First and last effective arrival per order line over packs with a waybill.

    Aggregated before it is joined to lines so the line grain is kept.
    """
    wb = waybills.select(F.col("id").alias("wb_id"),
                         F.coalesce("arrival_date", "sentdate").alias("effective_arrival"))
    packs = products.filter(F.col("purchase_contract_row_id").isNotNull()).select(
        "purchase_contract_row_id", "purchase_waybill_id")
    return (packs.join(wb, F.col("purchase_waybill_id") == F.col("wb_id"), "inner")
            .groupBy(F.col("purchase_contract_row_id").alias("arrival_line_id"))
            .agg(F.min("effective_arrival").alias("first_arrival_date"),
                 F.max("effective_arrival").alias("last_arrival_date")))


def invoice_summary(invoices: DataFrame) -> DataFrame:
    """Invoice row count and first and last invoice date per goods row."""
    return (invoices.filter(F.col("contract_goods_id").isNotNull())
            .groupBy(F.col("contract_goods_id").alias("invoice_goods_id"))
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.min("invoice_date").alias("first_invoice_date"),
                 F.max("invoice_date").alias("last_invoice_date")))


def contract_columns(prefix: str = "c_") -> dict[str, Column]:
    """Purchase-contract columns of a line carrying ``c_*`` contract fields."""
    return {
        "purchase_contract_id": F.col(f"{prefix}id"),
        "purchase_contract_number": contract_number(f"{prefix}number_prefix", f"{prefix}number"),
        "purchase_order_number": F.col(f"{prefix}order_number"),
    }


__all__ = [
    "DEFAULT_AS_OF", "FILL_COLUMNS", "arrival_span", "attach_fill", "contract_columns",
    "flag", "fulfilment_balances", "goods_context", "fulfilment_pct", "fulfilment_volumes", "invoice_summary",
    "line_activity", "line_contract_chain", "overdue_aging", "purchase_lines",
]
