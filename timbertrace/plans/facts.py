"""The two mart facts and the per-topic slices they are made of.

``purchase_order_lines`` has one row per purchase line (and fill row), 63 columns.
``purchase_material_products`` has one row per measured length of every purchased
pack, 66 columns. Both are built from base tables with joins in Spark; small
reference relations are broadcast by the planner when their size allows, the
aggregates (arrival span, invoices, mixed-length counts) are taken before they
are joined, and the one-to-many join to piece rows comes last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import contract_number, timestamp_literal
from ..operators.lines import (
    DEFAULT_AS_OF, arrival_span, attach_fill, fulfilment_balances, fulfilment_pct,
    fulfilment_volumes, goods_context, invoice_summary, line_activity, overdue_aging,
    purchase_lines,
)
from ..operators.lookups import decode_article, decode_attributes, unique_on
from ..operators.packs import (
    OWN_WAREHOUSE_ID, arrival_punctuality, expand_pack_lengths, pack_flags, pack_production_link,
    pack_provenance, pack_sales_link, pack_waybill, purchased_packs,
)
from ..sources.tables import Sources

ORDER_LINE_COLUMNS: dict[str, list[str]] = {
    "line": ["order_line_id", "order_line_number", "order_due_date", "order_due_seller",
             "ordered_meters", "ordered_packs", "ordered_volume", "ordered_sqm", "ordered_pieces",
             "price_m3", "order_mark", "order_comment", "marking_comments", "is_finished",
             "production_due_date", "notification_due"],
    "contract": ["purchase_contract_id", "purchase_contract_number", "purchase_order_number",
                 "contract_sent_date", "purchase_contract_archived", "supplier_id", "supplier_name"],
    "specification": ["contract_goods_id", "goods_row_number", "height", "width", "length_min",
                      "length", "article_group_id", "article_group", "article_name",
                      "article_type_id", "species_name", "grade_name", "treatment_name",
                      "cert_name", "quality", "material_spec"],
    "fulfilment": ["received_packs", "received_meters", "stock_packs", "stock_meters",
                   "shipped_packs", "shipped_meters", "pending_packs", "pending_meters",
                   "balance_packs", "balance_meters", "received_volume", "stock_volume",
                   "pending_volume", "fulfillment_pct"],
    "timeliness": ["snapshot_date", "is_overdue", "days_since_due", "first_arrival_date",
                   "last_arrival_date", "days_first_arrival_vs_due"],
    "invoices": ["invoice_count", "last_invoice_date", "first_invoice_date", "is_active"],
}

PRODUCT_COLUMNS: dict[str, list[str]] = {
    "pack": ["product_id", "product_label", "product_number2", "order_line_id",
             "order_line_number", "order_due_date", "order_meters", "order_finished", "price_m3"],
    "contract": ["purchase_contract_id", "purchase_contract_number", "purchase_order_number",
                 "purchase_contract_date", "purchase_contract_archived", "supplier_id",
                 "supplier_name"],
    "specification": ["spec_height", "spec_width", "spec_length_min", "spec_length",
                      "actual_height", "actual_width", "species_name", "grade_name",
                      "treatment_name", "cert_name"],
    "waybill": ["waybill_id", "waybill_number", "waybill_seller_number", "waybill_sent_date",
                "waybill_arrival_date", "effective_arrival_date", "days_late", "is_on_time"],
    "state": ["is_reserved_bron", "is_wrote_off", "is_consumed", "consumed_at", "is_shipped",
              "is_allocated", "is_done", "is_finished_good", "material_status"],
    "production": ["processing_work_received", "processing_step_used", "work_in_number",
                   "work_in_status", "work_in_archived"],
    "sale": ["sales_contract_id", "sales_contract_number", "sales_order_number", "customer_id",
             "customer_name", "sales_delivery_id", "sales_delivery_due", "sales_delivery_number"],
    "piece": ["product_comment", "actual_length_mm", "actual_volume_m3", "is_mixed_length",
              "stock_account_id", "stock_name", "product_created_at", "product_modified_at",
              "purchase_invoice_id", "purchase_invoice_row_id"],
}

ORDER_LINE_KEY = ("order_line_id",)
PRODUCT_KEY = ("product_id", "actual_length_mm")


def _flatten(groups: dict[str, list[str]]) -> list[str]:
    return [c for cols in groups.values() for c in cols]


def as_of_column(as_of: str | Column | None) -> Column:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    return as_of if isinstance(as_of, Column) else timestamp_literal(as_of)


# --------------------------------------------------------------------------- order lines

def described_goods(sources: Sources) -> DataFrame:
    """Goods rows with contract and supplier (inner), decoded names and invoice
    summary, one row per goods row. Everything keyed by goods row is joined here,
    on the smaller side, before the lines meet it in one join."""
    ctx = goods_context(sources["contract_goods"], sources["contract"], sources["account"])
    code_value = sources["code_value"]
    ctx = decode_attributes(ctx, code_value, {"species": "cg_species_id", "grade": "cg_grade_id",
                                              "treatment": "cg_treatment_id", "cert": "cg_cert_id"})
    ctx = decode_article(ctx, code_value, "cg_article_id")
    inv = invoice_summary(sources["goods_invoice"])
    return ctx.join(inv, F.col("cg_id") == F.col("invoice_goods_id"), "left").drop("invoice_goods_id")


def filled_purchase_lines(sources: Sources) -> DataFrame:
    """Purchase lines with goods row, contract, supplier, names, invoices and
    fill totals attached. The grain is one row per line and fill row."""
    lines = purchase_lines(sources["contract_delivery"])
    chained = lines.join(described_goods(sources), F.col("contract_goods_id") == F.col("cg_id"),
                         "inner")
    return attach_fill(chained, sources["delivery_fill"])


def _line_descriptor_columns() -> dict[str, Column]:
    return {
        "order_line_id": F.col("id"),
        "order_line_number": F.col("delivery_number"),
        "order_due_date": F.col("due"),
        "order_due_seller": F.col("due_seller"),
        "ordered_meters": F.col("meters"),
        "ordered_packs": F.col("packs"),
        "ordered_volume": F.col("volume"),
        "ordered_sqm": F.col("square_meters"),
        "ordered_pieces": F.col("pieces"),
        "price_m3": F.col("price_m3"),
        "order_mark": F.col("mark"),
        "order_comment": F.col("comment"),
        "marking_comments": F.col("marking_comments"),
        "is_finished": F.col("finished"),
        "production_due_date": F.col("production_date"),
        "notification_due": F.col("notification_time"),
        "purchase_contract_id": F.col("c_id"),
        "purchase_contract_number": contract_number("c_number_prefix", "c_number"),
        "purchase_order_number": F.col("c_order_number"),
        "contract_sent_date": F.col("c_sentdate"),
        "purchase_contract_archived": F.col("c_archived"),
        "contract_goods_id": F.col("cg_id"),
        "goods_row_number": F.col("cg_row_number"),
        "height": F.col("cg_height"),
        "width": F.col("cg_width"),
        "length_min": F.coalesce("cg_length_min", "cg_length"),
        "length": F.col("cg_length"),
        "quality": F.col("cg_quality"),
        "material_spec": F.col("cg_material_spec"),
    }


def _with_line_descriptors(df: DataFrame) -> DataFrame:
    return df.withColumns(_line_descriptor_columns())


def _with_timeliness(df: DataFrame, sources: Sources, as_of: Column) -> DataFrame:
    spans = arrival_span(sources["product"], sources["purchase_waybill"])
    out = df.join(spans, F.col("id") == F.col("arrival_line_id"), "left").drop("arrival_line_id")
    out = overdue_aging(out, as_of)
    out = line_activity(out)
    return out.withColumn(
        "days_first_arrival_vs_due",
        F.datediff(F.col("first_arrival_date"), F.col("due")).cast("int"))


def order_line_fulfilment(sources: Sources) -> DataFrame:
    """Quantities, volumes and fulfilment percentage of each purchase line."""
    out = fulfilment_pct(fulfilment_volumes(fulfilment_balances(filled_purchase_lines(sources))))
    return out.select(F.col("id").alias("order_line_id"), *ORDER_LINE_COLUMNS["fulfilment"])


def order_line_timeliness(sources: Sources, as_of: str | Column | None = None) -> DataFrame:
    """Overdue state, arrival span and activity of each purchase line at ``as_of``."""
    out = _with_timeliness(filled_purchase_lines(sources), sources, as_of_column(as_of))
    return out.select(F.col("id").alias("order_line_id"),
                      *[c for c in ORDER_LINE_COLUMNS["timeliness"]], "is_active")


def order_line_invoices(sources: Sources) -> DataFrame:
    """Invoice count and date range of each purchase line's goods row."""
    out = filled_purchase_lines(sources)
    return out.select(F.col("id").alias("order_line_id"), "invoice_count", "first_invoice_date",
                      "last_invoice_date")


def order_line_descriptors(sources: Sources) -> DataFrame:
    """Pass-through line fields with contract, supplier, specification and names."""
    out = _with_line_descriptors(filled_purchase_lines(sources))
    return out.select(*ORDER_LINE_COLUMNS["line"], *ORDER_LINE_COLUMNS["contract"],
                      *ORDER_LINE_COLUMNS["specification"])


def purchase_order_lines(sources: Sources, as_of: str | Column | None = None) -> DataFrame:
    """The order-line fact: 63 columns, one row per purchase line and fill row."""
    out = _with_line_descriptors(filled_purchase_lines(sources))
    out = fulfilment_pct(fulfilment_volumes(fulfilment_balances(out)))
    out = _with_timeliness(out, sources, as_of_column(as_of))
    return out.select(*_flatten(ORDER_LINE_COLUMNS))


# --------------------------------------------------------------------------- packs

def _packs(sources: Sources) -> DataFrame:
    return purchased_packs(sources["product"]).withColumnRenamed("id", "product_id")


def _provenance(df: DataFrame, sources: Sources) -> DataFrame:
    return pack_provenance(df, sources["contract_delivery"], sources["contract_goods"],
                           sources["contract"], sources["account"], sources["code_value"])


def pack_provenance_slice(sources: Sources) -> DataFrame:
    """Order line, contract, supplier, specification and names of each purchased pack."""
    out = _provenance(_packs(sources), sources)
    return out.select(*PRODUCT_COLUMNS["pack"], *PRODUCT_COLUMNS["contract"],
                      *PRODUCT_COLUMNS["specification"])


def pack_arrival(sources: Sources) -> DataFrame:
    """Waybill, arrival dates, days late and on-time flag of each purchased pack."""
    line_due = unique_on(sources["contract_delivery"].select(F.col("id").alias("_due_line_id"),
                                                             F.col("due").alias("_line_due")),
                         "_due_line_id")
    packs = _packs(sources).join(line_due, F.col("purchase_contract_row_id") == F.col("_due_line_id"),
                                 "left")
    out = arrival_punctuality(pack_waybill(packs, sources["purchase_waybill"]), due="_line_due")
    return out.select("product_id", *PRODUCT_COLUMNS["waybill"])


def pack_status(sources: Sources, own_stock_id: int = OWN_WAREHOUSE_ID) -> DataFrame:
    """Lifecycle flags and first-match material status of each purchased pack."""
    out = pack_flags(_packs(sources), own_stock_id)
    return out.select("product_id", *PRODUCT_COLUMNS["state"])


def pack_sale_and_work(sources: Sources) -> DataFrame:
    """Production job, sale, stock location, comment and audit fields of each pack."""
    out = pack_production_link(_packs(sources), sources["processing_work"], sources["code_value"])
    out = pack_sales_link(out, sources["contract"], sources["contract_delivery"], sources["account"])
    return out.select("product_id", *PRODUCT_COLUMNS["production"], *PRODUCT_COLUMNS["sale"],
                      "stock_account_id", "stock_name", "product_comment", "product_created_at",
                      "product_modified_at", "purchase_invoice_id", "purchase_invoice_row_id")


def pack_lengths(sources: Sources) -> DataFrame:
    """One row per piece row of each purchased pack: truncated length, m³, mixed flag."""
    packs = _packs(sources).select("product_id")
    out = expand_pack_lengths(packs, sources["product_piece"])
    return out.select("product_id", "actual_length_mm", "actual_volume_m3", "is_mixed_length")


def purchase_material_products(sources: Sources, own_stock_id: int = OWN_WAREHOUSE_ID,
                               products: DataFrame | None = None) -> DataFrame:
    """The pack × length fact: 66 columns, one row per piece row of a purchased pack.

    ``products`` replaces the product relation (for example a changed subset).
    Every join moves the packs with all that was added before it. So those that add
    little come first, and what follows from other columns is worked out last.
    """
    base = products if products is not None else sources["product"]
    packs = purchased_packs(base).withColumnRenamed("id", "product_id")
    out = pack_production_link(packs, sources["processing_work"], sources["code_value"])
    out = pack_sales_link(out, sources["contract"], sources["contract_delivery"], sources["account"])
    out = pack_waybill(out, sources["purchase_waybill"])
    out = expand_pack_lengths(out, sources["product_piece"])
    out = _provenance(out, sources)
    out = pack_flags(arrival_punctuality(out), own_stock_id)
    return out.select(*_flatten(PRODUCT_COLUMNS))


ORDER_LINE_FACT_COLUMNS = _flatten(ORDER_LINE_COLUMNS)
PRODUCT_FACT_COLUMNS = _flatten(PRODUCT_COLUMNS)
