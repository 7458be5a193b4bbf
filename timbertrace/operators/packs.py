"""Pack operators: provenance, arrival, lifecycle state, sale and production links.

A purchased pack is a ``product`` row with an order line or a waybill; a pack
with a waybill but no order line is an orphan and stays in every pack dataset.
Every link from a pack is an optional left join, so orphans keep NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clean_comment, contract_number, flag, is_true, waybill_number
from .lookups import WORK_STATUS, codes_of_kind, decode_attributes, left_lookup, sparse_lookup, unique_on

# Material status labels of the lifecycle classification, in rule order:
# written off, consumed, shipped, reserved, in production, free.
WRITTEN_OFF = "maha_kantud"
CONSUMED = "tarbitud"
SHIPPED = "ekspedeeritud"
RESERVED = "reserveeritud"
IN_PRODUCTION = "tootmises"
FREE = "vaba"

OWN_WAREHOUSE_ID = 1


def purchased_packs(products: DataFrame) -> DataFrame:
    """Packs with an order line or a waybill; written-off packs stay."""
    return products.filter(F.col("purchase_contract_row_id").isNotNull()
                           | F.col("purchase_waybill_id").isNotNull())


def status_rules(own_stock_id: int = OWN_WAREHOUSE_ID) -> list[tuple[int, Column, str]]:
    """The first-match lifecycle rules as ``(number, condition, label)`` on raw
    product columns. Rule 7 (an off-site orphan) is subsumed by rule 8 and kept
    so that explanations can name it."""
    stock = F.col("account_id_stock")
    off_site = stock.isNotNull() & (stock != F.lit(own_stock_id))
    return [
        (1, is_true("wrote_off"), WRITTEN_OFF),
        (2, F.col("actual_used").isNotNull(), CONSUMED),
        (3, F.col("shipment_id").isNotNull(), SHIPPED),
        (4, F.col("contract_delivery_id").isNotNull() | is_true("bron"), RESERVED),
        (5, F.col("contract_id").isNotNull(), RESERVED),
        (6, F.col("processing_work_id_in").isNotNull(), IN_PRODUCTION),
        (7, F.col("purchase_contract_row_id").isNull() & F.col("purchase_waybill_id").isNotNull()
         & off_site, SHIPPED),
        (8, off_site, SHIPPED),
    ]


def _first_match(rules: list[tuple[int, Column, str]], pick: int, default) -> Column:
    expr = None
    for rule in rules:
        value = F.lit(rule[pick])
        expr = F.when(rule[1], value) if expr is None else expr.when(rule[1], value)
    return expr.otherwise(F.lit(default))


def material_status(own_stock_id: int = OWN_WAREHOUSE_ID) -> Column:
    """First-match material status label; a NULL stock account is free."""
    return _first_match(status_rules(own_stock_id), 2, FREE)


def status_rule_number(own_stock_id: int = OWN_WAREHOUSE_ID) -> Column:
    """Number (1–9) of the first status rule that holds."""
    return _first_match(status_rules(own_stock_id), 0, 9).cast("int")


def pack_flags(df: DataFrame, own_stock_id: int = OWN_WAREHOUSE_ID) -> DataFrame:
    """Lifecycle flags (never NULL 0/1), passed-through booleans and the status."""
    return df.withColumns({
        "is_reserved_bron": F.col("bron"),
        "is_wrote_off": F.col("wrote_off"),
        "is_consumed": flag(F.col("actual_used").isNotNull()),
        "consumed_at": F.col("actual_used"),
        "is_shipped": flag(F.col("shipment_id").isNotNull()),
        "is_allocated": flag(F.col("contract_delivery_id").isNotNull() | is_true("bron")),
        "is_done": F.col("done"),
        "is_finished_good": F.col("fn"),
        "material_status": material_status(own_stock_id),
    })


def line_context(deliveries: DataFrame, goods: DataFrame, contracts: DataFrame,
                 accounts: DataFrame) -> DataFrame:
    """Order line → goods row → contract → supplier, each link optional, keyed by
    order line.

    The chain is joined among the (much smaller) dimension tables first, so the
    wide pack rows are shuffled once for all four links instead of once per link.
    """
    line = deliveries.select(
        F.col("id").alias("order_line_id"), F.col("contract_goods_id").alias("_line_goods_id"),
        F.col("delivery_number").alias("order_line_number"), F.col("due").alias("order_due_date"),
        F.col("meters").alias("order_meters"), F.col("finished").alias("order_finished"),
        F.col("price_m3").alias("price_m3"))
    cg = unique_on(goods.select(
        F.col("id").alias("_goods_id"), F.col("contract_id").alias("_goods_contract_id"),
        F.col("height").alias("spec_height"), F.col("width").alias("spec_width"),
        F.coalesce("length_min", "length").alias("spec_length_min"),
        F.col("length").alias("spec_length")), "_goods_id")
    c = unique_on(contracts.select(
        F.col("id").alias("purchase_contract_id"),
        contract_number("number_prefix", "number").alias("purchase_contract_number"),
        F.col("order_number").alias("purchase_order_number"),
        F.col("sentdate").alias("purchase_contract_date"),
        F.col("archived").alias("purchase_contract_archived"),
        F.col("account_id_supplier").alias("_supplier_ref")), "purchase_contract_id")
    sup = unique_on(accounts.select(F.col("id").alias("supplier_id"),
                                    F.col("name").alias("supplier_name")), "supplier_id")
    chain = (line
             .join(cg, F.col("_line_goods_id") == F.col("_goods_id"), "left")
             .join(c, F.col("_goods_contract_id") == F.col("purchase_contract_id"), "left")
             .join(sup, F.col("_supplier_ref") == F.col("supplier_id"), "left")
             .drop("_line_goods_id", "_goods_id", "_goods_contract_id", "_supplier_ref"))
    return unique_on(chain, "order_line_id")


def pack_provenance(packs: DataFrame, deliveries: DataFrame, goods: DataFrame,
                    contracts: DataFrame, accounts: DataFrame, code_value: DataFrame) -> DataFrame:
    """Pack → order line → goods row → contract → supplier, all left joins, plus
    the pack's decoded attributes."""
    context = line_context(deliveries, goods, contracts, accounts)
    out = packs.join(context, F.col("purchase_contract_row_id") == F.col("order_line_id"), "left")
    out = out.withColumns({
        "product_label": F.col("number1"), "product_number2": F.col("number2"),
        "actual_height": F.col("height_purchase"), "actual_width": F.col("width_purchase"),
    })
    return decode_attributes(out, code_value, {"species": "species_id", "grade": "grade_id",
                                               "treatment": "treatment_id", "cert": "cert_id"})


def pack_waybill(df: DataFrame, waybills: DataFrame) -> DataFrame:
    """Number, seller's number and dates of each pack's waybill."""
    wb = waybills.select(
        F.col("id").alias("waybill_id"),
        waybill_number("number_prefix", "number", "number_suffix").alias("_wb_number"),
        F.col("number_seller").alias("waybill_seller_number"),
        F.col("sentdate").alias("waybill_sent_date"),
        F.col("arrival_date").alias("waybill_arrival_date"))
    wb = unique_on(wb, "waybill_id")
    out = df.join(wb, F.col("purchase_waybill_id") == F.col("waybill_id"), "left")
    return out.withColumn("waybill_number", F.coalesce("_wb_number", F.lit(""))).drop("_wb_number")


def arrival_punctuality(df: DataFrame, due: str = "order_due_date") -> DataFrame:
    """Effective arrival, signed days late and on-time flag of packs with their waybill's dates.

    Effective arrival is the arrival date, else the sent date. A pack that arrived
    without a due date is not on time (0) and has NULL ``days_late``.
    """
    effective = F.coalesce("waybill_arrival_date", "waybill_sent_date")
    days = F.datediff(effective, F.col(due))
    return df.withColumns({
        "effective_arrival_date": effective,
        "days_late": days.cast("int"),
        "is_on_time": F.when(effective.isNull(), F.lit(None))
                       .when(days <= 0, F.lit(1)).otherwise(F.lit(0)).cast("int"),
    })


def pack_production_link(df: DataFrame, works: DataFrame, code_value: DataFrame) -> DataFrame:
    """Number, decoded status and archived flag of the job the pack feeds.

    The job's status is decoded on the job table before the one join to packs.
    """
    w = works.select(F.col("id").alias("_work_id"), F.col("number").alias("work_in_number"),
                     F.col("archived").alias("work_in_archived"),
                     F.col("work_status_id").alias("_work_status_id"))
    w = left_lookup(w, "_work_status_id", codes_of_kind(code_value, WORK_STATUS), "id",
                    {"name": "work_in_status"}, prefix="work_status")
    out = sparse_lookup(df, "processing_work_id_in", w.drop("_work_status_id"), "_work_id").drop("_work_id")
    return out.withColumns({
        "processing_work_received": F.col("processing_work_id_in"),
        "processing_step_used": F.col("processing_step_id_used"),
    })


def pack_sales_link(df: DataFrame, contracts: DataFrame, deliveries: DataFrame,
                    accounts: DataFrame) -> DataFrame:
    """Sales contract and customer, sales delivery and stock location, each taken
    straight from the pack's own ids. The customer is joined to its contract
    before the contract is joined to packs."""
    cust = unique_on(accounts.select(F.col("id").alias("customer_id"),
                                     F.col("name").alias("customer_name")), "customer_id")
    sc = (contracts.select(
        F.col("id").alias("sales_contract_id"),
        contract_number("number_prefix", "number").alias("sales_contract_number"),
        F.col("order_number").alias("sales_order_number"),
        F.col("account_id").alias("_customer_ref"))
        .join(cust, F.col("_customer_ref") == F.col("customer_id"), "left").drop("_customer_ref"))
    sd = deliveries.select(F.col("id").alias("sales_delivery_id"), F.col("due").alias("sales_delivery_due"),
                           F.col("delivery_number").alias("sales_delivery_number"))
    stock = unique_on(accounts.select(F.col("id").alias("_stock_id"),
                                      F.col("name").alias("stock_name")), "_stock_id")
    sold = sparse_lookup(sparse_lookup(df, "contract_id", sc, "sales_contract_id"),
                         "contract_delivery_id", sd, "sales_delivery_id")
    return (sold
            .join(stock, F.col("account_id_stock") == F.col("_stock_id"), "left")
            .drop("_stock_id")
            .withColumns({
                "stock_account_id": F.col("account_id_stock"),
                "product_comment": clean_comment("comment"),
                "product_created_at": F.col("wr_created"),
                "product_modified_at": F.col("wr_modified"),
                "purchase_invoice_id": F.col("invoice_id"),
                "purchase_invoice_row_id": F.col("invoice_row_id"),
            }))


def mixed_length_flag(pieces: DataFrame) -> DataFrame:
    """``is_mixed_length`` = 1 per pack with more than one piece row.

    An aggregate (partial counts per task, then merged) rather than a window,
    so a pack with very many pieces never lands whole in one task.
    """
    return (pieces.filter(F.col("product_id").isNotNull())
            .groupBy(F.col("product_id").alias("_mixed_product_id"))
            .agg(flag(F.count(F.lit(1)) > 1).alias("is_mixed_length")))


def expand_pack_lengths(packs: DataFrame, pieces: DataFrame, key: str = "product_id") -> DataFrame:
    """One row per piece row of each pack, with its truncated length, volume and
    mixed-length flag. Packs without pieces vanish; repeated piece rows stay.

    The flag is unique per pack and joined from the left, so a plan that does not
    read it scans the pieces once."""
    p = pieces.select(F.col("product_id").alias("_piece_product_id"),
                      F.col("length").cast("int").alias("actual_length_mm"),
                      F.col("volume_purchase").alias("actual_volume_m3"))
    mixed = mixed_length_flag(pieces)
    lengths = p.join(mixed, F.col("_piece_product_id") == F.col("_mixed_product_id"), "left") \
        .drop("_mixed_product_id")
    return packs.join(lengths, F.col(key) == F.col("_piece_product_id"), "inner") \
        .drop("_piece_product_id")
