"""What arrived on waybills: lines proposed for packs without one, and packs not billed yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.packs import line_context, purchased_packs
from ..sources.tables import Sources
from .facts import as_of_column


def orphan_line_proposals(sources: Sources) -> DataFrame:
    """The order line and supplier that each pack without a usable line belongs to.

    Candidates are the lines of the other packs on the same waybill. A line is proposed if it is the only
    candidate, and a supplier if all candidates that have one agree on it. Packs without candidates stay
    in the result. Each waybill is reduced to one row before packs are joined to it.
    """
    lines = sources["contract_delivery"].select(F.col("id").alias("line"), F.col("contract_goods_id").alias("goods"))
    goods = sources["contract_goods"].select(F.col("id").alias("goods"), F.col("contract_id").alias("contract"))
    contracts = sources["contract"].select(F.col("id").alias("contract"), F.col("account_id_supplier").alias("supplier"))
    named = (sources["product"].filter("purchase_waybill_id IS NOT NULL AND purchase_contract_row_id IS NOT NULL")
             .select(F.col("purchase_waybill_id").alias("waybill"), F.col("purchase_contract_row_id").alias("line")).distinct())
    candidates = (named.join(lines.join(goods, "goods", "left").join(contracts, "contract", "left"), "line")
                  .groupBy("waybill")
                  .agg(F.count("*").alias("candidate_lines"), F.min("line").alias("_line"),
                       F.min("supplier").alias("_supplier"), F.max("supplier").alias("_other")))

    packs = purchased_packs(sources["product"]).select(
        F.col("id").alias("product_id"), F.col("purchase_waybill_id").alias("waybill"),
        F.col("purchase_contract_row_id").alias("line"))
    # Packs that name no line need no search for it, and would all meet in one task of the join.
    orphans = packs.filter("line IS NULL").unionByName(
        packs.filter("line IS NOT NULL").join(lines, "line", "left_anti").select(*packs.columns))
    return orphans.join(candidates, "waybill", "left").select(
        "product_id", F.coalesce("candidate_lines", F.lit(0)).cast("bigint").alias("candidate_lines"),
        F.when(F.col("candidate_lines") == 1, F.col("_line")).alias("order_line_id"),
        F.when(F.col("_supplier") == F.col("_other"), F.col("_supplier")).alias("supplier_id"))


def unbilled_receipts(sources: Sources, as_of: str | Column | None = None) -> DataFrame:
    """Packs that had arrived by ``as_of`` and have no invoice, per supplier and contract.

    Packs are owed whatever became of them since. They are summed up per order line first, so a line or a
    missing line with very many packs is one row when it meets its price and supplier.
    """
    arrived = F.coalesce("arrival_date", "sentdate")
    waybills = (sources["purchase_waybill"].select(F.col("id").alias("purchase_waybill_id"), arrived.alias("arrived"))
                .filter(F.col("arrived") <= F.to_date(as_of_column(as_of))))
    per_line = (sources["product"].filter("invoice_id IS NULL").select("purchase_waybill_id", "purchase_contract_row_id", "volume")
                .join(waybills, "purchase_waybill_id").groupBy("purchase_contract_row_id")
                .agg(F.count("*").alias("packs"), F.count("volume").alias("measured"),
                     F.sum("volume").cast("decimal(18,4)").alias("m3"), F.min("arrived").alias("oldest")))
    context = line_context(sources["contract_delivery"], sources["contract_goods"], sources["contract"], sources["account"])
    context = context.select("order_line_id", "supplier_id", "purchase_contract_id", "price_m3")
    priced = per_line.join(context, F.col("purchase_contract_row_id") == F.col("order_line_id"), "left")
    valued = F.when(F.col("price_m3").isNull(), 0).otherwise(F.col("measured"))
    return priced.groupBy("supplier_id", "purchase_contract_id").agg(
        F.sum("packs").alias("packs"), F.sum("m3").cast("decimal(28,4)").alias("m3"),
        F.sum(F.col("m3") * F.col("price_m3")).cast("decimal(38,8)").alias("value"),
        F.sum(F.col("packs") - valued).alias("unvalued_packs"), F.min("oldest").alias("oldest_arrival"))
