"""Whether stock and purchases on their way cover the open sales deliveries of each article."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_true
from ..operators.lookups import decode_attributes
from ..sources.tables import Sources
from .facts import as_of_column, purchase_material_products, purchase_order_lines
from .reports import FREE_SEGMENT, material_availability

ARTICLE = ["species_name", "grade_name", "height", "width"]
M3 = "decimal(28,4)"


def open_sales_demand(sources: Sources) -> DataFrame:
    """Article, due date and m³ of each open sales delivery that its packs do not cover yet."""
    deliveries = sources["contract_delivery"].filter((F.col("purchase") == F.lit(False)) & (F.col("archived") == F.lit(False)) & ~is_true("finished"))
    contracts = sources["contract"].filter(~is_true("archived")).select(F.col("id").alias("_contract"))
    goods = sources["contract_goods"].join(contracts, F.col("contract_id") == F.col("_contract")).select(
        F.col("id").alias("_goods"), "species_id", "grade_id", F.col("height"), F.col("width"))
    goods = decode_attributes(goods, sources["code_value"], {"species": "species_id", "grade": "grade_id"})
    tied = (sources["product"].filter(F.col("contract_delivery_id").isNotNull())
            .groupBy(F.col("contract_delivery_id").alias("_delivery")).agg(F.sum("volume").alias("_tied")))
    wanted = (deliveries.select("id", "contract_goods_id", "due", "volume").join(goods, F.col("contract_goods_id") == F.col("_goods"))
              .join(tied, F.col("id") == F.col("_delivery"), "left")
              .withColumn("m3", F.coalesce("volume", F.lit(0)).cast(M3) - F.coalesce("_tied", F.lit(0)).cast(M3)))
    return wanted.filter("m3 > 0").select(*ARTICLE, F.col("due").alias("date"), "m3")


def running_balance(supply: DataFrame, demand: DataFrame, today: Column) -> DataFrame:
    """Sums per article and date of two flows with ``date`` and ``m3``, and what is left by then.

    Past dates count as today; undated rows come last. Each flow is summed per date before the
    articles' dates are put in order, so an article with very many rows is no longer than its calendar.
    """
    flows = supply.select(*ARTICLE, "date", F.col("m3").alias("supply_m3"), F.lit(0).alias("demand_m3")).unionByName(
        demand.select(*ARTICLE, "date", F.lit(0).alias("supply_m3"), F.col("m3").alias("demand_m3")))
    date = F.when(F.col("date").isNotNull(), F.greatest("date", today))
    sums = flows.groupBy(*ARTICLE, date.alias("balance_date")).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(M3).alias(c) for c in ("supply_m3", "demand_m3")])
    until = Window.partitionBy(*ARTICLE).orderBy(F.col("balance_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return sums.withColumn("balance_m3", F.sum(F.col("supply_m3") - F.col("demand_m3")).over(until).cast(M3))


def supply_demand_balance(sources: Sources, as_of: str | Column | None = None) -> DataFrame:
    """Supply, demand and running balance in m³ per article and date, from today on."""
    today = F.to_date(as_of_column(as_of))
    available = material_availability(purchase_material_products(sources), purchase_order_lines(sources, as_of))
    supply = available.select(*ARTICLE, F.when(F.col("segment") == FREE_SEGMENT, today).otherwise(F.col("order_due_date")).alias("date"), "m3")
    return running_balance(supply, open_sales_demand(sources), today)
