"""Management summaries over the two facts: suppliers, contracts, stock, sales.

Where one summary needs several distinct counts, rows are first reduced to one
per pack (a plain aggregate that combines map-side), after which the distinct
counts are ordinary counts and sums; Spark then plans no row-multiplying expand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bucket, month_start, percentage
from ..operators.lines import DEFAULT_AS_OF
from ..operators.lookups import WORK_STATUS, decode
from ..operators.packs import FREE, RESERVED
from .reports import incoming_supply, supplier_performance_rows
from .facts import as_of_column


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def supplier_scorecard(lines: DataFrame, packs: DataFrame) -> DataFrame:
    """Per supplier: lines, metres ordered, received and pending, fulfilment,
    overdue and active lines, and the on-time percentage of its packs."""
    positive = F.col("ordered_meters") > 0
    agg = (lines.groupBy("supplier_id", "supplier_name")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("ordered_meters").alias("ordered_meters"),
                F.sum("received_meters").alias("received_meters"),
                F.sum("pending_meters").alias("pending_meters"),
                F.sum(F.when(positive, F.col("received_meters"))).alias("_recv_pos"),
                F.sum(F.when(positive, F.col("ordered_meters"))).alias("_ord_pos"),
                F.count(F.when(F.col("is_overdue") == 1, 1)).alias("overdue_lines"),
                F.count(F.when(F.col("is_active") == 1, 1)).alias("active_lines")))
    agg = agg.withColumn("fulfillment_pct", percentage("_recv_pos", "_ord_pos"))
    punctuality = supplier_performance_rows(packs).select("supplier_id", "supplier_name",
                                                              "on_time_pct")
    out = _null_safe_join(agg, punctuality, ["supplier_id", "supplier_name"])
    return out.select("supplier_id", "supplier_name", "lines", "ordered_meters", "received_meters",
                      "pending_meters", "fulfillment_pct", "overdue_lines", "active_lines",
                      "on_time_pct")


OVERDUE_AGE_BUCKETS = [(None, 7, "0-7"), (8, 30, "8-30"), (31, 90, "31-90"), (91, None, "91+")]


def overdue_aging_by_supplier(lines: DataFrame) -> DataFrame:
    """Overdue lines per supplier and age bucket with pending metres and m³."""
    overdue = lines.filter(F.col("is_overdue") == 1).withColumn(
        "age_bucket", bucket("days_since_due", OVERDUE_AGE_BUCKETS))
    return (overdue.groupBy("supplier_id", "supplier_name", "age_bucket")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("pending_meters").alias("pending_meters"),
                 F.sum("pending_volume").alias("pending_volume")))


def stock_by_location_status(packs: DataFrame) -> DataFrame:
    """Distinct packs and measured m³ per stock location and material status."""
    return (packs.groupBy("stock_account_id", "stock_name", "material_status")
            .agg(F.count_distinct("product_id").alias("packs"),
                 F.sum("actual_volume_m3").alias("m3")))


def species_grade_status(packs: DataFrame) -> DataFrame:
    """Distinct packs and measured m³ per species, grade and material status."""
    return (packs.groupBy("species_name", "grade_name", "material_status")
            .agg(F.count_distinct("product_id").alias("packs"),
                 F.sum("actual_volume_m3").alias("m3")))


CUSTOMER_KEYS = ["customer_id", "customer_name", "sales_contract_id", "sales_contract_number"]


def customer_allocations(packs: DataFrame) -> DataFrame:
    """Material tied to each customer and sales contract."""
    rows = packs.filter(F.col("sales_contract_id").isNotNull())
    per_pack = (rows.groupBy(*CUSTOMER_KEYS, "product_id")
                .agg(F.sum("actual_volume_m3").alias("m3"),
                     F.max((F.col("material_status") == F.lit(RESERVED)).cast("int")).alias("reserved"),
                     F.max("supplier_id").alias("supplier_id")))
    return (per_pack.groupBy(*CUSTOMER_KEYS)
            .agg(F.count(F.lit(1)).alias("packs"),
                 F.sum("m3").cast("decimal(28,4)").alias("m3"),
                 F.sum("reserved").cast("bigint").alias("reserved_packs"),
                 F.count_distinct("supplier_id").alias("suppliers")))


FREE_AGE_BUCKETS = [(0, 30, "0-30"), (31, 90, "31-90"), (91, 180, "91-180"),
                    (181, 365, "181-365"), (366, None, "366+")]


def free_stock_aging(packs: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    """Free stock per species by days since arrival, in packs and m³."""
    age = F.datediff(F.to_date(as_of_column(as_of)), F.col("effective_arrival_date"))
    label = (F.when(F.col("effective_arrival_date").isNull(), F.lit("unknown"))
             .when(age < 0, F.lit("future"))
             .otherwise(bucket(age, FREE_AGE_BUCKETS)))
    free = packs.filter(F.col("material_status") == F.lit(FREE)).withColumn("age_bucket", label)
    return (free.groupBy("species_name", "age_bucket")
            .agg(F.count_distinct("product_id").alias("packs"),
                 F.sum("actual_volume_m3").alias("m3")))


def monthly_supplier_punctuality(packs: DataFrame) -> DataFrame:
    """On-time share of arrived packs per supplier and arrival month."""
    rows = packs.filter(F.col("is_on_time").isNotNull()).withColumn(
        "arrival_month", month_start("effective_arrival_date"))
    per_pack = (rows.groupBy("supplier_id", "arrival_month", "product_id")
                .agg(F.max((F.col("is_on_time") == 1).cast("int")).alias("on_time")))
    agg = (per_pack.groupBy("supplier_id", "arrival_month")
           .agg(F.count(F.lit(1)).alias("packs"),
                F.sum("on_time").cast("bigint").alias("on_time_packs")))
    return agg.withColumn("on_time_pct", percentage(F.col("on_time_packs"), F.col("packs")))


def incoming_volume_by_month(lines: DataFrame) -> DataFrame:
    """Expected incoming supply per species, grade and due month."""
    rows = incoming_supply(lines).withColumn("due_month", month_start("order_due_date"))
    return (rows.groupBy("species_name", "grade_name", "due_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("packs").cast("bigint").alias("packs"),
                 F.sum("m3").alias("m3")))


def contract_order_book(lines: DataFrame) -> DataFrame:
    """Per purchase contract: lines, metres, overdue and active lines, due range."""
    return (lines.groupBy("purchase_contract_id")
            .agg(F.max("purchase_contract_number").alias("purchase_contract_number"),
                 F.max("supplier_name").alias("supplier_name"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("ordered_meters").alias("ordered_meters"),
                 F.sum("received_meters").alias("received_meters"),
                 F.sum("pending_meters").alias("pending_meters"),
                 F.count(F.when(F.col("is_overdue") == 1, 1)).alias("overdue_lines"),
                 F.count(F.when(F.col("is_active") == 1, 1)).alias("active_lines"),
                 F.min("order_due_date").alias("first_due"),
                 F.max("order_due_date").alias("last_due")))


def written_off_value(packs: DataFrame) -> DataFrame:
    """Written-off material per supplier: packs, m³ and purchase value."""
    rows = packs.filter(F.col("is_wrote_off").eqNullSafe(True))
    return (rows.groupBy("supplier_id", "supplier_name")
            .agg(F.count_distinct("product_id").alias("packs"),
                 F.sum("actual_volume_m3").alias("m3"),
                 F.sum(F.col("actual_volume_m3") * F.col("price_m3")).cast("decimal(38,8)")
                 .alias("value")))


def production_consumption(works: DataFrame, products: DataFrame, code_value: DataFrame) -> DataFrame:
    """Packs and m³ fed into and produced by each production job."""
    fed = (products.filter(F.col("processing_work_id_in").isNotNull())
           .groupBy(F.col("processing_work_id_in").alias("_in_job"))
           .agg(F.count(F.lit(1)).alias("input_packs"), F.sum("volume").alias("input_m3")))
    made = (products.filter(F.col("processing_work_id_out").isNotNull())
            .groupBy(F.col("processing_work_id_out").alias("_out_job"))
            .agg(F.count(F.lit(1)).alias("output_packs"), F.sum("volume").alias("output_m3")))
    out = decode(works.select("id", "number", "work_status_id"), code_value, WORK_STATUS,
                 "work_status_id", "status")
    out = (out.join(fed, F.col("id") == F.col("_in_job"), "left")
           .join(made, F.col("id") == F.col("_out_job"), "left"))
    return out.select("id", "number", "status",
                      F.coalesce("input_packs", F.lit(0)).cast("bigint").alias("input_packs"),
                      "input_m3",
                      F.coalesce("output_packs", F.lit(0)).cast("bigint").alias("output_packs"),
                      "output_m3")


def price_per_m3_by_species_month(lines: DataFrame) -> DataFrame:
    """Volume-weighted purchase price per m³ by species and due month."""
    rows = lines.filter(F.col("price_m3").isNotNull() & (F.col("ordered_volume") > 0)).withColumn(
        "due_month", month_start("order_due_date"))
    agg = (rows.groupBy("species_name", "due_month")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("ordered_volume").alias("volume"),
                F.sum(F.col("price_m3") * F.col("ordered_volume")).alias("_value")))
    # decimal(30,8) / decimal(24,4) keeps 12 decimals before rounding to 2.
    avg = F.round(F.col("_value").cast("decimal(30,8)") / F.col("volume").cast("decimal(24,4)"), 2)
    return agg.select("species_name", "due_month", "lines", "volume",
                      avg.cast("decimal(18,2)").alias("avg_price_m3"))


def sales_delivery_allocation(packs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Purchased packs tied to each sales delivery against its ordered packs."""
    rows = packs.filter(F.col("sales_delivery_id").isNotNull())
    per_pack = (rows.groupBy("sales_delivery_id", "product_id")
                .agg(F.max("sales_delivery_number").alias("sales_delivery_number"),
                     F.max("sales_delivery_due").alias("sales_delivery_due"),
                     F.max("sales_contract_number").alias("sales_contract_number"),
                     F.max("customer_name").alias("customer_name"),
                     F.sum("actual_volume_m3").alias("m3"),
                     F.max("supplier_id").alias("supplier_id")))
    agg = (per_pack.groupBy("sales_delivery_id")
           .agg(F.max("sales_delivery_number").alias("sales_delivery_number"),
                F.max("sales_delivery_due").alias("sales_delivery_due"),
                F.max("sales_contract_number").alias("sales_contract_number"),
                F.max("customer_name").alias("customer_name"),
                F.count(F.lit(1)).alias("packs"),
                F.sum("m3").cast("decimal(28,4)").alias("m3"),
                F.count_distinct("supplier_id").alias("suppliers")))
    ordered = deliveries.select(F.col("id").alias("_delivery_id"), F.col("packs").alias("ordered_packs"))
    return agg.join(ordered, F.col("sales_delivery_id") == F.col("_delivery_id"), "left") \
        .drop("_delivery_id")


def supplier_lateness_quantiles(packs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days late per supplier, one value
    per pack. The percentile sketch merges map-side, so a dominant supplier does
    not gather its values in one task; ``accuracy`` bounds the rank error to
    about n / accuracy."""
    per_pack = (packs.filter(F.col("days_late").isNotNull())
                .groupBy("supplier_id", "product_id").agg(F.max("days_late").alias("days_late")))
    agg = (per_pack.groupBy("supplier_id")
           .agg(F.count(F.lit(1)).alias("packs"),
                F.percentile_approx("days_late", [0.5, 0.9], accuracy).alias("_q")))
    return agg.select("supplier_id", "packs", F.col("_q")[0].cast("int").alias("p50_days_late"),
                      F.col("_q")[1].cast("int").alias("p90_days_late"))


def approx_free_packs_by_species(packs: DataFrame, bits: int = 12) -> DataFrame:
    """HyperLogLog sketch estimate of distinct free packs per species and grade."""
    free = packs.filter(F.col("material_status") == F.lit(FREE))
    return (free.groupBy("species_name", "grade_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", F.lit(bits))).cast("double").alias("approx_packs")))


def log_daily_distinct_packs_approx(log: DataFrame, bits: int = 12) -> DataFrame:
    """Exact log rows and estimated distinct packs per calendar day of the audit log."""
    rows = log.filter(F.col("product_id").isNotNull()).withColumn("day", F.to_date("wr_created"))
    return (rows.groupBy("day")
            .agg(F.count(F.lit(1)).alias("log_rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("product_id", F.lit(bits))).cast("double").alias("approx_products")))


__all__ = [
    "DEFAULT_AS_OF", "approx_free_packs_by_species", "contract_order_book", "customer_allocations",
    "free_stock_aging", "incoming_volume_by_month", "log_daily_distinct_packs_approx",
    "monthly_supplier_punctuality", "overdue_aging_by_supplier", "price_per_m3_by_species_month",
    "production_consumption", "sales_delivery_allocation", "species_grade_status",
    "stock_by_location_status", "supplier_lateness_quantiles", "supplier_scorecard",
    "written_off_value",
]


def stock_value_by_status(packs: DataFrame) -> DataFrame:
    """Purchase value of stock per stock location and material status: distinct
    packs, measured m³, and m³ × the order line's price per m³ where both are
    known, with the m³ that has no price shown apart so the value's coverage
    is visible."""
    priced = F.col("actual_volume_m3").isNotNull() & F.col("price_m3").isNotNull()
    return (packs.groupBy("stock_account_id", "stock_name", "material_status")
            .agg(F.count_distinct("product_id").alias("packs"),
                 F.sum("actual_volume_m3").alias("m3"),
                 F.sum(F.when(priced, F.col("actual_volume_m3") * F.col("price_m3")))
                 .cast("decimal(38,8)").alias("value"),
                 F.sum(F.when(F.col("price_m3").isNull(), F.col("actual_volume_m3")))
                 .alias("unpriced_m3")))


def supplier_monthly_intake(packs: DataFrame) -> DataFrame:
    """Arrived purchased material per supplier and arrival month: distinct
    packs, measured m³, and the mean and maximum days late over pack rows."""
    rows = packs.filter(F.col("effective_arrival_date").isNotNull()).withColumn(
        "arrival_month", month_start("effective_arrival_date"))
    agg = (rows.groupBy("supplier_id", "supplier_name", "arrival_month")
           .agg(F.count_distinct("product_id").alias("packs"),
                F.sum("actual_volume_m3").alias("m3"),
                F.sum("days_late").alias("_days"), F.count("days_late").alias("_n"),
                F.max("days_late").alias("max_days_late")))
    mean = F.round(F.col("_days").cast("decimal(30,0)") / F.col("_n").cast("decimal(20,0)"), 1)
    return agg.select("supplier_id", "supplier_name", "arrival_month", "packs", "m3",
                      mean.cast("decimal(8,1)").alias("avg_days_late"), "max_days_late")
