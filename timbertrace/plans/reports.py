"""The five mart reports over the two facts, and their registration as SQL views.

Each report is a function of the pack fact and/or the line fact, so it runs the
same over freshly built facts or over stored mart tables. The fact-to-fact join
on ``order_line_id`` is a left join: packs may point at lines the line fact
leaves out (archived or non-purchase lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import DEFAULT_STOCK_SEARCH, merged_text, round_half_up, stock_link
from ..operators.packs import FREE
from ..operators.sets import stack_segments

FREE_SEGMENT = "vaba_ladu"
INCOMING_SEGMENT = "tulemas"


def _with_line(packs: DataFrame, lines: DataFrame, columns: dict[str, str]) -> DataFrame:
    right = lines.select(F.col("order_line_id").alias("_line_id"),
                         *[F.col(src).alias(dst) for src, dst in columns.items()])
    return packs.join(right, F.col("order_line_id") == F.col("_line_id"), "left").drop("_line_id")


FREE_BY_ARTICLE_KEYS = ["species_name", "grade_name", "treatment_name", "spec_height", "spec_width",
                        "spec_length_min", "spec_length", "cert_name", "supplier_name",
                        "purchase_contract_number"]


def free_stock_by_article(packs: DataFrame, lines: DataFrame) -> DataFrame:
    """Free packs by article and contract with merged planner and marking comments.

    A pack with several lengths counts once (distinct pack ids).
    """
    free = packs.filter(F.col("material_status") == F.lit(FREE))
    free = _with_line(free, lines, {"marking_comments": "line_marking_comments"})
    return (free.groupBy(*FREE_BY_ARTICLE_KEYS)
            .agg(F.count_distinct("product_id").alias("free_packs"),
                 merged_text("product_comment").alias("planner_comments"),
                 merged_text("line_marking_comments").alias("marking_comments"))
            .orderBy(F.col("species_name").asc_nulls_last(), F.col("grade_name").asc_nulls_last()))


OVERDUE_COLUMNS = ["order_line_id", "purchase_contract_number", "supplier_name", "article_group",
                   "article_name", "species_name", "height", "width", "length", "order_due_date",
                   "days_since_due", "ordered_packs", "received_packs", "pending_packs",
                   "fulfillment_pct", "order_comment"]


def overdue_orders(lines: DataFrame) -> DataFrame:
    """Overdue lines, most days overdue first; archived contracts included."""
    return (lines.filter(F.col("is_overdue") == 1).select(*OVERDUE_COLUMNS)
            .orderBy(F.col("days_since_due").desc_nulls_last()))


def supplier_delivery_performance(packs: DataFrame) -> DataFrame:
    """Distinct received, on-time and late packs, on-time percentage, average and
    maximum days late per supplier; worst percentage first."""
    return supplier_performance_rows(packs).orderBy(F.col("on_time_pct").asc_nulls_last())


def supplier_performance_rows(packs: DataFrame) -> DataFrame:
    """The rows of :func:`supplier_delivery_performance`, unsorted, for use
    inside other plans (a sort under a join would be wasted work).

    Rows are first reduced to one per (supplier, pack), carrying that pack's sum
    and count of ``days_late``, so the three distinct counts become plain sums
    and the plan has no row-multiplying expand. Averages still weigh a pack once
    per length row.
    """
    rows = packs.filter(F.col("days_late").isNotNull())
    per_pack = (rows.groupBy("supplier_id", "supplier_name", "product_id")
                .agg(F.max(F.when(F.col("is_on_time") == 1, 1).otherwise(0)).alias("on_time"),
                     F.max(F.when(F.col("is_on_time") == 0, 1).otherwise(0)).alias("late"),
                     F.max(F.col("is_on_time").isNotNull().cast("int")).alias("timed"),
                     F.sum("days_late").alias("days_sum"),
                     F.count("days_late").alias("days_n"),
                     F.max("days_late").alias("days_max")))
    agg = (per_pack.groupBy("supplier_id", "supplier_name")
           .agg(F.count(F.lit(1)).alias("total_received_packs"),
                F.sum("on_time").cast("bigint").alias("on_time_packs"),
                F.sum("late").cast("bigint").alias("late_packs"),
                F.sum("timed").alias("timed_packs"),
                F.sum("days_sum").alias("days_sum"),
                F.sum("days_n").alias("days_n"),
                F.max("days_max").cast("int").alias("max_days_late")))
    timed = F.col("timed_packs")
    pct = F.when(timed > 0, F.round(F.lit(100).cast("decimal(3,0)")
                                     * F.col("on_time_packs").cast("decimal(20,0)")
                                     / timed.cast("decimal(20,0)"), 1))
    avg = F.round(F.col("days_sum").cast("decimal(30,0)") / F.col("days_n").cast("decimal(20,0)"), 1)
    return agg.select("supplier_id", "supplier_name", "total_received_packs", "on_time_packs",
                      "late_packs", pct.cast("decimal(8,1)").alias("on_time_pct"),
                      avg.cast("decimal(8,1)").alias("avg_days_late"), "max_days_late")


JOURNEY_PACK_COLUMNS = ["product_id", "product_label", "purchase_contract_number", "supplier_name",
                        "species_name", "grade_name", "spec_height", "spec_width", "spec_length",
                        "order_due_date", "effective_arrival_date", "days_late", "is_on_time",
                        "material_status", "consumed_at", "sales_contract_number", "customer_name",
                        "sales_delivery_due", "product_comment", "work_in_number",
                        "work_in_status", "work_in_archived"]


def material_journey(packs: DataFrame, lines: DataFrame) -> DataFrame:
    """Every pack-length row with its order line's overdue state and fulfilment."""
    joined = _with_line(packs.select(*JOURNEY_PACK_COLUMNS, "order_line_id"), lines,
                        {"is_overdue": "order_is_overdue",
                         "days_since_due": "order_days_since_due",
                         "fulfillment_pct": "order_fulfillment_pct"})
    return joined.select(*JOURNEY_PACK_COLUMNS, "order_is_overdue", "order_days_since_due",
                         "order_fulfillment_pct")


FREE_BY_LENGTH_KEYS = ["species_name", "grade_name", "treatment_name", "height", "width",
                       "length_min", "length", "cert_name", "supplier_name",
                       "purchase_contract_number", "purchase_contract_archived", "order_due_date",
                       "marking_comments", "actual_length_mm", "product_comment"]


def free_stock_by_length(packs: DataFrame, lines: DataFrame) -> DataFrame:
    """Free packs outside production by attributes, dimensions and actual length.

    Specified dimensions fall back to the measured ones. A pack with two lengths
    lands in two rows, so ``packs`` is not additive across rows.
    """
    free = packs.filter((F.col("material_status") == F.lit(FREE)) & F.col("work_in_status").isNull())
    free = _with_line(free, lines, {"marking_comments": "marking_comments"})
    free = free.select(
        "species_name", "grade_name", "treatment_name",
        F.coalesce("spec_height", "actual_height").alias("height"),
        F.coalesce("spec_width", "actual_width").alias("width"),
        F.col("spec_length_min").alias("length_min"),
        F.coalesce(F.col("spec_length"), F.col("actual_length_mm").cast("decimal(18,4)")).alias("length"),
        "cert_name", "supplier_name", "purchase_contract_number", "purchase_contract_archived",
        "order_due_date", "marking_comments", "actual_length_mm", "product_comment",
        "product_id", "actual_volume_m3")
    return (free.groupBy(*FREE_BY_LENGTH_KEYS)
            .agg(F.count_distinct("product_id").alias("packs"),
                 round_half_up(F.sum("actual_volume_m3"), 3).alias("m3")))


INCOMING_COLUMNS = ["order_line_id", "species_name", "grade_name", "treatment_name", "height",
                    "width", "length_min", "length", "cert_name", "supplier_name",
                    "purchase_contract_number", "purchase_contract_archived", "order_due_date",
                    "marking_comments"]


def incoming_supply(lines: DataFrame) -> DataFrame:
    """Lines still expected to deliver, one row per line (not aggregated)."""
    keep = ((F.col("pending_meters") > 0) & (F.col("is_active") == 1)
            & ~F.col("is_finished").eqNullSafe(True)
            & ~F.col("purchase_contract_archived").eqNullSafe(True))
    return lines.filter(keep).select(*INCOMING_COLUMNS,
                                     F.col("pending_packs").alias("packs"),
                                     round_half_up("pending_volume", 3).alias("m3"))


AVAILABILITY_COLUMNS = ["segment", "species_name", "grade_name", "treatment_name", "height",
                        "width", "length_min", "length", "cert_name", "supplier_name",
                        "purchase_contract_number", "purchase_contract_archived",
                        "order_due_date", "marking_comments", "actual_length_mm", "packs", "m3",
                        "product_comment", "erp_url"]


def material_availability(packs: DataFrame, lines: DataFrame,
                          base_url: str = DEFAULT_STOCK_SEARCH) -> DataFrame:
    """Free stock stacked on incoming supply in one sorted view, with stock links."""
    free = free_stock_by_length(packs, lines).withColumns({
        "packs": F.col("packs").cast("decimal(18,0)"),
        "erp_url": stock_link(base_url, "height", "width", "actual_length_mm"),
    })
    incoming = incoming_supply(lines).drop("order_line_id").withColumn(
        "packs", F.col("packs").cast("decimal(18,0)"))
    stacked = stack_segments({FREE_SEGMENT: free, INCOMING_SEGMENT: incoming},
                             AVAILABILITY_COLUMNS)
    return stacked.orderBy(*[F.col(c).asc_nulls_last() for c in
                             ("species_name", "grade_name", "height", "width", "length",
                              "actual_length_mm", "segment")])


REPORT_VIEWS = {
    "v_free_stock_by_article": lambda packs, lines: free_stock_by_article(packs, lines),
    "v_overdue_orders": lambda packs, lines: overdue_orders(lines),
    "v_supplier_delivery_performance": lambda packs, lines: supplier_delivery_performance(packs),
    "v_material_journey": lambda packs, lines: material_journey(packs, lines),
    "v_material_availability": lambda packs, lines: material_availability(packs, lines),
}


def register_views(packs: DataFrame, lines: DataFrame) -> list[str]:
    """Registers (or replaces) the five report views over the given facts."""
    for name, build in REPORT_VIEWS.items():
        build(packs, lines).createOrReplaceTempView(name)
    return list(REPORT_VIEWS)


def register_reports(spark: SparkSession, packs: DataFrame, lines: DataFrame) -> DataFrame:
    """Registers (or replaces) the five report views over the given facts and
    returns ``view_name, row_count`` counted by querying each view."""
    parts = []
    for name in register_views(packs, lines):
        parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("view_name"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
