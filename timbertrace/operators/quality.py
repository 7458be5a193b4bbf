"""Profiling, validation and reconciliation operators.

They answer the questions asked before and after a load: which columns are
empty, which keys repeat, which codes match nothing, which packs' volumes
disagree, and why a pack got its status. Each is one or two aggregations over
whole tables; none loops over rows on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import percentage
from .packs import material_status, purchased_packs, status_rule_number


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_profile(df: DataFrame, columns: Iterable[str] | None = None, *,
                 table_name: str | None = None, ordered: bool = True) -> DataFrame:
    """Per column: ``total_rows``, ``null_count`` and ``null_pct`` (one place),
    from a single aggregate pass; ascending by percentage. An empty table gives
    no rows. With ``table_name`` a leading ``table_name`` column is added."""
    cols = list(columns) if columns is not None else df.columns
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"_n{i}").cast("bigint").alias("null_count"))
                                for i, c in enumerate(cols)]))
    out = (counts.filter(F.col("total_rows") > 0)
           .select("total_rows", pairs.alias("p"))
           .select(F.col("p.column_name").alias("column_name"), "total_rows",
                   F.col("p.null_count").alias("null_count")))
    out = out.withColumn("null_pct", percentage("null_count", "total_rows", 1, precision=5))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), *out.columns)
    return out.orderBy(F.col("null_pct").asc()) if ordered else out


def keyword_frequency(df: DataFrame, column: str, keywords: Sequence[str]) -> DataFrame:
    """Distinct texts containing any keyword (case-insensitive substring), with
    how often each occurs, most frequent first. NULL texts never match."""
    lowered = F.lower(F.col(column))
    match = None
    for kw in keywords:
        term = lowered.contains(kw.lower())
        match = term if match is None else match | term
    return (df.filter(match).groupBy(F.col(column).alias(column))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("cnt").desc()))


def entity_history(df: DataFrame, key: str, ids: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """All rows of the chosen entities in sequence. ``ids`` is a DataFrame with
    one column of entity ids; it is semi-joined, so it may be of any size."""
    chosen = ids.select(F.col(ids.columns[0]).alias("_chosen_id")).distinct()
    return (df.join(chosen, F.col(key) == F.col("_chosen_id"), "left_semi")
            .orderBy(*[F.col(c).asc() for c in order_by]))


DEFAULT_SEGMENT_WIDTH = 1_000_000


def sequence_with_prior_max(df: DataFrame, order_col: str, value_col: str,
                            partition_cols: Sequence[str] = (),
                            segment_width: int = DEFAULT_SEGMENT_WIDTH) -> DataFrame:
    """Adds ``seq`` (1-based position by ``order_col`` within ``partition_cols``)
    and ``max_prior`` (greatest ``value_col`` over earlier rows of the partition).

    ``order_col`` must be a unique integer. Rows are cut into segments of at most
    ``segment_width`` consecutive ``order_col`` values, so no window ever holds
    more than that many rows, however many rows one partition key has: per
    segment a count and a maximum are taken, prefixed over the (few) segments of
    each key, and joined back to offset the within-segment window.
    """
    keys = list(partition_cols)
    seg = F.floor(F.col(order_col) / F.lit(segment_width)).cast("long")
    rows = df.withColumn("_segment", seg)
    summary = (rows.groupBy(*keys, "_segment")
               .agg(F.count(F.lit(1)).alias("_seg_rows"), F.max(value_col).alias("_seg_max")))
    prefix = Window.partitionBy(*keys).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, "_segment",
        F.coalesce(F.sum("_seg_rows").over(prefix), F.lit(0)).alias("_rows_before"),
        F.max("_seg_max").over(prefix).alias("_max_before"))
    joined = rows.join(summary, [*keys, "_segment"], "inner")
    within = Window.partitionBy(*keys, "_segment").orderBy(order_col)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    out = joined.withColumns({
        "seq": (F.col("_rows_before") + F.row_number().over(within)).cast("int"),
        "max_prior": F.greatest(F.col("_max_before"), F.max(value_col).over(earlier)),
    })
    return out.drop("_segment", "_rows_before", "_max_before")


def pack_log_sequence(log: DataFrame, segment_width: int = DEFAULT_SEGMENT_WIDTH) -> DataFrame:
    """Every pack's audit trail numbered by entry order, flagging rows dated
    before an earlier entry of the same pack."""
    rows = log.filter(F.col("product_id").isNotNull())
    out = sequence_with_prior_max(rows, "id", "wr_created", ["product_id"], segment_width)
    back_dated = F.coalesce(F.col("wr_created") < F.col("max_prior"), F.lit(False))
    return out.select("id", "product_id", "user_id", "description", "wr_created", "seq",
                      back_dated.alias("is_back_dated"))


def late_rows(log: DataFrame, lateness_seconds: int = 86400,
              segment_width: int = DEFAULT_SEGMENT_WIDTH, prior_max: Column | None = None) -> DataFrame:
    """Rows dated more than ``lateness_seconds`` before the latest row entered
    earlier (by id). ``prior_max`` is the latest time seen before ``log`` began,
    for use on a stream's later batches."""
    out = sequence_with_prior_max(log, "id", "wr_created", (), segment_width)
    if prior_max is not None:
        out = out.withColumn("max_prior", F.greatest(F.col("max_prior"), prior_max))
    limit = F.col("max_prior") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                    F.lit(lateness_seconds))
    late = out.filter(F.col("wr_created") < limit)
    lag = F.timestamp_diff("SECOND", F.col("wr_created"), F.col("max_prior")).cast("bigint")
    return late.select("id", "product_id", "wr_created", "max_prior", lag.alias("lag_seconds"))


EXPLAIN_COLUMNS = ["wrote_off", "actual_used", "shipment_id", "contract_delivery_id", "bron",
                   "contract_id", "processing_work_id_in", "processing_work_id_out",
                   "purchase_contract_row_id", "purchase_waybill_id", "account_id_stock"]


def explain_status(products: DataFrame, own_stock_id: int = 1) -> DataFrame:
    """For every purchased pack, the fields behind its status, the status and
    the number of the rule that fired."""
    return purchased_packs(products).select(
        F.col("id").alias("product_id"), *EXPLAIN_COLUMNS,
        material_status(own_stock_id).alias("material_status"),
        status_rule_number(own_stock_id).alias("rule_number"))


def profile_matching_columns(df: DataFrame, key: str, pattern: str,
                             key_alias: str | None = None) -> DataFrame:
    """Non-NULL values of every column whose name contains ``pattern`` (any
    case), one row per row and column, as plain text."""
    names = [c for c in df.columns if pattern.lower() in c.lower() and c != key]
    key_alias = key_alias or key
    schema = T.StructType([T.StructField(key_alias, df.schema[key].dataType),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("value", T.StringType())])
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("string").alias("value")) for c in names]))
    return (df.select(F.col(key).alias(key_alias), pairs.alias("p"))
            .select(key_alias, "p.column_name", "p.value")
            .filter(F.col("value").isNotNull()))


def reconcile_volumes(products: DataFrame, pieces: DataFrame, mart: DataFrame,
                      tolerance: float = 0.001) -> DataFrame:
    """Stated, piece-summed and mart volume per pack side by side, the largest
    gap and a verdict. The three sources are tagged and unioned, then reduced
    by one aggregate, instead of chained full outer joins."""
    qty = "decimal(18,4)"
    typed_null = F.lit(None).cast(qty)
    stated = products.select(F.col("id").alias("product_id"), F.col("volume").cast(qty).alias("pv"),
                             typed_null.alias("sv"), typed_null.alias("mv"))
    summed = (pieces.groupBy("product_id").agg(F.sum("volume_purchase").alias("sv"))
              .select("product_id", typed_null.alias("pv"), F.col("sv").cast(qty).alias("sv"),
                      typed_null.alias("mv")))
    marted = (mart.groupBy("product_id").agg(F.sum("actual_volume_m3").alias("mv"))
              .select("product_id", typed_null.alias("pv"), typed_null.alias("sv"),
                      F.col("mv").cast(qty).alias("mv")))
    merged = (stated.unionByName(summed).unionByName(marted)
              .filter(F.col("product_id").isNotNull())
              .groupBy("product_id")
              .agg(F.max("pv").alias("product_volume"), F.max("sv").alias("piece_volume"),
                   F.max("mv").alias("mart_volume")))
    p, s, m = F.col("product_volume"), F.col("piece_volume"), F.col("mart_volume")
    gap = F.greatest(F.abs(p - s), F.abs(p - m), F.abs(s - m)).cast(qty)
    verdict = (F.when(p.isNull() | s.isNull() | m.isNull(), F.lit("missing"))
               .when(gap <= F.lit(tolerance), F.lit("match")).otherwise(F.lit("mismatch")))
    return merged.select("product_id", "product_volume", "piece_volume", "mart_volume",
                         gap.alias("max_difference"), verdict.alias("verdict"))


def fill_vs_packs(fill: DataFrame, products: DataFrame) -> DataFrame:
    """ERP running fill totals per order line against the packs linked to it."""
    from_fill = fill.select(F.col("contract_delivery_id").alias("order_line_id"),
                            F.col("packs_done").cast("bigint").alias("fd"),
                            F.col("packs_shipped").cast("bigint").alias("fs"),
                            F.lit(1).alias("fill_rows"), F.lit(0).alias("pc"), F.lit(0).alias("sc"))
    from_packs = (products.filter(F.col("purchase_contract_row_id").isNotNull())
                  .select(F.col("purchase_contract_row_id").alias("order_line_id"),
                          F.lit(None).cast("bigint").alias("fd"), F.lit(None).cast("bigint").alias("fs"),
                          F.lit(0).alias("fill_rows"), F.lit(1).alias("pc"),
                          F.col("shipment_id").isNotNull().cast("int").alias("sc")))
    agg = (from_fill.unionByName(from_packs).filter(F.col("order_line_id").isNotNull())
           .groupBy("order_line_id")
           .agg(F.sum("fd").cast("int").alias("fill_packs_done"),
                F.sum("pc").cast("bigint").alias("packs_counted"),
                F.sum("fs").cast("int").alias("fill_packs_shipped"),
                F.sum("sc").cast("bigint").alias("shipped_counted"),
                F.sum("fill_rows").alias("_fill_rows")))
    agreed = ((F.col("fill_packs_done") == F.col("packs_counted"))
              & (F.col("fill_packs_shipped") == F.col("shipped_counted")))
    verdict = (F.when(F.col("_fill_rows") == 0, F.lit("no_fill"))
               .when(agreed.eqNullSafe(True), F.lit("match")).otherwise(F.lit("mismatch")))
    return agg.select("order_line_id", "fill_packs_done", "packs_counted", "fill_packs_shipped",
                      "shipped_counted", verdict.alias("verdict"))


# Code and party references checked by lookup_coverage: (table, column, kind).
# Kind "account" means the account table; every other kind is a code_value kind.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("contract", "user_id_trader", "user"),
    ("contract", "user_id_trader_seller", "user"),
    ("contract", "payment_condition_id", "payment_condition"),
    ("contract", "payment_condition_id_seller", "payment_condition"),
    ("contract", "account_id", "account"),
    ("contract", "account_id_supplier", "account"),
    ("contract_goods", "article_id", "article"),
    ("contract_goods", "species_id", "species"),
    ("contract_goods", "grade_id", "grade"),
    ("contract_goods", "treatment_id", "treatment"),
    ("contract_goods", "cert_id", "cert"),
    ("product", "species_id", "species"),
    ("product", "grade_id", "grade"),
    ("product", "treatment_id", "treatment"),
    ("product", "cert_id", "cert"),
    ("product", "account_id_stock", "account"),
    ("processing_work", "work_status_id", "work_status"),
    ("product_log", "user_id", "user"),
)


def lookup_coverage(spark: SparkSession, tables: Mapping[str, DataFrame], code_value: DataFrame,
                    accounts: DataFrame,
                    references: Sequence[tuple[str, str, str]] = REFERENCES) -> DataFrame:
    """Per reference column: rows with the id set, rows whose id matches no code
    of the right kind (or no account), and distinct such ids.

    Each table is scanned once: its reference columns are turned into
    ``(column, kind, ref)`` rows and joined to all known ``(kind, id)`` pairs.
    """
    parts = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, kind in references:
        by_table.setdefault(table, []).append((column, kind))
    for table, cols in by_table.items():
        refs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("kind"),
                                             F.col(c).cast("bigint").alias("ref"))
                                   for c, k in cols]))
        parts.append(tables[table].select(refs.alias("r"))
                     .select(F.lit(table).alias("table_name"), "r.column_name", "r.kind", "r.ref")
                     .filter(F.col("ref").isNotNull()))
    known = (code_value.select(F.col("kind").alias("_kind"), F.col("id").alias("_id"))
             .unionByName(accounts.select(F.lit("account").alias("_kind"), F.col("id").alias("_id")))
             .filter(F.col("_id").isNotNull()).distinct()
             .withColumn("_known", F.lit(True)))
    checked = _union_all(parts).join(
        known, (F.col("kind") == F.col("_kind")) & (F.col("ref") == F.col("_id")), "left")
    unmatched = F.col("_known").isNull()
    agg = (checked.groupBy("table_name", "column_name")
           .agg(F.count(F.lit(1)).alias("non_null_rows"),
                F.count(F.when(unmatched, 1)).alias("unmatched_rows"),
                F.count_distinct(F.when(unmatched, F.col("ref"))).alias("unmatched_ids")))
    listed = spark.createDataFrame([(t, c) for t, c, _ in references],
                                   "table_name string, column_name string")
    out = listed.join(agg, ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("non_null_rows", "unmatched_rows", "unmatched_ids")])


def key_check(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, NULL keys and distinct repeated non-NULL keys of one table."""
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
        F.count(F.when(F.col("_k").isNotNull() & (F.col("_n") > 1), 1)).alias("duplicate_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "row_count",
             "null_keys", "duplicate_keys")


def source_key_check(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    return _union_all([key_check(tables[t], t, k) for t, k in keys.items()])


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, or with a NULL part (then even a
    single row counts); NULL parts group together. Empty means the key holds."""
    any_null = None
    for k in keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter((F.col("row_count") > 1) | any_null)


def orphan_packs(products: DataFrame, deliveries: DataFrame, waybills: DataFrame,
                 own_stock_id: int = 1) -> DataFrame:
    """Purchased packs with no usable order line: waybill-only (``no_line``) or
    pointing at a line that does not exist (``missing_line``)."""
    lines = deliveries.select(F.col("id").alias("_line_id"))
    wb = waybills.select(F.col("id").alias("waybill_id"))
    packs = purchased_packs(products)
    out = (packs.join(lines, F.col("purchase_contract_row_id") == F.col("_line_id"), "left")
           .filter(F.col("_line_id").isNull())
           .join(wb, F.col("purchase_waybill_id") == F.col("waybill_id"), "left"))
    reason = F.when(F.col("purchase_contract_row_id").isNull(), F.lit("no_line")) \
        .otherwise(F.lit("missing_line"))
    return out.select(F.col("id").alias("product_id"), reason.alias("reason"),
                      "purchase_contract_row_id", "waybill_id",
                      F.col("account_id_stock").alias("stock_account_id"),
                      material_status(own_stock_id).alias("material_status"))
