"""Past states of the mart: the status that each pack held over time, and the backlog at month ends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_true, timestamp_literal
from ..operators.lines import line_contract_chain, purchase_lines
from ..sources.store import MartStore
from ..sources.tables import Sources
from .facts import as_of_column

STATUS_HISTORY = "pack_status_history"
HISTORY_SCHEMA = "product_id bigint, material_status string, valid_from timestamp_ntz, valid_to timestamp_ntz, closed boolean"


def status_history(store: MartStore) -> DataFrame:
    """``product_id, material_status, valid_from, valid_to`` over all loads so far.

    Each load left one version. Periods that it closed are read from there for good; the open ones
    come from the latest version alone.
    """
    versions = store.versions(STATUS_HISTORY)
    if not versions:
        return store.spark.createDataFrame([], HISTORY_SCHEMA).drop("closed")
    read = lambda names: store.spark.read.schema(HISTORY_SCHEMA).parquet(*[f"{store.table_folder(STATUS_HISTORY)}/{v}" for v in names])
    return read(versions).filter("closed").unionByName(read(versions[-1:]).filter("not closed")).drop("closed")


def extend_status_history(store: MartStore, statuses: DataFrame, loaded_at: str | datetime) -> bool:
    """Adds one load to the stored history; False if that load is already part of it.

    ``statuses`` has one ``product_id, material_status`` row per pack. A period goes on while its pack
    keeps the status from load to load; it ends with the first load that shows another one or none.
    Loads come in the order of their times.
    """
    label = str(datetime.fromisoformat(str(loaded_at)))
    last = store.latest_label(STATUS_HISTORY)
    if last == label:
        return False
    if last is not None and last > label:
        raise ValueError(f"the load of {label} is older than that of {last}")
    now = timestamp_literal(label)
    before = status_history(store).filter(F.col("valid_to").isNull()).drop("valid_to")
    current = statuses.select(F.col("product_id").alias("_id"), F.col("material_status").alias("_status"))
    both = before.join(current, F.col("product_id") == F.col("_id"), "full")
    goes_on = F.col("product_id").isNotNull() & F.col("_id").isNotNull() & F.col("material_status").eqNullSafe(F.col("_status"))
    period = lambda key, status, start, end: F.struct(F.col(key).alias("product_id"), F.col(status).alias("material_status"), start.alias("valid_from"),
                                                      end.cast("timestamp_ntz").alias("valid_to"), end.isNotNull().alias("closed"))
    kept = period("product_id", "material_status", F.col("valid_from"), F.lit(None))
    ended = F.when(F.col("product_id").isNotNull(), period("product_id", "material_status", F.col("valid_from"), now))
    begun = F.when(F.col("_id").isNotNull(), period("_id", "_status", now, F.lit(None)))
    rows = both.select(F.explode(F.when(goes_on, F.array(kept)).otherwise(F.array(ended, begun))).alias("row")).filter("row is not null").select("row.*")
    store.commit(STATUS_HISTORY, store.stage(STATUS_HISTORY, rows.sortWithinPartitions("closed")), label=label)
    return True


BACKLOG_MEASURES = ("open_lines", "open_packs", "overdue_lines", "overdue_packs")


def order_backlog_history(sources: Sources, as_of: str | Column | None = None) -> DataFrame:
    """Open and overdue purchase lines and packs per supplier at each month end up to ``as_of``.

    The mart keeps only today's state, so past states are rebuilt from dates. A line changes at a few
    month ends only: when its contract was sent, when packs arrived, when it fell due, when it was
    closed. These changes are added up per supplier and carried on to the months between.
    """
    until = F.last_day(F.add_months(F.date_add(F.to_date(as_of_column(as_of)), 1), -1))
    waybills = sources["purchase_waybill"].select(F.col("id").alias("_waybill"), F.coalesce("arrival_date", "sentdate").alias("_arrival"))
    arrivals = (sources["product"].filter(F.col("purchase_contract_row_id").isNotNull())
                .join(waybills.filter(F.col("_arrival").isNotNull()), F.col("purchase_waybill_id") == F.col("_waybill"))
                .groupBy(F.col("purchase_contract_row_id").alias("_line"), F.last_day("_arrival").alias("_month"))
                .agg(F.count(F.lit(1)).alias("_packs"), F.max("_arrival").alias("_last")))
    per_line = arrivals.groupBy("_line").agg(F.max("_last").alias("_last"), F.collect_list(F.struct("_month", "_packs")).alias("_arrivals"))  # one for each month

    lines = line_contract_chain(purchase_lines(sources["contract_delivery"]), sources["contract_goods"], sources["contract"], sources["account"])
    lines = (lines.filter((F.col("packs") > 0) & F.col("c_sentdate").isNotNull()).join(per_line, F.col("id") == F.col("_line"), "left")
             .withColumn("_closed", F.when(is_true("finished"), F.greatest("due", "_last")))
             .filter(~is_true("finished") | F.col("_closed").isNotNull()))
    change = lambda month, **what: F.struct(month.alias("month"), *[F.lit(what.get(k, 0)).cast("bigint").alias(k) for k in ("sent", "arrived", "due", "closed")])
    arrived = F.transform(F.coalesce("_arrivals", F.array().cast("array<struct<_month:date,_packs:bigint>>")), lambda a: F.struct(
        a["_month"].alias("month"), F.lit(0).cast("bigint").alias("sent"), a["_packs"].alias("arrived"), F.lit(0).cast("bigint").alias("due"), F.lit(0).cast("bigint").alias("closed")))
    fixed = F.array(change(F.last_day("c_sentdate"), sent=1), change(F.last_day(F.date_add("due", 1)), due=1), change(F.last_day("_closed"), closed=1))
    changes = (lines.select(F.col("id").alias("line"), F.col("c_account_id_supplier").alias("supplier_id"), F.col("packs").cast("bigint").alias("ordered"), F.explode(F.concat(fixed, arrived)).alias("at"))
               .filter(F.col("at.month") <= until)
               .groupBy("line", "supplier_id", "ordered", F.col("at.month").alias("month")).agg(*[F.sum(f"at.{k}").alias(k) for k in ("sent", "arrived", "due", "closed")]))

    by_line = Window.partitionBy("line").orderBy("month")
    so_far = lambda c: F.sum(c).over(by_line.rowsBetween(Window.unboundedPreceding, 0))
    state = changes.select("line", "supplier_id", "month", (F.col("ordered") - so_far("arrived")).alias("left"), so_far("sent").alias("sent"), so_far("due").alias("due"), so_far("closed").alias("closed"))
    is_open = (F.col("sent") > 0) & (F.col("closed") == 0) & (F.col("left") > 0)
    overdue = is_open & (F.col("due") > 0)
    measured = state.select("line", "supplier_id", "month", is_open.cast("bigint").alias("open_lines"), F.when(is_open, F.col("left")).otherwise(0).alias("open_packs"),
                            overdue.cast("bigint").alias("overdue_lines"), F.when(overdue, F.col("left")).otherwise(0).alias("overdue_packs"))
    steps = measured.select("supplier_id", "month", *[(F.col(m) - F.coalesce(F.lag(m).over(by_line), F.lit(0))).alias(m) for m in BACKLOG_MEASURES])

    by_supplier = Window.partitionBy("supplier_id").orderBy("month")
    totals = (steps.groupBy("supplier_id", "month").agg(*[F.sum(m).alias(m) for m in BACKLOG_MEASURES])
              .select("supplier_id", "month", F.lead("month").over(by_supplier).alias("_next"), *[F.sum(m).over(by_supplier.rowsBetween(Window.unboundedPreceding, 0)).alias(m) for m in BACKLOG_MEASURES])
              .filter("open_lines > 0"))
    first = lambda month: F.trunc(month, "month")
    months = F.sequence(first("month"), F.coalesce(F.add_months(first("_next"), -1), first(until)), F.expr("interval 1 month"))
    return totals.select(F.explode(months).alias("_month"), "supplier_id", *BACKLOG_MEASURES).select(F.last_day("_month").alias("month_end"), "supplier_id", *BACKLOG_MEASURES)
