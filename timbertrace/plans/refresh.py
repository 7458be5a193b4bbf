"""Loading the mart: full and single-table refreshes, dry runs, clustered
layouts, serving-database publication and incremental pack merges.

A refresh builds a fact, stamps it with one ``etl_loaded_at`` value, checks its
key with an aggregate over the key columns only (Catalyst prunes the rest of
the plan), and replaces the stored table atomically only when the key holds.
Order lines go first; packs are attempted only after the lines were written.
The report views are restored over the stored tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timestamp_literal
from ..sources.buckets import BucketedTable
from ..sources.jdbc import write_jdbc
from ..sources.store import MartStore
from ..sources.tables import Sources
from . import facts, named_mart, reports

LINES, PACKS = "purchase_order_lines", "purchase_material_products"
KEYS = {LINES: list(facts.ORDER_LINE_KEY), PACKS: list(facts.PRODUCT_KEY)}

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("violating_keys", T.LongType()),
    T.StructField("written", T.BooleanType()),
])


@dataclass(frozen=True)
class Outcome:
    table_name: str
    row_count: int
    column_count: int
    violating_keys: int
    written: bool


def stamp_load(df: DataFrame, loaded_at: str | datetime | Column) -> DataFrame:
    """Appends ``etl_loaded_at``, one value for the whole table."""
    value = loaded_at if isinstance(loaded_at, Column) else timestamp_literal(loaded_at)
    return df.withColumn("etl_loaded_at", value)


def key_check_counts(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """``(row_count, violating_keys)`` of a fact in one pass over its key columns."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    any_null = None
    for k in keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    row = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                     F.count(F.when((F.col("_n") > 1) | any_null, 1)).alias("bad")).first()
    return int(row["rows"]), int(row["bad"])


def build_fact(name: str, sources: Sources, as_of: str | Column | None) -> DataFrame:
    if name == LINES:
        return facts.purchase_order_lines(sources, as_of)
    return facts.purchase_material_products(sources)


def refresh_table(store: MartStore, name: str, sources: Sources, *, as_of=None,
                  loaded_at: str | datetime | Column) -> Outcome:
    """Builds, stamps and key-checks one fact and replaces it when its key holds.

    The key columns are checked before anything is written. That reads only the
    relations behind them, and with a broken key the stored table stays as it was.
    """
    fact = stamp_load(build_fact(name, sources, as_of), loaded_at)
    rows, bad = key_check_counts(fact, KEYS[name])
    written = bad == 0
    if written:
        store.commit(name, store.stage(name, fact))
    return Outcome(name, rows, len(fact.columns), bad, written)


def restore_views(store: MartStore) -> list[str]:
    """Registers the five report views over the stored tables, when both exist;
    returns the registered view names."""
    if not (store.exists(LINES) and store.exists(PACKS)):
        return []
    return reports.register_views(store.read(PACKS), store.read(LINES))


def _summary(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    return spark.createDataFrame([tuple(o.__dict__.values()) for o in outcomes], SUMMARY_SCHEMA)


def refresh_mart(spark: SparkSession, sources: Sources, target: str, *, as_of=None,
                 loaded_at: str | datetime | Column, tables: str = "all",
                 namespace: str | None = None) -> DataFrame:
    """Scheduled refresh of ``tables`` ('all', 'orders' or 'products').

    With a ``namespace``, which is created if absent, each written fact is also a
    catalog table there, and the restored views are permanent ones beside it.

    Returns one summary row per attempted fact. With 'all', packs are attempted
    only after the order lines were written, and the views are restored only if
    both facts were written in this run. A single-table refresh restores the
    views when the other stored table exists.
    """
    store = MartStore(spark, target)
    outcomes: list[Outcome] = []
    if tables in ("all", "orders"):
        outcomes.append(refresh_table(store, LINES, sources, as_of=as_of, loaded_at=loaded_at))
    if tables == "products" or (tables == "all" and outcomes[-1].written):
        outcomes.append(refresh_table(store, PACKS, sources, as_of=as_of, loaded_at=loaded_at))
    if namespace:
        named_mart.create_namespace(spark, namespace, store.location)
        for outcome in outcomes:
            if outcome.written:
                named_mart.name_table(store, outcome.table_name, namespace)
    if all(o.written for o in outcomes) and (tables != "all" or len(outcomes) == 2):
        restore_views(store)
        if namespace and all(spark.catalog.tableExists(f"{namespace}.{name}") for name in (LINES, PACKS)):
            named_mart.create_views(spark, namespace, PACKS, LINES)
    return _summary(spark, outcomes)


def refresh_dry_run(spark: SparkSession, sources: Sources, *, as_of=None) -> DataFrame:
    """Builds both facts exactly as a refresh would (no stamp, no key check) and
    reports their row and column counts; nothing is written or registered."""
    parts = []
    for name in (LINES, PACKS):
        fact = build_fact(name, sources, as_of)
        parts.append(fact.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(fact.columns)).cast("int").alias("column_count")))
    return parts[0].unionByName(parts[1])


CLUSTER_LAYOUT = {
    PACKS: ("material_status", ["supplier_id", "purchase_contract_id", "order_due_date"]),
    LINES: ("is_overdue", ["supplier_id", "purchase_contract_id", "order_due_date"]),
}


def write_clustered_facts(spark: SparkSession, sources: Sources, target: str, *,
                          as_of=None) -> DataFrame:
    """Stores the pack fact partitioned by material status and the line fact by
    overdue flag, rows ordered by supplier, contract and due date within files.

    Returns the rows stored per table and partition value, read back from the
    stored tables.
    """
    store = MartStore(spark, target)
    parts = []
    for name in (PACKS, LINES):
        fact = build_fact(name, sources, as_of)
        part_col, sort_cols = CLUSTER_LAYOUT[name]
        store.replace(name, fact, partition_by=[part_col], sort_by=sort_cols)
        stored = store.read(name, schema=fact.schema)
        parts.append(stored.groupBy(F.col(part_col).cast("string").alias("partition_value"))
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "partition_value", "row_count"))
    return parts[0].unionByName(parts[1])


def publish_serving_tables(spark: SparkSession, sources: Sources, url: str, *,
                           namespace: str = "mart", loaded_at, as_of=None,
                           properties: Mapping[str, str] | None = None) -> DataFrame:
    """Copies each key-checked, stamped fact into the serving database in
    batches of 2,000 rows with mapped column types and its key as primary key."""
    rows = []
    for name in (LINES, PACKS):
        fact = stamp_load(build_fact(name, sources, as_of), loaded_at)
        count, bad = key_check_counts(fact, KEYS[name])
        if bad:
            rows.append((name, 0, 0))
            continue
        table = f"{namespace}.{name}"
        write_jdbc(fact, url, table, primary_key=KEYS[name], namespace=namespace,
                   properties=properties)
        back = (spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
                .load().count())
        rows.append((name, count, back))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read_back bigint")


# --------------------------------------------------------------------------- incremental

def changed_products(products: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Products modified or created at or after ``cutoff`` (NULL times fail)."""
    c = timestamp_literal(cutoff)
    return products.filter((F.col("wr_modified") >= c) | (F.col("wr_created") >= c))


def upsert_material_products(table: BucketedTable, sources: Sources, cutoff: str | datetime,
                             own_stock_id: int = 1) -> DataFrame:
    """Incremental refresh of the stored pack fact: packs changed or created since
    ``cutoff`` get their current rows, and only the buckets that hold them are
    rewritten. Returns the rows removed and inserted per changed pack."""
    changed = changed_products(sources["product"], cutoff)
    current = facts.purchase_material_products(sources, own_stock_id, products=changed)
    return table.merge(current, changed.select("id"))


def status_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Packs whose status differs between two status snapshots, or that exist
    in only one of them."""
    o = old.select("product_id", F.col("material_status").alias("old_status"))
    n = new.select("product_id", F.col("material_status").alias("new_status"))
    both = o.join(n, "product_id", "full_outer")
    return both.filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
