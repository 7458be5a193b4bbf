"""Runnable jobs: each takes a session and the location of an ERP extract.

Every job reads the source relations at ``source_dir`` (one Parquet folder per
relation) and returns a DataFrame; nothing is collected to the driver. These
are the entry points a scheduler or a notebook calls; the functions they wrap
take DataFrames and parameters and are the reusable library.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from .operators import costs, lineage, models, quality
from .plans import analytics, balance, facts, history, ledgers, receipts, refresh, reports
from .session import run_folder
from .streaming import log_streams
from .sources.schemas import SOURCE_KEYS, SOURCE_TABLES
from .sources.store import MartStore
from .sources.tables import Sources, source_inventory
from .sources.tables import load_sources as _load


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return _load(spark, source_dir)


# --------------------------------------------------------------------------- facts and slices

def purchase_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line fact (63 columns) at the default snapshot moment."""
    return facts.purchase_order_lines(_sources(spark, source_dir))


def order_line_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.order_line_fulfilment(_sources(spark, source_dir))


def order_line_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.order_line_timeliness(_sources(spark, source_dir))


def order_line_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.order_line_invoices(_sources(spark, source_dir))


def order_line_descriptors(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.order_line_descriptors(_sources(spark, source_dir))


def purchase_material_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack × length fact (66 columns)."""
    return facts.purchase_material_products(_sources(spark, source_dir))


def pack_provenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.pack_provenance_slice(_sources(spark, source_dir))


def pack_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.pack_arrival(_sources(spark, source_dir))


def pack_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.pack_status(_sources(spark, source_dir))


def pack_sale_and_work(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.pack_sale_and_work(_sources(spark, source_dir))


def pack_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.pack_lengths(_sources(spark, source_dir))


# --------------------------------------------------------------------------- reports

def _facts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    sources = _sources(spark, source_dir)
    return facts.purchase_material_products(sources), facts.purchase_order_lines(sources)


def free_stock_by_article(spark: SparkSession, source_dir: str) -> DataFrame:
    packs, lines = _facts(spark, source_dir)
    return reports.free_stock_by_article(packs, lines)


def overdue_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overdue_orders(facts.purchase_order_lines(_sources(spark, source_dir)))


def supplier_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.supplier_delivery_performance(
        facts.purchase_material_products(_sources(spark, source_dir)))


def material_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    packs, lines = _facts(spark, source_dir)
    return reports.material_journey(packs, lines)


def free_stock_by_length(spark: SparkSession, source_dir: str) -> DataFrame:
    packs, lines = _facts(spark, source_dir)
    return reports.free_stock_by_length(packs, lines)


def incoming_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.incoming_supply(facts.purchase_order_lines(_sources(spark, source_dir)))


def material_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    packs, lines = _facts(spark, source_dir)
    return reports.material_availability(packs, lines)


# --------------------------------------------------------------------------- summaries

def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    packs, lines = _facts(spark, source_dir)
    return analytics.supplier_scorecard(lines, packs)


def overdue_aging_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.overdue_aging_by_supplier(facts.purchase_order_lines(_sources(spark, source_dir)))


def stock_by_location_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stock_by_location_status(
        facts.purchase_material_products(_sources(spark, source_dir)))


def species_grade_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.species_grade_status(
        facts.purchase_material_products(_sources(spark, source_dir)))


def customer_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_allocations(
        facts.purchase_material_products(_sources(spark, source_dir)))


def free_stock_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.free_stock_aging(facts.purchase_material_products(_sources(spark, source_dir)))


def monthly_supplier_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_supplier_punctuality(
        facts.purchase_material_products(_sources(spark, source_dir)))


def incoming_volume_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.incoming_volume_by_month(facts.purchase_order_lines(_sources(spark, source_dir)))


def contract_order_book(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.contract_order_book(facts.purchase_order_lines(_sources(spark, source_dir)))


def written_off_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.written_off_value(facts.purchase_material_products(_sources(spark, source_dir)))


def production_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return analytics.production_consumption(s["processing_work"], s["product"], s["code_value"])


def price_per_m3_by_species_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.price_per_m3_by_species_month(
        facts.purchase_order_lines(_sources(spark, source_dir)))


def sales_delivery_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return analytics.sales_delivery_allocation(facts.purchase_material_products(s),
                                               s["contract_delivery"])


def supplier_lateness_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.supplier_lateness_quantiles(
        facts.purchase_material_products(_sources(spark, source_dir)))


def approx_free_packs_by_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_free_packs_by_species(
        facts.purchase_material_products(_sources(spark, source_dir)))


def log_daily_distinct_packs_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.log_daily_distinct_packs_approx(_sources(spark, source_dir)["product_log"])


# --------------------------------------------------------------------------- ledgers

def delivery_ledger_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.delivery_ledger_quantities(_sources(spark, source_dir))


def delivery_ledger_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.delivery_ledger_bundles(_sources(spark, source_dir))


def delivery_ledger_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.delivery_ledger_terms(_sources(spark, source_dir))


def delivery_fulfilment_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.delivery_fulfilment_ledger(_sources(spark, source_dir))


def goods_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return ledgers.goods_rollup(s["contract_delivery"], s["delivery_fill"])


def contract_goods_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.contract_goods_report(_sources(spark, source_dir))


# --------------------------------------------------------------------------- quality

def product_log_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profile(_sources(spark, source_dir)["product_log"],
                                ["id", "product_id", "description", "user_id", "wr_created"])


def processing_work_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profile(_sources(spark, source_dir)["processing_work"],
                                ["id", "number", "description", "work_status_id", "finished",
                                 "wr_created"])


def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    parts = [quality.null_profile(s[t], table_name=t, ordered=False) for t in SOURCE_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


WORK_KEYWORDS = ("work", "töö")


def work_keyword_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.keyword_frequency(_sources(spark, source_dir)["product_log"], "description",
                                     WORK_KEYWORDS)


def pack_log_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.pack_log_sequence(_sources(spark, source_dir)["product_log"])


def pack_status_explain(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.explain_status(_sources(spark, source_dir)["product"])


def volume_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_matching_columns(_sources(spark, source_dir)["product"], "id", "vol",
                                            key_alias="product_id")


def pack_volume_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return quality.reconcile_volumes(s["product"], s["product_piece"],
                                     facts.purchase_material_products(s))


def fill_vs_packs_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return quality.fill_vs_packs(s["delivery_fill"], s["product"])


def lookup_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return quality.lookup_coverage(spark, s, s["code_value"], s["account"])


def orphan_packs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return quality.orphan_packs(s["product"], s["contract_delivery"], s["purchase_waybill"])


def source_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_key_check(_sources(spark, source_dir), SOURCE_KEYS)


def order_line_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_violations(facts.purchase_order_lines(_sources(spark, source_dir)),
                                  facts.ORDER_LINE_KEY)


def pack_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_violations(facts.purchase_material_products(_sources(spark, source_dir)),
                                  facts.PRODUCT_KEY)


def late_log_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch form of the late-row detector over the whole audit log."""
    return quality.late_rows(_sources(spark, source_dir)["product_log"])


def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_inventory(_sources(spark, source_dir))


# --------------------------------------------------------------------------- loading the mart

def _loaded_at() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")


def refresh_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a new mart folder under the session's shared folder, and into namespace ``mart``."""
    return refresh.refresh_mart(spark, _sources(spark, source_dir), run_folder(spark, "mart"),
                                loaded_at=_loaded_at(), namespace="mart")


def refresh_dry_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.refresh_dry_run(spark, _sources(spark, source_dir))


def refresh_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.refresh_mart(spark, _sources(spark, source_dir), run_folder(spark, "mart"),
                                loaded_at=_loaded_at(), tables="orders", namespace="mart")


def refresh_material_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.refresh_mart(spark, _sources(spark, source_dir), run_folder(spark, "mart"),
                                loaded_at=_loaded_at(), tables="products", namespace="mart")


def write_clustered_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.write_clustered_facts(spark, _sources(spark, source_dir),
                                         run_folder(spark, "clustered"))


def register_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The views lie over stored facts: over plans, each of the five would build both facts anew."""
    packs, lines = _facts(spark, source_dir)
    store = MartStore(spark, run_folder(spark, "reports"))
    for name, fact in ((refresh.PACKS, packs), (refresh.LINES, lines)):
        store.replace(name, fact)
    return reports.register_reports(spark, store.read(refresh.PACKS), store.read(refresh.LINES))


# --------------------------------------------------------------------------- audit-log streams

def _log_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    root = source_dir.rstrip("/")
    return log_streams.log_stream(spark, f"{root}/product_log*.parquet", base_path=root)


def log_stream_to_table(spark: SparkSession, source_dir: str) -> DataFrame:
    run = run_folder(spark, "log_stream_to_table")
    log_streams.append_log_to_table(_log_stream(spark, source_dir), f"{run}/table",
                                    f"{run}/checkpoint")
    return log_streams.read_log_table(spark, f"{run}/table")


def log_daily_activity_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    run = run_folder(spark, "log_daily_activity")
    table = log_streams.run_daily_activity(_log_stream(spark, source_dir), f"{run}/output",
                                           f"{run}/checkpoint")
    return log_streams.daily_activity(table.read())


def work_entry_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    run = run_folder(spark, "work_entries")
    updates = log_streams.work_entry_updates(_log_stream(spark, source_dir))
    table = log_streams.run_update_stream(updates, log_streams.ENTRY_SCHEMA, f"{run}/output",
                                          f"{run}/checkpoint")
    return log_streams.latest_per_key(table.read(), "product_id")


def pack_latest_event_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest audit event of every pack, one stored row each."""
    run = run_folder(spark, "latest_events")
    table = log_streams.run_latest_events(_log_stream(spark, source_dir), f"{run}/output", f"{run}/checkpoint")
    return table.read(log_streams.LATEST_SCHEMA)


def late_log_rows_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    run = run_folder(spark, "late_log_rows")
    table = log_streams.run_late_rows(_log_stream(spark, source_dir), f"{run}/output",
                                      f"{run}/checkpoint")
    return table.read().drop("epoch")


# --------------------------------------------------------------------------- lineage and models

def material_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.material_lineage(_sources(spark, source_dir)["product"])


def lineage_origin_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir)
    return lineage.lineage_origin_suppliers(s["product"], lineage.material_lineage(s["product"]),
                                            s["contract_delivery"], s["contract_goods"],
                                            s["contract"])


def late_arrival_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.late_arrival_risk(facts.purchase_order_lines(_sources(spark, source_dir)))


def lead_time_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.lead_time_forecast(facts.purchase_order_lines(_sources(spark, source_dir)))


def stock_value_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stock_value_by_status(
        facts.purchase_material_products(_sources(spark, source_dir)))


def supplier_monthly_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.supplier_monthly_intake(
        facts.purchase_material_products(_sources(spark, source_dir)))


def produced_pack_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Material cost of every produced pack, passed on through all production jobs."""
    sources = _sources(spark, source_dir)
    return costs.produced_pack_cost(sources["product"], sources["contract_delivery"])


def order_backlog_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase backlog per supplier at each month end."""
    return history.order_backlog_history(_sources(spark, source_dir))


def supply_demand_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supply, demand and running balance per article and date."""
    return balance.supply_demand_balance(_sources(spark, source_dir))


def orphan_line_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line and supplier proposed for each pack without a usable line."""
    return receipts.orphan_line_proposals(_sources(spark, source_dir))


def unbilled_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrived packs without an invoice, valued per supplier and contract."""
    return receipts.unbilled_receipts(_sources(spark, source_dir))
