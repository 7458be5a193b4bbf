"""The mart by name: catalog tables over the stored facts, and permanent report views over these.

Any session on the same catalog finds them, on a cluster with a metastore also after the load has
ended. A load writes new files first and then points the table at them, so a reader sees one complete
load or the other. A session that has read a table stays with that load until it refreshes the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import DEFAULT_STOCK_SEARCH
from ..sources.store import MartStore

_MERGED = "nullif(array_join(array_sort(collect_set(nullif({0}, ''))), ' | '), '')"
_WHOLE = "CAST(CAST(round(CAST({0} AS DECIMAL(38,4)), 0) AS BIGINT) AS STRING)"

_FREE_BY_ARTICLE = f"""
SELECT species_name, grade_name, treatment_name, spec_height, spec_width, spec_length_min, spec_length, cert_name,
       supplier_name, purchase_contract_number, count(DISTINCT product_id) AS free_packs,
       {_MERGED.format('product_comment')} AS planner_comments, {_MERGED.format('line_comment')} AS marking_comments
FROM {{packs}} LEFT JOIN (SELECT order_line_id AS line, marking_comments AS line_comment FROM {{lines}}) ON line = order_line_id
WHERE material_status = 'vaba'
GROUP BY species_name, grade_name, treatment_name, spec_height, spec_width, spec_length_min, spec_length, cert_name,
         supplier_name, purchase_contract_number
ORDER BY species_name NULLS LAST, grade_name NULLS LAST"""

_OVERDUE = """
SELECT order_line_id, purchase_contract_number, supplier_name, article_group, article_name, species_name, height, width,
       length, order_due_date, days_since_due, ordered_packs, received_packs, pending_packs, fulfillment_pct, order_comment
FROM {lines} WHERE is_overdue = 1 ORDER BY days_since_due DESC NULLS LAST"""

_PUNCTUALITY = """
WITH arrived AS (
  SELECT supplier_id, supplier_name, product_id, any(is_on_time = 1) AS punctual, any(is_on_time = 0) AS tardy,
         sum(days_late) AS days, count(*) AS n, max(days_late) AS worst
  FROM {packs} WHERE days_late IS NOT NULL GROUP BY ALL)
SELECT supplier_id, supplier_name, count(*) AS total_received_packs, count_if(punctual) AS on_time_packs, count_if(tardy) AS late_packs,
       CAST(round(100BD * CAST(count_if(punctual) AS DECIMAL(20,0))
            / CAST(nullif(count_if(punctual OR tardy), 0) AS DECIMAL(20,0)), 1) AS DECIMAL(8,1)) AS on_time_pct,
       CAST(round(CAST(sum(days) AS DECIMAL(30,0)) / CAST(sum(n) AS DECIMAL(20,0)), 1) AS DECIMAL(8,1)) AS avg_days_late,
       max(worst) AS max_days_late
FROM arrived GROUP BY supplier_id, supplier_name ORDER BY on_time_pct NULLS LAST"""

_JOURNEY = """
WITH state AS (SELECT order_line_id AS line, is_overdue AS order_is_overdue, days_since_due AS order_days_since_due,
                      fulfillment_pct AS order_fulfillment_pct FROM {lines})
SELECT product_id, product_label, purchase_contract_number, supplier_name, species_name, grade_name, spec_height, spec_width,
       spec_length, order_due_date, effective_arrival_date, days_late, is_on_time, material_status, consumed_at,
       sales_contract_number, customer_name, sales_delivery_due, product_comment, work_in_number, work_in_status,
       work_in_archived, order_is_overdue, order_days_since_due, order_fulfillment_pct
FROM {packs} LEFT JOIN state ON line = order_line_id"""

_AVAILABILITY = f"""
WITH comments AS (SELECT order_line_id AS line, marking_comments FROM {{lines}}),
free AS (
  SELECT species_name, grade_name, treatment_name, coalesce(spec_height, actual_height) AS height,
         coalesce(spec_width, actual_width) AS width, spec_length_min AS length_min,
         coalesce(spec_length, CAST(actual_length_mm AS DECIMAL(18,4))) AS length, cert_name, supplier_name,
         purchase_contract_number, purchase_contract_archived, order_due_date, marking_comments, actual_length_mm,
         product_comment, product_id, actual_volume_m3
  FROM {{packs}} LEFT JOIN comments ON line = order_line_id
  WHERE material_status = 'vaba' AND work_in_status IS NULL),
stock AS (
  SELECT * EXCEPT (product_id, actual_volume_m3), count(DISTINCT product_id) AS packs,
         CAST(round(sum(actual_volume_m3), 3) AS DECIMAL(18,3)) AS m3
  FROM free GROUP BY ALL),
coming AS (
  SELECT *, round(pending_volume, 3) AS m3 FROM {{lines}}
  WHERE pending_meters > 0 AND is_active = 1 AND NOT is_finished <=> true AND NOT purchase_contract_archived <=> true)
SELECT 'vaba_ladu' AS segment, species_name, grade_name, treatment_name, height, width, length_min, length, cert_name,
       supplier_name, purchase_contract_number, purchase_contract_archived, order_due_date, marking_comments,
       actual_length_mm, CAST(packs AS DECIMAL(18,0)) AS packs, m3, product_comment,
       concat('{DEFAULT_STOCK_SEARCH}&wt_f_height_purchase=%22', {_WHOLE.format('height')}, '%22&wt_f_width_purchase=%22',
              {_WHOLE.format('width')}, '%22&wt_f_length=', actual_length_mm, '&wt_f_comment=-&') AS erp_url
FROM stock
UNION ALL
SELECT 'tulemas', species_name, grade_name, treatment_name, height, width, length_min, length, cert_name, supplier_name,
       purchase_contract_number, purchase_contract_archived, order_due_date, marking_comments, NULL,
       CAST(pending_packs AS DECIMAL(18,0)), m3, NULL, NULL
FROM coming
ORDER BY species_name NULLS LAST, grade_name NULLS LAST, height NULLS LAST, width NULLS LAST, length NULLS LAST,
         actual_length_mm NULLS LAST, segment"""

VIEWS = {
    "v_free_stock_by_article": _FREE_BY_ARTICLE,
    "v_overdue_orders": _OVERDUE,
    "v_supplier_delivery_performance": _PUNCTUALITY,
    "v_material_journey": _JOURNEY,
    "v_material_availability": _AVAILABILITY,
}


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Creates the namespace if it is absent; its own folder lies under ``location``."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}/_catalog'")


def name_table(store: MartStore, name: str, namespace: str) -> None:
    """Points the catalog table ``namespace.name`` at the current version of a stored table."""
    spark, table, path = store.spark, f"{namespace}.{name}", store.path(name)
    schema = store.read(name).schema
    if spark.catalog.tableExists(table) and spark.table(table).schema != schema:
        spark.sql(f"DROP TABLE {table}")  # only the name: the files are the store's
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=schema)


def create_views(spark: SparkSession, namespace: str, packs: str, lines: str) -> list[str]:
    """Creates or replaces the five report views over the named facts; returns their names."""
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query.format(packs=f'{namespace}.{packs}', lines=f'{namespace}.{lines}')}")
    return list(VIEWS)


def named_objects(spark: SparkSession, namespace: str) -> DataFrame:
    """``object_name, object_type, row_count, column_count`` of what a new session finds in the namespace."""
    fresh = spark.newSession()
    found = [(t.name, "view" if t.tableType == "VIEW" else "table") for t in fresh.catalog.listTables(namespace) if not t.isTemporary]
    rows = [(name, kind, fresh.table(f"{namespace}.{name}").count(), len(fresh.table(f"{namespace}.{name}").columns)) for name, kind in found]
    return spark.createDataFrame(rows, "object_name string, object_type string, row_count bigint, column_count int")
