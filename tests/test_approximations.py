"""Approximate counts stay within their tolerance of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from timbertrace import jobs


def test_daily_distinct_packs_are_within_five_percent(spark, medium):
    log = spark.read.parquet(f"{medium}/product_log.parquet").where("product_id is not null")
    exact = {r[0]: r[1] for r in log.groupBy(F.to_date("wr_created")).agg(F.count_distinct("product_id")).collect()}
    rows = jobs.log_daily_distinct_packs_approx(spark, medium).collect()
    assert {r["day"] for r in rows} == set(exact)
    assert all(abs(r["approx_products"] - exact[r["day"]]) <= 0.05 * exact[r["day"]] for r in rows)
