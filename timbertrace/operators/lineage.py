"""Material lineage through production jobs.

Pack B comes directly from pack A when A fed the job that produced B. Chains of
such steps are found at job level: job J1 leads to job J2 when some pack made
by J1 fed J2. Joining the paths over that (much smaller) job graph gives
the shortest job distance between any two jobs, and then

    depth(B from A) = 1 + distance(job A fed, job that made B)

with distance 0 when A fed the very job that made B. Each pack has one input
and one output job, so every (pack, ancestor) pair comes from exactly one job
pair and appears once, even when job links form cycles.

Each search round is checkpointed into the session's shared folder, so the
lineage stays short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .packs import purchased_packs


def job_edges(products: DataFrame) -> DataFrame:
    """``(src_job, dst_job)``: a pack made by ``src_job`` fed ``dst_job``."""
    return (products.filter(F.col("processing_work_id_out").isNotNull()
                            & F.col("processing_work_id_in").isNotNull())
            .select(F.col("processing_work_id_out").alias("src_job"),
                    F.col("processing_work_id_in").alias("dst_job"))
            .distinct())


def job_distances(products: DataFrame) -> DataFrame:
    """Shortest job-graph distance ``(src_job, dst_job, distance)`` for every
    reachable pair, including distance 0 from each feeding job to itself.

    Each round joins the paths found so far with themselves, which doubles their
    length; it ends when a round neither adds nor shortens a path."""
    shared_dir(products.sparkSession)
    edges = job_edges(products).checkpoint()
    feeding = (products.filter(F.col("processing_work_id_in").isNotNull())
               .select(F.col("processing_work_id_in").alias("src_job")).distinct())
    jobs = feeding.union(edges.select("src_job")).union(edges.select("dst_job")).distinct()
    steps = edges.filter("src_job != dst_job").withColumn("distance", F.lit(1))
    paths = jobs.select("src_job", F.col("src_job").alias("dst_job"), F.lit(0).alias("distance")).union(steps).checkpoint()
    size = None
    while True:
        onward = paths.select(F.col("src_job").alias("dst_job"), F.col("dst_job").alias("_end"),
                              F.col("distance").alias("_more"))
        found = (paths.join(onward, "dst_job")
                 .groupBy("src_job", F.col("_end").alias("dst_job"))
                 .agg(F.min(F.col("distance") + F.col("_more")).alias("distance")).checkpoint())
        measured = found.agg(F.count(F.lit(1)), F.sum("distance")).first()
        if measured == size:
            return found.join(feeding, "src_job", "left_semi")
        paths, size = found, measured


def material_lineage(products: DataFrame) -> DataFrame:
    """Every (product, ancestor) pair linked by one or more direct steps, with
    the shortest chain length and whether the ancestor is a purchased pack."""
    distances = job_distances(products)
    made = (products.filter(F.col("processing_work_id_out").isNotNull())
            .select(F.col("id").alias("product_id"), F.col("processing_work_id_out").alias("_made_by")))
    purchased = purchased_packs(products).select(F.col("id").alias("_pid"), F.lit(True).alias("_p"))
    fed = (products.filter(F.col("processing_work_id_in").isNotNull())
           .select(F.col("id").alias("ancestor_id"), F.col("processing_work_id_in").alias("_fed")))
    fed = (fed.join(purchased, F.col("ancestor_id") == F.col("_pid"), "left")
           .select("ancestor_id", "_fed", F.coalesce("_p", F.lit(False)).alias("ancestor_purchased")))
    pairs = (made.join(distances, F.col("_made_by") == F.col("dst_job"), "inner")
             .join(fed, F.col("src_job") == F.col("_fed"), "inner")
             .filter(F.col("product_id") != F.col("ancestor_id")))
    return pairs.select("product_id", "ancestor_id", (F.col("distance") + 1).cast("int").alias("depth"),
                        "ancestor_purchased")


def lineage_origin_suppliers(products: DataFrame, lineage: DataFrame, deliveries: DataFrame,
                             goods: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per produced pack: deepest chain, purchased ancestors, their distinct
    suppliers (through order line, goods row and contract) and their m³."""
    supplier_of = (deliveries.select(F.col("id").alias("_line"), F.col("contract_goods_id").alias("_g"))
                   .join(goods.select(F.col("id").alias("_gid"), F.col("contract_id").alias("_c")),
                         F.col("_g") == F.col("_gid"), "inner")
                   .join(contracts.select(F.col("id").alias("_cid"),
                                          F.col("account_id_supplier").alias("_supplier")),
                         F.col("_c") == F.col("_cid"), "inner")
                   .select("_line", "_supplier"))
    ancestors = (products.select(F.col("id").alias("_aid"), F.col("volume").alias("_vol"),
                                 F.col("purchase_contract_row_id").alias("_aline"))
                 .join(supplier_of, F.col("_aline") == F.col("_line"), "left"))
    rows = lineage.join(ancestors, F.col("ancestor_id") == F.col("_aid"), "left")
    bought = F.col("ancestor_purchased")
    agg = (rows.groupBy(F.col("product_id").alias("_product"))
           .agg(F.max("depth").alias("max_depth"),
                F.count(F.when(bought, 1)).alias("purchased_ancestors"),
                F.count_distinct(F.when(bought, F.col("_supplier"))).alias("suppliers"),
                F.sum(F.when(bought, F.col("_vol"))).alias("ancestor_m3")))
    produced = products.filter(F.col("processing_work_id_out").isNotNull()).select(
        F.col("id").alias("product_id"))
    out = produced.join(agg, F.col("product_id") == F.col("_product"), "left")
    return out.select("product_id", F.col("max_depth").cast("int").alias("max_depth"),
                      F.coalesce("purchased_ancestors", F.lit(0)).cast("bigint").alias("purchased_ancestors"),
                      F.coalesce("suppliers", F.lit(0)).cast("bigint").alias("suppliers"),
                      F.col("ancestor_m3").cast("decimal(28,4)").alias("ancestor_m3"))
