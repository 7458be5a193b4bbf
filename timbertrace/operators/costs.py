"""Material cost of produced packs, passed on from job to job.

A production job costs what the packs that fed it cost. Its cost is shared out over the packs it made
by their volume, and these may feed other jobs. Costs therefore travel along the graph of jobs, which
is far smaller than the table of packs: each round passes on the costs of all jobs whose inputs are
settled, so there are as many rounds as the longest chain has jobs. Jobs that take in their own packs
over any chain are never settled, nor are the jobs after them.

The tables of jobs are joined by sorting. A broadcast would collect them on the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def _packs(products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Packs that fed a job or were made by one. ``cost`` is set for purchased packs with a priced line."""
    bought = F.col("purchase_contract_row_id").isNotNull() | F.col("purchase_waybill_id").isNotNull()
    packs = products.select(
        F.col("id").alias("product_id"), F.col("processing_work_id_in").alias("used_by"),
        F.when(~bought, F.col("processing_work_id_out")).alias("made_by"), F.col("volume").cast("double").alias("volume"),
        F.when(bought, F.col("purchase_contract_row_id")).alias("line"))
    packs = packs.filter(F.col("used_by").isNotNull() | F.col("made_by").isNotNull())
    prices = deliveries.select(F.col("id").alias("_line"), F.col("price_m3").cast("double").alias("_price"))
    priced = (packs.filter(F.col("line").isNotNull()).join(prices.hint("merge"), F.col("line") == F.col("_line"), "left")
              .select(*packs.columns, (F.col("volume") * F.col("_price")).alias("cost")))
    return priced.unionByName(packs.filter(F.col("line").isNull()).withColumn("cost", F.lit(None).cast("double")))


def _links(packs: DataFrame, totals: DataFrame) -> DataFrame:
    """``(source, target)`` for jobs whose packs fed another one, with the share of the source's cost that
    goes over, and whether that holds for all of these packs."""
    links = (packs.filter(F.col("made_by").isNotNull() & F.col("used_by").isNotNull())
             .groupBy(F.col("made_by").alias("source"), F.col("used_by").alias("target"))
             .agg(F.sum("volume").alias("_volume"), (F.count("volume") == F.count(F.lit(1))).alias("_measured")))
    return (links.join(totals.hint("merge"), F.col("source") == F.col("made_by"), "left")
            .select("source", "target", F.when(F.col("total") != 0, F.col("_volume") / F.col("total")).alias("share"),
                    (F.col("_measured") & F.coalesce(F.col("total") != 0, F.lit(False))).alias("measured")))


def job_costs(packs: DataFrame, links: DataFrame) -> DataFrame:
    """``(job, cost, complete)`` per job: the known costs of its inputs added up, NULL if there are none
    or if the job depends on itself; complete if no cost before it is unknown."""
    own = (packs.filter(F.col("used_by").isNotNull()).groupBy(F.col("used_by").alias("job"))
           .agg(F.sum("cost").alias("cost"), (F.count_if(F.col("cost").isNull() & F.col("made_by").isNull()) == 0).alias("complete")))
    waiting = links.groupBy(F.col("target").alias("job")).agg(F.count(F.lit(1)).alias("waiting"))
    makers = packs.filter(F.col("made_by").isNotNull()).select(F.col("made_by").alias("job")).distinct()
    jobs = (own.join(makers.hint("merge"), "job", "full").join(waiting.hint("merge"), "job", "left")
            .select("job", "cost", F.coalesce("complete", F.lit(True)).alias("complete"),
                    F.coalesce("waiting", F.lit(0)).alias("waiting"), F.lit(False).alias("passed_on")).checkpoint())
    while True:
        settled = jobs.filter((F.col("waiting") == 0) & ~F.col("passed_on"))
        if settled.isEmpty():
            break
        passed = (links.join(settled.select(F.col("job").alias("source"), "cost", "complete").hint("merge"), "source")
                  .groupBy(F.col("target").alias("job"))
                  .agg(F.count(F.lit(1)).alias("_links"), F.sum(F.col("share") * F.col("cost")).alias("_cost"),
                       F.min(F.col("complete") & F.col("measured") & F.col("cost").isNotNull()).alias("_complete")))
        more = F.coalesce(F.col("cost") + F.col("_cost"), "cost", "_cost")
        jobs = (jobs.join(passed.hint("merge"), "job", "left")
                .select("job", more.alias("cost"), (F.col("complete") & F.coalesce("_complete", F.lit(True))).alias("complete"),
                        (F.col("waiting") - F.coalesce("_links", F.lit(0))).alias("waiting"),
                        (F.col("waiting") == 0).alias("passed_on")).checkpoint())
    return jobs.select("job", F.when(F.col("waiting") == 0, F.col("cost")).alias("cost"),
                       (F.col("complete") & (F.col("waiting") == 0)).alias("complete"))


def produced_pack_cost(products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``product_id, job_id, cost, complete`` for every pack that a job made and nobody sold to us.

    ``cost`` is NULL if it is unknown, and ``complete`` tells whether every cost it rests on is known.
    """
    shared_dir(products.sparkSession)
    packs = _packs(products, deliveries).checkpoint()
    made = packs.filter(F.col("made_by").isNotNull())
    totals = made.groupBy("made_by").agg(F.sum("volume").alias("total"))
    jobs = job_costs(packs, _links(packs, totals).checkpoint())
    jobs = jobs.join(totals.hint("merge"), F.col("job") == F.col("made_by")).select("job", F.col("cost").alias("_job_cost"), F.col("complete").alias("_complete"), "total")
    cost = F.when(F.col("total") != 0, F.col("_job_cost") * F.col("volume") / F.col("total"))
    return (made.drop("cost").join(jobs.hint("merge"), F.col("made_by") == F.col("job")).withColumn("cost", cost)
            .select("product_id", F.col("made_by").alias("job_id"), "cost", (F.col("cost").isNotNull() & F.col("_complete")).alias("complete")))
