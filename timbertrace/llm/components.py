"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbertrace.llm.shared_files import discard, write_once


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as node and component.

    links holds two columns of node numbers, a and b, in any order; repeats, nulls and links to
    oneself do no harm. In each round every node hands its smallest neighbour to all the others,
    until only stars around the smallest nodes are left. The rounds grow with the logarithm of
    the longest path; each is stored in the shared folder.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = write_once(spark, edges, "links")
    while True:
        for both in (True, False):  # towards larger neighbours, then towards smaller ones
            seen = edges.union(edges.select("b", "a")) if both else edges
            least = seen.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
            met = seen.join(least, "a")
            if both:
                moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            else:
                moved = met.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
            edges, done = write_once(spark, moved.where("a != b").distinct(), "links"), edges
            discard(spark, done)
        roles = edges.select(F.col("a").alias("node")).union(edges.select("b").distinct())
        if roles.groupBy("node").count().where("count > 1").isEmpty():  # only stars are left
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def apart_from_largest(members: DataFrame, bucket: str) -> DataFrame:
    """The members that are not in their bucket's largest component.

    Compared with all members, they yield every pair of a bucket that is not connected yet, and a
    large group that is already one component is never compared with itself.
    """
    sizes = members.groupBy(bucket, "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy(bucket).agg(F.max(F.struct("size", "component"))["component"].alias("largest"))
    return members.join(largest, bucket).where("component != largest").drop("largest")
