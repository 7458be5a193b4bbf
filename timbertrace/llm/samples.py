"""Bounded samples of large tables, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` rows, or all if there are no more: those with the least hashes of their key.

    The rows are chosen where they lie, so that no task sends more than its share to the driver.
    """
    total = frame.count()
    if total <= rows:
        return frame
    return frame.where(F.pmod(F.xxhash64(key), F.lit(1 << 32)) < int((1 << 32) * rows / total))


def hashed_sample_of_each(frame: DataFrame, key: str, group: str, rows: int) -> DataFrame:
    """About `rows` rows of each group, or all of a group that has no more."""
    totals = frame.groupBy(group).agg(F.count("*").alias("_total"))
    return frame.join(F.broadcast(totals), group).where(F.pmod(F.xxhash64(key), F.lit(1 << 32)) < (1 << 32) * (rows / F.col("_total"))).drop("_total")
