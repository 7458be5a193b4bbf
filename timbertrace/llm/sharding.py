"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents start evenly dealt. In each round a group of linked documents votes for the shard that
holds most of it, and its other members move there. The moves between shards are bounded by
quotas: what a shard takes in it gives back, first in members bound for elsewhere, then in
documents without a link, which may stand anywhere. The counts of the shards therefore never
change, and each move brings its group closer together, so the rounds come to an end.

A group larger than half a shard that fits into one starts whole, in a shard that no other such
group has. One larger than a shard is split into parts that each vote for themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from timbertrace.llm.shared_files import write_once

BUCKET_ROWS = 20_000


def numbered(frame: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Add rank: a gapless number from 0 within equal keys, in an order given by hashes of id.

    Each key's rows are numbered in many buckets at once, so that no task holds a whole key. The
    frame is read twice and should be stored.
    """
    dealt = frame.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    counts = dealt.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy("id"))
    return dealt.withColumn("_within", within).join(before, [*keys, "_bucket"]).withColumn("rank", F.col("_before") + F.col("_within") - 1).drop("_bucket", "_before", "_within")


def quotas(wanted: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of the wanted moves [from, to] are allowed, and the moves of free documents that
    make up for them: each shard's gains equal its losses."""
    allowed = wanted.copy()
    while True:
        over = allowed.sum(axis=0) - allowed.sum(axis=1) - free  # gains that a shard cannot give back
        full = int(over.argmax())
        if over[full] <= 0:
            break
        source = int(allowed[:, full].argmax())
        allowed[source, full] -= min(over[full], allowed[source, full])
    gain = allowed.sum(axis=0) - allowed.sum(axis=1)
    back = np.zeros_like(wanted)
    for source in np.flatnonzero(gain > 0):
        for target in np.flatnonzero(gain < 0):
            n = min(gain[source], -gain[target])
            back[source, target] = n
            gain[source] -= n
            gain[target] += n
    return allowed, back


def _spans(moves: np.ndarray) -> list[tuple[int, int, int, int]]:
    """For each shard the ranges of its documents' ranks that move: from, to, first, past the last."""
    return [(a, int(b), int(moves[a, :b].sum()), int(moves[a, : b + 1].sum())) for a in range(len(moves)) for b in np.flatnonzero(moves[a])]


def balanced_shards(spark: SparkSession, documents: DataFrame, shards: int) -> DataFrame:
    """One row for each document: id, shard, and slot, gapless from 0 within the shard.

    documents holds id, distinct whole numbers, and link: equal values link documents, a null
    links with nothing. The shards' counts differ by one at most.
    """
    documents = write_once(spark, documents.select("id", "link"), "linked")
    total = documents.count()
    buckets = max(16, total // BUCKET_ROWS)
    part_size = max(1, total // shards // 2)
    groups = documents.where("link is not null").groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.when(F.col("members") > total // shards, F.ceil(F.col("members") / part_size)).otherwise(1)
    part = F.pmod(F.xxhash64("id"), parts)
    # Documents without a link take no part in the joins on it, which would send them all to one task.
    alone = documents.where("link is null").select("id", F.lit(None).cast("long").alias("link"))
    linked = documents.where("link is not null").join(groups, "link", "left").select("id", F.when(F.col("members") > 1, F.xxhash64("link", part)).alias("link")).union(alone)
    large = groups.where((F.col("members") > part_size) & (F.col("members") <= total // shards)).orderBy(F.desc("members"), "link").limit(shards)
    large = large.select(F.xxhash64("link", F.lit(0).cast("long")).alias("link"), "members").collect()  # one for each shard at most
    homes = F.broadcast(spark.createDataFrame([(row["link"], i) for i, row in enumerate(large)], "link long, home int"))
    linked = write_once(spark, linked.join(homes, "link", "left").select("id", "link", F.coalesce("home", F.lit(-1)).alias("home")), "grouped")
    room = [total // shards + (i < total % shards) - (large[i]["members"] if i < len(large) else 0) for i in range(shards)]
    ends = F.array(*[F.lit(int(end)).cast("long") for end in np.cumsum(room)[:-1]]).cast("array<long>")
    ranked = numbered(linked, ["home"], buckets)
    dealt = F.size(F.filter(ends, lambda end: end <= ranked["rank"]))
    placed = write_once(spark, ranked.select("id", "link", F.when(F.col("home") >= 0, F.col("home")).otherwise(dealt).alias("shard")), "shards")
    while True:
        votes = placed.where("link is not null").groupBy("link", "shard").agg(F.count("*").alias("n"))
        chosen = votes.groupBy("link").agg(F.max(F.struct("n", F.xxhash64("link", "shard"), "shard"))["shard"].alias("target"))
        voted = placed.where("link is not null").join(chosen, "link").select("id", "link", "shard", "target")
        voted = write_once(spark, voted.union(placed.where("link is null").select("id", "link", "shard", F.lit(-1))), "votes")
        wanted, free = np.zeros((shards, shards), dtype=np.int64), np.zeros(shards, dtype=np.int64)
        for row in voted.where("shard != target").groupBy("shard", "target").count().collect():  # a row for each pair of shards
            if row["target"] < 0:
                free[row["shard"]] = row["count"]
            else:
                wanted[row["shard"], row["target"]] = row["count"]
        allowed, back = quotas(wanted, free)
        if not allowed.any():
            break
        moves = [(a, int(b), int(b), 0, int(allowed[a, b])) for a in range(shards) for b in np.flatnonzero(allowed[a])]
        moves += [(a, -1, b, first, past) for a, b, first, past in _spans(back)]
        table = F.broadcast(spark.createDataFrame(moves, "shard int, target int, to int, first long, past long"))  # under shards * shards * 2 rows
        ranked = numbered(voted, ["shard", "target"], buckets)
        moved = ranked.join(table, (ranked["shard"] == table["shard"]) & (ranked["target"] == table["target"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")), "left")
        placed = write_once(spark, moved.select("id", "link", F.coalesce("to", ranked["shard"]).alias("shard")), "shards")
    return numbered(placed, ["shard"], buckets).select("id", "shard", F.col("rank").alias("slot"))
