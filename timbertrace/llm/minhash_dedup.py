"""Groups of near-duplicate texts, by MinHash with one permutation.

A text is the set of its word shingles. One hash of each shingle deals it to a bin and is its
value there; the least value of each bin is the signature, and an empty bin borrows from another
by a fixed sequence of probes (optimal densification). Bands of the signature are bucket keys.

Equal sets are one class from the start, so copies cost nothing more. In each bucket the classes
are compared with one centre only, a star instead of all pairs, and every candidate is confirmed
on the full sets. Shingles that no other candidate has bound how alike two sets can be, which rules
out most pairs of strongly edited copies before that. Two members of a bucket that both stand apart from its centre can still be
alike, so further stars follow with other centres, and at last the pairs of those that are still
unconnected. Pairs within one component are never compared. Before those last pairs are formed, an
odd sketch (which of 512 cells hold an odd number of shingles) gives a lower bound of how many
shingles only one of two sets has; it rules out pairs that cannot be alike and no others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timbertrace.llm.components import apart_from_largest, components
from timbertrace.llm.shared_files import write_once
from timbertrace.llm.text_arrays import hashed_words, mix, text_blocks


SKETCH_LONGS = 8


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as alike, and how candidates are sought."""

    shingle: int = 5  # words
    percent: int = 80  # of the union of two sets that they share
    bands: int = 28
    rows: int = 5
    stars: int = 2

    def probes(self) -> int:
        return self.bands * self.rows


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted, distinct hashes of a text's shingles; a text of fewer words is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    sums = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        sums = mix(sums + words[k : len(words) - size + 1 + k])
    return np.unique(sums)


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The least hash of each bin; empty bins take that of the first filled bin of their probes."""
    at = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    values, filled = np.zeros(bins, dtype=np.uint64), np.zeros(bins, dtype=bool)
    values[at[first]], filled[at[first]] = shingles[first], True
    empty, attempt = np.flatnonzero(~filled), 1
    while len(empty):
        probe = (mix(empty.astype(np.uint64) * np.uint64(0x10001) + np.uint64(attempt << 40)) % np.uint64(bins)).astype(np.int64)
        hit = filled[probe]
        values[empty[hit]] = values[probe[hit]]
        empty, attempt = empty[~hit], attempt + 1
    return values


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for each cell that an odd number of shingles fall into, as SKETCH_LONGS longs."""
    cells = SKETCH_LONGS * 64
    at = (mix(shingles) % np.uint64(cells)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=cells) & 1).astype(np.uint8)).view(np.int64)


def _signed(documents: DataFrame, key: str, text: str, rule: NearDuplicates) -> DataFrame:
    """n_shingles, two sums that are equal for equal sets, and the bucket keys of each text."""
    factors = mix(np.arange(1, rule.rows + 1, dtype=np.uint64)) | np.uint64(1)
    numbers = np.arange(rule.bands, dtype=np.uint64)

    def signed(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                words, firsts = hashed_words(data, offsets)
                sizes, sums, mixed, keys = [], [], [], []
                for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
                    found = shingle_set(words[a:b], rule.shingle)
                    sizes.append(len(found))
                    sums.append(int(found.sum()) - (1 << 63))
                    mixed.append(int(mix(found).sum()) - (1 << 63))
                    if len(found):
                        bands = signature(found, rule.probes()).reshape(rule.bands, rule.rows)
                        keys.append(mix((bands * factors).sum(axis=1, dtype=np.uint64) + numbers).view(np.int64))
                    else:
                        keys.append(np.zeros(0, dtype=np.int64))
                ends = np.append(0, np.cumsum([len(k) for k in keys])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixed, pa.int64()), lists],
                    ["id", "n", "sum", "mixed", "keys"])

    texts = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.mapInArrow(signed, "id long, n long, sum long, mixed long, keys array<long>")


def _sets(documents: DataFrame, key: str, text: str, rule: NearDuplicates) -> DataFrame:
    """The full shingle set of each text, and its odd sketch."""

    def sets(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                words, firsts = hashed_words(data, offsets)
                found = [shingle_set(words[a:b], rule.shingle) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
                ends = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
                starts = np.arange(len(found) + 1, dtype=np.int32) * SKETCH_LONGS
                sketches = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate([odd_sketch(f) for f in found])))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found)), shingles, sketches], ["id", "shingles", "sketch"])

    texts = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.mapInArrow(sets, "id long, shingles array<long>, sketch array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: NearDuplicates) -> DataFrame:
    """The pairs (a, b) whose full sets are alike."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    met = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return met.where(100 * shared >= rule.percent * union).select("a", "b")


def near_duplicates(spark: SparkSession, documents: DataFrame, rule: NearDuplicates = NearDuplicates(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: key, n_shingles, component_id (the smallest key that links lead
    to) and kept, which is true for that one.

    Keys are distinct whole numbers. A text that is null or has no word is linked with nothing.
    """
    signed = write_once(spark, _signed(documents, key, text, rule), "signatures")
    same = ["n", "sum", "mixed"]
    classes = write_once(spark, signed.where("n > 0").groupBy(*same).agg(F.min(F.struct("id", "keys")).alias("first")).select(*same, "first.*"), "classes")
    rows = classes.select("id", "n", F.explode("keys").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket")
    rows = write_once(spark, rows.join(shared, "bucket"), "buckets")
    wanted = rows.select(F.col("id").alias(key)).distinct()
    sets = write_once(spark, _sets(documents.join(wanted, key, "left_semi"), key, text, rule), "shingles")

    owners = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("sets"), F.min("id").alias("id"))
    alone = owners.where("sets = 1").groupBy("id").agg(F.count("*").alias("alone"))
    rows = write_once(spark, rows.join(alone, "id", "left").select("bucket", "id", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common")), "buckets")

    tried = spark.createDataFrame([], "a long, b long")
    found = spark.createDataFrame([], "node long, component long")
    for star in range(rule.stars + 1):
        placed = rows.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        # The first centre is the member with the fewest shingles of its own: the copy least edited.
        order = F.struct(F.col("n") - F.col("common"), "id") if star == 0 else F.xxhash64(F.col("id"), F.lit(star))
        open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct(order, "id", "n", "common", "component")).alias("centre")).where("low != high")
        placed = write_once(spark, placed.join(open_buckets.select("bucket", "centre"), "bucket"), "open")
        if placed.isEmpty():
            break
        if star < rule.stars:
            met = placed.select("id", "n", "common", "component", F.col("centre.id").alias("id2"), F.col("centre.n").alias("n2"), F.col("centre.common").alias("common2"), F.col("centre.component").alias("component2"))
            met = met.where(_may_be_alike(rule) & (F.col("component") != F.col("component2")))
        else:
            placed = write_once(spark, placed.drop("centre").join(sets.select("id", "sketch"), "id"), "sketched")
            columns = ["id", "n", "common", "component", "sketch"]
            others = apart_from_largest(placed, "bucket").select("bucket", *[F.col(c).alias(f"{c}2") for c in columns])
            met = placed.join(others, (placed["bucket"] == others["bucket"]) & (F.col("component") != F.col("component2")) & _may_be_alike(rule) & _sketches_allow(rule))
        pairs = met.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
        pairs = write_once(spark, pairs, "pairs")
        tried = tried.union(pairs)
        confirmed = write_once(spark, _confirmed(pairs, sets, rule), "confirmed")
        if confirmed.isEmpty():
            continue
        found = write_once(spark, components(spark, found.union(confirmed).toDF("a", "b")), "components")
    joined = signed.drop("keys").join(classes.select(*same, F.col("id").alias("node")), same, "left").join(found, "node", "left")
    component = F.coalesce("component", "node", "id")
    return joined.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _may_be_alike(rule: NearDuplicates) -> Column:
    """Whether two sets can be alike if they share all that either has in common with any other."""
    shared = F.least("common", "common2")
    return 100 * shared >= rule.percent * (F.col("n") + F.col("n2") - shared)


def _sketches_allow(rule: NearDuplicates) -> Column:
    """Whether two sets can be alike by the number of shingles that at least one of them lacks."""
    apart = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch2")[i])) for i in range(SKETCH_LONGS))
    return (100 + rule.percent) * apart <= (100 - rule.percent) * (F.col("n") + F.col("n2"))
