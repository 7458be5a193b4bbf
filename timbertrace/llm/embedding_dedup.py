"""Groups of near-duplicate vectors, by sorted projection passes.

In each pass a vector's key is the string of its signs along random directions. The distinct
vectors are sorted by label and key, and each is compared with a bounded number of its
followers; like vectors differ in few signs and so stand close together in one pass or another.
The pairs found are united into components, and passes along new directions follow until several in
a row join no components: the closer a label's vectors lie, the more passes it takes. Inside a component, which may be wider
than any window, the links of each vector are then counted in full, block against block.

Cosines are taken in double precision. A vector that is null or zero, or holds a null, an infinite
or undefined number, is linked with nothing, as is one without a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbertrace.llm.components import components
from timbertrace.llm.shared_files import write_once

PASSES = 6  # at a time; the search ends when so many in a row join no more groups
SIGNS = 48
WINDOW = 48
BLOCK = 4096  # vectors that one task compares with their followers
GROUP_BLOCK = 1024


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one width as the rows of a matrix, scaled to length 1."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(classes: DataFrame, turns: int) -> DataFrame:
    """A row for each vector and pass, with the vector's key in that pass; `turns` passes went before."""

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, same in frame.groupby(frame["vector"].map(len)):
                planes = np.random.default_rng([width, turns]).normal(size=(width, PASSES * SIGNS))
                signs = (unit(same["vector"]) @ planes > 0).reshape(len(same), PASSES, SIGNS)
                keys = signs @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))
                for number in range(PASSES):
                    yield same.assign(turn=number, key=keys[:, number])

    return classes.select("id", "label", "vector").mapInPandas(keyed, "id long, label long, vector array<double>, turn int, key long")


def _windows(spark: SparkSession, keyed: DataFrame, least: float) -> DataFrame:
    """The pairs of like vectors that stand within a window of each other in one of the passes."""
    order = ["turn", "label", F.size("vector"), "key", "id"]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = write_once(spark, ranged.withColumn("place", F.monotonically_increasing_id()), "sorted-vectors")
    part = F.shiftright("place", 33).alias("part")
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy(part).count().collect())  # a row for each partition
    first, total = [], 0
    for number, size in sizes:
        first.append((number, total))
        total += size
    starts = spark.createDataFrame(first, "part long, first long")
    place = F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)
    rows = placed.withColumn("part", part).join(starts, "part").withColumn("place", place)
    # The first vectors of a block also follow the last ones of the block before.
    block = F.floor(F.col("place") / BLOCK)
    lead = F.when((F.col("place") % BLOCK < WINDOW) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    rows = rows.select("id", "label", "vector", "turn", "place", F.explode(lead).alias("block"))

    def compared(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place")
        found = []
        for _, same in frame.groupby([frame["turn"], frame["label"], frame["vector"].map(len)], sort=False):
            vectors, ids = unit(same["vector"]), same["id"].to_numpy()
            for step in range(1, min(WINDOW, len(same) - 1) + 1):
                near = np.flatnonzero(np.einsum("ij,ij->i", vectors[:-step], vectors[step:]) >= least)
                found.append(np.stack([ids[near], ids[near + step]], axis=1))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64)
        return pd.DataFrame({"a": pairs.min(axis=1), "b": pairs.max(axis=1)}).drop_duplicates() if len(pairs) else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return rows.groupBy("block").applyInPandas(compared, "a long, b long").distinct()


def _components(spark: SparkSession, classes: DataFrame, least: float) -> DataFrame:
    """The groups of vectors that are linked, as node and component."""
    found, turns = spark.createDataFrame([], "node long, component long"), 0
    while True:
        pairs = _windows(spark, _keys(classes, turns), least)
        for end in ("a", "b"):
            pairs = pairs.join(found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
        joining = pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
        joining = write_once(spark, joining, "vector-pairs")
        if joining.isEmpty():
            return found
        found = write_once(spark, components(spark, found.toDF("a", "b").union(joining)), "components")
        turns += PASSES


def _counted(spark: SparkSession, members: DataFrame, least: float) -> DataFrame:
    """The number of vectors linked with each member of a component; members stand for `copies` equal ones."""
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / GROUP_BLOCK).cast("int")
    dealt = members.join(sizes, "component").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Block i meets block j in the task (i, j), i <= j.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("component", "id", "vector", "copies", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        vectors, copies = unit(frame["vector"]), frame["copies"].to_numpy()
        own, i, j = frame["own"].to_numpy(), frame["i"].iloc[0], frame["j"].iloc[0]
        links = np.zeros(len(frame), dtype=np.int64)
        for start in range(0, len(frame), 256):
            near = vectors[start : start + 256] @ vectors.T >= least
            near[np.arange(len(near)), start + np.arange(len(near))] = False
            if i != j:
                near &= own[start : start + 256, None] != own
            links[start : start + 256] = near @ copies
        return pd.DataFrame({"id": frame["id"], "links": links})

    # Small components share tasks by the shuffle's partitions; each group is one pair of blocks.
    return met.groupBy("component", "i", "j").applyInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicates(spark: SparkSession, vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row for each vector: key, n_links, component_id (the smallest key that links lead to)
    and kept, which is true for that one. Only vectors of one label are compared."""
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), numbers.alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("sound", F.coalesce(sound & F.col("label").isNotNull(), F.lit(False)))
    good = rows.where("sound").withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    classes = write_once(spark, good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    found = _components(spark, classes, least)
    members = classes.join(found.withColumnRenamed("node", "id"), "id")
    links = write_once(spark, _counted(spark, members, least), "vector-links")
    classes = classes.join(found.withColumnRenamed("node", "id"), "id", "left").join(links, "id", "left")
    classes = classes.select("label", "vector", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    joined = good.join(classes, ["label", "vector"], "left").select("id", F.coalesce("component", "id").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    every = joined.union(rows.where("not sound").select("id", "id", F.lit(0).cast("long")))
    return every.select(F.col("id").alias(key), F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
