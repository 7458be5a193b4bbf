"""Quality of whole texts by counted rules and by likeness to trusted texts.

The words and word pairs of a text are hashed into a fixed number of buckets. Two multinomials
over the buckets are counted, one from the trusted texts and one from the whole corpus; a text's
score is the mean logarithm of their ratio over its words and pairs, so that its length does not
matter. The texts below a fixed share of the trusted texts' own scores are rejected. All of it
is made of DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timbertrace.llm.shared_files import discard, settings, write_once

BLANK = "[ \\t-\\r]+"
BUCKETS = 1 << 14
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # words in repeated windows, of a hundred
TRUSTED_SHARE = 0.002  # of the trusted texts that the threshold may reject
# A Bloom filter of the trusted keys, so that few other texts are moved to be joined with them.
FILTERED = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}
# Texts are rated where they lie, so that a number is moved to be joined and not the text.
RATED_FIRST = {"spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.PushDownLeftSemiAntiJoin"}


def words_of(text: Column) -> Column:
    """The runs of signs other than space and code points 9 to 13; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK), "")


def _pairs(values: Column, distance: int) -> Column:
    """A hash of each element and the one `distance` after it, for as many as there are."""
    later = F.slice(values, distance + 1, F.greatest(F.size(values), F.lit(1)))
    return F.slice(F.zip_with(values, later, lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(values) - distance, F.lit(0)))


def with_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use, and the hashes of the words as _hashes.

    n_words; word_chars: their signs; n_symbols: signs of #*$%&|<>; n_dup_lines: lines that hold
    a word and equal an earlier line; n_repeat_words: words in runs of eight that the text has
    twice or more. All are 0 for a text that is null or has no word.
    """
    content = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    frame = documents.withColumn("_words", words_of(F.col(text))).withColumn("_lines", lines)
    frame = frame.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(content, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    # Each step reads the column before it more than once, so that Spark computes it once.
    frame = frame.withColumn("_two", _pairs(F.col("_hashes"), 1))
    frame = frame.withColumn("_four", _pairs(F.col("_two"), 2))
    frame = frame.withColumn("_eight", _pairs(F.col("_four"), 4))
    repeats = F.size(F.array_distinct("_eight")) < F.size("_eight")
    placed = F.array_sort(F.transform("_eight", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    frame = frame.withColumn("_placed", F.when(repeats, placed))
    after = F.slice("_placed", 2, F.greatest(F.size("_placed"), F.lit(1)))
    same = F.zip_with("_placed", after, lambda a, b: F.struct(a["i"].alias("i"), F.coalesce(a["h"] == b["h"], F.lit(False)).alias("next")))
    frame = frame.withColumn("_same", same)
    before = F.concat(F.array(F.lit(False)), F.transform("_same", lambda s: s["next"]))
    found = F.zip_with("_same", before, lambda s, last: F.when(s["next"] | last, s["i"]))
    places = F.array_sort(F.filter(found, lambda i: i.isNotNull()))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    covered = F.aggregate(places, start, lambda s, i: F.struct(i.alias("last"), (s["total"] + F.least(F.lit(WINDOW), i - s["last"])).alias("total")), lambda s: s["total"])
    return frame.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_four", "_eight", "_placed", "_same")


def base_failed() -> Column:
    """Whether the counts alone reject a text: too short, or made of repetitions."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _hashed(texts: DataFrame) -> DataFrame:
    """The hashes of the words of _text as _hashes, and those of their pairs as _two."""
    return texts.withColumn("_hashes", F.transform(words_of(F.col("_text")), lambda w: F.xxhash64(w))).withColumn("_two", _pairs(F.col("_hashes"), 1))


def _features() -> Column:
    """The buckets of the words and of the word pairs."""
    return F.transform(F.concat("_hashes", "_two"), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def _counted(texts: DataFrame) -> DataFrame:
    """How often each bucket occurs in texts with _hashes and _two: one row for each bucket at most.

    explode would have Spark compute the buckets twice, first to leave out texts without any.
    """
    return texts.select(F.explode_outer(_features()).alias("bucket")).groupBy("bucket").count()


def _as_array(counted: DataFrame) -> np.ndarray:
    """The counts of all buckets, plus one."""
    counts = np.ones(BUCKETS)
    for row in counted.where("bucket IS NOT NULL").collect():
        counts[row["bucket"]] += row["count"]
    return counts


@dataclass(frozen=True)
class LikenessModel:
    """The logarithm of each bucket's ratio, trusted to raw, and the least score to keep."""

    ratios: np.ndarray
    least: float


def _likeness(buckets: Column, ratios: np.ndarray) -> Column:
    """The mean ratio of a text's buckets; 0 without any."""
    table = F.lit(ratios)
    total = F.aggregate(buckets, F.lit(0.0), lambda s, b: s + F.get(table, b))
    return F.coalesce(total / F.nullif(F.size(buckets), F.lit(0)), F.lit(0.0))


def train(spark: SparkSession, documents: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id") -> LikenessModel:
    """Count both multinomials over all texts; trusted holds the keys of the texts to be like.

    Without a trusted text every likeness is 0 and none is rejected for it.
    """
    texts = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    keys = trusted.select(F.col(key).alias("_key"))
    raw = _as_array(_counted(_hashed(texts)))
    with settings(spark, FILTERED):
        counted = write_once(spark, _counted(_hashed(texts.join(keys, "_key", "left_semi"))), "trusted")  # frees the texts moved for it
    target = _as_array(counted)
    discard(spark, counted)
    if target.sum() == BUCKETS:
        return LikenessModel(np.zeros(BUCKETS), 0.0)
    ratios = np.log(target / target.sum()) - np.log(raw / raw.sum())
    buckets = _hashed(texts).select("_key", _features().alias("buckets"))
    rated = buckets.select("_key", _likeness(F.col("buckets"), ratios).alias("likeness"))
    with settings(spark, FILTERED | RATED_FIRST):
        least = rated.join(keys, "_key", "left_semi").agg(F.percentile_approx("likeness", TRUSTED_SHARE, 10000)).first()[0]
    return LikenessModel(ratios, float(least))


def judge(documents: DataFrame, model: LikenessModel, text: str = "text") -> DataFrame:
    """Add the counts, base_failed, likeness and kept to documents."""
    counted = with_counts(documents, text).withColumn("_buckets", _features())
    scored = counted.withColumn("likeness", _likeness(F.col("_buckets"), model.ratios)).drop("_hashes", "_two", "_buckets")
    return scored.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= model.least))
