"""Scores of texts under an interpolated modified Kneser-Ney bigram model.

Spark counts the n-grams of the whole training corpus. The finished model is a set of sorted
hash arrays in the shared folder, which the workers that score texts map into memory, so that
its pages are shared by all processes of a machine and read as needed.

Words are lower-cased (A-Z) runs of other bytes than white space; each text ends with one end
token and starts after a start mark, which is context only. All counts and discounts come from
the full corpus, and every bigram is stored. A bigram is known by 32 bits of each word's hash: in
a vocabulary of many millions, some rare words share their contexts' counts with another one.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbertrace.llm.shared_files import discard, map_array, new_folder, save_array, write_once
from timbertrace.llm.text_arrays import hashed_words, text_blocks

END = np.uint64(0x3C2F733E5EED0001)
START = np.uint64(0x3C733E005EED0002)
FILE_ROWS = 4_000_000
HELD_TOKENS = 8_000_000


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's end included, and each text's first token's number."""
    words, firsts = hashed_words(data, offsets)
    tokens = np.insert(words, firsts[1:], END)
    return tokens, firsts + np.arange(len(firsts))


def preceding(tokens: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The token before each token; the start mark before a text's first."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[firsts[:-1]] = START
    return before


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One 64-bit key of a bigram: 32 bits of each word's hash."""
    return (before & np.uint64(0xFFFFFFFF00000000)) | (tokens >> np.uint64(32))


def _counted(batches, keys_of):
    """Counts of keys, added up over some millions of tokens before they are shuffled."""
    held: list[np.ndarray] = []

    def counts():
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0)):
            held.append(keys_of(*token_stream(data, offsets)))
            if sum(map(len, held)) >= HELD_TOKENS:
                yield counts()
    if held:
        yield counts()


def _count_words(batches):
    return _counted(batches, lambda tokens, firsts: tokens)


def _count_pairs(batches):
    return _counted(batches, lambda tokens, firsts: pair_keys(preceding(tokens, firsts), tokens))


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and 3 or more, from the numbers of
    n-grams seen one to four times; 0.5, 1 and 1.5 where these are too few to tell."""
    if min(n1, n2, n3, n4) <= 0:
        return [0.5, 1.0, 1.5]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1)]


@dataclass(frozen=True)
class KneserNeyModel:
    """Where the model's arrays lie, and its constants. Small; the arrays stay in their files."""

    words: list  # (first hash, paths of hashes, counts, continuation probabilities, back-off weights, counts as context)
    pairs: list  # (first key, paths of keys, discounted counts)
    train_tokens: int
    vocabulary: int
    unseen: float  # the probability of an unknown word before any context
    start_weight: float
    texts: int  # the count of the start mark as context


def train(spark: SparkSession, documents: DataFrame, text: str = "text") -> KneserNeyModel:
    """Count all texts' n-grams in Spark and write the model's arrays to the shared folder."""
    texts = documents.select(F.coalesce(text, F.lit("")).alias("text"))
    words = write_once(spark, texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "lm-words")
    pairs = write_once(spark, texts.mapInArrow(_count_pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "lm-pairs")
    word, context = F.col("key").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("key", 32)
    by_word = write_once(spark, pairs.groupBy(word.alias("word")).agg(F.count("*").alias("kinds")), "lm-continuations")

    few = lambda column: [F.count_if(F.col(column) == k) for k in (1, 2, 3, 4)]
    d = discounts(*pairs.agg(*few("n")).first())
    low = by_word.agg(*few("kinds"), F.coalesce(F.sum("kinds"), F.lit(0)), F.count("*")).first()
    e, kinds, codes = discounts(*low[:4]), max(low[4], 1), low[5]
    train_tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    freed = (e[0] * low[0] + e[1] * low[1] + e[2] * (codes - low[0] - low[1])) / kinds if codes else 1.0
    unseen = freed / (vocabulary + 1)

    def less(column: str, by: list[float]):
        n = F.col(column)
        return n - F.when(n == 1, by[0]).when(n == 2, by[1]).otherwise(by[2])

    by_context = pairs.groupBy(context.alias("context")).agg(F.sum(less("n", d)).alias("mass"))
    totals = words.groupBy(context.alias("context")).agg(F.sum("n").alias("total"))
    texts_seen = words.where(F.col("key") == int(END.view(np.int64))).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    start = int(START >> np.uint64(32))
    totals = totals.union(spark.range(1).select(F.lit(start).cast("long"), F.lit(texts_seen).cast("long")))
    contexts = write_once(spark, totals.join(by_context, "context", "left").select("context", "total", (1 - F.coalesce(F.try_divide("mass", "total"), F.lit(0.0))).alias("weight")), "lm-contexts")
    start_weight = next((r[0] for r in contexts.where(F.col("context") == start).select("weight").collect()), 1.0)

    full = words.withColumn("word", context).join(by_word, "word").join(contexts.withColumnRenamed("context", "word"), "word")
    full = full.select("key", "n", (less("kinds", e) / kinds + unseen).cast("float").alias("p"), F.col("weight").cast("float"), "total")
    folder = new_folder(spark, "lm-model")
    model = KneserNeyModel(
        words=_sorted_arrays(spark, full, folder, vocabulary),
        pairs=_sorted_arrays(spark, pairs.select("key", less("n", d).cast("float").alias("mass")), folder, int(low[4])),
        train_tokens=train_tokens, vocabulary=vocabulary, unseen=unseen, start_weight=start_weight, texts=texts_seen,
    )
    discard(spark, words, pairs, by_word, contexts)
    return model


def _sorted_arrays(spark: SparkSession, frame: DataFrame, folder: str, rows: int) -> list:
    """Write a frame's columns as arrays sorted by key, in files of bounded size; list the files."""
    names = frame.columns

    def save(batches):
        parts = list(batches)
        if sum(len(b) for b in parts):
            columns = pa.Table.from_batches(parts).combine_chunks()
            keys = columns["key"].to_numpy() ^ np.int64(-(1 << 63))  # unsigned order, as the range was dealt
            keys = keys.view(np.uint64)
            order = np.argsort(keys)
            paths = [save_array(folder, "key", keys[order]), *(save_array(folder, n, columns[n].to_numpy()[order]) for n in names[1:])]
            yield pa.RecordBatch.from_arrays([pa.array([int(keys[order[0]]) - (1 << 63)]), pa.array([json.dumps(paths)])], ["first", "paths"])

    dealt = frame.repartitionByRange(max(1, -(-rows // FILE_ROWS)), "key")
    listed = write_once(spark, dealt.mapInArrow(save, "first long, paths string"), "lm-files")
    files = sorted((r["first"] + (1 << 63), json.loads(r["paths"])) for r in listed.collect())
    discard(spark, listed)
    return files


def find(files: list, dtypes: list[str], wanted: np.ndarray, missing: list[float]) -> list[np.ndarray]:
    """Values of sorted, distinct keys from sorted arrays; `missing` where a key isn't there."""
    wanted = wanted ^ np.uint64(1 << 63)
    order = np.argsort(wanted)
    found = [np.full(len(wanted), m, dtype=t) for m, t in zip(missing, dtypes)]
    cuts = np.append(np.searchsorted(wanted[order], np.array([f for f, _ in files], dtype=np.uint64)), len(wanted))
    for (_, paths), low, high in zip(files, cuts[:-1], cuts[1:]):
        if low < high:
            rows = order[low:high]
            keys = map_array(paths[0], "uint64")
            at = np.minimum(np.searchsorted(keys, wanted[rows]), len(keys) - 1)
            hit = keys[at] == wanted[rows]
            for values, path, dtype in zip(found, paths[1:], dtypes):
                values[rows[hit]] = map_array(path, dtype)[at[hit]]
    return found


def score(documents: DataFrame, model: KneserNeyModel, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, base_score and score to documents.

    score is the model's log10 probability of the whole text with its end token, base_score
    that of a unigram model with one added to each count; perplexity is
    10 ** (-score / n_tokens). A null text is an empty one and has its end token only.
    """
    base = model.train_tokens + model.vocabulary + 1

    def scored(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = []
            for _, data, offsets in text_blocks(batch.column(0)):
                tokens, firsts = token_stream(data, offsets)
                known, at = np.unique(tokens, return_inverse=True)
                count, p, weight, total = find(model.words, ["int64", "float32", "float32", "int64"], known, [0, model.unseen, 1, 1])
                before, out_of = np.empty(len(tokens)), np.empty(len(tokens))
                before[1:], out_of[1:] = weight[at[:-1]], total[at[:-1]]
                before[firsts[:-1]], out_of[firsts[:-1]] = model.start_weight, max(model.texts, 1)
                pairs, pair_at = np.unique(pair_keys(preceding(tokens, firsts), tokens), return_inverse=True)
                seen = find(model.pairs, ["float32"], pairs, [0])[0][pair_at]
                full = np.log10(np.maximum(seen / out_of + before * p[at].astype(float), 1e-300))
                plain = np.log10((count + 1) / base)[at]
                rows.append((np.diff(firsts), *(np.add.reduceat(x, firsts[:-1]) for x in ((count > 0)[at].astype(np.int64), plain, full))))
            done = [pa.array(np.concatenate(c)) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *done], [*batch.schema.names[1:], "n_tokens", "n_known", "base_score", "score"])

    others = [c for c in documents.columns if c not in (text, "n_tokens", "n_known", "base_score", "score")]
    schema = documents.select(*others).schema.add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    return documents.select(F.coalesce(text, F.lit("")).alias("_text"), *others).mapInArrow(scored, schema)
