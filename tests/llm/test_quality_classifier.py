"""The quality classifier on held-out texts and odd rows. Texts written here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from timbertrace.llm import quality_classifier
from timbertrace.llm.text_arrays import text_blocks


def test_features_of_each_text_do_not_depend_on_its_neighbours():
    texts = ["ab", "", "Some words here", "中文", "x", "words here", " ", "to be or not to be"]
    _, data, offsets = next(text_blocks(pa.array(texts)))
    together = quality_classifier.features(data, offsets)
    for i, text in enumerate(texts):
        size, words = len(text.encode()), len(text.split())
        sizes = [words, max(words - 1, 0), max(words - 2, 0), max(size - 2, 0), max(size - 3, 0)]
        alone = quality_classifier.features(*next(text_blocks(pa.array([text])))[1:])
        own = [buckets[firsts[i] : firsts[i + 1]].tolist() for buckets, firsts in together]
        assert own == [buckets.tolist() for buckets, _ in alone] and list(map(len, own)) == sizes


def test_held_out_texts_are_rated_right(spark, data_dir):
    docs, labels = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet"), spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = quality_classifier.train(docs, labels.where("doc_id % 3 != 0"))
    rated = quality_classifier.score(docs.drop("quality"), model).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    good, bad = rated[rated.quality == 1].score, rated[rated.quality == 0].score
    assert np.mean(good.to_numpy()[:, None] > bad.to_numpy()) > 0.98
    assert (good >= 0.3).mean() > 0.98 and (bad < 0.3).mean() > 0.9


def test_odd_rows_have_scores_that_do_not_depend_on_partitions(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["plain", "words", "stand", "here"] if i % 2 else ["$$%%", "BUY!!", "||"], k=30))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "long text " * 300_000), (104, "plain words"), (104, "plain words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit("x"), "good": F.lit(1)})
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(100, 1), (7, None), (500, 0), (None, 1)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    one, many = [sorted((r["doc_id"], r["score"]) for r in quality_classifier.score(docs.repartition(n), model).collect()) for n in (1, 7)]
    assert one == many and len(one) == len(rows) and all(0 <= s <= 1 for _, s in one)
    assert all((s > 0.5) == (i % 2 == 1) for i, s in one if i < 80)


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for rows, low, high in (([], 0.5, 0.5), ([(1, 1)], 0.9, 1), ([(1, 0)], 0, 0.1)):
        model = quality_classifier.train(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert all(low <= r["score"] <= high for r in quality_classifier.score(docs, model).collect())
    assert quality_classifier.score(docs.limit(0), model).isEmpty()
