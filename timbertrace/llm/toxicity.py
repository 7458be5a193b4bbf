"""Toxicity of whole texts, learned from confirmed toxic examples and unlabelled text.

No text has to be confirmed as harmless. A linear classifier on the words that a text holds is
trained in numpy with the non-negative positive-unlabelled risk: the unlabelled texts count as
harmless, less the share that the toxic ones among them are expected to add. Where that
difference falls below zero, the classifier has begun to learn single texts by heart, and the
step is taken back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbertrace.llm.samples import hashed_sample

POSITIVES = 2500  # bounds of the texts that the model is fitted on, whatever the size of the corpus
UNLABELLED = 5000
LEAST_TEXTS = 10  # a word that fewer texts of the sample hold says nothing about others
STEPS = 200
RATE = 0.05
PENALTY = 1e-4  # on each word's weight, so that words without a say drop out
WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """The probability, from 0 to 1, that a text is toxic; an empty text has the bias alone."""
        total = self.bias + sum(map(self.weights.__getitem__, sorted(words(text) & self.weights.keys())))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(positive: list[str], unlabelled: list[str], prior: float, seed: int = 0) -> ToxicityModel:
    """Fit on toxic and unlabelled texts, of which a share of `prior` is toxic."""
    if not positive or not unlabelled:
        return ToxicityModel({}, -5.0)
    number: dict[str, int] = {}  # texts are held as numbers of words, which take a tenth of the memory of the words
    bags = [np.array([number.setdefault(w, len(number)) for w in words(t)], dtype=np.int32) for t in (*positive, *unlabelled)]
    row, column = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags]), np.concatenate(bags)
    held = np.bincount(column, minlength=len(number))
    place = {w: i for i, w in enumerate(sorted(w for w, n in number.items() if held[n] >= LEAST_TEXTS))}
    places = np.array([place.get(w, -1) for w in number], dtype=np.int64)
    known = held[column] >= LEAST_TEXTS
    row, column = row[known], places[column[known]]
    toxic = np.arange(len(bags)) < len(positive)
    share = np.where(toxic, prior / len(positive), 1 / len(unlabelled))
    weights, bias = np.zeros(len(place)), np.log(prior / (1 - prior))
    moments = [np.zeros(len(place) + 1) for _ in range(2)]
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], len(bags)) + bias, -30, 30)))
        as_negative = -np.log(1 - p + 1e-12)
        negative_risk = share[~toxic] @ as_negative[~toxic] - share[toxic] @ as_negative[toxic]
        slope = np.where(toxic, -share * p, share * p)  # of the harmless part of the risk
        slope = slope + np.where(toxic, share * (p - 1), 0) if negative_risk >= 0 else -slope
        gradient = np.append(np.bincount(column, slope[row], len(place)), slope.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        pace = RATE / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-5)
        change = pace * moments[0] / (1 - 0.9**step)
        weights, bias = weights - change[:-1], bias - change[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - PENALTY * pace[:-1], 0)
    return ToxicityModel({w: float(weights[i]) for w, i in place.items() if weights[i]}, float(bias))


def train(documents: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id") -> ToxicityModel:
    """Fit on bounded samples, chosen by a hash of the key, of the confirmed toxic and of all texts.

    The share of toxic texts comes from all labels. labels has one row or none for each key.
    """
    rated = labels.where(F.col(toxic).isNotNull()).agg(F.avg(F.col(toxic).cast("double"))).first()[0]
    texts = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    confirmed = texts.join(labels.where(F.col(toxic) == 1).select(F.col(key).alias("key")).distinct(), "key", "left_semi")
    pick = lambda frame, n: sorted(r["text"] for r in hashed_sample(frame, "key", n).select("text").collect())
    return fit(pick(confirmed, POSITIVES), pick(texts, UNLABELLED), min(max(rated or 0.0, 0.001), 0.9))


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace the text by score, the probability that it is toxic."""
    others = [c for c in documents.columns if c not in (text, "score")]

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(score=[model.score(t) for t in frame.pop("_text")])

    return documents.select(*others, F.col(text).alias("_text")).mapInPandas(scored, documents.select(*others).schema.add("score", "double"))


def probability(text: str, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, as an expression: only the text leaves the rows for it."""

    def rated(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(rated, "double")(F.col(text))
