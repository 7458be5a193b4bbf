"""Language of whole texts from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its byte 3- and 4-grams, hashed into a fixed number of
buckets, and a linear softmax layer turns it into languages. Embeddings and layer are learned
together by stochastic gradient descent in numpy, on a bounded sample of each language's texts. A
part of the sample is kept back: on it the probabilities are calibrated with a temperature,
and the least confidence is found at which the accepted texts are right often enough.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbertrace.llm.samples import hashed_sample_of_each

BUCKETS = 1 << 16
DIMENSIONS = 16
SAMPLE = 1000  # labelled texts of each language that the model is fitted on, whatever the size of the corpus
EPOCHS = 4
PART = 1 << 20
UNDETERMINED = "und"


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of a lower-cased text's byte 3- and 4-grams, in parts of bounded size."""
    data = np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "replace"), dtype=np.uint8)
    for start in range(0, len(data) - 3, PART):
        a = data[start : start + PART + 3].astype(np.uint32)
        three = a[:-3] | a[1:-2] << np.uint32(8) | a[2:-1] << np.uint32(16)
        four = three | a[3:] << np.uint32(24)
        for grams, factor in ((three, 0x9E3779B1), (four, 0x85EBCA6B)):
            yield (grams * np.uint32(factor)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # each bucket's share in each language's score: embeddings times layer
    bias: np.ndarray
    temperature: float
    least: float  # confidence from which a prediction is accepted

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for part in subwords(text):
            total += self.scores[part].sum(axis=0, dtype=np.float64)
            n += len(part)
        return total / max(n, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its calibrated probability; `und` and 0 for a text without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        p = softmax(self.logits(text) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
    """Fit the model on texts and their languages; the last fifth calibrates it."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    target = np.array([names.index(x) for x in languages])
    learned = max(1, len(texts) * 4 // 5)
    features = []
    for text in texts[:learned]:
        counts = sum(np.bincount(part, minlength=BUCKETS) for part in subwords(text))
        used = np.flatnonzero(counts)
        features.append((used, (counts[used] / max(counts.sum(), 1)).astype(np.float32)))
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    for epoch in range(EPOCHS):
        rate = np.float32(1 - epoch / EPOCHS)
        for i in rng.permutation(learned):
            used, share = features[i]
            mean = share @ embeddings[used]
            error = softmax(mean @ layer + bias)
            error[target[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= np.float32(0.1) * rate * error
            embeddings[used] -= np.float32(20) * rate * np.outer(share, back)
    raw = LanguageModel(names, embeddings @ layer, bias.astype(float), 1.0, 0.0)
    rest = slice(learned, None) if learned < len(texts) else slice(None)
    logits, truth = np.array([raw.logits(t) for t in texts[rest]]), target[rest]
    loss = lambda t: -np.log(np.maximum(softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    return LanguageModel(names, raw.scores, raw.bias, float(temperature), least_confidence(softmax(logits / temperature), truth))


def least_confidence(p: np.ndarray, truth: np.ndarray, wanted: float = 0.99) -> float:
    """The lowest confidence from which the accepted predictions are right in `wanted` of cases."""
    confidence, right = p.max(axis=1), p.argmax(axis=1) == truth
    order = np.argsort(-confidence, kind="stable")
    good = np.flatnonzero(np.cumsum(right[order]) >= wanted * np.arange(1, len(order) + 1))
    return float(confidence[order[good[-1]]]) if len(good) else 1.0


def hash_of(key: object) -> int:
    """A number that deals keys without regard to their order."""
    return zlib.crc32(str(key).encode())


def train(documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """Fit on about `sample` labelled texts of each language, chosen by a hash of their key.

    Each language is spread evenly over the texts, from the first on, so that all are learned.
    """
    chosen = documents.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = sorted(hashed_sample_of_each(chosen, "key", "lang", sample).collect(), key=lambda r: (hash_of(r["key"]), r["text"]))
    totals, seen, places = Counter(r["lang"] for r in rows), Counter(), []
    for row in rows:
        places.append(seen[row["lang"]] / totals[row["lang"]])
        seen[row["lang"]] += 1
    rows = [rows[i] for i in np.argsort(places, kind="stable")]
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace the text by lang_pred, score and accepted."""
    added = ["lang_pred", "score", "accepted"]
    others = [c for c in documents.columns if c not in (text, *added)]

    def predicted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [model.predict(t) for t in frame.pop("_text")]
            names, scores = [f[0] for f in found], np.array([f[1] for f in found])
            accepted = (scores >= model.least) & (np.array(names, dtype=object) != UNDETERMINED)
            yield frame.assign(lang_pred=names, score=scores, accepted=accepted.astype(bool))

    schema = documents.select(*others).schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return documents.select(*others, F.col(text).alias("_text")).mapInPandas(predicted, schema)
