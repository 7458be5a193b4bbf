"""Quality of whole texts from learned embeddings of their word and character n-grams.

Words, pairs of words, and the runs of three and four bytes of a text are hashed into a fixed number
of buckets. A pair's hash is the difference of its words' hashes, so that all repetitions of a word
fall into one bucket and repetition is learned whatever is repeated. A text is the mean of its
buckets' vectors, and a softmax layer turns it into the probabilities of two classes. Vectors and
layer are learned together by stochastic gradient descent in numpy, on the buckets of a bounded
sample of labelled texts; the executors hash them, so that no text reaches the driver. As mean and
layer are linear, the finished model is one number for each bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbertrace.llm.samples import hashed_sample
from timbertrace.llm.text_arrays import hashed_words, mix, text_blocks

BUCKETS = 1 << 16
DIMENSIONS = 8
SAMPLE = 4000  # labelled texts that the model is fitted on, whatever the size of the corpus
EPOCHS = 5
SCALE = 1 << 20  # scores are summed as whole numbers, so that no grouping of texts changes them


def _within(values: np.ndarray, firsts: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The values of which the `reach` following places lie in the same text, and each text's first."""
    inside = np.ones(len(values), dtype=bool)
    for k in range(1, reach + 1):
        crossing = firsts[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < len(values))]] = False
    before = np.append(0, np.cumsum(inside))
    return values[inside].astype(np.uint16), before[np.minimum(firsts, len(values))]


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The buckets of a run of texts, by kind: words, pairs with the next and the next but one word,
    and runs of three and of four bytes.

    Each kind has, beside the buckets, the number of each text's first one, and their count at last.
    """
    words, firsts = hashed_words(data, offsets)
    found = [((words >> np.uint64(48)).astype(np.uint16), firsts)]
    for distance in (1, 2):
        pairs = mix(words[distance:] - words[: len(words) - distance] + np.uint64(distance)) if len(words) > distance else words[:0]
        found.append(_within(pairs >> np.uint64(48), firsts, distance))
    wide = data.astype(np.uint32)
    for length, factor in ((3, 0x9E3779B1), (4, 0x85EBCA6B)):
        count = max(len(data) - length + 1, 0)
        run = sum(wide[k : k + count] << np.uint32(8 * k) for k in range(length)) * np.uint32(factor)
        found.append(_within(run >> np.uint32(16), offsets, length - 1))
    return found


@dataclass(frozen=True)
class QualityModel:
    """weights: what a text's share of each bucket adds to the score, SCALE-fold."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each text of a run to be good; an empty text has the bias alone."""
        total, n = np.zeros(len(offsets) - 1, dtype=np.int64), np.zeros(len(offsets) - 1, dtype=np.int64)
        for buckets, firsts in features(data, offsets):
            sums = np.append(0, np.cumsum(self.weights[buckets]))
            total += sums[firsts[1:]] - sums[firsts[:-1]]
            n += np.diff(firsts)
        return 1 / (1 + np.exp(-np.clip(total / SCALE / np.maximum(n, 1) + self.bias, -500, 500)))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit on the buckets and shares of texts, and whether each is good.

    Without texts of both classes every score is close to the one class there is, or 0.5.
    """
    if not len(texts) or good.all() or not good.any():
        return QualityModel(np.zeros(BUCKETS, dtype=np.int64), 0.0 if not len(texts) else 5.0 if good.all() else -5.0)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    whole = vectors.view(f"V{4 * DIMENSIONS}").ravel()  # each vector as one item, which numpy writes much faster
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.log(np.maximum([1 - good.mean(), good.mean()], 1e-6)).astype(np.float32)
    for epoch in range(EPOCHS):
        rate = np.float32(1 - epoch / EPOCHS)
        for i in rng.permutation(len(texts)):
            used, share = texts[i]
            own = np.take(vectors, used, axis=0)
            mean = share @ own
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[int(good[i])] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= np.float32(0.05) * rate * error
            step = rate / (np.float32(0.05) + share @ share)  # so that the mean of a short text moves no further than others
            own -= (step * share)[:, None] * back
            whole[used] = own.view(whole.dtype).ravel()
    weights = vectors @ (layer[:, 1] - layer[:, 0])
    return QualityModel(np.round(weights.astype(np.float64) * SCALE).astype(np.int64), float(bias[1] - bias[0]))


def _hashed(batches):
    """Each text's distinct buckets and their shares, as bytes; 10 bytes for each bucket at most."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1)):
            kinds, used, shares = features(data, offsets), [], []
            for i in range(len(offsets) - 1):
                own = np.concatenate([buckets[firsts[i] : firsts[i + 1]] for buckets, firsts in kinds])
                buckets, counts = np.unique(own, return_counts=True)
                used.append(buckets.tobytes())
                shares.append((counts / max(len(own), 1)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(used)), pa.array(used, pa.binary()), pa.array(shares, pa.binary())], ["good", "used", "shares"])


def train(documents: DataFrame, labels: DataFrame, text: str = "text", quality: str = "quality", key: str = "doc_id", sample: int = SAMPLE) -> QualityModel:
    """Fit on about `sample` labelled texts, chosen by a hash of their key.

    labels holds a 1 for good texts and a 0 for others; nulls are left out, and a key with both is
    not good.
    """
    rated = labels.where(F.col(quality).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.min(quality).cast("int").alias("good"))
    texts = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    chosen = texts.join(hashed_sample(rated, "key", sample), "key")
    rows = chosen.select("good", "text").mapInArrow(_hashed, "good int, used binary, shares binary").collect()
    rows.sort(key=lambda r: (r["used"], r["shares"], r["good"]))  # the order of descent must not depend on that of tasks
    return fit([(np.frombuffer(r["used"], np.uint16), np.frombuffer(r["shares"], np.float32)) for r in rows], np.array([r["good"] == 1 for r in rows], dtype=bool))


def score(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Replace the text by score, the probability that it is good. A null text is an empty one."""
    others = [c for c in documents.columns if c not in (text, "score")]

    def scored(batches):
        for batch in batches:
            found = [model.scores(data, offsets) for _, data, offsets in text_blocks(batch.column(0))]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate(found))], [*batch.schema.names[1:], "score"])

    return documents.select(F.col(text).alias("_text"), *others).mapInArrow(scored, documents.select(*others).schema.add("score", "double"))
