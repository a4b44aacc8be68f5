"""A document quality classifier on learned subword vectors.

Words, pairs of neighbouring words and character n-grams are hashed into a
fixed table of small vectors.  A document is the mean of its vectors, and a
softmax layer turns the mean into class probabilities.  Vectors and layer are
trained together by stochastic gradient descent on a bounded sample of
labelled documents; scoring then runs over whole texts inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.llm.common import read, whole_text
from sabana.llm.words import code_points, mix, word_hashes, word_spans

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 8
LONGEST_GRAM = 4

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 2000

#: Documents that score below this are rejected.
THRESHOLD = 0.7


@dataclass(frozen=True)
class Model:
    """``weights`` holds each bucket's share in the log-odds of class 1."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        at, share = features(text)
        odds = self.bias + float(self.weights[at] @ share)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)


def gram_buckets(points: np.ndarray) -> np.ndarray:
    """Buckets of the character n-grams of 2 to ``LONGEST_GRAM`` characters, in 32-bit arithmetic."""
    grams, parts = points, []
    for n in range(1, LONGEST_GRAM):
        grams = grams[:-1] * np.uint32(0x01000193) + points[n:]
        parts.append(grams * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(parts)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, word pairs and character n-grams of a whole text, and their shares.

    Each of the three kinds makes up a third of the document's mean, however
    many features it has.  A pair is hashed by the difference of its words, so
    that every immediate repetition of a word falls into the same bucket.
    """
    points = code_points(text)
    words = word_hashes(points, *word_spans(points))
    kinds = [buckets(words), buckets(mix(words[1:] ^ words[:-1])), gram_buckets(points)]
    share = np.concatenate([np.full(len(kind), 1 / (3 * max(1, len(kind))), np.float32) for kind in kinds])
    return np.concatenate(kinds), share


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the summed share of each."""
    at, share = features(text)
    distinct, where = np.unique(at, return_inverse=True)
    return distinct, np.bincount(where, share, len(distinct)).astype(np.float32)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 2.0, seed: int = 7) -> Model:
    """Fit vectors and softmax layer; without both classes the score is the share of class 1."""
    positive = float(labels.mean()) if len(labels) else 0.5
    if not len(labels) or not 0 < positive < 1:
        return Model(np.zeros(BUCKETS, np.float32), float(np.clip(20 * positive - 10, -10, 10)))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.log(np.array([1 - positive, positive], np.float32))
    squares = np.full(BUCKETS, 1e-6, np.float32)
    usable = np.array([i for i, (at, _) in enumerate(bags) if len(at)], np.int64)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for chosen in np.array_split(rng.permutation(usable), max(1, len(usable) // batch)):
            at = np.concatenate([bags[i][0] for i in chosen])
            share = np.concatenate([bags[i][1] for i in chosen])
            sizes = np.array([len(bags[i][0]) for i in chosen])
            means = np.add.reduceat(vectors[at] * share[:, None], np.r_[0, np.cumsum(sizes)[:-1]], axis=0)
            out = means @ layer + bias
            out = np.exp(out - out.max(1, keepdims=True))
            out /= out.sum(1, keepdims=True)
            out[np.arange(len(chosen)), labels[chosen]] -= 1
            back = out @ layer.T
            layer -= 0.1 * step * means.T @ out / len(chosen)
            bias -= 0.02 * step * out.mean(0)
            rows = np.repeat(np.arange(len(chosen)), sizes)
            change = back[rows] * share[:, None]
            total = np.stack([np.bincount(at, change[:, d], BUCKETS) for d in range(DIMENSIONS)], 1).astype(np.float32)
            squares += np.einsum("bd,bd->b", total, total) / DIMENSIONS
            vectors -= (0.1 * step / np.sqrt(squares))[:, None] * total
    towards = layer[:, 1] - layer[:, 0]
    return Model(vectors @ towards, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Labels that are null, or whose document is missing, don't count; of
    several labels for one document the mean decides.  Texts are turned into
    bucket counts in tasks, so only those of the sample reach the driver.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg((F.avg(label) >= 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    sample = docs.select("doc_id", whole_text("text").alias("text")).join(F.broadcast(chosen), "doc_id")

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            both = [bag(text) for text in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "label": part["label"], "at": [a.tobytes() for a, _ in both], "share": [s.tobytes() for _, s in both]})

    rows = sorted(sample.mapInPandas(bags, "doc_id long, label int, at binary, share binary").collect())
    return train([(np.frombuffer(r["at"], np.uint32), np.frombuffer(r["share"], np.float32)) for r in rows], np.array([r["label"] for r in rows], np.int64))


def score(text: Column, model: Model) -> Column:
    """The probability, from 0 to 1, that a text is of class 1; empty and null texts get the prior."""

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score).astype("float64")

    return probability(whole_text(text))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out(F.col("doc_id")))


def keep_good(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns.

    The classifier learns from the documents ``labelled``, as ``labels`` marks
    them.  Equal texts have equal scores, so repeated rows fare alike.
    """
    return docs.where(score(F.col("text"), fit(labelled, training_labels(labels))) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, for filtering a corpus or weighting its sources."""
    docs = read(spark, folder, "documents")
    model = fit(docs, training_labels(read(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
