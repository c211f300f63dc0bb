"""Quality classifier: logistic regression over hashed word n-grams.

Features are the relative frequencies of single words, word pairs and marks
of repetition, hashed into a fixed number of buckets.  Training follows the
regularised leader (FTRL-proximal): one pass after another over a bounded,
deterministic sample of labelled documents, in one task.  The model is one
weight per bucket, a fixed size, so it travels to every task; scoring is a
sparse dot product per document inside a single scan, without a shuffle.

Defined results: a null or empty text has no features and gets the score of
the intercept; labels other than 0 and 1 (null included) are not trained on;
without any usable label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tracelens.llm.words import PUNCTUATED, derive, find_words, mix, slices

#: Upper bound on the labelled documents a model is fitted on.
SAMPLE_ROWS = 12_000


@dataclass(frozen=True)
class Training:
    """Settings of the learner; ``alpha``, ``beta``, ``l1``, ``l2`` as in FTRL-proximal."""

    bits: int = 18
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.002
    l2: float = 0.0005
    sample_rows: int = SAMPLE_ROWS


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    intercept: float


def hashed_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of each text, and each text's bounds among them.

    Per word: the word itself (case kept, punctuation split off), the pair
    with its predecessor, and one shared mark if it repeats a word at most
    four places back, which lets repetition count whatever the word is.
    """
    words = find_words(texts, PUNCTUATED)
    own = words.hashes()
    shift = np.uint64(64 - bits)
    features = np.empty((len(own), 3), np.uint64)
    features[:, 0] = own
    before = np.concatenate([[np.uint64(0)], own[:-1]]) if len(own) else own
    features[:, 1] = mix(before * np.uint64(3) + own)
    repeats = np.zeros(len(own), bool)
    position = np.arange(len(own)) - np.repeat(words.first[:-1], words.counts)
    for back in range(1, 5):
        repeats[back:] |= (own[back:] == own[:-back]) & (position[back:] >= back)
    features[:, 2] = np.where(repeats, np.uint64(0x5EED << 48), np.uint64(0xFACE << 48))
    features[words.first[:-1][words.counts > 0], 1] = np.uint64(0xB0B << 48)
    return (features >> shift).astype(np.int32).ravel(), words.first * 3


class FollowTheRegularisedLeader:
    """Online logistic regression with per-coordinate rates and sparse weights."""

    def __init__(self, settings: Training):
        self.settings = settings
        size = (1 << settings.bits) + 1
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        s, z = self.settings, self.z[at]
        rate = (s.beta + np.sqrt(self.n[at])) / s.alpha + s.l2
        return np.where(np.abs(z) <= s.l1, 0.0, (np.sign(z) * s.l1 - z) / rate)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        weight = self.weights(at)
        chance = 1 / (1 + np.exp(-np.clip(weight @ value, -35, 35)))
        gradient = (chance - label) * value
        grown = self.n[at] + gradient ** 2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.settings.alpha * weight
        self.n[at] = grown


def train_quality(docs: DataFrame, labels: DataFrame, settings: Training = Training()) -> Model:
    """Fit a model on at most ``settings.sample_rows`` labelled documents.

    ``labels`` has doc_id and label (0 or 1).  The sample takes the labelled
    ids with the smallest hashes, so it does not depend on file layout.
    """
    chosen = (labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("label").cast("int").alias("__label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample_rows))
    # At most sample_rows rows of two numbers: a fixed bound, whatever the corpus.
    sample = (docs.select(F.col("doc_id"), F.col("text").cast("string").alias("__text"))
              .join(F.broadcast(chosen), "doc_id").coalesce(64)
              .repartition(1).sortWithinPartitions(F.xxhash64("doc_id")))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for part in slices(batch, "__text"):
                buckets, bounds = hashed_features(part.column("__text"), settings.bits)
                for i, label in enumerate(part.column("__label").to_pylist()):
                    at, count = np.unique(buckets[bounds[i]:bounds[i + 1]], return_counts=True)
                    frequency = (count / max(1, count.sum() / 3)).astype(np.float32)
                    rows.append((np.append(at, 1 << settings.bits).astype(np.int32),
                                 np.append(frequency, np.float32(1)), label))
        learner = FollowTheRegularisedLeader(settings)
        for _ in range(settings.epochs):
            for at, value, label in rows:
                learner.learn(at, value, label)
        yield pa.RecordBatch.from_arrays(
            [pa.array([learner.weights(slice(None)).astype(np.float32).tobytes()])], ["weights"])

    row = sample.mapInArrow(fit, "weights binary").first()
    # Spark may skip the task when nothing is labelled.
    fitted = np.frombuffer(row[0], np.float32) if row else np.zeros((1 << settings.bits) + 1, np.float32)
    return Model(fitted[:-1], float(fitted[-1]))


def score_quality(docs: DataFrame, model: Model, column: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the chance (0 to 1) that each whole text is of good quality."""
    bits = int(np.log2(len(model.weights)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(part: pa.RecordBatch) -> list:
        buckets, bounds = hashed_features(part.column("__text"), bits)
        total = np.concatenate([[0.0], np.cumsum(shared.value.weights[buckets], dtype=np.float64)])
        words = np.maximum(np.diff(bounds) / 3, 1)
        dot = (total[bounds[1:]] - total[bounds[:-1]]) / words + shared.value.intercept
        return [1 / (1 + np.exp(-np.clip(dot, -35, 35)))]

    return derive(docs, "text", keep or docs.columns, [StructField(column, DoubleType())], compute)


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fixed third of the ids."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality labels outside the held-out third."""
    return (spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())
            .select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder`` with a model learnt outside the held-out third.

    Returns doc_id, held_out, score, and predicted (1 from a score of 0.5).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_quality(docs, read_training_labels(spark, folder))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
