"""Text quality by a logistic regression over hashed word n-grams.

Word unigrams and bigrams are hashed into a fixed number of buckets. The
weights are learnt with follow-the-regularised-leader updates, which keep
rare buckets at exactly zero; a document's score is the sparse dot product of
its n-gram frequencies with the weights, through the logistic function.

Defined results: a null or empty text has no n-grams and gets the score of
the intercept alone. Repeated rows get equal scores. An empty table gives an
empty result. Other columns of the input are kept and never read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.labelled import is_held_out, training_sample
from dockflow.llm.words import blocks, mix, read_words
from dockflow.session import ship_package

BUCKETS = 1 << 18
#: Documents of each class to learn from, at most.
TRAIN_ROWS_PER_CLASS = 4000
PREDICT_FROM = 0.3


def ngram_buckets(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all unigrams and bigrams, and where each text's begin.

    A bigram is hashed from the difference of its words' codes, so a word
    said twice in a row lands in one bucket, whichever word it is.
    """
    words = read_words(texts, cut=True)
    codes = words.codes()
    size = np.diff(words.begin)
    begin = np.concatenate(([0], np.cumsum(size + np.maximum(size - 1, 0))))
    out = np.empty(begin[-1], np.int64)
    text = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(codes)) + (begin[:-1] - words.begin[:-1])[text]
    out[at] = (codes >> np.uint64(20)) % np.uint64(buckets)
    pair = text[1:] == text[:-1]
    two = mix(codes[1:] - codes[:-1] + np.uint64(1)) >> np.uint64(20)
    out[(at[:-1] + size[text[:-1]])[pair]] = (two % np.uint64(buckets))[pair]
    return out, begin


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Feature values of a text's distinct buckets: shares scaled to a fixed sum."""
    return counts * (10.0 / max(counts.sum(), 1))


class FtrlLogistic:
    """Logistic regression trained online, one document at a time."""

    def __init__(self, buckets: int = BUCKETS, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.z, self.n = np.zeros(buckets + 1), np.zeros(buckets + 1)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, y: int) -> None:
        """One update from a document with feature values ``x`` at buckets ``at``."""
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
        step = (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += g - step * w
        self.n[at] += g * g


def train(sample: pd.DataFrame, buckets: int = BUCKETS, steps: int = 8000) -> np.ndarray:
    """Weights learnt from ``text, y`` rows; the last one is the intercept.

    Each step takes the next document of either class, starting over at the
    end, so a score reads as the probability under equally frequent classes.
    """
    rows = {0: [], 1: []}
    for start, texts in blocks(sample["text"].tolist()):
        grams, begin = ngram_buckets(texts, buckets)
        for i in range(len(texts)):
            at, counts = np.unique(grams[begin[i]:begin[i + 1]], return_counts=True)
            rows[int(sample["y"].iat[start + i])].append((np.append(at, buckets), np.append(frequencies(counts), 1.0)))
    model = FtrlLogistic(buckets)
    for k in range(steps):
        for y in (0, 1):
            if rows[y]:
                model.learn(*rows[y][k % len(rows[y])], y)
    return model.weights().astype(np.float32)


def score_texts(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """Scores between 0 and 1 of a batch of texts."""
    out = np.empty(len(texts))
    for start, part in blocks(texts):
        grams, begin = ngram_buckets(part, len(weights) - 1)
        total = np.concatenate(([0.0], np.cumsum(weights[grams], dtype=np.float64)))
        dot = (total[begin[1:]] - total[begin[:-1]]) * 10.0 / np.maximum(np.diff(begin), 1) + weights[-1]
        out[start:start + len(part)] = 1 / (1 + np.exp(-np.clip(dot, -35, 35)))
    return out


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """Add each document's quality score; no row is moved between machines."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts.tolist(), weights))

    return docs.withColumn(into, score(F.col(text)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model learnt from the labelled ones."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights = train(training_sample(docs, labels, "quality", TRAIN_ROWS_PER_CLASS))
    scored = score_quality(docs.select("doc_id", "text"), weights)
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"),
    )
