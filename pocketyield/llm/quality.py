"""Scoring documents for quality by pairwise ranking.

A Bradley-Terry model gives each document a strength, linear in features of
its text, such that the better document of a labelled pair is the stronger one
with the probability that the logistic function gives their difference. The
score of a document is that probability against the strength at a quantile:
the one above which lies the labelled documents' share of good ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_LABELLED = 20_000
PAIRS = 60_000
FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "repeated_next_word",
    "short_words",
    "upper_case",
    "digits",
    "sentence_marks",
    "other_marks",
    "distinct_lines",
    "line_length",
)
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = b"abcdefghijklmnopqrstuvwxyz"
_DIGITS = b"0123456789"
_SENTENCE = b".,;:?'\"-"
_PLAIN = _UPPER + _LOWER + _DIGITS + _SENTENCE + b" \t\n\r" + bytes(range(128, 256))


def features(text: str | None) -> list[float]:
    """Features of a whole text, in the order of FEATURES; null is empty."""
    data = (text or "").encode()
    words, size = data.split(), max(1, len(data))
    count = max(1, len(words))
    lines = [line for line in data.split(b"\n") if line]
    share = lambda kind: (len(data) - len(data.translate(None, kind))) / size
    return [
        float(np.log1p(len(words))),
        min(20.0, len(data) / count),
        len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        sum(map((3).__ge__, map(len, words))) / count,
        share(_UPPER),
        share(_DIGITS),
        share(_SENTENCE),
        len(data.translate(None, _PLAIN)) / size,
        len(set(lines)) / max(1, len(lines)),
        float(np.log1p(len(data) / max(1, len(lines)))),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Weights over the standardised features and their squares, and the strength that scores 0.5."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    middle: float

    def strengths(self, values: np.ndarray) -> np.ndarray:
        """Strength of each row of features."""
        return _expanded(values, self.mean, self.deviation) @ self.weights

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of each row of features."""
        return 1 / (1 + np.exp(-np.clip(self.strengths(values) - self.middle, -30, 30)))


def _expanded(values: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    plain = np.clip((values - mean) / deviation, -6, 6)
    return np.concatenate((plain, plain**2), axis=1)


def fit_pairs(values: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3) -> QualityModel:
    """Learn from pairs of one good and one bad row, by Newton steps on the logistic loss of their differences.

    Without rows of both kinds there are no pairs: every strength is then 0,
    and the score is 1 or 0 as the rows were good or bad, or 0.5 without rows.
    """
    wide = 2 * values.shape[1]
    if not len(values) or good.all() or not good.any():
        middle = 0.0 if not len(values) else -30.0 if good.all() else 30.0
        return QualityModel(np.zeros(values.shape[1]), np.ones(values.shape[1]), np.zeros(wide), middle)
    mean, deviation = values.mean(axis=0), np.maximum(values.std(axis=0), 1e-9)
    rows, choose = _expanded(values, mean, deviation), np.random.default_rng(0)
    better, worse = (choose.choice(np.flatnonzero(kind), pairs) for kind in (good, ~good))
    differences, weights = rows[better] - rows[worse], np.zeros(wide)
    for _ in range(25):
        wrong = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
        slope = differences.T @ wrong / pairs - penalty * weights
        curve = (differences * (wrong * (1 - wrong))[:, None]).T @ differences / pairs + penalty * np.eye(wide)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(mean, deviation, weights, float(np.quantile(rows @ weights, 1 - good.mean())))


def train_quality(documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> QualityModel:
    """Fit on labelled documents: reads doc_id and text, and doc_id and quality (0 or 1).

    At most ``most_labelled`` of the labels are used, chosen by a hash of their
    doc_id. Labels without a doc_id or quality are left out.
    """
    known = labels.select(F.col("doc_id").cast("long"), (F.col("quality") > 0).alias("good")).dropna()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most_labelled)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # The sample's size is bounded, so it can go to every task.
    labelled = texts.join(F.broadcast(sample), "doc_id").select("good", "text")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch["text"]]
            yield pa.record_batch([batch["good"], pa.array(found, pa.list_(pa.float64()))], ["good", "features"])

    rows = labelled.mapInArrow(measured, "good boolean, features array<double>").collect()
    values = np.array([r.features for r in rows], float).reshape(len(rows), len(FEATURES))
    return fit_pairs(values, np.array([r.good for r in rows], bool))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score`` to the documents, from their whole texts; an input column of that name is replaced."""
    rows = documents.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([features(t.as_py()) for t in batch["text"]], float).reshape(-1, len(FEATURES))
            yield pa.record_batch([*batch.columns, pa.array(model.scores(values))], [*batch.schema.names, "score"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(scored, f"{schema}, score double")
