"""Scores text quality with a linear support vector machine over n-gram
indicators scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import ngrams
from innsight.sources import tables

#: A text is predicted good from this score on.
MIN_SCORE = 0.3
#: At most this many labelled documents are used to fit the model.
TRAINING_ROWS = 4000


@dataclass(frozen=True)
class QualityScorer:
    """Indicator weights (log-count ratio times margin weight), and the slope and
    offset that turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, found: np.ndarray) -> float:
        margin = _margin(self.weights, self.bias, found)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def _margin(weights: np.ndarray, bias: float, found: np.ndarray) -> float:
    return float(weights[found].sum()) / np.sqrt(max(len(found), 1)) + bias


def log_count_ratios(found: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of how common each indicator is in good and in bad documents."""
    size = 1 << ngrams.BITS
    good, bad = (np.bincount(np.concatenate([f for f, y in zip(found, labels) if y == label]), minlength=size) + smoothing for label in (1, 0))
    return np.log(good / good.sum()) - np.log(bad / bad.sum())


def coordinate_descent(found: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, cost: float = 1.0, epochs: int = 15) -> tuple[np.ndarray, float]:
    """Minimise the hinge loss in its dual, one document's multiplier at a time.

    Indicators count ``scale`` each, over the root of the document's number of
    indicators. Mistakes on the rarer label cost more, by how rare it is.
    Returns the weights, times ``scale``, and the bias.
    """
    sign = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
    most = cost * 0.5 / share
    rows = [scale[f] / np.sqrt(max(len(f), 1)) for f in found]
    norms = np.array([x @ x + 1.0 for x in rows])
    weights, bias, dual = np.zeros(len(scale)), 0.0, np.zeros(len(found))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(found)):
            slope = sign[i] * (weights[found[i]] @ rows[i] + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[found[i]] += step * rows[i]
                bias += step
                dual[i] = new
    return weights * scale, bias


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityScorer:
    """Learn ``labels.quality`` (0 or 1) from a bounded sample of labelled documents.

    A quarter of the sample is held back to calibrate the scores. With too few
    labelled rows, or labels of one kind only, every text scores one half.
    """
    labels, pairs = ngrams.labelled_sample(docs, labels, "quality", max_rows)
    found = [f for f, _ in pairs]
    held = np.arange(len(labels)) % 4 == 0
    if len(labels) < 8 or labels[~held].min() == labels[~held].max():
        return QualityScorer(np.zeros(1 << ngrams.BITS, np.float32), 0.0, 1.0, 0.0)
    kept = [f for f, out in zip(found, held) if not out]
    weights, bias = coordinate_descent(kept, log_count_ratios(kept, labels[~held]), labels[~held])
    margins = np.array([_margin(weights, bias, f) for f, out in zip(found, held) if out])
    return QualityScorer(weights.astype(np.float32), bias, *ngrams.calibrate(margins, labels[held]))


def quality_score(text: Column, model: QualityScorer) -> Column:
    """Score of a text from 0 to 1, higher for likelier good quality.

    The whole text counts; a null text scores like an empty one.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(ngrams.distinct(t)[0]) for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return F.arrow_udf(score, "double")(F.coalesce(text, F.lit("")))


def quality_svm_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document.

    A fifth of the documents, by checksum of the id, is held out: their labels
    are never learnt from.
    """
    docs, labels = (tables.load(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
