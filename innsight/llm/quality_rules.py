"""Keeps or rejects documents by fixed length and repetition limits and by a
calibrated n-gram logistic regression."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import ngrams
from innsight.llm.batches import texts_of
from innsight.sources import tables

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents whose probability of good quality is below this are rejected.
MIN_PROBABILITY = 0.3
#: At most this many labelled documents are used to fit the model.
TRAINING_ROWS = 3000
#: Arrays over the features of all these documents would take several times the sample's memory.
FITTED_AT_ONCE = 300

RESULT = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,probability:double,base_failed:boolean,kept:boolean>"


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and offset, already scaled so that the logistic function
    of their sum is a calibrated probability."""

    weights: np.ndarray
    offset: float

    def probability(self, found: np.ndarray, times: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(_value(self.weights, found, times) + self.offset, -30, 30))))


def _value(weights: np.ndarray, found: np.ndarray, times: np.ndarray) -> float:
    total = times.sum()
    return float(weights[found] @ np.sqrt(times)) / np.sqrt(total) if total else 0.0


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, steps: int = 40) -> QualityModel:
    """Learn ``labels.quality`` (0 or 1) from a bounded sample of labelled documents.

    A quarter of the sample is held back to calibrate the probabilities. With no
    labelled row, or labels of one kind only, every document gets probability 1.
    """
    labels, pairs = ngrams.labelled_sample(docs, labels, "quality", max_rows)
    if len(labels) < 8 or labels.min() == labels.max():
        return QualityModel(np.zeros(1 << ngrams.BITS, np.float32), 30.0)
    held = np.arange(len(labels)) % 4 == 0
    kept = [p for p, out in zip(pairs, held) if not out]
    values = [np.sqrt(n / max(n.sum(), 1)) for _, n in kept]
    goal = labels[~held]
    weights, speed, offset = np.zeros(1 << ngrams.BITS), np.zeros(1 << ngrams.BITS), 0.0
    for _ in range(steps):
        slope, missed = np.zeros(len(weights)), 0.0
        for begin in range(0, len(kept), FITTED_AT_ONCE):
            some = values[begin : begin + FITTED_AT_ONCE]
            owner = np.repeat(np.arange(len(some)), [len(v) for v in some])
            found = np.concatenate([c for c, _ in kept[begin : begin + FITTED_AT_ONCE]])
            value = np.concatenate(some)
            margin = np.bincount(owner, value * weights[found], len(some)) + offset
            error = (1 / (1 + np.exp(-margin)) - goal[begin : begin + FITTED_AT_ONCE]) / len(kept)
            slope += np.bincount(found, value * error[owner], len(weights))
            missed += error.sum()
        speed = 0.9 * speed + slope + 1e-7 * weights
        weights -= 30 * speed
        offset -= 3 * missed
    margins = np.array([_value(weights, *p) for p, out in zip(pairs, held) if out]) + offset
    slope, shift = ngrams.calibrate(margins, labels[held])
    return QualityModel((slope * weights).astype(np.float32), slope * offset + shift)


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    total = end = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def _judge(text: bytes, model: QualityModel, min_probability: float) -> tuple:
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = _repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    probability = model.probability(*ngrams.distinct(text))
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        probability,
        failed,
        not failed and probability >= min_probability,
    )


def judge(text: Column, model: QualityModel, min_probability: float = MIN_PROBABILITY) -> Column:
    """Struct column with the rule figures of a text and whether it is kept.

    Words are runs of characters other than space and tab to carriage return. A
    null text counts as empty; texts of under 50 words are always rejected.
    """
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "probability", "base_failed", "kept"]
    types = [pa.int64()] * 5 + [pa.float64(), pa.bool_(), pa.bool_()]

    def score(texts: pa.Array) -> pa.Array:
        rows = [_judge(t, model, min_probability) for t in texts_of(texts)]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], fields)

    return F.arrow_udf(score, RESULT)(F.coalesce(text, F.lit("")))


def quality_rules_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rule figures and verdict of every document; the model learns from ``labels``."""
    docs, labels = (tables.load(spark, folder, name) for name in ("documents", "labels"))
    judged = docs.select("doc_id", judge(F.col("text"), fit(docs, labels)).alias("result"))
    return judged.select("doc_id", "result.*")
