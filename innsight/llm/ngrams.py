"""Hashed word and character n-grams of whole texts, as numpy arrays."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashed features are numbered below ``1 << BITS``.
BITS = 18
_MIX = np.uint32(2654435761)
_SHIFT = np.uint32(32 - BITS)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _MIX) >> _SHIFT


def features(text: bytes) -> np.ndarray:
    """Bucket numbers of the words, word pairs and four-byte pieces of a text.

    Words are runs of non-blank characters with A-Z in lower case; the pieces
    keep the case. A word that follows itself counts as one common pair,
    whatever the word. Every occurrence is listed. An empty text has none.
    """
    words = text.lower().split()
    single = np.fromiter(map(crc32, words), np.uint32, len(words))
    double = single[:-1] * np.uint32(31) + single[1:] + np.uint32(7)
    double[single[:-1] == single[1:]] = 1
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    size = max(len(data) - 3, 0)
    pieces = data[:size] | data[1 : size + 1] << np.uint32(8) | data[2 : size + 2] << np.uint32(16) | data[3 : size + 3] << np.uint32(24)
    return np.concatenate([_bucket(single), _bucket(double), _bucket(pieces)])


def distinct(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and how often each occurs."""
    return np.unique(features(text), return_counts=True)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int) -> tuple[np.ndarray, list]:
    """Features of at most ``max_rows`` labelled documents, to fit a classifier on the driver.

    The rows are those with the smallest hashes of their ids, so the sample is
    random and repeats. Only hashed features leave the executors, never texts.
    Rows without an id or a label are left out. Returns the labels (0 or 1) and
    one (features, counts) pair for each.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label is not null")
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "id")

    def encode(batches):
        for batch in batches:
            pairs = [distinct(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].cast(pa.string()),
                    batch["label"],
                    pa.array([c.astype("<u4").tobytes() for c, _ in pairs], pa.binary()),
                    pa.array([n.astype("<u4").tobytes() for _, n in pairs], pa.binary()),
                ],
                ["id", "label", "found", "times"],
            )

    got = sorted(rows.select("id", "label", "text").mapInArrow(encode, "id string, label int, found binary, times binary").collect())
    return np.array([r.label for r in got], float), [(np.frombuffer(r.found, "<u4"), np.frombuffer(r.times, "<u4")) for r in got]


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (a logistic fit
    with smoothed targets, so that separable data keep a finite slope)."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    goal = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    design = np.stack([margins, np.ones(len(margins))], 1)
    fit = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (goal - p))
        fit = fit + np.clip(step, -2, 2)
    return max(float(fit[0]), 1e-6), float(fit[1])
