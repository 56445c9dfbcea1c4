"""Whitens embeddings: centred, uncorrelated components with variance one."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.eigen import eigenvectors
from innsight.sources import tables

#: Entries become whole numbers: floor(SCALE * entry). A constant added to them changes nothing here.
SCALE = 64
COMPONENTS = 32
#: Components with a smaller share of the variance are rounding errors and have no direction.
LEAST_SHARE = 1e-13


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """Vectors of a batch as rows of whole numbers."""
    entries = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * entries).astype(np.int64).reshape(len(batch), -1)


def _sum_up(vectors: DataFrame, measure, kind: str = "double") -> tuple[np.ndarray, int]:
    """Sum over all vectors of an array that ``measure`` finds for each batch, and their number.

    Each task hands on one row for each entry of the array, whose size depends on the
    dimensions alone.
    """

    def add(batches):
        total, n = None, 0
        for batch in batches:
            if len(batch):
                found, n = measure(_whole(batch)), n + len(batch)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array(np.full(total.size, n))], ["place", "value", "n"])

    rows = vectors.select("embedding").mapInArrow(add, f"place bigint, value {kind}, n bigint").groupBy("place").agg(F.sum("value"), F.sum("n"))
    found = sorted(rows.collect())
    return np.array([r[1] for r in found]), found[0][2] if found else 0


@dataclass(frozen=True)
class Whitening:
    """Centre and directions that whiten vectors, with the figures of the fit."""

    n: int
    sums: list[int]
    project: np.ndarray
    explained: np.ndarray

    def __call__(self, whole: np.ndarray) -> np.ndarray:
        return (whole - np.array([s / self.n for s in self.sums])) @ self.project


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > 2.0**40))
    return embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(~bad)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all ``vectors``: exact sums first, then the covariance of centred vectors."""
    sums, n = _sum_up(vectors, lambda whole: whole.sum(0), "bigint")
    if not n:
        return None
    centre = sums / n

    def products(whole):
        centred = whole - centre
        return centred.T @ centred

    size = len(sums)
    covariance = _sum_up(vectors, products)[0].reshape(size, size) / n
    values, directions = eigenvectors((covariance + covariance.T) / 2)
    total = np.trace(covariance)
    keep = np.flatnonzero(values[:components] > LEAST_SHARE * total)
    return Whitening(n, [int(s) for s in sums], directions[:, keep] / np.sqrt(values[keep]), values[keep] / (total or 1))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector, fitted on all of them.

    Vectors that are null, empty, or hold null, NaN, infinite or huge (over 2 ** 40)
    entries are left out. All others must have the same number of entries. Repeated
    rows count as often as they occur. Components without variance have no direction
    and no rows, so a single vector, or none, gives an empty result.

    Returns for each vector and component: vec_id, component (from 1, most variance
    first), n (vectors), deviation (exact squared distance from the mean, times n
    squared), whitened, explained (share of the variance), identity_error (how far the
    covariance of all whitened vectors is from the identity, at most).
    """
    spark = embeddings.sparkSession
    vectors = usable(embeddings.select("vec_id", "embedding"))
    model = fit(vectors, components)
    schema = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None or not model.project.size:
        return spark.createDataFrame([], schema)
    count = model.project.shape[1]

    def products(whole):
        white = model(whole)
        return white.T @ white

    identity = _sum_up(vectors, products)[0].reshape(count, count) / model.n
    error = float(np.abs(identity - np.eye(count)).max())
    middle = np.array([round(s / model.n) for s in model.sums])
    rest = [s - model.n * int(m) for s, m in zip(model.sums, middle)]

    def project(batches):
        n, constant = model.n, sum(r * r for r in rest)
        for batch in batches:
            for begin in range(0, len(batch), 10_000):
                part = batch.slice(begin, 10_000)
                whole = _whole(part)
                near = whole - middle
                # Python's integers keep the sums exact at any number of vectors.
                squares = (near.astype(object) ** 2).sum(1) if np.abs(near).max() > 1 << 24 else (near**2).sum(1)
                mixed = near.astype(object) @ np.array(rest, object)
                deviation = [n * n * int(a) - 2 * n * b + constant for a, b in zip(squares, mixed)]
                rows = len(part)
                each = pa.array(np.repeat(np.arange(rows), count))
                columns = [
                    part["vec_id"].take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, n)),
                    pa.array(deviation, pa.decimal128(38, 0)).take(each),
                    pa.array(model(whole).ravel()),
                    pa.array(np.tile(model.explained, rows)),
                    pa.array(np.full(rows * count, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def whitened_embeddings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten the table ``embeddings``; a deviation beyond 64 bits is null."""
    found = whiten(tables.load(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
