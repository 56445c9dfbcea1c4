"""Working through the texts of an Arrow batch without holding all of them twice."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

#: Texts that are Python objects at a time.
AT_ONCE = 200


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run in this block hand AT_ONCE rows at a time to Python workers.

    Batches of whole texts otherwise take up to 64 MB, several times over in the executor and the worker.
    """
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The texts of a column one after another, as UTF-8 bytes."""
    for begin in range(0, len(column), AT_ONCE):
        yield from column.slice(begin, AT_ONCE).cast(pa.binary()).to_pylist()
