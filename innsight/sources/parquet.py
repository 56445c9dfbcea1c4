"""Parquet reads and writes, with the four save modes and partitioned layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# DataFrameWriter save modes: fail if data exists, skip if it exists, add, replace.
ERROR = "error"
IGNORE = "ignore"
APPEND = "append"
OVERWRITE = "overwrite"
WRITE_MODES = (ERROR, IGNORE, APPEND, OVERWRITE)

COMPRESSION = "snappy"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, optionally imposing ``schema`` (missing columns read as null)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = OVERWRITE,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
    compression: str = COMPRESSION,
) -> None:
    """Write compressed Parquet.

    With ``partition_by`` rows go to one folder per distinct value (nulls in
    their own folder). They are first clustered by those columns with a
    rebalance, so each folder gets few files instead of one per task, while
    adaptive execution splits a folder's rows over several tasks when they
    grow too large. ``dynamic`` overwrites only the partitions present in
    ``df`` and leaves every other partition untouched.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("compression", compression)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return None
        raise


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back with its columns in ``schema`` order and types.

    Partition values are restored from folder names; giving the full schema
    keeps their declared types instead of inferred ones.
    """
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
