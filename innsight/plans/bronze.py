"""Bronze: land raw tables as trimmed, compressed Parquet without other changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from innsight.operators.clean import trim_strings
from innsight.sources import parquet, tables
from innsight.sources.storage import run_folder


def land(df: DataFrame, path: str, mode: str = parquet.OVERWRITE, partition_by: list[str] | None = None) -> int:
    """Trim text columns and write ``df`` to ``path``; returns the rows written.

    The count is observed during the write itself, so the input is read once.
    """
    obs = Observation("landed")
    counted = trim_strings(df).observe(obs, F.count(F.lit(1)).alias("rows"))
    parquet.write_parquet(counted, path, mode=mode, partition_by=partition_by)
    return int(obs.get["rows"])


def land_table(spark: SparkSession, folder: str, name: str, path: str) -> int:
    """Land stored table ``name`` from ``folder`` as bronze at ``path``."""
    return land(tables.load(spark, folder, name), path)


def _landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    out = f"{run_folder(spark, 'bronze')}/{name}"
    land_table(spark, folder, name, out)
    return spark.read.schema(tables.DECLARED[name]).parquet(out)


def bronze_bookings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land the reservation table as bronze and read it back."""
    return _landed(spark, folder, "bookings")


def bronze_countries_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land the country reference table as bronze and read it back."""
    return _landed(spark, folder, "countries")


def bronze_hotels_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land the hotel reference table as bronze and read it back."""
    return _landed(spark, folder, "hotels")


def bronze_frames(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bookings, countries and hotels as bronze rows, computed lazily (no write)."""
    return tuple(trim_strings(tables.load(spark, folder, n)) for n in ("bookings", "countries", "hotels"))
