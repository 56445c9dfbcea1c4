"""Loading the stored input tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.schemas import BOOKING_FILES_SCHEMA, BOOKINGS_SCHEMA, COUNTRIES_SCHEMA, HOTELS_SCHEMA

DECLARED = {
    "bookings": BOOKINGS_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "hotels": HOTELS_SCHEMA,
    "booking_files": BOOKING_FILES_SCHEMA,
}


FACT_TABLES = {"bookings", "booking_files"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A large table stored in many files already scans in parallel and is left
    as it is; a table held in one unsplittable file would otherwise run all
    per-row parsing in a single task, so it is spread round-robin.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) read as stored.
        return df
    return df.repartition(target) if current < target else df


def load(spark: SparkSession, folder: str, name: str, declared: bool = True, parallel: bool = True) -> DataFrame:
    """Read table ``name`` from ``folder``, imposing its declared schema when known.

    With ``parallel`` (the default), a fact table whose scan would run in
    fewer tasks than the cluster has cores is spread first, so per-row work
    and Parquet encoding of the tables written from it use every core and the
    written tables come out in several files. Tables stored in many files and
    row groups already scan in parallel and are read as they are.
    """
    reader = spark.read
    if declared and name in DECLARED:
        reader = reader.schema(DECLARED[name])
    df = reader.parquet(table_path(folder, name))
    return spread(df) if parallel and name in FACT_TABLES else df
