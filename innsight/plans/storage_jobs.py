"""Storage jobs: CSV and Parquet round trips, save modes and partitioned layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.clean import trim_strings
from innsight.operators.slicing import busiest_hotel, sample_bookings, slice_by_hotel, slice_by_year
from innsight.plans.bronze import bronze_frames, land
from innsight.plans.gold import revenue_by_hotel_month
from innsight.plans.silver import build_bookings_enriched
from innsight.schemas import BOOKINGS_SCHEMA, COUNTRIES_SCHEMA, SILVER_SCHEMA
from innsight.sources import csv, parquet, tables
from innsight.sources.storage import run_folder

YEAR = 2016
SAMPLE_FRACTION = 0.3
SAMPLE_SEED = 42


def _bronze(spark: SparkSession, folder: str, name: str = "bookings") -> DataFrame:
    return trim_strings(tables.load(spark, folder, name))


def csv_sink_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze reservations as CSV with a header into an empty folder; read back."""
    path = f"{run_folder(spark, 'csv')}/bookings_csv"
    csv.write_csv(_bronze(spark, folder), path, mode=parquet.ERROR)
    return csv.read_csv_typed(spark, path, BOOKINGS_SCHEMA, multiLine="true")


def parquet_scan_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored reservations imposing the declared 32-column schema."""
    return parquet.read_parquet(spark, tables.table_path(folder, "bookings"), BOOKINGS_SCHEMA)


def parquet_sink_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze reservations as unpartitioned compressed Parquet; read back."""
    path = f"{run_folder(spark, 'parquet')}/bookings"
    parquet.write_parquet(_bronze(spark, folder), path)
    return spark.read.parquet(path)


class WriteModeError(AssertionError):
    """A save mode did not behave as documented."""


def apply_write_modes(df: DataFrame, path: str) -> DataFrame:
    """error, ignore, append, then error again, on one new target; returns the read.

    The first error-mode write succeeds on an empty target, ignore leaves the
    data alone, append adds the rows again, and the last error-mode write must
    fail and change nothing, so the target ends with every row twice.
    """
    spark = df.sparkSession
    parquet.write_parquet(df, path, mode=parquet.ERROR)
    parquet.write_parquet(df, path, mode=parquet.IGNORE)
    parquet.write_parquet(df, path, mode=parquet.APPEND)
    try:
        parquet.write_parquet(df, path, mode=parquet.ERROR)
    except Exception as err:
        if "already exists" not in str(err).lower() and "path_already_exists" not in str(err).lower():
            raise
    else:
        raise WriteModeError("error mode wrote over existing data")
    return spark.read.schema(df.schema).parquet(path)


def write_modes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    countries = _bronze(spark, folder, "countries")
    return apply_write_modes(countries, f"{run_folder(spark, 'modes')}/countries").select(*COUNTRIES_SCHEMA.names)


def partitioned_bronze_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land bronze reservations partitioned by arrival year; read the table back."""
    path = f"{run_folder(spark, 'bronze')}/bookings_by_year"
    land(tables.load(spark, folder, "bookings"), path, partition_by=["arrival_date_year"])
    return parquet.read_partitioned(spark, path, BOOKINGS_SCHEMA)


def slice_by_year_from_tables(spark: SparkSession, folder: str, year: int = YEAR) -> DataFrame:
    return slice_by_year(_bronze(spark, folder), year)


def slice_by_hotel_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the hotel holding the most rows."""
    bronze = _bronze(spark, folder)
    return slice_by_hotel(bronze, busiest_hotel(bronze))


def sample_bookings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable Bernoulli sample of about 30% of the reservations.

    The sample is drawn directly on the scan, so it depends on the stored
    files and the seed, not on how many cores the cluster has.
    """
    scanned = tables.load(spark, folder, "bookings", parallel=False)
    return trim_strings(sample_bookings(scanned, SAMPLE_FRACTION, SAMPLE_SEED))


def revenue_for_year(spark: SparkSession, silver_path: str, year: int) -> DataFrame:
    """Monthly hotel revenue of one arrival year from the partitioned silver table;
    the year filter prunes the scan to that year's folders."""
    silver = parquet.read_partitioned(spark, silver_path, SILVER_SCHEMA)
    return revenue_by_hotel_month(silver.filter(F.col("arrival_date_year") == year))


def revenue_by_hotel_month_for_year_from_tables(spark: SparkSession, folder: str, year: int = YEAR) -> DataFrame:
    root = run_folder(spark, "silver")
    path = f"{root}/bookings_enriched"
    build_bookings_enriched(
        spark, *bronze_frames(spark, folder), path, f"{root}/reports/bookings_enriched",
        partition_by=["arrival_date_year", "arrival_date_month_num"],
    )
    return revenue_for_year(spark, path, year)


QUARTER = 3


def revenue_for_quarter(spark: SparkSession, silver_path: str, year: int, quarter: int) -> DataFrame:
    """Quarterly hotel revenue from the partitioned silver table.

    The year and month-number filter prunes the scan to the three month
    folders of the quarter. Measures follow the monthly table's definitions.
    """
    from innsight.plans.gold import quarterly_revenue

    months = [3 * (quarter - 1) + m for m in (1, 2, 3)]
    silver = parquet.read_partitioned(spark, silver_path, SILVER_SCHEMA)
    period = silver.filter((F.col("arrival_date_year") == year) & F.col("arrival_date_month_num").isin(months))
    return quarterly_revenue(period)


def revenue_by_hotel_quarter_from_tables(spark: SparkSession, folder: str, year: int = YEAR, quarter: int = QUARTER) -> DataFrame:
    root = run_folder(spark, "silver")
    path = f"{root}/bookings_enriched"
    build_bookings_enriched(
        spark, *bronze_frames(spark, folder), path, f"{root}/reports/bookings_enriched",
        partition_by=["arrival_date_year", "arrival_date_month_num"],
    )
    return revenue_for_quarter(spark, path, year, quarter)
