"""Silver: typed, filled, filtered, derived and enriched reservations.

The job makes two passes over the reservations: one aggregate with every contract
check, which reads only the columns that are checked, and the write. The
validity-filter counts are observed during the first pass. Missing values of the
columns that may have them are counted in the written table, where no value has to
be derived again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from innsight.operators.clean import cast_columns, fill_defaults, filter_audit_measures, filter_invalid, trim_strings
from innsight.operators.derive import add_derived_columns
from innsight.operators.lookup import MAX_BROADCAST_ROWS, assert_unique_keys, enrich_countries, enrich_hotels
from innsight.plans.bronze import bronze_frames
from innsight.quality import contract, profile
from innsight.schemas import SILVER_NAMES, SILVER_SCHEMA
from innsight.sources import parquet, tables
from innsight.sources.storage import run_folder

DATASET = "bookings_enriched"


def typed_rows(bronze_bookings: DataFrame, lenient: bool = False) -> DataFrame:
    """Bronze reservations retyped and filled, before the validity filter."""
    return fill_defaults(cast_columns(bronze_bookings, lenient))


def silver_rows(
    bronze_bookings: DataFrame,
    countries: DataFrame,
    hotels: DataFrame,
    keep: list[str] | None = None,
    lenient: bool = False,
    audit: Observation | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The 45 silver columns (after ``keep`` columns such as lineage), lazily.

    ``audit``, when given, observes the validity-filter counts of the first
    action that runs over the result.
    """
    typed = typed_rows(bronze_bookings, lenient)
    if audit is not None:
        typed = typed.observe(audit, *filter_audit_measures())
    derived = add_derived_columns(filter_invalid(typed))
    enriched = enrich_hotels(
        enrich_countries(derived, countries, max_broadcast_rows=max_broadcast_rows),
        hotels,
        max_broadcast_rows=max_broadcast_rows,
    )
    return enriched.select(*(keep or []), *SILVER_NAMES)


def silver_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows built lazily from the stored bookings, countries and hotels."""
    return silver_rows(*bronze_frames(spark, folder))


@dataclass
class SilverResult:
    rows: int
    filters: dict[str, int]
    report_path: str


def build_bookings_enriched(
    spark: SparkSession,
    bookings: DataFrame,
    countries: DataFrame,
    hotels: DataFrame,
    silver_path: str,
    report_path: str,
    generated_at: dt.datetime | None = None,
    partition_by: list[str] | None = None,
    guard_keys: bool = False,
) -> SilverResult:
    """Build, validate and write the silver table, then its quality report.

    Inputs are bronze (trimmed) frames. Any contract violation stops the job
    before anything is written and names column, check and count. The report
    goes to ``report_path``, outside the table folder, after the table. With
    ``guard_keys`` the job first fails, naming them, on dimension keys that
    repeat and would multiply bookings; by default such keys repeat bookings.
    """
    if guard_keys:
        assert_unique_keys(countries, hotels)
    audit = Observation("silver_filters")
    silver = silver_rows(bookings, countries, hotels, audit=audit)
    gate = silver.agg(F.count(F.lit(1)).alias("rows"), *contract.check_measures(silver)).collect()[0]
    violations = contract.violations_from(silver, gate, gate["rows"])
    if violations:
        raise contract.ContractViolation(violations)
    filters = {k: int(v) for k, v in audit.get.items() if k in ("no_guests_removed", "negative_adr_removed")}
    parquet.write_parquet(silver, silver_path, partition_by=partition_by)
    # The gate has shown that the other columns miss no value.
    open_columns = [c for c in silver.columns if c not in contract.NOT_NULL]
    written = parquet.read_partitioned(spark, silver_path, silver.schema).select(*open_columns)
    counts = profile.null_counts(written).collect()[0]
    missing = {c: counts[f"m{i}"] for i, c in enumerate(open_columns)}
    missing = [missing.get(c, 0) for c in silver.columns]
    report = profile.report_frame(spark, DATASET, silver.schema, gate["rows"], missing, filters, generated_at)
    profile.write_report(report, report_path)
    return SilverResult(rows=int(gate["rows"]), filters=filters, report_path=report_path)


def bookings_enriched_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver job on the stored tables into a fresh folder; read it back."""
    root = run_folder(spark, "silver")
    build_bookings_enriched(spark, *bronze_frames(spark, folder), f"{root}/bookings_enriched", f"{root}/reports/bookings_enriched")
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{root}/bookings_enriched")


def guarded_enrichment_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver job with the checked hotel register in place of the hotels,
    failing before any write if a lookup key repeats; read the table back."""
    root = run_folder(spark, "silver")
    bookings, countries, _ = bronze_frames(spark, folder)
    register = trim_strings(tables.load(spark, folder, "hotel_register"))
    build_bookings_enriched(
        spark, bookings, countries, register, f"{root}/bookings_enriched", f"{root}/reports/bookings_enriched", guard_keys=True
    )
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{root}/bookings_enriched")


def quality_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver job and read back the quality report it wrote."""
    root = run_folder(spark, "silver")
    res = build_bookings_enriched(spark, *bronze_frames(spark, folder), f"{root}/bookings_enriched", f"{root}/reports/bookings_enriched")
    return spark.read.schema(profile.REPORT_SCHEMA).json(res.report_path)


def partitioned_silver_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver partitioned by arrival year and month number; read it back."""
    root = run_folder(spark, "silver")
    path = f"{root}/bookings_enriched"
    build_bookings_enriched(
        spark, *bronze_frames(spark, folder), path, f"{root}/reports/bookings_enriched",
        partition_by=["arrival_date_year", "arrival_date_month_num"],
    )
    return parquet.read_partitioned(spark, path, SILVER_SCHEMA)
