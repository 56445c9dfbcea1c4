"""Single steps of the silver build, each applied to the stored tables.

These expose every rule of the silver job on its own: trimming, retyping,
date parsing, filling, the validity filter and its audit, derived columns,
lookups, the key guard, null profiles and the schema check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators import clean, derive, lookup
from innsight.plans.bronze import bronze_frames
from innsight.plans.silver import typed_rows
from innsight.quality import contract, profile
from innsight.sources import parquet, tables
from innsight.sources.storage import run_folder


def _bronze_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return clean.trim_strings(tables.load(spark, folder, "bookings"))


def trim_strings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column of the reservations trimmed of spaces."""
    return clean.trim_strings(tables.load(spark, folder, "bookings"))


def cast_columns_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze reservations in their silver types (strict: a NaN child count fails)."""
    return clean.cast_columns(_bronze_bookings(spark, folder))


def parse_dates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Status date text and its parsed date."""
    from innsight.functions.dates import parse_status_date

    b = _bronze_bookings(spark, folder)
    return b.select("reservation_status_date", parse_status_date(F.col("reservation_status_date")).alias("status_date"))


def fill_defaults_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Retyped reservations with documented defaults filled."""
    return typed_rows(_bronze_bookings(spark, folder))


def filter_invalid_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations that have guests and a non-negative rate."""
    return clean.filter_invalid(typed_rows(_bronze_bookings(spark, folder)))


def filter_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed per validity rule, each row charged to its first failure."""
    return clean.filter_audit(typed_rows(_bronze_bookings(spark, folder)))


def quarantine_rejects_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reservations the validity filter removes, with the rule each failed,
    to a quarantine table; read it back."""
    path = f"{run_folder(spark, 'rejects')}/bookings_rejected"
    parquet.write_parquet(clean.quarantine_rejects(typed_rows(_bronze_bookings(spark, folder))), path)
    return spark.read.parquet(path)


def stay_totals_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Total nights and guests of each retyped reservation, before filling."""
    cast = clean.cast_columns(_bronze_bookings(spark, folder))
    operands = ["stays_in_weekend_nights", "stays_in_week_nights", "adults", "children", "babies"]
    return derive.add_stay_totals(cast.select(*operands))


def booking_flags_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Family and long-stay flags of each retyped reservation."""
    cast = clean.cast_columns(_bronze_bookings(spark, folder))
    return derive.add_booking_flags(cast.select("children", "babies", "stays_in_weekend_nights", "stays_in_week_nights"))


def booking_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each retyped reservation."""
    cast = clean.cast_columns(_bronze_bookings(spark, folder))
    return derive.add_booking_revenue(cast.select("is_canceled", "adr", "stays_in_weekend_nights", "stays_in_week_nights"))


def enrich_countries_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Filled reservations with country name and continent looked up."""
    bookings, countries, _ = bronze_frames(spark, folder)
    return lookup.enrich_countries(typed_rows(bookings), countries)


def enrich_hotels_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Filled reservations with hotel city, star rating and opening year looked up."""
    bookings, _, hotels = bronze_frames(spark, folder)
    return lookup.enrich_hotels(typed_rows(bookings), hotels)


def lookup_key_guard_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reference keys that repeat and would multiply bookings on lookup."""
    _, countries, hotels = bronze_frames(spark, folder)
    return lookup.lookup_key_guard(countries, hotels)


def null_profile_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing values per column of the stored reservations."""
    return profile.null_profile(tables.load(spark, folder, "bookings", declared=False))


def check_schema_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Contract columns that the stored reservations lack or type differently."""
    return contract.check_schema(tables.load(spark, folder, "bookings", declared=False))
