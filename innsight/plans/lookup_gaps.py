"""Hotels and countries that reservations name but the reference tables lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.measures import exact_money_sum
from innsight.functions.recode import booking_revenue
from innsight.operators.clean import filter_invalid
from innsight.operators.lookup import sized_broadcast
from innsight.plans.bronze import bronze_frames
from innsight.plans.silver import typed_rows


def normalised(key: Column) -> Column:
    """A key in lower case without spaces, tabs and line breaks around it; accents stay."""
    return F.lower(F.btrim(key, F.lit(" \t\r\n")))


def unmatched_keys(bookings: DataFrame, key: str, reference: DataFrame, reference_key: str, dimension: str) -> DataFrame:
    """Values of ``key`` that equal no reference key, with bookings, revenue and a likely key.

    Bookings are added up per value first, so both joins see one row for each value. The
    likely key is the one that is equal when both are normalised; of several the first.
    """
    revenue = F.coalesce(booking_revenue(F.col("is_canceled"), F.col("adr"), F.col("stays_in_weekend_nights"), F.col("stays_in_week_nights")), F.lit(0.0))
    named = bookings.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("bookings"), exact_money_sum(revenue).alias("revenue"))
    known = reference.select(F.col(reference_key).alias("key")).where("key is not null").distinct()
    likely = known.groupBy(normalised(F.col("key")).alias("plain")).agg(F.min("key").alias("suggested_key"))
    missing = named.join(sized_broadcast(known), "key", "left_anti").withColumn("plain", normalised(F.col("key")))
    found = missing.join(sized_broadcast(likely), "plain", "left")
    return found.select(F.lit(dimension).alias("dimension"), "key", "bookings", "revenue", "suggested_key")


def unmatched_lookup_keys(bookings: DataFrame, countries: DataFrame, hotels: DataFrame) -> DataFrame:
    """Unmatched hotel names and country codes of typed reservations, which enrichment
    leaves without attributes. No row means that all are known."""
    missing = unmatched_keys(bookings, "hotel", hotels, "hotel_name", "hotels")
    return missing.unionByName(unmatched_keys(bookings, "country", countries, "country_code", "countries"))


def unmatched_lookup_keys_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    bookings, countries, hotels = bronze_frames(spark, folder)
    return unmatched_lookup_keys(filter_invalid(typed_rows(bookings)), countries, hotels)
