"""Derived reservation columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import dates, recode


def add_arrival_date(df: DataFrame) -> DataFrame:
    """Add arrival_date_month_num and arrival_date."""
    month = dates.month_number(F.col("arrival_date_month"))
    return df.withColumn("arrival_date_month_num", month).withColumn(
        "arrival_date",
        dates.date_from_parts(F.col("arrival_date_year"), F.col("arrival_date_month_num"), F.col("arrival_date_day_of_month")),
    )


def add_stay_totals(df: DataFrame) -> DataFrame:
    """Add total_nights and total_guests."""
    return df.withColumns(
        {
            "total_nights": recode.total_nights(F.col("stays_in_weekend_nights"), F.col("stays_in_week_nights")),
            "total_guests": recode.total_guests(F.col("adults"), F.col("children"), F.col("babies")),
        }
    )


def add_booking_flags(df: DataFrame) -> DataFrame:
    """Add is_family and is_long_stay."""
    return df.withColumns(
        {
            "is_family": recode.is_family(F.col("children"), F.col("babies")),
            "is_long_stay": recode.is_long_stay(F.col("stays_in_weekend_nights"), F.col("stays_in_week_nights")),
        }
    )


def add_booking_revenue(df: DataFrame) -> DataFrame:
    """Add revenue: daily rate times nights for kept stays."""
    return df.withColumn(
        "revenue",
        recode.booking_revenue(
            F.col("is_canceled"), F.col("adr"), F.col("stays_in_weekend_nights"), F.col("stays_in_week_nights")
        ),
    )


def add_booking_status(df: DataFrame) -> DataFrame:
    """Add booking_status recoded from reservation_status."""
    return df.withColumn("booking_status", recode.booking_status(F.col("reservation_status")))


def add_derived_columns(df: DataFrame) -> DataFrame:
    """All eight derived silver columns, in silver order."""
    return add_booking_status(add_booking_revenue(add_booking_flags(add_stay_totals(add_arrival_date(df)))))
