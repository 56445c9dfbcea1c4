"""Gold: KPI tables aggregated from silver reservations.

Every table is one grouped aggregate. Spark computes partial aggregates in
each task before the shuffle, so a hotel or segment holding a large share of
the rows costs one partial row per task, not a hot reducer. Money measures are
exact decimal sums; means and rates are rounded half away from zero.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.measures import (
    cancellation_rate,
    exact_money_mean,
    exact_money_sum,
    exact_ratio,
    rounded_int_mean,
    safe_ratio,
)
from innsight.operators.ordering import top_k, with_global_position
from innsight.plans.silver import silver_from_tables
from innsight.sources import parquet
from innsight.sources.storage import run_folder

TOP_COUNTRIES = 20
TOP_HOTELS = 10


def _effective() -> Column:
    return F.col("is_canceled") == 0


def _rows() -> Column:
    return F.count(F.lit(1))


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


REVENUE_KEYS = ["hotel", "arrival_date_year", "arrival_date_month_num"]


def revenue_groups(silver: DataFrame) -> DataFrame:
    """Monthly hotel revenue measures, unordered (also valid on a stream)."""
    eff = _effective()
    agg = silver.groupBy(*REVENUE_KEYS).agg(
        _rows().alias("total_bookings"),
        F.count_if(eff).alias("effective_bookings"),
        F.sum("is_canceled").cast("bigint").alias("cancelled_bookings"),
        exact_money_sum(F.col("revenue")).alias("total_revenue"),
        exact_money_mean(F.col("adr"), cond=eff).alias("avg_adr"),
        F.coalesce(F.sum(F.when(eff, F.col("total_nights"))), F.lit(0)).cast("bigint").alias("total_nights_sold"),
    )
    return agg.withColumn("cancellation_rate", cancellation_rate(F.col("cancelled_bookings"), F.col("total_bookings")))


def quarterly_revenue(silver: DataFrame) -> DataFrame:
    """Bookings, revenue, nights sold and cancellation rate per hotel and arrival quarter."""
    eff = _effective()
    quarter = F.ceil(F.col("arrival_date_month_num") / 3).cast("int")
    agg = silver.withColumn("arrival_quarter", quarter).groupBy("hotel", "arrival_date_year", "arrival_quarter").agg(
        _rows().alias("total_bookings"),
        F.count_if(eff).alias("effective_bookings"),
        F.sum("is_canceled").cast("bigint").alias("cancelled_bookings"),
        exact_money_sum(F.col("revenue")).alias("total_revenue"),
        exact_money_mean(F.col("adr"), cond=eff).alias("avg_adr"),
        F.coalesce(F.sum(F.when(eff, F.col("total_nights"))), F.lit(0)).cast("bigint").alias("total_nights_sold"),
    )
    rated = agg.withColumn("cancellation_rate", cancellation_rate(F.col("cancelled_bookings"), F.col("total_bookings")))
    return rated.orderBy(*_asc("hotel", "arrival_date_year", "arrival_quarter"))


def order_revenue(groups: DataFrame) -> DataFrame:
    return groups.orderBy(*_asc(*REVENUE_KEYS))


def revenue_by_hotel_month(silver: DataFrame) -> DataFrame:
    """Monthly bookings, revenue, nights sold and cancellation rate per hotel,
    ordered by hotel, year and month."""
    return order_revenue(revenue_groups(silver))


def occupancy_by_night(silver: DataFrame) -> DataFrame:
    """Rooms sold, guests in house, arrivals and room revenue per hotel and night.

    Each stay that was not cancelled occupies a room from its arrival date for its
    number of nights, at its daily rate.
    """
    stays = silver.filter(_effective() & (F.col("total_nights") > 0) & F.col("arrival_date").isNotNull())
    nights = stays.select("hotel", "arrival_date", "total_guests", "adr", F.explode(F.sequence(F.lit(0), F.col("total_nights") - 1)).alias("night_of_stay"))
    return nights.groupBy("hotel", F.date_add("arrival_date", F.col("night_of_stay")).alias("night")).agg(
        _rows().alias("rooms_sold"),
        F.sum("total_guests").cast("bigint").alias("guests"),
        F.count_if(F.col("night_of_stay") == 0).alias("arrivals"),
        exact_money_sum(F.col("adr")).alias("room_revenue"),
    )


SEGMENT_KEYS = ["market_segment", "distribution_channel", "customer_type"]


def cancellation_by_segment(silver: DataFrame) -> DataFrame:
    """Cancellations and booking lead per segment, channel and customer type."""
    agg = silver.groupBy(*SEGMENT_KEYS).agg(
        _rows().alias("total_bookings"),
        F.sum("is_canceled").cast("bigint").alias("cancelled_bookings"),
        rounded_int_mean(F.col("lead_time")).alias("avg_lead_time"),
        rounded_int_mean(F.col("total_of_special_requests")).alias("avg_special_requests"),
    )
    rated = agg.withColumn("cancellation_rate", cancellation_rate(F.col("cancelled_bookings"), F.col("total_bookings")))
    return order_segments(rated)


def order_segments(groups: DataFrame) -> DataFrame:
    return groups.orderBy(F.col("cancellation_rate").desc_nulls_last(), *_asc(*SEGMENT_KEYS))


COUNTRY_KEYS = ["country", "country_name", "continent"]


def country_revenue(silver: DataFrame) -> DataFrame:
    """Revenue measures of non-cancelled bookings per guest country."""
    return (
        silver.filter(_effective())
        .groupBy(*COUNTRY_KEYS)
        .agg(
            _rows().alias("effective_bookings"),
            exact_money_sum(F.col("revenue")).alias("total_revenue"),
            exact_money_mean(F.col("revenue")).alias("avg_ticket"),
            rounded_int_mean(F.col("lead_time")).alias("avg_lead_time"),
        )
    )


def top_countries_by_revenue(silver: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """The ``k`` guest countries with the most revenue; ties by the keys ascending."""
    return order_countries(country_revenue(silver)).limit(k)


def order_countries(groups: DataFrame) -> DataFrame:
    return groups.orderBy(F.col("total_revenue").desc_nulls_last(), *_asc(*COUNTRY_KEYS))


def guest_stay_profile(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Mean stay length and party size, and long-stay and family shares, per ``keys``."""
    return silver.groupBy(*keys).agg(
        _rows().alias("total_bookings"),
        rounded_int_mean(F.col("total_nights")).alias("avg_total_nights"),
        rounded_int_mean(F.col("total_guests")).alias("avg_total_guests"),
        exact_ratio(F.count_if(F.col("is_long_stay") == 1), _rows(), 4).alias("pct_long_stay"),
        exact_ratio(F.count_if(F.col("is_family") == 1), _rows(), 4).alias("pct_family"),
    )


def guest_stay_profile_by_hotel(silver: DataFrame) -> DataFrame:
    return guest_stay_profile(silver, ["hotel", "customer_type"])


def guest_stay_profile_by_continent(silver: DataFrame) -> DataFrame:
    return guest_stay_profile(silver, ["continent", "is_family"])


def grouped_measures(silver: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Bookings, special requests and mean lead time per channel and deposit type."""
    keys = keys or ["distribution_channel", "deposit_type"]
    return silver.groupBy(*keys).agg(
        _rows().alias("bookings"),
        F.sum("total_of_special_requests").cast("bigint").alias("total_special_requests"),
        rounded_int_mean(F.col("lead_time")).alias("avg_lead_time"),
    )


def conditional_measures(silver: DataFrame) -> DataFrame:
    """Measures over non-cancelled bookings only, per hotel and arrival year."""
    eff = _effective()
    return silver.groupBy("hotel", "arrival_date_year").agg(
        F.count_if(eff).alias("effective_bookings"),
        F.coalesce(F.sum(F.when(eff, F.col("total_nights"))), F.lit(0)).cast("bigint").alias("effective_nights"),
        exact_money_mean(F.col("adr"), cond=eff).alias("effective_avg_adr"),
    )


def cancellation_rate_by_customer_type(silver: DataFrame) -> DataFrame:
    """Cancellation rate per customer type, 0.0 for an empty group."""
    agg = silver.groupBy("customer_type").agg(
        _rows().alias("total_bookings"), F.sum("is_canceled").cast("bigint").alias("cancelled_bookings")
    )
    return agg.withColumn("cancellation_rate", cancellation_rate(F.col("cancelled_bookings"), F.col("total_bookings")))


def repeated_guest_share(silver: DataFrame) -> DataFrame:
    """Share of repeated guests per market segment, as an unrounded fraction."""
    agg = silver.groupBy("market_segment").agg(
        F.sum("is_repeated_guest").cast("bigint").alias("repeated_guests"), _rows().alias("total_bookings")
    )
    return agg.withColumn("repeated_share", safe_ratio(F.col("repeated_guests"), F.col("total_bookings")))


def ranked_revenue(revenue: DataFrame) -> DataFrame:
    """Monthly hotel revenue rows with their global 1-based position by revenue."""
    order = [F.col("total_revenue").desc_nulls_last(), *_asc(*REVENUE_KEYS)]
    placed = with_global_position(revenue, order, "position")
    return placed.select("position", *REVENUE_KEYS, "total_revenue")


def top_hotels_by_revenue(silver: DataFrame, k: int = TOP_HOTELS) -> DataFrame:
    """The ``k`` hotels with the most revenue from non-cancelled bookings, ranked."""
    per_hotel = silver.filter(_effective()).groupBy("hotel").agg(
        _rows().alias("effective_bookings"), exact_money_sum(F.col("revenue")).alias("total_revenue")
    )
    return top_k(per_hotel, [F.col("total_revenue").desc_nulls_last(), F.col("hotel").asc_nulls_first()], k)


def write_gold(df: DataFrame, path: str) -> int:
    """Write a gold table as compressed Parquet, replacing it; returns its row count,
    observed during the write."""
    from pyspark.sql import Observation

    obs = Observation("gold_rows")
    parquet.write_parquet(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


# Entry points over stored tables: silver is built lazily, so each KPI is one
# pass over the reservations.


def store_gold(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a gold table, report its row count and read it back."""
    path = f"{run_folder(spark, 'gold')}/{name}"
    logging.getLogger(__name__).info("%s: %d rows", name, write_gold(df, path))
    return spark.read.parquet(path)


def revenue_by_hotel_month_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return order_revenue(store_gold(spark, revenue_by_hotel_month(silver_from_tables(spark, folder)), "revenue_by_hotel_month"))


def cancellation_by_segment_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return order_segments(store_gold(spark, cancellation_by_segment(silver_from_tables(spark, folder)), "cancellation_by_segment"))


def top_countries_by_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return order_countries(store_gold(spark, top_countries_by_revenue(silver_from_tables(spark, folder)), "top_countries_by_revenue"))


def occupancy_by_night_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return store_gold(spark, occupancy_by_night(silver_from_tables(spark, folder)), "occupancy_by_night")


def guest_stay_profile_by_hotel_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return guest_stay_profile_by_hotel(silver_from_tables(spark, folder))


def guest_stay_profile_by_continent_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return guest_stay_profile_by_continent(silver_from_tables(spark, folder))


def grouped_measures_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return grouped_measures(silver_from_tables(spark, folder))


def conditional_measures_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return conditional_measures(silver_from_tables(spark, folder))


def cancellation_rate_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_rate_by_customer_type(silver_from_tables(spark, folder))


def safe_ratio_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_guest_share(silver_from_tables(spark, folder))


def ordered_output_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_revenue(revenue_groups(silver_from_tables(spark, folder)))


def top_k_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_hotels_by_revenue(silver_from_tables(spark, folder))
