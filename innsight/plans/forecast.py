"""Room nights of the coming months, forecast from what was known on a past day.

A month's nights are those on the books that stay, and those still to be booked. How
many stay and how many are added is learnt from the same month one year earlier, seen
from one year before the past day. Both are measured over all hotels, as one hotel has
too few bookings a month; hotels share the nights still to come by their size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.lookup import sized_broadcast
from innsight.plans.gold import store_gold
from innsight.plans.silver import silver_from_tables
from innsight.sources.storage import checkpoint_root

FORECAST_DAY = dt.date(2016, 12, 31)


def monthly_positions(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Room nights per hotel and arrival month, as they came out and as they were known.

    ``actual`` is the outcome. All else uses only bookings made by ``as_of``, and
    cancellations recorded by then: ``held`` and ``held_before`` were on the books at
    ``as_of`` and one year before it, ``settled`` is not cancelled, and ``kept`` is the
    part of ``held_before`` that is not.
    """
    def made(day: Column) -> Column:
        return F.coalesce(F.date_sub("arrival_date", F.col("lead_time")) <= day, F.lit(False))

    def open_on(day: Column) -> Column:
        """No cancellation is recorded by ``day``; one without a date never is."""
        return ~F.coalesce((F.col("is_canceled") == 1) & (F.col("reservation_status_date") <= day), F.lit(False))

    def held(day: Column) -> Column:
        return made(day) & open_on(day) & (F.col("arrival_date") > day)

    day = F.lit(as_of)
    before = held(F.add_months(day, -12))
    conditions = {"actual": F.col("is_canceled") == 0, "held": held(day), "held_before": before, "settled": made(day) & open_on(day), "kept": before & open_on(day)}
    nights = F.col("total_nights").cast("bigint")
    return silver.where("arrival_date is not null").groupBy("hotel", F.trunc("arrival_date", "month").alias("month")).agg(
        F.count_if(made(day)).alias("known"), *[F.coalesce(F.sum(F.when(c, nights)), F.lit(0)).alias(name) for name, c in conditions.items()]
    )


def room_night_forecast(silver: DataFrame, as_of: dt.date = FORECAST_DAY) -> DataFrame:
    """Forecast and actual room nights per hotel and month after ``as_of``, and those a year earlier.

    Every hotel with a booking made by ``as_of`` has a row for each month up to the last
    arrival. More than a year ahead little is known of the month a year earlier, so such
    forecasts are low.
    """
    checkpoint_root(silver.sparkSession)
    positions = monthly_positions(silver, as_of).checkpoint()
    this_month = as_of.replace(day=1)
    next_month = (this_month + dt.timedelta(32)).replace(day=1)
    recent = (F.col("month") > F.add_months(F.lit(this_month), -12)) & (F.col("month") <= F.lit(this_month))
    size = F.coalesce(F.sum(F.when(recent, F.col("settled"))), F.lit(0))
    last_month, all_sizes = positions.agg(F.max("month"), size).first()
    if last_month is None or last_month < next_month:
        last_month, positions = next_month, positions.limit(0)

    months = F.explode(F.sequence(F.lit(next_month), F.lit(last_month), F.expr("interval 1 month"))).alias("month")
    hotels = positions.groupBy("hotel").agg(F.sum("known").alias("known"), size.alias("size")).where("known > 0")
    none = F.lit(0).cast("bigint")
    parts = [
        hotels.select("hotel", months, "size", none.alias("held"), none.alias("actual"), none.alias("last_year")),
        positions.select("hotel", "month", F.lit(None).cast("bigint").alias("size"), "held", "actual", none.alias("last_year")),
        positions.select("hotel", F.add_months("month", 12).alias("month"), F.lit(None).cast("bigint").alias("size"), none.alias("held"), none.alias("actual"), F.col("actual").alias("last_year")),
    ]
    listed = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("hotel", "month").agg(
        F.max("size").alias("size"), *[F.sum(c).alias(c) for c in ("held", "actual", "last_year")]
    ).where("size is not null")

    learnt = positions.groupBy(F.add_months("month", 12).alias("month")).agg(
        F.try_divide(F.sum("kept"), F.sum("held_before")).alias("stays"), (F.sum("settled") - F.sum("kept")).alias("added")
    )
    stays = F.col("held") * F.coalesce("stays", F.lit(1.0))
    added = F.coalesce("added", F.lit(0)) * F.col("size") / F.lit(float(all_sizes or 1))
    return listed.join(sized_broadcast(learnt), "month", "left").select(
        "hotel", F.col("month").alias("arrival_month"), F.greatest(F.lit(0.0), stays + added).alias("forecast_room_nights"),
        F.col("actual").alias("actual_room_nights"), F.col("last_year").alias("last_year_room_nights"),
    )


def room_night_forecast_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return store_gold(spark, room_night_forecast(silver_from_tables(spark, folder)), "room_night_forecast")
