"""Demand tables: what is on the books, what is lost later, and how full hotels get.

A booking counts over a range of days: from the day it was made to the day it was
cancelled or the guests leave. These jobs turn each booking into the two ends of its
range and add up changes per day. So a long stay or an early booking costs two rows,
and each group has one row for a day at most before any running sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions.measures import MONEY_SCALE, exact_ratio, exact_value_sum
from innsight.plans.gold import REVENUE_KEYS, store_gold
from innsight.plans.silver import silver_from_tables

PACE_DAY = dt.date(2016, 12, 31)


def on_the_books(day: Column) -> Column:
    """Whether a silver row was a live booking for a later arrival at the end of ``day``."""
    made = F.date_sub("arrival_date", F.col("lead_time")) <= day
    live = (F.col("is_canceled") == 0) | (F.col("reservation_status_date") > day)
    return F.coalesce(made & (F.col("arrival_date") > day) & live, F.lit(False))


def booking_pace(silver: DataFrame, as_of: dt.date = PACE_DAY) -> DataFrame:
    """Bookings, room nights and value on the books per hotel and arrival month, and the
    position of the same month one year earlier.

    One pass: a booking adds to its own month if it was on the books at ``as_of``, and to
    the month a year later if it was at ``as_of`` minus one year. Value is the daily rate
    times nights, also of bookings cancelled later.
    """
    day = F.lit(as_of)
    sides = F.array(
        F.struct(on_the_books(day).alias("held"), F.lit(0).alias("years")),
        F.struct(on_the_books(F.add_months(day, -12)).alias("held"), F.lit(1).alias("years")),
    )
    held = silver.select(*REVENUE_KEYS, "total_nights", "adr", F.explode(F.filter(sides, lambda s: s["held"])).alias("side"))
    keys = [F.col("hotel"), (F.col("arrival_date_year") + F.col("side.years")).alias("arrival_date_year"), F.col("arrival_date_month_num")]

    def measures(years: int, suffix: str) -> list[Column]:
        which = F.col("side.years") == years
        nights = F.when(which, F.col("total_nights"))
        return [
            F.count_if(which).alias(f"bookings{suffix}"),
            F.coalesce(F.sum(nights.cast("bigint")), F.lit(0)).alias(f"room_nights{suffix}"),
            exact_value_sum(F.when(which, F.col("adr")), nights).alias(f"booked_value{suffix}"),
        ]

    return held.groupBy(*keys).agg(*measures(0, ""), *measures(1, "_last_year"))


def cancellation_timing(silver: DataFrame) -> DataFrame:
    """Per market segment and day before arrival: bookings held, and those lost later.

    A booking is held from ``lead_time`` days before arrival down to the day after it was
    cancelled. A cancelled one without a date never counts.
    """
    lost = F.col("is_canceled") == 1
    gone = F.datediff("arrival_date", "reservation_status_date") + 1
    least = F.when(F.col("is_canceled") == 0, F.lit(1)).otherwise(F.when(gone.isNotNull(), F.greatest(F.lit(1), gone)))
    value = F.col("adr").try_cast(f"decimal(28,{MONEY_SCALE})") * F.col("total_nights").cast("decimal(9,0)")
    held = silver.select("market_segment", "lead_time", least.alias("least"), lost.cast("int").alias("lost"), F.when(lost, value).otherwise(F.lit(0)).cast(f"decimal(36,{MONEY_SCALE})").alias("value"))
    held = held.where("least <= lead_time")
    ends = F.explode(F.array(F.struct(F.col("least").alias("day"), F.lit(1).alias("sign")), F.struct((F.col("lead_time") + 1).alias("day"), F.lit(-1).alias("sign"))))
    changes = held.select("market_segment", "lost", "value", ends.alias("end")).groupBy("market_segment", "end.day").agg(
        F.sum("end.sign").alias("held"), F.sum(F.col("end.sign") * F.col("lost")).alias("lost"),
        F.sum(F.when(F.col("end.sign") > 0, F.col("value")).otherwise(-F.col("value"))).cast(f"decimal(36,{MONEY_SCALE})").alias("value"),
    )
    by_day = Window.partitionBy("market_segment").orderBy("day")
    running = changes.select(
        "market_segment", "day", F.lead("day").over(by_day).alias("next"),
        *[F.sum(c).over(by_day).alias(c) for c in ("held", "lost", "value")],
    )
    days = running.where("held > 0").select("market_segment", F.explode(F.sequence(F.col("day"), F.col("next") - 1)).alias("days_before_arrival"), "held", "lost", "value")
    return days.select(
        "market_segment", "days_before_arrival", F.col("held").alias("on_books"), F.col("lost").alias("lost_later"),
        exact_ratio(F.col("lost"), F.col("held"), 4).alias("loss_rate"), F.round("value", 2).cast("double").alias("value_lost"),
    )


def peak_rooms_in_use(silver: DataFrame) -> DataFrame:
    """Peak number of rooms in use per hotel and room type, and use measured against it.

    Each stay that was not cancelled takes a room on its arrival date and frees it after
    its nights. Between two such days the number of rooms in use stays the same.
    """
    keys = ["hotel", "assigned_room_type"]
    stays = silver.where("is_canceled = 0 and total_nights > 0 and arrival_date is not null")
    ends = F.explode(F.array(F.struct(F.col("arrival_date").alias("day"), F.lit(1).alias("rooms")), F.struct(F.date_add("arrival_date", F.col("total_nights")).alias("day"), F.lit(-1).alias("rooms"))))
    changes = stays.select(*keys, ends.alias("end")).groupBy(*keys, "end.day").agg(F.sum("end.rooms").alias("change"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    spans = changes.select(*keys, "day", F.datediff(F.lead("day").over(by_day), "day").alias("nights"), F.sum("change").over(by_day).alias("rooms")).where("nights > 0")
    levels = spans.groupBy(*keys, "rooms").agg(F.min("day").alias("day"), F.sum("nights").alias("nights"))
    best = F.max(F.struct("rooms", "day", "nights"))
    total = levels.groupBy(*keys).agg(best.alias("peak"), F.sum(F.col("rooms") * F.col("nights")).alias("room_nights"), F.sum("nights").alias("nights"))
    rate = exact_ratio(F.col("room_nights"), F.col("peak.rooms") * F.col("nights"), 4)
    return total.select(*keys, F.col("peak.rooms").alias("peak_rooms"), F.col("peak.day").alias("peak_start"), F.col("peak.nights").alias("peak_nights"), "room_nights", rate.alias("occupancy_rate"))


def booking_pace_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return store_gold(spark, booking_pace(silver_from_tables(spark, folder)), "booking_pace")


def cancellation_timing_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return store_gold(spark, cancellation_timing(silver_from_tables(spark, folder)), "cancellation_timing")


def peak_rooms_in_use_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return store_gold(spark, peak_rooms_in_use(silver_from_tables(spark, folder)), "peak_rooms_in_use")
