"""Per-reservation derived values: totals, flags, revenue and readable status."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw reservation status -> readable booking status; anything else is Unknown.
STATUS_CODES = {"Canceled": "Canceled", "No-Show": "NoShow", "Check-Out": "CheckedOut"}
UNKNOWN_STATUS = "Unknown"
LONG_STAY_NIGHTS = 7



def _status_map() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in STATUS_CODES.items()))


def total_nights(weekend: Column, week: Column) -> Column:
    """Weekend plus week nights; null for a null operand or a total beyond int."""
    return (weekend.cast("bigint") + week).try_cast("int")


def total_guests(adults: Column, children: Column, babies: Column) -> Column:
    """Adults plus children plus babies; null for a null operand or a total beyond int."""
    return (adults.cast("bigint") + children + babies).try_cast("int")


def is_family(children: Column, babies: Column) -> Column:
    """1 when any child or baby is booked, else 0; never null."""
    return F.when((children > 0) | (babies > 0), F.lit(1)).otherwise(F.lit(0))


def is_long_stay(weekend: Column, week: Column, nights: int = LONG_STAY_NIGHTS) -> Column:
    """1 for strictly more than ``nights`` nights, else 0; never null."""
    return F.when(weekend.cast("bigint") + week > nights, F.lit(1)).otherwise(F.lit(0))


def booking_revenue(is_canceled: Column, adr: Column, weekend: Column, week: Column) -> Column:
    """Daily rate times nights for kept stays (is_canceled = 0), otherwise 0.0."""
    return F.when(is_canceled == 0, adr * (weekend.cast("bigint") + week)).otherwise(F.lit(0.0)).cast("double")


def booking_status(status: Column) -> Column:
    """Exact recode of the reservation status; unlisted, empty or null give Unknown."""
    return F.coalesce(F.when(status.isNotNull(), F.try_element_at(_status_map(), status)), F.lit(UNKNOWN_STATUS))
