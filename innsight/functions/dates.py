"""Date rules: month names, dates from parts and multi-layout status dates."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January to December, numbered 1 to 12.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]



def _month_map() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(n), F.lit(i)) for i, n in enumerate(MONTH_NAMES, 1)))

# Accepted status-date layouts, tried in this order: year-month-day with a
# four-digit year, day-month-year with a two-digit year (20yy), and
# day/month/year with a four-digit year. Month and day take one or two digits.
STATUS_DATE_LAYOUTS = ["yyyy-M-d", "d-M-yy", "d/M/yyyy"]
# The parser accepts further digits in every part; these pin their number. The first
# layout is read by a cast, much faster, which would also take a year 0 and white space.
_YMD_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DMY2_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}$"
_DMY4_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def month_number(name: Column) -> Column:
    """Exact, case-sensitive full English month name to 1..12; anything else is null."""
    return F.when(name.isNotNull(), F.try_element_at(_month_map(), name)).cast("int")


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of (year, month, day), or null when any part is null,
    the year lies outside 1000..9999 or the day does not exist. Never raises."""
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(year.between(1000, 9999), ts.cast("date"))


def arrival_date(year: Column, month_name: Column, day: Column) -> Column:
    """Arrival date from arrival year, full month name and day of month."""
    return date_from_parts(year, month_number(month_name), day)


def parse_status_date(text: Column) -> Column:
    """Parse a status date written yyyy-M-d, d-M-yy (20yy) or d/M/yyyy.

    The whole text must match one layout and form a real calendar date;
    otherwise the result is null. The layouts cannot match the same text, so
    the first that parses wins.
    """
    _, dmy2, dmy4 = STATUS_DATE_LAYOUTS
    return F.coalesce(
        F.when(text.rlike(_YMD_SHAPE), text.try_cast("date")),
        F.when(text.rlike(_DMY2_SHAPE), F.try_to_date(text, dmy2)),
        F.when(text.rlike(_DMY4_SHAPE), F.try_to_date(text, dmy4)),
    )
