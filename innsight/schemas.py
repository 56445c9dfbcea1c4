"""Declared schemas of the reservation tables, in their column order."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """Build a nullable StructType from (name, simple type name) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


# The delivered reservation file, bound by position: 32 columns.
BOOKINGS_COLUMNS: list[tuple[str, str]] = [
    ("hotel", "string"),
    ("is_canceled", "int"),
    ("lead_time", "int"),
    ("arrival_date_year", "int"),
    ("arrival_date_month", "string"),
    ("arrival_date_week_number", "int"),
    ("arrival_date_day_of_month", "int"),
    ("stays_in_weekend_nights", "int"),
    ("stays_in_week_nights", "int"),
    ("adults", "int"),
    ("children", "double"),
    ("babies", "int"),
    ("meal", "string"),
    ("country", "string"),
    ("market_segment", "string"),
    ("distribution_channel", "string"),
    ("is_repeated_guest", "int"),
    ("previous_cancellations", "int"),
    ("previous_bookings_not_canceled", "int"),
    ("reserved_room_type", "string"),
    ("assigned_room_type", "string"),
    ("booking_changes", "int"),
    ("deposit_type", "string"),
    ("agent", "double"),
    ("company", "double"),
    ("days_in_waiting_list", "int"),
    ("customer_type", "string"),
    ("adr", "double"),
    ("required_car_parking_spaces", "int"),
    ("total_of_special_requests", "int"),
    ("reservation_status", "string"),
    ("reservation_status_date", "string"),
]
BOOKINGS_SCHEMA = struct(BOOKINGS_COLUMNS)
BOOKING_NAMES = [n for n, _ in BOOKINGS_COLUMNS]

COUNTRIES_COLUMNS = [("country_code", "string"), ("country_name", "string"), ("continent", "string")]
COUNTRIES_SCHEMA = struct(COUNTRIES_COLUMNS)

HOTELS_COLUMNS = [
    ("hotel_name", "string"),
    ("city", "string"),
    ("country_code", "string"),
    ("star_rating", "int"),
    ("opened_year", "int"),
]
HOTELS_SCHEMA = struct(HOTELS_COLUMNS)

# A delivered CSV file stored one line per row, with its lineage.
BOOKING_FILES_COLUMNS = [
    ("file_name", "string"),
    ("line_number", "int"),
    ("line", "string"),
    ("received_at", "timestamp"),
]
BOOKING_FILES_SCHEMA = struct(BOOKING_FILES_COLUMNS)
LINEAGE_COLUMNS = ["file_name", "line_number"]

# Silver: the 32 columns retyped, then 13 derived and looked-up columns.
SILVER_RETYPED = {"children": "int", "reservation_status_date": "date"}
SILVER_ADDED_COLUMNS: list[tuple[str, str]] = [
    ("arrival_date_month_num", "int"),
    ("arrival_date", "date"),
    ("total_nights", "int"),
    ("total_guests", "int"),
    ("is_family", "int"),
    ("is_long_stay", "int"),
    ("revenue", "double"),
    ("booking_status", "string"),
    ("country_name", "string"),
    ("continent", "string"),
    ("hotel_city", "string"),
    ("hotel_star_rating", "int"),
    ("hotel_opened_year", "int"),
]
TYPED_BOOKINGS_COLUMNS = [(n, SILVER_RETYPED.get(n, t)) for n, t in BOOKINGS_COLUMNS]
SILVER_COLUMNS = TYPED_BOOKINGS_COLUMNS + SILVER_ADDED_COLUMNS
SILVER_SCHEMA = struct(SILVER_COLUMNS)
SILVER_NAMES = [n for n, _ in SILVER_COLUMNS]


def simple_type(dt: T.DataType) -> str:
    """Short type name as written in reports: int, bigint, double, string, date, ..."""
    return dt.simpleString()
