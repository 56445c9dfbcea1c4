"""Column-level rules, each a composition of Spark built-in expressions."""

from innsight.functions.dates import arrival_date, month_number, parse_status_date
from innsight.functions.measures import (
    exact_money_mean,
    exact_money_sum,
    exact_ratio,
    rounded_int_mean,
    safe_ratio,
)
from innsight.functions.recode import (
    booking_revenue,
    booking_status,
    is_family,
    is_long_stay,
    total_guests,
    total_nights,
)
from innsight.functions.text import parse_double, parse_int, trim_spaces

__all__ = [
    "arrival_date",
    "booking_revenue",
    "booking_status",
    "exact_money_mean",
    "exact_money_sum",
    "exact_ratio",
    "is_family",
    "is_long_stay",
    "month_number",
    "parse_double",
    "parse_int",
    "parse_status_date",
    "rounded_int_mean",
    "safe_ratio",
    "total_guests",
    "total_nights",
    "trim_spaces",
]
