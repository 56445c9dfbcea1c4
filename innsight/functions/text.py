"""Text rules: space trimming and strict numeric parsing of CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits.
INT_PATTERN = r"^[+-]?[0-9]+$"
# An optional sign, digits with an optional decimal point, an optional exponent; or NaN.
DOUBLE_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(col)


def parse_int(col: Column) -> Column:
    """Text to int: an optional sign and digits, else null (also on overflow)."""
    return F.when(col.rlike(INT_PATTERN), col.try_cast("int"))


def parse_double(col: Column) -> Column:
    """Text to double: decimal or exponent notation, or NaN, else null."""
    return F.when(col.rlike(DOUBLE_PATTERN), col.try_cast("double"))
