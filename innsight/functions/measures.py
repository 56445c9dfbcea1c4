"""Exact aggregate measures with half-away-from-zero rounding.

Money is summed as decimals with all digits of the stored values, so sums do not
depend on row order, and roundings are exact. A NaN among the inputs of a money
measure makes the measure NaN, as double arithmetic would.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of money sums: all that a double of at least 0.1 can have.
MONEY_SCALE = 18
_WIDE = "decimal(38,0)"


def _quotient_half_away(num: Column, den: Column) -> Column:
    """round(num / den) to an integer, halves away from zero; integral inputs, den != 0."""
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return (q * F.signum(n) * F.signum(d)).cast(_WIDE)


def _scaled(q: Column, places: int) -> Column:
    return (q / F.lit(10**places)).cast(f"decimal(38,{places})").cast("double")


def exact_ratio(num: Column, den: Column, places: int | None = None) -> Column:
    """num / den for integral counts; 0.0 when den is 0, null when either is null.

    With ``places`` the exact quotient is rounded half away from zero.
    """
    if places is None:
        value = num.cast("double") / den.cast("double")
    else:
        value = _scaled(_quotient_half_away(num.cast(_WIDE) * 10**places, den), places)
    return F.when(num.isNull() | den.isNull(), F.lit(None).cast("double")).when(den == 0, F.lit(0.0)).otherwise(value)


def safe_ratio(num: Column, den: Column) -> Column:
    """Unrounded fraction num / den that is 0.0 when den is 0 (not a percentage)."""
    return exact_ratio(num, den)


def cancellation_rate(cancelled: Column, total: Column, places: int | None = 4) -> Column:
    """Cancelled over total bookings, 0.0 for an empty group, rounded to 4 places."""
    return exact_ratio(cancelled, total, places)


def money(col: Column) -> Column:
    """A stored amount as a decimal; null for NaN, infinities and amounts of 20 digits."""
    return col.try_cast(f"decimal(38,{MONEY_SCALE})")


def money_sum(value: Column) -> Column:
    """Aggregate: exact sum of a money column, or null where no decimal can hold it."""
    return F.try_sum(money(value)).try_cast(f"decimal(36,{MONEY_SCALE})")


def _beyond_decimal(value: Column) -> Column:
    """Aggregate: whether a value or the sum is NaN, infinite or too large for the decimal."""
    return (F.count_if(value.isNotNull() & money(value).isNull()) > 0) | ((F.count(value) > 0) & money_sum(value).isNull())


def rounded_money_mean(total: Column, n: Column, places: int = 2) -> Column:
    """An exact money sum over a count, rounded half away from zero; null when the count is 0."""
    # total / n + half a unit, in units of the last place; no step drops a digit.
    unit = (n.cast("decimal(13,0)") * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(15,{places})")
    half = (n.cast("decimal(13,0)") * F.lit(Decimal(5).scaleb(-places - 1))).cast(f"decimal(15,{places + 1})")
    units = F.call_function("div", F.abs(total) + half, F.when(n > 0, unit))
    return _scaled((units * F.signum(total)).cast(_WIDE), places)


def exact_money_sum(col: Column, places: int = 2, cond: Column | None = None) -> Column:
    """Aggregate: exact sum of a money column rounded to ``places``; nulls skipped,
    null when every value is null, NaN when any value is NaN.

    A group that no decimal can hold is summed in double."""
    value = col if cond is None else F.when(cond, col)
    rounded = F.round(money_sum(value), places).cast("double")
    return F.when(_beyond_decimal(value), F.sum(value.cast("double"))).otherwise(rounded)


def exact_value_sum(rate: Column, times: Column, places: int = 2) -> Column:
    """Aggregate: exact sum of a stored rate times a whole number, rounded to ``places``; 0 without rows.

    A group with NaN or amounts that no decimal can hold is summed in double."""
    value = rate.try_cast(f"decimal(28,{MONEY_SCALE})") * times.cast("decimal(9,0)")
    rough = rate * times
    total = F.try_sum(value.try_cast(f"decimal(38,{MONEY_SCALE})"))
    beyond = F.count_if(rough.isNotNull() & value.isNull()) > 0
    exact = F.when(F.count(rough) > 0, F.round(total, places).cast("double")).otherwise(F.lit(0.0))
    return F.when(beyond | ((F.count(value) > 0) & total.isNull()), F.sum(rough)).otherwise(exact)


def exact_money_mean(col: Column, places: int = 2, cond: Column | None = None) -> Column:
    """Aggregate: exact mean of the non-null values of a money column, rounded to
    ``places``; null when there are none, NaN when any value is NaN.

    A group that no decimal can hold is averaged in double."""
    value = col if cond is None else F.when(cond, col)
    rounded = rounded_money_mean(money_sum(value), F.count(value), places)
    return F.when(_beyond_decimal(value), F.avg(value.cast("double"))).otherwise(rounded)


def money_part(col: Column, cond: Column | None = None) -> Column:
    """Aggregate: what a money measure needs of some rows, to be added to that of others."""
    value = col if cond is None else F.when(cond, col)
    return F.struct(
        money_sum(value).alias("exact"), F.sum(value.cast("double")).alias("rough"),
        _beyond_decimal(value).alias("beyond"), F.count(value).alias("n"),
    )


def merged_money(part: Column) -> Column:
    """Aggregate: the parts of a money measure added up, as a part again."""
    exact, n = F.try_sum(part["exact"]).try_cast(f"decimal(36,{MONEY_SCALE})"), F.sum(part["n"])
    beyond = F.bool_or(part["beyond"]) | ((n > 0) & exact.isNull())
    return F.struct(exact.alias("exact"), F.sum(part["rough"]).alias("rough"), beyond.alias("beyond"), n.alias("n"))


def part_sum(part: Column, places: int = 2) -> Column:
    """``exact_money_sum`` of the rows behind a part."""
    return F.when(part["beyond"], part["rough"]).otherwise(F.round(part["exact"], places).cast("double"))


def part_mean(part: Column, places: int = 2) -> Column:
    """``exact_money_mean`` of the rows behind a part."""
    return F.when(part["beyond"], part["rough"] / part["n"]).otherwise(rounded_money_mean(part["exact"], part["n"], places))


def whole_mean(total: Column, n: Column, places: int = 2) -> Column:
    """The exact mean of whole numbers from their sum and count; null when the count is 0."""
    return F.when(n > 0, _scaled(_quotient_half_away(total.cast(_WIDE) * 10**places, n), places))


def rounded_int_mean(col: Column, places: int = 2, cond: Column | None = None) -> Column:
    """Aggregate: exact mean of the non-null values of an integer column, rounded
    half away from zero to ``places``; null when there are none."""
    value = col if cond is None else F.when(cond, col)
    return whole_mean(F.sum(value.cast("bigint")), F.count(value), places)
