"""The silver reservation contract: types, non-null columns, bounds and value sets.

Checks run as one aggregate over the table (every count in a single pass), or
row by row to label each failing row with the checks it broke. Violation
counts are reported as (column, check, violations) rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.schemas import SILVER_COLUMNS, simple_type

# Columns the contract leaves unchecked.
UNCHECKED = [
    "arrival_date_month",
    "arrival_date_week_number",
    "arrival_date_day_of_month",
    "reserved_room_type",
    "assigned_room_type",
    "agent",
    "company",
]
# The 38 typed columns of the contract, in silver order.
EXPECTED_TYPES: dict[str, str] = {n: t for n, t in SILVER_COLUMNS if n not in UNCHECKED}

# The 26 columns that must not hold null (or NaN).
NOT_NULL = [
    "hotel", "arrival_date", "country", "lead_time", "adults", "children", "babies",
    "stays_in_weekend_nights", "stays_in_week_nights", "total_nights", "adr", "revenue",
    "booking_changes", "days_in_waiting_list", "required_car_parking_spaces",
    "total_of_special_requests", "previous_cancellations", "previous_bookings_not_canceled",
    "total_guests", "is_canceled", "is_family", "is_repeated_guest", "is_long_stay",
    "booking_status", "arrival_date_year", "arrival_date_month_num",
]

# Columns that must be >= 0 when present.
NON_NEGATIVE = [
    "lead_time", "adults", "children", "babies", "stays_in_weekend_nights", "stays_in_week_nights",
    "total_nights", "adr", "revenue", "booking_changes", "days_in_waiting_list",
    "required_car_parking_spaces", "total_of_special_requests", "previous_cancellations",
    "previous_bookings_not_canceled",
]
POSITIVE = ["total_guests"]
# Inclusive ranges.
RANGES = {"hotel_star_rating": (1, 5), "arrival_date_year": (2014, 2018), "arrival_date_month_num": (1, 12)}
FLAG_COLUMNS = ["is_canceled", "is_family", "is_repeated_guest", "is_long_stay"]
FLAG_VALUES = [0, 1]
BOOKING_STATUSES = ["Canceled", "NoShow", "CheckedOut"]

NOT_NULL_CHECK = "not null"
TYPE_CHECK = "type"


@dataclass(frozen=True)
class Check:
    """One value check: ``fails(col)`` is true for a failing value, null for a
    value the check does not judge (nulls never fail bound and set checks)."""

    column: str
    check: str
    kind: str
    fails: Callable[[Column], Column]

    @property
    def label(self) -> str:
        return f"{self.column}: {self.check}"


def _is_missing(dtype: T.DataType) -> Callable[[Column], Column]:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return lambda c: c.isNull() | F.isnan(c)
    return lambda c: c.isNull()


def _set_label(values: list) -> str:
    return "in {" + ", ".join(str(v) for v in values) + "}"


def value_checks(
    schema: T.StructType | None = None,
    year_range: tuple[int, int] = RANGES["arrival_date_year"],
) -> list[Check]:
    """Every null, bound and set check of the contract, in a stable order."""
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    checks: list[Check] = []
    for c in NOT_NULL:
        checks.append(Check(c, NOT_NULL_CHECK, "not_null", _is_missing(types.get(c, T.DoubleType()))))
    for c in NON_NEGATIVE:
        checks.append(Check(c, ">= 0", "bounds", lambda x: x < 0))
    for c in POSITIVE:
        checks.append(Check(c, "> 0", "bounds", lambda x: x <= 0))
    ranges = dict(RANGES, arrival_date_year=year_range)
    for c, (lo, hi) in ranges.items():
        checks.append(Check(c, f"between {lo} and {hi}", "bounds", lambda x, lo=lo, hi=hi: (x < lo) | (x > hi)))
    for c in FLAG_COLUMNS:
        checks.append(Check(c, _set_label(FLAG_VALUES), "domain", lambda x: ~x.isin(FLAG_VALUES)))
    checks.append(Check("booking_status", _set_label(BOOKING_STATUSES), "domain", lambda x: ~x.isin(BOOKING_STATUSES)))
    return checks


def schema_mismatches(schema: T.StructType) -> list[tuple[str, str, str | None]]:
    """(column, expected_type, actual_type) for each contract column missing or mistyped."""
    actual = {f.name: simple_type(f.dataType) for f in schema.fields}
    return [(c, t, actual.get(c)) for c, t in EXPECTED_TYPES.items() if actual.get(c) != t]


_MISMATCH_SCHEMA = "column string, expected_type string, actual_type string"
_COUNT_SCHEMA = "column string, check string, violations bigint"


def check_schema(df: DataFrame) -> DataFrame:
    """One row per expected column that is missing (actual_type null) or mistyped.

    Only the schema is inspected; no data is read.
    """
    spark: SparkSession = df.sparkSession
    return spark.createDataFrame(schema_mismatches(df.schema), _MISMATCH_SCHEMA)


def _counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Violations per check in one aggregate pass, as (column, check, violations)."""
    present = [c for c in checks if c.column in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], _COUNT_SCHEMA)
    agg = df.agg(*[F.count_if(c.fails(F.col(c.column))).alias(f"v{i}") for i, c in enumerate(present)])
    pairs = ", ".join(f"'{c.column}', '{c.check}', v{i}" for i, c in enumerate(present))
    return agg.selectExpr(f"stack({len(present)}, {pairs}) as (column, check, violations)").select(
        "column", "check", F.col("violations").cast("bigint")
    )


def check_not_null(df: DataFrame) -> DataFrame:
    """Null (or NaN) count per non-null contract column, zero counts included."""
    return _counts(df, [c for c in value_checks(df.schema) if c.kind == "not_null"])


def check_bounds(df: DataFrame) -> DataFrame:
    """Count of non-null values outside each numeric bound, zero counts included."""
    return _counts(df, [c for c in value_checks(df.schema) if c.kind == "bounds"])


def check_domain(df: DataFrame) -> DataFrame:
    """Count of non-null values outside each allowed set, zero counts included."""
    return _counts(df, [c for c in value_checks(df.schema) if c.kind == "domain"])


def contract_violations(df: DataFrame, year_range: tuple[int, int] = RANGES["arrival_date_year"]) -> DataFrame:
    """Every failing check with its violation count, from one aggregate pass.

    A type check that fails reports the table's row count as its violations.
    No row means the table satisfies the contract.
    """
    checks = [c for c in value_checks(df.schema, year_range) if c.column in df.columns]
    mismatched = schema_mismatches(df.schema)
    measures = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(c.fails(F.col(c.column))).alias(f"v{i}") for i, c in enumerate(checks)
    ]
    agg = df.agg(*measures)
    entries = [f"'{col}', '{TYPE_CHECK}', rows" for col, _, _ in mismatched]
    # A missing not-null column is all null.
    present = set(df.columns)
    entries += [f"'{c}', '{NOT_NULL_CHECK}', rows" for c in NOT_NULL if c not in present]
    entries += [f"'{c.column}', '{c.check}', v{i}" for i, c in enumerate(checks)]
    out = agg.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) as (column, check, violations)")
    return out.select("column", "check", F.col("violations").cast("bigint")).filter(F.col("violations") > 0)


def check_measures(df: DataFrame, year_range: tuple[int, int] = RANGES["arrival_date_year"]) -> list[Column]:
    """Aggregate expressions c0, c1, ... counting violations of each value check
    present in ``df``, for combining with other measures in one pass."""
    checks = [c for c in value_checks(df.schema, year_range) if c.column in df.columns]
    return [F.count_if(c.fails(F.col(c.column))).alias(f"c{i}") for i, c in enumerate(checks)]


def violations_from(
    df: DataFrame, measures, rows: int, year_range: tuple[int, int] = RANGES["arrival_date_year"]
) -> list[tuple[str, str, int]]:
    """(column, check, violations) of every failing check, from the collected
    values of ``check_measures`` and the row count; type checks come from the schema."""
    checks = [c for c in value_checks(df.schema, year_range) if c.column in df.columns]
    found = [(c, TYPE_CHECK, int(rows)) for c, _, _ in schema_mismatches(df.schema)]
    found += [(c, NOT_NULL_CHECK, int(rows)) for c in NOT_NULL if c not in df.columns and rows]
    found += [(c.column, c.check, int(measures[f"c{i}"])) for i, c in enumerate(checks) if measures[f"c{i}"]]
    return sorted(found)


class ContractViolation(RuntimeError):
    """Raised to stop a job whose output breaks the contract."""

    def __init__(self, rows: list[tuple[str, str, int]]):
        self.rows = rows
        lines = "; ".join(f"{c} [{k}]: {v}" for c, k, v in rows)
        super().__init__(f"silver contract violated: {lines}")


def validate(df: DataFrame, year_range: tuple[int, int] = RANGES["arrival_date_year"]) -> None:
    """Run every check in one pass; raise ContractViolation naming each failure."""
    rows = contract_violations(df, year_range).collect()
    if rows:
        raise ContractViolation(sorted((r["column"], r["check"], r["violations"]) for r in rows))


FAILED_CHECKS = "failed_checks"


def failed_checks(df: DataFrame, year_range: tuple[int, int] = RANGES["arrival_date_year"]) -> Column:
    """Per row: sorted labels (``column: check``) of the value checks it fails."""
    checks = [c for c in value_checks(df.schema, year_range) if c.column in df.columns]
    labels = [F.when(F.coalesce(c.fails(F.col(c.column)), F.lit(False)), F.lit(c.label)) for c in checks]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))


def with_failed_checks(df: DataFrame) -> DataFrame:
    """Add ``failed_checks``; an empty array marks a passing row."""
    return df.withColumn(FAILED_CHECKS, failed_checks(df))
