"""Cleaning: trimming, retyping, default filling and the validity filter.

All operators accept narrow frames holding only some of the reservation
columns; each rule applies to the columns that are present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.functions.dates import parse_status_date
from innsight.functions.text import trim_spaces
from innsight.schemas import TYPED_BOOKINGS_COLUMNS

# Documented defaults for missing values.
DEFAULT_CHILDREN = 0
DEFAULT_COUNTRY = "UNK"

# Validity rules in the order rows are charged to them.
NO_GUESTS = "no_guests"
NEGATIVE_ADR = "negative_adr"
REJECT_REASON = "reject_reason"


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim U+0020 from both ends of every string column found in the schema."""
    return df.select(
        *[
            trim_spaces(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def cast_columns(df: DataFrame, lenient: bool = False) -> DataFrame:
    """Give the bronze columns their silver types.

    ``children`` becomes int by dropping its fraction; by default a NaN or
    out-of-range value fails the job, in lenient mode it becomes null. The
    other int columns are cast to int and the status date is parsed.
    """
    present = set(df.columns)
    # Under ANSI mode (Spark's default) a plain cast already fails on NaN and
    # overflow; otherwise the check is spelled out.
    ansi = df.sparkSession.conf.get("spark.sql.ansi.enabled", "true").lower() == "true"
    changes: dict[str, Column] = {}
    for name, typ in TYPED_BOOKINGS_COLUMNS:
        if name not in present:
            continue
        col = F.col(name)
        if name == "reservation_status_date":
            changes[name] = parse_status_date(col)
        elif typ == "int":
            if lenient:
                changes[name] = col.try_cast("int")
            elif ansi:
                changes[name] = col.cast("int")
            else:
                changes[name] = _strict_int(col, name, df.schema[name].dataType)
    return df.withColumns(changes) if changes else df


_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _strict_int(col: Column, name: str, dtype: T.DataType) -> Column:
    """Cast to int dropping any fraction; a NaN or out-of-range value fails the
    job even with ANSI mode off."""
    if isinstance(dtype, T.IntegerType):
        return col
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType, T.LongType)):
        bad = (col < _INT_MIN) | (col >= _INT_MAX + 1)
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            bad = bad | F.isnan(col)
        message = F.lit(f"{name}: value cannot be cast to int: ").cast("string")
        return F.when(bad, F.raise_error(F.concat(message, col.cast("string")))).otherwise(col.cast("int"))
    return col.cast("int")


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null children -> 0 and null country -> UNK; nothing else changes."""
    changes = {}
    if "children" in df.columns:
        changes["children"] = F.coalesce(F.col("children"), F.lit(DEFAULT_CHILDREN).cast(df.schema["children"].dataType))
    if "country" in df.columns:
        changes["country"] = F.coalesce(F.col("country"), F.lit(DEFAULT_COUNTRY))
    return df.withColumns(changes) if changes else df


def has_guests() -> Column:
    return F.col("adults").cast("bigint") + F.col("children") + F.col("babies") > 0


def has_valid_rate() -> Column:
    # NaN compares above every number in Spark, so a NaN rate passes.
    return F.col("adr") >= 0


def reject_reason() -> Column:
    """The first validity rule a row fails, or null; a null operand fails a rule."""
    return F.when(~F.coalesce(has_guests(), F.lit(False)), F.lit(NO_GUESTS)).when(
        ~F.coalesce(has_valid_rate(), F.lit(False)), F.lit(NEGATIVE_ADR)
    )


def is_valid() -> Column:
    return F.coalesce(has_guests() & has_valid_rate(), F.lit(False))


def filter_invalid(df: DataFrame) -> DataFrame:
    """Keep rows with adults + children + babies > 0 and adr >= 0."""
    return df.filter(is_valid())


def filter_audit_measures() -> list[Column]:
    """Aggregate expressions counting rows per validity outcome."""
    reason = reject_reason()
    return [
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(reason == NO_GUESTS).alias("no_guests_removed"),
        F.count_if(reason == NEGATIVE_ADR).alias("negative_adr_removed"),
        F.count_if(reason.isNull()).alias("rows_kept"),
    ]


def filter_audit(df: DataFrame) -> DataFrame:
    """One row: rows_in, no_guests_removed, negative_adr_removed, rows_kept."""
    return df.agg(*filter_audit_measures())


def quarantine_rejects(df: DataFrame) -> DataFrame:
    """The rows the validity filter removes, each with the rule it failed first."""
    return df.withColumn(REJECT_REASON, reject_reason()).filter(F.col(REJECT_REASON).isNotNull())
