"""Null profiles and the one-document quality report of a table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.functions.measures import exact_ratio

_NAN_TYPES = (T.FloatType, T.DoubleType)


def missing_value(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, _NAN_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and one missing-value count per column, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(missing_value(f)).alias(f"m{i}") for i, f in enumerate(df.schema.fields)],
    )


def null_profile(df: DataFrame, places: int = 4) -> DataFrame:
    """(column, null_ratio): share of null or NaN values, 0.0 for an empty table."""
    counts = null_counts(df)
    pairs = ", ".join(f"'{f.name}', m{i}" for i, f in enumerate(df.schema.fields))
    stacked = counts.selectExpr("rows", f"stack({len(df.columns)}, {pairs}) as (column, missing)")
    return stacked.select("column", exact_ratio(F.col("missing"), F.col("rows"), places).alias("null_ratio"))


REPORT_SCHEMA = (
    "dataset string, generated_at timestamp, total_rows bigint, total_columns int, "
    "null_ratio_per_column map<string,double>, schema array<struct<name:string,type:string>>, "
    "filters struct<no_guests_removed:bigint,negative_adr_removed:bigint>"
)


def quality_report(
    df: DataFrame,
    dataset: str,
    generated_at: dt.datetime | None = None,
    filters: dict[str, int] | None = None,
    places: int = 4,
) -> DataFrame:
    """One-row report: counts, per-column null ratios, schema and filter counts.

    The profile is a single aggregate over ``df``; the schema comes from the
    plan, and ``filters`` are counts observed while the table was written.
    """
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    counts = null_counts(df)
    ratio_map = F.create_map(
        *[
            x
            for i, f in enumerate(df.schema.fields)
            for x in (F.lit(f.name), exact_ratio(F.col(f"m{i}"), F.col("rows"), places))
        ]
    )
    schema_list = F.array(
        *[F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type")) for f in df.schema.fields]
    )
    filters = filters or {}
    filter_struct = F.struct(
        F.lit(filters.get("no_guests_removed")).cast("bigint").alias("no_guests_removed"),
        F.lit(filters.get("negative_adr_removed")).cast("bigint").alias("negative_adr_removed"),
    )
    return counts.select(
        F.lit(dataset).alias("dataset"),
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        F.col("rows").cast("bigint").alias("total_rows"),
        F.lit(len(df.columns)).cast("int").alias("total_columns"),
        ratio_map.alias("null_ratio_per_column"),
        schema_list.alias("schema"),
        filter_struct.alias("filters"),
    )


def exact_share(count: int, rows: int, places: int = 4) -> float:
    """count / rows rounded half away from zero with integer arithmetic; 0.0 when rows is 0."""
    if not rows:
        return 0.0
    scaled = (2 * count * 10**places + rows) // (2 * rows)
    return float(Decimal(scaled).scaleb(-places))


def report_frame(
    spark: SparkSession,
    dataset: str,
    schema: T.StructType,
    rows: int,
    missing: list[int],
    filters: dict[str, int] | None = None,
    generated_at: dt.datetime | None = None,
    places: int = 4,
) -> DataFrame:
    """The one-row report built from counts already aggregated by a job."""
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    filters = filters or {}
    row = (
        dataset,
        generated_at,
        int(rows),
        len(schema.fields),
        {f.name: exact_share(int(m), int(rows), places) for f, m in zip(schema.fields, missing)},
        [(f.name, f.dataType.simpleString()) for f in schema.fields],
        (filters.get("no_guests_removed"), filters.get("negative_adr_removed")),
    )
    return spark.createDataFrame([row], REPORT_SCHEMA)


def write_report(report: DataFrame, path: str) -> None:
    """Write the one-row report as a single JSON document, replacing an earlier one."""
    report.coalesce(1).write.mode("overwrite").json(path)
