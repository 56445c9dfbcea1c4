"""Gold tables from stored partial aggregates, so that a change costs only what it touches.

A part holds, for some of the rows of a group, counts and exact sums that can be added
to those of other parts. Parts are kept per arrival month, or per delivered file. When
some of these change, only their rows are aggregated again. The gold tables then come
from the parts, which are as small as the tables themselves times the months.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.measures import cancellation_rate, merged_money, money_part, part_mean, part_sum, whole_mean
from innsight.plans.bronze import bronze_frames
from innsight.plans.deliveries import BACKFILL_END, BACKFILL_START, PERIOD_KEYS, backfill_periods, checked_delivery, received_between
from innsight.plans.gold import COUNTRY_KEYS, REVENUE_KEYS, SEGMENT_KEYS, TOP_COUNTRIES, order_countries, order_revenue, order_segments
from innsight.plans.silver import build_bookings_enriched
from innsight.quality import contract
from innsight.schemas import SILVER_NAMES, SILVER_SCHEMA
from innsight.sources import line_files, parquet, tables
from innsight.sources.storage import run_folder

# What is added up for each group: numbers of rows, sums of whole numbers, and money.
_COUNTS = {"total_bookings": "true", "effective_bookings": "is_canceled = 0"}
_WHOLE = {
    "cancelled_bookings": "is_canceled",
    "total_nights_sold": "if(is_canceled = 0, total_nights, null)",
    "lead_time": "lead_time",
    "effective_lead_time": "if(is_canceled = 0, lead_time, null)",
    "special_requests": "total_of_special_requests",
}
_MONEY = {
    "revenue": "revenue",
    "effective_revenue": "if(is_canceled = 0, revenue, null)",
    "effective_adr": "if(is_canceled = 0, adr, null)",
}


# What each gold table needs of them.
REVENUE_PARTS = ["total_bookings", "effective_bookings", "cancelled_bookings", "total_nights_sold", "revenue", "effective_adr"]
SEGMENT_PARTS = ["total_bookings", "cancelled_bookings", "lead_time", "special_requests"]
COUNTRY_PARTS = ["effective_bookings", "effective_lead_time", "effective_revenue"]


def parts(silver: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Partial aggregates ``names`` of silver rows for each group of ``keys``."""
    whole = [F.struct(F.sum(F.expr(v).cast("bigint")).alias("total"), F.count(F.expr(v)).alias("n")).alias(name) for name, v in _WHOLE.items() if name in names]
    counts = [F.count_if(F.expr(v)).alias(name) for name, v in _COUNTS.items() if name in names]
    return silver.groupBy(*keys).agg(*counts, *whole, *[money_part(F.expr(v)).alias(name) for name, v in _MONEY.items() if name in names])


def merge(stored: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Parts ``names`` added up for each group of ``keys``, a subset of the keys they were made for."""
    whole = [F.struct(F.sum(f"{name}.total").alias("total"), F.sum(f"{name}.n").alias("n")).alias(name) for name in _WHOLE if name in names]
    counts = [F.sum(name).alias(name) for name in _COUNTS if name in names]
    return stored.groupBy(*keys).agg(*counts, *whole, *[merged_money(F.col(name)).alias(name) for name in _MONEY if name in names])


def _mean(name: str) -> Column:
    return whole_mean(F.col(f"{name}.total"), F.col(f"{name}.n"))


def _with_rate(groups: DataFrame) -> DataFrame:
    return groups.withColumn("cancellation_rate", cancellation_rate(F.col("cancelled_bookings"), F.col("total_bookings")))


def revenue_table(stored: DataFrame) -> DataFrame:
    """``revenue_by_hotel_month`` of the rows behind the parts."""
    groups = merge(stored, REVENUE_KEYS, REVENUE_PARTS).select(
        *REVENUE_KEYS, "total_bookings", "effective_bookings",
        F.col("cancelled_bookings.total").alias("cancelled_bookings"),
        part_sum(F.col("revenue")).alias("total_revenue"), part_mean(F.col("effective_adr")).alias("avg_adr"),
        F.coalesce("total_nights_sold.total", F.lit(0)).cast("bigint").alias("total_nights_sold"),
    )
    return order_revenue(_with_rate(groups))


def segment_table(stored: DataFrame) -> DataFrame:
    """``cancellation_by_segment`` of the rows behind the parts."""
    groups = merge(stored, SEGMENT_KEYS, SEGMENT_PARTS).select(
        *SEGMENT_KEYS, "total_bookings", F.col("cancelled_bookings.total").alias("cancelled_bookings"),
        _mean("lead_time").alias("avg_lead_time"), _mean("special_requests").alias("avg_special_requests"),
    )
    return order_segments(_with_rate(groups))


def country_table(stored: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """``top_countries_by_revenue`` of the rows behind the parts."""
    groups = merge(stored, COUNTRY_KEYS, COUNTRY_PARTS).where("effective_bookings > 0").select(
        *COUNTRY_KEYS, "effective_bookings", part_sum(F.col("effective_revenue")).alias("total_revenue"),
        part_mean(F.col("effective_revenue")).alias("avg_ticket"), _mean("effective_lead_time").alias("avg_lead_time"),
    )
    return order_countries(groups).limit(k)


@dataclass(frozen=True)
class _Table:
    keys: list[str]
    parts: list[str]
    build: object


GOLD_TABLES = {
    "revenue_by_hotel_month": _Table(REVENUE_KEYS, REVENUE_PARTS, revenue_table),
    "cancellation_by_segment": _Table(SEGMENT_KEYS, SEGMENT_PARTS, segment_table),
    "top_countries_by_revenue": _Table(COUNTRY_KEYS, COUNTRY_PARTS, country_table),
}


def refresh_gold(silver: DataFrame, root: str) -> None:
    """Bring the gold tables under ``root`` in line with the arrival months in ``silver``.

    ``silver`` holds all rows of the months that changed, at first those of all months.
    Their parts are replaced, the parts of other months stay, and the tables are written
    anew from all parts. Doing this again changes nothing.
    """
    for name, table in GOLD_TABLES.items():
        path = f"{root}/parts/{name}"
        keys = list(dict.fromkeys([*PERIOD_KEYS, *table.keys]))
        fresh = parts(silver, keys, table.parts)
        parquet.write_parquet(fresh, path, partition_by=PERIOD_KEYS, dynamic=True)
        stored = parquet.read_partitioned(silver.sparkSession, path, fresh.schema)
        parquet.write_parquet(table.build(stored), f"{root}/{name}")


def of_periods(silver: DataFrame, periods: list[tuple[int | None, int | None]]) -> DataFrame:
    """Silver rows of some (year, month) pairs; on a partitioned table other months are not read."""
    year, month = map(F.col, PERIOD_KEYS)
    chosen = F.lit(False)
    for y, m in periods:
        chosen = chosen | (year.eqNullSafe(F.lit(y)) & month.eqNullSafe(F.lit(m)))
    return silver.where(chosen)


def backfill(spark: SparkSession, delivery: DataFrame, silver_path: str, gold_root: str) -> None:
    """Replace the months that ``delivery`` carries in silver and refresh gold for them alone."""
    periods = [tuple(r) for r in delivery.select(*PERIOD_KEYS).distinct().collect()]
    if periods:
        backfill_periods(delivery, silver_path)
        refresh_gold(of_periods(parquet.read_partitioned(spark, silver_path, SILVER_SCHEMA), periods), gold_root)


def long_form(spark: SparkSession, root: str) -> DataFrame:
    """The gold tables under ``root`` as (table, group_key, measure, value) rows."""
    found = []
    for name, table in GOLD_TABLES.items():
        stored = spark.read.parquet(f"{root}/{name}")
        key = F.array(*[F.col(k).cast("string") for k in table.keys])
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in stored.columns if c not in table.keys]))
        found.append(stored.select(F.lit(name).alias("table"), key.alias("group_key"), values.alias("v")).select("table", "group_key", "v.*"))
    return found[0].union(found[1]).union(found[2])


def gold_after_backfill_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold, backfill the months of the files received in January 2017
    with their valid rows, and return the three gold tables."""
    root = run_folder(spark, "gold-backfill")
    bookings, countries, hotels = bronze_frames(spark, folder)
    silver_path, gold_root = f"{root}/bookings_enriched", f"{root}/gold"
    build_bookings_enriched(spark, bookings, countries, hotels, silver_path, f"{root}/reports/bookings_enriched", partition_by=PERIOD_KEYS)
    refresh_gold(parquet.read_partitioned(spark, silver_path, SILVER_SCHEMA), gold_root)
    lines = received_between(tables.load(spark, folder, "booking_files"), BACKFILL_START, BACKFILL_END)
    checked = checked_delivery(line_files.land_rows(lines), countries, hotels).checkpoint()
    backfill(spark, checked.where(F.size(contract.FAILED_CHECKS) == 0).select(*SILVER_NAMES), silver_path, gold_root)
    return long_form(spark, gold_root)
