"""Delivered files and their corrections, with every derived table kept in line.

A delivery is processed as one load: its bronze rows, the silver and quarantine rows
made from them, and the parts of the monthly revenue that each file adds. The load is
then entered in one small table, in one file. All tables are read through that table,
which names for each file the load of its newest version. So they change together, no
row of an older version remains, and neither the order of deliveries nor repeating one
makes a difference. Rows of other files are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.lookup import sized_broadcast
from innsight.plans import gold_parts
from innsight.plans.bronze import bronze_frames
from innsight.plans.deliveries import checked_delivery
from innsight.plans.gold import REVENUE_KEYS
from innsight.quality import contract
from innsight.schemas import LINEAGE_COLUMNS, SILVER_NAMES
from innsight.sources import line_files, loads, tables, versions
from innsight.sources.storage import checkpoint_root, run_folder


def newest_versions(lines: DataFrame) -> DataFrame:
    """Lines of each file's last received version; lines received together are one version."""
    last = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return lines.join(sized_broadcast(last), ["file_name", "received_at"]).select(lines.columns)


def deliver(lines: DataFrame, countries: DataFrame, hotels: DataFrame, root: str, corrects: bool = False) -> str:
    """Process delivered files into all tables under ``root``; returns the load's name.

    With ``corrects`` the lines are new versions of files. They count before first
    deliveries, whenever these arrived, and among themselves by time of receipt.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    load = loads.new_load()
    lines = newest_versions(lines)
    place = {name: f"{root}/{name}/{loads.LOAD}={load}" for name in ("bronze", "silver", "quarantine", "revenue")}
    line_files.land_rows(lines).write.parquet(place["bronze"])
    checked = checked_delivery(spark.read.parquet(place["bronze"]), countries, hotels).checkpoint()
    passed = F.size(contract.FAILED_CHECKS) == 0
    checked.where(passed).select(*LINEAGE_COLUMNS, *SILVER_NAMES).write.parquet(place["silver"])
    checked.where(~passed).select(*LINEAGE_COLUMNS, contract.FAILED_CHECKS).write.parquet(place["quarantine"])
    gold_parts.parts(spark.read.parquet(place["silver"]), ["file_name", *REVENUE_KEYS], gold_parts.REVENUE_PARTS).write.parquet(place["revenue"])
    files = lines.select("file_name", F.lit(corrects).alias("corrects"), "received_at", F.lit(load).alias(loads.LOAD)).distinct()
    files.coalesce(1).write.mode("append").parquet(f"{root}/files")
    return load


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of the table ``name`` (bronze, silver, quarantine or revenue) for the newest
    version of every file."""
    order = F.struct("corrects", "received_at", loads.LOAD)
    newest = spark.read.parquet(f"{root}/files").groupBy("file_name").agg(F.max(order)[loads.LOAD].alias(loads.LOAD))
    return spark.read.parquet(f"{root}/{name}").join(sized_broadcast(newest), ["file_name", loads.LOAD]).drop(loads.LOAD)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """``revenue_by_hotel_month`` of the current silver rows, from the parts of their files."""
    return gold_parts.revenue_table(read(spark, root, "revenue"))


COMPARED = ["effective_bookings", "cancelled_bookings", "total_revenue"]


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Hotel months whose bookings or revenue differ between two monthly revenue tables.

    A month that one of them lacks counts as 0 there.
    """
    sides = [
        table.select(*[F.col(k).alias(f"{k}_{side}") for k in REVENUE_KEYS], *[F.col(c).alias(f"{c}_{side}") for c in COMPARED], F.lit(True).alias(f"in_{side}"))
        for table, side in ((before, "before"), (after, "after"))
    ]
    same = F.lit(True)
    for key in REVENUE_KEYS:
        same = same & F.col(f"{key}_before").eqNullSafe(F.col(f"{key}_after"))
    both = sides[0].join(sides[1], same, "full")
    keys = [F.when(F.col("in_after"), F.col(f"{k}_after")).otherwise(F.col(f"{k}_before")).alias(k) for k in REVENUE_KEYS]
    values = {f"{c}_{side}": F.when(F.col(f"in_{side}"), F.col(f"{c}_{side}")).otherwise(F.lit(0)) for c in COMPARED for side in ("before", "after")}
    found = both.select(*keys, *[v.alias(name) for name, v in values.items()])
    changed = F.lit(False)
    for c in COMPARED:
        changed = changed | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    change = F.round(F.col("total_revenue_after") - F.col("total_revenue_before"), 2)
    return found.where(changed).withColumn("revenue_change", change)


def _delivered(spark: SparkSession, folder: str, root: str) -> tuple[DataFrame, DataFrame]:
    _, countries, hotels = bronze_frames(spark, folder)
    deliver(tables.load(spark, folder, "booking_files"), countries, hotels, root)
    return countries, hotels


def corrected_file_deliveries_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver all files, then their corrections; returns the silver rows afterwards."""
    root = run_folder(spark, "corrections")
    dimensions = _delivered(spark, folder, root)
    deliver(tables.load(spark, folder, "booking_file_corrections"), *dimensions, root, corrects=True)
    return read(spark, root, "silver").select(*LINEAGE_COLUMNS, *SILVER_NAMES)


def restated_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver and revenue before and after the corrections; returns what changed."""
    root = run_folder(spark, "restated")

    def publish() -> str:
        return versions.publish(spark, f"{root}/published", {"bookings_enriched": read(spark, root, "silver"), "revenue_by_hotel_month": monthly_revenue(spark, root)})

    dimensions = _delivered(spark, folder, root)
    first = publish()
    deliver(tables.load(spark, folder, "booking_file_corrections"), *dimensions, root, corrects=True)
    publish()
    before = versions.read(spark, f"{root}/published", "revenue_by_hotel_month", first)
    return restated_months(before, versions.read(spark, f"{root}/published", "revenue_by_hotel_month"))
