"""Delivered reservation files: landing, row-level validation and silver updates.

Delivered CSV files arrive as line tables (file_name, line_number, line,
received_at). Landed bronze rows keep file_name and line_number as lineage.
Each landing is a load of its own, published last (``innsight.sources.loads``), and
readers take each file's latest load. Landing a file again therefore replaces its
rows, whenever it arrives, and never touches those of other files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.functions.dates import arrival_date, month_number
from innsight.functions.recode import booking_status
from innsight.operators.lookup import sized_broadcast
from innsight.plans.bronze import bronze_frames
from innsight.plans.silver import build_bookings_enriched, silver_rows
from innsight.quality import contract
from innsight.schemas import BOOKINGS_COLUMNS, LINEAGE_COLUMNS, SILVER_NAMES, SILVER_SCHEMA, struct
from innsight.sources import line_files, loads, parquet, tables
from innsight.sources.storage import checkpoint_root, run_folder

LANDED_SCHEMA = struct([("file_name", "string"), ("line_number", "int")] + BOOKINGS_COLUMNS)
# Loads whose folders are named to the reader one by one; beyond that it lists all.
LISTED_LOADS = 1_000
PERIOD_KEYS = ["arrival_date_year", "arrival_date_month_num"]


def _receipt_day():
    """The UTC day of receipt, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at")) / 86400).cast("int"))


def land_booking_files(lines: DataFrame, bronze_path: str, batch: str | None = None) -> int:
    """Land delivered files as bronze rows, replacing earlier rows of the same files.

    A landing with the name ``batch`` takes effect once, however often it is
    repeated. Returns the number of rows landed for these files.
    """
    entries = f"{bronze_path}/loads"
    done = loads.rows_of_batch(lines.sparkSession, entries, batch)
    if done is not None:
        return done
    load = loads.new_load()
    rows = loads.write_rows(line_files.land_rows(lines, keep=LINEAGE_COLUMNS), f"{bronze_path}/rows/{loads.LOAD}={load}")
    loads.publish(entries, load, lines, rows, batch)
    return rows


def read_landed(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The landed bronze rows with file_name, line_number and the 32 columns."""
    return _rows_of(spark, bronze_path, loads.latest(loads.published(spark, f"{bronze_path}/loads")))


def _rows_of(spark: SparkSession, bronze_path: str, latest: DataFrame) -> DataFrame:
    """Landed rows of the files and loads in ``latest``; folders of other loads are not read."""
    live = [r[0] for r in latest.select(loads.LOAD).distinct().limit(LISTED_LOADS + 1).collect()]
    rows = f"{bronze_path}/rows"
    folders = [f"{rows}/{loads.LOAD}={load}" for load in live] if 0 < len(live) <= LISTED_LOADS else [rows]
    stored = spark.read.option("basePath", rows).parquet(*folders).join(sized_broadcast(latest), ["file_name", loads.LOAD])
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in LANDED_SCHEMA.fields])


def compact_landed(spark: SparkSession, bronze_path: str) -> int:
    """Merge the landed rows into few large files; returns the number of rows.

    The rows that count now are written as one more load and then published in one
    file, under the numbers that they have. So readers see the old files or the new
    ones, a file that lands meanwhile or later still replaces its rows, and after a
    stop the job can just run again. Earlier loads stay for readers that have begun.
    ``superseded_loads`` lists them for the storage's own clean-up.
    """
    latest = loads.latest(loads.published(spark, f"{bronze_path}/loads"))
    path = run_folder(spark, "compaction")
    # What counts is written down first; both steps below then mean the same loads.
    latest.write.parquet(path)
    latest = spark.read.parquet(path)
    load = loads.new_load()
    few = _rows_of(spark, bronze_path, latest).hint("rebalance")
    rows = loads.write_rows(few, f"{bronze_path}/rows/{loads.LOAD}={load}")
    loads.republish(f"{bronze_path}/loads", load, latest, rows)
    return rows


def superseded_loads(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Published loads that no file takes its rows from any more."""
    entries = loads.published(spark, f"{bronze_path}/loads")
    return entries.select(loads.LOAD).distinct().join(loads.latest(entries), loads.LOAD, "left_anti")


def delivered_silver(landed: DataFrame, countries: DataFrame, hotels: DataFrame) -> DataFrame:
    """Silver rows of landed delivery rows (no gate), keeping file and line lineage."""
    return silver_rows(landed, countries, hotels, keep=LINEAGE_COLUMNS, lenient=True)


def checked_delivery(landed: DataFrame, countries: DataFrame, hotels: DataFrame) -> DataFrame:
    """Delivered silver rows with the sorted labels of the checks each one fails."""
    return contract.with_failed_checks(delivered_silver(landed, countries, hotels))


def quarantine_delivery(
    landed: DataFrame, countries: DataFrame, hotels: DataFrame, silver_path: str, quarantine_path: str, mode: str = "overwrite"
) -> None:
    """Write passing delivered rows as silver rows and failing rows, with their
    failed checks, to a quarantine table. Each row goes to exactly one of them.
    The rows are parsed, looked up and checked once for both."""
    checkpoint_root(landed.sparkSession)
    checked = checked_delivery(landed, countries, hotels).checkpoint()
    passed = F.size(contract.FAILED_CHECKS) == 0
    parquet.write_parquet(checked.filter(passed).select(*SILVER_NAMES), silver_path, mode=mode)
    parquet.write_parquet(checked.filter(~passed).select(*LINEAGE_COLUMNS, contract.FAILED_CHECKS), quarantine_path, mode=mode)


SOURCE_LOAD = "source_load"


def _loads_path(silver_path: str) -> str:
    return f"{silver_path.rstrip('/')}_loads"


def append_file_deliveries(
    spark: SparkSession,
    landed: DataFrame,
    countries: DataFrame,
    hotels: DataFrame,
    silver_path: str,
    quarantine_path: str,
) -> int:
    """Append the passing rows of delivered files not appended before to the
    silver table, and their failing rows to the quarantine table.

    Appended rows carry their load in ``source_load`` (null on base rows; the
    contract allows extra columns). A small table beside the silver table lists
    the published loads and their files, and is written last. So a rerun adds
    nothing, and rows that a crash left behind are never read: use
    ``read_silver`` and ``read_quarantine``. A file delivered again under a new
    name is new. Returns the number of rows newly appended to silver.
    """
    entries = _loads_path(silver_path)
    earlier = loads.published(spark, entries)
    if earlier is not None:
        landed = landed.join(sized_broadcast(earlier.select("file_name").distinct()), "file_name", "left_anti").select(landed.columns)
    checkpoint_root(spark)
    checked = checked_delivery(landed, countries, hotels).checkpoint()
    passed, load = F.size(contract.FAILED_CHECKS) == 0, loads.new_load()
    new = checked.filter(passed).select(*SILVER_NAMES, F.lit(load).alias(SOURCE_LOAD))
    rows = loads.write_rows(new, silver_path, mode=parquet.APPEND)
    failing = checked.filter(~passed).select(*LINEAGE_COLUMNS, contract.FAILED_CHECKS, F.lit(load).alias(SOURCE_LOAD))
    parquet.write_parquet(failing, quarantine_path, mode=parquet.APPEND)
    loads.publish(entries, load, landed, rows)
    return rows


def _published_rows(stored: DataFrame, silver_path: str) -> DataFrame:
    """Rows of no load or of a published one."""
    entries = loads.published(stored.sparkSession, _loads_path(silver_path))
    if entries is None:
        return stored.filter(F.col(SOURCE_LOAD).isNull())
    known = entries.select(F.col(loads.LOAD).alias("known")).distinct()
    joined = stored.join(sized_broadcast(known), F.col(SOURCE_LOAD) == F.col("known"), "left")
    return joined.filter(F.col(SOURCE_LOAD).isNull() | F.col("known").isNotNull()).drop("known")


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver table's 45 columns, with all base rows and published loads."""
    schema = T.StructType([*SILVER_SCHEMA.fields, T.StructField(SOURCE_LOAD, T.StringType())])
    return _published_rows(spark.read.schema(schema).parquet(silver_path), silver_path).select(*SILVER_NAMES)


def read_quarantine(spark: SparkSession, silver_path: str, quarantine_path: str) -> DataFrame:
    """Failing rows of the published loads of a silver table."""
    return _published_rows(spark.read.parquet(quarantine_path), silver_path).select(*LINEAGE_COLUMNS, contract.FAILED_CHECKS)


def backfill_periods(delivery_silver: DataFrame, silver_path: str) -> None:
    """Replace the (year, month) partitions present in ``delivery_silver`` and
    leave every other partition of the silver table untouched."""
    parquet.write_parquet(delivery_silver.select(*SILVER_NAMES), silver_path, partition_by=PERIOD_KEYS, dynamic=True)


def received_between(lines: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Lines of files received in [start, end)."""
    return lines.filter((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))


# Entry points over stored tables.


def _landed_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return line_files.land_rows(tables.load(spark, folder, "booking_files"))


def csv_scan_typed_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every delivered file, with file_name and line_number."""
    return line_files.csv_scan_typed(tables.load(spark, folder, "booking_files"))


def land_booking_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivered file into a fresh bronze folder and read it back."""
    path = f"{run_folder(spark, 'landing')}/bronze_booking_files"
    land_booking_files(tables.load(spark, folder, "booking_files"), path)
    return read_landed(spark, path)


def month_number_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed_from_tables(spark, folder)
    return landed.select(*LINEAGE_COLUMNS, "arrival_date_month", month_number(F.col("arrival_date_month")).alias("arrival_date_month_num"))


def arrival_date_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed_from_tables(spark, folder)
    return landed.select(
        *LINEAGE_COLUMNS,
        "arrival_date_year",
        month_number(F.col("arrival_date_month")).alias("arrival_date_month_num"),
        "arrival_date_day_of_month",
        arrival_date(F.col("arrival_date_year"), F.col("arrival_date_month"), F.col("arrival_date_day_of_month")).alias("arrival_date"),
    )


def booking_status_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed_from_tables(spark, folder)
    return landed.select(*LINEAGE_COLUMNS, "reservation_status", booking_status(F.col("reservation_status")).alias("booking_status"))


def _delivered_silver_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    _, countries, hotels = bronze_frames(spark, folder)
    return delivered_silver(_landed_from_tables(spark, folder), countries, hotels)


def check_not_null_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return contract.check_not_null(_delivered_silver_from_tables(spark, folder))


def check_bounds_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return contract.check_bounds(_delivered_silver_from_tables(spark, folder))


def check_domain_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return contract.check_domain(_delivered_silver_from_tables(spark, folder))


def validate_contract_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return contract.contract_violations(_delivered_silver_from_tables(spark, folder))


def contract_quarantine_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every delivered row; write silver and quarantine; read quarantine back."""
    root = run_folder(spark, "quarantine")
    _, countries, hotels = bronze_frames(spark, folder)
    quarantine_delivery(_landed_from_tables(spark, folder), countries, hotels, f"{root}/silver_delivery", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select(*LINEAGE_COLUMNS, contract.FAILED_CHECKS)


def append_file_deliveries_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from the reservations, append all delivered files; read back."""
    root = run_folder(spark, "append")
    bookings, countries, hotels = bronze_frames(spark, folder)
    silver_path = f"{root}/bookings_enriched"
    build_bookings_enriched(spark, bookings, countries, hotels, silver_path, f"{root}/reports/bookings_enriched")
    append_file_deliveries(spark, _landed_from_tables(spark, folder), countries, hotels, silver_path, f"{root}/quarantine")
    return read_silver(spark, silver_path)


BACKFILL_START = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)
BACKFILL_END = dt.datetime(2017, 2, 1, tzinfo=dt.timezone.utc)


def partition_backfill_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Partitioned silver from the reservations, then the periods carried by files
    received in January 2017 replaced from that delivery; read back."""
    root = run_folder(spark, "backfill")
    bookings, countries, hotels = bronze_frames(spark, folder)
    silver_path = f"{root}/bookings_enriched"
    build_bookings_enriched(
        spark, bookings, countries, hotels, silver_path, f"{root}/reports/bookings_enriched", partition_by=PERIOD_KEYS
    )
    lines = received_between(tables.load(spark, folder, "booking_files"), BACKFILL_START, BACKFILL_END)
    delivery = delivered_silver(line_files.land_rows(lines), countries, hotels)
    backfill_periods(delivery, silver_path)
    return parquet.read_partitioned(spark, silver_path, SILVER_SCHEMA)


def _month_index(col) -> "F.Column":
    return F.year(col) * 12 + F.month(col)


def delivery_lateness(lines: DataFrame) -> DataFrame:
    """Per delivered file: how many calendar months it arrived after the latest
    arrival date it carries.

    One grouped aggregate over the landed rows; partial aggregation keeps a
    large file from loading a single task.
    """
    landed = line_files.land_rows(lines)
    arrivals = landed.select(
        "file_name",
        arrival_date(F.col("arrival_date_year"), F.col("arrival_date_month"), F.col("arrival_date_day_of_month")).alias("arrival"),
    )
    per_file = arrivals.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )
    received = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    out = received.join(per_file, "file_name", "left").withColumn(
        "months_after_last_arrival",
        (_month_index(_receipt_day()) - _month_index(F.col("last_arrival"))).cast("int"),
    )
    return out.select(
        "file_name", "received_at", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "first_arrival", "last_arrival", "months_after_last_arrival",
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Delivered files whose lines repeat an earlier file's lines exactly under a new name.

    Each file gets an order-aware fingerprint (two independent 64-bit sums of
    line hashes, plus its line count), so files are compared without moving
    their lines together. Files sharing a fingerprint form one group; the
    earliest received (then smallest name) is the original, and every other
    file of the group is reported once against it, never pairwise.
    """
    h1 = F.xxhash64(F.col("line_number"), F.col("line"))
    h2 = F.hash(F.col("line"), F.col("line_number")).cast("bigint") * F.lit(2654435761)
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1.cast("decimal(20,0)")).alias("fp1"),
        F.sum(h2.cast("decimal(38,0)")).alias("fp2"),
        F.min("received_at").alias("received_at"),
    )
    fp = ["lines", "fp1", "fp2"]
    originals = prints.groupBy(*fp).agg(
        F.min(F.struct("received_at", "file_name")).alias("first"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") > 1)
    dup = prints.join(originals, fp).filter(F.col("file_name") != F.col("first.file_name"))
    return dup.select(
        "file_name", "received_at", F.col("first.file_name").alias("original_file_name"),
        F.col("first.received_at").alias("original_received_at"), F.col("lines").cast("bigint").alias("lines"),
    )


def delivery_lateness_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_lateness(tables.load(spark, folder, "booking_files"))


def duplicate_deliveries_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_deliveries(tables.load(spark, folder, "booking_files"))
