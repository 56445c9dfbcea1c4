"""Monthly hotel revenue kept current as delivered files arrive.

Each delivered line is parsed, landed, built into silver rows and checked
against the contract as in batch validation; only passing rows count. A
streaming aggregate keeps one state row per (hotel, year, month) in the state
store, so files arriving months late still update their old months and
nothing is dropped for lateness. State and source progress share one
checkpoint, so a restart neither loses nor double counts a file.

The query runs in update mode: each micro-batch emits only the groups it
changed, with their final rounded measures. They are written as a load of their
own, published last, and readers take the newest measures of each group. A
replayed batch emits the same groups, so it changes nothing.

Header lines are removed by position (line 1) and emptiness; a header repeated
later in a file parses to a row without numbers, which the validity filter
removes, so it never reaches the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innsight.operators.lookup import sized_broadcast
from innsight.plans.gold import REVENUE_KEYS, order_revenue, revenue_groups
from innsight.plans.silver import silver_rows
from innsight.quality import contract
from innsight.schemas import BOOKINGS_COLUMNS, LINEAGE_COLUMNS
from innsight.functions.text import trim_spaces
from innsight.sources import line_files, loads
from innsight.streaming.landing import delivered_lines


REVENUE_COLUMNS = [
    "hotel", "arrival_date_year", "arrival_date_month_num", "total_bookings", "effective_bookings",
    "cancelled_bookings", "total_revenue", "avg_adr", "total_nights_sold", "cancellation_rate",
]


def passing_rows(lines: DataFrame, countries: DataFrame, hotels: DataFrame) -> DataFrame:
    """Silver rows of delivered lines that pass every value check (stream-safe)."""
    body = lines.filter((F.col("line_number") != 1) & (F.col("line") != ""))
    parsed = line_files.parse_fields(body)
    text = {n for n, t in BOOKINGS_COLUMNS if t == "string"}
    landed = parsed.select(
        *LINEAGE_COLUMNS, *[trim_spaces(F.col(n)).alias(n) if n in text else F.col(n) for n, _ in BOOKINGS_COLUMNS]
    )
    checked = contract.with_failed_checks(silver_rows(landed, countries, hotels, keep=LINEAGE_COLUMNS, lenient=True))
    return checked.filter(F.size(contract.FAILED_CHECKS) == 0)


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """The maintained gold table, with its columns in order and sorted."""
    numbers = loads.published(spark, f"{gold_path}/loads").select(loads.LOAD, "number")
    changes = spark.read.parquet(f"{gold_path}/rows").join(sized_broadcast(numbers), loads.LOAD)
    newest = changes.groupBy(*REVENUE_KEYS).agg(F.max_by(F.struct(*REVENUE_COLUMNS), "number").alias("group"))
    return order_revenue(newest.select("group.*"))


def save_updates(updates: DataFrame, gold_path: str) -> None:
    """Add a batch's changed groups to the gold table.

    A replayed batch adds the same groups again, which changes nothing. It must
    run in full either way, because that also commits the stream's state.
    """
    load = loads.new_load()
    rows = loads.write_rows(updates.select(*REVENUE_COLUMNS), f"{gold_path}/rows/{loads.LOAD}={load}")
    loads.publish(f"{gold_path}/loads", load, updates.sparkSession.createDataFrame([(None,)], "file_name string"), rows)


def start_revenue_stream(
    spark: SparkSession,
    landing_dir: str,
    countries: DataFrame,
    hotels: DataFrame,
    gold_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
    csv_files: bool = False,
) -> StreamingQuery:
    """Start maintaining monthly hotel revenue at ``gold_path`` from delivered files
    (Parquet line tables, or the CSV files themselves with ``csv_files``)."""
    lines = delivered_lines(spark, landing_dir, max_files_per_trigger, csv_files)
    groups = revenue_groups(passing_rows(lines, countries, hotels))
    writer = (
        groups.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: save_updates(batch, gold_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
