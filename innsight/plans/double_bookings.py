"""Reservations that probably book the same stay twice, found without guests' names.

Two reservations of one hotel and arrival date count as one stay when they agree in
enough unusual details. Each detail that both share adds its rarity in bits to a score.

Not all pairs of a day are compared. The details of each row are put in one order,
the rarest first. Two rows can only reach the score if they share one of the details
up to the point where those left are too common to reach it alone. So rows meet only
where they share such a detail. Equal rows are compared once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.dates import arrival_date
from innsight.operators.lookup import sized_broadcast
from innsight.plans.corrections import newest_versions
from innsight.schemas import BOOKINGS_COLUMNS, LINEAGE_COLUMNS
from innsight.sources import line_files, tables
from innsight.sources.storage import checkpoint_root

#: Bits of shared details from which two reservations are reported.
LEAST_SCORE = 16.0
DETAILS = [
    "stays_in_weekend_nights", "stays_in_week_nights", "adults", "children", "babies", "meal", "country",
    "is_repeated_guest", "previous_cancellations", "previous_bookings_not_canceled", "reserved_room_type",
    "customer_type", "required_car_parking_spaces", "total_of_special_requests", "company", "agent", "market_segment",
]
_DOUBLES = {name for name, kind in BOOKINGS_COLUMNS if kind == "double"}


def corrected_lines(delivered: DataFrame, corrections: DataFrame) -> DataFrame:
    """Lines of each file's newest version; corrections count before first deliveries."""
    newest = newest_versions(corrections)
    replaced = sized_broadcast(corrections.select("file_name").distinct())
    return newest_versions(delivered).join(replaced, "file_name", "left_anti").select(newest.columns).unionByName(newest)


def _value(name: str) -> Column:
    """A column's value; adding zero makes both zeros of a double equal as text."""
    return F.col(name) + F.lit(0.0) if name in _DOUBLES else F.col(name)


def _bits(details: Column) -> Column:
    return F.aggregate(details, F.lit(0.0), lambda total, d: total - d["less"])


def _weighted_details(rows: DataFrame) -> DataFrame:
    """Different rows with their details, the rarest first: (row, hotel, arrival_date, details).

    ``less`` is a detail's rarity in bits with its sign changed, for sorting.
    """
    details = F.posexplode(F.array(*[_value(c).cast("string") for c in DETAILS])).alias("detail", "value")
    total = rows.count()
    common = rows.select(details).where("value is not null").groupBy("detail", "value").agg((-F.log2(F.lit(total) / F.count("*"))).alias("less"))
    placed = rows.where("hotel is not null and arrival_date is not null").dropDuplicates(["row"])
    listed = placed.select("row", "hotel", "arrival_date", details).join(sized_broadcast(common), ["detail", "value"])
    return listed.groupBy("row", "hotel", "arrival_date").agg(F.sort_array(F.collect_list(F.struct("less", "detail", "value"))).alias("details"))


def probable_double_bookings(landed: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Pairs of landed reservations that share at least ``least_score`` bits of details.

    A value that k of n rows hold is worth log2(n / k) bits. Rows that are equal in all
    columns are no pair: they are repeated lines or several rooms. Rows without a hotel or
    a valid arrival date are in no pair, but count for the rarity of values. The row that
    comes first by file name and line number is the first of its pair.
    """
    checkpoint_root(landed.sparkSession)
    content = F.sha2(F.to_json(F.struct(*[_value(name).alias(name) for name, _ in BOOKINGS_COLUMNS])), 256)
    arrival = arrival_date(*[F.col(f"arrival_date_{part}") for part in ("year", "month", "day_of_month")])
    rows = landed.select(*LINEAGE_COLUMNS, "hotel", arrival.alias("arrival_date"), content.alias("row"), *DETAILS).checkpoint()

    def needed(detail: Column, place: Column) -> Column:
        return _bits(F.slice("details", place + 1, F.size("details"))) >= least_score

    sides = _weighted_details(rows).withColumn("rarest", F.filter("details", needed)).checkpoint()
    first, second = (
        sides.select("hotel", "arrival_date", F.explode("rarest").alias("shared"), *[F.col(c).alias(f"{c}_{n}") for c in ("row", "details", "rarest")])
        for n in (1, 2)
    )
    met = first.join(second, ["hotel", "arrival_date", "shared"]).where("row_1 < row_2")
    # Rows that share several of their rarest details meet several times; the first one counts.
    once = met.where(F.col("shared") == F.array_min(F.array_intersect("rarest_1", "rarest_2")))
    score = _bits(F.array_intersect("details_1", "details_2"))
    pairs = once.select("hotel", "arrival_date", "row_1", "row_2", score.alias("score")).where(F.col("score") >= least_score)

    for n in (1, 2):
        pairs = pairs.join(rows.select(F.col("row").alias(f"row_{n}"), F.struct(*LINEAGE_COLUMNS).alias(f"line_{n}")), f"row_{n}")
    ends = {"first": F.least("line_1", "line_2"), "second": F.greatest("line_1", "line_2")}
    return pairs.select(*[end[c].alias(f"{name}_{c}") for name, end in ends.items() for c in LINEAGE_COLUMNS], "hotel", "arrival_date", "score")


def probable_double_bookings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Probable double bookings among all delivered files as corrected."""
    lines = corrected_lines(tables.load(spark, folder, "booking_files"), tables.load(spark, folder, "booking_file_corrections"))
    return probable_double_bookings(line_files.land_rows(lines))
