"""How far each month's deliveries depart from the month before, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.functions.measures import exact_ratio
from innsight.quality.profile import missing_value
from innsight.schemas import BOOKINGS_SCHEMA, LINEAGE_COLUMNS
from innsight.sources import line_files, tables

#: Size of the quantile sketches. Ranks are right to about 0.1 % with it.
SKETCH_SIZE = 4096
#: Quantiles of each month at which two distributions are compared.
COMPARED_AT = 1000

MONTH = "received_month"


def _received_month() -> Column:
    """First day of the UTC month of receipt, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")), "month")


def _against_next(shares: DataFrame, months: DataFrame) -> DataFrame:
    """Per month, column and value, its share less that in the month before.

    ``shares`` has the columns received_month, column, value and share. Each share
    counts for its own month, and against the next one.
    """
    signed = F.explode(F.array(F.struct(F.col(MONTH).alias("at"), F.lit(1).alias("sign")), F.struct(F.col("next").alias("at"), F.lit(-1).alias("sign"))))
    both = shares.join(F.broadcast(months), MONTH).select("column", "value", "share", signed.alias("s"))
    return both.groupBy(F.col("s.at").alias(MONTH), "column", "value").agg(
        F.sum(F.col("share") * F.col("s.sign")).alias("less"), F.bool_or(F.col("s.sign") > 0).alias("now"), F.bool_or(F.col("s.sign") < 0).alias("then")
    )


def _drift(apart: DataFrame, measure: Column) -> DataFrame:
    """``measure`` for each month and column that have values now and had some before."""
    found = apart.groupBy(MONTH, "column").agg(measure.alias("drift"), F.bool_or("now").alias("now"), F.bool_or("then").alias("then"))
    return found.where("now and then").select(MONTH, "column", "drift")


def _number_drift(rows: DataFrame, names: list[str], months: DataFrame) -> DataFrame:
    """Largest difference between the shares of values up to any number.

    Each month and column has one mergeable sketch, and evenly spaced quantiles of it
    stand for its values. So the running sums see a few thousand rows, at any scale.
    """
    values = {n: F.when(~F.isnan(F.col(n).cast("double")), F.col(n).cast("double")) for n in names}
    sketches = rows.groupBy(MONTH).agg(*[F.when(F.count(v) > 0, F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE))).alias(n) for n, v in values.items()])
    ranks = F.array(*[F.lit((i + 0.5) / COMPARED_AT) for i in range(COMPARED_AT)])
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("column"), F.col(n).alias("sketch")) for n in names]))
    held = sketches.select(MONTH, each.alias("s")).where("s.sketch is not null")
    points = held.select(MONTH, "s.column", F.explode(F.kll_sketch_get_quantile_double("s.sketch", ranks)).alias("value"), F.lit(1 / COMPARED_AT).alias("share"))
    upto = Window.partitionBy(MONTH, "column").orderBy("value")
    return _drift(_against_next(points, months).withColumn("less", F.sum("less").over(upto)), F.max(F.abs("less")))


def _text_drift(rows: DataFrame, names: list[str], months: DataFrame) -> DataFrame:
    """Half the differences between the shares of all values, exactly."""
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("column"), F.col(n).alias("value")) for n in names]))
    counts = rows.select(MONTH, each.alias("v")).where("v.value is not null").groupBy(MONTH, "v.column", "v.value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(MONTH, "column").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), [MONTH, "column"]).select(MONTH, "column", "value", (F.col("n") / F.col("total")).alias("share"))
    return _drift(_against_next(shares, months), F.sum(F.abs("less")) / 2)


def delivery_drift(rows: DataFrame, schema: T.StructType = BOOKINGS_SCHEMA) -> DataFrame:
    """Per month of receipt and column: rows, share of missing values, and drift.

    ``rows`` are landed rows with their ``received_at``. Drift compares the values with
    those of the latest earlier month that has rows; 0 means the same distribution, 1 no
    overlap. It is null for the first month and where either month has no values. For
    numbers it may be off by 0.01.
    """
    rows = rows.withColumn(MONTH, _received_month())
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in schema if f.name not in texts]
    counts = rows.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(missing_value(f)).alias(f.name) for f in schema])
    months = counts.select(MONTH, F.lead(MONTH).over(Window.orderBy(MONTH)).alias("next"))
    each = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column"), exact_ratio(F.col(f.name), F.col("rows"), 4).alias("null_ratio")) for f in schema]))
    ratios = counts.select(MONTH, "rows", each.alias("c")).select(MONTH, "c.column", "rows", "c.null_ratio")
    drift = _number_drift(rows, numbers, months).unionByName(_text_drift(rows, texts, months))
    return ratios.join(F.broadcast(drift), [MONTH, "column"], "left").select(MONTH, "column", "rows", "null_ratio", "drift")


def delivery_drift_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of all delivered files."""
    return delivery_drift(line_files.land_rows(tables.load(spark, folder, "booking_files"), keep=[*LINEAGE_COLUMNS, "received_at"]))
