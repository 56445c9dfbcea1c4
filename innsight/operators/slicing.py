"""Documented volume cuts: one arrival year, one hotel, or a repeatable sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_by_year(df: DataFrame, year: int) -> DataFrame:
    """Rows whose arrival_date_year equals ``year``; null years are left out.

    On a table partitioned by arrival year this reads only that year's folder.
    """
    return df.filter(F.col("arrival_date_year") == F.lit(year))


def slice_by_hotel(df: DataFrame, hotel: str) -> DataFrame:
    """Rows whose hotel equals ``hotel`` exactly (case, accents and tabs count)."""
    return df.filter(F.col("hotel") == F.lit(hotel))


def busiest_hotel(df: DataFrame) -> str | None:
    """The non-null hotel name held by the most rows, ties to the smaller name.

    A partial aggregate per task keeps this cheap even when one hotel is hot;
    only the single winning row reaches the driver.
    """
    top = (
        df.filter(F.col("hotel").isNotNull())
        .groupBy("hotel")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("hotel").asc())
        .limit(1)
        .collect()
    )
    return top[0]["hotel"] if top else None


def sample_bookings(df: DataFrame, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Keep each row of a scanned table independently with probability ``fraction``.

    The draw is a hash of the seed and the row's place in its file, so repeated
    rows are drawn independently, and the same files give the same rows however
    the scan is split. ``df`` must come straight from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.filter(F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40))))
