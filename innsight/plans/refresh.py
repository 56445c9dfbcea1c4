"""One repeatable run rebuilding the bronze, silver and gold tables.

Stages run in order and each reads what the previous stage just wrote; the
first failing stage stops the run before any later table is written. Every
table replaces its previous version, so a second run gives identical tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from innsight.plans import bronze, gold
from innsight.plans.silver import build_bookings_enriched
from innsight.schemas import BOOKINGS_SCHEMA, COUNTRIES_SCHEMA, HOTELS_SCHEMA, SILVER_SCHEMA
from innsight.sources.storage import run_folder

STAGES = [
    "bronze_bookings",
    "bronze_countries",
    "bronze_hotels",
    "bookings_enriched",
    "revenue_by_hotel_month",
    "cancellation_by_segment",
    "top_countries_by_revenue",
]


def lake_paths(root: str) -> dict[str, str]:
    """Table locations under one lake root; the report sits beside the silver table."""
    layer = {"bronze_bookings": "bronze", "bronze_countries": "bronze", "bronze_hotels": "bronze", "bookings_enriched": "silver"}
    paths = {s: f"{root}/{layer.get(s, 'gold')}/{s}" for s in STAGES}
    paths["quality_report"] = f"{root}/reports/bookings_enriched"
    return paths


def medallion_refresh(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    root: str,
    generated_at: dt.datetime | None = None,
    guard_keys: bool = False,
) -> list[tuple[str, int]]:
    """Rebuild all seven tables under ``root`` from raw frames keyed bookings,
    countries and hotels; returns (table, rows) per written table.

    With ``guard_keys`` the silver stage first fails on reference keys that
    repeat and would multiply bookings, naming them.
    """
    p = lake_paths(root)
    written: list[tuple[str, int]] = []
    for name, key in (("bronze_bookings", "bookings"), ("bronze_countries", "countries"), ("bronze_hotels", "hotels")):
        written.append((name, bronze.land(raw[key], p[name])))
    b = spark.read.schema(BOOKINGS_SCHEMA).parquet(p["bronze_bookings"])
    c = spark.read.schema(COUNTRIES_SCHEMA).parquet(p["bronze_countries"])
    h = spark.read.schema(HOTELS_SCHEMA).parquet(p["bronze_hotels"])
    res = build_bookings_enriched(
        spark, b, c, h, p["bookings_enriched"], p["quality_report"], generated_at, guard_keys=guard_keys
    )
    written.append(("bookings_enriched", res.rows))
    silver = spark.read.schema(SILVER_SCHEMA).parquet(p["bookings_enriched"])
    for name, build in (
        ("revenue_by_hotel_month", gold.revenue_by_hotel_month),
        ("cancellation_by_segment", gold.cancellation_by_segment),
        ("top_countries_by_revenue", gold.top_countries_by_revenue),
    ):
        written.append((name, gold.write_gold(build(silver), p[name])))
    return written


def medallion_refresh_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from innsight.sources import tables

    raw = {n: tables.load(spark, folder, n) for n in ("bookings", "countries", "hotels")}
    rows = medallion_refresh(spark, raw, run_folder(spark, "lake"))
    return spark.createDataFrame(rows, "table string, rows bigint")
