"""Spark results against independent DuckDB SQL over the same stored tables."""

import duckdb
import pytest

from innsight.plans import deliveries, gold, silver, steps, storage_jobs
from innsight.plans import bronze
from innsight.plans.reference_sql import BY_QUERY

from conftest import same_rows

QUERIES = {
    "bookings_enriched": silver.bookings_enriched_from_tables,
    "bronze_bookings": bronze.bronze_bookings_from_tables,
    "bronze_countries": bronze.bronze_countries_from_tables,
    "bronze_hotels": bronze.bronze_hotels_from_tables,
    "trim_strings": steps.trim_strings_from_tables,
    "parquet_scan": storage_jobs.parquet_scan_from_tables,
    "parquet_sink": storage_jobs.parquet_sink_from_tables,
    "csv_sink": storage_jobs.csv_sink_from_tables,
    "partitioned_bronze": storage_jobs.partitioned_bronze_from_tables,
    "slice_by_year": storage_jobs.slice_by_year_from_tables,
    "parse_dates": steps.parse_dates_from_tables,
    "fill_defaults": steps.fill_defaults_from_tables,
    "filter_invalid": steps.filter_invalid_from_tables,
    "filter_audit": steps.filter_audit_from_tables,
    "quarantine_rejects": steps.quarantine_rejects_from_tables,
    "lookup_key_guard": steps.lookup_key_guard_from_tables,
    "revenue_by_hotel_month": gold.revenue_by_hotel_month_from_tables,
    "cancellation_by_segment": gold.cancellation_by_segment_from_tables,
    "top_countries_by_revenue": gold.top_countries_by_revenue_from_tables,
    "guest_stay_profile_by_hotel": gold.guest_stay_profile_by_hotel_from_tables,
    "guest_stay_profile_by_continent": gold.guest_stay_profile_by_continent_from_tables,
    "grouped_measures": gold.grouped_measures_from_tables,
    "conditional_measures": gold.conditional_measures_from_tables,
    "cancellation_rate": gold.cancellation_rate_from_tables,
    "safe_ratio": gold.safe_ratio_from_tables,
    "top_k": gold.top_k_from_tables,
    "ordered_output": gold.ordered_output_from_tables,
    "null_profile": steps.null_profile_from_tables,
    "partitioned_silver": silver.partitioned_silver_from_tables,
    "cast_columns": steps.cast_columns_from_tables,
    "stay_totals": steps.stay_totals_from_tables,
    "booking_flags": steps.booking_flags_from_tables,
    "booking_revenue": steps.booking_revenue_from_tables,
    "enrich_countries": steps.enrich_countries_from_tables,
    "enrich_hotels": steps.enrich_hotels_from_tables,
    "slice_by_hotel": storage_jobs.slice_by_hotel_from_tables,
    "revenue_by_hotel_month_for_year": storage_jobs.revenue_by_hotel_month_for_year_from_tables,
    "duplicate_deliveries": deliveries.duplicate_deliveries_from_tables,
}
# Jobs behind the silver gate stop on the odd tables by design.
GATED = {"bookings_enriched", "partitioned_silver", "revenue_by_hotel_month_for_year"}
ORDERED = {"revenue_by_hotel_month", "revenue_by_hotel_month_for_year", "cancellation_by_segment", "top_countries_by_revenue", "top_k", "ordered_output"}


def duck(folder, sql):
    con = duckdb.connect()
    for t in ("bookings", "countries", "hotels", "booking_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_every_reference_query_has_a_spark_query():
    assert set(BY_QUERY) <= set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    df = QUERIES[name](spark, folder)
    ordered = name in ORDERED
    actual = [tuple(r) for r in df.collect()]
    expected = duck(folder, BY_QUERY[name])
    a, e = same_rows(actual, expected, ordered=ordered)
    assert len(a) == len(e)
    assert a == e


@pytest.mark.parametrize("name", sorted(set(QUERIES) - GATED))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    df = QUERIES[name](spark, folder)
    actual = [tuple(r) for r in df.collect()]
    expected = duck(folder, BY_QUERY[name])
    a, e = same_rows(actual, expected, ordered=name in ORDERED)
    assert len(a) == len(e)
    assert a == e
