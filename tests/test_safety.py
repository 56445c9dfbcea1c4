"""Odd values, repeats and crashes neither stop a job nor change other rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from innsight.functions.dates import parse_status_date
from innsight.functions.measures import exact_money_mean, exact_money_sum
from innsight.operators import lookup
from innsight.operators.clean import filter_invalid
from innsight.operators.ordering import with_global_position
from innsight.operators.slicing import sample_bookings
from innsight.plans import deliveries, gold, silver, steps
from innsight.plans.bronze import bronze_frames
from innsight.schemas import BOOKINGS_COLUMNS, BOOKINGS_SCHEMA
from innsight.sources import csv, tables

HEADER = ",".join(n for n, _ in BOOKINGS_COLUMNS)
LINES = "file_name string, line_number int, line string, received_at timestamp"


def line(lead=10, nights="1", children="0"):
    """A made-up delivered reservation."""
    return f"H1,0,{lead},2016,July,27,1,1,{nights},2,{children},0,BB,PRT,Direct,Direct,0,0,0,A,A,0,No Deposit,NULL,NULL,0,Transient,99.5,0,1,Check-Out,2016-07-04"


def delivered(spark, name, day, *lines):
    received = dt.datetime(2017, 1, day, 10)
    return spark.createDataFrame([(name, i + 1, text, received) for i, text in enumerate((HEADER, *lines))], LINES)


def landed(spark, path):
    return sorted((r.file_name, r.line_number, r.lead_time) for r in deliveries.read_landed(spark, path).collect())


def test_a_file_landed_again_on_a_later_day_is_replaced(spark, scratch):
    deliveries.land_booking_files(delivered(spark, "a.csv", 5, line(1), line(2), line(3)), scratch)
    deliveries.land_booking_files(delivered(spark, "b.csv", 6, line(4)), scratch)
    deliveries.land_booking_files(delivered(spark, "a.csv", 25, line(9)), scratch)
    assert landed(spark, scratch) == [("a.csv", 2, 9), ("b.csv", 2, 4)]
    deliveries.land_booking_files(delivered(spark, "a.csv", 26), scratch)
    assert landed(spark, scratch) == [("b.csv", 2, 4)]


def test_no_delivered_value_stops_the_quarantine(spark, data_dir, scratch):
    _, countries, hotels = bronze_frames(spark, f"{data_dir}/sf0.001")
    lines = delivered(spark, "a.csv", 5, line(children="NaN"), line(nights="2147483647"), line())
    rows = deliveries.line_files.land_rows(lines)
    deliveries.quarantine_delivery(rows, countries, hotels, f"{scratch}/silver", f"{scratch}/quarantine")
    failing = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert spark.read.parquet(f"{scratch}/silver").count() + len(failing) == 3
    assert any(r.line_number == 3 and any("total_nights" in check for check in r.failed_checks) for r in failing)


def test_money_beyond_the_decimal_is_summed(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1e17), ("b", float("inf")), ("b", 1.0), ("c", 0.1), ("c", 0.2), ("d", float("nan"))], "k string, v double")
    got = {r.k: (r.s, r.m) for r in rows.groupBy("k").agg(exact_money_sum(F.col("v")).alias("s"), exact_money_mean(F.col("v")).alias("m")).collect()}
    assert got["a"] == (1e17 + 1, (1e17 + 1) / 2) and got["b"] == (float("inf"), float("inf")) and got["c"] == (0.3, 0.15)
    assert got["d"][0] != got["d"][0]


def test_every_repeated_key_is_named(spark):
    hotels = spark.createDataFrame([(f"hotel {i:03}",) for i in range(60)] * 2, "hotel_name string")
    countries = spark.createDataFrame([], "country_code string")
    with pytest.raises(lookup.RepeatedLookupKeys) as error:
        lookup.assert_unique_keys(countries, hotels)
    assert all(f"hotel {i:03}" in str(error.value) for i in range(60))


def test_a_stream_looks_up_in_a_large_dimension(spark, scratch):
    spark.range(20).selectExpr("cast(id % 4 as string) as hotel").write.parquet(f"{scratch}/in")
    hotels = spark.createDataFrame([("1", "Faro", 3, 1990)], "hotel_name string, city string, star_rating int, opened_year int")
    stream = spark.readStream.schema("hotel string").parquet(f"{scratch}/in")
    found = lookup.enrich_hotels(stream, hotels, max_broadcast_rows=0)
    query = found.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start(f"{scratch}/out")
    query.awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    assert (out.count(), out.filter("hotel_city = 'Faro'").count()) == (20, 5)


def test_global_positions_are_distinct_whatever_is_reused(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), F.sha1(F.col("id").cast("string")).alias("payload")).repartition(7)
        got = with_global_position(rows, [F.col("key").asc()]).agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (400_000, 1, 400_000)


def test_the_stored_schema_is_checked(spark, data_dir, scratch):
    before = {tuple(r) for r in steps.check_schema_from_tables(spark, f"{data_dir}/sf0.001").collect()}
    stored = tables.load(spark, f"{data_dir}/sf0.001", "bookings").drop("meal").withColumn("lead_time", F.col("lead_time").cast("string")).withColumn("extra", F.lit(1))
    stored.write.parquet(f"{scratch}/bookings.parquet")
    new = {tuple(r) for r in steps.check_schema_from_tables(spark, scratch).collect()} ^ before
    assert {"meal", "lead_time"} <= {value for row in new for value in row} and "extra" not in {value for row in new for value in row}


def test_the_sample_does_not_depend_on_the_scan(spark, data_dir):
    found = []
    for size in ("16k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(str, sample_bookings(tables.load(spark, f"{data_dir}/sf0.01", "bookings", parallel=False)).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and 0.27 < len(found[0]) / 40_000 < 0.33


def test_status_dates_have_one_or_two_digits_for_day_and_month(spark):
    texts = ["2016-008-3", "003/8/2016", "03-008-16", "2016-8-3", "3/8/2016", "3-8-16"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_status_date(F.col("t"))).collect()
    assert [r[0] for r in got] == [None] * 3 + [dt.date(2016, 8, 3)] * 3


def test_csv_keeps_line_breaks(spark, scratch):
    rows = spark.createDataFrame([("a\nb", 'c "d"\n\ne', "")], "hotel string, meal string, country string")
    csv.write_csv(rows, f"{scratch}/out")
    assert csv.read_csv_typed(spark, f"{scratch}/out", rows.schema, multiLine="true").collect() == rows.collect()
    assert len(BOOKINGS_SCHEMA) == 32


def test_gold_entry_points_write_the_table_they_return(spark, data_dir):
    for job in (gold.revenue_by_hotel_month_from_tables, gold.cancellation_by_segment_from_tables, gold.top_countries_by_revenue_from_tables, steps.quarantine_rejects_from_tables):
        table = job(spark, f"{data_dir}/sf0.001")
        assert table.inputFiles() and table.count() > 0


def test_nights_add_up_to_the_monthly_figures(spark, data_dir):
    rows = silver.silver_from_tables(spark, f"{data_dir}/sf0.001").filter("arrival_date is not null").cache()
    nights = gold.occupancy_by_night(rows).groupBy("hotel").agg(F.sum("rooms_sold"), F.sum("room_revenue"), F.sum("arrivals"))
    months = gold.revenue_by_hotel_month(rows).groupBy("hotel").agg(F.sum("total_nights_sold"), F.sum("total_revenue"))
    want = {r[0]: r[1:] for r in months.collect() if r[1]}
    got = {r[0]: r[1:] for r in nights.collect()}
    assert got.keys() == want.keys()
    assert all(got[h][0] == want[h][0] and got[h][1] == pytest.approx(want[h][1], abs=5) for h in want)


def test_the_guarded_build_takes_the_register_and_refuses_repeats(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    built = silver.guarded_enrichment_from_tables(spark, folder)
    assert built.count() == filter_invalid(silver.typed_rows(bronze_frames(spark, folder)[0])).count()
    with pytest.raises(lookup.RepeatedLookupKeys):
        silver.build_bookings_enriched(spark, *bronze_frames(spark, folder), f"{scratch}/silver", f"{scratch}/report", guard_keys=True)
    assert not os.path.exists(f"{scratch}/silver")
