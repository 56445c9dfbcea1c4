"""Corrected files, compaction, versions and incremental gold, with stops at bad moments."""

import datetime as dt
import glob
import itertools

import pytest

from innsight.plans import corrections, deliveries, gold, gold_parts
from innsight.plans.deliveries import PERIOD_KEYS
from innsight.schemas import BOOKINGS_COLUMNS, SILVER_SCHEMA
from innsight.sources import parquet, versions

HEADER = ",".join(n for n, _ in BOOKINGS_COLUMNS)
LINES = "file_name string, line_number int, line string, received_at timestamp"


def stay(lead=3, rate="80.5", month="July", canceled=0):
    """A made-up delivered reservation of one week night."""
    return f"H1,{canceled},{lead},2016,{month},27,1,0,1,2,0,0,BB,PRT,Direct,Direct,0,0,0,A,A,0,No Deposit,NULL,NULL,0,Transient,{rate},0,1,Check-Out,2016-07-04"


def version(name, day, *stays):
    return [(name, i + 1, text, dt.datetime(2017, 1, day)) for i, text in enumerate((HEADER, *stays))]


@pytest.fixture(scope="module")
def dimensions(spark):
    countries = spark.createDataFrame([("PRT", "Portugal", "Europe")], "country_code string, country_name string, continent string")
    hotels = spark.createDataFrame([("H1", "Porto", "PRT", 4, 1990)], "hotel_name string, city string, country_code string, star_rating int, opened_year int")
    return countries, hotels


def state(spark, root):
    silver = corrections.read(spark, root, "silver")
    revenue = corrections.monthly_revenue(spark, root).collect()
    assert revenue == gold.revenue_by_hotel_month(silver).collect()
    rows = lambda name, column: sorted((r.file_name, r.line_number, r[column]) for r in corrections.read(spark, root, name).collect())
    return rows("bronze", "lead_time"), rows("silver", "lead_time"), [r[:2] for r in rows("quarantine", "line_number")], [tuple(r) for r in revenue]


FIRST = version("a", 20, stay(1), stay(2), stay(3, "-1")) + version("b", 2, stay(4)) + version("copy of a", 2, stay(1))
# Received before the first delivery of the file, which it replaces all the same.
SECOND = version("a", 5, stay(11), stay(12), stay(13), stay(14), stay(-5))
THIRD = version("a", 7, stay(21, month="May")) + version("b", 9)


def test_newest_versions_stand_whatever_the_order(spark, dimensions, scratch):
    found = []
    for number, order in enumerate(itertools.permutations(((FIRST, False), (SECOND, True), (THIRD, True)))):
        if number in (0, 4):
            for rows, corrects in order:
                corrections.deliver(spark.createDataFrame(rows, LINES), *dimensions, f"{scratch}/{number}", corrects)
            found.append(state(spark, f"{scratch}/{number}"))
    together = f"{scratch}/together"
    corrections.deliver(spark.createDataFrame(FIRST, LINES), *dimensions, together)
    corrections.deliver(spark.createDataFrame(SECOND, LINES), *dimensions, together, corrects=True)
    assert state(spark, together)[2] == [("a", 6)]
    for _ in range(2):
        corrections.deliver(spark.createDataFrame(SECOND + THIRD, LINES), *dimensions, together, corrects=True)
        found.append(state(spark, together))
    assert found[0][:2] == ([("a", 2, 21), ("copy of a", 2, 1)],) * 2
    assert all(f == found[0] for f in found)


def test_a_stopped_correction_changes_nothing(spark, dimensions, scratch, monkeypatch):
    corrections.deliver(spark.createDataFrame(FIRST, LINES), *dimensions, scratch)
    before = state(spark, scratch)
    assert before[0] == [("a", 2, 1), ("a", 3, 2), ("a", 4, 3), ("b", 2, 4), ("copy of a", 2, 1)]
    # The negative rate is removed as invalid.
    assert before[1] == [r for r in before[0] if r != ("a", 4, 3)]
    with monkeypatch.context() as crash:
        crash.setattr(gold_parts, "parts", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrections.deliver(spark.createDataFrame(THIRD, LINES), *dimensions, scratch, corrects=True)
    assert state(spark, scratch) == before


def test_restated_months_count_missing_months_as_zero(spark):
    schema = "hotel string, arrival_date_year int, arrival_date_month_num int, effective_bookings long, cancelled_bookings long, total_revenue double"
    before = spark.createDataFrame([("A", 2016, 1, 2, 1, 10.1), ("A", 2016, 2, 1, 0, 5.0), (None, 2016, 1, 1, 0, 1.0)], schema)
    after = spark.createDataFrame([("A", 2016, 1, 2, 1, 10.4), ("B", 2016, 2, 1, 0, 5.0), (None, 2016, 1, 1, 0, 1.0)], schema)
    got = {tuple(r) for r in corrections.restated_months(before, after).collect()}
    assert got == {("A", 2016, 1, 2, 2, 1, 1, 10.1, 10.4, 0.3), ("A", 2016, 2, 1, 0, 0, 0, 5.0, 0.0, -5.0), ("B", 2016, 2, 0, 1, 0, 0, 0.0, 5.0, 5.0)}


def landed(spark, path):
    return sorted((r.file_name, r.line_number, r.lead_time) for r in deliveries.read_landed(spark, path).collect())


def test_a_version_counts_once_it_is_whole(spark, scratch):
    table = lambda n: spark.range(n).toDF("n")
    assert versions.current(spark, scratch) is None
    first = versions.publish(spark, scratch, {"a": table(1), "b": table(2)})
    with pytest.raises(Exception, match="n is missing"):
        versions.publish(spark, scratch, {"a": table(5), "b": table(5).selectExpr("raise_error('n is missing')")})
    assert [versions.read(spark, scratch, t).count() for t in "ab"] == [1, 2]
    versions.publish(spark, scratch, {"a": table(3), "b": table(4)})
    assert [versions.read(spark, scratch, t).count() for t in "ab"] == [3, 4]
    assert versions.read(spark, scratch, "b", first).count() == 2


def test_gold_after_a_backfill_equals_a_full_rebuild(spark, data_dir, scratch):
    """Files of other months are made unreadable, so the job can't have read them."""
    from innsight.plans.silver import silver_from_tables

    rows = silver_from_tables(spark, f"{data_dir}/sf0.001").cache()
    path, root = f"{scratch}/silver", f"{scratch}/gold"
    parquet.write_parquet(rows, path, partition_by=PERIOD_KEYS)
    gold_parts.refresh_gold(parquet.read_partitioned(spark, path, SILVER_SCHEMA), root)
    july = "arrival_date_year = 2016 and arrival_date_month_num = 7"
    delivery = rows.where(july).where("hotel is not null").limit(40).withColumn("adr", rows.adr + 0.005).cache()
    changed = rows.where(f"not ({july}) or arrival_date_month_num is null").unionByName(delivery).cache()
    changed.count()
    for name in set(glob.glob(f"{path}/*/*/*.parquet")) - set(glob.glob(f"{path}/arrival_date_year=2016/arrival_date_month_num=7/*")):
        with open(name, "wb") as file:
            file.write(b"made unreadable by this test")
    for _ in range(2):
        gold_parts.backfill(spark, delivery, path, root)
        for name, build in (("revenue_by_hotel_month", gold.revenue_by_hotel_month), ("cancellation_by_segment", gold.cancellation_by_segment), ("top_countries_by_revenue", gold.top_countries_by_revenue)):
            assert sorted(map(str, spark.read.parquet(f"{root}/{name}").collect())) == sorted(map(str, build(changed).collect()))


def test_parts_hold_only_what_their_gold_table_needs(spark, data_dir, scratch):
    from innsight.plans.silver import silver_from_tables

    gold_parts.refresh_gold(silver_from_tables(spark, f"{data_dir}/sf0.001"), scratch)
    for name, table in gold_parts.GOLD_TABLES.items():
        assert set(spark.read.parquet(f"{scratch}/parts/{name}").columns) == {*PERIOD_KEYS, *table.keys, *table.parts}
    stored = spark.read.parquet(f"{scratch}/parts/cancellation_by_segment").columns
    assert not {"revenue", "effective_revenue", "effective_adr"} & set(stored)
