"""Rules on small frames built here, including odd values."""

import datetime as dt
import itertools
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from innsight.functions.dates import arrival_date, month_number, parse_status_date
from innsight.functions.measures import cancellation_rate, exact_ratio, safe_ratio
from innsight.functions.recode import booking_status
from innsight.functions.text import parse_double, parse_int
from innsight.operators import clean, derive, lookup
from innsight.sources import line_files


def test_trim_strings_trims_spaces_only_and_keeps_other_columns(spark):
    df = spark.createDataFrame([("  two  words ", 1), ("\ttab first ", 2), ("   ", 3), (None, 4)], "hotel string, id bigint")
    out = clean.trim_strings(df).collect()
    assert [r.hotel for r in out] == ["two  words", "\ttab first", "", None]
    assert [r.id for r in out] == [1, 2, 3, 4]
    assert clean.trim_strings(clean.trim_strings(df)).collect() == out


@pytest.fixture(scope="module")
def parties(spark):
    """Every mix of head counts, rates and countries with something odd in it."""
    heads, rates = (None, 0, 1, 7), (None, -0.01, -0.0, 0.25, math.nan, math.inf)
    mixes = list(itertools.product(heads, heads, (None, 0, 3), rates))
    schema = "adults int, children int, babies int, adr double, country string, meal string"
    rows = [(*m, (None, "", " ", "UNK", "null")[i % 5], None) for i, m in enumerate(mixes)]
    return rows, spark.createDataFrame(rows, schema)


def first_broken_rule(adults, children, babies, adr):
    """Rules as the product states them: someone stays, and nobody is paid for staying."""
    if None in (adults, children, babies) or adults + children + babies == 0:
        return "no_guests"
    return "negative_adr" if adr is None or adr < 0 else None


def test_each_reservation_is_charged_to_its_first_broken_rule(parties):
    rows, frame = parties
    broken = Counter(first_broken_rule(*r[:4]) for r in rows)
    assert clean.filter_invalid(frame).count() == broken[None]
    assert clean.filter_audit(frame).first().asDict() == {
        "rows_in": len(rows), "no_guests_removed": broken["no_guests"], "negative_adr_removed": broken["negative_adr"], "rows_kept": broken[None],
    }
    removed = clean.quarantine_rejects(frame).collect()
    assert len(removed) == len(rows) - broken[None]
    assert all(r.reject_reason == first_broken_rule(*r[:4]) for r in removed)


def test_defaults_fill_two_columns_and_nothing_else(parties):
    rows, frame = parties
    filled = [tuple(r) for r in clean.fill_defaults(frame).collect()]
    want = [(a, c or 0, b, rate, "UNK" if country is None else country, meal) for a, c, b, rate, country, meal in rows]
    assert list(map(str, filled)) == list(map(str, want))
    assert clean.fill_defaults(frame.select("meal")).columns == ["meal"]


def test_arrival_dates_agree_with_the_calendar(spark):
    """All days of three years, and days, months and years that no calendar has."""
    names = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
    rows = list(itertools.product((1900, 2023, 2024), [*names, "Febuary", "JUNE", "Oct", ""], range(33)))
    rows += [(9999, "December", 31), (10000, "January", 1), (99, "January", 1), (None, "January", 1), (2024, None, 1), (2024, "January", None)]

    def calendar(year, name, day):
        try:
            return dt.date(year, names.index(name) + 1, day) if 1000 <= year else None
        except (TypeError, ValueError):
            return None

    frame = spark.createDataFrame(rows, "arrival_date_year int, arrival_date_month string, arrival_date_day_of_month int")
    got = derive.add_arrival_date(frame).collect()
    assert [r.arrival_date for r in got] == [calendar(*r) for r in rows]
    assert [r.arrival_date_month_num for r in got] == [names.index(m) + 1 if m in names else None for _, m, _ in rows]


def test_derived_columns_follow_their_definitions(spark):
    stays = list(itertools.product((None, 0, 1, 2), (0, 2, 5), (None, 0, 3, 5, 6), (None, 0, 2), (0, 1)))
    rows = [(gone, 12.75, weekend, week, 1, children, babies, 2024, "May", 1, "Check-Out") for gone, weekend, week, children, babies in stays]
    schema = "is_canceled int, adr double, stays_in_weekend_nights int, stays_in_week_nights int, adults int, children int, babies int, arrival_date_year int, arrival_date_month string, arrival_date_day_of_month int, reservation_status string"
    for (gone, weekend, week, children, babies), r in zip(stays, derive.add_derived_columns(spark.createDataFrame(rows, schema)).collect()):
        nights = None if week is None else weekend + week
        assert r.total_nights == nights and r.is_long_stay == int(nights is not None and nights >= 8)
        assert r.total_guests == (None if children is None else 1 + children + babies)
        assert r.is_family == int(bool(children or babies))
        assert r.revenue == (0.0 if gone != 0 else None if nights is None else 12.75 * nights)


def test_shares_are_exact_fractions(spark):
    pairs = [(n, d) for n in range(-3, 30) for d in (*range(1, 30), 800, 10**9 + 7)]

    def rounded(n, d, places):
        return float((Decimal(n) / d).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))

    n, d = F.col("n"), F.col("d")
    got = spark.createDataFrame(pairs, "n long, d long").select(cancellation_rate(n, d), exact_ratio(n, d, 2), safe_ratio(n, d)).collect()
    assert [tuple(r) for r in got] == [(rounded(a, b, 4), rounded(a, b, 2), a / b) for a, b in pairs]
    odd = spark.createDataFrame([(9, 0), (None, 0), (9, None)], "n long, d long").select(cancellation_rate(n, d), safe_ratio(n, d)).collect()
    assert [tuple(r) for r in odd] == [(0.0, 0.0), (None, None), (None, None)]


def test_cast_columns_truncates_children_and_fails_on_nan(spark):
    df = spark.createDataFrame([(2.7,), (None,), (-1.9,)], "children double")
    assert [r.children for r in clean.cast_columns(df).collect()] == [2, None, -1]
    bad = spark.createDataFrame([(float("nan"),)], "children double")
    with pytest.raises(Exception):
        clean.cast_columns(bad).collect()
    assert clean.cast_columns(bad, lenient=True).collect()[0].children is None


def test_status_dates_in_three_layouts(spark):
    texts = ["2016-08-03", "03-08-16", "03/08/2016", "2016-8-3", "3/8/2016", "2016-08-03 10:00", "2016-02-30", "n/a", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_status_date(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(2016, 8, 3)] * 5 + [None] * 4


def test_booking_status_never_null(spark):
    df = spark.createDataFrame([("",), (None,), ("No Show",), ("Check-Out",)], "s string")
    assert [r.b for r in df.select(booking_status(F.col("s")).alias("b")).collect()] == ["Unknown", "Unknown", "Unknown", "CheckedOut"]


def test_lookups_give_each_row_every_match_or_nulls(spark):
    """Codes match exactly; a row without a match stays, one with several repeats."""
    dimension = [("qa", "Quay", "North"), ("QA", "Quarry", "South"), ("two", "First", None), ("two", "Second", None), (None, "Nobody", None)]
    codes = ["qa", "QA", "qa ", "two", None, "", "qa"]
    countries = spark.createDataFrame(dimension, "country_code string, country_name string, continent string")
    got = lookup.enrich_countries(spark.createDataFrame([(c,) for c in codes], "country string"), countries).collect()
    want = [(c, name, part) for c in codes for name, part in [d[1:] for d in dimension if c is not None and d[0] == c] or [(None, None)]]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert [tuple(r) for r in lookup.repeated_keys(countries, "country_code", "countries").collect()] == [("countries", "two", 2)]


def test_hotel_attributes_come_under_their_silver_names(spark):
    hotels = spark.createDataFrame([("Pensão Azul", "Évora", "XX", None, 1887)], "hotel_name string, city string, country_code string, star_rating int, opened_year int")
    row = lookup.enrich_hotels(spark.createDataFrame([("Pensão Azul", 7)], "hotel string, nights int"), hotels).first()
    assert row.asDict() == {"hotel": "Pensão Azul", "nights": 7, "hotel_city": "Évora", "hotel_star_rating": None, "hotel_opened_year": 1887}


def test_guarded_lookup_names_repeated_keys(spark):
    countries = spark.createDataFrame([("PRT", "Portugal", "Europe"), ("PRT", "Portugal", "Europe")], "country_code string, country_name string, continent string")
    hotels = spark.createDataFrame([("H", "c", "PRT", 3, 2000)], "hotel_name string, city string, country_code string, star_rating int, opened_year int")
    with pytest.raises(lookup.RepeatedLookupKeys, match="PRT"):
        lookup.assert_unique_keys(countries, hotels)


def test_lookup_without_broadcast_gives_same_rows(spark):
    fact = spark.createDataFrame([("PRT",), ("ESP",), (None,)], "country string")
    dim = spark.createDataFrame([("PRT", "Portugal", "Europe"), ("ESP", "Spain", "Europe")], "country_code string, country_name string, continent string")
    small = sorted(map(tuple, lookup.enrich_countries(fact, dim).collect()), key=str)
    big = sorted(map(tuple, lookup.enrich_countries(fact, dim, max_broadcast_rows=1).collect()), key=str)
    assert small == big


def test_strict_numeric_fields(spark):
    df = spark.createDataFrame([("12",), ("+3",), ("-4",), ("2.0",), ("NA",), (" 5",), ("1e3",), ("NaN",), ("99999999999",)], "s string")
    ints = [r.v for r in df.select(parse_int(F.col("s")).alias("v")).collect()]
    assert ints == [12, 3, -4, None, None, None, None, None, None]
    dbl = [r.v for r in df.select(parse_double(F.col("s")).alias("v")).collect()]
    assert dbl[:4] == [12.0, 3.0, -4.0, 2.0] and dbl[4] is None and dbl[5] is None and dbl[6] == 1000.0
    assert math.isnan(dbl[7])


def test_numbers_of_delivered_lines_share_one_expression_for_each_type(spark):
    lines = [("f", 1, "a,b,c,d"), ("f", 2, '1,NULL,x,"2.5"'), ("f", 3, " 1,7,NULL,NaN"), ("f", 4, "-3")]
    frame = spark.createDataFrame(lines, "file_name string, line_number int, line string")
    rows = line_files.parse_fields(frame, [("a", "int"), ("b", "int"), ("c", "string"), ("d", "double")])
    got = sorted(map(tuple, rows.where("line_number > 1").collect()))
    assert str(got) == str([("f", 2, 1, None, "x", 2.5), ("f", 3, None, 7, None, math.nan), ("f", 4, -3, None, None, None)])
    # One copy of the rules for each column made the generated code too long to be compiled.
    assert line_files.land_rows(frame)._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= 2


def test_month_names_are_exact(spark):
    df = spark.createDataFrame([("March",), ("MARCH",), (" March",), ("",), (None,)], "m string")
    assert [r.n for r in df.select(month_number(F.col("m")).alias("n")).collect()] == [3, None, None, None, None]


def test_arrival_date_function_never_raises(spark):
    df = spark.createDataFrame([(2016, "April", 31), (10000, "May", 1), (2016, "May", -1)], "y int, m string, d int")
    assert [r.a for r in df.select(arrival_date(F.col("y"), F.col("m"), F.col("d")).alias("a")).collect()] == [None, None, None]


def test_salted_lookup_spreads_hot_key_and_keeps_rows(spark):
    # Made-up rows: one key holds most rows; identical rows, a null key and a repeated dimension key are included.
    rows = [("HOT", i % 3) for i in range(600)] + [("COLD", 1), (None, 2), ("DUP", 0), ("DUP", 0), ("NONE", 5)]
    fact = spark.createDataFrame(rows, "country string, n int")
    dim = spark.createDataFrame(
        [("HOT", "Hotland", "A"), ("COLD", "Coldland", "B"), ("DUP", "One", "C"), ("DUP", "Two", "C")],
        "country_code string, country_name string, continent string",
    )
    salted = lookup.enrich_countries(fact, dim, max_broadcast_rows=1)
    plain = fact.join(dim, fact.country == dim.country_code, "left").drop("country_code")
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert lookup.hot_keys(fact, "country", 0.5) == ["HOT"]
    assert lookup.hot_keys(fact.limit(0), "country") == []


def test_broadcasts_are_bounded_by_bytes_too(spark, monkeypatch):
    dim = spark.range(20).selectExpr("id", "repeat('x', 100) as note", "cast(null as string) as empty")
    assert lookup.fits_broadcast(dim) and lookup.fits_broadcast(dim.limit(0))
    assert not lookup.fits_broadcast(dim, 19)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 2000)
    assert not lookup.fits_broadcast(dim)


def test_salted_lookup_reads_the_fact_rows_once_per_action(spark, tmp_path):
    spark.range(1000).selectExpr("if(id % 3 = 0, 'HOT', cast(id as string)) as country").write.parquet(f"{tmp_path}/fact")
    dim = spark.createDataFrame([("HOT", "Hotland", "Asia")], "country_code string, country_name string, continent string")
    found = lookup.enrich_countries(spark.read.parquet(f"{tmp_path}/fact"), dim, max_broadcast_rows=0)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert found.where("country_name = 'Hotland'").count() == 334


def test_status_dates_take_no_year_zero_and_no_white_space(spark):
    texts = ["0000-01-01", "2017-01-01\n", " 2017-01-01", "2017-02-30", "0001-1-1", "2016-2-29"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = [r.d for r in df.orderBy("i").select(parse_status_date(F.col("s")).alias("d")).collect()]
    assert got == [None, None, None, None, dt.date(1, 1, 1), dt.date(2016, 2, 29)]
