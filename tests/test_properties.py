"""Property checks of exact rounding and date parsing against Python."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from innsight.functions.dates import parse_status_date
from innsight.functions.measures import exact_money_mean, exact_money_sum, exact_ratio, rounded_int_mean

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def half_up(value: Decimal, places: int) -> float:
    return float(value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**7)), min_size=1, max_size=200))
def test_exact_ratio_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r.v for r in df.select(exact_ratio(F.col("n"), F.col("d"), 4).alias("v")).collect()]
    assert got == [half_up(Decimal(n) / Decimal(d), 4) for n, d in pairs]


# Amounts with up to nine decimals, some of them products with rounding errors.
cents = st.one_of(
    st.integers(0, 10**8).map(lambda c: c / 100),
    st.tuples(st.integers(-10**12, 10**12), st.integers(3, 9), st.integers(1, 14)).map(lambda v: v[0] / 10 ** v[1] * v[2]),
    st.sampled_from([0.10045, 100.005, -2.5e-3]),
)


@SETTINGS
@given(st.lists(st.lists(cents, min_size=1, max_size=30), min_size=1, max_size=20))
def test_money_sums_and_means_are_exact(spark, groups):
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, v double")
    out = {r.g: r for r in df.groupBy("g").agg(exact_money_sum(F.col("v")).alias("s"), exact_money_mean(F.col("v")).alias("m")).collect()}
    for g, values in enumerate(groups):
        exact = sum(Decimal(repr(v)) for v in values)
        assert out[g].s == half_up(exact, 2)
        assert out[g].m == half_up(exact / len(values), 2)


@SETTINGS
@given(st.lists(st.lists(st.integers(0, 800), min_size=1, max_size=40), min_size=1, max_size=20))
def test_integer_means_round_half_away(spark, groups):
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, v int")
    out = {r.g: r.m for r in df.groupBy("g").agg(rounded_int_mean(F.col("v")).alias("m")).collect()}
    assert out == {g: half_up(Decimal(sum(v)) / len(v), 2) for g, v in enumerate(groups)}


def _layouts(d: dt.date) -> list[str]:
    return [f"{d.year:04d}-{d.month}-{d.day}", f"{d.year:04d}-{d.month:02d}-{d.day:02d}",
            f"{d.day:02d}-{d.month:02d}-{d.year % 100:02d}", f"{d.day}/{d.month}/{d.year:04d}"]


@SETTINGS
@given(st.lists(st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2099, 12, 31)), min_size=1, max_size=100),
       st.lists(st.text(alphabet="0123456789-/ :abc", max_size=12).filter(lambda t: not re.search(r"(^0\d{3}-)|(/0\d{3}$)", t)), max_size=50))
def test_status_dates_parse_every_layout_and_reject_junk(spark, dates, junk):
    cases = [(text, d) for d in dates for text in _layouts(d)]

    def python_parse(text):
        for pattern, order in ((r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{1,2})-(\d{1,2})-(\d{2})", "dmy2"), (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy4")):
            m = re.fullmatch(pattern, text)
            if m:
                a, b, c = map(int, m.groups())
                y, mo, day = (a, b, c) if order == "ymd" else (2000 + c if order == "dmy2" else c, b, a)
                try:
                    return dt.date(y, mo, day) if y >= 1000 else None
                except ValueError:
                    return None
        return None

    cases += [(t, python_parse(t)) for t in junk]
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    got = [r.d for r in df.select(parse_status_date(F.col("s")).alias("d")).collect()]
    assert got == [d for _, d in cases]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20), st.one_of(st.none(), st.text(alphabet="abc", max_size=2))), min_size=1, max_size=300),
       st.integers(1, 9))
def test_global_positions_are_a_total_order(spark, rows, partitions):
    from innsight.operators.ordering import with_global_position

    df = spark.createDataFrame(rows, "v int, s string").withColumn("id", F.monotonically_increasing_id())
    order = [F.col("v").desc(), F.col("s").asc_nulls_first()]
    placed = sorted(with_global_position(df, order, partitions=partitions).collect(), key=lambda r: r.position)
    assert [r.position for r in placed] == list(range(1, len(rows) + 1))
    keys = [(-r.v, r.s is not None, r.s or "") for r in placed]
    assert keys == sorted(keys)
