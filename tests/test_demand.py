"""Demand tables, lookup gaps and drift, counted again in plain Python over made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from innsight.plans import demand, lookup_gaps
from innsight.quality import drift
from innsight.schemas import BOOKINGS_SCHEMA

SILVER = """hotel string, arrival_date_year int, arrival_date_month_num int, arrival_date date, lead_time int, is_canceled int,
reservation_status_date date, total_nights int, adr double, market_segment string, assigned_room_type string"""


def cents(value):
    return float(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.fixture(scope="module")
def stays():
    """Made-up silver rows: repeats, nulls, long stays, late and early cancellations."""
    draw = random.Random(9)
    rows = []
    for _ in range(500):
        arrival = dt.date(2015, 7, 1) + dt.timedelta(draw.randint(0, 790))
        lead, gone = draw.choice((0, 1, 5, 40, 400)), draw.choice((0, 0, 1))
        settled = draw.choice((None, arrival, arrival - dt.timedelta(draw.randint(0, lead or 1)), arrival + dt.timedelta(3)))
        month = (arrival.year, arrival.month, arrival) if draw.random() < 0.95 else (arrival.year, None, None)
        nights, rate = draw.choice((0, 1, 2, 7, 60)), draw.choice((0.0, 99.5, 33.335, 100.12345))
        rows.append((draw.choice(("A", "B", None)), *month, lead, gone, settled, nights, rate, draw.choice(("Direct", None)), draw.choice(("X", "Y", None))))
    return rows + rows[:20]


def as_dicts(rows):
    names = [c.split()[0] for c in SILVER.split(",")]
    return [dict(zip(names, r)) for r in rows]


def test_booking_pace_matches_a_plain_count(spark, stays):
    want = defaultdict(lambda: [0, 0, Decimal(0), 0, 0, Decimal(0)])
    for r in as_dicts(stays):
        for shift, day in ((0, dt.date(2016, 12, 31)), (1, dt.date(2015, 12, 31))):
            at = r["arrival_date"]
            if at and at - dt.timedelta(r["lead_time"]) <= day < at and (not r["is_canceled"] or r["reservation_status_date"] and r["reservation_status_date"] > day):
                found = want[r["hotel"], at.year + shift, at.month]
                found[3 * shift] += 1
                found[3 * shift + 1] += r["total_nights"]
                found[3 * shift + 2] += Decimal(repr(r["adr"])) * r["total_nights"]
    got = {tuple(r[:3]): tuple(r[3:]) for r in demand.booking_pace(spark.createDataFrame(stays, SILVER)).collect()}
    assert got == {k: (v[0], v[1], cents(v[2]), v[3], v[4], cents(v[5])) for k, v in want.items()} and len(got) > 20


def test_cancellation_timing_matches_a_plain_count(spark, stays):
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in as_dicts(stays):
        for day in range(1, r["lead_time"] + 1) if r["arrival_date"] or not r["is_canceled"] else ():
            if not r["is_canceled"] or r["reservation_status_date"] and r["reservation_status_date"] > r["arrival_date"] - dt.timedelta(day):
                found = want[r["market_segment"], day]
                found[0] += 1
                found[1] += r["is_canceled"]
                found[2] += r["is_canceled"] * Decimal(repr(r["adr"])) * r["total_nights"]
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in demand.cancellation_timing(spark.createDataFrame(stays, SILVER)).collect()}
    rate = {k: float((Decimal(v[1]) / v[0]).quantize(Decimal("0.0001"), ROUND_HALF_UP)) for k, v in want.items()}
    assert got == {k: (v[0], v[1], rate[k], cents(v[2])) for k, v in want.items()}


def test_peak_rooms_match_counting_every_night(spark, stays):
    nights = defaultdict(Counter)
    for r in as_dicts(stays):
        if not r["is_canceled"] and r["arrival_date"]:
            nights[r["hotel"], r["assigned_room_type"]].update(r["arrival_date"] + dt.timedelta(n) for n in range(r["total_nights"]))
    want = {}
    for key, rooms in nights.items():
        if rooms:
            peak, span = max(rooms.values()), (max(rooms) - min(rooms)).days + 1
            at_peak = sorted(d for d, n in rooms.items() if n == peak)
            rate = (Decimal(rooms.total()) / (peak * span)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            want[key] = (peak, at_peak[0], len(at_peak), rooms.total(), float(rate))
    got = {tuple(r[:2]): tuple(r[2:]) for r in demand.peak_rooms_in_use(spark.createDataFrame(stays, SILVER)).collect()}
    assert got == want


def test_unmatched_keys_are_listed_with_a_likely_key(spark):
    stay = "hotel string, country string, is_canceled int, adr double, stays_in_weekend_nights int, stays_in_week_nights int"
    rows = [("\tCASA ÉDEN ", "prt", 0, 10.004, 1, 1), ("\tCASA ÉDEN ", "PRT", 1, 99.0, 1, 1), ("Casa Éden", "UNK", 0, None, 1, 1), ("Casa Eden", None, 0, 5.0, 0, 1), (None, "PRT", 0, 7.0, 1, 1)]
    hotels = spark.createDataFrame([("casa éden",), ("Casa Éden",), ("Casa Éden",), (None,)], "hotel_name string")
    countries = spark.createDataFrame([("PRT",), ("Prt",)], "country_code string")
    found = lookup_gaps.unmatched_lookup_keys(spark.createDataFrame(rows, stay), countries, hotels).collect()
    assert {tuple(r) for r in found} == {
        ("hotels", "\tCASA ÉDEN ", 2, 20.01, "Casa Éden"), ("hotels", "Casa Eden", 1, 5.0, None),
        ("countries", "prt", 1, 20.01, "PRT"), ("countries", "UNK", 1, 0.0, None),
    }


def test_drift_is_within_its_error_of_exact_distances(spark):
    """Months with gaps between them; the clock of the session must not matter."""
    draw = random.Random(2)
    months = [(2016, 1), (2016, 2), (2016, 5), (2016, 6)]
    rows = []
    for k, (year, month) in enumerate(months):
        for _ in range(3000):
            rate = None if k == 2 or draw.random() < 0.1 else draw.gauss(100 + 10 * k, 30) if draw.random() < 0.9 else float("nan")
            rows.append((dt.datetime(year, month, draw.choice((1, 28)), 23, 30, tzinfo=dt.timezone.utc), rate, draw.choice("aab" if k < 2 else "abc"), draw.choice((k % 2, 1))))
    frame = spark.createDataFrame(rows, "received_at timestamp, adr double, meal string, is_canceled int")
    schema = type(BOOKINGS_SCHEMA)([f for f in BOOKINGS_SCHEMA if f.name in frame.columns])
    found = {(r.received_month, r.column): r for r in drift.delivery_drift(frame.repartition(6), schema).collect()}
    assert len(found) == 12
    for k, month in enumerate(months):
        for c, name in enumerate(("adr", "meal", "is_canceled"), 1):
            values = [[r[c] for r in rows if (r[0].year, r[0].month) == m and r[c] is not None and r[c] == r[c]] for m in months[max(k - 1, 0) : k + 1]]
            r = found[dt.date(*month, 1), name]
            assert r.rows == 3000
            if k == 0 or not all(values):
                assert r.drift is None
            elif name == "meal":
                now, then = (Counter(v) for v in values[::-1])
                assert r.drift == pytest.approx(sum(abs(now[x] / 3000 - then[x] / 3000) for x in "abc") / 2)
            else:
                points = sorted({*values[0], *values[1]})[:: 1 if name == "is_canceled" else 7]
                apart = max(abs(sum(x <= p for x in values[0]) / len(values[0]) - sum(x <= p for x in values[1]) / len(values[1])) for p in points)
                assert r.drift == pytest.approx(apart, abs=0.01)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SILVER)
    assert [f(none).count() for f in (demand.booking_pace, demand.cancellation_timing, demand.peak_rooms_in_use)] == [0, 0, 0]
    rows = spark.createDataFrame([], BOOKINGS_SCHEMA).withColumn("received_at", F.current_timestamp())
    assert drift.delivery_drift(rows).count() == 0
