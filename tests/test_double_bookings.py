"""Probable double bookings against comparing all pairs in plain Python, over made-up rows."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest

from innsight.plans import double_bookings
from innsight.plans.double_bookings import DETAILS
from innsight.schemas import BOOKING_NAMES, BOOKINGS_COLUMNS, LINEAGE_COLUMNS, struct

LANDED = struct([("file_name", "string"), ("line_number", "int"), *BOOKINGS_COLUMNS])


@pytest.fixture(scope="module")
def stays():
    """Made-up reservations, mostly of one busy day, some of them booked again with changes."""
    draw = random.Random(4)
    kinds = dict(BOOKINGS_COLUMNS)
    rows = []
    for number in range(260):
        row = {n: None if draw.random() < 0.1 else {"int": int, "double": float, "string": str}[kinds[n]](min(9, int(draw.expovariate(0.9)))) for n in BOOKING_NAMES}
        row |= {"hotel": draw.choice(("A", "A", "A", "a", None)), "arrival_date_year": 2016, "arrival_date_month": draw.choice(("May", "May", "June", "Mai")), "arrival_date_day_of_month": 31}
        if number % 5 == 4:
            row = dict(rows[draw.randrange(len(rows))])
            for name in draw.sample(BOOKING_NAMES[7:], draw.choice((0, 1, 3))):
                row[name] = None
        rows.append(row | {"file_name": draw.choice("xy"), "line_number": number})
    rows[7] |= {"children": -0.0}
    return rows


def plain_pairs(rows, least):
    held = {c: Counter(r[c] for r in rows) for c in DETAILS}
    found = {}
    for a, b in itertools.combinations(sorted(rows, key=lambda r: (r["file_name"], r["line_number"])), 2):
        # May has a 31st, June has not, and "Mai" is no English month.
        if a["hotel"] and a["hotel"] == b["hotel"] and a["arrival_date_month"] == b["arrival_date_month"] == "May" and any(a[n] != b[n] for n in BOOKING_NAMES):
            score = sum(math.log2(len(rows) / held[c][a[c]]) for c in DETAILS if a[c] is not None and a[c] == b[c])
            if score >= least:
                found[a["file_name"], a["line_number"], b["file_name"], b["line_number"]] = (a["hotel"], dt.date(2016, 5, 31), pytest.approx(score))
    return found


@pytest.mark.parametrize("least", [16.0, 24.0])
def test_pairs_match_comparing_all_rows(spark, stays, least):
    landed = spark.createDataFrame([tuple(r[n] for n in LANDED.names) for r in stays], LANDED)
    found = double_bookings.probable_double_bookings(landed, least).collect()
    want = plain_pairs(stays, least)
    assert len(found) == len(want) > 10
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == want


def test_no_rows_give_no_pairs(spark):
    assert double_bookings.probable_double_bookings(spark.createDataFrame([], LANDED)).count() == 0


def test_corrections_replace_whole_files(spark):
    schema = "file_name string, line_number int, line string, received_at timestamp"
    day = lambda n: dt.datetime(2017, 1, n)
    delivered = spark.createDataFrame([("a", 1, "old", day(9)), ("a", 2, "old", day(9)), ("b", 1, "kept", day(1))], schema)
    corrected = spark.createDataFrame([("a", 1, "earlier", day(2)), ("a", 1, "new", day(3))], schema)
    lines = double_bookings.corrected_lines(delivered, corrected)
    assert sorted((r.file_name, r.line) for r in lines.collect()) == [("a", "new"), ("b", "kept")]
    assert LINEAGE_COLUMNS == lines.columns[:2]
