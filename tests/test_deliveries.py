"""Delivered-file parsing against a brute-force Python parse of the same lines."""

import csv
import math
import re

import pyarrow.parquet as pq
import pytest

from innsight.plans import deliveries
from innsight.schemas import BOOKINGS_COLUMNS
from innsight.sources import line_files, tables

INT = re.compile(r"^[+-]?[0-9]+$")
DBL = re.compile(r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$")


def brute_force(folder, trim=False):
    t = pq.read_table(f"{folder}/booking_files.parquet").to_pylist()
    header = {r["file_name"]: r["line"] for r in t if r["line_number"] == 1}
    out = {}
    for r in t:
        if r["line_number"] == 1 or r["line"] == "" or r["line"] == header.get(r["file_name"]):
            continue
        fields = next(csv.reader([r["line"]], delimiter=",", quotechar='"', doublequote=True))
        row = []
        for i, (name, typ) in enumerate(BOOKINGS_COLUMNS):
            v = fields[i] if i < len(fields) else None
            if v in ("", "NULL"):
                v = None
            if v is not None and typ == "int":
                v = int(v) if INT.match(v) and -(2**31) <= int(v) < 2**31 else None
            elif v is not None and typ == "double":
                v = float(v) if DBL.match(v) else None
            elif v is not None and trim:
                v = v.strip(" ")
            row.append(v)
        out[(r["file_name"], r["line_number"])] = tuple(row)
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_scan_matches_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    expected = brute_force(folder)
    got = {(r[0], r[1]): tuple(r[2:]) for r in line_files.csv_scan_typed(tables.load(spark, folder, "booking_files")).collect()}
    assert set(got) == set(expected)
    bad = [k for k in expected if not all(_same(x, y) for x, y in zip(got[k], expected[k]))]
    assert not bad, [(k, got[k], expected[k]) for k in bad[:3]]


def test_landing_trims_and_replaces_same_files(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    lines = tables.load(spark, folder, "booking_files")
    path = f"{scratch}/bronze"
    n = deliveries.land_booking_files(lines, path)
    again = deliveries.land_booking_files(lines, path)
    landed = deliveries.read_landed(spark, path)
    assert n == again == landed.count()
    expected = brute_force(folder, trim=True)
    got = {(r[0], r[1]): tuple(r[2:]) for r in landed.collect()}
    assert set(got) == set(expected)
    assert all(all(_same(x, y) for x, y in zip(got[k], expected[k])) for k in expected)


def test_header_copies_and_empty_lines_give_no_rows(spark):
    # Made-up delivered lines: a quoted name with a comma, a short line, a long line.
    header = ",".join(n for n, _ in BOOKINGS_COLUMNS)
    row = '"Hotel A, Beach",0,10,2016,July,27,1,1,2,2,NA,0,BB,PRT,Direct,Direct,0,0,0,A,A,0,No Deposit,NULL,NULL,0,Transient,99.5,0,1,Check-Out,2016-07-04'
    short = "Hotel B,1,2.0"
    long = row + ",extra,fields"
    lines = spark.createDataFrame(
        [("f1.csv", 1, header), ("f1.csv", 2, row), ("f1.csv", 3, ""), ("f1.csv", 4, header), ("f1.csv", 5, short), ("f2.csv", 1, header), ("f2.csv", 2, long)],
        "file_name string, line_number int, line string",
    ).selectExpr("*", "timestamp'2017-01-01 00:00:00' as received_at")
    got = {(r.file_name, r.line_number): r for r in line_files.csv_scan_typed(lines).collect()}
    assert sorted(got) == [("f1.csv", 2), ("f1.csv", 5), ("f2.csv", 2)]
    first = got[("f1.csv", 2)]
    assert first.hotel == "Hotel A, Beach" and first.children is None and first.agent is None and first.adr == 99.5
    assert got[("f1.csv", 5)].lead_time is None and got[("f1.csv", 5)].adults is None
    assert got[("f2.csv", 2)].reservation_status_date == "2016-07-04"


def test_relanding_a_corrected_file_replaces_only_its_rows(spark, scratch):
    # Made-up deliveries: a.csv and b.csv on one day, then a corrected a.csv on a later day.
    header = ",".join(n for n, _ in BOOKINGS_COLUMNS)

    def line(hotel, lead):
        return f"{hotel},0,{lead},2016,July,27,1,1,2,2,0,0,BB,PRT,Direct,Direct,0,0,0,A,A,0,No Deposit,NULL,NULL,0,Transient,99.5,0,1,Check-Out,2016-07-04"

    def files(rows):
        return spark.createDataFrame(rows, "file_name string, line_number int, line string, received_at timestamp")

    import datetime as dt

    day1, day2 = dt.datetime(2017, 1, 5, 10), dt.datetime(2017, 3, 9, 23, 30)
    first = files([("a.csv", 1, header, day1), ("a.csv", 2, line("H1", 10), day1), ("a.csv", 3, line("H1", 11), day1),
                   ("b.csv", 1, header, day1), ("b.csv", 2, line("H2", 20), day1)])
    path = f"{scratch}/bronze"
    assert deliveries.land_booking_files(first, path) == 3
    corrected = files([("a.csv", 1, header, day2), ("a.csv", 2, line("H1", 99), day2)])
    assert deliveries.land_booking_files(corrected, path) == 1
    got = sorted((r.file_name, r.line_number, r.lead_time) for r in deliveries.read_landed(spark, path).collect())
    assert got == [("a.csv", 2, 99), ("b.csv", 2, 20)]


def test_contract_checks_match_python_counts(spark, data_dir):
    from innsight.plans.bronze import bronze_frames
    from innsight.quality import contract

    folder = f"{data_dir}/sf0.01"
    _, c, h = bronze_frames(spark, folder)
    rows = deliveries.delivered_silver(line_files.land_rows(tables.load(spark, folder, "booking_files")), c, h)
    data = [r.asDict() for r in rows.collect()]

    def missing(v):
        return v is None or (isinstance(v, float) and math.isnan(v))

    def below(v, lo):
        return v is not None and not (isinstance(v, float) and math.isnan(v)) and v < lo

    expected = {(col, "not null"): sum(missing(r[col]) for r in data) for col in contract.NOT_NULL}
    for col in contract.NON_NEGATIVE:
        expected[(col, ">= 0")] = sum(below(r[col], 0) for r in data)
    expected[("total_guests", "> 0")] = sum(r["total_guests"] is not None and r["total_guests"] <= 0 for r in data)
    for col, (lo, hi) in contract.RANGES.items():
        expected[(col, f"between {lo} and {hi}")] = sum(
            r[col] is not None and (isinstance(r[col], float) and math.isnan(r[col]) or r[col] < lo or r[col] > hi) for r in data
        )
    for col in contract.FLAG_COLUMNS:
        expected[(col, "in {0, 1}")] = sum(r[col] is not None and r[col] not in (0, 1) for r in data)
    expected[("booking_status", "in {Canceled, NoShow, CheckedOut}")] = sum(
        r["booking_status"] is not None and r["booking_status"] not in contract.BOOKING_STATUSES for r in data
    )
    got = {}
    for check in (contract.check_not_null, contract.check_bounds, contract.check_domain):
        got.update({(r.column, r.check): r.violations for r in check(rows).collect()})
    assert got == expected
    failing = {(r.column, r.check): r.violations for r in contract.contract_violations(rows).collect()}
    assert failing == {k: v for k, v in expected.items() if v}
