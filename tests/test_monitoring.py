"""Delivery monitoring and risk calibration against brute-force computations."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from innsight.functions.dates import MONTH_NAMES
from innsight.plans import deliveries, risk
from innsight.sources import line_files, tables


def test_duplicate_deliveries_match_content_groups(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    t = pq.read_table(f"{folder}/booking_files.parquet").to_pylist()
    content, received = defaultdict(list), {}
    for r in t:
        content[r["file_name"]].append((r["line_number"], r["line"]))
        received[r["file_name"]] = r["received_at"]
    groups = defaultdict(list)
    for f, lines in content.items():
        groups[tuple(sorted(lines))].append(f)
    expected = set()
    for files in groups.values():
        if len(files) > 1:
            first = min(files, key=lambda f: (received[f], f))
            expected |= {(f, first) for f in files if f != first}
    got = {(r.file_name, r.original_file_name) for r in deliveries.duplicate_deliveries_from_tables(spark, folder).collect()}
    assert got == expected and expected


def test_delivery_lateness_counts_calendar_months(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines = tables.load(spark, folder, "booking_files")
    rows = line_files.land_rows(lines).select("file_name", "arrival_date_year", "arrival_date_month", "arrival_date_day_of_month").collect()
    last = {}
    counts = defaultdict(int)
    for r in rows:
        counts[r.file_name] += 1
        try:
            d = dt.date(r.arrival_date_year, MONTH_NAMES.index(r.arrival_date_month) + 1, r.arrival_date_day_of_month)
        except (TypeError, ValueError):
            continue
        if 1000 <= d.year <= 9999:
            last[r.file_name] = max(last.get(r.file_name, d), d)
    got = {r.file_name: r for r in deliveries.delivery_lateness(lines).collect()}
    assert set(got) == set(counts) | {r.file_name for r in lines.select("file_name").distinct().collect()}
    for f, r in got.items():
        assert r.rows == counts.get(f, 0)
        assert r.last_arrival == last.get(f)
        if r.last_arrival is not None:
            recv = r.received_at.astimezone(dt.timezone.utc) if r.received_at.tzinfo else r.received_at
            assert r.months_after_last_arrival == (recv.year * 12 + recv.month) - (r.last_arrival.year * 12 + r.last_arrival.month)


def test_risk_calibration_bands_cover_every_scored_booking(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scored = risk.cancellation_risk_from_tables(spark, folder)
    bands = risk.risk_calibration(scored).collect()
    assert sum(b.bookings for b in bands) == scored.count()
    assert all(0 <= b.band < risk.CALIBRATION_BANDS and b.band_low <= b.mean_risk <= b.band_high for b in bands)
    assert scored.filter(F.col("risk_score").isNull()).count() == 0
