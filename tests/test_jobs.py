"""Jobs that write tables: gates, save modes, layouts, reruns and invariants."""

import glob
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from innsight.operators.ordering import with_global_position
from innsight.operators.slicing import sample_bookings
from innsight.plans import deliveries, gold, refresh, risk, silver, storage_jobs
from innsight.plans.bronze import bronze_frames
from innsight.quality import contract
from innsight.schemas import BOOKINGS_SCHEMA
from innsight.sources import csv, parquet, tables


def test_silver_gate_stops_before_writing(spark, data_dir, scratch):
    # The odd tables hold null hotels, years and statuses, which the contract forbids.
    b, c, h = bronze_frames(spark, f"{data_dir}/odd")
    path = f"{scratch}/silver"
    with pytest.raises(contract.ContractViolation) as err:
        silver.build_bookings_enriched(spark, b, c, h, path, f"{scratch}/report")
    assert not os.path.exists(path)
    labels = {(col, check) for col, check, _ in err.value.rows}
    assert ("hotel", "not null") in labels and ("booking_status", "in {Canceled, NoShow, CheckedOut}") in labels


def test_silver_rerun_is_identical_and_report_survives(spark, data_dir, scratch):
    b, c, h = bronze_frames(spark, f"{data_dir}/sf0.001")
    path, report = f"{scratch}/silver", f"{scratch}/reports/silver"
    first = silver.build_bookings_enriched(spark, b, c, h, path, report)
    rows1 = sorted(map(tuple, spark.read.parquet(path).collect()), key=str)
    assert glob.glob(f"{report}/*.json")
    second = silver.build_bookings_enriched(spark, b, c, h, path, report)
    rows2 = sorted(map(tuple, spark.read.parquet(path).collect()), key=str)
    assert rows1 == rows2 and first.rows == second.rows == len(rows1)
    rep = spark.read.json(report).collect()[0]
    assert rep.total_rows == len(rows1) and rep.total_columns == 45
    audit = spark.read.parquet(tables.table_path(f"{data_dir}/sf0.001", "bookings"))
    assert rep.filters.no_guests_removed + rep.filters.negative_adr_removed + 0 <= audit.count()


def test_write_modes_sequence(spark, data_dir, scratch):
    countries = storage_jobs._bronze(spark, f"{data_dir}/sf0.001", "countries")
    out = storage_jobs.apply_write_modes(countries, f"{scratch}/countries")
    assert out.count() == 2 * countries.count()
    with pytest.raises(Exception):
        parquet.write_parquet(countries, f"{scratch}/countries", mode=parquet.ERROR)
    parquet.write_parquet(countries, f"{scratch}/countries", mode=parquet.OVERWRITE)
    assert spark.read.parquet(f"{scratch}/countries").count() == countries.count()


def test_year_filter_reads_only_its_partition(spark, data_dir):
    df = storage_jobs.partitioned_bronze_from_tables(spark, f"{data_dir}/sf0.001")
    one = df.filter(F.col("arrival_date_year") == 2016)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_date_year" in plan and "= 2016)]" in plan
    assert {r.arrival_date_year for r in one.select("arrival_date_year").distinct().collect()} == {2016}


def test_csv_round_trip_keeps_odd_values(spark, scratch):
    # Made-up rows with separators, quotes, tabs, empty strings and non-ASCII text.
    values = ['a, "quoted" name', "\tTabbed", "", None, "Zürich – Ærø", " padded "]
    rows = []
    for i, v in enumerate(values):
        r = [None] * len(BOOKINGS_SCHEMA.fields)
        r[0], r[1], r[10], r[27], r[31] = v, i, (float(i) / 3 if i % 2 else None), float("nan") if i == 2 else 1e-7 * i, v
        rows.append(r)
    df = spark.createDataFrame(rows, BOOKINGS_SCHEMA)
    csv.write_csv(df, f"{scratch}/out", mode=parquet.ERROR)
    back = csv.read_csv_typed(spark, f"{scratch}/out", BOOKINGS_SCHEMA)
    got = sorted(back.collect(), key=lambda r: r[1])
    exp = sorted(df.collect(), key=lambda r: r[1])
    for g, e in zip(got, exp):
        for x, y in zip(g, e):
            assert (isinstance(x, float) and math.isnan(x) and math.isnan(y)) or x == y


def test_backfill_replaces_only_delivered_periods(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    after = deliveries.partition_backfill_from_tables(spark, folder)
    _, c, h = bronze_frames(spark, folder)
    lines = deliveries.received_between(tables.load(spark, folder, "booking_files"), deliveries.BACKFILL_START, deliveries.BACKFILL_END)
    delivery = deliveries.delivered_silver(deliveries.line_files.land_rows(lines), c, h).drop("file_name", "line_number")
    keys = deliveries.PERIOD_KEYS
    periods = {tuple(r) for r in delivery.select(*keys).distinct().collect()}
    assert periods
    base = silver.silver_from_tables(spark, folder)

    def counts(df):
        return {tuple(r[:2]): r[2] for r in df.groupBy(*keys).count().collect()}
    a, b, d = counts(after), counts(base), counts(delivery)
    for p, n in a.items():
        assert n == (d[p] if p in periods else b[p])
    assert set(a) == (set(b) | periods)


def test_append_deliveries_is_idempotent(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    b, c, h = bronze_frames(spark, folder)
    path = f"{scratch}/silver"
    silver.build_bookings_enriched(spark, b, c, h, path, f"{scratch}/report")
    base = spark.read.parquet(path).count()
    landed = deliveries.line_files.land_rows(tables.load(spark, folder, "booking_files"))
    checked = deliveries.checked_delivery(landed, c, h)
    passing = checked.filter(F.size("failed_checks") == 0).count()
    args = (spark, landed, c, h, path, f"{scratch}/quarantine")
    assert deliveries.append_file_deliveries(*args) > 0
    assert deliveries.read_silver(spark, path).count() == base + passing
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert deliveries.append_file_deliveries(*args) == 0
    assert deliveries.read_silver(spark, path).count() == base + passing
    assert spark.read.parquet(f"{scratch}/quarantine").count() == quarantined
    assert deliveries.read_silver(spark, path).columns == silver.SILVER_NAMES


def test_append_after_a_crash_exposes_and_loses_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    b, c, h = bronze_frames(spark, folder)
    path, quarantine = f"{scratch}/silver", f"{scratch}/quarantine"
    silver.build_bookings_enriched(spark, b, c, h, path, f"{scratch}/report")
    base = deliveries.read_silver(spark, path).count()
    landed = deliveries.line_files.land_rows(tables.load(spark, folder, "booking_files"))
    checked = deliveries.checked_delivery(landed, c, h)
    passing = checked.filter(F.size("failed_checks") == 0)
    # A run that stopped in the middle of its silver write, before publishing.
    half = passing.limit(50).select(*silver.SILVER_NAMES, F.lit("lost").alias(deliveries.SOURCE_LOAD))
    parquet.write_parquet(half, path, mode=parquet.APPEND)
    assert deliveries.read_silver(spark, path).count() == base
    assert deliveries.append_file_deliveries(spark, landed, c, h, path, quarantine) == passing.count()
    assert deliveries.read_silver(spark, path).count() == base + passing.count()
    failing = deliveries.read_quarantine(spark, path, quarantine)
    assert failing.count() == checked.filter(F.size("failed_checks") > 0).count()


def test_quarantine_splits_every_row_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    _, c, h = bronze_frames(spark, folder)
    landed = deliveries.line_files.land_rows(tables.load(spark, folder, "booking_files"))
    deliveries.quarantine_delivery(landed, c, h, f"{scratch}/ok", f"{scratch}/bad")
    total = deliveries.delivered_silver(landed, c, h).count()
    ok, bad = spark.read.parquet(f"{scratch}/ok"), spark.read.parquet(f"{scratch}/bad")
    assert ok.count() + bad.count() == total
    assert bad.filter(F.size("failed_checks") == 0).count() == 0
    labels = bad.select(F.explode("failed_checks")).distinct().collect()
    assert all(": " in r[0] for r in labels)
    # Row-level labels agree with the one-pass counts.
    counts = {f"{r.column}: {r.check}": r.violations for r in contract.contract_violations(deliveries.delivered_silver(landed, c, h)).collect()}
    per_label = {r[0]: r[1] for r in bad.select(F.explode("failed_checks")).groupBy("col").count().collect()}
    assert per_label == counts


def test_medallion_refresh_twice(spark, data_dir, scratch):
    raw = {n: tables.load(spark, f"{data_dir}/sf0.001", n) for n in ("bookings", "countries", "hotels")}
    first = refresh.medallion_refresh(spark, raw, scratch)
    paths = refresh.lake_paths(scratch)
    snap = {t: sorted(map(str, spark.read.parquet(paths[t]).collect())) for t in refresh.STAGES}
    second = refresh.medallion_refresh(spark, raw, scratch)
    assert first == second and [t for t, _ in first] == refresh.STAGES
    assert snap == {t: sorted(map(str, spark.read.parquet(paths[t]).collect())) for t in refresh.STAGES}
    assert glob.glob(f"{paths['quality_report']}/*.json")


def test_global_position_matches_single_partition_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in with_global_position(df, order, partitions=7).collect()}
    exp = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == exp


def test_sample_is_repeatable_and_near_fraction(spark, data_dir):
    b = tables.load(spark, f"{data_dir}/sf0.1", "bookings")
    n = b.count()
    s1 = sample_bookings(b, 0.3, 7)
    s2 = sample_bookings(b, 0.3, 7)
    c1 = s1.count()
    assert abs(c1 - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7)
    assert sorted(map(str, s1.collect())) == sorted(map(str, s2.collect()))


def test_cancellation_risk_quality(spark, data_dir):
    scored = risk.cancellation_risk_from_tables(spark, f"{data_dir}/sf0.1")
    rows = scored.select("is_canceled", "risk_score").collect()
    assert all(0.0 <= r.risk_score <= 1.0 for r in rows)
    pos = [r.risk_score for r in rows if r.is_canceled == 1]
    neg = [r.risk_score for r in rows if r.is_canceled == 0]
    # AUC by rank sums (ties count one half).
    allv = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(allv):
        j = i
        while j < len(allv) and allv[j][0] == allv[i][0]:
            j += 1
        avg = (i + 1 + j) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if allv[k][1] == 1)
        i = j
    auc = (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.70
    mean_score = sum(r.risk_score for r in rows) / len(rows)
    assert abs(mean_score - len(pos) / len(rows)) <= 0.05


def test_silver_plan_broadcasts_lookups_and_stays_in_jvm(spark, data_dir):
    s = silver.silver_from_tables(spark, f"{data_dir}/sf0.01")
    plan = s._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan


def test_gold_revenue_adds_up_to_silver(spark, data_dir):
    s = silver.silver_from_tables(spark, f"{data_dir}/sf0.01")
    g = gold.revenue_by_hotel_month(s)
    tot = g.agg(F.sum("total_bookings"), F.sum("effective_bookings"), F.sum("cancelled_bookings"), F.sum("total_revenue")).collect()[0]
    assert tot[0] == s.count() == tot[1] + tot[2]
    assert abs(tot[3] - s.agg(F.sum("revenue")).collect()[0][0]) < 0.01 * g.count()


def test_quarter_revenue_reads_its_months_and_adds_up(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    b, c, h = bronze_frames(spark, folder)
    path = f"{scratch}/silver"
    silver.build_bookings_enriched(spark, b, c, h, path, f"{scratch}/report", partition_by=["arrival_date_year", "arrival_date_month_num"])
    q = storage_jobs.revenue_for_quarter(spark, path, 2016, 3)
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "arrival_date_month_num" in plan
    monthly = gold.revenue_by_hotel_month(silver.silver_rows(b, c, h)).filter("arrival_date_year = 2016 and arrival_date_month_num between 7 and 9")
    per_hotel = {r.hotel: r.n for r in monthly.groupBy("hotel").agg(F.sum("total_bookings").alias("n")).collect()}
    assert {r.hotel: r.total_bookings for r in q.collect()} == per_hotel


def test_guarded_silver_names_repeated_keys(spark, data_dir, scratch):
    from innsight.operators.lookup import RepeatedLookupKeys

    b, c, h = bronze_frames(spark, f"{data_dir}/sf0.001")
    with pytest.raises(RepeatedLookupKeys):
        silver.build_bookings_enriched(spark, b, c, h, f"{scratch}/s", f"{scratch}/r", guard_keys=True)
    assert not os.path.exists(f"{scratch}/s")


def test_medallion_refresh_stops_at_first_failing_stage(spark, data_dir, scratch):
    # The odd tables break the silver contract, so gold must not be written.
    raw = {n: tables.load(spark, f"{data_dir}/odd", n) for n in ("bookings", "countries", "hotels")}
    with pytest.raises(contract.ContractViolation):
        refresh.medallion_refresh(spark, raw, scratch)
    paths = refresh.lake_paths(scratch)
    assert all(os.path.exists(paths[t]) for t in refresh.STAGES[:3])
    assert not any(os.path.exists(paths[t]) for t in refresh.STAGES[3:])


def test_quality_report_agrees_with_profile_and_audit(spark, data_dir, scratch):
    from innsight.operators.clean import filter_audit
    from innsight.plans.silver import typed_rows
    from innsight.quality.profile import null_profile

    b, c, h = bronze_frames(spark, f"{data_dir}/sf0.01")
    res = silver.build_bookings_enriched(spark, b, c, h, f"{scratch}/silver", f"{scratch}/report")
    rep = spark.read.json(res.report_path).collect()[0]
    written = spark.read.parquet(f"{scratch}/silver")
    assert rep.dataset == "bookings_enriched" and rep.total_rows == written.count() and rep.total_columns == 45
    profile = {r.column: r.null_ratio for r in null_profile(written).collect()}
    assert rep.null_ratio_per_column.asDict() == profile
    assert [(f.name, f.type) for f in rep.schema] == [(f.name, f.dataType.simpleString()) for f in written.schema.fields]
    audit = filter_audit(typed_rows(b)).collect()[0]
    assert (rep.filters.no_guests_removed, rep.filters.negative_adr_removed) == (audit.no_guests_removed, audit.negative_adr_removed)


def test_repartitioning_changes_no_kpi(spark, data_dir):
    s = silver.silver_from_tables(spark, f"{data_dir}/sf0.01")
    for build in (gold.revenue_by_hotel_month, gold.cancellation_by_segment, gold.top_countries_by_revenue, gold.guest_stay_profile_by_hotel):
        a = [tuple(r) for r in build(s.repartition(3)).collect()]
        b = [tuple(r) for r in build(s.repartition(11, "country")).collect()]
        if build in (gold.guest_stay_profile_by_hotel,):
            a, b = sorted(a, key=str), sorted(b, key=str)
        assert a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_law_and_kpi_totals_agree(spark, data_dir, scale):
    from innsight.operators.clean import filter_audit, filter_invalid, quarantine_rejects
    from innsight.plans.silver import typed_rows

    b, c, h = bronze_frames(spark, f"{data_dir}/{scale}")
    filled = typed_rows(b)
    audit = filter_audit(filled).collect()[0]
    assert audit.rows_in == audit.rows_kept + audit.no_guests_removed + audit.negative_adr_removed == b.count()
    assert filter_invalid(filled).count() == audit.rows_kept
    reasons = {r[0]: r[1] for r in quarantine_rejects(filled).groupBy("reject_reason").count().collect()}
    assert reasons.get("no_guests", 0) == audit.no_guests_removed and reasons.get("negative_adr", 0) == audit.negative_adr_removed
    s = silver.silver_rows(b, c, h)
    g1 = gold.revenue_by_hotel_month(s).agg(F.sum("total_bookings"), F.sum("cancelled_bookings")).collect()[0]
    g2 = gold.cancellation_by_segment(s).agg(F.sum("total_bookings"), F.sum("cancelled_bookings")).collect()[0]
    assert tuple(g1) == tuple(g2) and g1[0] == s.count()


def test_kpi_scans_are_pruned_and_filtered_at_the_source(spark, data_dir):
    df = gold.top_countries_by_revenue(silver.silver_from_tables(spark, f"{data_dir}/sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_canceled), EqualTo(is_canceled,0)]" in plan
    bookings_scan = [line for line in plan.splitlines() if "bookings.parquet" in line][0]
    read_schema = bookings_scan.split("ReadSchema: struct<")[1]
    assert "market_segment" not in read_schema and "reservation_status_date" not in read_schema
    assert "Python" not in plan


def test_silver_job_derives_unchecked_columns_once(spark, data_dir, scratch):
    b, c, h = bronze_frames(spark, f"{data_dir}/sf0.001")
    seen = spark.sparkContext.accumulator(0)

    def counted(value):
        seen.add(1)
        return value

    meals = b.withColumn("meal", F.udf(counted, "string")("meal"))
    silver.build_bookings_enriched(spark, meals, c, h, f"{scratch}/silver", f"{scratch}/report")
    assert 0 < seen.value <= b.count()
