"""The command-line jobs, run in-process on files the test writes."""

from innsight.__main__ import main
from innsight.plans import refresh
from innsight.plans.bronze import bronze_frames
from innsight.plans.deliveries import read_landed
from innsight.sources import csv, tables


def test_refresh_from_raw_csv_files(spark, data_dir, scratch, capsys):
    folder = f"{data_dir}/sf0.001"
    raw = {}
    for name in ("bookings", "countries", "hotels"):
        raw[name] = f"{scratch}/raw/{name}"
        csv.write_csv(tables.load(spark, folder, name), raw[name])
    lake = f"{scratch}/lake"
    assert main(["refresh", "--bookings", raw["bookings"], "--countries", raw["countries"], "--hotels", raw["hotels"], "--lake", lake], spark) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert list(printed) == refresh.STAGES
    b, _, _ = bronze_frames(spark, folder)
    assert int(printed["bronze_bookings"]) == b.count()
    assert spark.read.parquet(refresh.lake_paths(lake)["bookings_enriched"]).count() == int(printed["bookings_enriched"])


def test_land_from_line_table(spark, data_dir, scratch, capsys):
    folder = f"{data_dir}/sf0.001"
    assert main(["land", "--lines", tables.table_path(folder, "booking_files"), "--bronze", f"{scratch}/bronze"], spark) == 0
    landed = int(capsys.readouterr().out.strip().split("\t")[1])
    assert landed == read_landed(spark, f"{scratch}/bronze").count() > 0


def test_guarded_refresh_stops_before_silver(spark, data_dir, scratch):
    import os

    import pytest

    from innsight.operators.lookup import RepeatedLookupKeys

    folder = f"{data_dir}/sf0.001"
    paths = {n: tables.table_path(folder, n) for n in ("bookings", "countries", "hotels")}
    lake = f"{scratch}/lake"
    args = ["refresh", "--format", "parquet", "--bookings", paths["bookings"], "--countries", paths["countries"],
            "--hotels", paths["hotels"], "--lake", lake, "--guard-keys"]
    with pytest.raises(RepeatedLookupKeys):
        main(args, spark)
    lake_paths = refresh.lake_paths(lake)
    assert os.path.exists(lake_paths["bronze_hotels"]) and not os.path.exists(lake_paths["bookings_enriched"])
