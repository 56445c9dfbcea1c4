"""Command-line jobs, for spark-submit or ``python -m innsight``.

    python -m innsight refresh --bookings B --countries C --hotels H --lake ROOT [--format csv|parquet] [--guard-keys]
    python -m innsight land --lines PATH --bronze PATH [--csv-files]

``refresh`` rebuilds the bronze, silver and gold tables under ROOT from the raw
reservation and reference files (CSV with a header and NULL as the null
token, read with the declared schemas, or Parquet) and prints one line per
written table. ``land`` lands delivered files, given as a line table in
Parquet or as a folder of CSV files, into the bronze delivery table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from innsight.schemas import BOOKINGS_SCHEMA, COUNTRIES_SCHEMA, HOTELS_SCHEMA

SCHEMAS = {"bookings": BOOKINGS_SCHEMA, "countries": COUNTRIES_SCHEMA, "hotels": HOTELS_SCHEMA}


def read_raw(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    from innsight.sources import csv, parquet

    if fmt == "csv":
        return csv.read_csv_typed(spark, path, SCHEMAS[name])
    return parquet.read_parquet(spark, path, SCHEMAS[name])


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="innsight")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild bronze, silver and gold tables")
    refresh.add_argument("--bookings", required=True)
    refresh.add_argument("--countries", required=True)
    refresh.add_argument("--hotels", required=True)
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--format", choices=["csv", "parquet"], default="csv")
    refresh.add_argument("--guard-keys", action="store_true", help="fail on repeated reference keys")
    land = sub.add_parser("land", help="land delivered reservation files")
    land.add_argument("--lines", required=True)
    land.add_argument("--bronze", required=True)
    land.add_argument("--csv-files", action="store_true")
    args = parser.parse_args(argv)

    spark = spark or SparkSession.builder.appName(f"innsight-{args.command}").getOrCreate()
    if args.command == "refresh":
        from innsight.plans.refresh import medallion_refresh

        raw = {n: read_raw(spark, getattr(args, n), n, args.format) for n in SCHEMAS}
        for table, rows in medallion_refresh(spark, raw, args.lake.rstrip("/"), guard_keys=args.guard_keys):
            print(f"{table}\t{rows}")
    else:
        from innsight.plans.deliveries import land_booking_files
        from innsight.schemas import BOOKING_FILES_SCHEMA
        from innsight.sources import line_files

        if args.csv_files:
            lines = line_files.read_delivered_csv(spark, args.lines)
        else:
            lines = spark.read.schema(BOOKING_FILES_SCHEMA).parquet(args.lines)
        print(f"landed\t{land_booking_files(lines, args.bronze)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
