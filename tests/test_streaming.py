"""Streaming jobs: restarts and replays end with the same tables as batch runs."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from innsight.plans import deliveries, gold
from innsight.plans.bronze import bronze_frames
from innsight.schemas import BOOKING_FILES_SCHEMA
from innsight.sources import line_files, tables
from innsight.streaming.revenue import read_gold, start_revenue_stream

WAVES = 3


def deliver(spark, folder, landing, wave):
    """Copy one arrival wave of the stored delivered files into the landing folder."""
    lines = tables.load(spark, folder, "booking_files")
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    ranked = files.withColumn("wave", F.ntile(WAVES).over(Window.orderBy("received_at", "file_name")) - 1)
    chosen = ranked.filter(F.col("wave") == wave).select("file_name")
    lines.join(chosen, "file_name").select(*BOOKING_FILES_SCHEMA.names).repartition("file_name").write.mode("append").parquet(landing)


def forget_last_commit(checkpoint):
    """Make the stream believe it crashed before committing its last batch."""
    commits = sorted((p for p in os.listdir(f"{checkpoint}/commits") if p.isdigit()), key=int)
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_revenue_stream_equals_batch_over_passing_rows(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    landing, gold_path, ckpt = f"{scratch}/landing", f"{scratch}/gold", f"{scratch}/ckpt"
    _, countries, hotels = bronze_frames(spark, folder)
    for wave in range(WAVES):
        deliver(spark, folder, landing, wave)
        start_revenue_stream(spark, landing, countries, hotels, gold_path, ckpt, max_files_per_trigger=2).awaitTermination()
        if wave == 1:
            forget_last_commit(ckpt)
    streamed = [tuple(r) for r in read_gold(spark, gold_path).collect()]
    landed = line_files.land_rows(tables.load(spark, folder, "booking_files"))
    passing = deliveries.checked_delivery(landed, countries, hotels).filter(F.size("failed_checks") == 0)
    batch = [tuple(r) for r in gold.revenue_by_hotel_month(passing).collect()]
    assert streamed == batch


def test_revenue_stream_from_delivered_csv_files(spark, data_dir, scratch):
    import pyarrow.parquet as pq

    folder = f"{data_dir}/sf0.001"
    rows = pq.read_table(f"{folder}/booking_files.parquet").to_pylist()
    files = {}
    for r in sorted(rows, key=lambda r: (r["file_name"], r["line_number"])):
        files.setdefault(r["file_name"], []).append(r["line"])
    landing, gold_path, ckpt = f"{scratch}/landing", f"{scratch}/gold", f"{scratch}/ckpt"
    _, countries, hotels = bronze_frames(spark, folder)
    names = sorted(files)
    for wave in (names[::2], names[1::2]):
        for name in wave:
            os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
            with open(f"{landing}/{name}", "w", encoding="utf-8", newline="") as out:
                out.write("\n".join(files[name]) + "\n")
        start_revenue_stream(spark, landing, countries, hotels, gold_path, ckpt, csv_files=True).awaitTermination()
    streamed = [tuple(r) for r in read_gold(spark, gold_path).collect()]
    landed = line_files.land_rows(tables.load(spark, folder, "booking_files"))
    passing = deliveries.checked_delivery(landed, countries, hotels).filter(F.size("failed_checks") == 0)
    assert streamed == [tuple(r) for r in gold.revenue_by_hotel_month(passing).collect()]
