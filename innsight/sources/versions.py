"""Tables published together as versions; readers follow a pointer that is written last.

Each version is a folder of its own. It counts from the moment that its line in the
small table of versions is written, in one file. So readers see one whole version, a
build that fails halfway leaves the current one in place, and earlier ones stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources import parquet


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as the next version under ``root`` and make it the current one."""
    earlier = parquet.read_if_exists(spark, f"{root}/versions")
    last = earlier.agg(F.max("number")).first()[0] if earlier is not None else 0
    version = f"v{uuid.uuid4().hex}"
    for name, table in tables.items():
        parquet.write_parquet(table, f"{root}/{version}/{name}", mode=parquet.ERROR)
    line = spark.range(1).select(F.lit(last + 1).cast("bigint").alias("number"), F.lit(version).alias("version"))
    line.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def current(spark: SparkSession, root: str) -> str | None:
    """The newest published version; of two published at once, the one with the greater name."""
    known = parquet.read_if_exists(spark, f"{root}/versions")
    return known and known.agg(F.max(F.struct("number", "version"))).first()[0].version


def read(spark: SparkSession, root: str, table: str, version: str | None = None) -> DataFrame:
    """A table of the current version, or of the one named."""
    return spark.read.parquet(f"{root}/{version or current(spark, root)}/{table}")
