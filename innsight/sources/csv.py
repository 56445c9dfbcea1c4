"""CSV files with a header line: typed and inferred reads, and lossless writes.

Quotes are escaped by doubling them, so values holding commas, quotes or
backslashes survive a write and read back; leading and trailing spaces are
kept on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_TOKEN = "NULL"

_COMMON = {"header": "true", "sep": ",", "quote": '"', "escape": '"'}
_READ = {**_COMMON, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_WRITE = {**_COMMON, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": ""}


def read_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType, null_token: str = NULL_TOKEN, **options: str
) -> DataFrame:
    """Read CSV with a fixed schema bound by position; ``null_token`` means null.

    Unparsable numbers, missing fields and empty unquoted fields become null.
    """
    return spark.read.options(**_READ).options(nullValue=null_token, mode="PERMISSIVE", **options).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, null_token: str = NULL_TOKEN, **options: str) -> DataFrame:
    """Read CSV taking column names from the header and inferring column types.

    Inference scans the data once more; prefer a fixed schema for large inputs.
    """
    return spark.read.options(**_READ).options(nullValue=null_token, inferSchema="true", **options).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> None:
    """Write CSV files, each with a header line; nulls become empty fields and
    empty strings are written as a quoted empty value.

    Values may hold line breaks; read such files with ``multiLine``, which takes one
    task for each file, so files are kept to a million rows."""
    df.write.mode(mode).options(**_WRITE).options(maxRecordsPerFile=1_000_000, **options).csv(path)
