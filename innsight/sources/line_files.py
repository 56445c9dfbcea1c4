"""Delivered CSV files stored as line tables: (file_name, line_number, line, received_at).

A file is its lines in line_number order. Parsing keeps each data line's
file_name and line_number as lineage, drops the header (line 1), any later
copy of that header and empty lines, and splits fields with Spark's CSV
parser: commas separate fields, a double-quoted field may hold commas, a
missing field is null and extra fields are ignored. Numeric fields are parsed
strictly, so ``2.0`` or ``NA`` in an int column gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.text import parse_double, parse_int, trim_spaces
from innsight.operators.lookup import sized_broadcast
from innsight.schemas import BOOKINGS_COLUMNS, LINEAGE_COLUMNS

NULL_TOKEN = "NULL"
_HEADER_FILE = "__header_file"
_HEADER_LINE = "__header_line"
_PARSERS = {"int": parse_int, "double": parse_double}


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: not line 1, not empty, not equal to their file's line 1.

    Headers are one row per file; they are broadcast when their checked count
    allows, otherwise the anti-join shuffles on (file_name, line), which
    spreads even the largest file over many tasks.
    """
    headers = lines.filter(F.col("line_number") == 1).select(
        F.col("file_name").alias(_HEADER_FILE), F.col("line").alias(_HEADER_LINE)
    )
    body = lines.filter((F.col("line_number") != 1) & (F.col("line") != ""))
    cond = (body["file_name"] == F.col(_HEADER_FILE)) & (body["line"] == F.col(_HEADER_LINE))
    return body.join(sized_broadcast(headers), cond, "left_anti")


def parse_fields(
    lines: DataFrame,
    columns: list[tuple[str, str]] = BOOKINGS_COLUMNS,
    null_token: str = NULL_TOKEN,
    keep: list[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Split each line into ``columns`` by position and type them.

    An empty field or one equal to ``null_token`` is null; strings are kept
    exactly, spaces included.
    """
    ddl = ", ".join(f"`{n}` string" for n, _ in columns)
    options = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    # Expanding the parsed struct through a generator parses each line once;
    # plain field access would let the optimizer split it into one parse per field.
    parsed = lines.select(*keep, F.inline(F.array(F.from_csv(F.col("line"), ddl, options))))

    def present(raw: Column) -> Column:
        return F.when(~raw.isin("", null_token), raw)

    # One expression reads all numbers of a type. Written out for every column, the
    # rules make a generated method so long that Java only interprets it.
    numbers = {typ: [n for n, t in columns if t == typ] for typ in _PARSERS}

    def read(typ: str) -> Column:
        return F.transform(F.array(*[F.col(f"`{n}`") for n in numbers[typ]]), lambda raw: _PARSERS[typ](present(raw)))

    text = [n for n, t in columns if t not in _PARSERS]
    typed = parsed.select(*keep, *[F.col(f"`{n}`") for n in text], *[read(t).alias(f"__{t}") for t in numbers if numbers[t]])
    out = [F.col(f"__{t}")[numbers[t].index(n)] if t in _PARSERS else present(F.col(f"`{n}`")) for n, t in columns]
    return typed.select(*keep, *[c.alias(n) for c, (n, _) in zip(out, columns)])


def csv_scan_typed(lines: DataFrame, null_token: str = NULL_TOKEN) -> DataFrame:
    """Typed reservation rows, with file_name and line_number, from delivered lines."""
    return parse_fields(data_lines(lines), BOOKINGS_COLUMNS, null_token)


def land_rows(lines: DataFrame, null_token: str = NULL_TOKEN, keep: list[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Bronze rows of delivered files: typed rows with every text value trimmed."""
    rows = parse_fields(data_lines(lines), BOOKINGS_COLUMNS, null_token, keep)
    text = {n for n, t in BOOKINGS_COLUMNS if t == "string"}
    return rows.select(*keep, *[trim_spaces(F.col(n)).alias(n) if n in text else F.col(n) for n, _ in BOOKINGS_COLUMNS])


def _lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """Split whole-file rows (``value`` plus file metadata) into numbered lines.

    file_name is the path below ``root``; received_at is the file's
    modification time. A final line break does not start another line.
    """
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    path = F.col("_metadata.file_path")
    name = F.substring_index(path, marker, -1)
    split = files.select(
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.posexplode(F.split(F.regexp_replace(F.col("value"), r"\r?\n$", ""), r"\r?\n")).alias("pos", "line"),
    )
    return split.select("file_name", (F.col("pos") + 1).cast("int").alias("line_number"), "line", "received_at")


def read_delivered_csv(spark, root: str, pattern: str = "*/*.csv") -> DataFrame:
    """Delivered CSV files under ``root`` as a line table, for batch jobs.

    Each file is read whole, so its lines keep their numbers; a delivered file
    is the unit of work and is not split across tasks.
    """
    files = spark.read.format("text").option("wholetext", "true").load(f"{root.rstrip('/')}/{pattern}")
    return _lines_of_files(files.select("value", "_metadata"), root)


def stream_delivered_csv(spark, root: str, pattern: str = "*/*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered CSV files arriving under ``root`` as a stream of line rows."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(f"{root.rstrip('/')}/{pattern}")
    return _lines_of_files(files.select("value", "_metadata"), root)
