"""Finds documents with identical texts by progressive refinement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources import storage, tables

#: Characters of a text that the second comparison looks at.
PREFIX = 64
#: Bits of the filter that tells which documents may still have a copy: 2 MB, at any size of the corpus.
FILTER_BITS = 1 << 24


def _filter_page(slots: DataFrame) -> DataFrame:
    """Bitmap pages of the ``slot`` numbers, at most FILTER_BITS / 32768 rows of 4 KB."""
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def _is_set(bits: Column, slot: Column) -> Column:
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce((byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int"))) != 0, F.lit(False))


def find_copies(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Group documents whose whole texts are identical; null counts as empty.

    Documents are first grouped by length. Those of a repeated length are grouped
    by a hash of their first characters. Only what still has company is hashed in
    full. Neither decision moves texts between machines: repeated lengths are
    broadcast (n different lengths need n * n / 2 bytes of text, so 100 TB have 14
    million at most), repeated prefixes as a bitmap of fixed size. A false hit in
    the bitmap only costs one more full hash.

    Returns one row for each input row: ``row`` (a struct of the ``carry``
    columns, by default all), ``keep_id`` (the largest doc_id with that text),
    ``group_size`` and ``kept``. Rows that share text and doc_id are one document
    and stay or go together. Rows without an id stay only where no copy has one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns])
    keyed = docs.select(row.alias("row"), F.col("doc_id").alias("id"), text.alias("text"), F.octet_length(text).alias("length"))
    keyed = keyed.withColumn("slot", F.pmod(F.xxhash64("length", F.substring("text", 1, PREFIX)), F.lit(FILTER_BITS)) + 1)

    lengths = keyed.groupBy("length").count().where("count > 1").select("length")
    same_length = keyed.join(F.broadcast(lengths), "length", "left_semi")
    prefixes = same_length.groupBy("length", "slot").count().where("count > 1")

    spark = docs.sparkSession
    folder = storage.run_folder(spark, "exact-copies")
    _filter_page(prefixes.select("slot")).write.parquet(f"{folder}/pages")
    pages = F.broadcast(spark.read.parquet(f"{folder}/pages"))
    marked = keyed.join(pages, F.bitmap_bucket_number("slot") == F.col("page"), "left").withColumn("company", _is_set(F.col("bits"), F.col("slot")))
    alone = marked.where("not company").select("row", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))
    hashed = marked.where("company").select("row", "id", "length", F.sha2("text", 256).alias("full"))
    # Groups read from a table are not partitioned by their key. The join then has
    # shuffles of its own, so Spark can split the rows of a large group over tasks.
    hashed.groupBy("length", "full").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    grouped = hashed.join(groups, ["length", "full"]).select("row", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
    return alone.unionByName(grouped)


def exact_copies_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document, with the size of its group of copies."""
    docs = tables.load(spark, folder, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    found = find_copies(docs, carry=["doc_id", "text_sha256"])
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")
