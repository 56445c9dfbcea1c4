"""Shows how text filters interact: what each removes alone, after others, and in any order."""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.lookup import sized_broadcast
from innsight.sources import storage, tables

#: Filters in the order of their mask bits.
FILTERS = "ABCDE"
#: Counters in a page of the sketch, and texts that share a page on average.
PAGE = 1 << 15
TEXTS_PER_PAGE = 2_000

_CAPITALS = bytes(range(65, 91))
_SIGNS = b"#$%&*|"


def _mask(text: bytes) -> int:
    """Bits 1, 2, 4 and 8: too short, too repetitive, too many capitals, odd signs."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    points = len(text.decode())
    signs = len(text.translate(None, _SIGNS)) < len(text)
    return (len(words) < 100) + 2 * (100 * len(set(words)) < 80 * len(words)) + 4 * (100 * capitals > 10 * points) + 8 * signs


def _text_mask(text: Column) -> Column:
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([_mask(t) for t in texts.cast(pa.binary()).to_pylist()], pa.int32())

    return F.arrow_udf(judge, "int").asNondeterministic()(text)


def possible_copies(texts: DataFrame, pages: int) -> DataFrame:
    """Rows of ``texts`` whose text may occur again, by a counting Bloom filter.

    Each text counts in two cells of one page, both taken from the column ``print``, a
    64-bit hash. The counts of all tasks are added up. A text with a cell that counted
    only once is unique; the others may not be. The filter has a page for every few
    thousand texts, so it stays as selective in a larger corpus.
    """
    cells = [F.shiftrightunsigned("print", shift) % PAGE for shift in (1, 16)]
    page = F.shiftrightunsigned("print", 31) % pages
    placed = texts.withColumn("page", page)
    counts = placed.select("page", F.explode(F.array_distinct(F.array(*cells))).alias("cell")).groupBy("page", "cell").count()
    often = counts.where("count > 1").groupBy("page").agg(F.bitmap_construct_agg("cell").alias("often"))
    held = placed.join(sized_broadcast(often), "page")

    def is_set(cell: Column) -> Column:
        byte = F.conv(F.hex(F.substring("often", (cell / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (cell % 8).cast("int")) == 1

    return held.where(is_set(cells[0]) & is_set(cells[1])).drop("page", "often")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text a smaller doc_id has too: (doc_id, print, full).

    Only texts that may occur again are hashed in full and grouped; of each group the
    smallest id is found. Null counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("print"), text.alias("text"))
    pages = 1 + docs.count() // TEXTS_PER_PAGE
    possible = possible_copies(texts, pages).select("doc_id", "print", F.sha2("text", 256).alias("full"))
    folder = storage.run_folder(docs.sparkSession, "copies")
    possible.write.parquet(f"{folder}/possible")
    possible = docs.sparkSession.read.parquet(f"{folder}/possible")
    possible.groupBy("full").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1").write.parquet(f"{folder}/first")
    first = docs.sparkSession.read.parquet(f"{folder}/first")
    return possible.join(first, "full").where("doc_id > first or (doc_id is null and first is not null)").select("doc_id", "print").distinct()


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents for each language and set of failed filters: (part, mask, n, good, toxic).

    ``good`` and ``toxic`` count those that ``labels`` marks so; of several labels for
    one document, any will do. The counts can be added up over parts of a corpus.
    """
    copies = mark_copies(docs).select("doc_id", "print", F.lit(16).alias("copy"))
    marks = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.xxhash64(text).alias("print"), _text_mask(text).alias("mask"))
    same = judged["doc_id"].eqNullSafe(copies["doc_id"]) & (judged["print"] == copies["print"])
    judged = judged.join(copies, same, "left").select(judged["doc_id"], "part", (F.col("mask") + F.coalesce("copy", F.lit(0))).alias("mask"))
    return judged.join(marks, "doc_id", "left").groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))


def audit_orders(masks: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, from the counts of failed filters.

    A document goes at the first step whose filter it fails. ``shapley`` is what a
    filter removes in all orders together: a document that fails k filters goes by each
    of them in one k-th of the orders. Returns part, filter_order, step, kept, removed,
    redundant, unique_fails, good_lost, toxic_lost, shapley.
    """
    steps = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            steps.append((name, step, 1 << i, before))
            before |= 1 << i
    # Every part has a row for each step even where no document fails.
    table = F.from_json(F.lit(str([list(s) for s in steps]).replace("'", '"')), "array<array<string>>")
    each = masks.withColumn("s", F.explode(table)).select("*", F.col("s")[0].alias("filter_order"), F.col("s")[1].cast("int").alias("step"), F.col("s")[2].cast("int").alias("bit"), F.col("s")[3].cast("int").alias("before"))
    fails, gone = F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    share = (F.lit(factorial(len(FILTERS))) / F.greatest(F.bit_count("mask"), F.lit(1))).cast("bigint")
    measures = {"kept": ("n", ~fails & ~gone), "removed": ("n", fails & ~gone), "redundant": ("n", fails & gone), "unique_fails": ("n", F.col("mask") == F.col("bit")), "good_lost": ("good", fails & ~gone), "toxic_lost": ("toxic", fails & ~gone)}
    sums = [F.sum(F.when(which, F.col(count)).otherwise(0)).cast("bigint").alias(name) for name, (count, which) in measures.items()]
    return each.groupBy("part", "filter_order", "step").agg(*sums, F.sum(F.when(fails, F.col("n") * share).otherwise(0)).alias("shapley"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of five text filters in all their orders, for each language (null: empty).

    The filters remove documents with A under 100 words, B under 80 % different words,
    C over 10 % capitals A-Z, D any of ``#$%&*|``, and E a text that a smaller doc_id
    has too. Words are separated by ASCII white space, and null texts are empty.
    Rows without an id come after all others; an empty table has no parts. See
    ``audit_orders`` for the columns.
    """
    return audit_orders(count_masks(docs, labels))


def filter_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters on the table ``documents``."""
    return filter_audit(tables.load(spark, folder, "documents"), tables.load(spark, folder, "labels"))
