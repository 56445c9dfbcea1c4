"""Finds near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from innsight.llm.batches import texts_of
from innsight.llm.components import connected_components
from innsight.llm.gray_index import near_codes, roots_of
from innsight.sources import storage, tables

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints are compared where two of so many blocks of their bits agree;
#: with up to ``blocks - 2`` bits different, two blocks always do.
BLOCKS = 6
#: Fingerprints indexed at once in a task, unless one bucket holds more.
INDEXED_AT_ONCE = 100_000


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.r_[0, ends[:-1] + 1]
    size = min(shingle_words, len(words))
    shingles = map(joined.__getitem__, map(slice, begins.tolist(), ends[size - 1 :].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit fingerprint of a whole text, as a signed number.

    A-Z count in lower case. A bit is set if it is set in over half the hashes of
    all runs of ``shingle_words`` words. A shorter text is one run; without words,
    or null, the fingerprint is zero.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle_words) for t in texts_of(texts)], pa.int64())

    return F.arrow_udf(scan, "bigint")(F.coalesce(text, F.lit("")))


def _gray_rank(code: Column) -> Column:
    """Position of a bit pattern in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _masks(blocks: int) -> list[int]:
    """Bits of every pair of blocks, as signed numbers."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if (m := a | b) >> 63 else m for a, b in combinations(parts, 2)]


def _bucket_links(batches, distance: int):
    """Star-shaped links between the near fingerprints of each bucket.

    Rows arrive by bucket and Gray order. Buckets are indexed together as soon as
    they are complete.
    """
    held: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pa.RecordBatch:
        bucket = np.cumsum(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)]) if len(rows) else np.zeros(0, np.int64)
        shared = np.bincount(bucket, minlength=2)[bucket] > 1 if len(rows) else np.zeros(0, bool)
        rows, bucket = rows[shared], bucket[shared]
        if not len(rows):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, ["a", "b"])
        root = roots_of(len(rows), *near_codes(bucket, rows[:, 2].copy().view(np.uint64), distance))
        moved = np.flatnonzero(root != np.arange(len(rows)))
        return pa.RecordBatch.from_arrays([pa.array(rows[moved, 3]), pa.array(rows[root[moved], 3])], ["a", "b"])

    for batch in batches:
        held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1))
        if sum(map(len, held)) >= INDEXED_AT_ONCE:
            rows = np.concatenate(held)
            changes = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1))
            complete = int(changes[-1]) + 1 if len(changes) else 0
            held = [rows[complete:]]
            yield links(rows[:complete])
    if held:
        yield links(np.concatenate(held))


def near_duplicates(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Component of every document: (doc_id, fingerprint, component_id).

    ``prints`` has doc_id and fingerprint. Fingerprints at most ``max_bits`` apart
    are linked, and component_id is the smallest doc_id reachable. Equal
    fingerprints are compared once, whatever the number of their documents. Rows
    without an id belong to their fingerprint's component, null if it has no id.
    """
    if max_bits > BLOCKS - 2:
        raise ValueError(f"max_bits must be at most {BLOCKS - 2}")
    storage.checkpoint_root(prints.sparkSession)
    codes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    masks = F.array(*[F.struct(F.lit(i).cast("bigint").alias("part"), F.lit(m).alias("mask")) for i, m in enumerate(_masks(BLOCKS))])
    keyed = codes.where("first is not null").select(F.explode(masks).alias("m"), "fingerprint", "first")
    keyed = keyed.select("m.part", F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("shared"), "fingerprint", "first")
    sorted_codes = keyed.repartition("part", "shared").sortWithinPartitions("part", "shared", _gray_rank(F.col("fingerprint")))
    links = sorted_codes.mapInArrow(lambda batches: _bucket_links(batches, max_bits), "a bigint, b bigint")
    members = codes.join(connected_components(links), F.col("first") == F.col("node"), "left")
    members = members.select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = tables.load(spark, folder, "documents")
    storage.checkpoint_root(spark)
    prints = docs.select("doc_id", simhash(F.col("text")).alias("fingerprint")).checkpoint()
    return near_duplicates(prints).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
