"""Finds and cuts out long passages that already stand earlier in the corpus.

Every string of ``LENGTH`` bytes belongs to the smallest hash of the ``GRAM``-byte
strings in it, its key. Equal strings have equal keys, wherever they stand. So a text
falls into pieces, each with the strings of one key, and only pieces whose key occurs
again can hold a repeat. These are indexed key by key in run-length indexes
(``innsight.llm.run_index``), which mark the long matches.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm.run_index import RunIndex
from innsight.operators.lookup import sized_broadcast
from innsight.sources import storage, tables

#: Bytes that a passage must have in common with an earlier one.
LENGTH = 100
GRAM = 32
#: Strings that a piece holds at most; there is a new key after so many anyway.
PIECE = LENGTH - GRAM + 1
#: Bytes that are hashed at once; longer texts are hashed in parts.
HASHED_AT_ONCE = 1 << 17
#: Bytes that are indexed at once, in whole keys.
INDEXED_AT_ONCE = 1_500_000
#: A key with more different pieces than this is resolved by longer keys instead.
CROWDED = 2_000
#: Strings that a range of such a piece holds at most. They share all but NARROW - 1 of their bytes.
NARROW = 8

_MIX = np.random.default_rng(7).integers(0, 1 << 63, 270, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = _MIX[:256] ^ _MIX[:256] >> np.uint64(17)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each place, put together from hashes of half the length."""
    found = _BYTES[text]
    for level in range(GRAM.bit_length() - 1):
        half = 1 << level
        found = found[:-half] * _MIX[256 + level] + found[half:]
    found = (found ^ found >> np.uint64(32)) * _MIX[262]
    return found ^ found >> np.uint64(29)


def _sliding(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest of PIECE values from each place on."""
    width = 1
    while 2 * width <= PIECE:
        values, width = choose(values[:-width], values[width:]), 2 * width
    return choose(values[: len(values) - (PIECE - width)], values[PIECE - width :])


def _pieces(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys, contents' hashes, begins and numbers of strings of the pieces of some texts.

    The texts stand one after another in ``text``, up to ``ends``. The last two arrays
    tell whether a piece may hold the gram of its key twice, and have a key for each
    place where its gram stands.
    """
    grams = _gram_hashes(text)
    least = _sliding(np.minimum, grams)
    begins = np.r_[0, ends[:-1]]
    whole = np.zeros(len(text) + 1, np.int8)
    long = ends - begins >= LENGTH
    whole[begins[long]] = 1
    whole[ends[long] - LENGTH + 1] -= 1
    whole = np.cumsum(whole[: len(least)], dtype=np.int8).astype(bool)
    new = np.r_[True, least[1:] != least[:-1]]
    new[begins[long]] = True
    new[1:] |= ~whole[:-1]
    heads = np.flatnonzero(new & whole)
    stops = np.flatnonzero(np.r_[(new | ~whole)[1:], True] & whole) + 1
    parts = (stops - heads + PIECE - 1) // PIECE
    at = np.repeat(heads, parts) + PIECE * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    count = np.minimum(np.repeat(stops, parts) - at, PIECE)
    last = at + count + LENGTH - 1 - GRAM
    content = count.astype(np.uint64)
    for level, step in enumerate(range(0, LENGTH + PIECE, GRAM)):
        content = (content ^ content >> np.uint64(31)) * _MIX[263 + level] + grams[np.minimum(at + step, last)]
    none = np.zeros(PIECE - 1, np.uint64)
    owned = _sliding(np.maximum, np.r_[none, np.where(whole, least, 0), none]) == grams
    places = np.flatnonzero(owned)
    places = places[np.argsort(grams[places], kind="stable")]
    owned = grams[places]
    twice = owned[1:][(owned[1:] == owned[:-1]) & (np.diff(places) < 2 * PIECE)]
    return least[at].view(np.int64), content.view(np.int64), at, count, np.isin(least[at], twice), owned.view(np.int64)


def _read_pieces(batches):
    """Pieces of each text. Keys that occur again within a batch are known to repeat.

    Of such a key one more row, without strings, tells the other batches. So a key
    has no more than one undecided row for each batch, however often it occurs.
    """
    for batch in batches:
        texts, found, places = batch["text"].to_pylist(), [], []
        parts = [(row, at) for row, text in enumerate(texts) for at in range(0, len(text) - LENGTH + 1, HASHED_AT_ONCE)]
        begin = 0
        while begin < len(parts):
            joined, size = [], 0
            while begin + len(joined) < len(parts) and size < HASHED_AT_ONCE:
                row, at = parts[begin + len(joined)]
                joined.append(texts[row][at : at + HASHED_AT_ONCE + LENGTH - 1])
                size += len(joined[-1])
            ends = np.cumsum([len(t) for t in joined])
            key, content, at, count, inner, owned = _pieces(np.frombuffer(b"".join(joined), np.uint8), ends)
            places.append(owned)
            which = np.searchsorted(ends, at, "right")
            row, shift = np.array(parts[begin : begin + len(joined)]).T
            found.append((key, content, row[which], at - np.r_[0, ends[:-1]][which] + shift[which], count, inner))
            begin += len(joined)
        if found:
            key, content, row, at, count, inner = map(np.concatenate, zip(*found))
            kinds, times = np.unique(np.concatenate(places), return_counts=True)
            told = kinds[times > 1]
            none = np.zeros(len(told), np.int64)
            columns = [np.r_[key, told], np.r_[content, none], np.r_[at, none].astype(np.int32), np.r_[count, none].astype(np.int32), np.r_[inner, none > 0], np.r_[times[np.searchsorted(kinds, key)] > 1, none > 0]]
            rows = pa.array(np.r_[row, none])
            yield pa.RecordBatch.from_arrays([batch["id"].take(rows), batch["version"].take(rows), *map(pa.array, columns)], ["id", "version", "key", "content", "at", "strings", "inner", "known"])


def _repeats_by_index(batches):
    """Ranges of strings that occur at an earlier place, from pieces sorted by key and place."""
    rows, size, before = [], 0, None

    def marked():
        index = RunIndex.build([row["piece"] for row in rows])
        found = np.r_[False, index.repeated(LENGTH), False]
        edges = np.flatnonzero(found[1:] != found[:-1])
        starts = np.cumsum([0, *(len(row["piece"]) + 1 for row in rows)])
        owners = np.searchsorted(starts, edges[::2], "right") - 1
        spans = zip(owners.tolist(), (edges[::2] - starts[owners]).tolist(), (edges[1::2] - edges[::2]).tolist())
        out = [(rows[i]["id"], rows[i]["version"], rows[i]["at"] + at, count) for i, at, count in spans]
        columns = zip(*out) if out else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))], ["id", "version", "at", "strings"])

    for batch in batches:
        for row in batch.to_pylist():
            piece = row["key"], row["content"]
            if piece == before:  # a row that the table has twice
                continue
            if size > INDEXED_AT_ONCE and row["key"] != before[0]:
                yield marked()
                rows, size = [], 0
            rows.append(row)
            size += len(row["piece"]) + 1
            before = piece
    if rows:
        yield marked()


def _narrow_ranges(batches):
    """Cut pieces into ranges of NARROW strings, by how far the gram of their key is from each string's begin.

    That distance depends on the string alone, so equal strings are in ranges with the same ``shared`` bytes.
    """
    for batch in batches:
        if not len(batch):
            continue
        strings = batch["strings"].to_numpy().astype(np.int64)
        text = b"".join(batch["piece"].to_pylist())
        sizes = strings + LENGTH - 1
        begins = np.cumsum(sizes) - sizes
        grams = _gram_hashes(np.frombuffer(text, np.uint8))
        owned = grams == np.repeat(batch["key"].to_numpy().view(np.uint64), sizes)[: len(grams)]
        ahead = np.minimum.accumulate(np.where(owned, np.arange(len(grams)), len(text))[::-1])[::-1]
        row = np.repeat(np.arange(len(strings)), strings)
        at = np.arange(len(row)) + (begins - np.cumsum(strings) + strings)[row]
        gram = ahead[at]
        shared = gram - (gram - at) // NARROW * NARROW
        heads = np.flatnonzero(np.r_[True, shared[1:] != shared[:-1]])
        count = np.diff(np.r_[heads, len(row)])
        row, at, shared = row[heads], at[heads], shared[heads]
        rows = pa.array(row)
        common = [text[b : b + LENGTH - NARROW + 1] for b in shared.tolist()]
        pieces = [text[b:e] for b, e in zip(at.tolist(), (at + count + LENGTH - 1).tolist())]
        place = batch["at"].to_numpy()[row] + (at - begins[row]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch["id"].take(rows), batch["version"].take(rows), pa.array(place), pa.array(common, pa.binary()), pa.array(pieces, pa.binary())], ["id", "version", "at", "shared", "piece"])


def _resolve_crowded(pieces: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Repeats among the pieces of crowded keys, and the ranges whose strings are still to be compared.

    A phrase that many texts have in common crowds a key, though the strings around it
    differ. Few of them also share the longer bytes of a range with another one.
    """
    ranges = pieces.select("key", "id", "version", "at", "strings", "piece").mapInArrow(_narrow_ranges, "id bigint, version int, at int, shared binary, piece binary")
    ranges.select("id", "version", "at", F.xxhash64("shared").alias("shared"), F.sha2("piece", 256).alias("content"), "piece").write.parquet(f"{folder}/ranges")
    ranges = pieces.sparkSession.read.parquet(f"{folder}/ranges")
    ranges.groupBy("shared", "content").agg(F.min(F.struct("id", "version", "at", "piece")).alias("first")).write.parquet(f"{folder}/first-ranges")
    firsts = pieces.sparkSession.read.parquet(f"{folder}/first-ranges")
    later = F.struct("id", "version", "at") != F.struct("first.id", "first.version", "first.at")
    copies = ranges.join(firsts, ["shared", "content"]).where(later).select("id", "version", "at", (F.length("piece") - LENGTH + 1).alias("strings"))
    several = firsts.groupBy("shared").count().where("count > 1").select("shared")
    return copies, firsts.join(sized_broadcast(several), "shared", "left_semi").select("first.*")


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Strings of LENGTH bytes that begin earlier too, as ranges: (id, version, at, strings).

    ``texts`` has the columns id, version and text (binary). A place is earlier by id,
    then version, then position. Every string from ``at`` on, ``strings`` of them, repeats.
    """
    spark = texts.sparkSession
    folder = storage.run_folder(spark, "repeated-strings")
    schema = "id bigint, version int, key bigint, content bigint, at int, strings int, inner boolean, known boolean"
    read = texts.select("id", "version", "text").mapInArrow(_read_pieces, schema)
    # Reading twice costs less than moving the pieces that are known to repeat.
    others = read.where("not known").withColumn("rows", F.count("*").over(Window.partitionBy("key"))).where("rows > 1 and strings > 0")
    read.where("known").unionByName(others.drop("rows")).drop("known").write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    # The same piece is indexed once, where it stands first; elsewhere all its strings repeat.
    place = F.struct("id", "version", "at")
    pieces.groupBy("key", "content", "strings").agg(F.min(place).alias("first"), F.bool_or("inner").alias("inner")).write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")
    copies = pieces.join(firsts.drop("inner"), ["key", "content", "strings"]).where(place != F.col("first")).select("id", "version", "at", "strings")

    # A key with one piece has nothing to compare, unless the piece repeats within itself.
    keys = firsts.groupBy("key").agg(F.count("*").alias("n"), F.bool_or("inner").alias("inner")).where("n > 1 or inner")
    open_ = firsts.select("key", "content", "strings", "first.*").join(keys.select("key", (F.col("n") > CROWDED).alias("crowded")), "key")
    cut = F.substring("text", F.col("at") + 1, F.col("strings") + LENGTH - 1)
    filled = open_.join(texts, ["id", "version"]).select("key", "content", "id", "version", "at", "strings", "crowded", cut.alias("piece"))
    sorted_ = filled.where("not crowded").drop("crowded", "strings").repartition("key").sortWithinPartitions("key", "id", "version", "at", "content")
    indexed = sorted_.mapInArrow(_repeats_by_index, "id bigint, version int, at int, strings int")

    same, left = _resolve_crowded(filled.where("crowded"), folder)
    each = left.select("id", "version", "at", "piece", F.explode(F.sequence(F.lit(0), F.length("piece") - LENGTH)).alias("step"))
    string = F.sha2(F.substring("piece", F.col("step") + 1, F.lit(LENGTH)), 256)
    each = each.select("id", "version", (F.col("at") + F.col("step")).alias("at"), string.alias("string"))
    first = each.groupBy("string").agg(F.min(place).alias("first"))
    single = each.join(first, "string").where(place != F.col("first")).select("id", "version", "at", F.lit(1).alias("strings"))
    return copies.unionByName(indexed).unionByName(same).unionByName(single)


def _cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Bytes removed, their number of spans, and the checksum of what stays."""
    kept, spans, end, removed = hashlib.sha256(), 0, 0, 0
    begin = 0
    for at, strings in sorted(ranges):
        if at > end or not spans:
            kept.update(text[end:at])
            removed += end - begin
            begin, spans = at, spans + 1
        end = max(end, at + strings + LENGTH - 1)
    kept.update(text[end:])
    return removed + end - begin, spans, kept.hexdigest()


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of LENGTH bytes which begins earlier too.

    Earlier means in a document with a smaller doc_id, or further up in the same one.
    Texts count as UTF-8 bytes, null as empty. Strings are judged on the input, so a
    passage stays where it stands first. Rows without an id come last, and so does the
    highest number that an id can be, which is returned as null. Rows that share
    an id are ordered by a hash of their text; rows equal in both are one document and
    get the same result. Long texts are read whole.

    Returns one row for each input row: doc_id, n_bytes, n_removed, n_spans (stretches
    removed), kept_sha256 (of the bytes that stay, one after another).
    """
    text = F.coalesce("text", F.lit(""))
    last = F.lit((1 << 63) - 1)
    # Every join with the texts takes these three columns, so Spark moves the texts once.
    texts = docs.select(F.coalesce("doc_id", last).alias("id"), F.hash(text).alias("version"), text.cast("binary").alias("text"))
    ranges = repeated_strings(texts).groupBy("id", "version").agg(F.collect_list(F.struct("at", "strings")).alias("ranges"))

    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = (_cut(text.as_py(), [(r["at"], r["strings"]) for r in found.as_py() or ()]) for text, found in zip(texts, ranges))
        removed, spans, kept = zip(*rows) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.string())], ["removed", "spans", "kept"])

    joined = texts.join(ranges, ["id", "version"], "left")
    result = joined.select(F.nullif("id", last).alias("doc_id"), F.length("text").cast("bigint").alias("n_bytes"), F.arrow_udf(cut, "removed bigint, spans bigint, kept string").asNondeterministic()("text", "ranges").alias("r"))
    return result.select("doc_id", "n_bytes", F.col("r.removed").alias("n_removed"), F.col("r.spans").alias("n_spans"), F.col("r.kept").alias("kept_sha256"))


def repeated_spans_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the repeated passages of the table ``documents``."""
    return cut_repeats(tables.load(spark, folder, "documents"))
