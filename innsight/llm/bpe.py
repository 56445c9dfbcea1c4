"""Byte-level BPE encoding of whole texts, in chunks for long ones, and decoding."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from innsight.llm.batches import AT_ONCE, texts_of
from innsight.sources import tables

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How texts are split before merging: contractions, letters, numbers, other signs, blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(PATTERN)
#: Longer texts are encoded in chunks of so many characters, which overlap the next by OVERLAP.
CHUNK = 50_000
OVERLAP = 1_000


def ranks_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizer files, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> list[bytes]:
    ranks = _ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


@lru_cache(maxsize=2)
def _id_names(path: str) -> list[str]:
    return list(map(str, range(len(_token_bytes(path)))))


def _id_lists(lists: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *lists])))


def encode_text(text: Column, path: str) -> Column:
    """Token ids of a text that starts at a piece boundary."""

    def encode(texts: pa.Array) -> pa.Array:
        encoding = _encoding(path)
        return _id_lists([np.array(encoding.encode_ordinary(t.decode()), np.int32) for t in texts_of(texts)])

    # Spark may evaluate a deterministic function once for each use of its result.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def _encode_batches(batches, path: str, compare: bool):
    """Batches of ``row`` and ``result`` from those of ``row`` and ``text``.

    Ids are handed on after a few texts, so a worker never holds those of a whole batch.
    """
    encoding, table = _encoding(path), _token_bytes(path) if compare else None
    for batch in batches:
        for begin in range(0, len(batch), AT_ONCE):
            part, lists, restored = batch.slice(begin, AT_ONCE), [], []
            for text in texts_of(part["text"]):
                ids = encoding.encode_ordinary(text.decode())
                if compare:
                    restored.append(b"".join(map(table.__getitem__, ids)) == text)
                lists.append(np.array(ids, np.int32))
            result = _id_lists(lists)
            if compare:
                result = pa.StructArray.from_arrays([result, pa.array(restored, pa.bool_())], ["ids", "restored"])
            yield pa.RecordBatch.from_arrays([part["row"], result], ["row", "result"])


def _ids_of_rows(rows: DataFrame, path: str, compare: bool = False) -> DataFrame:
    """``row`` and, as ``result``, the token ids of ``text``; with ``compare`` also whether decoding them restores it."""
    ids = ArrayType(IntegerType())
    result = StructType().add("ids", ids).add("restored", BooleanType()) if compare else ids
    schema = StructType().add("row", rows.schema["row"].dataType).add("result", result)
    return rows.mapInArrow(lambda batches: _encode_batches(batches, path, compare), schema)


DIGEST = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def _digest(rows) -> pa.Array:
    """Number of ids and both checksums, for (ids, names of ids, bytes of ids) rows."""
    found = [(len(ids), sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest(), sha256(b"".join(map(table.__getitem__, ids))).hexdigest()) for ids, names, table in rows]
    counts, *sums = zip(*found) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), *(pa.array(s, pa.string()) for s in sums)], ["n_tokens", "ids_sha256", "decoded_sha256"])


def _digest_text(text: Column, path: str) -> Column:
    """Digest of a short text's round trip. Ids never leave the worker that makes them."""

    def digest(texts: pa.Array) -> pa.Array:
        encoding, names, table = _encoding(path), _id_names(path), _token_bytes(path)
        return _digest((encoding.encode_ordinary(t.decode()), names, table) for t in texts_of(texts))

    return F.arrow_udf(digest, DIGEST).asNondeterministic()(text)


def _digest_ids(ids: Column, path: str) -> Column:
    def digest(lists: pa.Array) -> pa.Array:
        names, table = _id_names(path), _token_bytes(path)
        return _digest((ids.values.to_numpy().tolist(), names, table) for ids in lists)

    return F.arrow_udf(digest, DIGEST).asNondeterministic()(ids)


def decode_ids(ids: Column, path: str) -> Column:
    """The bytes of a list of token ids, null for null."""

    def decode(lists: pa.Array) -> pa.Array:
        table = _token_bytes(path)
        return pa.array([b"".join(map(table.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else None for ids in lists], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def _boundaries(chunk: Column, overlap: int) -> Column:
    """Piece boundaries of a chunk in the parts that it shares with its neighbours.

    A boundary within three characters of the chunk's end may depend on what
    follows, so it is left out.
    """

    def split(chunks: pa.Array) -> pa.Array:
        found = []
        for text in chunks.to_pylist():
            ends = [m.end() for m in _SPLIT.finditer(text)]
            found.append([e for e in ends if e + 3 <= len(text) and (e <= overlap or e >= len(text) - overlap)])
        return pa.array(found, pa.list_(pa.int32()))

    return F.arrow_udf(split, "array<int>")(chunk)


def _encode_long(texts: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """Ids of each different text of ``texts`` (key, text): (key, ids).

    Chunks are split into pieces side by side. Where two neighbours have a
    boundary in common, their pieces agree from there on, so the text is cut there.
    Chunks that share none, as in an endless word, stay together.
    """
    texts = texts.dropDuplicates(["key"])
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))
    chunks = texts.select("key", "text", F.explode(starts).alias("start"))
    chunks = chunks.select("key", "start", F.substring("text", F.col("start") + 1, F.lit(chunk + overlap)).alias("part")).repartition("key", "start")
    found = chunks.select("key", "start", F.explode(_boundaries(F.col("part"), overlap)).alias("end"))
    found = found.select("key", "start", (F.col("start") + F.col("end")).alias("at"))
    seam = F.when(F.col("at") - F.col("start") > overlap, F.col("start") + chunk).otherwise(F.col("start"))
    common = found.withColumn("seam", seam).groupBy("key", "seam", "at").agg(F.countDistinct("start").alias("n")).where("n = 2")
    cuts = common.groupBy("key", "seam").agg(F.min("at").alias("at")).groupBy("key").agg(F.array_sort(F.collect_list("at")).alias("cuts"))
    parts = texts.join(cuts, "key", "left").withColumn("cuts", F.coalesce("cuts", F.array().cast("array<int>")))
    begins, ends = F.concat(F.array(F.lit(0)), F.col("cuts")), F.concat(F.col("cuts"), F.array(F.length("text")))
    parts = parts.select("key", "text", F.explode(F.arrays_zip(begins.alias("a"), ends.alias("b"))).alias("cut")).select("key", "text", "cut.*")
    parts = parts.select("key", "a", F.substring("text", F.col("a") + 1, F.col("b") - F.col("a")).alias("part")).repartition("key", "a")
    encoded = parts.select("key", "a", encode_text(F.col("part"), path).alias("ids"))
    ordered = encoded.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("a", "ids"))).alias("parts"))
    return ordered.select("key", F.flatten(F.transform("parts", lambda p: p["ids"])).alias("ids"))


def _encode(docs: DataFrame, path: str, carry: list[str] | None, chunk: int, overlap: int, short_texts, long_text) -> DataFrame:
    """``row`` and ``result``, by ``short_texts`` from rows with ``text``, or ``long_text`` of the ids and the text's SHA-256."""
    row = F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns])
    rows = docs.select(row.alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    short = short_texts(rows.where(F.length("text") <= chunk))
    long = rows.where(F.length("text") > chunk).withColumn("key", F.sha2("text", 256))
    encoded = _encode_long(long.select("key", "text"), path, chunk, overlap)
    return short.unionByName(long.select("key", "row").join(encoded, "key").select("row", long_text(F.col("ids"), F.col("key")).alias("result")))


def encode(docs: DataFrame, path: str, carry: list[str] | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every whole text: ``row`` (a struct of the ``carry`` columns, by
    default all) and ``ids``. A null or empty text has no ids.

    Special tokens are not used; their strings in a text are ordinary text.
    """
    found = _encode(docs, path, carry, chunk, overlap, lambda rows: _ids_of_rows(rows, path), lambda ids, _: ids)
    return found.withColumnRenamed("result", "ids")


def encode_and_compare(docs: DataFrame, path: str, carry: list[str] | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``encode`` with a column ``restored``: whether decoding the ids gives the text back."""
    # Of a long text only the checksum of its decoded bytes leaves the worker.
    same = lambda ids, key: F.struct(ids.alias("ids"), (_digest_ids(ids, path)["decoded_sha256"] == key).alias("restored"))
    return _encode(docs, path, carry, chunk, overlap, lambda rows: _ids_of_rows(rows, path, compare=True), same).select("row", "result.*")


def round_trip(docs: DataFrame, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per document the number of ids, and checksums of the ids and of the decoded bytes."""
    short = lambda rows: rows.select("row", _digest_text(F.col("text"), path).alias("result"))
    found = _encode(docs, path, ["doc_id"], chunk, overlap, short, lambda ids, _: _digest_ids(ids, path))
    return found.select("row.doc_id", "result.*")


def bpe_round_trip_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document."""
    return round_trip(tables.load(spark, folder, "documents"), ranks_path())
