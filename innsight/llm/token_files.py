"""Writes token ids of documents as binary files with Elias-Fano boundaries, and reads them.

A file holds the ids of its documents one after the other, then the code of the
documents' ends, the code of the document ids (from the first on), and a trailer:
first document id, documents without an id, bytes of a token id, token ids, and the
mark ``IDS1``. All numbers are little-endian.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from innsight.llm.elias_fano import EliasFano
from innsight.sources import storage, tables

VOCABULARY = "byte_bpe_50k.json"
END = 2
#: Words whose ids a task remembers, besides those of the documents at hand.
REMEMBERED = 800_000
#: Documents encoded together.
TOGETHER = 1000
#: New words encoded as one text, which is faster than one by one.
ENCODED_AS_ONE = 100
#: Blanks in a row, at an end of the text, or other than a plain blank and a line break.
UNEVEN_BLANKS = r"(^|[ \n])([ \n]|$)|[\t\v\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_TRAILER = struct.Struct("<qqqq4s")
_MARK = b"IDS1"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary in a folder of tokenizer files, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    A single blank before a word always starts a new piece of a byte-level
    vocabulary, so words with their blank can be encoded apart. Texts with other
    blank runs are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        #: For each id, whether its token starts with a blank.
        self.blank_first = np.zeros(max(vocabulary.values()) + 1, bool)
        self.blank_first[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True
        #: Remembered words, how often each was met, and the ids of a blank and the
        #: word: ``sizes[i]`` ids from place ``starts[i]`` of ``ids``.
        self.words = pa.array([], pa.string())
        self.uses = self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.type)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.type) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        """Add words to the memory. They are encoded many as one text, where only
        the first token of a word starts with a blank, which tells the words apart."""
        texts = words.to_pylist()
        lines = [" " + " ".join(texts[i : i + ENCODED_AS_ONE]) for i in range(0, len(texts), ENCODED_AS_ONE)]
        ids = np.concatenate(self._encode(lines))
        starts = np.flatnonzero(self.blank_first[ids])
        self.words = pa.concat_arrays([self.words, words])
        self.uses = np.r_[self.uses, np.zeros(len(words), np.int64)]
        self.starts = np.r_[self.starts, starts + len(self.ids)]
        self.sizes = np.r_[self.sizes, np.diff(starts, append=len(ids))]
        self.ids = np.r_[self.ids, ids]

    def _forget(self) -> None:
        """Keep the half of the memory that was used most."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: REMEMBERED // 2])
        self.words, self.uses = self.words.take(pa.array(kept)), self.uses[kept] // 2
        self.ids, self.sizes = self._ids_of(kept), self.sizes[kept]
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _ids_of(self, places: np.ndarray) -> np.ndarray:
        """Ids of the remembered words at ``places``, one after the other."""
        sizes = self.sizes[places]
        shift = self.starts[places] - (np.cumsum(sizes) - sizes)
        return self.ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]

    def _places(self, words: pa.Array) -> np.ndarray:
        """Places of words in the memory, where new ones are added."""
        if len(self.words) > REMEMBERED:
            self._forget()
        places = pc.index_in(words, value_set=self.words)
        if places.null_count:
            missing, known = words.filter(places.is_null()), len(self.words)
            new = missing.unique()
            self._learn(new)
            places = places.fill_null(-1).to_numpy().copy()
            places[places < 0] = pc.index_in(missing, value_set=new).to_numpy() + known
        places = np.asarray(places)
        self.uses += np.bincount(places, minlength=len(self.uses))
        return places

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text."""
        texts = texts.cast(pa.string())
        whole = pc.match_substring_regex(texts, UNEVEN_BLANKS)
        rows = pc.split_pattern(texts.filter(pc.invert(whole)), " ")
        words, counts = rows.flatten(), rows.value_lengths().to_numpy().astype(np.int64)
        first = np.cumsum(counts) - counts
        follows = np.ones(len(words), bool)
        follows[first] = False
        places = self._places(words.filter(pa.array(follows)))
        ids = self._ids_of(places)
        ends = np.r_[0, np.cumsum(self.sizes[places])][np.cumsum(counts - 1)]
        begun = zip(self._encode(words.take(pa.array(first)).to_pylist()), np.r_[0, ends[:-1]], ends)
        split = (np.r_[start, ids[a:b]] for start, a, b in begun)
        others = iter(self._encode(texts.filter(whole).to_pylist()))
        return [next(others if apart else split) for apart in whole.to_pylist()]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if folder.startswith("file:/"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _write(batches, folder: str, path: str):
    """Write one file with all documents of the task and report it.

    The name is new for every attempt, so a repeated task never touches a file
    that another one reported.
    """
    encoder, name = _encoder(path), f"{uuid.uuid4().hex}.ids"
    end = np.array([END], encoder.type).tobytes()
    system, base = _open(folder)
    doc_ids, ends, total, missing = [], [], 0, 0
    out = None
    for batch in batches:
        for begin in range(0, len(batch), TOGETHER):
            part = batch.slice(begin, TOGETHER)
            if out is None:
                system.create_dir(base)
                out = system.open_output_stream(f"{base}/{name}")
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"])):
                out.write(ids.tobytes() + end)
                total += len(ids) + 1
                ends.append(total)
                missing += doc_id is None
                if doc_id is not None:
                    doc_ids.append(doc_id)
    if out is None:
        return
    first = doc_ids[0] if doc_ids else 0
    out.write(EliasFano.of(np.array(ends, np.int64)).to_bytes())
    out.write(EliasFano.of(np.array(doc_ids, np.int64) - first).to_bytes())
    out.write(_TRAILER.pack(first, missing, encoder.type.itemsize, total, _MARK))
    out.close()
    yield pa.RecordBatch.from_pylist([{"file": name, "first_id": first if doc_ids else None, "n_docs": len(ends), "n_ids": total}], schema=_REPORT)


_REPORT = pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])


def write_token_files(docs: DataFrame, folder: str, path: str) -> DataFrame:
    """Encode whole texts into files under a new, shared ``folder``, in order of doc_id.

    Every document ends with id 2; a null text has only that. Documents without an
    id come first. Returns one row for each file, in the order of their contents:
    file, first_id, n_docs, n_ids, and start (ids in the files before it).
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    reports = ordered.mapInArrow(lambda batches: _write(batches, folder, path), "file string, first_id bigint, n_docs bigint, n_ids bigint")
    reports.write.parquet(f"{folder}/index")
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.read.parquet(f"{folder}/index").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


class TokenFile:
    """A token file opened for reading: document ``i`` has the ids ``self[i]``."""

    def __init__(self, folder: str, name: str):
        system, base = _open(folder)
        with system.open_input_file(f"{base}/{name}") as file:
            data = memoryview(file.read_buffer())
        first, self.missing, width, total, mark = _TRAILER.unpack(data[-_TRAILER.size :])
        if mark != _MARK:
            raise ValueError(f"{name} is not a token file")
        self.ids = np.frombuffer(data, f"<u{width}", total)
        self.ends, size = EliasFano.from_bytes(data[total * width :])
        self.names, _ = EliasFano.from_bytes(data[total * width + size :])
        self.first = first

    def __len__(self) -> int:
        return self.ends.count

    def bounds(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the documents at the given places."""
        starts = np.where(index > 0, self.ends.select(np.maximum(index - 1, 0)), 0)
        return starts, self.ends.select(index)

    def __getitem__(self, index: int) -> np.ndarray:
        start, end = self.bounds(np.array([index]))
        return self.ids[start[0] : end[0]]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.missing + (self.names.select(np.arange(self.names.count)) + self.first).tolist()


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Place, length and checksum of every document, from the files themselves:
    doc_id, start, n_tokens and the crc32 of its ids as 32-bit numbers."""

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                starts, ends = file.bounds(np.arange(len(file)))
                sums = [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids(), pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return files.select("file", "start").repartition(max(files.count(), 1), "file").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and read every document back."""
    target = storage.run_folder(spark, "token-files")
    files = write_token_files(tables.load(spark, folder, "documents"), target, vocabulary_path())
    return read_token_files(files, target)
