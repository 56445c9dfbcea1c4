"""Scores whole texts by a unigram model and by a hidden Markov model of the corpus."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.markov import Markov, counts_and_likelihood, log10_likelihoods
from innsight.sources import storage, tables

#: Added to every token's count.
SMOOTHING = 0.1
#: Words at least this share of all tokens are sent to every task: a million at most.
FREQUENT_SHARE = 1e-6
#: The most frequent words have a class each, others one by a checksum; texts end with a class of its own.
CLASSES = 4096
OWN_CLASSES = 2048
STATES = 8
#: The states are first fitted to every so many-th text, and at last to all of them.
SAMPLES = (64, 8, 1)
#: The model has settled when a round improves the log-likelihood of the corpus by no more than this share.
SETTLED = 1e-4
#: Texts whose states are found together.
COUNTED_TEXTS = 10_000
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 600_000


def count_words(texts: DataFrame) -> DataFrame:
    """Number of times each word occurs in the ``text`` column: (word, n)."""

    def count(batches):
        words: Counter = Counter()

        def flush():
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words.update(text.lower().split())
                if len(words) > COUNTED_WORDS:
                    yield flush()
                    words.clear()
        yield flush()

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _shared_class(word: bytes) -> int:
    return OWN_CLASSES + crc32(word) % (CLASSES - OWN_CLASSES)


class _Numbers(dict):
    """Place of each frequent word in their list; behind its end, the class of any other word."""

    def __init__(self, frequent: dict[bytes, int]):
        super().__init__(frequent)
        self.frequent = len(frequent)

    def __missing__(self, word: bytes) -> int:
        self[word] = self.frequent + _shared_class(word)
        return self[word]


def _read_texts(texts: DataFrame, frequent) -> DataFrame:
    """Per text the classes of its words and what the frequent words add to its score.

    ``frequent`` shares the frequent words' places, and their values and classes by place.
    ``rare`` lists the other words with their number of places.
    """

    def read(batches):
        known, value, word_class = frequent.value
        value = np.r_[value, np.zeros(CLASSES)]
        word_class = np.r_[word_class, np.arange(CLASSES)].astype("<u2")
        numbers = _Numbers(known)
        for batch in batches:
            rows = []
            if len(numbers) > len(known) + COUNTED_WORDS:
                numbers = _Numbers(known)
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = text.lower().split()
                found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                rare = Counter(map(words.__getitem__, np.flatnonzero(found >= len(known)).tolist()))
                rows.append((len(words), value[found].sum(), word_class[found].tobytes(), list(rare.items())))
            sizes, sums, codes, rare = zip(*rows) if rows else ((), (), (), ())
            pairs = pa.struct([("word", pa.binary()), ("times", pa.int64())])
            listed = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, rare)]).astype(np.int32),
                pa.StructArray.from_arrays([pa.array([w for r in rare for w, _ in r], pa.binary()), pa.array([n for r in rare for _, n in r], pa.int64())], fields=list(pairs)),
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(sizes, pa.int64()), pa.array(sums, pa.float64()), pa.array(codes, pa.binary()), listed],
                ["doc_id", "held_out", "n_words", "frequent_sum", "classes", "rare"],
            )

    schema = "doc_id bigint, held_out boolean, n_words bigint, frequent_sum double, classes binary, rare array<struct<word:binary,times:bigint>>"
    return texts.select("doc_id", "held_out", "text").mapInArrow(read, schema)


def _sequence(codes: bytes) -> np.ndarray:
    """Word classes of a text and its end."""
    return np.r_[np.frombuffer(codes, "<u2").astype(np.int32), CLASSES]


def fit_markov(read: DataFrame, frequency: np.ndarray, settled: float = SETTLED) -> Markov:
    """Fit the latent states on all texts that ``read`` does not hold out.

    The states start around the class frequencies of the corpus. Samples of the texts
    bring them near their place, which saves rounds over all texts. Each sample is
    written once, so that its rounds read and count in few tasks.
    """
    training = read.where("not held_out").select("classes")
    model = Markov.start(STATES, CLASSES + 1, frequency)
    folder = storage.run_folder(read.sparkSession, "text-samples")
    for share in SAMPLES:
        texts = training
        if share > 1:
            training.where(F.pmod(F.xxhash64("classes"), F.lit(share)) == 0).write.parquet(f"{folder}/{share}")
            texts = read.sparkSession.read.parquet(f"{folder}/{share}")
        model = _settle(texts, model, settled)
    return model


def _settle(training: DataFrame, model: Markov, settled: float) -> Markov:
    """Improve the model until the likelihood of all ``training`` texts settles.

    Each round sums the expected counts of every text over all partitions.
    """
    # The last row holds the likelihood.
    shape = (STATES + 1, 1 + STATES + CLASSES + 1)
    before = -np.inf

    while True:

        def count(batches, model=model):
            total = np.zeros(shape)
            for batch in batches:
                for begin in range(0, len(batch), COUNTED_TEXTS):
                    texts = batch["classes"].slice(begin, COUNTED_TEXTS).to_pylist()
                    first, move, emit, likelihood = counts_and_likelihood(model, list(map(_sequence, texts)))
                    total[:STATES] += np.c_[first, move, emit]
                    total[STATES, 0] += likelihood
            state, column = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(state), pa.array(column), pa.array(total[state, column])], ["state", "column", "n"])

        sums = training.mapInArrow(count, "state bigint, column bigint, n double").groupBy("state", "column").agg(F.sum("n").alias("n"))
        total = np.zeros(shape)
        # One job for all partitions; the sums have one row for each cell of ``total`` at most.
        for row in sums.collect():
            total[row.state, row.column] = row.n
        if not total.any():
            return model
        counts, likelihood = total[:STATES], total[STATES, 0]
        model = Markov.from_counts(counts[:, 0], counts[:, 1 : 1 + STATES], counts[:, 1 + STATES :])
        if likelihood - before <= settled * abs(likelihood):
            return model
        before = likelihood


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Log10 probabilities of every whole text under two models of the other texts.

    Tokens are words, with A-Z in lower case, and one end for each text. Both
    models learn from the rows where ``held_out`` is false. ``base_score`` adds up
    smoothed token frequencies. For ``score``, latent states emit word classes, and
    a class emits its words by their smoothed frequencies. Rows for which ``held_out``
    is null, as those without an id may be, are learned from.

    Returns one row for each input row: doc_id, held_out, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score, score. A null text is empty.
    """
    spark = docs.sparkSession
    folder = storage.run_folder(spark, "text-likelihood")
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    count_words(texts.where("not held_out")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    ends = texts.where("not held_out").count()
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    often = words.where(F.col("n") >= max(2, FREQUENT_SHARE * tokens)).collect()
    often.sort(key=lambda row: (-row.n, row.word))
    own = often[:OWN_CLASSES]
    frequency, mass = np.zeros(CLASSES + 1), np.full(CLASSES, SMOOTHING)
    for code, row in enumerate(own):
        frequency[code], mass[code] = row.n, row.n + SMOOTHING
    others = words.join(F.broadcast(spark.createDataFrame([(row.word,) for row in own], "word binary")), "word", "left_anti")
    code = OWN_CLASSES + F.crc32("word") % (CLASSES - OWN_CLASSES)
    for row in others.groupBy(code.alias("code")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        frequency[row.code] = row.n
        mass[row.code] += row.n + SMOOTHING * row.words
    frequency[CLASSES] = ends

    places = {bytes(row.word): place for place, row in enumerate(often)}
    classes = [place if place < OWN_CLASSES else _shared_class(word) for word, place in places.items()]
    values = np.log10(np.array([row.n for row in often]) + SMOOTHING)
    frequent = spark.sparkContext.broadcast((places, values, np.array(classes, np.int64)))
    _read_texts(texts, frequent).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    read = spark.read.parquet(f"{folder}/texts")
    model = fit_markov(read, frequency)

    rare = read.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
    values = rare.join(words, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_sum"),
        F.sum(F.when(F.col("n").isNull(), F.col("times"))).alias("unknown"),
    )

    log_mass = np.log10(mass)

    def recur(codes: pa.Array) -> pa.Array:
        scores = []
        for begin in range(0, len(codes), COUNTED_TEXTS):
            sequences = [_sequence(c) for c in codes.slice(begin, COUNTED_TEXTS).to_pylist()]
            scores.append(log10_likelihoods(model, sequences) - [log_mass[s[:-1]].sum() for s in sequences])
        return pa.array(np.concatenate(scores or [np.zeros(0)]))

    scored = read.select("row", "doc_id", "held_out", "n_words", "frequent_sum", F.arrow_udf(recur, "double")("classes").alias("classes_sum"))
    words_sum = F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0))
    end = float(np.log10(ends + SMOOTHING))
    n_tokens = F.col("n_words") + 1
    return scored.join(values, "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (n_tokens - F.coalesce("unknown", F.lit(0)) - int(ends == 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (words_sum + end - n_tokens * float(np.log10(tokens + SMOOTHING * (kinds + 1)))).alias("base_score"),
        (F.col("classes_sum") + words_sum).alias("score"),
    )


def text_likelihood_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a tenth, by checksum of the id, is held out from learning."""
    docs = tables.load(spark, folder, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
