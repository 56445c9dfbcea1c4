"""Operators that compare, count or number all documents of a corpus."""

import base64
import hashlib
import itertools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from innsight.llm import bpe, markov, mixing, simhash, text_likelihood, token_files
from innsight.llm.components import connected_components
from innsight.llm.elias_fano import EliasFano
from innsight.llm.gray_index import near_codes, roots_of
from innsight.llm.markov import Markov, expected_counts, log10_likelihoods
from tests.llm import plain


def test_near_duplicates_match_comparing_all_pairs(docs, rows, empty):
    prints = docs.select("doc_id", simhash.simhash(F.col("text")).alias("fingerprint"))
    want = {i: plain.fingerprint(t) for i, t, _ in rows}
    got = simhash.near_duplicates(prints).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == want
    assert {r.doc_id: r.component_id for r in got} == plain.components(want)
    assert simhash.near_duplicates(empty.select("doc_id", "fingerprint")).count() == 0


def test_crowded_fingerprints_are_linked(spark):
    draw = np.random.default_rng(4)
    centres = draw.integers(0, 1 << 63, 6, dtype=np.int64)
    prints = {i: int(centres[draw.integers(6)]) for i in range(500)}
    for i in prints:
        for bit in draw.integers(0, 63, draw.integers(0, 9)):
            prints[i] ^= 1 << int(bit)
    got = simhash.near_duplicates(spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint long")).collect()
    assert {r.doc_id: r.component_id for r in got} == plain.components(prints)


@pytest.mark.parametrize("flips", [1, 3, 8])
def test_index_links_the_same_codes_as_all_pairs(flips):
    draw = np.random.default_rng(flips)
    codes = draw.integers(0, 1 << 20, 30, dtype=np.uint64)[draw.integers(0, 30, 700)]
    for _ in range(flips):
        codes ^= np.uint64(1) << draw.integers(0, 64, 700, dtype=np.uint64)
    bucket = np.sort(draw.integers(0, 5, 700))
    got = roots_of(700, *near_codes(bucket, codes, 4))
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 4
    pairs = np.nonzero(near & (bucket[:, None] == bucket[None]))
    assert got.tolist() == roots_of(700, *pairs).tolist()


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200, 260)] + [(5, 300), (300, 7), (9, 9), (7, 5)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(200, 261), 200), 5: 5, 7: 5, 300: 5}


def test_mix_comes_as_near_to_every_target_as_whole_documents_can(docs, rows, empty):
    got = mixing.mix(docs).collect()
    size = {i: len(plain.words(t)) for i, t, _ in rows}
    sources = defaultdict(int)
    for i, _, source in rows:
        sources[source] += size[i]
    want, taken = plain.targets(dict(sources)), defaultdict(int)
    longest = {s: max(size[i] for i, _, source in rows if source == s) for s in sources}
    assert len(got) == len(rows)
    for r in got:
        assert r.size == size[r.row.doc_id] and r.taken <= 2 * r.size and r.source_size == sources[r.row.source]
        assert r.target == pytest.approx(want[r.row.source])
        assert all(draw.words == r.size for draw in r.draws) and r.taken == r.size * len(r.draws)
        taken[r.row.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= longest[s] / 2 + 1 for s in sources)
    assert sorted(got) == sorted(mixing.mix(docs.repartition(3)).collect())
    assert mixing.mix(empty).count() == 0 == mixing.mixed_documents(empty).count()


def test_mix_keeps_texts_whole(docs, rows):
    texts = {i: t for i, t, _ in rows}
    assert all(r.text == texts[r.doc_id] for r in mixing.mixed_documents(docs).collect())


def test_mixed_texts_have_the_words_taken(docs):
    taken = {r.row.doc_id: r.taken for r in mixing.mix(docs).collect() if r.taken}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = defaultdict(int)
    for r in mixed.collect():
        found[r.doc_id] += len(plain.words(r.text))
    assert found == taken


def test_shards_split_quotas_exactly_and_at_random(spark):
    quotas = {1: 900, 2: 301, 3: 0, 4: 7, 5: 2000}
    got = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "place int, blocks int"), 8).collect()
    table = np.zeros((8, 6), int)
    for r in got:
        table[r.shard, r.place] = r.blocks
    assert table.sum(0).tolist() == [0, *quotas.values()]
    assert np.ptp(table.sum(1)) <= 3 and table.min() >= 0
    expected = np.array([0, *quotas.values()]) / 8
    assert (np.abs(table - expected) <= 5 * np.sqrt(expected) + 1).all() and len(set(table[:, 1])) > 2


@pytest.mark.parametrize("chunk,overlap", [(50_000, 1_000), (300, 40)])
def test_encoding_equals_the_library_and_decodes(docs, rows, tokenizer_dir, chunk, overlap):
    path = bpe.ranks_path(tokenizer_dir)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = bpe.encode(docs, path, chunk=chunk, overlap=overlap).select("row.doc_id", "ids", bpe.decode_ids(F.col("ids"), path).alias("bytes")).collect()
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    for r in found:
        assert r.ids == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.bytes) == texts[r.doc_id].encode()
    sums = {r.doc_id: tuple(r[1:]) for r in bpe.round_trip(docs, path, chunk=chunk, overlap=overlap).collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert sums == {r.doc_id: (len(r.ids), digest(",".join(map(str, r.ids)).encode()), digest(texts[r.doc_id].encode())) for r in found}
    compared = bpe.encode_and_compare(docs, path, ["doc_id"], chunk, overlap).collect()
    assert {r.row.doc_id: (r.ids, r.restored) for r in compared} == {r.doc_id: (r.ids, True) for r in found}
    assert bpe.round_trip(docs.limit(0), path).count() == 0


def test_ids_are_handed_on_after_a_few_texts(tokenizer_dir):
    texts = [f"text {i}" for i in range(1_000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1_000)), pa.array(texts)], ["row", "text"])
    found = list(bpe._encode_batches([batch], bpe.ranks_path(tokenizer_dir), compare=True))
    assert max(map(len, found)) <= 200 and [i for b in found for i in b["row"].to_pylist()] == list(range(1_000))
    assert all(r["restored"] and r["ids"] for b in found for r in b["result"].to_pylist())


def test_token_files_hold_every_document_in_order(spark, docs, rows, tokenizer_dir, scratch):
    path = token_files.vocabulary_path(tokenizer_dir)
    files = token_files.write_token_files(docs, f"{scratch}/tokens", path)
    library, at = Tokenizer.from_file(path), 0
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(files, f"{scratch}/tokens").collect()}
    for i, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got.pop(i) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert not got
    one = files.first()
    file = token_files.TokenFile(f"{scratch}/tokens", one.file)
    assert len(file) == one.n_docs and file[0][-1] == 2


def test_elias_fano_returns_any_number():
    draw = np.random.default_rng(1)
    for values in ([], [0], [0, 0, 0], [10**12], np.sort(draw.integers(0, 10**9, 5000)), np.repeat(7, 2000), np.arange(3000) * 5):
        values = np.array(values, np.int64)
        data = EliasFano.of(values).to_bytes()
        code, size = EliasFano.from_bytes(memoryview(data))
        index = draw.permutation(len(values))
        assert size == len(data) and code.select(index).tolist() == values[index].tolist()
    assert len(EliasFano.of(np.sort(draw.integers(0, 10**9, 5000))).to_bytes()) < 5000 * 3


def test_unigram_scores_match_a_plain_count(docs, rows):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    got = {r.doc_id: r for r in text_likelihood.score_texts(docs, held_out).collect()}
    for i, (held, tokens, known, total, score) in plain.unigram([r[:2] for r in rows]).items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, tokens, known, total)
        assert r.base_score == pytest.approx(score, rel=1e-9) and np.isfinite(r.score)


@pytest.mark.parametrize("part", [2, 5, 9, 2_000])
def test_counts_do_not_depend_on_the_parts_of_long_texts(monkeypatch, part):
    """Against the sum over all paths of states, for every step and move."""
    draw = np.random.default_rng(6)
    model = Markov.from_counts(draw.random(2), draw.random((2, 2)), draw.random((2, 3)))
    texts = [draw.integers(0, 3, n) for n in (10, 1, 4, 9)]
    want = [np.zeros(2), np.zeros((2, 2)), np.zeros((2, 3))]
    for text in texts:
        paths = list(itertools.product(range(2), repeat=len(text)))
        chances = [model.first[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])]) * np.prod(model.emit[list(p), text]) for p in paths]
        for path, chance in zip(paths, np.array(chances) / sum(chances)):
            want[0][path[0]] += chance
            for a, b in zip(path, path[1:]):
                want[1][a, b] += chance
            for state, word in zip(path, text):
                want[2][state, word] += chance
    monkeypatch.setattr(markov, "PART", part)
    for got, expected in zip(expected_counts(model, texts), want):
        assert np.allclose(got, expected)


def test_scores_match_a_plain_computation(spark, docs, rows, empty, monkeypatch):
    """One state makes the score a plain sum over the words, with their class and frequency."""
    monkeypatch.setattr(text_likelihood, "STATES", 1)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    got = {r.doc_id: r for r in text_likelihood.score_texts(docs, held_out).collect()}
    want = plain.unigram([r[:2] for r in rows])
    assert {i: (r.held_out, r.n_tokens, r.n_known, r.train_tokens) for i, r in got.items()} == {i: w[:4] for i, w in want.items()}
    for i, r in got.items():
        assert r.base_score == pytest.approx(want[i][4])
        # Both models then differ only in how they smooth.
        assert r.score == pytest.approx(want[i][4], rel=0.02) or r.n_known < r.n_tokens
    assert text_likelihood.score_texts(empty, held_out).count() == 0
    several = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, None), (4, "a")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in text_likelihood.score_texts(several, held_out).collect()) == [1, 2, 3, 3]


def test_a_round_of_fitting_takes_no_job_for_each_partition(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "SAMPLES", (1,))
    codes = [(np.array(words, "<u2").tobytes(), False) for words in ([1, 2, 3], [2, 2], [3, 1, 1, 2])]
    read = spark.createDataFrame(codes, "classes binary, held_out boolean")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.sparkContext.setJobGroup("one-round", "")
    try:
        # Any gain counts as settled from the second round on.
        text_likelihood.fit_markov(read, np.ones(text_likelihood.CLASSES + 1), settled=1e9)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one-round")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 0 < len(jobs) < 10


def test_latent_states_predict_unseen_texts_better(spark, data_dir):
    scores = text_likelihood.text_likelihood_from_tables(spark, f"{data_dir}/sf0.01").where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert scores[0] > 0.98 * scores[1]


def test_latent_states_are_fitted_to_all_texts(spark):
    draw = np.random.default_rng(3)
    texts = [np.cumsum(draw.integers(1, 4, 5000 if i % 20 == 0 else 60)) % 12 + 12 * (i % 20 == 0) for i in range(400)]
    read = spark.createDataFrame([(i, False, bytearray(t.astype("<u2").tobytes())) for i, t in enumerate(texts)], "doc_id long, held_out boolean, classes binary")
    sequences = [np.r_[t, text_likelihood.CLASSES] for t in texts]
    model = text_likelihood.fit_markov(read, np.bincount(np.concatenate(sequences)).astype(float))
    further = Markov.from_counts(*expected_counts(model, sequences))
    now, then = (log10_likelihoods(m, sequences).sum() for m in (model, further))
    assert then - now < 2e-4 * abs(now)


def test_forward_recursion_sums_over_all_state_paths():
    draw = np.random.default_rng(2)
    model = Markov.from_counts(draw.random(3), draw.random((3, 3)), draw.random((3, 5)))
    texts = [draw.integers(0, 5, n) for n in (1, 6, 3, 6)]
    for text, got in zip(texts, log10_likelihoods(model, texts)):
        paths = itertools.product(range(3), repeat=len(text))
        total = sum(model.first[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])]) * np.prod(model.emit[list(p), text]) for p in paths)
        assert got == pytest.approx(np.log10(total))
    first, move, emit = expected_counts(model, texts)
    assert [first.sum(), move.sum(), emit.sum()] == pytest.approx([4, 12, 16])
    assert log10_likelihoods(Markov.from_counts(first, move, emit, 1e-9), texts).sum() > log10_likelihoods(model, texts).sum()


def test_query_checksums(spark, data_dir, tokenizer_dir):
    found = bpe.bpe_round_trip_from_tables(spark, f"{data_dir}/sf0.001").collect()
    texts = dict(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect())
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in found)


def test_words_encoded_together_keep_their_own_ids(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 6)
    encoder = token_files.WordEncoder(token_files.vocabulary_path(tokenizer_dir))
    words = ["a", "don't", "x,y.z", "été", "\u00a0b", "line\nbreak", "<s>", "Ġ", "日本語"]
    texts = [" ".join(words[i:] + words[:j]) for i in range(9) for j in range(9)] + ["", "a  b", " a", "a\n", "\n", "a\tb c", "a b"]
    alone = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for size in (1, 5, len(texts)):
        parts = [encoder.encode(pa.array(texts[i : i + size])) for i in range(0, len(texts), size)]
        assert [ids.tolist() for part in parts for ids in part] == alone
    assert encoder.encode(pa.array([], pa.string())) == []


def test_large_corpora_get_more_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 200)
    docs = spark.range(900).selectExpr("id as doc_id", "repeat('word ', 10) as text", "if(id % 3 = 0, 'b', 'a') as source")
    shards = defaultdict(int)
    for r in mixing.mix(docs).collect():
        for draw in r.draws:
            shards[draw.shard] += draw.words
    assert sum(shards.values()) == 13_500 and len(shards) > 60 and max(shards.values()) < 500
