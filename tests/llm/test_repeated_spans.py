"""Passages that stand earlier in the corpus, against a search of every string."""

import hashlib
import random

import pytest

from innsight.llm import repeated_spans
from innsight.llm.run_index import RunIndex


def plain_cut(rows, length=100):
    """{doc_id: (bytes, removed, spans, checksum)} with a set of all strings seen so far."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            string = text[at : at + length]
            if string in seen:
                gone[at : at + length] = b"x" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        found[doc_id] = len(text), len(text) - len(kept), len([s for s in bytes(gone).split(b"\0") if s]), hashlib.sha256(kept).hexdigest()
    return found


def made_up_texts():
    draw = random.Random(4)
    letters = ["a", "b", "é", "漢", "\0", " "]
    passages = ["".join(draw.choices(letters, k=k)) for k in (40, 90, 100, 101, 130, 400, 700)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 3000, "x" * 5000, passages[5], passages[5]]
    texts += ["".join(draw.choice(passages)[draw.choice((0, 0, 1, 30)) :] + "".join(draw.choices(letters, k=draw.choice((0, 3, 200)))) for _ in range(draw.randint(1, 5))) for _ in range(60)]
    return list(enumerate(texts))


@pytest.mark.parametrize("crowded", [2_000, 2])
def test_cut_texts_match_a_plain_search(spark, monkeypatch, crowded):
    """Also where keys are crowded, texts are hashed in parts, and batches are small."""
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    monkeypatch.setattr(repeated_spans, "HASHED_AT_ONCE", 3_000)
    monkeypatch.setattr(repeated_spans, "INDEXED_AT_ONCE", 3_000)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "'v' as version", "2 as key", "3 as at").repartition(7)
    got = {r[0]: tuple(r[1:]) for r in repeated_spans.cut_repeats(docs).collect()}
    assert got == plain_cut(rows)


def test_texts_around_a_common_phrase_are_not_compared_string_by_string(spark, monkeypatch):
    """Made-up texts that share a phrase of 60 letters, and two that share more."""
    monkeypatch.setattr(repeated_spans, "CROWDED", 2)
    draw, compared = random.Random(2), []
    noise = lambda: "".join(draw.choices("abcdefgh", k=150))
    phrase = noise()[:60]
    rows = [(i, noise() + phrase + noise()) for i in range(50)]
    rows += [(50, noise() + rows[7][1][100:230] + noise())]
    resolve = repeated_spans._resolve_crowded
    monkeypatch.setattr(repeated_spans, "_resolve_crowded", lambda *a: compared.append(resolve(*a)) or compared[-1])
    got = {r[0]: tuple(r[1:]) for r in repeated_spans.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain_cut(rows) and got[50][1] >= 130
    assert compared[0][1].count() <= 10


def test_rows_without_an_id_come_last_and_equal_rows_are_one(spark):
    text = "a long passage that stands in several places, with enough letters to count as repeated when it does so again."
    rows = [(None, text), (5, text), (5, text), (9, text)]
    got = repeated_spans.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 99, r.n_removed) for r in got) == [(5, 0), (5, 0), (9, len(text)), (99, len(text))]
    assert repeated_spans.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_run_index_finds_repeats_of_any_length():
    draw = random.Random(1)
    for _ in range(200):
        length = draw.choice((1, 2, 3, 5))
        strings = [bytes(draw.choices([0, 97, 98, 255][: draw.randint(1, 4)], k=draw.randint(0, 14))) for _ in range(draw.randint(1, 6))]
        seen, want = set(), []
        for string in strings:
            for at in range(len(string) + 1):
                part = string[at : at + length]
                want.append(len(part) == length and part in seen)
                seen.add(part)
        assert RunIndex.build(strings).repeated(length).tolist() == want
