"""Finds licence notices in whole texts with a suffix automaton of the notices' words."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.license_templates import DECIDING, NOTICES, PHRASES
from innsight.sources import tables

#: Words that a match needs before it counts as part of a notice.
MIN_MATCH = 4
#: Words of other text allowed between two parts of one notice.
MAX_GAP = 8
#: Share of a notice's words that must be found for its label.
MIN_COVERED = 0.8

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into blanks.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

RESULT = "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,labels:array<string>,score:double>"


@dataclass
class Automaton:
    """Suffix automaton of several word sequences.

    ``ends[state]`` lists (sequence, index of its word) for every place where the
    state's words end.
    """

    sequences: list[list[bytes]]
    next: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    ends: list[list[tuple[int, int]]] = field(default_factory=lambda: [[]])

    def __post_init__(self):
        for number, sequence in enumerate(self.sequences):
            state = 0
            for index, word in enumerate(sequence):
                state = self._extend(state, word)
                self.ends[state].append((number, index))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            if self.link[state] > 0:
                self.ends[self.link[state]].extend(self.ends[state])

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, origin: int, word: bytes) -> int:
        """The state that holds exactly ``origin``'s longest words and ``word``."""
        target = self.next[origin][word]
        if self.length[target] == self.length[origin] + 1:
            return target
        copy = self._state(self.length[origin] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while origin >= 0 and self.next[origin].get(word) == target:
            self.next[origin][word] = copy
            origin = self.link[origin]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[bytes]):
        """Matching statistics: (index, state, length) of the longest match that
        ends at each word, where there is one."""
        state = size = 0
        start, following = self.next[0], self.next
        for index, word in enumerate(words):
            if not state and word not in start:
                continue
            while state and word not in following[state]:
                state = self.link[state]
                size = self.length[state]
            if word in following[state]:
                state = following[state][word]
                size += 1
                yield index, state, size


class Chain(NamedTuple):
    """Parts of a notice found one after the other in a text.

    It runs from word ``begin`` to ``end`` of the text, and from ``first`` to
    ``reached`` of the notice, both inclusive, and covers so many words of it.
    """

    begin: int
    first: int
    end: int
    reached: int
    covered: int


class LicenceScanner:
    """Scans texts for the phrases and notices of each label."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES, deciding: dict[str, list[str]] = DECIDING):
        listed = [(label, text) for label, text in phrases.items()] + [(label, text) for label, texts in notices.items() for text in texts]
        self.phrases = len(phrases)
        self.labels = [label for label, _ in listed]
        self.sequences = [text.encode().split() for _, text in listed]
        self.deciding = {label: [re.compile(f" {p} ".encode()) for p in patterns] for label, patterns in deciding.items()}
        self.automaton = Automaton(self.sequences)
        #: For each state, the phrases that end wherever its longest words end.
        self.phrase_ends: list[list[int]] = [[] for _ in self.automaton.next]
        for phrase in range(self.phrases):
            state = 0
            for word in self.sequences[phrase]:
                state = self.automaton.next[state][word]
            self.phrase_ends[state].append(phrase)
        for state in sorted(range(1, len(self.phrase_ends)), key=self.automaton.length.__getitem__):
            self.phrase_ends[state] += self.phrase_ends[self.automaton.link[state]]

    def _decided(self, words: list[bytes], chain: Chain, notice: int) -> bool:
        """Whether the text holds the notice's deciding words where the notice stands.

        Words of the notice before and after the chain may be too few for a match,
        so as many words of the text are searched there too.
        """
        begin, end = chain.begin - chain.first, chain.end + len(self.sequences[notice]) - chain.reached
        place = b" " + b" ".join(words[max(0, begin) : end]) + b" "
        return all(pattern.search(place) for pattern in self.deciding.get(self.labels[notice], []))

    def _standing(self, words: list[bytes], chains: list[tuple[int, Chain]]) -> list[tuple[str, int, int, float]]:
        """Label, first word, end and covered share of each notice; the best where several overlap."""
        spans = []
        for notice, chain in chains:
            share = chain.covered / len(self.sequences[notice])
            if share >= MIN_COVERED and self._decided(words, chain, notice):
                spans.append((-share, -chain.covered, chain.begin, chain.end + 1, self.labels[notice]))
        kept: list[tuple[str, int, int, float]] = []
        for share, _, begin, end, label in sorted(spans):
            if all(end <= b or e <= begin for _, b, e, _ in kept):
                kept.append((label, begin, end, min(1.0, -share)))
        return sorted(kept, key=lambda span: span[1])

    def scan(self, text: bytes) -> tuple:
        words = text.translate(_TO_WORDS).split()
        places: list[tuple[int, int]] = []
        chains: dict[int, Chain] = {}
        ended: list[tuple[int, Chain]] = []
        best = [0.0] * len(self.sequences)

        def close(match):
            """Add a longest match to the chains of the notices that hold it."""
            index, state, size = match
            if size < MIN_MATCH:
                return
            for notice, end in self.automaton.ends[state]:
                begin, first = index - size + 1, end - size + 1
                chain = chains.get(notice)
                if chain is None or begin - chain.end - 1 > MAX_GAP or end <= chain.reached:
                    if chain and chain.covered >= MIN_COVERED * len(self.sequences[notice]):
                        ended.append((notice, chain))
                    chain = Chain(begin, first, begin - 1, -1, 0)
                new = size - max(0, chain.reached - first + 1, chain.end - begin + 1)
                if new > 0:
                    chain = chains[notice] = Chain(chain.begin, chain.first, index, end, chain.covered + new)
                    best[notice] = max(best[notice], chain.covered / len(self.sequences[notice]))

        previous = None
        for match in self.automaton.matches(words):
            index, state, size = match
            for phrase in self.phrase_ends[state]:
                need = len(self.sequences[phrase])
                if size >= need:
                    places.append((index - need + 1, phrase))
            if previous and (index != previous[0] + 1 or size != previous[2] + 1):
                close(previous)
            previous = match
        if previous:
            close(previous)
        for _, phrase in places:
            best[phrase] = 1.0
        base = sorted({self.labels[p] for _, p in places})
        found = sorted({label for label, *_ in self._standing(words, ended + list(chains.items()))} | set(base))
        starts = [start for start, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), base, found, min(1.0, max(best))


def licences(text: Column, scanner: LicenceScanner | None = None) -> Column:
    """Struct column with a text's licence phrases and labels.

    ``n_base`` counts every place of a phrase, ``first_word`` and ``last_word`` are
    the smallest and largest word numbers where one starts (null without any), and
    ``score`` is the largest covered share of a notice. Null counts as empty.
    """
    scanner = scanner or LicenceScanner()
    kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(texts: pa.Array) -> pa.Array:
        rows = [scanner.scan(t) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return F.arrow_udf(scan, RESULT)(F.coalesce(text, F.lit("")))


def licence_notices_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    found = tables.load(spark, folder, "documents").select("doc_id", licences(F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
