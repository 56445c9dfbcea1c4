"""Run-length index of short strings: a Burrows-Wheeler transform kept as runs with sampled ends.

Neighbouring suffixes that follow the same letter stay neighbours when that letter is
put before them. So the index needs a sample only where a run of equal letters begins:
the place of that suffix, the place of the one above it, where the run before ends, and
the length they share. All other places follow by streaming over the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits for a place in the text and for a rank; three such numbers are sorted as one.
_BITS = 21
#: Letters of all strings together, with one end for each, that an index can hold.
MOST_LETTERS = (1 << _BITS) - 2


def _ahead(values: np.ndarray, step: int) -> np.ndarray:
    """The value ``step`` places further on, 0 beyond the end."""
    return np.r_[values[step:], np.zeros(min(step, len(values)), values.dtype)]


def _suffix_order(letters: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Places in the order of the strings' suffixes; equal suffixes in order of place.

    ``left`` counts the letters from each place to the end of its string. Ranks by the
    first letters are doubled until they cover the longest string.
    """
    places = np.arange(len(letters), dtype=np.uint64)
    key = np.zeros(len(letters), np.uint64)
    for step in range(4):
        key = key << np.uint64(9) | np.where(left > step, _ahead(letters, step), 0)
    width = 4
    while True:
        rows = np.sort(key << np.uint64(_BITS) | places)
        order = (rows & np.uint64((1 << _BITS) - 1)).astype(np.int64)
        if width > left.max(initial=0):
            return order
        rows >>= np.uint64(_BITS)
        rank = np.empty(len(letters), np.uint64)
        rank[order] = np.r_[1, 1 + np.cumsum(rows[1:] != rows[:-1])]
        key = rank << np.uint64(_BITS) | np.where(left > width, _ahead(rank, width), 0)
        width *= 2


def _shared(letters: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Number of letters, ``most`` at the most, that the texts from ``a`` and ``b`` share."""
    words = np.r_[letters, np.zeros(8, letters.dtype)].astype(np.uint64)
    for step in (1, 2, 4):  # eight letters in one number, the ends apart by ``most``
        words = (words[:-step] & np.uint64((1 << 8 * step) - 1)) << np.uint64(8 * step) | words[step:] & np.uint64((1 << 8 * step) - 1)
    shared, open_ = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
    while len(open_):
        at = shared[open_]
        differ = words[a[open_] + at] ^ words[b[open_] + at]
        shared[open_] += sum((differ < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(8))
        open_ = open_[(differ == 0) & (shared[open_] < most[open_])]
    return np.minimum(shared, most)


@dataclass(frozen=True)
class RunIndex:
    """One sample for each run: its first suffix, the one above it, and what they share."""

    begins: np.ndarray
    above: np.ndarray
    shared: np.ndarray
    left: np.ndarray

    @classmethod
    def build(cls, strings: list[bytes]) -> RunIndex:
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
        ends = np.cumsum(lengths + 1)
        left = np.repeat(ends - 1, lengths + 1) - np.arange(len(text))
        letters = np.where(left > 0, text.astype(np.uint64) + 1, 0)
        order = _suffix_order(letters, left)
        before = letters[order - 1]  # 0 where a string begins; such suffixes are runs of their own
        heads = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (before[1:] == 0)])
        begins, above = order[heads], order[heads - 1]
        shared = _shared(text, begins, above, np.where(heads > 0, np.minimum(left[begins], left[above]), 0))
        return cls(begins, above, shared, left)

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """For each place of the text, the longest match with the suffix above, and its place."""
        places = np.arange(len(self.left))
        sample = np.zeros(len(places), np.int64)
        sample[self.begins] = np.arange(len(self.begins))
        seen = np.zeros(len(places), np.int64)
        seen[self.begins] = self.begins
        seen = np.maximum.accumulate(seen)
        sample, gone = sample[seen], places - seen
        return self.shared[sample] - gone, self.above[sample] + gone

    def repeated(self, length: int) -> np.ndarray:
        """Whether the ``length`` letters from each place also begin at an earlier place."""
        match, other = self.matches()
        root = np.where(match >= length, other, np.arange(len(match)))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
        whole = np.flatnonzero(self.left >= length)
        first = np.full(len(root), len(root))
        np.minimum.at(first, root[whole], whole)
        found = np.zeros(len(root), bool)
        found[whole] = first[root[whole]] < whole
        return found
