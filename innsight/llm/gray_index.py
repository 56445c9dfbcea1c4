"""Finds links between bit patterns with a hierarchical index in Gray order."""

from __future__ import annotations

import numpy as np

#: Children of a node of the index.
FAN = 8
#: About how many comparisons are held in memory at once.
AT_ONCE = 1 << 21


def _levels(bucket: np.ndarray, codes: np.ndarray) -> list[dict]:
    """Nodes from the leaves up to one root for each bucket.

    A node stores the bits all its codes share (``mask``), their values, the range
    of its leaves and its children.
    """
    position = np.arange(len(codes))
    level = {"all": codes, "any": codes, "first": position, "end": position + 1, "bucket": bucket}
    levels = [level]
    while len(level["all"]) > 1 and (level["bucket"][1:] == level["bucket"][:-1]).any():
        new = np.r_[True, level["bucket"][1:] != level["bucket"][:-1]]
        position = np.arange(len(new))
        within = position - np.maximum.accumulate(np.where(new, position, 0))
        starts = np.flatnonzero(within % FAN == 0)
        ends = np.r_[starts[1:], len(new)]
        level = {
            "all": np.bitwise_and.reduceat(level["all"], starts),
            "any": np.bitwise_or.reduceat(level["any"], starts),
            "first": level["first"][starts],
            "end": level["end"][ends - 1],
            "bucket": level["bucket"][starts],
            "child": starts,
            "children": ends - starts,
        }
        levels.append(level)
    for level in levels:
        level["mask"] = ~(level["all"] ^ level["any"])
    return levels


def _expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and number of every item of the ranges (start, start + count)."""
    owner = np.repeat(np.arange(len(starts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]


def near_codes(bucket: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (index, index) that connect all codes of a bucket at most ``distance`` bits apart.

    ``bucket`` is sorted, and each bucket's codes (unsigned 64-bit) are in Gray
    order, so neighbours share most bits. A search starts at the bucket's root and
    adds up differences in the bits that each node's codes newly share. A node with
    more than ``distance`` is dropped with all below it. One whose codes all must
    be near is taken whole, with links from code to code instead of every pair.
    """
    levels = _levels(bucket, codes)
    root = levels[-1]
    roots = np.searchsorted(root["bucket"], bucket)
    whole = np.zeros(len(codes) + 1, np.int64)
    left, right = [], []
    largest = int((root["end"] - root["first"]).max(initial=1))
    block = max(1, AT_ONCE // largest)
    for begin in range(0, len(codes), block):
        query = np.arange(begin, min(begin + block, len(codes)))
        node, seen, apart = roots[query], np.zeros(len(query), np.uint64), np.zeros(len(query), np.int64)
        for level in reversed(levels):
            mask = level["mask"][node]
            apart = apart + np.bitwise_count((codes[query] ^ level["all"][node]) & mask & ~seen)
            live = (apart <= distance) & (level["end"][node] > query + 1)
            query, node, seen, apart = query[live], node[live], mask[live], apart[live]
            near = apart + np.bitwise_count(~seen) <= distance
            first, end = level["first"][node[near]], level["end"][node[near]]
            left.append(query[near])
            right.append(first)
            np.add.at(whole, first, 1)
            np.add.at(whole, end - 1, -1)
            query, node, seen, apart = query[~near], node[~near], seen[~near], apart[~near]
            if "child" not in level:
                break
            owner, node = _expand(level["child"][node], level["children"][node])
            query, seen, apart = query[owner], seen[owner], apart[owner]
    chained = np.flatnonzero(np.cumsum(whole)[:-1] > 0)
    return np.concatenate([*left, chained]), np.concatenate([*right, chained + 1])


def roots_of(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index connected to each of ``count`` items through the links."""
    root = np.arange(count)
    while len(left):
        a, b = root[left], root[right]
        live = a != b
        left, right, a, b = left[live], right[live], a[live], b[live]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (further := root[root]).tolist() != root.tolist():
            root = further
    return root
