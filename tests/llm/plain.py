"""The operators' results computed plainly, one text at a time, to compare with."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

BLANK = " \t\n\v\f\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def secrets(text):
    text, spans = text or "", []
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, group, least) in enumerate((("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))):
        spans += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def entropy(text):
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return [(doc_id, max(g := groups[text or ""]), len(g), doc_id == max(g), hashlib.sha256((text or "").encode()).hexdigest()) for doc_id, text in rows]


def unigram(rows):
    held = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows}
    counts = Counter(w for doc_id, text in rows if not held[doc_id] for w in [*words(lower(text)), None])
    total = sum(counts.values())
    result = {}
    for doc_id, text in rows:
        tokens = [*words(lower(text)), None]
        score = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        result[doc_id] = (held[doc_id], len(tokens), sum(w in counts for w in tokens), total, score)
    return result


def targets(sizes):
    """Water filling by repeated resharing: {source: words to take}."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * share for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return target


def licences(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    places = [(i, label) for label, p in phrases.items() for i in range(len(found)) if found[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def fingerprint(text):
    tokens = words(lower(text))
    shingles = [" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, bits=4):
    """{doc_id: smallest doc_id reachable} by comparing all pairs."""
    found = dict.fromkeys(prints)
    for start in sorted(prints):
        if found[start] is None:
            found[start], open_ = start, [start]
            while open_:
                one = open_.pop()
                for other in prints:
                    if found[other] is None and (prints[one] ^ prints[other]).bit_count() <= bits:
                        found[other] = start
                        open_.append(other)
    return found


def rules(text):
    text = text or ""
    tokens, lines = words(text), [line for line in text.split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    return len(tokens), sum(map(len, tokens)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed
