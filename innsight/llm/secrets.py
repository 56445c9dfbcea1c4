"""Finds credentials in texts: known shapes by pattern, others by the entropy of
a sliding window. Built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources import tables

#: Kinds of credentials with a known shape: pattern, group that holds the value, its least length.
SHAPES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

WINDOW = 20
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"
#: Character classes searched by entropy: the characters, what a candidate must
#: match, and the least bits a character that mark a random string.
CLASSES = {
    "hex_entropy": ("0123456789abcdefABCDEF", r"^(?=[^a-fA-F]*[a-fA-F])(?=[^0-9]*[0-9])", 3.0),
    "base64_entropy": (_LETTERS + _DIGITS + "+/_-", r"^(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])(?=[^0-9]*[0-9])", 3.7),
}
#: Classes for whole runs of letters and digits. Long words and names of one case
#: stay below 3.6 bits, those of mixed case below 3.8.
WORD_CLASSES = {
    "one_case_entropy": (_LETTERS + _DIGITS, r"^(?=[^0-9]*[0-9])(?=[0-9]*[A-Za-z])(?:[a-z0-9]+|[A-Z0-9]+)$", 3.4),
    "letters_entropy": (_LETTERS, r"^(?:[a-z]+|[A-Z]+)$", 3.6),
    "mixed_letters_entropy": (_LETTERS, r"^(?=[A-Z]*[a-z])(?=[a-z]*[A-Z])[A-Za-z]+$", 3.8),
}
#: High-entropy strings that are no secrets: placeholders, a key known from manuals, alphabets and counting.
ALLOWED = "(?i)" + "|".join(
    ["example", "sample", "placeholder", "changeme", "dummy", "lorem", "wJalrXUtnFEMI.K7MDENG.bPxRfiCY"]
    + [_LETTERS[i : i + 8] for i in range(19)]
    + [(_DIGITS * 2)[i : i + 8] for i in range(10)]
)

_SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def _matches(text: Column, pattern: str, group: int, rank: int, kind: str, keep) -> Column:
    """Spans of all matches of a pattern whose captured value passes ``keep``.

    The text between the matches tells where each one starts. Texts without a
    match skip that work.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["0"])
        end = start + F.coalesce(F.length(part["1"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(
            end.alias("at"),
            F.when(part["1"].isNotNull() & keep(part["2"]), F.concat(state["found"], F.array(span).cast(_SPAN))).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda state: state["found"])).otherwise(F.array().cast(_SPAN))


def window_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of a string.

    The window slides one character at a time. Each step changes two counts and
    the sum of count * log2(count) they enter, never recounting the window.
    Strings shorter than the window have entropy zero.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(0), window), codes), 1, F.greatest(F.length(value), F.lit(1)))
    steps = F.zip_with(codes, leaving, lambda new, old: F.struct(new.alias("new"), old.alias("old")))

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def change(count: Column, by: int) -> Column:
        return F.coalesce(weight(count + by) - weight(count), F.lit(0.0))

    def slide(state: Column, step: Column) -> Column:
        counts = F.transform(state["counts"], lambda n, i: n + (i + 1 == step["new"]).cast("int") - (i + 1 == step["old"]).cast("int"))
        total = state["total"] + F.when(step["new"] == step["old"], 0.0).otherwise(
            change(F.get(state["counts"], step["new"] - 1), 1) + change(F.get(state["counts"], step["old"] - 1), -1)
        )
        seen = state["seen"] + 1
        return F.struct(
            counts.alias("counts"),
            total.alias("total"),
            seen.alias("seen"),
            F.when((seen >= window) & (total < state["least"]), total).otherwise(state["least"]).alias("least"),
        )

    most = window * F.log2(F.lit(float(window)))
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("seen"), most.alias("least"))
    return F.aggregate(steps, start, slide, lambda state: (most - state["least"]) / window)


def _by_entropy(text: Column, rank: int, kind: str) -> Column:
    """Runs of a class with a random window that no allow-list entry touches."""
    alphabet, needed, least = (CLASSES | WORD_CLASSES)[kind]
    if kind in CLASSES:
        pattern = "[" + alphabet.replace("-", r"\-") + "]{" + str(WINDOW) + ",}"
    else:
        pattern = "(?<![A-Za-z0-9])[A-Za-z0-9]{" + str(WINDOW) + ",}+"

    def is_random(part: Column) -> Column:
        # So many bits need as many different characters, which are counted faster.
        varied = F.size(F.array_distinct(F.split(part, ""))) >= 2**least
        return F.when((F.length(part) >= WINDOW) & part.rlike(needed) & varied, window_entropy(part, alphabet) >= least).otherwise(False)

    return _matches(text, pattern, 0, rank, kind, lambda value: F.exists(F.split(value, ALLOWED, -1), is_random))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of likely secrets in each whole text.

    Returns doc_id and two arrays of (start, rank, end, kind) in code points, end
    exclusive: ``shaped`` for credentials of known shape, and ``random`` for
    strings of high entropy outside them, apart from what the allow-list covers. A null
    or empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    shaped = [_matches(text, pattern, group, rank, kind, lambda value, least=least: F.length(value) >= least) for rank, (kind, (pattern, group, least)) in enumerate(SHAPES.items())]
    random = [_by_entropy(text, len(SHAPES) + i, kind) for i, kind in enumerate([*CLASSES, *WORD_CLASSES])]
    found = docs.select("doc_id", *[c.alias(kind) for c, kind in zip(shaped + random, [*SHAPES, *CLASSES, *WORD_CLASSES])])
    found = found.select("*", F.concat(*SHAPES).alias("shaped"))
    wide = F.concat(*CLASSES)
    further = F.filter(F.concat(*WORD_CLASSES), lambda s: ~F.exists(wide, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    outside = F.filter(F.concat(wide, further), lambda s: ~F.exists("shaped", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.select("doc_id", "shaped", outside.alias("random"))


def secret_spans_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = find_secrets(tables.load(spark, folder, "documents"))
    kinds = F.transform("shaped", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in SHAPES],
        F.sha2(_written(F.col("shaped")), 256).alias("base_sha256"),
        _written(F.concat("shaped", "random")).alias("spans"),
    )
