"""The audit of text filters, against removing documents one by one in every order."""

import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from innsight.llm import filter_audit
from tests.llm import plain


def plain_audit(rows, labels):
    """{(part, order, step): (kept, removed, redundant, unique, good, toxic, shapley)}"""
    failed, seen = {}, defaultdict(set)
    for doc_id, text, _ in rows:
        seen[text or ""].add(doc_id)
    for doc_id, text, lang in rows:
        text, found = text or "", plain.words(text)
        fails = {
            "A": len(found) < 100,
            "B": 100 * len(set(found)) < 80 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id > min(seen[text]),
        }
        failed[doc_id] = lang or "", {f for f, failing in fails.items() if failing}
    result = {}
    for part in {lang for lang, _ in failed.values()}:
        removed_by = defaultdict(int)
        for order in permutations("ABCDE"):
            left = {i: fails for i, (lang, fails) in failed.items() if lang == part}
            gone = {}
            for step, name in enumerate(order, 1):
                now = {i for i, fails in left.items() if name in fails}
                late = sum(name in fails for fails in gone.values())
                gone |= {i: left.pop(i) for i in now}
                removed_by[name] += len(now)
                alone = sum(lang == part and fails == {name} for lang, fails in failed.values())
                marks = [labels.get(i, (0, 0)) for i in now]
                result[part, "".join(order), step] = [len(left), len(now), late, alone, sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)]
        for (p, order, step), row in result.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in result.items()}


def test_audit_matches_removing_documents_one_by_one(spark, rows):
    more = [(200 + i, t, None) for i, t in enumerate(["LOUD WORDS " * 60, "a|b " * 200, "a|b " * 200, " ".join(f"w{i}" for i in range(150))])]
    rows = [(i, text, source and "de") for i, text, source in rows] + more
    labels = {i: ((i % 3) % 2, (i % 5) // 4) for i in range(0, 200, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as page", "2 as mask", "3 as part").repartition(4)
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1), (3, None, None), (2, *labels[2])], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_audit(docs, marks).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")) for r in found}
    assert len(found) == len(got) and got == plain_audit(rows, labels)


def test_the_sketch_only_clears_texts_that_occur_once(spark):
    texts = spark.range(3000).select("id", F.xxhash64(F.when(F.col("id") < 100, F.col("id") % 7).otherwise(F.col("id"))).alias("print"))
    left = {r.id for r in filter_audit.possible_copies(texts, pages=2).collect()}
    assert set(range(100)) <= left and len(left) < 300


def test_rows_without_ids_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "same", "x"), (None, "same", "x"), (1, "same", "x"), (1, "same", "x")], schema)
    copies = filter_audit.filter_audit(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (copies.removed, copies.kept) == (2, 2)
    assert filter_audit.filter_audit(docs.limit(0), labels).count() == 0
