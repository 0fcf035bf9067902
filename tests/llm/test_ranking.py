"""Ranked search against scores of all documents, term by term."""

import math
import os
import re
from collections import Counter

from gaugeflow.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(documents, items, k):
    counted = [(d, Counter(terms(x))) for d, x in documents if d is not None]
    n_texts, n_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for d, c in counted:
            size = 75 + 25 * sum(c.values()) * n_texts // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * size)) for t in terms(text) if c[t])
            if score:
                scored.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def ranked(spark, documents, items, k):
    documents = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, item int")
    items = spark.createDataFrame(items, "item_id string, text string")
    return sorted(map(tuple, ranking.ranked_documents(documents, items, k).collect()), key=str)


def test_same_as_brute_force(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(ranking, "GRID", 30)
    monkeypatch.setattr(ranking, "ITEMS", 15)
    documents, items = ([tuple(r) for r in spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet"))
                         .select(i, "text").collect()]
                        for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    documents += [(9000, "x " * 300_000 + items[0][1]), (9001, "İstanbul ÉTÉ été Été x1"),
                  (9002, "tie"), (9003, "Tie!"), (9004, "tie"), (None, "tie")]
    items = [(str(i), x) for i, x in items] + [("a", "tie TIE été"), ("b", None), ("c", "?"), ("a", "x")]
    assert ranked(spark, documents, items, 7) == brute(documents, items, 7)


def test_odd_tables(spark):
    assert ranked(spark, [], [("a", "x")], 3) == []
    assert ranked(spark, [(1, "x")], [], 3) == []
    assert ranked(spark, [(1, None), (2, "")], [("a", "x")], 3) == []
    rows = [(1, "x"), (1, "x"), (2, "y z"), (3, "w")]
    assert ranked(spark, rows, [("a", "x z")], 3) == brute(rows, [("a", "x z")], 3)
