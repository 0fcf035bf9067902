"""Leaks are found exactly where a slow scan over all windows finds them."""

from collections import Counter

import numpy as np

from gaugeflow.llm.decontaminate import benchmark_leaks, without_leaks


def brute(documents, items, width=5, least=0.8):
    def runs(words):
        return [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
    out = {}
    for d, t in documents:
        own = runs((t or "").lower().split())
        for i, item in items:
            want = runs((item or "").lower().split())
            n, counts = len(want), Counter(want)
            size = min(n, len(own))  # A shorter document is compared as a whole.
            for s in range(len(own) - size + 1) if size else ():
                both = (Counter(own[s:s + size]) & counts).total()
                if both / (size + n - both) >= least:
                    out[d, i] = max(out.get((d, i), 0), both / (size + n - both))
    return out


def test_same_as_brute_force(spark):
    rng = np.random.default_rng(5)

    def words(n):
        return [f"w{x}" for x in rng.integers(0, 300, n)]

    items = [(i, " ".join(words(20 + 3 * i))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "too short"), (23, "a a a a a a a a a a a a")]
    documents = [(-1, None), (-2, ""), (-3, "too short"), (-4, "a " * 9000), (-5, "b a a a a a a a a b")]
    for d in range(60):
        item = items[d % 20][1].split()
        if d % 3 == 1:
            item[len(item) // 2] = "changed"
        if d % 3 == 2:
            item = item[:-2]
        documents.append((d, " ".join([*words(d * 5), *item, *words(40)]).title()))
    documents.append((100, " ".join(words(5000))))
    for i, item in items[:20]:
        documents += [(200 + i, item.rsplit(" ", 1 + i % 2)[0]), (300 + i, item.split(" ", 9)[-1])]
    table = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = brute(documents, items)
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks(table, benchmark).collect()}
    assert got == want and len(want) > 40 and {(200 + i, i) for i in range(20)} <= set(want)
    kept = {r.doc_id for r in without_leaks(table, benchmark).collect()}
    assert kept == {d for d, _ in documents} - {d for d, _ in want}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(documents, items).count() == 0
    assert without_leaks(documents, items).count() == 1
    assert benchmark_leaks(documents.limit(0), items).count() == 0
