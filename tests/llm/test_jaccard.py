"""Near duplicates against a brute-force join, over sizes on both sides of the boundary."""

import numpy as np
import pytest

from gaugeflow.llm import jaccard
from gaugeflow.llm.jaccard import SMALL, near_duplicates


def brute(rows):
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def documents():
    rng = np.random.default_rng(7)
    passage = [f"p{k}" for k in range(20)]
    rows = [(-1, None), (-2, ""), (-3, " \n"), (-4, "one two"), (-5, "One TWO"), (-6, "one two three"),
            (-7, "a " * 5000), (-8, "a " * 7000), (-9, "É t é a b"), (-10, "é t é a b")]
    for size in [*range(4, 30), 40, 60, 90, 140, 300, 900]:
        base = [f"w{x}" for x in rng.integers(0, 100_000, size)]
        for copy in range(7):
            words = list(base)
            for _ in range(copy // 2 * max(1, size // 60)):
                at = int(rng.integers(0, len(words)))
                if rng.random() < 0.5:
                    words[at] = "changed"
                else:
                    del words[at:at + 1]
            words = words + [f"x{copy}"] * (copy % 2)
            rows.append((len(rows), " ".join(passage + words if size > 50 and copy > 3 else words)))
    hub = [f"h{x}" for x in range(150)]
    for k in range(60):  # Many copies, each changed elsewhere, some like the first and some not.
        words = list(hub)
        for at in rng.integers(0, 150, 1 + k % 5):
            words[at] = f"y{k}"
        rows.append((len(rows), " ".join(words)))
    return rows


@pytest.mark.parametrize("block,hot", [(jaccard.BLOCK_SHINGLES, jaccard.HOT), (1000, 1)])
def test_same_as_brute_force(spark, block, hot, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(jaccard, "HOT", hot)
    rows = documents()
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, set int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}
    assert got == brute(rows)
    assert 5 <= SMALL < 15 and len({c for _, c in got.values()}) < len(rows) - 60


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, "x"), (4, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (3, 3),
                                                                        (4, 4)]


def test_long_texts_without_an_id_are_linked(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(5, " ".join(words)), (None, " ".join(words[:-3])), (None, " ".join(words[3:])),
            (None, " ".join(words[::-1]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_shingles, r.component_id or 0) for r in got) == [(293, 5), (293, 5), (296, 0), (296, 5)]
