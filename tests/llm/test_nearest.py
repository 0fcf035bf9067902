"""Top-k search against a brute-force version."""

import math

import numpy as np
from pyspark.sql import functions as F

from gaugeflow.llm import nearest as module
from gaugeflow.llm.nearest import nearest, top_of_pack


def brute(rows, k=5, every=50):
    kept = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = max(kept.get(i, v), v)
    kept = {i: [math.floor(256 * x) for x in v] for i, v in kept.items()}
    out = []
    for q in (i for i in kept if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(kept[q], v, strict=True)), i)
                        for i, v in kept.items() if i != q and len(v) == len(kept[q]))
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_same_as_brute_force(spark):
    values = np.random.default_rng(3).normal(size=(600, 6)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(1000, None), (1050, []), (1100, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1150, [math.nan] * 6),
             (1200, [math.inf] + [0.0] * 5), (None, [1.0] * 6), (1250, [1.0, 2.0]), (1251, [3.0, 4.0]),
             (7, rows[7][1]), (1300, [9.0] * 3), (1350, rows[0][1]), (1400, [3e7] * 6)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = nearest(table, F.col("vec_id") % 50 == 0).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, got.collect())) == brute(rows)


def test_blocks_are_skipped_without_changing_the_result():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(3000, 8)) * 50) + np.repeat(np.arange(3000) // 256, 8).reshape(
        -1, 8) * 40
    ids = np.arange(3000)
    scores, names = top_of_pack(vectors[:40], ids[:40], vectors, ids, 5)
    whole = vectors[:40] @ vectors.T
    np.fill_diagonal(whole, -np.inf)
    for q in range(40):
        want = np.lexsort((ids, -whole[q]))[:5]
        assert names[q].tolist() == want.tolist() and scores[q].tolist() == whole[q][want].tolist()


def test_packs_are_skipped_without_changing_the_result(spark, monkeypatch):
    monkeypatch.setattr(module, "PACK", 32)
    monkeypatch.setattr(module, "QUERY_PACK", 8)
    sent, routes = [], module._routes
    monkeypatch.setattr(module, "_routes", lambda packs, asking: sent.append(
        (packs.count(), asking.count(), routes(packs, asking))) or sent[-1][2])
    # Directions turn slowly with the id, so that packs far from a query cannot match it.
    turn = np.arange(1500) / 1500 * 2 * math.pi
    values = np.stack([np.cos(turn), np.sin(turn)], axis=1) * 9
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows)
    n_packs, n_asking, shipped = sent[0]
    queries = shipped.agg(F.sum(F.length("query_ids") / 8)).first()[0]
    assert n_packs >= 40 and n_asking >= 4 and 0 < queries < 30 * n_packs / 4


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(empty, F.col("vec_id") % 50 == 0).count() == 0
