"""Repeated passages against a brute-force scan of all windows."""

import os

import numpy as np

from gaugeflow.llm.repeats import WINDOW, suffix_array, without_repeats


def brute(rows):
    first = {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for s in range(len(data[i]) - WINDOW + 1):
            first.setdefault(data[i][s:s + WINDOW], i)
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for s in range(len(d) - WINDOW + 1):
            if first[d[s:s + WINDOW]] < i:
                gone[s:s + WINDOW] = b"\1" * WINDOW
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out[i] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g))
    return out


def got(table):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
            for r in without_repeats(table).collect()}


def test_same_as_brute_force(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(path).collect()]
    text = max((t for _, t in rows if t), key=len)
    rows += [(-1, None), (-2, ""), (-3, "a" * 500), (5000, "a" * 49), (5001, "a" * 50), (5002, "ba" * 90),
             (5003, "ab" * 100)]
    for k in range(60):  # Cut at every offset, down to a single window.
        rows.append((6000 + k, "é" + text[k:k + 50 + k // 3] + f" own {k} " + text[900 + k:960 + 2 * k]))
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    assert got(table) == brute(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert without_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "x" * 99), (1, "x" * 99), (None, "y" * 80), (2, "y" * 80)]
    found = without_repeats(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 80)]


def test_suffix_array_is_in_byte_order():
    data = np.random.default_rng(1).choice(np.array([0, 97, 98, 255], np.uint8), 300)
    data = np.concatenate([data, data[20:200], np.zeros(120, np.uint8)])
    places = np.arange(len(data) - WINDOW + 1)
    order, new = suffix_array(data, places)
    strings = [data[i:i + WINDOW].tobytes() for i in order]
    assert sorted(order) == places.tolist() and strings == sorted(strings)
    assert new.tolist() == [i for i, s in enumerate(strings) if i == 0 or s != strings[i - 1]]


def test_very_long_text(spark):
    rng = np.random.default_rng(2)
    long = rng.choice(np.frombuffer(b"abcdefgh ", np.uint8), 3_000_000).tobytes().decode()
    own = rng.choice(np.frombuffer(b"0123456789", np.uint8), 1_500_000).tobytes().decode()
    rows = [(1, long), (2, own[:700_000] + long[1_000_000:2_500_000] + own[700_000:]), (3, "a" * 2_000_000)]
    found = got(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found[2] == (3_000_000, 1_500_000, 1, own.encode())
    assert found[1][1:3] == found[3][1:3] == (0, 0)
