"""The prefix trie against one built from whole sequences of turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from gaugeflow.llm import prefixes


def brute(sequences):
    nodes, children, out = defaultdict(list), defaultdict(list), {}
    for c in sorted(sequences):
        for d in range(len(sequences[c]) + 1):
            nodes[sequences[c][:d]].append(c)
    for p in nodes:
        if p:
            children[p[:-1]].append(p)
    for p in sorted(nodes, key=len, reverse=True):
        below, members = [out[q] for q in children[p]], nodes[p]
        ends = ",".join(str(c) for c in members if len(sequences[c]) == len(p))
        out[p] = (members[0], len(p), nodes[p[:-1]][0] if p else None, len(members), len(below),
                  sum(q[5] for q in below) + (not below),
                  sum(q[6] for q in below) + (len(members) - 1) * len(p[-1][1] if p else ""),
                  hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


def trie(spark, rows, ids):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(i, "") for i in ids], "conv_id long, depth string")
    return sorted(map(tuple, prefixes.prefix_trie(turns, ids).collect()), key=str)


@pytest.mark.parametrize("small", [0, 3, 10_000])
def test_same_as_brute_force(spark, monkeypatch, small):
    monkeypatch.setattr(prefixes, "SMALL", small)  # All nodes in the top, some, or the root alone.
    pick = random.Random(5)  # The turns are made up for the test.
    sequences = {c: tuple((pick.choice(["user", "assistant"]), "ab" * pick.randint(0, 1))
                          for _ in range(pick.randint(0, 6))) for c in range(80)}
    sequences |= {c: (("user", "hello"),) * 40 for c in range(100, 130)}
    rows = [(c, i, *turn) for c, s in sequences.items() for i, turn in enumerate(s)]
    pick.shuffle(rows)
    assert trie(spark, rows, sequences) == brute(sequences)


def test_odd_rows(spark):
    rows = [(1, 2, None, "b"), (1, None, "user", None), (2, 9, "", "b"), (2, 1, "user", ""),
            (None, 1, "user", "x")]
    both = (("user", ""), ("", "b"))
    assert trie(spark, rows, [1, 2, 3, 3, None]) == brute({1: both, 2: both, 3: ()})
    assert trie(spark, [], []) == []
    assert trie(spark, [], [4]) == brute({4: ()})


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(-2**63, 2**63, (2, 20_000))
    keys[0, :500] = 7  # Keys that differ in one half only.
    slots = prefixes.Slots(*keys)
    assert sorted(slots(*keys)) == list(range(20_000))
    assert (slots(keys[0], keys[1] + 1) == -1).all()
    assert not len(prefixes.Slots(keys[0, :0], keys[0, :0])(keys[0, :0], keys[0, :0]))
