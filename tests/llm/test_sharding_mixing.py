"""Shards and mixes against their rules, worked out row by row."""

import heapq
import random
import zlib

from gaugeflow.llm.mixing import block_seats, mixed_documents
from gaugeflow.llm.sharding import balanced_shards


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(1)
    rows = [(i * 7, "é" * rng.randint(0, 60)) for i in range(900)] + [(-5, None), (None, "x"), (3, "")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int")
    got = {r.doc_id: r for r in balanced_shards(table, 7).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    sizes = [len((t or "").encode()) + 1 for _, t in order]
    before, slots = 0, {}
    for (doc_id, t), size in zip(order, sizes, strict=True):
        shard = (2 * before + size) * 7 // (2 * sum(sizes))
        slot = slots[shard] = slots.get(shard, -1) + 1
        row = got[doc_id]
        assert (row.size, row.text_crc32, row.shard, row.slot) == (
            size, zlib.crc32((t or "").encode()), shard, slot)
        before += size
    assert balanced_shards(table.limit(0), 7).count() == 0


def targets(sizes, share=1.5):
    """Share by weight, and share again what is above twice a source's size."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    out, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in out]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        full = [s for s in open_ if level * weight[s] > 2 * sizes[s]]
        if not full:
            return out | {s: level * weight[s] for s in open_}
        for s in full:
            out[s] = 2 * sizes[s]
            left -= out[s]


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(0, 400)), rng.choice(["b", "a", "a", "a", "é", None, "tiny"][
        :7 if i % 50 == 0 else 6])) for i in range(700)] + [(900, None, "a"), (901, "", "none")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    got = mixed_documents(table, [3, 1, 2], 1.5).collect()
    again = mixed_documents(table, [3, 1, 2], 1.5).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    sizes, taken = {}, {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    want = targets(sizes)
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source]
    assert len(got) == len(rows) and all(abs(taken[s] - want[s]) <= 24 for s in want)
    assert mixed_documents(table.limit(0), [3, 1, 2], 1.5).count() == 0


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(3)
    votes = [2000.0] + [rng.uniform(0.1, 40) for _ in range(200)]
    rows = [(f"s{i:03d}", 1, v * 8) for i, v in enumerate(votes)]
    table = spark.createDataFrame(rows, "source string, source_size long, target double")
    want, heap = [0] * len(votes), [(-v, i) for i, v in enumerate(votes)]
    for _ in range(round(sum(votes))):
        _, i = heap[0]
        want[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * want[i] + 1), i))
    assert [r.seats for r in block_seats(table, 8).orderBy("source").collect()] == want
