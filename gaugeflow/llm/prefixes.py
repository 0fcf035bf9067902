"""The trie of conversation prefixes: which openings conversations share, and what sharing saves.

A node is a distinct sequence of first turns. Its digest is the exclusive-or of a hash of every
turn and its place, so all digests of a conversation come from one running window, and only hashes
are shuffled. Sums over subtrees are formed in shards that hold whole subtrees:

* nodes with many conversations make up the top of the trie. They are few, as there is a bound on
  the sum of all members: TOP nodes at most, whatever the size of the input;
* the subtrees below the top are dealt to shards. Each shard keeps its nodes in flat arrays, with a
  minimal perfect hash from digests to slots, and adds every depth to the one above;
* the sums of those subtrees, added up by the top node above them, then go through the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.shared import send_package, written
from gaugeflow.llm.text import mixed

#: The top has the nodes with more than 1 / TOP of all turns as members, and more than SMALL.
TOP, SMALL = 1 << 20, 10_000

#: Shards have about this many turns.
SHARD_TURNS = 500_000

_NODE = ["a", "b"]


class Slots:
    """A minimal perfect hash: n distinct keys of two 64-bit halves get the slots 0 to n - 1.

    Keys are hashed to a table with twice as many places. Those alone in their place stay there;
    the others go on to a table of the next level. The slot is the rank of the place. Each slot
    keeps its key, so keys that were never added are told apart from the others.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, int]] = []
        first, left = 0, np.arange(len(a))
        self.a, self.b = np.zeros_like(a), np.zeros_like(b)
        while len(left):
            place = self._places(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((np.where(alone, first + np.cumsum(alone) - 1, -1), 2 * len(left)))
            settled = alone[place]
            slot = self.levels[-1][0][place[settled]]
            self.a[slot], self.b[slot] = a[left[settled]], b[left[settled]]
            first, left = first + len(slot), left[~settled]

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        keys = mixed(a.view(np.uint64) + mixed(b.view(np.uint64) + np.uint64(level)))
        return (keys % np.uint64(size)).astype(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        out, left = np.full(len(a), -1), np.arange(len(a))
        for level, (slots, size) in enumerate(self.levels):
            slot = slots[self._places(a[left], b[left], level, size)]
            out[left] = slot
            left = left[slot < 0]
        known = out >= 0
        known[known] = (self.a[out[known]] == a[known]) & (self.b[out[known]] == b[known])
        return np.where(known, out, -1)


_SUMMED = ["n_children", "n_leaves", "saved_tokens"]
_SHARD_SCHEMA = ("a long, b long, parent_a long, parent_b long, depth long, conv_id long, "
                 "parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                 "saved_tokens long")


def summed_shard(shard: pa.Table) -> pa.Table:
    """The nodes of a shard with the sums over their subtrees.

    The sums that come in are those of subtrees that hang below a node and are not in the shard.
    """
    rows = {c: shard[c].to_numpy() for c in shard.column_names}
    slots = Slots(rows["a"], rows["b"])
    order = np.argsort(slots(rows["a"], rows["b"]))
    rows = {c: x[order] for c, x in rows.items()}
    parent = slots(rows["parent_a"], rows["parent_b"])
    parent[rows["depth"] == 0] = -1
    inner = np.flatnonzero(parent >= 0)
    children = rows["n_children"] + np.bincount(parent[inner], minlength=len(parent))
    leaves = rows["n_leaves"] + (children == 0)
    saved = rows["saved_tokens"] + (rows["n_convs"] - 1) * rows["chars"]
    inner = inner[np.argsort(-rows["depth"][inner], kind="stable")]
    for level in np.split(inner, np.flatnonzero(np.diff(rows["depth"][inner])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    out = {c: rows[c] for c in ("a", "b", "parent_a", "parent_b", "depth", "conv_id")}
    above = pa.array(rows["conv_id"][parent] if len(parent) else parent, mask=parent < 0)
    return pa.table(out | {"parent_conv_id": above, "n_convs": rows["n_convs"],
                           "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one node become one row with their ids as text."""
    for batch in batches:
        if not len(batch):
            continue
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
        edges = np.flatnonzero(np.concatenate(
            [[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]), [True]]))
        lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                         batch.column("conv_id").cast(pa.string()))
        first = edges[:-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(a[first]), pa.array(b[first]), pa.array(ids[first]),
             pc.binary_join(lists, ",")], ["a", "b", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids; a node's rows follow each other, across batches as well."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    node, state = None, None
    for batch in batches:
        done = []
        for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (a, b) == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (a, b), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done, strict=True), schema.types, strict=True)],
                schema=schema)
    if node:
        yield pa.RecordBatch.from_pylist(
            [{"a": node[0], "b": node[1], "ends_sha256": state.hexdigest()}], schema=schema)


def _turn_places(turns: DataFrame) -> DataFrame:
    """Each turn as the end of a prefix: the digests of that prefix and of the one before it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                         F.xxhash64(role, text).alias("x"),
                         F.xxhash64(F.lit("b"), role, text).alias("y"),
                         F.char_length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    turns = turns.where("conv_id is not null").select(
        "*", F.row_number().over(order).cast("long").alias("depth"),
        F.lead("x").over(order).isNull().alias("ends"))
    turns = turns.withColumns({"x": F.xxhash64("x", "depth"), "y": F.xxhash64("y", "depth")})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
    return turns.select("conv_id", "depth", "chars", "ends", "a", "b",
                        F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
                        F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists conv_ids, repeated or not,
    and may have some without turns. Columns: conv_id (the smallest member), depth (turns in the
    sequence), parent_conv_id, n_convs, n_children, n_leaves (nodes without children in the
    subtree, the node itself counts), saved_tokens and ends_sha256.

    saved_tokens is what a cache of prefixes saves in the subtree: for each node, the length of its
    last text for every member but one. ends_sha256 is the SHA-256 of the ascending ids, joined by
    commas, of the conversations that end at the node. Turns are ordered by number, null first, and
    by hash where they share one; null roles and texts count as empty. Rows without a conv_id take
    no part. No conversations give no rows. A shard's memory grows with its longest conversation.
    """
    spark = turns.sparkSession
    send_package(spark)
    places = written(_turn_places(turns), "turn-places")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where(
        "conv_id is not null")
    n_turns = places.count()

    # Members only get fewer on the way down, so the nodes of the top are connected.
    is_top = F.count("*") > max(SMALL, n_turns // TOP)
    top = written(places.groupBy(*_NODE).agg(is_top.alias("top")).where("top"), "top-nodes")
    root = ids.distinct().agg(
        *[F.lit(0).cast("long").alias(c) for c in (*_NODE, "parent_a", "parent_b", "depth", "chars")],
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")

    nodes = places.join(F.broadcast(top), _NODE, "left")
    below = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    subtree = F.first(F.when(F.col("top").isNull(), F.col("a")), ignorenulls=True).over(below)
    nodes = nodes.withColumn("subtree", subtree).groupBy(
        *_NODE, "parent_a", "parent_b", "depth", "chars", "subtree").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = written(nodes.withColumns({c: F.lit(0).cast("long") for c in _SUMMED}), "prefixes")

    n_shards = n_turns // SHARD_TURNS + 1
    low = nodes.where("subtree is not null").withColumn(
        "shard", F.pmod(F.xxhash64("subtree"), F.lit(n_shards)))
    low = written(low.drop("subtree").groupBy("shard").applyInArrow(
        summed_shard, _SHARD_SCHEMA), "subtrees")

    above = [F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    hanging = low.where("parent_conv_id is null").groupBy(*above).agg(
        F.count("*").alias("n_children"), *[F.sum(c).alias(c) for c in _SUMMED[1:]])
    high = nodes.where("subtree is null").drop("subtree", *_SUMMED).unionByName(root)
    high = high.join(hanging, _NODE, "left").fillna(0, _SUMMED)
    high = written(high.withColumn("shard", F.lit(0)).groupBy("shard").applyInArrow(
        summed_shard, _SHARD_SCHEMA), "top-of-trie")

    owners = F.broadcast(high.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                                     F.col("conv_id").alias("owner")))
    low = low.join(owners, ["parent_a", "parent_b"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "owner")).drop("owner")

    turnless = ids.distinct().join(places.select("conv_id"), "conv_id", "left_anti")
    ends = places.where("ends").select(*_NODE, "conv_id").unionByName(
        turnless.select(*[F.lit(0).cast("long").alias(c) for c in _NODE], "conv_id"))
    order = [*_NODE, "conv_id"]
    ends = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _joined_ids, "a long, b long, first long, ids string")
    ends = ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(
        _hashed_ids, "a long, b long, ends_sha256 string")
    return low.unionByName(high).join(ends, _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *_SUMMED,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
