"""Near-duplicate documents by an exact Jaccard join of their word shingles.

The join treats sets by size. For small sets, it enumerates subsets: two sets of n and m shingles
are alike exactly if they share a subset of ceil(t / (1 + t) * (n + m)) shingles, so equal subsets
are links, without comparing anything. For large sets that would be too many, and inverted lists
are scanned instead. The boundary is the size up to which enumerating is the cheaper way.

Most large sets are like no other, and are told apart early. If two sets are alike, then at most a
fifth of either is not in the other. So among the shingles of a set whose hash is below a limit,
all but that many are shared, and

* a set with fewer shared ones is done with;
* of the rest, ordered from rare to frequent, the first one that two alike sets share is among the
  first of either, so that only the rare ones are followed, not passages that many documents have.

Sets connected by such shingles are brought together, and there their whole lists are scanned.
Equal sets count as one throughout. Links are kept only as far as they connect something.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import text
from gaugeflow.llm.components import components
from gaugeflow.llm.shared import send_package, written

SHINGLE_WORDS = 5

#: Sets are alike if 100 * shared >= PERCENT * all.
PERCENT = 80

#: Scanning costs about as much per shingle of a set as making so many subsets.
SCAN_COST = 5

#: Shingles are dealt to buckets of about this many bytes.
BUCKET_BYTES = 16 << 20

#: Sets of more than one in so many documents are at most so many, and are broadcast.
HOT = 100_000

#: Sets are compared within blocks of about this many shingles.
BLOCK_SHINGLES = 4_000_000


def needed(n: int, m: int) -> int:
    """How many shingles sets of n and m must share to be alike."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


def partner_sizes(n: int) -> range:
    return range(-(-PERCENT * n // 100), 100 * n // PERCENT + 1)


def small_size() -> int:
    """The largest size up to which enumerating subsets costs less than scanning lists."""
    n = 1
    while sum(comb(n, needed(n, m)) for m in partner_sizes(n)) <= SCAN_COST * n:
        n += 1
    return n - 1


SMALL = small_size()


def subset_keys(shingles: np.ndarray) -> tuple[list[int], list[int]]:
    """Hashes of the subsets that make a small set like a larger or equal, and a smaller or equal.

    Sets are alike if a key of the first kind of one is a key of the second kind of the other.
    """
    n, kinds = len(shingles), ([], [])
    for m in partner_sizes(n):
        if m <= SMALL:
            size = needed(n, m)
            rows = np.array(list(combinations(shingles.tolist(), size)), np.uint64)
            keys = np.full(len(rows), min(n, m) * 1000 + max(n, m), np.uint64)
            for column in rows.T:
                keys = text.mixed(keys * np.uint64(31) + column)
            for kind, holds in zip(kinds, (m >= n, m <= n), strict=True):
                if holds:
                    kind += keys.view(np.int64).tolist()
    return kinds


def _limit(n: float) -> float:
    """Which part of the range of hashes is looked at in sets of n shingles."""
    return min(1.0, 0.24 + 1.6 / n ** 0.5)


def followed(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The sorted shingles below the limit, and how many of them any alike set shares."""
    n = len(shingles)
    if n < SMALL * PERCENT / 100:
        return shingles[:0], 0
    unlike = n * (100 - PERCENT) // 100
    # A larger partner looks at a smaller part of the range.
    common = np.searchsorted(shingles, np.uint64(_limit(n * 100 / PERCENT) * (2 ** 64 - 2048)))
    if common <= unlike:
        return shingles, 1
    return (shingles[:np.searchsorted(shingles, np.uint64(_limit(n) * (2 ** 64 - 2048)))],
            int(common) - unlike)


def shingle_table(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per document: id, n_shingles, its set's hash, and what the join follows of it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text.utf8(batch.column(1))
            for a, b in text.pieces(starts):
                part = data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]
                rows = []
                for s in text.shingle_sets(*part, SHINGLE_WORDS):
                    low, least = followed(s)
                    up, down = subset_keys(s) if 0 < len(s) <= SMALL else ([], [])
                    total = text.mixed(np.add.reduce(text.mixed(s), keepdims=True)
                                       + np.uint64(len(s))).view(np.int64)[0]
                    rows.append((len(s), int(total) if len(s) else None, low.tobytes(), least, up,
                                 down))
                n, total, low, least, up, down = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a),
                     pa.array(n, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(low, pa.binary()),
                     pa.array(least, pa.int64()), pa.array(up, pa.list_(pa.int64())),
                     pa.array(down, pa.list_(pa.int64()))],
                    ["id", "text_hash", "n_shingles", "set", "low", "least", "up", "down"])

    own = documents[text_column]
    return documents.select(documents[id_column].cast("long"), own, F.xxhash64(own)).mapInArrow(
        read, "id long, text_hash long, n_shingles long, set long, low binary, least long, up array<long>, "
              "down array<long>")


def small_links(table: DataFrame) -> DataFrame:
    """Links (a, b) between small sets that have a subset key in common."""
    keys = table.where("size(up) > 0").select("set", F.explode("up").alias("key"), F.lit(True).alias("up"))
    keys = keys.unionAll(table.where("size(down) > 0").select("set", F.explode("down"), F.lit(False)))
    least = keys.groupBy(F.col("key").alias("of")).agg(
        F.min(F.when(F.col("up"), F.col("set"))).alias("first_up"),
        F.min(F.when(~F.col("up"), F.col("set"))).alias("first_down")).where(
        "first_up is not null and first_down is not null")
    return keys.distinct().join(least, F.col("key") == F.col("of")).select(
        F.col("set").alias("a"), F.when(F.col("up"), F.col("first_down")).otherwise(
            F.col("first_up")).alias("b"))


def shared_shingles(table: DataFrame, n_buckets: int) -> DataFrame:
    """The followed shingles that several sets have: set, shingle, and the number of sets.

    Hashes travel in arrays, by ranges of the hash, at 12 bytes a shingle. A bucket's number and 4
    bytes name a shingle; should two fall together, they only seem to be shared.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, first = np.unique(batch.column("set").to_numpy(), return_index=True)
            low = [batch.column("low")[int(i)].as_py() for i in first]
            owner = np.repeat(sets, [len(x) // 8 for x in low])
            hashes = np.frombuffer(b"".join(low), np.uint64)
            bucket = ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            names, edges = np.unique(bucket[order], return_index=True)
            edges = [*edges.tolist(), len(order)]
            keys, owner = hashes[order].astype(np.uint32), owner[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int32()),
                 pa.array([keys[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                 pa.array([owner[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                ["bucket", "keys", "sets"])

    def shared(group: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint32)
        sets = np.frombuffer(b"".join(group["sets"].to_pylist()), np.int64)
        order = np.lexsort((sets, keys))
        keys, sets = keys[order], sets[order]
        new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
        new = new_key | np.concatenate([[True], sets[1:] != sets[:-1]])
        keys, sets, new_key = keys[new], sets[new], new_key[new]
        edges = np.flatnonzero(np.append(new_key, True))
        count = np.repeat(np.diff(edges), np.diff(edges))
        several = count > 1
        name = keys[several].astype(np.int64) + (int(group["bucket"][0].as_py()) << 32)
        return pa.table({"set": sets[several], "shingle": name, "n_sets": count[several]})

    rows = table.where("octet_length(low) > 0").select("set", "low")
    return rows.mapInArrow(dealt, "bucket int, keys binary, sets binary").groupBy(
        "bucket").applyInArrow(shared, "set long, shingle long, n_sets long")


def alike(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first one that it is connected with by links, from whole inverted lists."""
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    members = owner[order]
    edges = np.flatnonzero(np.concatenate([[True], np.diff(flat[order]) != 0, [True]]))
    begin, length = np.empty(len(flat), int), np.empty(len(flat), int)
    begin[order] = np.repeat(edges[:-1], np.diff(edges))
    length[order] = np.repeat(np.diff(edges), np.diff(edges))
    label, at = np.arange(len(sets)), 0
    for i, n in enumerate(sizes.tolist()):
        own = slice(at, at + n)
        at += n
        several = length[own] > 1
        if 100 * several.sum() < PERCENT * n:
            continue
        lists, sums = length[own][several], np.cumsum(length[own][several])
        places = np.arange(sums[-1]) + np.repeat(begin[own][several] - sums + lists, lists)
        shared = np.bincount(members[places], minlength=len(sets))
        linked = np.unique(label[(100 + PERCENT) * shared >= PERCENT * (sizes + n)])
        if len(linked) > 1:
            label[np.isin(label, linked)] = linked[0]
    return label


def large_links(documents: DataFrame, sets: DataFrame, shared: DataFrame, id_column: str,
                text_column: str) -> DataFrame:
    """Links (a, b) between sets that share rare shingles; ``sets`` has one document for each."""
    own = shared.groupBy("set").agg(F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias("s"))
    rare = own.join(sets.select("set", "least"), "set").where(F.size("s") >= F.col("least")).select(
        "set", F.explode(F.slice("s", 1, (F.size("s") - F.col("least") + 1).cast("int"))).alias("s"))
    rare = written(rare.select("set", F.col("s.shingle").alias("shingle")), "rare-shingles")
    least = rare.groupBy("shingle").agg(F.min("set").alias("b"), F.max("set").alias("c")).where("b != c")
    groups = components(rare.join(least, "shingle").select(F.col("set").alias("a"), "b"))
    members = sets.join(groups, F.col("set") == F.col("node")).select(
        "sample", "set", "root", "n_shingles")
    blocks = members.groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    members = members.join(blocks, "root").drop("n_shingles")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text.utf8(batch.column("text"))
            for a, b in text.pieces(starts):
                part = data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]
                found = [s.tobytes() for s in text.shingle_sets(*part, SHINGLE_WORDS)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, b - a) for c in ("set", "root", "n_blocks")),
                     pa.array(found, pa.binary())], ["set", "root", "n_blocks", "shingles"])

    texts = documents.select(documents[id_column].cast("long").alias("id"),
                             documents[text_column].alias("text"))
    # One document stands for each set. It may have no id, and rows that share an id may differ.
    same = F.col("id").eqNullSafe(F.col("sample.id")) & (
        F.xxhash64("text") == F.col("sample.text_hash"))
    read = texts.join(members, same).select("set", "root", "n_blocks", "text").mapInArrow(
        whole, "set long, root long, n_blocks long, shingles binary")
    # Every two blocks of a group meet once.
    own_block = F.pmod(F.xxhash64("set"), F.col("n_blocks"))
    met = read.withColumn("own", own_block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))).select(
        "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set",
        "shingles")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sets, size, last = [], [], 0, None

        def links() -> pa.RecordBatch:
            to = np.array(names, np.int64)
            label = alike(sets) if sets else np.zeros(0, int)
            return pa.RecordBatch.from_arrays([pa.array(to), pa.array(to[label])], ["a", "b"])

        for batch in batches:
            for root, i, j, name, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Several small groups are compared in one go.
                if (root, i, j) != last and size > BLOCK_SHINGLES // 8:
                    yield links()
                    names, sets, size = [], [], 0
                last = root, i, j
                names.append(name)
                sets.append(np.frombuffer(shingles, np.uint64))
                size += len(sets[-1])
        yield links()

    return met.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j").mapInArrow(
        compared, "a long, b long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id.

    component_id is the smallest id among the documents that links lead to. A text of fewer than
    SHINGLE_WORDS words has its whole sequence as its one shingle. Null and empty texts have no
    shingles and are linked with nothing. Documents without an id are linked, but name no
    component: one that has no others has a null component_id. Sets are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    send_package(spark)
    table = written(shingle_table(documents, id_column, text_column), "shingles")
    sets = written(table.where("set is not null").groupBy("set").agg(
        F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"),
        F.max("least").alias("least"), F.count("*").alias("copies"),
        F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "text_hash")).alias("sample")),
        "shingle-sets")
    n_documents, n_bytes = table.agg(F.count("*"), F.sum(F.octet_length("low"))).first()
    n_buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
                    (n_bytes or 0) // BUCKET_BYTES)
    shared = written(shared_shingles(table, n_buckets), "shared-shingles")
    links = small_links(table).unionAll(large_links(documents, sets, shared, id_column, text_column))
    linked = components(links).withColumnRenamed("node", "set")
    joined = sets.join(linked, "set").select("set", "root", "id")
    first = joined.groupBy("root").agg(F.min("id").alias("first"))
    named = sets.join(joined.join(first, "root").select("set", "first"), "set", "left").where(
        "first is not null or copies > 1").select(
        "set", F.coalesce("first", "id").alias("component_id"), "copies")
    named = written(named, "named-sets")
    is_hot = F.col("copies") * HOT > n_documents
    hot = F.broadcast(named.where(is_hot).drop("copies"))
    rows = table.select("id", "n_shingles", "set")
    full = rows.where("set is not null")
    out = full.join(hot, "set").unionByName(
        full.join(hot, "set", "left_anti").join(named.where(~is_hot).drop("copies"), "set", "left")
    ).unionByName(rows.where("set is null"), allowMissingColumns=True)
    return out.select(F.col("id").alias(id_column), "n_shingles",
                      F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate groups of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
