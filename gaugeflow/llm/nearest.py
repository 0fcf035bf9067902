"""Exact top-k search by inner product, block at a time.

Vectors are kept in blocks of neighbouring ids. Each block knows the largest and smallest value of
every component (term), and summing the larger of the products with a query bounds the score of
anything in the block. A query visits the blocks in the order of these bounds and scores their
vectors from the block's own matrix, until the next bound is below its k-th best score.

Blocks travel in packs. A query first searches the pack that it lies in itself, which sets a bar: the
k-th best score there. Then only the bounds of the other packs are compared with the queries, and a
query is sent to those packs alone that may reach its bar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.shared import send_package, written

BLOCK = 256

#: Vectors and queries travel in packs of so many.
PACK, QUERY_PACK = 4096, 1024

#: Whole numbers below this are exact in double precision.
EXACT = 2.0 ** 53

#: The bar of a query that has found fewer than k others.
NO_BAR = np.iinfo(np.int64).min


def _exact(queries: np.ndarray, vectors: np.ndarray) -> bool:
    return bool(np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
                * max(1, vectors.shape[1]) < EXACT)


def _bounds(queries: np.ndarray, most: np.ndarray, least: np.ndarray) -> np.ndarray:
    """No score of a query in a block is above this."""
    return np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T


def may_reach(queries: np.ndarray, bars: np.ndarray, most: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which queries may have a score at their bar or above in any block with these extremes."""
    if not (_exact(queries, most) and _exact(queries, least)):
        return np.ones(len(queries), bool)
    return _bounds(queries, most, least).max(axis=1) >= bars


def top_of_pack(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                k: int, bars: np.ndarray | int = NO_BAR) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores of each query and the ids that have them; missing ones are -inf.

    Scores below a query's bar may be missing.
    """
    edges = range(0, len(ids), BLOCK)
    exact = _exact(queries, vectors)
    if not exact:  # Such values need whole-number arithmetic; their bounds would not be safe.
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
        bounds = np.full((len(queries), len(edges)), np.inf)
    else:
        most = np.maximum.reduceat(vectors, edges, axis=0)
        least = np.minimum.reduceat(vectors, edges, axis=0)
        bounds = _bounds(queries, most, least)
    lowest = -np.inf if exact else np.iinfo(np.int64).min
    best = np.full((len(queries), k), lowest, queries.dtype)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    order = np.argsort(-bounds, axis=1, kind="stable")
    for turn in range(len(edges)):
        block = order[:, turn]
        # A bound equal to the k-th score may still hide an equal score with a smaller id.
        open_ = bounds[np.arange(len(queries)), block] >= np.maximum(best[:, -1], bars)
        if not open_.any():
            break
        for b in np.unique(block[open_]).tolist():
            rows = np.flatnonzero(open_ & (block == b))
            own = slice(edges[b], edges[b] + BLOCK)
            scores = queries[rows] @ vectors[own].T
            scores[query_ids[rows][:, None] == ids[own]] = lowest
            scores = np.concatenate([best[rows], scores], axis=1)
            names = np.concatenate([found[rows], np.broadcast_to(ids[own], (len(rows),
                                                                            len(ids[own])))], axis=1)
            first = np.lexsort((names, -scores if exact else ~scores), axis=1)[:, :k]
            best[rows] = np.take_along_axis(scores, first, 1)
            found[rows] = np.take_along_axis(names, first, 1)
    return best, found


def _packs(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of one length, up to ``size`` of them in a row, each pack a range of ids.

    ``note`` is a number that goes with each vector; ``most`` and ``least`` are the extremes of the
    pack's blocks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == length))
                for i in range(0, len(rows), size):
                    some = rows.slice(i, size)
                    ids = some.column("vec_id").to_numpy()
                    values = np.floor(some.column("vector").flatten().to_numpy() * 256)
                    blocks = values.reshape(-1, length), range(0, len(ids), BLOCK)
                    parts = (ids, some.column("note").to_numpy(), values,
                             np.maximum.reduceat(*blocks), np.minimum.reduceat(*blocks))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([length], pa.int32()), pa.array(ids[:1]), pa.array(ids[-1:]),
                         *(pa.array([x.tobytes()], pa.binary()) for x in parts)],
                        ["length", "first", "last", "ids", "notes", "data", "most", "least"])

    return vectors.select("length", "vec_id", "vector", "note").repartitionByRange(
        "length", "vec_id").sortWithinPartitions("length", "vec_id").mapInArrow(
        pack, "length int, first long, last long, ids binary, notes binary, data binary, "
              "most binary, least binary")


def _routes(packs: DataFrame, asking: DataFrame) -> DataFrame:
    """For each pack of vectors the queries from other packs that may reach their bar there.

    Queries and bounds meet in the cells of a square grid, so that each is copied to one row or
    column of it only.
    """
    side = math.ceil(math.sqrt(int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(side - 1).cast("long")))
    bounds = packs.select("length", "first", "last", "most", "least", every.alias("row"),
                          F.pmod(F.xxhash64("first"), F.lit(side)).alias("column"))
    asking = asking.select("length", "ids", "notes", "data", every.alias("column"),
                           F.pmod(F.xxhash64("first"), F.lit(side)).alias("row"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, first, last, most, least, ids, bars, data in zip(
                    *(c.to_pylist() for c in batch.columns), strict=True):
                ids, bars = np.frombuffer(ids, np.int64), np.frombuffer(bars, np.int64)
                most, least, data = (np.frombuffer(x).reshape(-1, length) for x in (most, least, data))
                sent = may_reach(data, bars, most, least) & ((ids < first) | (ids > last))
                if sent.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([length], pa.int32()), pa.array([first], pa.int64()),
                         *(pa.array([x[sent].tobytes()], pa.binary()) for x in (ids, bars, data))],
                        ["length", "first", "query_ids", "bars", "query_data"])

    return bounds.join(asking, ["length", "row", "column"]).select(
        "length", "first", "last", "most", "least", "ids", "notes", "data").mapInArrow(
        route, "length int, first long, query_ids binary, bars binary, query_data binary")


def nearest(embeddings: DataFrame, is_query: F.Column, k: int = 5, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """One row per query and rank: query_id, rank, vec_id, score.

    Components count as floor(256 * x), and scores are whole numbers. Queries are the rows where
    ``is_query`` holds; each is compared with all other rows of the same length. Equal scores are
    ranked by id. Rows take no part if they have no id, or if the vector is null or empty or holds
    a null or non-finite component. Of rows that share an id, the one with the greatest vector
    counts. Fewer than k others give fewer rows.
    """
    send_package(embeddings.sparkSession)
    vector = embeddings[vector_column].cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(embeddings[id_column].cast("long").alias("vec_id"),
                             vector.alias("vector"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & usable)
    rows = rows.groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
    rows = written(rows.withColumn("length", F.size("vector")), "vectors")
    packs = written(_packs(rows.withColumn("note", F.coalesce("asks", F.lit(False)).cast("long")), PACK),
                    "vector-packs")

    def scored(queries: np.ndarray, query_ids: np.ndarray, bars: np.ndarray | int, vectors: np.ndarray,
               ids: np.ndarray) -> pa.RecordBatch:
        scores, names = top_of_pack(queries, query_ids, vectors, ids, k, bars)
        real = names != np.iinfo(np.int64).max
        real &= scores != (-np.inf if scores.dtype == float else np.iinfo(np.int64).min)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, k)[real.ravel()]), pa.array(names[real]),
             pa.array(scores[real].astype(np.int64))], ["query_id", "vec_id", "score"])

    def search_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, ids, asks, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, asks = np.frombuffer(ids, np.int64), np.frombuffer(asks, np.int64) > 0
                data = np.frombuffer(data).reshape(-1, length)
                yield scored(data[asks], ids[asks], NO_BAR, data, ids)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, query_ids, bars, queries, ids, data in zip(
                    *(c.to_pylist() for c in batch.columns), strict=True):
                query_ids, bars, ids = (np.frombuffer(x, np.int64) for x in (query_ids, bars, ids))
                queries, data = (np.frombuffer(x).reshape(-1, length) for x in (queries, data))
                yield scored(queries, query_ids, bars, data, ids)

    kind = "query_id long, vec_id long, score long"
    own = written(packs.select("length", "ids", "notes", "data").mapInArrow(search_own, kind), "own-pack")
    bars = own.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("bar"))
    asking = written(_packs(rows.where("asks").join(bars, "vec_id", "left").withColumn(
        "note", F.coalesce("bar", F.lit(NO_BAR))), QUERY_PACK), "query-packs")
    sent = _routes(packs, asking).join(packs.select("length", "first", "ids", "data"), ["length", "first"])
    found = own.unionAll(sent.select("length", "query_ids", "bars", "query_data", "ids", "data").mapInArrow(
        search, kind))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth id of ``embeddings``, the five other vectors with the highest scores."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(embeddings, F.col("vec_id") % 50 == 0)
