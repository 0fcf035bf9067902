"""Ranked lexical search: the documents that match each item best, by weighted rare terms.

Documents are laid out as grids of terms by documents, whose cells hold the impact of a term on a
document. Each grid is kept as a K2-treap: a quadtree that leaves out empty quarters and knows the
greatest impact in every quarter. An item follows the rows of its terms down the tree together. The
greatest impacts of its rows within a range of documents bound every score in the range, and the
range with the greatest bound is halved next, until no range can beat the best documents found.

Only terms that items have enter the grids. Items are taken in blocks, so that their terms fit the
memory of a task however many items there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm import text
from gaugeflow.llm.shared import send_package, written

#: A grid has at most so many documents.
GRID = 1 << 15

#: Items are searched in blocks of so many.
ITEMS = 4096

#: Ranges of documents that are halved in one step.
STEP = 64

_IN_TERM = np.array([chr(c).isalnum() or c > 127 for c in range(256)])


def term_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term, and the n + 1 places where each text's terms begin.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
    """
    # A gap before each text keeps terms from running on into the next one.
    inner = np.insert(_IN_TERM[data], starts[:-1], False)
    edges = np.flatnonzero(np.diff(inner, prepend=False, append=False))
    gaps = np.arange(1, len(starts))
    own = np.searchsorted(starts[:-1] + gaps - 1, edges[::2], "right")
    begin, end = edges[::2] - own, edges[1::2] - own
    return (text.span_hashes(text.prefix_hashes(data), begin, end),
            np.searchsorted(own, np.arange(1, len(starts) + 1)))


def _counted(batch: pa.RecordBatch, terms: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For pieces of a batch: ids, numbers of terms, and (document, term, count) of the terms."""
    ids = batch.column("id").to_numpy()
    data, starts = text.utf8(batch.column("text"))
    for i, j in text.pieces(starts):
        found, first = term_hashes(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
        lengths = np.diff(first)
        place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        known = np.flatnonzero(terms[place] == found)
        document = np.repeat(np.arange(j - i), lengths)[known]
        pairs, counts = np.unique(document * len(terms) + place[known], return_counts=True)
        yield ids[i:j], lengths, pairs // len(terms), pairs % len(terms), counts


_GRID_SCHEMA = ("n_texts long, n_terms long, ids binary, lengths binary, documents binary, "
                "terms binary, counts binary, held array<long>, holders array<long>")


def _grid(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """The counts of several pieces as one row; documents without known terms only add to sums."""
    shift = np.cumsum([0, *(len(p[0]) for p in parts)])
    ids, lengths, documents, terms, counts = (np.concatenate(c) for c in zip(*[
        (p[0], p[1], p[2] + at, p[3], p[4]) for p, at in zip(parts, shift)], strict=True))
    kept, documents = np.unique(documents, return_inverse=True)
    held, holders = np.unique(terms, return_counts=True)
    return pa.RecordBatch.from_pylist([{
        "n_texts": int(np.count_nonzero(lengths)), "n_terms": int(lengths.sum()),
        "ids": ids[kept].tobytes(), "lengths": lengths[kept].tobytes(),
        "documents": documents.astype(np.int64).tobytes(), "terms": terms.tobytes(),
        "counts": counts.tobytes(), "held": held.tolist(), "holders": holders.tolist()}],
        schema=pa.schema([("n_texts", pa.int64()), ("n_terms", pa.int64()),
                          *((c, pa.binary()) for c in
                            ("ids", "lengths", "documents", "terms", "counts")),
                          *((c, pa.list_(pa.int64())) for c in ("held", "holders"))]))


class K2Treap:
    """A sparse grid of positive values as a quadtree with the maximum of every cell.

    Cells are numbered from the root down, level by level. Each has a mask of its quarters that are
    not empty, and the number of its first one; the others follow in order.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        self.height = max(1, int(max(rows.max(), columns.max())).bit_length())
        codes = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            codes |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(codes)
        codes, values = codes[order], values[order]
        most, masks = [values], [np.zeros(len(codes), np.uint8)]
        for _ in range(self.height):
            edges = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            masks.append(np.bitwise_or.reduceat(np.uint8(1) << (codes & 3).astype(np.uint8), edges))
            most.append(np.maximum.reduceat(most[-1], edges))
            codes = codes[edges] >> 2
        self.most, self.masks = np.concatenate(most[::-1]), np.concatenate(masks[::-1])
        quarters = _BITS[self.masks]
        self.first = 1 + np.cumsum(quarters) - quarters

    def quarter(self, cells: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The given quarter of each cell; -1 if it is empty or the cell is -1."""
        mask = self.masks[cells]
        there = (cells >= 0) & (mask >> which & 1 > 0)
        return np.where(there, self.first[cells] + _BITS[mask & (1 << which) - 1], -1)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int,
             names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k columns with the greatest weighted sums over ``rows``, and these sums.

        Of equal sums, columns with smaller names come first. Sums of 0 do not count.
        """
        sums, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        bounds, levels, columns = (np.array([x]) for x in (np.iinfo(np.int64).max, self.height, 0))
        cells = np.zeros((1, len(rows)), np.int64)
        while len(bounds):
            # A bound equal to the k-th sum may hide an equal sum with a smaller name.
            open_ = np.flatnonzero(bounds >= (sums[k - 1] if len(sums) >= k else 1))
            order = open_[np.argsort(-bounds[open_], kind="stable")]
            now, later = order[:STEP], order[STEP:]
            level = np.tile(levels[now] - 1, 2)
            half = np.repeat([0, 1], len(now))
            column = np.tile(columns[now], 2) * 2 + half
            quarter = self.quarter(np.tile(cells[now], (2, 1)),
                                   (rows >> level[:, None] & 1) * 2 + half[:, None])
            bound = np.where(quarter >= 0, self.most[quarter], 0) @ weights
            single = (level == 0) & (bound > 0)
            if single.any():
                sums = np.concatenate([sums, bound[single]])
                found = np.concatenate([found, column[single]])
                first = np.lexsort((names[found], -sums))[:k]
                sums, found = sums[first], found[first]
            more = (level > 0) & (bound > 0)
            bounds, levels, columns, cells = (
                np.concatenate([x[later], y[more]]) for x, y in
                ((bounds, bound), (levels, level), (columns, column), (cells, quarter)))
        return found, sums


_BITS = np.array([x.bit_count() for x in range(16)], np.int64)


def _impacts(lengths: np.ndarray, documents: np.ndarray, counts: np.ndarray, n_texts: int,
             n_terms: int) -> np.ndarray:
    """What a term adds to a document per unit of weight, less for long documents."""
    if 25 * int(lengths.max(initial=0)) * n_texts >= 1 << 63:
        lengths = lengths.astype(object)
    size = (75 + 25 * lengths * n_texts // max(n_terms, 1)).astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * size[documents])


def _search_block(texts: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents of each grid for each item: item, item_id, doc_id, score."""
    spark = texts.sparkSession
    data, starts = text.utf8(pa.array([x.text for x in items], pa.string()))
    hashes, first = term_hashes(data, starts)
    terms = np.unique(hashes) if len(hashes) else np.zeros(1, np.uint64)
    wanted = [Counter(np.searchsorted(terms, hashes[a:b]).tolist())
              for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
    known = spark.sparkContext.broadcast(terms)

    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for part in _counted(batch, known.value):
                if parts and size + len(part[0]) > GRID:
                    yield _grid(parts)
                    parts, size = [], 0
                parts.append(part)
                size += len(part[0])
        if parts:
            yield _grid(parts)

    table = written(texts.mapInArrow(grids, _GRID_SCHEMA), "term-grids")
    n_texts, n_terms = (x or 0 for x in table.agg(F.sum("n_texts"), F.sum("n_terms")).first())
    holders = np.zeros(len(terms), np.int64)
    pairs = table.select(F.explode(F.arrays_zip("held", "holders")).alias("x")).select("x.*")
    for term, n in pairs.groupBy("held").agg(F.sum("holders")).collect():  # One row per item term.
        holders[term] = n
    weights = np.floor(1000 * np.log((2 * n_texts + 2) / (2 * holders + 1))).astype(np.int64)
    asked = spark.sparkContext.broadcast([
        (np.array(list(x), np.int64), weights[list(x)] * np.array(list(x.values()), np.int64))
        for x in wanted])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths, documents, row_terms, counts = (
                    np.frombuffer(row[c], np.int64)
                    for c in ("ids", "lengths", "documents", "terms", "counts"))
                if not len(ids):
                    continue
                treap = K2Treap(row_terms, documents,
                                _impacts(lengths, documents, counts, n_texts, n_terms))
                for i, (rows, weight) in enumerate(asked.value):
                    if len(rows):
                        found, sums = treap.best(rows, weight, k, ids)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), i)), pa.array(ids[found]),
                             pa.array(sums)], ["item", "doc_id", "score"])

    return table.select("ids", "lengths", "documents", "terms", "counts").mapInArrow(
        search, "item long, doc_id long, score long")


def _blocks(rows: Iterable, size: int) -> Iterator[list]:
    rows = iter(rows)
    while block := list(islice(rows, size)):
        yield block


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 20,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The k best documents for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    The score of a document is the sum of weight times impact over the terms of the item, repeats
    included. The weight of a term falls with the number of documents that hold it; its impact
    grows with its count in the document, ever more slowly, and falls with the document's length.
    Scores are whole numbers; only those above 0 count, and equal ones are ranked by doc_id.

    Null and empty texts match nothing. Documents without an id take no part; documents that share
    an id are ranked each for itself, as are items. Without documents or items there are no rows.
    The documents are read once for every ITEMS items.
    """
    spark = documents.sparkSession
    send_package(spark)
    texts = documents.select(documents[id_column].cast("long").alias("id"),
                             documents[text_column].alias("text")).where("id is not null")
    schema = items.select("item_id").schema
    out = spark.createDataFrame([], schema).selectExpr(
        "item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    for block in _blocks(items.select("item_id", "text").toLocalIterator(), ITEMS):
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranks = _search_block(texts, block, k).withColumn("rank", F.row_number().over(order))
        names = spark.createDataFrame([(i, x.item_id) for i, x in enumerate(block)],
                                      f"item long, item_id {schema[0].dataType.simpleString()}")
        out = out.unionByName(ranks.where(F.col("rank") <= k).join(F.broadcast(names), "item")
                              .select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best of all ``documents`` for each item of ``benchmark``."""
    documents, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet")
                        for t in ("documents", "benchmark"))
    return ranked_documents(documents, items)
