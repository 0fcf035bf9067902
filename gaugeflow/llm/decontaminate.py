"""Benchmark items that documents hold, exactly or nearly.

Every window of a document that is as long as an item, in words, gets a SimHash fingerprint of its
word shingles. A document shorter than an item is one window, where it has enough shingles to be
similar. An index over eight blocks of the fingerprint bits finds all items within a Hamming
radius: if two fingerprints differ in at most RADIUS bits, then some block differs in at most an
eighth of that. The candidates are then compared exactly, by the weighted Jaccard similarity of
their shingles, a shingle weighing as often as it occurs. A window that shares no shingle with any
item has similarity 0, so such windows are passed over without a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm import text
from gaugeflow.llm.shared import send_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BITS, BLOCKS = 64, 8

#: Fingerprints of texts with a similarity of 0.8 differ in about 10 bits of 64.
RADIUS = 20

#: Items are searched for in blocks of so many, each of which takes a pass over the documents.
BLOCK_ITEMS = 20_000
_STARTS = 4096


def _bit_sums(shingles: np.ndarray) -> np.ndarray:
    """n + 1 running sums of the bits of shingle hashes."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def fingerprints(sums: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """SimHash bytes of the runs of n shingles that begin at ``starts``."""
    return np.packbits(2 * (sums[starts + n] - sums[starts]) > n, axis=1)


_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1).astype(np.uint8)


class ItemIndex:
    """The items of one block, by length and by the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, str | None]], radius: int = RADIUS,
                 similarity: float = SIMILARITY) -> None:
        self.radius, self.similarity = radius, similarity
        data, starts = text.utf8(pa.array([t for _, t in items], pa.string()))
        words, first = text.word_hashes(data, starts)
        runs = [text.shingle_hashes(words[a:b], SHINGLE_WORDS)
                for a, b in zip(first[:-1], first[1:], strict=True)]
        by_size: dict[int, list] = {}
        for (item, _), run in zip(items, runs, strict=True):
            if len(run):
                by_size.setdefault(len(run), []).append((item, run))
        self.sizes = {}
        for n, found in sorted(by_size.items()):
            prints = np.concatenate([fingerprints(_bit_sums(r), np.zeros(1, int), n)
                                     for _, r in found])
            # near[b, v, i]: block b of item i is near the value v.
            near = _ONES[np.arange(256)[None, :, None] ^ prints.T[:, None, :]] <= radius // BLOCKS
            counts = [dict(zip(*np.unique(r, return_counts=True), strict=True)) for _, r in found]
            self.sizes[n] = ([i for i, _ in found], prints, near, counts)
        self.known = np.unique(np.concatenate([*runs, np.zeros(0, np.uint64)]))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.known & np.uint64((1 << 22) - 1)] = True

    def shared(self, shingles: np.ndarray) -> np.ndarray:
        """The places of shingles that some item has."""
        at = np.flatnonzero(self.maybe[shingles & np.uint64((1 << 22) - 1)])
        return at[np.isin(shingles[at], self.known)] if len(at) else at

    def _alike(self, run: np.ndarray, counts: dict, n: int) -> float:
        own = dict(zip(*np.unique(run, return_counts=True), strict=True))
        both = sum(min(n, counts.get(s, 0)) for s, n in own.items())
        return both / (len(run) + n - both)

    def search(self, shingles: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """The items in one text: item to (similarity, first word, words) of its best window."""
        best: dict[int, tuple[float, int, int]] = {}
        longest = max(self.sizes)
        groups = np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1)
        for low, high in ((max(0, int(g[0]) - longest + 1), int(g[-1]) + 1) for g in groups):
            for begin in range(low, high, _STARTS):
                part = shingles[begin:min(high, begin + _STARTS) + longest]
                sums = _bit_sums(part)
                held = np.concatenate([[0], np.cumsum(np.isin(np.arange(len(part)) + begin, hits))])
                self._windows(part, sums, held, begin, min(_STARTS, high - begin), best)
        return best

    def _windows(self, part: np.ndarray, sums: np.ndarray, held: np.ndarray, begin: int, n_starts: int,
                 best: dict[int, tuple[float, int, int]]) -> None:
        for n, (items, prints, near, counts) in self.sizes.items():
            short = begin == 0 and len(part) < n and len(part) / n >= self.similarity
            width = len(part) if short else n
            starts = np.arange(min(n_starts, len(part) - width + 1))
            starts = starts[held[starts + width] > held[starts]] if len(starts) else starts
            if not len(starts):
                continue
            own = fingerprints(sums, starts, width)
            found = np.zeros((len(starts), len(items)), bool)
            for block in range(BLOCKS):
                found |= near[block, own[:, block]]
            w, i = np.nonzero(found)
            apart = _ONES[own[w] ^ prints[i]].sum(1)
            order = np.argsort(apart, kind="stable")
            for w, i in zip(w[order[:(apart <= self.radius).sum()]].tolist(),
                            i[order[:(apart <= self.radius).sum()]].tolist(), strict=True):
                so_far = best.get(items[i], (0.0, 0, 0))[0]
                if so_far < 1:
                    alike = self._alike(part[starts[w]:starts[w] + width], counts[i], n)
                    if alike >= self.similarity and alike > so_far:
                        best[items[i]] = (alike, begin + int(starts[w]), width + SHINGLE_WORDS - 1)

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, dict[int, tuple[float, int, int]]]]:
        """Each text that holds items, by its place among the texts, with what it holds."""
        if not self.sizes:
            return
        data, starts = text.utf8(texts)
        for a, b in text.pieces(starts):
            words, first = text.word_hashes(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
            runs = text.shingle_hashes(words, SHINGLE_WORDS)
            hits = self.shared(runs)
            owner = np.searchsorted(first, hits, "right") - 1
            within = hits + SHINGLE_WORDS <= first[owner + 1]
            hits, owner = hits[within], owner[within]
            for k in np.unique(owner).tolist():
                own = runs[first[k]:first[k + 1] - SHINGLE_WORDS + 1]
                if found := self.search(own, hits[owner == k] - first[k]):
                    yield a + k, found


def item_indexes(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[Broadcast]:
    """Indexes over blocks of BLOCK_ITEMS items, so that none grows with the benchmark."""
    block: list = []
    context = benchmark.sparkSession.sparkContext
    rows = benchmark.select(benchmark[id_column].cast("long"), benchmark[text_column])
    for row in rows.toLocalIterator():
        block.append(tuple(row))
        if len(block) == BLOCK_ITEMS:
            yield context.broadcast(ItemIndex(block))
            block = []
    yield context.broadcast(ItemIndex(block))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", item_id_column: str = "item_id",
                    item_text_column: str = "text") -> DataFrame:
    """One row per document and item that it holds: doc_id, item_id, similarity, first_word, n_words.

    The row describes the most similar window. Words are compared without regard to the case of
    A-Z. Null and empty texts hold nothing, and items of fewer than SHINGLE_WORDS words are not
    looked for. Repeated documents and items give repeated rows, but items without an id, or with
    the same one, count as one within a document.
    """
    send_package(documents.sparkSession)
    rows = documents.select(documents[id_column].cast("long"), documents[text_column])
    names = ["doc_id", "item_id", "similarity", "first_word", "n_words"]
    out = None
    for index in item_indexes(benchmark, item_id_column, item_text_column):

        def leaks(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            for batch in batches:
                found = [(batch.column(0)[k].as_py(), item, *where)
                         for k, items in index.value.scan(batch.column(1))
                         for item, where in items.items()]
                columns = zip(*found, strict=True) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        part = rows.mapInArrow(leaks, "doc_id long, item_id long, similarity double, "
                                      "first_word long, n_words long")
        out = part if out is None else out.unionAll(part)
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                  item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, that hold no item; see ``benchmark_leaks``."""
    send_package(documents.sparkSession)
    for index in item_indexes(benchmark, item_id_column, item_text_column):

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[k for k, _ in index.value.scan(batch.column(text_column))]] = False
                yield batch if keep.all() else pc.filter(batch, pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items of ``benchmark`` that ``documents`` hold."""
    return benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
