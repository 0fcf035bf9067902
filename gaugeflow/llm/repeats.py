"""Removal of passages that earlier documents have as well, by prefix-free parsing.

A byte goes if it lies in a string of WINDOW bytes that also starts in a document with a smaller
id. A suffix array of the whole corpus would show these strings side by side, but moves the corpus
many times over. So texts are parsed into phrases first: a rolling hash picks a trigger in every
window, by the window's content alone, and the windows with one trigger form a phrase. Equal strings
always lie in phrases with equal triggers, wherever they stand, and repeated text gives equal
phrases. Two arrays then give the order of the corpus, each sorted trigger by trigger:

* the parse, sorted by phrase and then by document: of the documents with equal phrases, all but
  the first lose the whole phrase, and a trigger that only one document has is settled;
* the suffixes of the dictionary, which holds each remaining phrase once, with its first document.
  Equal strings are neighbours there, and the first documents of their phrases tell which is earliest.

Phrases overlap by all but one byte of a window, so no string runs on into the next phrase, and the
parse need not be sorted by more than one phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import text
from gaugeflow.llm.shared import send_package, written

#: Phrases are dealt to buckets that stand for about this many bytes of text.
BUCKET_BYTES = 16 << 20

#: The dictionary is dealt to buckets of about this many bytes, and texts are parsed in pieces of as
#: many: arrays take about 100 times as much, and small ones stay in the processor's cache.
DICTIONARY_BYTES = PIECE_BYTES = 256 << 10

WINDOW = 50
TRIGGER = 24
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)


def _named(keys: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """One hash for a key and a phrase; phrase 0 leaves the key as it is."""
    return keys + phrases.astype(np.uint64) * _SPREAD


class Phrases:
    """The phrases of several texts: owner (the text), trigger, and the windows [first, last)."""

    def __init__(self, data: np.ndarray, starts: np.ndarray) -> None:
        self.sums = text.prefix_hashes(data, _CODES)
        n = len(data) - WINDOW + 1
        ends = np.repeat(starts[1:], np.diff(starts))
        windows = np.flatnonzero(np.arange(max(n, 0)) + WINDOW <= ends[:max(n, 0)])
        if not len(windows):
            self.owner = self.first = self.last = np.zeros(0, int)
            self.trigger = np.zeros(0, np.uint64)
            return
        at = np.arange(len(data) - TRIGGER + 1)
        grams = text.span_hashes(self.sums, at, at + TRIGGER)
        # The least hash in a window, and where it is; of equal ones the first.
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        size, step = WINDOW - TRIGGER + 1, 1
        while 2 * step <= size:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < size:
            least = np.minimum(least[:step - size], least[size - step:])
        place = (least[windows] & np.uint64(0xFFFFFFFF)).astype(int)
        edges = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]]))
        self.first, self.last = windows[edges[:-1]], windows[edges[1:] - 1] + 1
        self.trigger = grams[place[edges[:-1]]]
        self.owner = np.searchsorted(starts, self.first, "right") - 1

    def hashes(self) -> np.ndarray:
        return text.span_hashes(self.sums, self.first, self.last + WINDOW - 1).astype(np.uint32)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places, hashes and owners of all windows of the chosen phrases."""
        first, count = self.first[chosen], (self.last - self.first)[chosen]
        place = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        return (place, text.span_hashes(self.sums, place, place + WINDOW),
                np.repeat(self.owner[chosen], count))


def _ranks(codes: np.ndarray) -> np.ndarray:
    """The place of each code among the distinct codes."""
    order = np.argsort(codes)
    new = np.zeros(len(codes), bool)
    new[1:] = codes[order[1:]] != codes[order[:-1]]
    ranks = np.empty(len(codes), np.uint64)
    ranks[order] = np.cumsum(new)
    return ranks


def suffix_array(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in the order of the WINDOW bytes from there on, and where new strings begin.

    Ranks of 8 bytes are doubled to 16 and 32; two of these that overlap cover a window.
    """
    codes = np.zeros(len(data), np.uint64)
    for i in range(8):
        codes <<= np.uint64(8)
        codes[:len(data) - i] |= data[i:]
    width = 8
    while 2 * width <= WINDOW:
        ranks = _ranks(codes)
        codes = ranks << np.uint64(32)
        codes[:-width] |= ranks[width:]
        width *= 2
    ranks = _ranks(codes)
    codes = ranks[places] << np.uint64(32) | ranks[places + WINDOW - width]
    order = np.argsort(codes)
    codes = codes[order]
    return places[order], np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))


def _parsed(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Phrases]]:
    data, starts = text.utf8(batch.column("text"))
    for a, b in text.pieces(starts, PIECE_BYTES):
        part, edges = data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]
        yield a, b, part, edges, Phrases(part, edges)


def _buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Triggers are the least hashes of their windows by the upper half, so the lower half deals."""
    return ((keys & np.uint64(0xFFFFFFFF)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int32)


def _dealt(keys: np.ndarray, values: np.ndarray, owners: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Rows of arrays, one for each range of keys."""
    bucket = _buckets(keys, n_buckets)
    order = np.argsort(bucket, kind="stable")
    names, edges = np.unique(bucket[order], return_index=True)
    edges = [*edges.tolist(), len(order)]
    columns = [pa.array([x[order[a:b]].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
               for x in (keys, values, owners)]
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), *columns],
                                      ["bucket", "keys", "phrases", "owners"])


_DEALT = "bucket int, keys binary, phrases binary, owners binary"


def _settled(group: pa.Table) -> pa.Table:
    """What each document learns of a phrase: True if an earlier one has it, null if unclear.

    Phrases that differ under one key leave it unclear whether they have windows in common. Their
    first documents stand for the others there. A document for which nothing can be found gets no
    row.
    """
    keys, phrases, owners = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in
                             (("keys", np.uint64), ("phrases", np.uint32), ("owners", np.int64)))
    order = np.lexsort((owners, phrases, keys))
    keys, phrases, owners = keys[order], phrases[order], owners[order]
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
    new_phrase = new_key | np.concatenate([[True], phrases[1:] != phrases[:-1]])
    new_row = new_phrase | np.concatenate([[True], owners[1:] != owners[:-1]])
    edges = np.flatnonzero(new_key)
    several = np.maximum.reduceat(owners, edges) > np.minimum.reduceat(owners, edges)
    differ = np.add.reduceat(new_phrase, edges, dtype=int) > 1
    unclear = (several & differ)[np.cumsum(new_key) - 1]
    repeated = owners > owners[np.flatnonzero(new_phrase)][np.cumsum(new_phrase) - 1]
    told = new_row & (repeated | unclear)
    return pa.table({"id": owners[told], "key": _named(keys, phrases)[told].view(np.int64),
                     "whole": pa.array(np.ones(told.sum(), bool), mask=~repeated[told])})


def _entries(data: np.ndarray, p: Phrases, chosen: np.ndarray, ids: np.ndarray,
             n_buckets: int) -> pa.RecordBatch:
    """A row with the bytes of each chosen phrase, once for each text."""
    names = _named(_named(p.trigger, p.hashes())[chosen], p.owner[chosen])
    chosen = chosen[np.unique(names, return_index=True)[1]]
    length = (p.last - p.first)[chosen] + WINDOW - 1
    ends = np.concatenate([[0], np.cumsum(length)])
    spelt = data[np.arange(ends[-1]) + np.repeat(p.first[chosen] - ends[:-1], length)]
    spelt = pa.Array.from_buffers(pa.binary(), len(chosen), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(spelt)])
    return pa.RecordBatch.from_arrays(
        [pa.array(_buckets(p.trigger[chosen], n_buckets)), spelt, pa.array(ids[p.owner[chosen]])],
        ["bucket", "spelt", "owner"])


_ENTRIES = "bucket int, spelt binary, owner long"


def _looked_up(group: pa.Table) -> pa.Table:
    """The strings that each phrase's first document shares with an earlier one's phrase."""
    data = np.frombuffer(b"".join(group["spelt"].to_pylist()), np.uint8)
    length = pc.binary_length(group["spelt"]).to_numpy().astype(int)
    owners = group["owner"].to_numpy()
    ends = np.cumsum(length)
    count = length - WINDOW + 1
    places = np.arange(count.sum()) + np.repeat(ends - length - np.cumsum(count) + count, count)
    places, new = suffix_array(data, places)
    owner = owners[np.searchsorted(ends, places, "right")]
    earliest = np.repeat(np.minimum.reduceat(owner, new), np.diff([*new, len(places)]))
    repeated = owner > earliest
    places = places[repeated]
    hashes = text.span_hashes(text.prefix_hashes(data, _CODES), places, places + WINDOW)
    return pa.table({"id": owner[repeated], "key": hashes.view(np.int64)})


def without_repeats(documents: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept.

    kept holds the UTF-8 bytes that stay, which may split a character. Strings are judged on the
    texts as they came in, overlaps included. Null and empty texts have no bytes, and texts of
    fewer than WINDOW bytes stay whole. Rows that share an id do not count as earlier than each
    other; rows without an id come before all others and stay whole. Strings are told apart by
    64-bit hashes, and phrases with one trigger by 32 more bits.
    """
    spark = documents.sparkSession
    send_package(spark)
    n_bytes = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n_buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // BUCKET_BYTES)
    lowest = np.iinfo(np.int64).min
    texts = documents.select(F.coalesce(documents[id_column].cast("long"), F.lit(lowest)).alias("id"),
                             documents[text_column].alias("text"))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("id").to_numpy(), []
            for a, _, _, _, p in _parsed(batch):
                found.append((p.trigger, p.hashes(), ids[a + p.owner]))
            if found:
                yield _dealt(*map(np.concatenate, zip(*found, strict=True)), n_buckets)

    triggers = written(texts.mapInArrow(phrases, _DEALT).groupBy("bucket").applyInArrow(
        _settled, "id long, key long, whole boolean"), "triggers")
    unclear = triggers.where("whole is null")
    n_entries = unclear.count() * (2 * WINDOW - TRIGGER) // DICTIONARY_BYTES
    n_entries = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), n_entries)
    unclear = unclear.groupBy("id").agg(F.collect_set("key").alias("unclear"))

    def dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets = batch.column("id").to_numpy(), batch.column("unclear")
            for a, b, data, _, p in _parsed(batch):
                chosen = _chosen(p, sets.slice(a, b - a))
                if len(chosen):
                    yield _entries(data, p, chosen, ids[a:b], n_entries)

    edges = texts.join(unclear, "id").select("id", "text", "unclear").mapInArrow(
        dictionary, _ENTRIES).groupBy("bucket").applyInArrow(_looked_up, "id long, key long")
    repeated = triggers.where("whole").select("id", "key", F.lit(True).alias("phrase")).unionAll(
        edges.select("id", "key", F.lit(False)))
    repeated = repeated.groupBy("id").agg(
        F.collect_set(F.when(F.col("phrase"), F.col("key"))).alias("phrases"),
        F.collect_set(F.when(~F.col("phrase"), F.col("key"))).alias("windows"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, starts, p in _parsed(batch):
                whole = _chosen(p, batch.column("phrases").slice(a, b - a))
                place, hashes, owner = p.windows(np.arange(len(p.first)))
                begins = np.zeros(len(data) + WINDOW + 1, np.int32)
                np.add.at(begins, p.first[whole], 1)
                np.add.at(begins, p.last[whole] + WINDOW - 1, -1)
                single = place[_held(hashes, owner, batch.column("windows").slice(a, b - a))]
                np.add.at(begins, single, 1)
                np.add.at(begins, single + WINDOW, -1)
                gone = np.cumsum(begins)[:len(data)] > 0
                rows = []
                for i, j in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                    own = gone[i:j]
                    spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                    rows.append((j - i, int(own.sum()), spans, data[i:j][~own].tobytes()))
                columns = zip(*rows, strict=True)
                kinds = [pa.int64()] * 3 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a),
                     *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    out = texts.join(repeated, "id", "left").select("id", "text", "phrases", "windows").mapInArrow(
        removed, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.when(F.col("id") != lowest, F.col("id")).alias(id_column), "n_bytes",
                      "n_removed", "n_spans", "kept")


def _held(keys: np.ndarray, owner: np.ndarray, sets: pa.Array) -> np.ndarray:
    """The places of keys that are in the set of their owner; owners are in order."""
    edges = np.searchsorted(owner, np.arange(len(sets) + 1))
    found = [np.zeros(0, int)]
    for k, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
        own = sets[k]
        if b > a and own.is_valid and len(own):
            found.append(a + np.flatnonzero(np.isin(keys[a:b].view(np.int64), own.values.to_numpy())))
    return np.concatenate(found)


def _chosen(p: Phrases, sets: pa.Array) -> np.ndarray:
    return _held(_named(p.trigger, p.hashes()), p.owner, sets)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``documents`` lose as repeats of earlier ones, with a checksum of what stays."""
    rows = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
