"""Token files: concatenated ids with Elias-Fano coded document boundaries.

A data set is a folder of shard files, each holding a run of documents in the order of their ids:

    ids          little-endian, the end id after each document; 2 bytes each if every id of the
                 vocabulary fits, else 4
    boundaries   Elias-Fano sequence: the place after the last id of each document
    doc_ids      Elias-Fano sequence of the document ids, less the smallest
    footer       JSON, followed by its length in 8 bytes and the magic bytes

An Elias-Fano sequence of n values up to u takes about 2 + log2(u / n) bits per value and gives any
value without decoding the others, so a reader finds a document in place, with no table of 64-bit
offsets. Files are written under names of their own by the tasks; only the files of tasks that
succeeded enter the manifest, so repeated tasks do no harm.
"""

from __future__ import annotations

import json
import math
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm.shared import file_system, run_folder, send_package

MAGIC = b"GFTOKEN1"
END_ID = 1

#: One in so many set bits has its place stored.
SAMPLED = 256

#: Ids are read back in pieces of about this many.
READ_IDS = 1 << 20


class EliasFano:
    """A non-decreasing sequence of integers from 0, each found by its index."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray,
                 places: np.ndarray) -> None:
        self.n, self.low_bits, self.low, self.high, self.places = n, low_bits, low, high, places

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, int(math.log2(top / n))) if n and top > n else 0
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8),
                          bitorder="little")
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, width, low, np.packbits(bits, bitorder="little"),
                   ones[::SAMPLED].astype("<u4" if len(bits) < 1 << 32 else "<u8"))

    def slice(self, first: int, last: int) -> np.ndarray:
        """Values first to last - 1."""
        count = last - first
        if count <= 0:
            return np.zeros(0, np.int64)
        at = int(self.places[first // SAMPLED]) // 8
        end = (int(self.places[(last - 1) // SAMPLED + 1]) // 8 + 1
               if (last - 1) // SAMPLED + 1 < len(self.places) else len(self.high))
        ones = np.flatnonzero(np.unpackbits(self.high[at:end], bitorder="little")) + at * 8
        # The first byte may hold set bits that come before the sampled one.
        skip = int(np.searchsorted(ones, int(self.places[first // SAMPLED]))) + first % SAMPLED
        high = ones[skip:skip + count] - np.arange(first, last)
        begin, end = first * self.low_bits, last * self.low_bits
        low = np.unpackbits(self.low[begin // 8:(end + 7) // 8], bitorder="little")
        low = low[begin % 8:begin % 8 + end - begin].reshape(count, self.low_bits)
        return (high << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits))

    def __getitem__(self, i: int) -> int:
        return int(self.slice(i, i + 1)[0])

    def parts(self) -> tuple[dict, list[bytes]]:
        """What the footer says of it, and its bytes."""
        data = [self.low.tobytes(), self.high.tobytes(), self.places.tobytes()]
        return {"n": self.n, "low_bits": self.low_bits, "bytes": [len(x) for x in data],
                "place": self.places.dtype.str}, data

    @classmethod
    def read(cls, about: dict, data: bytes) -> EliasFano:
        low, high, _ = about["bytes"]
        return cls(about["n"], about["low_bits"], np.frombuffer(data[:low], np.uint8),
                   np.frombuffer(data[low:low + high], np.uint8),
                   np.frombuffer(data[low + high:], about["place"]))


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words that it has seen.

    This gives the ids of whole texts for tokenizers that drop white space and part letters from
    other characters, as those with word-end marks do. Letters followed by punctuation without an
    apostrophe are remembered apart, as most words come with and without it.
    """

    WORDS, STEMS = 400_000, 1_200_000
    #: So many new words of letters are encoded as one text.
    TOGETHER = 500
    PARTED = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")
    #: Python counts these as white space, and tokenizers do not.
    SEPARATORS = "\x1c\x1d\x1e\x1f"
    SPACE = re.compile(rf"[^\S{SEPARATORS}]+")

    def __init__(self, tokenizer, kind: str, suffix: str) -> None:
        self.tokenizer, self.kind = tokenizer, np.dtype(kind)
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        normalizer = tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def _encode(self, stems: list[str]) -> None:
        """Remember the ids of new stems.

        Letters are encoded many words at a time. If there are as many word ends as words, each
        word has ended once, and the ends part their ids.
        """
        letters = [x for x in stems if x.isalpha()]
        single = [x for x in stems if not x.isalpha()]
        groups = [letters[i:i + self.TOGETHER] for i in range(0, len(letters), self.TOGETHER)]
        found = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups],
                                                 add_special_tokens=False)
        for group, encoding in zip(groups, found, strict=True):
            ids = np.array(encoding.ids, self.kind)
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * self.kind.itemsize).tolist()
            if len(ends) != len(group):
                single += group
                continue
            data = ids.tobytes()
            self.stems.update(zip(group, [data[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        for stem, encoding in zip(single, self.tokenizer.encode_batch_fast(
                single, add_special_tokens=False), strict=True):
            self.stems[stem] = np.array(encoding.ids, self.kind).tobytes()

    def _learn(self, words: list[str]) -> None:
        heads, tails = [], []
        for word in words:
            if self.lowers and word.isascii():
                word = word.lower()
            match = self.PARTED.fullmatch(word)
            # A letter that is normalised to one with a mark, as "\u0130" is, joins what follows it.
            parted = match and normalize("NFC", match[1][-1].lower())[-1].isalpha()
            heads.append(match[1] if parted else word)
            tails.append(match[2] if parted else "")
        new = {*heads, *tails}.difference(self.stems)
        if len(self.stems) + len(new) > self.STEMS:
            self.stems.clear()
            new = {*heads, *tails}
        self._encode(list(new))
        stems = self.stems
        self.words.update(zip(words, [stems[h] + stems[t] if t else stems[h]
                                      for h, t in zip(heads, tails, strict=True)], strict=True))

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        parted = [self.SPACE.split(t) if any(c in t for c in self.SEPARATORS) else t.split()
                  for t in texts]
        new = set().union(*parted).difference(self.words)
        if new:
            if len(self.words) > self.WORDS:
                self.words.clear()
                new = set().union(*parted)
            self._learn(list(new))
        for words in parted:
            yield b"".join(map(self.words.__getitem__, words))


class TextEncoder:
    """Encodes whole texts, for any tokenizer."""

    def __init__(self, tokenizer, kind: str) -> None:
        self.tokenizer, self.kind = tokenizer, kind

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(e.ids, self.kind).tobytes()


@lru_cache(maxsize=2)
def _encoder(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    suffix = json.loads(definition)["model"].get("end_of_word_suffix")
    tokenizer = Tokenizer.from_str(definition)
    kind = "<u2" if max(tokenizer.get_vocab().values(), default=0) < 1 << 16 else "<u4"
    return WordEncoder(tokenizer, kind, suffix) if suffix else TextEncoder(tokenizer, kind)


def write_shard(folder: str, documents: Iterable[tuple[int | None, bytes]],
                width: int) -> dict | None:
    """Write one file of documents, given in order as (id, ids of ``width`` bytes each).

    Returns what the manifest says of the file, or None, and no file, if there are no documents.
    """
    files, root = file_system(folder)
    name = f"{uuid.uuid4().hex}.tokens"
    ends, doc_ids, at, crc = [], [], 0, 0
    with files.open_output_stream(f"{root}/{name}") as out:
        for doc_id, ids in documents:
            out.write(ids)
            at += len(ids) // width
            crc = zlib.crc32(ids, crc)
            ends.append(at)
            doc_ids.append(doc_id)
        nameless = sum(x is None for x in doc_ids)
        known = np.array(doc_ids[nameless:], np.int64)
        least = int(known[0]) if len(known) else 0
        about = {"least_id": least, "nameless": nameless, "n_tokens": at, "crc32": crc,
                 "id_bytes": width}
        known = known.astype(np.uint64) - np.uint64(least % (1 << 64))
        for key, values in (("boundaries", ends), ("doc_ids", known)):
            about[key], data = EliasFano.encode(np.asarray(values, np.uint64)).parts()
            for x in data:
                out.write(x)
        footer = json.dumps(about).encode()
        out.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
    if not ends:
        files.delete_file(f"{root}/{name}")
        return None
    return {"file": name, "least_id": doc_ids[nameless] if len(known) else None,
            "n_documents": len(ends), "n_tokens": at}


class TokenFile:
    """One shard file: documents by index, without reading the rest."""

    def __init__(self, path: str) -> None:
        files, inner = file_system(path)
        self.file = files.open_input_file(inner)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        length = int.from_bytes(tail[:8], "little")
        self.about = json.loads(self.file.read_at(length, size - 16 - length))
        self.width = self.about["id_bytes"]
        at = self.width * self.about["n_tokens"]
        for key in ("boundaries", "doc_ids"):
            n = sum(self.about[key]["bytes"])
            setattr(self, key, EliasFano.read(self.about[key], self.file.read_at(n, at)))
            at += n

    def __len__(self) -> int:
        return self.boundaries.n

    def tokens(self, i: int) -> np.ndarray:
        """The ids of document i, the end id included."""
        begin, end = (self.boundaries[i - 1] if i else 0), self.boundaries[i]
        data = self.file.read_at(self.width * (end - begin), self.width * begin)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, its first place in the file, and its ids."""
        nameless, least, first = self.about["nameless"], self.about["least_id"], 0
        while first < len(self):
            last = min(first + 4096, len(self))
            ends = self.boundaries.slice(first, last)
            begin = self.boundaries[first - 1] if first else 0
            fit = max(1, int(np.searchsorted(ends, begin + READ_IDS, "right")))
            ends, last = ends[:fit], min(last, first + fit)
            data = self.file.read_at(self.width * (int(ends[-1]) - begin), self.width * begin)
            data = np.frombuffer(data, f"<u{self.width}").astype("<u4")
            known = self.doc_ids.slice(max(0, first - nameless), max(0, last - nameless)) + least
            ids = [None] * (last - first - len(known)) + known.tolist()
            at = begin
            for doc_id, end in zip(ids, ends.tolist(), strict=True):
                yield doc_id, at, data[at - begin:end - begin]
                at = end
            first = last


def write_tokens(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                 id_column: str = "doc_id", text_column: str = "text") -> list[dict]:
    """Encode all texts into token files in ``folder``; return the manifest, one entry a file.

    Documents are in ascending order of ids, those without an id first. A null text is encoded as
    an empty one: it has the end id alone. Rows that share an id are all kept. An empty table gives
    an empty manifest. Each entry has the place of the file's first id among all ids. The manifest
    is also written beside the files, as manifest.json.
    """
    spark = documents.sparkSession
    send_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    files, root = file_system(folder)
    files.create_dir(root)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.array([end_id], encoder.kind).tobytes()

        def encoded():
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1)
                for i in range(0, len(ids), 64):
                    some = [x or "" for x in texts.slice(i, 64).to_pylist()]
                    for doc_id, data in zip(ids[i:i + 64], encoder(some), strict=True):
                        yield doc_id, data + end

        about = write_shard(folder, encoded(), len(end))
        yield pa.RecordBatch.from_pylist([about] if about else [], schema=pa.schema(
            [("file", pa.string()), ("least_id", pa.int64()), ("n_documents", pa.int64()),
             ("n_tokens", pa.int64())]))

    rows = documents.select(documents[id_column].cast("long").alias("id"),
                            documents[text_column].alias("text"))
    shards = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        encode, "file string, least_id long, n_documents long, n_tokens long").collect()
    # One row per file. Files without ids in any row hold the rows that come first.
    manifest, first = [], 0
    for shard in sorted((x.asDict() for x in shards),
                        key=lambda x: (x["least_id"] is not None, x["least_id"] or 0)):
        manifest.append({**shard, "first_token": first})
        first += shard["n_tokens"]
    with files.open_output_stream(f"{root}/manifest.json") as out:
        out.write(json.dumps(manifest).encode())
    return manifest


def read_tokens(spark: SparkSession, folder: str, manifest: list[dict]) -> DataFrame:
    """One row per document in the files: doc_id, start, n_tokens, ids_crc32."""
    send_package(spark)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not manifest:
        return spark.createDataFrame([], schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                rows = [(doc_id, first + at, len(ids), zlib.crc32(ids))
                        for doc_id, at, ids in TokenFile(f"{folder}/{name}").documents()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame([(x["file"], x["first_token"]) for x in manifest],
                                   "file string, first_token long")
    return listed.repartition(len(manifest)).mapInArrow(digest, schema)


def tokenized(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``documents`` as token files in the shared folder and read them back."""
    folder = run_folder(documents.sparkSession, "tokens")
    return read_tokens(documents.sparkSession, folder,
                       write_tokens(documents, folder, tokenizer_file))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode ``documents`` with the tokenizer word_bpe_49k.json of the folder TOKENIZER_DIR."""
    return tokenized(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                     os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
