"""Language identification with string kernels.

Two texts are alike as far as they hold the same character sequences: the blended-spectrum presence
kernel counts the byte sequences of one to three bytes that occur in both, whatever their number,
over the geometric mean of the two counts. Comparing a text with every labelled one would not
scale, so a few landmark texts stand for all (Nyström's method), and one ridge regression per
language against the rest is solved in their span. Because the kernel is a dot product of presence
vectors, the landmarks and weights fold into one matrix, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm import text
from gaugeflow.llm.shared import send_package

#: Byte sequences are told apart by a hash of this many values.
SLOTS = 1 << 13
LONGEST = 3

#: At most so many labelled texts of each language are learned from, and so many are landmarks.
LEARN_EACH = 400
LANDMARKS_EACH = 60

UNKNOWN = "und"


def _folded() -> np.ndarray:
    """Bytes by what they say of a language: lower-case letters, and one value for the rest."""
    codes = np.arange(256, dtype=np.uint32)
    codes[65:91] += 32
    plain = (codes < 97) | ((codes > 122) & (codes < 128))
    codes[plain] = 32
    return codes


_FOLDED = _folded()


def presence(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text, 1 in the slots of the sequences of one to LONGEST bytes that it holds."""
    out = np.zeros((len(starts) - 1, SLOTS), np.uint8)
    codes = _FOLDED[data]
    runs, grams = codes, []
    for n in range(1, LONGEST + 1):
        if n > 1:
            runs = runs[:-1] * np.uint32(256) + codes[n - 1:]
        grams.append((runs + np.uint32(n << 24)) * np.uint32(2654435761) >> np.uint32(19))
    for row, a, b in zip(out, starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        for n, slots in enumerate(grams):
            row[slots[a:max(a, b - n)]] = 1
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


class KernelClassifier:
    """Ridge regressions over landmark similarities, one per language."""

    def __init__(self, landmarks_each: int = LANDMARKS_EACH, ridge: float = 1e-3) -> None:
        self.landmarks_each, self.ridge = landmarks_each, ridge

    def fit(self, rows: np.ndarray, languages: list[str]) -> KernelClassifier:
        """Learn from presence vectors and their languages, which may be none."""
        self.languages = sorted(set(languages))
        owner = np.array([self.languages.index(x) for x in languages], int)
        chosen = [i for k in range(len(self.languages))
                  for i in np.flatnonzero(owner == k)[:self.landmarks_each]]
        units = _unit(rows)
        marks = units[chosen]
        seen, among = units @ marks.T, (marks @ marks.T).astype(np.float64)
        seen = seen.astype(np.float64)
        # Each language weighs the same, however many of its texts there are.
        weight = 1 / np.maximum(np.bincount(owner, minlength=len(self.languages)), 1)[owner]
        target = np.where(owner[:, None] == np.arange(len(self.languages)), 1.0, -1.0)
        left = seen.T @ (seen * weight[:, None]) + self.ridge * among
        left += 1e-6 * np.eye(len(chosen))
        self.matrix = (marks.T @ np.linalg.solve(left, seen.T @ (target * weight[:, None]))
                       ).astype(np.float32) if chosen else np.zeros((SLOTS, 0), np.float32)
        return self

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each row, and a score from 0 to 1."""
        if not self.languages:
            return [UNKNOWN] * len(rows), np.zeros(len(rows))
        values = _unit(rows) @ self.matrix
        best = values.argmax(1)
        return ([self.languages[k] for k in best],
                np.clip((values[np.arange(len(rows)), best] + 1.0) / 2, 0, 1).astype(np.float64))

    def label(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language and score of each text; ``und`` and 0 where there is no letter."""
        data, starts = text.utf8(texts)
        names, scores = [], np.zeros(len(texts))
        for a, b in text.pieces(starts, rows=256):
            part, edges = data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]
            found, scores[a:b] = self.predict(presence(part, edges))
            names += found
            plain = np.concatenate([[0], np.cumsum(_FOLDED[part] - 97 < 26)])
            for i in (a + np.flatnonzero(plain[edges[1:]] == plain[edges[:-1]])).tolist():
                if not any(map(str.isalpha, texts[i].as_py() or "")):
                    names[i], scores[i] = UNKNOWN, 0.0
        return names, scores


def _learned(documents: DataFrame, held: F.Column, learn_each: int) -> KernelClassifier:
    """A classifier from the first ``learn_each`` usable texts of each language by hash of the id.

    Only the share of hashes that holds about twice as many texts is put in order, so that a
    language with most of the documents does not send them all to one task.
    """
    place = F.xxhash64("id")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(place, "id"))
    usable = documents.where(~held & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.count("*").alias("texts"))
    first = place / 2.0 ** 64 + 0.5 <= (2 * learn_each + 100) / F.col("texts")
    chosen = (usable.select("id", "lang").join(F.broadcast(counts), "lang").where(first)
              .select("id", "lang").withColumn("nth", nth).where(F.col("nth") <= learn_each))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text.utf8(batch.column("text"))
            for a, b in text.pieces(starts, rows=256):
                rows = presence(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), batch.column("lang").slice(a, b - a),
                     pa.array([r.tobytes() for r in np.packbits(rows, axis=1)], pa.binary())],
                    ["id", "lang", "bits"])

    # The ids are bounded by the number of languages times ``learn_each``.
    sample = usable.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"])
    found = sorted(sample.select("id", "lang", "text").mapInArrow(
        packed, "id long, lang string, bits binary").collect())
    bits = np.frombuffer(b"".join(bytes(r.bits) for r in found), np.uint8)
    return KernelClassifier().fit(np.unpackbits(bits.reshape(len(found), -1), axis=1)
                                  if found else np.zeros((0, SLOTS), np.uint8),
                                  [r.lang for r in found])


def _is_held(doc_id: F.Column, folds: int, held_fold: int) -> F.Column:
    fold = F.crc32(doc_id.cast("string").cast("binary")) % folds
    return F.coalesce(fold == held_fold, F.lit(False))


def classifier(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               lang_column: str = "lang", folds: int = 4, held_fold: int = 2,
               learn_each: int = LEARN_EACH) -> Broadcast:
    """A classifier learned from at most ``learn_each`` labelled texts of each language.

    Documents of the held-out fold teach nothing; the crc32 of the id gives the fold.
    """
    send_package(documents.sparkSession)
    rows = documents.select(documents[id_column].cast("long").alias("id"),
                            documents[text_column].alias("text"),
                            documents[lang_column].alias("lang"))
    model = _learned(rows, _is_held(F.col("id"), folds, held_fold), learn_each)
    return documents.sparkSession.sparkContext.broadcast(model)


def languages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              lang_column: str = "lang", folds: int = 4, held_fold: int = 2) -> DataFrame:
    """One row per document: id, held_out, lang_pred, score.

    See ``classifier`` for what is learned from. Only the text of a document decides its
    prediction. A text that is null or has no letter is ``und`` with score 0, and so is every text
    where nothing could be learned.
    """
    model = classifier(documents, id_column, text_column, lang_column, folds, held_fold)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.value.label(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(names, pa.string()),
                 pa.array(scores, pa.float64())], ["id", "held_out", "lang_pred", "score"])

    doc_id = documents[id_column].cast("long")
    rows = documents.select(doc_id.alias("id"), documents[text_column].alias("text"),
                            _is_held(doc_id, folds, held_fold).alias("held_out"))
    out = rows.mapInArrow(predicted, "id long, held_out boolean, lang_pred string, score double")
    return out.withColumnRenamed("id", id_column)


def in_known_languages(documents: DataFrame, text_column: str = "text",
                       lang_column: str = "lang") -> DataFrame:
    """The documents whose language can be told, with the language found as their ``lang``.

    Only texts that are null or have no letter are left out. Documents labelled ``und`` teach
    nothing. Where nothing at all could be learned, every text with a letter is kept as it is.
    """
    model = classifier(documents.where(F.col(lang_column) != UNKNOWN), text_column=text_column,
                       lang_column=lang_column)
    if not model.value.languages:
        return documents.where(F.col(text_column).rlike(r"\p{L}"))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, _ = model.value.label(batch.column(text_column))
            place = batch.schema.get_field_index(lang_column)
            batch = batch.set_column(place, batch.schema.field(place), pa.array(names, pa.string()))
            yield batch.filter(pa.array([n != UNKNOWN for n in names], pa.bool_()))

    return documents.mapInArrow(known, documents.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of ``documents``, learned from its own ``lang`` column."""
    return languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
