"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text falls into one of a few bins, and each bin has a value in the feature's
lookup table. The tables are learned by cyclic boosting: feature by feature, round after round, a
shallow tree over the bins is fitted to what the model still gets wrong, and a small part of it is
added to that feature's table. Then the pairs of features that explain most of the remaining error
get tables of their own in the same way. A score is the sum of the looked-up values, put through
the logistic function, so it can be read off table by table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import text
from gaugeflow.llm.shared import send_package, written

FEATURES = ["bytes", "words", "word_bytes", "upper", "digits", "symbols", "bars", "sentence_ends",
            "lines", "distinct_words", "repeated_words", "symbol_ended", "longest_word"]

#: The model is learned from at most this many labelled texts.
LEARN_ROWS = 20_000


def _is(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_UPPER = _is("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _is("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
_DIGIT = _is("0123456789")
_SYMBOL = _is("!\"#$%&()*+/:;<=>?@[\\]^_`{|}~")
_PLAIN_END = _LETTER | _DIGIT | _is(".,'-")


def text_features(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of FEATURES for each text; all are 0 for an empty one."""
    begin, end, first = text.word_spans(data, starts)
    hashes = text.span_hashes(text.prefix_hashes(data), begin, end)

    def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[edges[1:]] - sums[edges[:-1]]

    size, words = np.diff(starts), np.diff(first)
    letters = per_text(_LETTER[data], starts)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[first[(first > 0) & (first < len(hashes))]] = False
    distinct = [len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)]
    longest = [int((end[a:b] - begin[a:b]).max()) if b > a else 0
               for a, b in zip(first[:-1], first[1:], strict=True)]
    by_bytes, by_words = np.maximum(size, 1), np.maximum(words, 1)
    odd_end = ~_PLAIN_END[data[end - 1]] if len(end) else np.zeros(0, bool)
    return np.column_stack([
        np.log1p(size), np.log1p(words), letters / by_words,
        per_text(_UPPER[data], starts) / np.maximum(letters, 1),
        per_text(_DIGIT[data], starts) / by_bytes, per_text(_SYMBOL[data], starts) / by_bytes,
        per_text(data == ord("|"), starts) / by_words,
        per_text(data == ord("."), starts) / by_words, per_text(data == ord("\n"), starts) / by_words,
        np.array(distinct) / by_words, per_text(again, first) / by_words,
        per_text(odd_end, first) / by_words, np.log1p(longest)]).astype(np.float32)


def feature_table(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id and the FEATURES of every text, as an array; a null text counts as empty."""
    send_package(documents.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text.utf8(batch.column(1))
            for a, b in text.pieces(starts):
                rows = text_features(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(list(rows), pa.list_(pa.float32()))],
                    ["id", "features"])

    return documents.select(documents[id_column].cast("long").alias("id"),
                            documents[text_column].alias("text")).mapInArrow(
        features, "id long, features array<float>")


def _best_cut(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """The gain of the best cut of a row of bins in two, and the first bin of the right side."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = (g[:-1] ** 2 / (w[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + ridge)
            - g[-1] ** 2 / (w[-1] + ridge))
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


class AdditiveModel:
    """Lookup tables for single features and for pairs of them; see the module's text."""

    def __init__(self, bins: int = 32, rounds: int = 150, pairs: int = 6, pair_bins: int = 8,
                 rate: float = 0.1, leaves: int = 4, ridge: float = 1.0) -> None:
        self.bins, self.rounds, self.n_pairs, self.pair_bins = bins, rounds, pairs, pair_bins
        self.rate, self.leaves, self.ridge = rate, leaves, ridge

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, x[:, j], "right")
                                for j, c in enumerate(self.cuts)])

    def _coarse(self, binned: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
        a, b = (binned[:, j] * self.pair_bins // self.bins for j in pair)
        return a * self.pair_bins + b

    def _tree(self, gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """A value for each bin, equal within each of a few runs of bins."""
        runs = [(0, len(gradient))]
        while len(runs) < self.leaves:
            cuts = [(*_best_cut(gradient[a:b], weight[a:b], self.ridge), a, b)
                    for a, b in runs if b - a > 1]
            if not cuts or max(cuts)[0] <= 1e-9:
                break
            _, at, a, b = max(cuts)
            runs.remove((a, b))
            runs += [(a, a + at), (a + at, b)]
        out = np.zeros(len(gradient))
        for a, b in runs:
            out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + self.ridge)
        return out

    def _pair_tree(self, gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        """Cut the table along its better side, then each half along the other; with the gain."""
        best = (-1.0, np.zeros_like(gradient))
        for turned in (False, True):
            g, w = (gradient.T, weight.T) if turned else (gradient, weight)
            gain, at = _best_cut(g.sum(1), w.sum(1), self.ridge)
            out = np.zeros_like(g)
            for half in (slice(0, at), slice(at, None)):
                more, cut = _best_cut(g[half].sum(0), w[half].sum(0), self.ridge)
                gain += more
                for side in (slice(0, cut), slice(cut, None)):
                    out[half, side] = g[half, side].sum() / (w[half, side].sum() + self.ridge)
            best = max(best, (gain, out.T if turned else out), key=lambda x: x[0])
        return best

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from rows of features and labels 0 and 1; without both labels, a constant."""
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1]))
                     if len(c) else np.zeros(0) for c in x.T]
        self.tables = np.zeros((x.shape[1], self.bins))
        self.pairs, self.pair_tables = [], np.zeros((0, self.pair_bins ** 2))
        rate = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(rate / (1 - rate)))
        if len(np.unique(y)) < 2:
            return self
        binned, total = self._binned(x), np.full(len(y), self.base)

        def errors(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

        for _ in range(self.rounds):
            for j in range(x.shape[1]):
                step = self.rate * self._tree(*errors(binned[:, j], self.bins))
                self.tables[j] += step
                total += step[binned[:, j]]
        side = (self.pair_bins, self.pair_bins)
        cells = {p: self._coarse(binned, p) for p in combinations(range(x.shape[1]), 2)}
        gains = {p: self._pair_tree(*(e.reshape(side) for e in errors(c, self.pair_bins ** 2)))[0]
                 for p, c in cells.items()}
        self.pairs = sorted(gains, key=gains.get, reverse=True)[:self.n_pairs]
        self.pair_tables = np.zeros((len(self.pairs), self.pair_bins ** 2))
        for _ in range(self.rounds // 2):
            for k, p in enumerate(self.pairs):
                grid = (e.reshape(side) for e in errors(cells[p], self.pair_bins ** 2))
                step = self.rate * self._pair_tree(*grid)[1].ravel()
                self.pair_tables[k] += step
                total += step[cells[p]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        binned, total = self._binned(x), np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[binned[:, j]]
        for p, table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[self._coarse(binned, p)]
        return 1 / (1 + np.exp(-total))


def quality_scores(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "quality",
                   folds: int = 3, held_fold: int = 1, learn_rows: int = LEARN_ROWS) -> DataFrame:
    """One row per document: id, held_out, score, predicted.

    The model is learned from at most ``learn_rows`` labelled texts outside the held-out fold, the
    first in the order of a hash of their ids; a document is in the fold that the crc32 of its id
    gives. Only the text of a document decides its score. Null and empty texts get a score too.
    Rows without a label, or with a label other than 0 or 1, teach nothing. Without any labels,
    every score is 0.5.
    """
    rows = written(feature_table(documents, id_column, text_column), "quality-features")
    held = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % folds == held_fold,
                      F.lit(False))
    marks = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
    known = rows.where(~held).join(marks, "id")
    # Only the share of hashes that holds about twice as many rows is put in order and collected.
    place, n_known = F.xxhash64("id"), known.count()
    first = place / 2.0 ** 64 + 0.5 <= (2 * learn_rows + 100) / max(n_known, 1)
    known = known.where(first).orderBy(place, "id", "label").limit(learn_rows).select(
        "features", "label").toPandas()
    x = np.array(known["features"].tolist(), np.float32).reshape(len(known), len(FEATURES))
    model = AdditiveModel().fit(x, known["label"].to_numpy(np.float64))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"),
                 pa.array(model.score(values.reshape(-1, len(FEATURES))), pa.float64())],
                ["id", "held_out", "score"])

    scores = rows.select("id", held.alias("held_out"), "features").mapInArrow(
        scored, "id long, held_out boolean, score double")
    return scores.select(F.col("id").alias(id_column), "held_out", "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text of ``documents`` with a model learned from ``labels``."""
    return quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/labels.parquet"))
