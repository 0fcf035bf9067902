"""Removal of lines that several documents share, such as menus, banners and license lines.

Every line is normalised and hashed, the documents that hold each hash are counted, and lines of
too many documents go from all but the first of them. Only hashes are shuffled until the lines that
stay are put together again. A few lines are found in a large part of all documents: hashes with
more than one part in HOT of all lines can only be HOT in number, so they are broadcast, and no
task has to hold the documents of such a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.shared import written

HOT = 100_000

#: White space that does not count at the ends of a line.
SPACE = " \t\n\x0b\f\r"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What document_lines gives, as DuckDB SQL over ``documents``.
DOCUMENT_LINES_SQL = r"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM placed),
firsts AS (SELECT key, min(doc_id) AS first FROM keyed WHERE length(key) >= 10 GROUP BY key),
judged AS (
    SELECT doc_id, place, line, coalesce(doc_id > first, false) AS gone
    FROM keyed LEFT JOIN firsts USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key_hash(line: Column, min_chars: int) -> Column:
    """The hash of a line without its case and outer white space; null for short lines."""
    key = F.btrim(line, F.lit(SPACE))
    # lower() would change other letters than A-Z, which lines of single bytes do not have.
    key = F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(
        F.translate(key, _UPPER, _LOWER))
    return F.when(F.char_length(key) >= min_chars, F.xxhash64(key))


def _without(lines: Column, dropped: Column) -> Column:
    """The lines but those at the places ``dropped``, which are in order; joined to a text."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(F.size(lines)))
    # The inner function would split the text anew for each place, if it did not get the lines.
    return F.transform(F.array(lines), lambda own: F.array_join(F.flatten(F.zip_with(
        before, after, lambda a, b: F.slice(own, a + 2, b - a - 1))), "\n"))[0]


def without_repeated_lines(documents: DataFrame, max_documents: int = 1, min_chars: int = 10,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_lines, n_dropped, kept.

    Lines are compared without A-Z case and outer white space, by 64-bit hashes. Lines with at
    least ``min_chars`` characters that more than ``max_documents`` documents hold go from all of
    them but the one with the smallest id, which keeps them however often it has them; all other
    lines stay as they are. A null or empty text has one empty line. Rows without an id count as
    one document before all others. Other rows that share an id are documents of their own in
    the count, and keep or lose a line together.
    """
    lowest = F.lit(-(1 << 63))
    text = F.coalesce(documents[text_column], F.lit(""))
    texts = documents.select(F.coalesce(documents[id_column].cast("long"), lowest).alias("id"),
                             text.alias("text"), F.xxhash64(text).alias("text_hash"))
    hashed = written(texts.select("id", "text_hash", F.transform(
        _lines(F.col("text")), lambda x: _key_hash(x, min_chars)).alias("hashes")), "line-hashes")
    held = hashed.select("id", F.explode(F.array_distinct("hashes")).alias("hash"))
    repeated = written(held.where("hash is not null").groupBy("hash").agg(
        F.count("*").alias("documents"), F.min("id").alias("first"))
        .where(F.col("documents") > max_documents), "repeated-lines")

    n_lines = hashed.agg(F.sum(F.size("hashes"))).first()[0] or 0
    is_hot = F.col("documents") * HOT > n_lines
    hot = F.broadcast(repeated.where(is_hot).select("hash", "first"))
    lines = hashed.select("id", "text_hash", F.posexplode("hashes").alias("place", "hash"))
    lines = lines.where("hash is not null")
    gone = lines.join(hot, "hash").unionByName(
        lines.join(hot, "hash", "left_anti")
        .join(repeated.where(~is_hot).select("hash", "first"), "hash")).where("id > first")
    gone = gone.groupBy("id", "text_hash").agg(
        F.sort_array(F.collect_set("place")).alias("dropped"))

    lines = _lines(F.col("text"))
    return texts.join(gone, ["id", "text_hash"], "left").select(
        F.when(F.col("id") != lowest, F.col("id")).alias(id_column),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
            _without(lines, F.col("dropped"))).alias("kept"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines ``documents`` have and lose as shared ones, with a checksum of the rest."""
    rows = without_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
