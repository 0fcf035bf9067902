"""Shared lines against SQL over the documents, and odd rows."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import lines


def test_same_as_sql(spark, tables_dir):
    con = duckdb.connect()
    path = os.path.join(tables_dir, "documents.parquet")
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    want = sorted(con.execute(lines.DOCUMENT_LINES_SQL).fetchall())
    assert sorted(map(tuple, lines.document_lines(spark, tables_dir).collect())) == want
    assert sum(r[2] for r in want) > 0


def dedupe(spark, rows, **options):
    table = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, hash int")
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept)
                   for r in lines.without_repeated_lines(table, **options).collect()),
                  key=lambda r: (r[0] is not None, r))


@pytest.mark.parametrize("hot", [1, 100_000])
def test_odd_rows(spark, monkeypatch, hot):
    monkeypatch.setattr(lines, "HOT", hot)  # Both ways to find the lines that go.
    menu = "Home | About us"
    rows = [(3, f"{menu}\nown text\n{menu}"), (5, f"\t HOME | about us\r\n\nshort\nÉtude numéro un"),
            (6, f"short\nétude numéro un\n{menu}\n{menu}"), (7, menu), (8, None), (9, ""),
            (10, "Étude numéro un\n")]
    assert dedupe(spark, rows) == [
        (3, 3, 0, f"{menu}\nown text\n{menu}"), (5, 4, 1, "\nshort\nÉtude numéro un"),
        (6, 4, 2, "short\nétude numéro un"), (7, 1, 1, ""), (8, 1, 0, ""), (9, 1, 0, ""),
        (10, 2, 1, "")]
    assert dedupe(spark, []) == []


def test_rows_that_share_an_id(spark):
    line = "a line of some length"
    rows = [(None, line), (1, line), (1, line), (1, line + "\nmore")]
    assert dedupe(spark, rows) == [(None, 1, 0, line), (1, 1, 1, ""), (1, 1, 1, ""), (1, 2, 1, "more")]
    assert dedupe(spark, rows[1:]) == [(1, 1, 0, line), (1, 1, 0, line), (1, 2, 0, line + "\nmore")]


def test_threshold(spark):
    rows = [(i, f"in all of them\n{'in few of them' if i < 3 else i}") for i in range(1, 6)]
    kept = {r[0]: r[3] for r in dedupe(spark, rows, max_documents=2)}
    assert kept == {1: rows[0][1], 2: "in few of them", 3: "3", 4: "4", 5: "5"}


def test_very_long_text(spark):
    table = spark.range(2).select(F.col("id").alias("doc_id"), F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(60_000)), lambda i: F.concat(F.lit("line with number "), i)),
        "\n").alias("text"))
    found = lines.without_repeated_lines(table).select("doc_id", "n_dropped", F.length("kept"))
    assert sorted(map(tuple, found.collect()))[1] == (1, 60_000, 0)
