"""Quality and language models: held-out accuracy on the tables, and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.language import document_languages, in_known_languages, languages
from gaugeflow.llm.quality import AdditiveModel, document_quality, quality_scores


@pytest.fixture(scope="module")
def larger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_quality(spark, larger):
    labels = spark.read.parquet(f"{larger}/labels.parquet")
    rows = document_quality(spark, larger).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_held_out_languages(spark, larger):
    known = spark.read.parquet(f"{larger}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, larger).where("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97


def test_pairs_learn_what_single_features_cannot():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = AdditiveModel().fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


ODD = [(None, "no id", "en"), (1, None, "en"), (2, "", None), (3, "123 !!", "en"), (4, "é", "fr"),
       (5, "plain words here", "en"), (5, "plain words here", "en"), (6, "long " * 400_000, "en")]


def test_odd_rows(spark):
    documents = spark.createDataFrame([(*r, 1) for r in ODD],
                                      "doc_id long, text string, lang string, features int")
    found = {r.doc_id: r for r in languages(documents).collect()}
    assert len(found) == 7 and languages(documents).count() == len(ODD)
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    labels = spark.createDataFrame([(5, 1), (4, 0), (6, None)], "doc_id long, quality int")
    for marks in (labels, labels.limit(0)):
        scores = quality_scores(documents, marks).collect()
        assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_are_kept_where_no_language_is_labelled(spark, label):
    documents = spark.createDataFrame([(i, t, label) for i, (_, t, _) in enumerate(ODD)],
                                      "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in in_known_languages(documents).collect()) == [0, 4, 5, 6, 7]


def test_found_languages_replace_the_labels(spark, larger):
    documents = spark.read.parquet(f"{larger}/documents.parquet")
    known = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    # Half of the labels are hidden, and some are wrong.
    hidden = documents.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang"))
                                  .when(F.col("doc_id") % 21 == 0, "fr"))
    found = in_known_languages(hidden)
    assert found.columns == documents.columns
    rows = [(r.lang, known[r.doc_id]) for r in found.collect() if known[r.doc_id]]
    assert np.mean([a == b for a, b in rows]) > 0.95 and len({a for a, _ in rows}) > 1


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert languages(documents).count() == 0
    assert quality_scores(documents, labels).count() == 0
