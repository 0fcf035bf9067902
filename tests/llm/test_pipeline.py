"""The pipeline's stages, each on what the one before kept."""

import os
from collections import Counter

from corpus_pipeline import STAGES, run, source_mix


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    item = spark.read.parquet(f"{tables_dir}/benchmark.parquet").first().text
    plain = [f"the {i} words of text number {i} are only its own {i * 7}" for i in range(6)]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(plain)]
    rows += [(10, plain[0], "en", "s0", 1), (11, None, None, None, None), (12, "123 456", "en", "s0", 7),
             (13, f"before {item} after", "en", "s1", 1)]
    docs = spark.createDataFrame(rows, spark.read.parquet(f"{tables_dir}/documents.parquet").schema)
    kept = []
    for _, stage in STAGES[:4]:
        docs = stage(spark, docs, tables_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted({r.doc_id for r in docs.collect()}))
    assert kept[:3] == [[0, 1, 2, 3, 4, 5, 10, 13], [0, 1, 2, 3, 4, 5, 13], [0, 1, 2, 3, 4, 5]]
    assert set(kept[3]) <= set(range(6)) and docs.count() >= 7


def test_large_source_of_low_weight_keeps_its_share(spark):
    sources = [f"s{i:02d}" for i in range(19)] + [None]
    rows = [(f"{s} {i} " + "word " * 38, s, i) for s in sources for i in range(80 if s == "s01" else 10)]
    docs = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)] + [(None, " ", "s01", 0)],
                                 "doc_id long, text string, source string, size int")
    kept = source_mix(spark, docs, "")
    assert kept.columns == docs.columns
    times = Counter((r.source, r.doc_id) for r in kept.collect())
    found = {s: sum(n for (t, _), n in times.items() if t == s) for s in sources}
    # The others reach twice their words, which leaves 25 of its 80 documents to the large one.
    assert abs(found.pop("s01") - 25) <= 1 and set(found.values()) == {20}
    assert source_mix(spark, docs.limit(0), "").count() == 0


def test_whole_run(spark):
    rows = run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    assert len(rows) > 100 and sorted(r.start for r in rows)[0] == 0
