"""Landed offsets as ranges, against a plain set of offsets."""

import os
import random

import pytest
from helpers import nested, raw_frame, rules_list

from gaugeflow.plans.logs import logs_to_metrics
from gaugeflow.streaming import offsets, services

RECORDS = "kpartition int, koffset long, value string"


def test_ranges_match_a_set(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 7)
    pick = random.Random(3)
    ranges, seen = spark.createDataFrame([], offsets.RANGES), set()
    for n in range(4):
        keys = [(pick.randint(0, 2), pick.randint(n * 15, n * 15 + 30)) for _ in range(40)]
        records = spark.createDataFrame([(*k, "x") for k in keys], RECORDS)
        got = sorted((r.kpartition, r.koffset) for r in offsets.not_landed(ranges, records).collect())
        assert got == sorted(set(keys) - seen)
        seen |= set(keys)
        found = offsets.with_landed(ranges, records).collect()
        assert {(r.kpartition, i) for r in found for i in range(r.first, r.last + 1)} == seen
        assert len(found) == sum((p, i - 1) not in seen for p, i in seen)
        ranges = spark.createDataFrame(found, offsets.RANGES)


def test_state_stays_small_over_many_batches(spark, tmp_path):
    made, landed = [], str(tmp_path / "landed")
    for n in range(12):
        batch = spark.createDataFrame([(p, n * 5 + i, "x") for p in (0, 1) for i in range(-2, 5)], RECORDS)
        assert services.new_records(batch, landed, n, made).count() == (14 if n == 0 else 10)
    # A batch that is replayed gets the same records again.
    assert services.new_records(batch, landed, 11, made).count() == 10
    assert spark.read.parquet(services.latest_version(spark, landed)).count() == 2
    assert len([f for f in os.listdir(landed) if f.startswith("version=")]) <= services.KEPT_VERSIONS


@pytest.mark.parametrize("start", ["samples", "documents", "gauges", "snapshot"])
def test_repeated_keys_in_the_first_query_of_a_session(spark, tmp_path, start):
    """Streams accept an object that repeats a key, as batch jobs do; the last value counts."""
    line = nested("[OTHER_COUNT] [2026-03-02 10:00:00] [c] 7")[:-1] + ', "message": %s}'
    line %= '"[OTHER_COUNT] [2026-03-02 10:00:00] [c] 8"'
    metric = ('{"name":"x","name":"n","type":"gauge","time":"2026-03-02 10:00:00","labels":{"host":"h"},'
              '"values":{"doubleValue":1,"doubleValue":8}}')
    fresh, out, progress = spark.newSession(), str(tmp_path / "out"), str(tmp_path / "progress")
    raw_frame(spark, [line if start in ("samples", "documents") else metric]).write.parquet(
        f"{tmp_path}/in/{'raw_messages' if start in ('samples', 'documents') else 'metric_records'}.parquet")
    drain = {"availableNow": True}
    if start == "samples":
        query = services.start_logs_to_metrics(services.raw_stream_source(fresh, f"{tmp_path}/in"),
                                               rules_list(), out, f"{out}-rejects", progress, drain)
    elif start == "documents":
        query = services.start_raw_to_metric_json(services.raw_stream_source(fresh, f"{tmp_path}/in"),
                                                  rules_list(), out, progress, drain)
    elif start == "gauges":
        query = services.start_latest_gauges(services.metric_stream_source(fresh, f"{tmp_path}/in"),
                                             out, progress, drain)
    else:
        query = services.start_gauge_snapshot(services.metric_stream_source(fresh, f"{tmp_path}/in"),
                                              out, f"{out}-text", progress, trigger=drain)
    query.awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1
    assert '"doubleValue":8.0' in rows[0].doc if start == "documents" else rows[0].value == 8.0
    if start == "samples":
        assert logs_to_metrics(raw_frame(spark, [line]), rules_list()).first().value == 8.0


def test_latest_gauges_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(services, "MERGED_BATCHES", 3)
    monkeypatch.setattr(services, "FILES_PER_BATCH", 1)
    doc = ('{"name":"%s","type":"gauge","time":"2026-03-02 10:00:%02d","labels":{"host":"h"},'
           '"values":{"doubleValue":%d}}')
    for n in range(8):
        docs = [doc % (name, n, n) for name in ["each"] + [f"only{n}"]]
        raw_frame(spark, docs, partition=n).coalesce(1).write.parquet(f"{tmp_path}/in/metric_records-{n}.parquet")
    out = str(tmp_path / "out")
    services.start_latest_gauges(services.metric_stream_source(spark, f"{tmp_path}/in"), out,
                                 str(tmp_path / "progress"), {"availableNow": True}).awaitTermination()
    got = {r.name: r.value for r in services.read_latest_gauges(spark, out).collect()}
    assert got == {"each": 7.0} | {f"only{n}": float(n) for n in range(8)}
    assert len([f for f in os.listdir(out) if f.startswith("batch=")]) < 8
