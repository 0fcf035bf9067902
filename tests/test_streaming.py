"""Streaming services: resume from saved progress, copies across batches counted once."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import nested, raw_frame, rules_list

from gaugeflow import jobs
from gaugeflow.schemas import RAW_RECORD_SCHEMA
from gaugeflow.sources.records import distinct_records
from gaugeflow.streaming import jobs as streams
from gaugeflow.streaming import services

TS = "2026-03-02 10:00:00"
DRAIN = {"availableNow": True}


def _write_file(df, path):
    """One Parquet file, as the topic captures are stored."""
    frame = df.toPandas()
    frame["kafka_ts"] = frame["kafka_ts"].dt.tz_localize("UTC")
    schema = pa.schema([("kpartition", pa.int32()), ("koffset", pa.int64()),
                        ("kafka_ts", pa.timestamp("us", tz="UTC")), ("kafka_key", pa.binary()),
                        ("value", pa.binary())])
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_logs_to_metrics_stream_resumes_exactly_once(spark, tmp_path):
    source = tmp_path / "topic"
    lines = [nested(f"[OTHER_COUNT] [{TS}] [c{i}] {i}") for i in range(6)] + ["not json"]
    records = raw_frame(spark, lines)
    first = records.where("koffset < 4")
    # The second file repeats record 3, as a re-read of the topic would.
    second = records.where("koffset >= 3")
    source.mkdir()
    _write_file(first, str(source / "raw_messages.parquet"))
    samples, rejects = str(tmp_path / "samples"), str(tmp_path / "rejects")
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        stream = services.read_table_stream(spark, str(source), "raw_messages", RAW_RECORD_SCHEMA)
        _drain(services.start_logs_to_metrics(stream, rules_list(), samples, rejects, checkpoint,
                                              DRAIN))

    run()
    assert spark.read.parquet(samples).count() == 4
    _write_file(second, str(source / "raw_messages-2.parquet"))
    run()
    out = spark.read.parquet(samples)
    assert sorted(r["koffset"] for r in out.collect()) == [0, 1, 2, 3, 4, 5]
    assert [r["reject_reason"] for r in spark.read.parquet(rejects).collect()] == ["invalid_json"]
    run()
    assert spark.read.parquet(samples).count() == 6
    assert os.path.isdir(checkpoint)


@pytest.fixture(scope="module")
def split_tables(spark, tables_dir, tmp_path_factory):
    """The captured tables as folders of one file per run of topic partitions, and a late file of copies."""
    root = tmp_path_factory.mktemp("split")
    shutil.copy(f"{tables_dir}/farm_rules.parquet", root)
    for table in ("raw_messages", "metric_records"):
        rows = spark.read.parquet(f"{tables_dir}/{table}.parquet")
        rows.repartitionByRange(2, "kpartition").write.parquet(f"{root}/{table}.parquet")
        rows.where("koffset % 3 = 0").coalesce(1).write.parquet(f"{root}/{table}-2.parquet")
    return str(root)


SAME_AS_BATCH = {
    "raw_stream_source": lambda spark, d: distinct_records(
        spark.read.parquet(f"{d}/raw_messages.parquet")),
    "raw_to_metric_json_stream": jobs.encode_metric_json,
    "logs_to_metrics_stream": jobs.logs_to_metrics,
    "reject_quarantine_stream": jobs.reject_bad_messages,
    "metric_records_to_table_stream": jobs.decode_metric_json,
    "latest_gauges_stream": jobs.latest_gauges,
    "gauge_snapshot_stream": jobs.current_gauges,
    "exposition_stream": jobs.metric_json_to_exposition,
}


@pytest.mark.parametrize("name", SAME_AS_BATCH)
def test_many_batches_give_the_batch_result(spark, tables_dir, split_tables, monkeypatch, name):
    monkeypatch.setattr(services, "FILES_PER_BATCH", 1)
    got = getattr(streams, name)(spark, split_tables)
    want = SAME_AS_BATCH[name](spark, tables_dir)
    columns = [c for c in want.columns if c in got.columns]
    assert set(got.columns) <= set(want.columns)
    rows = [sorted(map(str, df.select(*columns).collect())) for df in (got, want)]
    assert rows[0] == rows[1] and rows[0]


def test_latest_reads_nothing_of_a_finished_table(spark, split_tables):
    assert streams.raw_stream_source(spark, split_tables, starting="latest").count() == 0


def test_latest_value_across_batches_follows_the_order_of_samples(spark, tmp_path):
    """Equal times in two batches: the record with the later broker time wins, not the later batch."""
    value = ('{"name":"memory","type":"gauge","time":"2026-03-02 10:00:00","labels":{"host":"h",'
             '"component":"a\\rb","farm":"f","metric":"m"},"values":{"doubleValue":%d}}')
    for n, second in enumerate((50, 10)):
        rows = [(0, n, f"2026-03-02 10:00:{second}", value % n)]
        df = spark.createDataFrame(rows, "kpartition int, koffset long, t string, v string")
        df = df.selectExpr("kpartition", "koffset", "cast(t as timestamp) kafka_ts", "cast(v as binary) value")
        df.coalesce(1).write.parquet(f"{tmp_path}/in/metric_records{'-2' * n}.parquet")
        snapshot, text = f"{tmp_path}/snapshot", f"{tmp_path}/text"
        _drain(services.start_gauge_snapshot(
            services.metric_stream_source(spark, f"{tmp_path}/in"), snapshot, text,
            f"{tmp_path}/checkpoint", trigger=DRAIN))
    assert [r.value for r in spark.read.parquet(services.latest_version(spark, snapshot)).collect()] == [0.0]
