"""Run the streaming services over captured tables until the input is drained.

Each function starts its service with an ``availableNow`` trigger on a fresh folder under the
cluster's checkpoint folder, waits for it to process everything present, and returns what the
service wrote, read back as a DataFrame. Run again with the same folders, a service resumes from
its checkpoint instead of starting over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.schemas import GAUGE_COLUMNS, RAW_RECORD_SCHEMA
from gaugeflow.sources.files import exists
from gaugeflow.sources.rules import read_rules
from gaugeflow.streaming import services

DRAIN = {"availableNow": True}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def raw_stream_source(spark: SparkSession, tables_dir: str,
                      starting: str = "earliest") -> DataFrame:
    """The raw topic read as a stream and landed unchanged, one row per record.

    With ``starting="latest"`` only records that are appended after the start are read.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be earliest or latest")
    root = services.scratch_root(spark, "raw_stream_source")
    out, checkpoint = os.path.join(root, "records"), os.path.join(root, "checkpoint")
    stream = services.raw_stream_source(spark, tables_dir)
    if starting == "latest":
        services.skip_existing(stream, checkpoint)
    _run(services.start_copy(stream, out, checkpoint, DRAIN))
    if not exists(spark, out):
        return spark.createDataFrame([], RAW_RECORD_SCHEMA)
    return spark.read.parquet(out).drop("batch")


def raw_to_metric_json_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric documents appended by the log service, keyed by record and ordinal."""
    root = services.scratch_root(spark, "raw_to_metric_json_stream")
    out = os.path.join(root, "metric_topic")
    _run(services.start_raw_to_metric_json(
        services.raw_stream_source(spark, tables_dir), read_rules(spark, tables_dir), out,
        os.path.join(root, "checkpoint"), DRAIN))
    return spark.read.parquet(out).drop("batch")


def metric_stream_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the metric folder sink."""
    return raw_to_metric_json_stream(spark, tables_dir).select("doc")


def logs_to_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples table written by the streaming log-to-metrics job."""
    root = services.scratch_root(spark, "logs_to_metrics_stream")
    samples, rejects = os.path.join(root, "samples"), os.path.join(root, "rejects")
    _run(services.start_logs_to_metrics(
        services.raw_stream_source(spark, tables_dir), read_rules(spark, tables_dir), samples,
        rejects, os.path.join(root, "checkpoint"), DRAIN))
    return spark.read.parquet(samples).drop("batch")


def reject_quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw records appended to the quarantine folder."""
    root = services.scratch_root(spark, "reject_quarantine_stream")
    out = os.path.join(root, "quarantine")
    _run(services.start_reject_quarantine(
        services.raw_stream_source(spark, tables_dir), read_rules(spark, tables_dir), out,
        os.path.join(root, "checkpoint"), DRAIN))
    return spark.read.parquet(out).drop("batch")


def metric_records_to_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed samples table landed from the metric topic."""
    root = services.scratch_root(spark, "metric_records_to_table_stream")
    samples, rejects = os.path.join(root, "samples"), os.path.join(root, "rejects")
    _run(services.start_metric_records_to_table(
        services.metric_stream_source(spark, tables_dir), samples, rejects,
        os.path.join(root, "checkpoint"), DRAIN))
    return spark.read.parquet(samples).drop("batch")


def latest_gauges_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value per series after the last batch of the metric stream."""
    root = services.scratch_root(spark, "latest_gauges_stream")
    out = os.path.join(root, "latest")
    _run(services.start_latest_gauges(services.metric_stream_source(spark, tables_dir), out,
                                      os.path.join(root, "checkpoint"), DRAIN))
    return services.read_latest_gauges(spark, out)


def _snapshot_run(spark: SparkSession, tables_dir: str, name: str):
    root = services.scratch_root(spark, name)
    snap, expo = os.path.join(root, "snapshot"), os.path.join(root, "exposition")
    _run(services.start_gauge_snapshot(services.metric_stream_source(spark, tables_dir), snap,
                                       expo, os.path.join(root, "checkpoint"), trigger=DRAIN))
    return snap, expo


def gauge_snapshot_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exporter's snapshot after the last batch."""
    snap, _ = _snapshot_run(spark, tables_dir, "gauge_snapshot_stream")
    return spark.read.parquet(services.latest_version(spark, snap)).select(*GAUGE_COLUMNS)


def exposition_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exposition text published after the last batch, one row per line."""
    _, expo = _snapshot_run(spark, tables_dir, "exposition_stream")
    # A label may hold a carriage return, which would otherwise end a line.
    text = spark.read.option("lineSep", "\n").text(services.latest_version(spark, expo))
    return text.withColumnRenamed("value", "line")
