"""The two long-running services as Structured Streaming queries.

* The log service reads the raw topic, turns records into gauge samples and writes them on
  (as JSON metric documents or as a samples table), with rejects quarantined.
* The exporter reads the metric topic, keeps each series' latest value, drops series idle past
  the refresh interval and publishes a snapshot and its exposition text after every batch.

Every query keeps its progress in a checkpoint folder, so a stopped query resumes where it
left off. Batch outputs are written under a folder named by the batch id and replaced whole when
a batch is replayed after a failure, so each batch lands exactly once. Sources are Kafka topics
in production and folders of captured Parquet files in tests; the transformations are the same
DataFrame code as the batch jobs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from gaugeflow.functions.exposition import exposition_line
from gaugeflow.operators import gauges
from gaugeflow.operators.documents import metric_document
from gaugeflow.operators.farms import FarmRule
from gaugeflow.plans.logs import record_outcomes, rejects_of, samples_of
from gaugeflow.schemas import (GAUGE_COLUMNS, GAUGE_SCHEMA, METRIC_RECORD_SCHEMA, RAW_RECORD_SCHEMA,
                               SAMPLE_COLUMNS, SERIES)
from gaugeflow.sources.files import exists, hadoop_path
from gaugeflow.sources.metrics import DECODED_COLUMNS, metric_outcomes
from gaugeflow.streaming import offsets

# A batch takes at most so many new files of a captured table.
FILES_PER_BATCH = 100

# Versions of a snapshot or of saved progress that stay readable while newer ones are written.
KEPT_VERSIONS = 3

# The table of latest gauges is written whole once in so many batches.
MERGED_BATCHES = 100

# What the exporter remembers of each series: the gauge and its place in the order of samples.
STATE_COLUMNS = [*GAUGE_COLUMNS, "kafka_ts", "kpartition", "koffset"]


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new folder for one run under the cluster's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir must name a shared folder")
    return os.path.join(base, "gaugeflow", name, uuid.uuid4().hex)


def read_table_stream(spark: SparkSession, tables_dir: str, table: str, schema) -> DataFrame:
    """A stream of the Parquet files of one captured table, with a declared schema.

    The table is ``<table>.parquet``, a file or a folder of part files, and any later
    ``<table>-<part>.parquet`` beside it; each file is read once, in order of arrival.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(f"{tables_dir.rstrip('/')}/{table}*.parquet"))


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting: str = "earliest") -> DataFrame:
    """The raw topic read from Kafka, in the captured-table layout.

    ``starting`` is ``earliest`` or ``latest``; it counts for a query without saved progress.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", starting).load()
            .select(F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"),
                    F.col("timestamp").alias("kafka_ts"), F.col("key").alias("kafka_key"),
                    "value"))


def raw_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic as a stream: one row per record, bytes untouched."""
    return read_table_stream(spark, tables_dir, "raw_messages", RAW_RECORD_SCHEMA)


def metric_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric topic as a stream."""
    return read_table_stream(spark, tables_dir, "metric_records", METRIC_RECORD_SCHEMA)


def skip_existing(stream: DataFrame, checkpoint: str) -> None:
    """Let a query without saved progress begin after what its source holds now.

    The files present are recorded as processed, without reading them.
    """
    if not exists(stream.sparkSession, os.path.join(checkpoint, "offsets")):
        (stream.writeStream.foreachBatch(lambda batch, batch_id: None)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
         .awaitTermination())


def new_records(batch: DataFrame, landed_dir: str, batch_id: int, made: list[tuple[str, ...]]) -> DataFrame:
    """The records of a batch that no earlier batch has landed, each once.

    Batch N reads the ranges of offsets that landed before it, and writes those after it as version
    N, so a replayed batch does not take its own records for copies.
    """
    spark = batch.sparkSession
    previous = _latest_version(spark, landed_dir, before=batch_id)
    landed = (spark.createDataFrame([], offsets.RANGES) if previous is None
              else spark.read.schema(offsets.RANGES).parquet(previous))
    version = os.path.join(landed_dir, f"version={batch_id}")
    offsets.with_landed(landed, batch).coalesce(1).write.mode("overwrite").parquet(version)
    _keep_newest(spark, made, version)
    return offsets.not_landed(landed, batch)


def _keep_newest(spark: SparkSession, made: list[tuple[str, ...]], *folders: str) -> None:
    """Note the folders of a new version, and remove those of old ones that this run has made."""
    made.append(folders)
    while len(made) > KEPT_VERSIONS:
        for folder in made.pop(0):
            path, files = hadoop_path(spark, folder)
            files.delete(path, True)


def _replace_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))


def _start_landing(records: DataFrame, checkpoint: str, write, trigger: dict | None,
                   interval: str = "10 seconds") -> StreamingQuery:
    """Call ``write(new records, batch id)`` for each batch; each record is passed on once."""
    landed_dir, made = os.path.join(checkpoint, "landed-offsets"), []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(new_records(batch, landed_dir, batch_id, made), batch_id)
        finally:
            batch.unpersist()

    return (records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": interval})).start())


def start_copy(records: DataFrame, out_dir: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Land a stream of records unchanged in a Parquet folder (exactly once)."""
    return _start_landing(records, checkpoint,
                          lambda new, batch_id: _replace_batch(new, out_dir, batch_id), trigger)


def start_raw_to_metric_json(raw: DataFrame, rules: list[FarmRule], out_dir: str,
                             checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The log service: append one JSON metric document per sample to a folder sink.

    Bad records never stop the query; they simply yield no document.
    """

    def write(new: DataFrame, batch_id: int) -> None:
        docs = samples_of(record_outcomes(new, rules, dedupe=False)).select(
            "kpartition", "koffset", "ordinal", metric_document().alias("doc"))
        _replace_batch(docs, out_dir, batch_id)

    return _start_landing(raw, checkpoint, write, trigger, "1 second")


def start_logs_to_metrics(raw: DataFrame, rules: list[FarmRule], samples_dir: str,
                          rejects_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Samples table and rejects table from the raw topic, each batch written exactly once."""

    def write(new: DataFrame, batch_id: int) -> None:
        outcomes = record_outcomes(new, rules, dedupe=False).persist()
        try:
            _replace_batch(samples_of(outcomes).select(*SAMPLE_COLUMNS), samples_dir, batch_id)
            _replace_batch(rejects_of(outcomes), rejects_dir, batch_id)
        finally:
            outcomes.unpersist()

    return _start_landing(raw, checkpoint, write, trigger)


def start_reject_quarantine(raw: DataFrame, rules: list[FarmRule], out_dir: str,
                            checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rejected raw records with their reason to a quarantine folder."""

    def write(new: DataFrame, batch_id: int) -> None:
        _replace_batch(rejects_of(record_outcomes(new, rules, dedupe=False)), out_dir, batch_id)

    return _start_landing(raw, checkpoint, write, trigger)


def start_metric_records_to_table(records: DataFrame, samples_dir: str, rejects_dir: str,
                                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Typed samples table and quarantine from the metric topic, each batch exactly once."""

    def write(new: DataFrame, batch_id: int) -> None:
        out = metric_outcomes(new, dedupe=False).persist()
        try:
            _replace_batch(out.where(F.col("reason").isNull()).select(*DECODED_COLUMNS),
                           samples_dir, batch_id)
            _replace_batch(out.where(F.col("reason").isNotNull())
                           .select("kpartition", "koffset", "reason", "preview"),
                           rejects_dir, batch_id)
        finally:
            out.unpersist()

    return _start_landing(records, checkpoint, write, trigger)


def start_latest_gauges(records: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Latest value of each series kept in streaming state; a batch writes the series it changed.

    Every MERGED_BATCHES-th batch writes all series, so that readers need the batches from the last
    such one on, and those before the last but one are removed. Copies of a record leave the latest
    value as it is, so they need no removal. See :func:`read_latest_gauges` for the table.
    """
    decoded = metric_outcomes(records, dedupe=False).where(F.col("reason").isNull())
    made: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, batch.select(*GAUGE_COLUMNS)
        merges = batch_id > 0 and batch_id % MERGED_BATCHES == 0
        if merges:
            earlier = _gauge_batches(spark, out_dir, batch_id - 1)
            rows = _newest_gauges(earlier.unionByName(rows.withColumn("batch", F.lit(batch_id))))
        _replace_batch(rows, out_dir, batch_id)
        made.append(os.path.join(out_dir, f"batch={batch_id}"))
        while merges and len(made) > MERGED_BATCHES + 1:
            path, files = hadoop_path(spark, made.pop(0))
            files.delete(path, True)

    return (gauges.latest_gauges(decoded).writeStream.outputMode("update")
            .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def _gauge_batches(spark: SparkSession, out_dir: str, last: int) -> DataFrame:
    """The changes up to batch ``last``, from the newest batch on that holds all series."""
    first = last - last % MERGED_BATCHES
    folders = [os.path.join(out_dir, f"batch={n}") for n in _versions(spark, out_dir, "batch")
               if first <= n <= last]
    if not folders:
        return spark.createDataFrame([], GAUGE_SCHEMA).withColumn("batch", F.lit(0))
    schema = StructType([*GAUGE_SCHEMA.fields, StructField("batch", IntegerType())])
    return spark.read.schema(schema).option("basePath", out_dir).parquet(*folders)


def _newest_gauges(changes: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("value", "event_time", "updated_at"), F.col("batch"))
    return changes.groupBy(*SERIES).agg(newest.alias("w")).select(*SERIES, "w.*").select(
        *GAUGE_COLUMNS)


def read_latest_gauges(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each series as the last batch that changed it left it."""
    batches = _versions(spark, out_dir, "batch")
    return _newest_gauges(_gauge_batches(spark, out_dir, batches[-1] if batches else 0))


def start_gauge_snapshot(records: DataFrame, snapshot_dir: str, exposition_dir: str,
                         checkpoint: str, ttl_seconds: float = gauges.DEFAULT_TTL_SECONDS,
                         trigger: dict | None = None) -> StreamingQuery:
    """The exporter: after each batch, a new snapshot version and its exposition text.

    Batch N reads the newest earlier snapshot version, takes the latest sample of each series in it
    and in the batch, expires stale series and writes version N; a replayed batch rewrites the same
    version from the same input. Copies of a record change nothing. A version is complete once it
    has its success marker, and the last KEPT_VERSIONS stay readable.
    """
    made: list[tuple[str, ...]] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = metric_outcomes(batch, dedupe=False).where(F.col("reason").isNull()).withColumn(
            "updated_at", F.col("event_time"))
        candidates = decoded.select(*STATE_COLUMNS)
        previous = _latest_version(spark, snapshot_dir, before=batch_id)
        if previous is not None:
            candidates = candidates.unionByName(spark.read.parquet(previous))
        rest = [c for c in STATE_COLUMNS if c not in SERIES]
        latest = candidates.groupBy(*SERIES).agg(
            F.max_by(F.struct(*rest), gauges.sample_order()).alias("w")).select(*SERIES, "w.*")
        as_of = candidates.agg(F.max("event_time")).first()[0]
        version = f"version={batch_id}"
        snapshot = os.path.join(snapshot_dir, version)
        (latest.where(gauges.live(latest, F.lit(as_of).cast("timestamp"), ttl_seconds))
         .select(*STATE_COLUMNS).write.mode("overwrite").parquet(snapshot))
        exposition = os.path.join(exposition_dir, version)
        (spark.read.parquet(snapshot).select(exposition_line().alias("line"))
         .write.mode("overwrite").text(exposition))
        _keep_newest(spark, made, snapshot, exposition)

    return (records.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def _versions(spark: SparkSession, folder: str, name: str = "version") -> list[int]:
    """The numbers of the complete folders ``<name>=<number>``, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path, fs = hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        found, _, number = status.getPath().getName().partition("=")
        if found == name and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(number))
    return sorted(out)


def _latest_version(spark: SparkSession, folder: str, before: int) -> str | None:
    earlier = [v for v in _versions(spark, folder) if v < before]
    return os.path.join(folder, f"version={earlier[-1]}") if earlier else None


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version folder of a snapshot folder."""
    versions = _versions(spark, folder)
    return os.path.join(folder, f"version={versions[-1]}") if versions else None


def start_metric_topic_sink(raw: DataFrame, rules: list[FarmRule], servers: str, topic: str,
                            checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The log service writing one unkeyed JSON document per sample to a Kafka metric topic.

    Kafka sinks are at-least-once: after a restart a batch may be written again, never lost.
    """
    docs = samples_of(record_outcomes(raw, rules, dedupe=False)).select(
        metric_document().alias("value"))
    return (docs.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())
