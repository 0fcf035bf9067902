"""Batch jobs over a folder of captured tables, one function per job.

Every job takes a Spark session and the folder holding the Parquet tables (``raw_messages``,
``metric_records``, ``gauge_state``, ``farm_rules``) and returns a DataFrame; nothing is
collected. The farm rules are read once per job and compiled into the plan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.exposition import exposition_line
from gaugeflow.operators import dedupe, documents, gauges, health, history
from gaugeflow.operators.envelope import (
    classify_message as _classify, extract_component as _component, open_envelope,
    route_by_class as _route,
)
from gaugeflow.operators.farms import farm_of, farm_rules_audit as _audit
from gaugeflow.plans import exchange, logs, reports
from gaugeflow.schemas import RECORD_KEY
from gaugeflow.sources import metrics, tables
from gaugeflow.sources.records import decode_payload as _decode, distinct_records, fills_cluster
from gaugeflow.sources.rules import read_rules
from gaugeflow.streaming.services import scratch_root

# The week that the minute-by-minute scrape replay covers, both ends included.
SCRAPE_FIRST_MINUTE = "2026-03-02 00:01:00+00:00"
SCRAPE_LAST_MINUTE = "2026-03-09 00:00:00+00:00"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_raw_records(spark, tables_dir)


def _decoded_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.decode_metric_json(tables.read_metric_records(spark, tables_dir))


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.record_outcomes(_raw(spark, tables_dir), read_rules(spark, tables_dir))


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.logs_to_metrics(_raw(spark, tables_dir), read_rules(spark, tables_dir))


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_envelope(_decode(distinct_records(_raw(spark, tables_dir))))


def _opened(spark: SparkSession, tables_dir: str, **columns: Column) -> DataFrame:
    """The given columns of every record's envelope, with its reject_reason and is_object.

    The rows can be filtered without parsing them again for each condition. Copies of a record are
    still among them where the input is large: these few columns are cheaper to compare than whole
    payloads.
    """
    raw = _raw(spark, tables_dir)
    env = open_envelope(_decode(raw if fills_cluster(raw) else distinct_records(raw)))
    return logs.opaque(env.select(*RECORD_KEY, "reject_reason", "is_object",
                                  *[c.alias(name) for name, c in columns.items()]))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows as a table in the shared folder, and read it back."""
    path = os.path.join(scratch_root(rows.sparkSession, name), "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _usable(env: DataFrame) -> DataFrame:
    return env.where(F.col("reject_reason").isNull())


# --- Opening records ---------------------------------------------------------------------------

def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose payload is non-empty UTF-8, with the payload as text."""
    return _decode(distinct_records(_raw(spark, tables_dir))).select(
        "kpartition", "koffset", "kafka_ts", "text")


def parse_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log line, host and log path of each record's JSON envelope, or why it is unusable."""
    return _envelopes(spark, tables_dir).select(
        "kpartition", "koffset", "message", "host", "log_path", "reject_reason")


def resolve_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host of each JSON-object record (flat key, else nested, else Unknown) and whether usable."""
    hosts = _opened(spark, tables_dir, host=F.col("host_any"), host_ok=F.col("host_ok"))
    return hosts.where("is_object").select(*RECORD_KEY, "host", "host_ok").dropDuplicates(RECORD_KEY)


def resolve_log_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log path of each JSON-object record (flat key, else nested, else Unknown)."""
    paths = _opened(spark, tables_dir, log_path=F.col("path_any"), path_ok=F.col("path_ok"))
    return paths.where("is_object").select(*RECORD_KEY, "log_path", "path_ok").dropDuplicates(RECORD_KEY)


def extract_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every distinct usable log path: its file name up to the last hyphen."""
    paths = _usable(_opened(spark, tables_dir, log_path=F.col("log_path"))).where("log_path is not null")
    return paths.select("log_path").distinct().select(
        "log_path", _component(F.col("log_path")).alias("component"))


def classify_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class tag of each usable record's log line."""
    classes = _usable(_opened(spark, tables_dir, message_class=_classify(F.col("message"))))
    return classes.select(*RECORD_KEY, "message_class").dropDuplicates(RECORD_KEY)


def route_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extractor that each usable record's class is sent to (NULL for unknown classes)."""
    return classify_message(spark, tables_dir).withColumn("extractor", _route(F.col("message_class")))


def normalize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows of every decodable record: message, host, path, component, farm, class, reason."""
    rows = logs.normalize_messages(_raw(spark, tables_dir), read_rules(spark, tables_dir))
    return _stored(rows.select(*logs.LOG_COLUMNS), "normalize_messages")


def envelope_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per envelope layout and how many carry a message."""
    return reports.envelope_formats(_raw(spark, tables_dir))


def dedupe_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic without re-read records and without re-sent payloads."""
    return dedupe.dedupe_raw_records(_raw(spark, tables_dir))


def resent_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that reached the raw topic more than once."""
    return dedupe.resent_payloads(_raw(spark, tables_dir))


# --- Farms -------------------------------------------------------------------------------------

def assign_farm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Farm of every distinct host of the usable records."""
    rules = read_rules(spark, tables_dir)
    hosts = _usable(_opened(spark, tables_dir, host=F.col("host"))).select("host").distinct()
    return hosts.select("host", farm_of(F.col("host"), rules).alias("farm"))


def farm_rules_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every farm rule and how many observed hosts each live rule decides."""
    hosts = _usable(_opened(spark, tables_dir, host=F.col("host"))).select("host")
    return _audit(tables.read_farm_rules(spark, tables_dir), hosts)


def refarm_metric_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Farm label of each stored metric record recomputed under the current rules."""
    rules = read_rules(spark, tables_dir)
    decoded = _decoded_metrics(spark, tables_dir)
    new_farm = farm_of(F.col("host"), rules)
    return decoded.select(
        "kpartition", "koffset", "host", F.col("farm").alias("old_farm"),
        new_farm.alias("farm"),
        (F.col("farm").isNull() | (F.col("farm") != new_farm)).alias("changed"))


# --- Log lines to samples ----------------------------------------------------------------------

def logs_to_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record's gauge samples, one row per sample."""
    return _samples(spark, tables_dir)


def reject_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable records without samples, each with one reason."""
    rejects = logs.reject_bad_messages(_raw(spark, tables_dir), read_rules(spark, tables_dir))
    return _stored(rejects, "reject_bad_messages")


def _class_samples(spark: SparkSession, tables_dir: str, name: str, labels: list[str]) -> DataFrame:
    samples = logs.class_samples(_raw(spark, tables_dir), read_rules(spark, tables_dir), name)
    return samples.select("kpartition", "koffset", "ordinal", "time", "host", "component", "farm",
                          *labels, "value")


def coverage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage event rates (5 s, 1 min, 1 h) and running totals per counter."""
    return _class_samples(spark, tables_dir, "coverage", ["metric", "interval"])


def cluster_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database cluster status numbers and the log index range."""
    return _class_samples(spark, tables_dir, "cluster", ["metric"])


def stopwatch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timing statistics per named operation."""
    return _class_samples(spark, tables_dir, "stopwatch", ["metric", "info"])


def memory_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key: count pair of a memory report."""
    return _class_samples(spark, tables_dir, "memory", ["metric"])


def northd_status_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Northbound daemon status as a number."""
    return _class_samples(spark, tables_dir, "northd_status", ["metric"])


def inc_engine_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental-engine recompute, compute and cancel counts per node."""
    return _class_samples(spark, tables_dir, "inc_engine", ["metric", "info"])


def lflow_cache_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical-flow cache state numbers."""
    return _class_samples(spark, tables_dir, "lflow_cache", ["metric"])


def dpctl_ct_stats_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One connection-tracking count per line."""
    return _class_samples(spark, tables_dir, "dpctl_ct_stats", ["metric"])


def fdb_stats_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAC table use, static entries and MAC entry totals."""
    return _class_samples(spark, tables_dir, "fdb_stats", ["metric"])


def other_count_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One named counter per generic count line."""
    return _class_samples(spark, tables_dir, "other_count", ["metric"])


def ofctl_dump_ports_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receive and transmit counters per switch port."""
    return _class_samples(spark, tables_dir, "ofctl_dump_ports", ["metric", "port"])


def build_metric_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples as nested gauge records with a label map."""
    return documents.build_metric_records(_samples(spark, tables_dir))


def encode_metric_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples as JSON metric documents."""
    return documents.encode_metric_json(_samples(spark, tables_dir))


def flat_metric_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples in the flat command/time/metric/host/farm/component/interval/value layout."""
    return documents.flat_metric_view(_samples(spark, tables_dir))


# --- Reports -----------------------------------------------------------------------------------

def message_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and samples per class and outcome."""
    return reports.message_outcomes(_raw(spark, tables_dir), read_rules(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per farm, component and reason with arrival range."""
    return reports.reject_summary(_raw(spark, tables_dir), read_rules(spark, tables_dir))


def class_volume_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest volume per host and class."""
    return reports.class_volume_by_host(_raw(spark, tables_dir), read_rules(spark, tables_dir))


def host_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host with farm, components, records and arrival range."""
    return reports.host_inventory(_raw(spark, tables_dir), read_rules(spark, tables_dir))


def metric_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and metric: samples, hosts, series and event-time range."""
    return reports.metric_catalog(_samples(spark, tables_dir))


def late_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples that arrived ten minutes or more after their line was written."""
    return reports.late_samples(logs.samples_of(_outcomes(spark, tables_dir)))


def timestamp_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, sample-bearing records whose time text does not parse."""
    return reports.timestamp_quality(_raw(spark, tables_dir), read_rules(spark, tables_dir))


def silent_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts without a record in the day before the newest record."""
    raw = _raw(spark, tables_dir)
    newest = raw.select(F.max("kafka_ts")).scalar()
    return reports.silent_hosts(open_envelope(_decode(raw)), read_rules(spark, tables_dir), newest)


def reject_line_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes of the log lines that gave no sample, with how often and where they came up."""
    return reports.reject_line_shapes(_raw(spark, tables_dir), read_rules(spark, tables_dir))


def _samples_of_class(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return logs.class_samples(_raw(spark, tables_dir), read_rules(spark, tables_dir), name)


def port_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic, drops and errors of every switch port."""
    return history.port_traffic(_samples_of_class(spark, tables_dir, "ofctl_dump_ports"))


def engine_recomputes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each engine node's work is full recomputation."""
    return health.engine_recomputes(_samples_of_class(spark, tables_dir, "inc_engine"))


def cluster_replica_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each database replica is behind its cluster."""
    return health.cluster_replica_lag(_samples_of_class(spark, tables_dir, "cluster"))


def mac_table_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full each switch daemon's MAC table will be a day after its last sample."""
    return health.mac_table_forecast(_samples_of_class(spark, tables_dir, "fdb_stats"))


def active_northd_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each farm had no, one or several active northbound daemons."""
    return health.active_northd_count(_samples_of_class(spark, tables_dir, "northd_status"))


def stopwatch_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each operation's maximum duration."""
    return reports.stopwatch_quantiles_approx(_samples_of_class(spark, tables_dir, "stopwatch"))


# --- Metric topic and gauges -------------------------------------------------------------------

def decode_metric_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sample rows of the metric topic."""
    return _decoded_metrics(spark, tables_dir)


def metric_json_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric records that cannot be decoded, with a reason."""
    rejects = metrics.metric_json_rejects(tables.read_metric_records(spark, tables_dir))
    return _stored(rejects, "metric_json_rejects")


def latest_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of every series of the metric topic."""
    return gauges.latest_gauges(_decoded_metrics(spark, tables_dir))


def latest_gauges_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of every series by arrival order."""
    return gauges.latest_gauges_arrival_order(_decoded_metrics(spark, tables_dir))


def current_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live gauges at the newest sample time with a one-minute refresh interval."""
    return gauges.current_gauges(_decoded_metrics(spark, tables_dir))


def expire_stale_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot without series idle for a minute or more."""
    return gauges.expire_stale_gauges(tables.read_gauge_state(spark, tables_dir))


def stale_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot series that the refresh interval expires, with their age."""
    return gauges.stale_series(tables.read_gauge_state(spark, tables_dir))


def merge_gauge_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next snapshot: metric samples upserted into the stored one, stale series expired."""
    merged = gauges.merge_gauge_snapshot(tables.read_gauge_state(spark, tables_dir),
                                         _decoded_metrics(spark, tables_dir))
    return _stored(merged, "merge_gauge_snapshot")


def gauge_state_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot after replaying the metric topic in ten-second batches."""
    from gaugeflow.operators.replay import replay_snapshot
    return replay_snapshot(tables.read_gauge_state(spark, tables_dir),
                           _decoded_metrics(spark, tables_dir))


def gauge_minute_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live value of each series at each minute of the captured week."""
    return gauges.gauge_minute_samples(_decoded_metrics(spark, tables_dir),
                                       SCRAPE_FIRST_MINUTE, SCRAPE_LAST_MINUTE)


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples at which a coverage total fell, as a restarted daemon counts from zero."""
    return history.counter_resets(_decoded_metrics(spark, tables_dir))


def northd_status_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each northbound daemon was active, on standby or paused."""
    return history.northd_status_periods(_decoded_metrics(spark, tables_dir))


def farm_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restarts and role changes that follow each other within a quarter of an hour, per farm."""
    decoded = _decoded_metrics(spark, tables_dir)
    return health.farm_incidents(history.counter_resets(decoded),
                                 history.northd_status_periods(decoded), read_rules(spark, tables_dir))


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric topic as a table of one row per series and hour."""
    return _stored(history.hourly_rollup(_decoded_metrics(spark, tables_dir)), "hourly_rollup")


def metric_history_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole metric history as timestamped exposition text, written as files and listed."""
    lines = _stored(exchange.metric_history(_decoded_metrics(spark, tables_dir)), "metric_history")
    exchange.write_history(lines, os.path.join(scratch_root(spark, "metric_history"), "text"))
    return lines.select("name", "event_time", "line")


def reconcile_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of the raw logs against those on the metric topic; lost ones go to a folder."""
    matched = _stored(exchange.matched_samples(_samples(spark, tables_dir),
                                               _decoded_metrics(spark, tables_dir)), "matched")
    exchange.write_missing(matched, os.path.join(scratch_root(spark, "missing_samples"), "text"))
    return exchange.reconciliation(matched)


def series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct series per name and farm."""
    return gauges.series_cardinality(_decoded_metrics(spark, tables_dir))


def series_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct series per name and farm."""
    return gauges.series_cardinality_approx(_decoded_metrics(spark, tables_dir))


def prometheus_exposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposition lines of every stored snapshot row."""
    return tables.read_gauge_state(spark, tables_dir).select(exposition_line().alias("line"))


def metric_json_to_exposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposition lines of the live gauges of the metric topic."""
    return current_gauges(spark, tables_dir).select(exposition_line().alias("line"))


def raw_to_exposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposition lines of the live gauges computed straight from the raw log records."""
    # A copy of a record changes no latest value, so copies need no dropping in a large input.
    raw = _raw(spark, tables_dir)
    outcomes = logs.record_outcomes(raw, read_rules(spark, tables_dir), dedupe=not fills_cluster(raw))
    order = F.struct("event_time", "kafka_ts", "kpartition", "koffset", "ordinal")
    latest = _stored(gauges.latest_per_series(logs.samples_of(outcomes), order, F.col("event_time")),
                     "latest_gauges")
    as_of = latest.select(F.max("event_time")).scalar()
    live = latest.where(gauges.live(latest, as_of, gauges.DEFAULT_TTL_SECONDS))
    return live.select(exposition_line().alias("line"))


def write_metric_json_exposition(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the live exposition of the metric topic as one text file, lines in sorted order."""
    lines = metric_json_to_exposition(spark, tables_dir)
    lines.orderBy("line").coalesce(1).write.mode("overwrite").text(out_dir)


# --- Keyed loads -------------------------------------------------------------------------------

# Two overlapping loads of the captured week: before the first bound, and from the second on.
FIRST_LOAD_BEFORE = "2026-03-05 00:00:00+00:00"
SECOND_LOAD_FROM = "2026-03-04 12:00:00+00:00"


def metrics_idempotent_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of two overlapping raw-record loads merged by key into one metrics table."""
    from gaugeflow.plans.upsert import load_into, read_metrics
    raw = _raw(spark, tables_dir)
    rules = read_rules(spark, tables_dir)
    table_dir = os.path.join(scratch_root(spark, "metrics_idempotent_upsert"), "metrics")
    first = raw.where(F.col("kafka_ts") < F.lit(FIRST_LOAD_BEFORE).cast("timestamp"))
    second = raw.where(F.col("kafka_ts") >= F.lit(SECOND_LOAD_FROM).cast("timestamp"))
    load_into(spark, table_dir, 1, logs.logs_to_metrics(first, rules))
    load_into(spark, table_dir, 2, logs.logs_to_metrics(second, rules))
    return read_metrics(spark, table_dir, 2)

