"""Operational reports over the log job's outcomes: volumes, rejects, hosts and catalogs.

Each report is one aggregation over the per-record outcomes or the samples, grouped on a few
low-cardinality columns, so Spark's partial aggregation reduces rows inside every task before
the single shuffle; none of them sorts or collects a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import line_time_to_timestamp, seconds_between
from gaugeflow.operators.envelope import BAD_ENVELOPE, INVALID_JSON
from gaugeflow.operators.farms import FarmRule, farm_of
from gaugeflow.plans.logs import normalize_messages, opaque, record_outcomes
from gaugeflow.schemas import RECORD_KEY, SERIES
from gaugeflow.functions.jsonvalue import field, is_string, parse_single_json, starts_object
from gaugeflow.sources.records import decoded_text, distinct_records, fills_cluster

OK = "ok"
DEFAULT_LAG_SECONDS = 600
DEFAULT_SILENCE_SECONDS = 86_400


def _record_results(raw: DataFrame, rules: list[FarmRule], columns: list[str]) -> DataFrame:
    """The given outcome columns of each record, and its number of samples (0 when rejected).

    Copies of a record are alike, so in a large input they are read as well and dropped here, where
    only the few columns of the report have to be shuffled instead of whole payloads.
    """
    late = fills_cluster(raw)
    rows = record_outcomes(raw, rules, dedupe=not late).select(
        *RECORD_KEY, *columns, F.coalesce(F.size("samples"), F.lit(0)).cast("long").alias("_n"))
    return rows.dropDuplicates(RECORD_KEY) if late else rows


def message_outcomes(raw: DataFrame, rules: list[FarmRule]) -> DataFrame:
    """Records and samples per (class, outcome): ok, or the reject reason."""
    out = _record_results(raw, rules, ["message_class", "reject_reason"])
    outcome = F.coalesce(F.col("reject_reason"), F.lit(OK))
    return (out.groupBy("message_class", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("_n").alias("samples")))


def reject_summary(raw: DataFrame, rules: list[FarmRule]) -> DataFrame:
    """Rejected records per (farm, component, reason) with first and last arrival."""
    rejects = _record_results(raw, rules, ["farm", "component", "reject_reason", "kafka_ts"])
    return (rejects.where("reject_reason is not null").groupBy("farm", "component", "reject_reason")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("kafka_ts").alias("first_kafka_ts"), F.max("kafka_ts").alias("last_kafka_ts")))


def class_volume_by_host(raw: DataFrame, rules: list[FarmRule]) -> DataFrame:
    """Per (host, class): records, records with samples, samples and arrival range."""
    out = _record_results(raw, rules, ["host", "message_class", "envelope_ok", "kafka_ts"])
    parsed = out.where(F.col("envelope_ok"))
    return (parsed.groupBy("host", "message_class")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("_n") > 0, F.lit(1))).alias("records_ok"),
                 F.sum("_n").alias("samples"),
                 F.min("kafka_ts").alias("first_kafka_ts"), F.max("kafka_ts").alias("last_kafka_ts")))


def host_inventory(raw: DataFrame, rules: list[FarmRule]) -> DataFrame:
    """Every host seen: its farm, sorted distinct components, records and arrival range."""
    late = fills_cluster(raw)
    logs = normalize_messages(raw, rules, dedupe=not late)
    usable = ~F.coalesce(F.col("reject_reason").isin(INVALID_JSON, BAD_ENVELOPE), F.lit(False))
    rows = opaque(logs.select(*RECORD_KEY, "kafka_ts", "host", "component", "farm",
                              usable.alias("usable")))
    rows = rows.where("usable")
    return ((rows.dropDuplicates(RECORD_KEY) if late else rows).groupBy("host")
            .agg(F.first("farm", ignorenulls=True).alias("farm"),
                 F.array_sort(F.collect_set("component")).alias("components"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen")))


def metric_catalog(samples: DataFrame) -> DataFrame:
    """Per (name, metric): samples, distinct hosts, distinct series and event-time range.

    One chain of sums, from series to (name, metric, host) to (name, metric), so that a hot metric
    spreads across tasks by the full series key. A null metric is a group of its own.
    """
    per_series = (samples.groupBy(*SERIES)
                  .agg(F.count(F.lit(1)).alias("samples"),
                       F.min("event_time").alias("first"), F.max("event_time").alias("last")))
    per_host = (per_series.groupBy("name", "metric", "host")
                .agg(F.sum("samples").alias("samples"), F.count(F.lit(1)).alias("series"),
                     F.min("first").alias("first"), F.max("last").alias("last")))
    return (per_host.groupBy("name", "metric")
            .agg(F.sum("samples").alias("samples"), F.count("host").alias("hosts"),
                 F.sum("series").alias("series"), F.min("first").alias("first_event_time"),
                 F.max("last").alias("last_event_time")))


def late_samples(samples: DataFrame, lag_seconds: float = DEFAULT_LAG_SECONDS) -> DataFrame:
    """Samples whose record arrived at least ``lag_seconds`` after the line's time."""
    lag = (F.unix_micros("kafka_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (samples.where(F.col("event_time").isNotNull())
            .select("kpartition", "koffset", "ordinal", "name", "host", "event_time", "kafka_ts",
                    lag.alias("lag"))
            .where(F.col("lag") >= F.lit(float(lag_seconds))))


def timestamp_quality(raw: DataFrame, rules: list[FarmRule]) -> DataFrame:
    """Per host, sample-bearing records and those whose time text does not parse."""
    out = _record_results(raw, rules, ["host", "time"])
    ok = out.where(F.col("_n") > 0)
    bad = line_time_to_timestamp(F.col("time")).isNull()
    return (ok.groupBy("host")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(bad, F.lit(1))).alias("unparsed"),
                 F.min(F.when(bad, F.col("time"))).alias("example")))


def silent_hosts(envelopes: DataFrame, rules: list[FarmRule], as_of: Column,
                 age_seconds: float = DEFAULT_SILENCE_SECONDS) -> DataFrame:
    """Hosts whose newest record is more than ``age_seconds`` older than ``as_of``.

    Any record with a usable envelope shows that its shipper lives; records after ``as_of`` do not
    count. A null host is a host of its own.
    """
    opened = opaque(envelopes.select("host", "kafka_ts", "reject_reason"))
    usable = opened.where(F.col("reject_reason").isNull() & (F.col("kafka_ts") <= as_of))
    seen = usable.groupBy("host").agg(F.max("kafka_ts").alias("last_seen"))
    silence = seconds_between(as_of, F.col("last_seen"))
    return (seen.select("host", farm_of(F.col("host"), rules).alias("farm"), "last_seen",
                        silence.alias("silent_seconds"))
            .where(F.col("silent_seconds") > F.lit(float(age_seconds))))


def stopwatch_quantiles_approx(stopwatch_samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each operation's maximum duration.

    ``percentile_approx`` keeps a bounded quantile summary per group (relative rank error
    1/accuracy), merged across tasks, so no operation's values are gathered in one place.
    """
    maxima = stopwatch_samples.where(F.col("info") == "maximum")
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (maxima.groupBy("metric")
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("metric", "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def reject_line_shapes(raw: DataFrame, rules: list[FarmRule]) -> DataFrame:
    """Lines that gave no sample, grouped by shape: words with digits as #, white space as a space.

    example is the first line of the shape to arrive. Broken envelopes have no line and no row.
    """
    rows = _record_results(raw, rules, ["reject_reason", "message", "host", "kafka_ts", "envelope_ok"])
    rows = rows.where("reject_reason is not null and envelope_ok")
    shape = F.regexp_replace("message", "[A-Za-z]*[0-9][A-Za-z0-9]*", "#")
    shape = F.regexp_replace(shape, r"[ \t\n\x0B\f\r]+", " ")
    arrival, keys = F.struct("kafka_ts", *RECORD_KEY), ["reject_reason", "shape"]
    hosts = rows.withColumn("shape", shape).groupBy(*keys, "host").agg(
        F.count("*").alias("records"), F.min("kafka_ts").alias("first"), F.max("kafka_ts").alias("last"),
        F.min(F.struct(arrival.alias("arrival"), "message")).alias("example"))
    return hosts.groupBy(*keys).agg(
        F.sum("records").alias("records"), F.count("host").alias("hosts"),
        F.min("first").alias("first_kafka_ts"), F.max("last").alias("last_kafka_ts"),
        F.min("example")["message"].alias("example"))


def envelope_formats(raw: DataFrame) -> DataFrame:
    """Records per envelope layout (undecodable, invalid_json, not_object, flat, nested, mixed,
    bare), with how many carry a string message."""
    recs = distinct_records(raw).withColumn("_text", decoded_text(F.col("value")))
    p = parse_single_json(recs, F.col("_text"))
    recs = recs.withColumn("_p", p)
    pc = F.col("_p")
    flat = field(pc, ".hostname").isNotNull() | field(pc, ".log_path").isNotNull()
    nested = field(pc, ".host").isNotNull() | field(pc, ".log").isNotNull()
    form = (F.when(F.col("_text").isNull(), F.lit("undecodable"))
            .when(pc.isNull(), F.lit("invalid_json"))
            .when(~starts_object(F.col("_text")), F.lit("not_object"))
            .when(flat & nested, F.lit("mixed"))
            .when(flat, F.lit("flat"))
            .when(nested, F.lit("nested"))
            .otherwise(F.lit("bare")))
    with_message = F.coalesce(is_string(field(pc, ".message")), F.lit(False))
    return (recs.select(form.alias("form"), with_message.alias("_m"))
            .groupBy("form")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("_m"), F.lit(1))).alias("with_message")))
