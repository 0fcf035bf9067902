"""The log-to-metrics job: raw topic records to labelled gauge samples and rejects.

Plan shape, per record: one shuffle on (kpartition, koffset) to drop records read twice, then
narrow work only: decode the payload, open the JSON envelope, resolve host, path, component,
class and farm (the farm rules are compiled into the expression), run the one extractor of the
class and fan the samples out with ``posexplode``. Samples and rejects come from the same
per-record outcome, so every decodable record lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import line_time_to_timestamp
from gaugeflow.operators.envelope import (
    BAD_ENVELOPE, INVALID_JSON, UNKNOWN_CLASS, classify_message, extract_component, open_envelope, route_by_class,
)
from gaugeflow.operators.extractors import EXTRACTORS, extract_samples
from gaugeflow.operators.farms import FarmRule, farm_of
from gaugeflow.schemas import SAMPLE_COLUMNS
from gaugeflow.sources.records import decode_payload, distinct_records, preview

LOG_COLUMNS = ["kpartition", "koffset", "message", "host", "log_path", "component", "farm",
               "message_class", "reject_reason"]
REJECT_COLUMNS = ["kpartition", "koffset", "reject_reason", "message_class", "preview"]


def normalize_messages(raw: DataFrame, rules: list[FarmRule], dedupe: bool = True) -> DataFrame:
    """Log rows: message, host, log_path, component, farm, class and reject_reason per record.

    One row per decodable record. A record whose envelope fails keeps only its key, kafka_ts and
    reason; otherwise the reason is ``unknown_class`` when no extractor takes the class.
    Extra columns kept for downstream jobs: ``kafka_ts``, ``text`` and ``extractor``.
    """
    records = distinct_records(raw) if dedupe else raw
    env = open_envelope(decode_payload(records))
    good = F.col("reject_reason").isNull()
    message_class = F.when(good, classify_message(F.col("message")))
    return (env
            .withColumn("component", F.when(good, extract_component(F.col("log_path"))))
            .withColumn("farm", F.when(good, farm_of(F.col("host"), rules)))
            .withColumn("message_class", message_class)
            .withColumn("extractor", route_by_class(F.col("message_class")))
            .withColumn("reject_reason", F.coalesce(
                F.col("reject_reason"),
                F.when(F.col("extractor").isNull(), F.lit(UNKNOWN_CLASS))))
            .select(*LOG_COLUMNS, "kafka_ts", "text", "extractor"))


def record_outcomes(raw: DataFrame, rules: list[FarmRule], dedupe: bool = True) -> DataFrame:
    """One row per decodable record with its extraction outcome.

    Columns: the log columns, kafka_ts, time, samples (NULL unless the record yields samples),
    reject_reason (NULL when it does) and preview.
    """
    logs = normalize_messages(raw, rules, dedupe)
    extracted = extract_samples(logs.withColumn(
        "extractor", F.when(F.col("reject_reason").isNull(), F.col("extractor"))))
    envelope_ok = ~F.coalesce(F.col("reject_reason").isin(INVALID_JSON, BAD_ENVELOPE), F.lit(False))
    return opaque(extracted.select(
        *[c for c in LOG_COLUMNS if c != "reject_reason"], "kafka_ts", "time", "samples",
        F.coalesce(F.col("reject_reason"), F.col("extract_reason")).alias("reject_reason"),
        envelope_ok.alias("envelope_ok"),
        preview(F.col("text")).alias("preview")))


def opaque(df: DataFrame) -> DataFrame:
    """The same rows, behind a boundary that filters above it are not pushed through.

    Filters on columns derived from the extraction would otherwise be pushed below it with every
    column reference replaced by its defining expression, repeating the whole extraction (and
    its regular expressions) inside the filter. Passing the row through a one-element outer
    generator keeps such filters above the point where the columns are computed.
    """
    return df.select(F.inline_outer(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def class_samples(raw: DataFrame, rules: list[FarmRule], name: str, dedupe: bool = True) -> DataFrame:
    """Samples of one line class only (``name`` is the extractor, the class in lower case).

    Only that class's extractor is compiled into the plan; other records yield nothing.
    """
    logs = normalize_messages(raw, rules, dedupe)
    chosen = F.when(F.col("reject_reason").isNull() & (F.col("extractor") == name),
                    F.col("extractor"))
    extracted = extract_samples(logs.withColumn("extractor", chosen),
                                extractors={name: EXTRACTORS[name]})
    outcomes = opaque(extracted.select(
        *[c for c in LOG_COLUMNS if c != "reject_reason"], "kafka_ts", "time", "samples"))
    return samples_of(outcomes)


def samples_of(outcomes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Fan record outcomes out into one row per gauge sample (the samples table).

    The fan-out uses the outer generator and drops its padding rows afterwards. With the plain
    generator the optimizer infers a ``size(samples) > 0`` filter and pushes it below the
    extraction, copying the whole extraction expression into the filter.
    """
    extra = extra or []
    # The name and the time are those of the record, so they are found before the fan-out.
    named = outcomes.withColumns({"name": F.lower(F.col("message_class")),
                                  "event_time": line_time_to_timestamp(F.col("time"))})
    exploded = named.select(
        "kpartition", "koffset", "kafka_ts", "name", "time", "event_time", "host", "component", "farm",
        *extra, F.posexplode_outer("samples").alias("ordinal", "sample"))
    return exploded.where(F.col("ordinal").isNotNull()).select(
        "kpartition", "koffset", "ordinal", "name", "time", "event_time",
        "host", "component", "farm", "sample.metric", "sample.interval", "sample.info", "sample.port",
        "sample.value", "kafka_ts", *extra)


def rejects_of(outcomes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Records that yield no sample, with their one reason (the rejects table).

    The reason is lifted out through a one-element generator, for the same reason as in
    :func:`samples_of`: a plain filter on it would be pushed below the extraction and inline
    the whole extraction expression into the filter condition.
    """
    extra = extra or []
    lifted = F.when(F.col("reject_reason").isNotNull(), F.array(F.struct(
        F.col("reject_reason").alias("_reason"), F.col("preview").alias("_preview"))))
    return (outcomes.select("kpartition", "koffset", "message_class", *extra,
                            F.inline_outer(lifted))
            .where(F.col("_reason").isNotNull())
            .select("kpartition", "koffset", F.col("_reason").alias("reject_reason"),
                    "message_class", F.col("_preview").alias("preview"), *extra))


def logs_to_metrics(raw: DataFrame, rules: list[FarmRule], dedupe: bool = True) -> DataFrame:
    """Every raw record's gauge samples, one row per sample (see the module docstring)."""
    return samples_of(record_outcomes(raw, rules, dedupe)).select(*SAMPLE_COLUMNS)


def reject_bad_messages(raw: DataFrame, rules: list[FarmRule], dedupe: bool = True) -> DataFrame:
    """Every decodable record that yields no gauge sample, with the first reason that applies."""
    return rejects_of(record_outcomes(raw, rules, dedupe))


def write_logs_to_metrics(raw: DataFrame, rules: list[FarmRule], samples_path: str,
                          rejects_path: str, mode: str = "overwrite") -> None:
    """Run the job once and write both the samples and the rejects table.

    The per-record outcomes are persisted so that parsing runs once for both outputs; a lost
    executor only recomputes its own partitions from the source.
    """
    outcomes = record_outcomes(raw, rules).persist()
    try:
        samples_of(outcomes).select(*SAMPLE_COLUMNS).write.mode(mode).parquet(samples_path)
        rejects_of(outcomes).write.mode(mode).parquet(rejects_path)
    finally:
        outcomes.unpersist()
