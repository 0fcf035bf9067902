"""Decoding the metric topic: nested JSON metric documents back into typed sample rows.

A document is ``{"name": .., "type": .., "time": .., "labels": {..}, "values": {"doubleValue": ..}}``.
A record is usable when its payload is text holding exactly one JSON object with a non-empty
string ``name``, a ``labels`` object whose values are strings or null, and a numeric
``values.doubleValue``. Every record is either decoded or rejected with one reason, so a bad
document never stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.jsonvalue import (
    as_string, field, is_object, is_string, json_type, parse_single_json, starts_object,
)
from gaugeflow.functions.times import line_time_to_timestamp
from gaugeflow.schemas import LABELS
from gaugeflow.sources.records import decoded_text, distinct_records, preview

UNDECODABLE = "undecodable"
INVALID_JSON = "invalid_json"
BAD_RECORD = "bad_record"

DECODED_COLUMNS = ["kpartition", "koffset", "kafka_ts", "name", "type", "time", "event_time",
                   *LABELS, "value"]


def _is_number(value: Column) -> Column:
    kind = json_type(value)
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith(
        "DECIMAL")


def _string_or_null(value: Column) -> Column:
    return F.when(is_string(value), as_string(value))


def metric_outcomes(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per record with its decoded fields and ``reason`` (NULL when usable)."""
    recs = distinct_records(records) if dedupe else records
    text = decoded_text(F.col("value"))
    with_text = recs.withColumn("_text", text).withColumn(
        "_p", parse_single_json(recs, F.col("_text")))
    p = F.col("_p")
    name = field(p, ".name")
    labels = field(p, ".labels")
    label_map = F.try_variant_get(labels, "$", "map<string,variant>")
    labels_ok = is_object(labels) & F.forall(
        F.map_values(label_map), lambda v: v.isNull() | F.is_variant_null(v) | is_string(v))
    number = field(p, ".values.doubleValue")
    valid = (starts_object(F.col("_text")) & is_string(name)
             & (F.length(as_string(name)) > 0) & F.coalesce(labels_ok, F.lit(False))
             & F.coalesce(_is_number(number), F.lit(False)))
    reason = (F.when(F.col("_text").isNull(), F.lit(UNDECODABLE))
              .when(p.isNull(), F.lit(INVALID_JSON))
              .when(~F.coalesce(valid, F.lit(False)), F.lit(BAD_RECORD)))
    time = _string_or_null(field(p, ".time"))
    return with_text.select(
        "kpartition", "koffset", "kafka_ts",
        as_string(name).alias("name"),
        _string_or_null(field(p, ".type")).alias("type"),
        time.alias("time"),
        line_time_to_timestamp(time).alias("event_time"),
        *[_string_or_null(F.element_at(label_map, F.lit(k))).alias(k) for k in LABELS],
        F.try_variant_get(number, "$", "double").alias("value"),
        reason.alias("reason"),
        preview(F.col("_text")).alias("preview"),
    )


def decode_metric_json(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed sample rows of every usable metric record (one per record)."""
    out = metric_outcomes(records, dedupe)
    lifted = F.when(F.col("reason").isNull(), F.array(F.struct(
        *[F.col(c).alias("_" + c) for c in DECODED_COLUMNS])))
    return (out.select(F.inline_outer(lifted)).where(F.col("_kpartition").isNotNull())
            .select(*[F.col("_" + c).alias(c) for c in DECODED_COLUMNS]))


def metric_json_rejects(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Metric records that cannot be decoded, with their reason and a preview of the text."""
    out = metric_outcomes(records, dedupe)
    lifted = F.when(F.col("reason").isNotNull(), F.array(F.struct(
        F.col("reason").alias("_reason"), F.col("preview").alias("_preview"))))
    return (out.select("kpartition", "koffset", F.inline_outer(lifted))
            .where(F.col("_reason").isNotNull())
            .select("kpartition", "koffset", F.col("_reason").alias("reason"),
                    F.col("_preview").alias("preview")))
