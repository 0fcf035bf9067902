"""Exactly-once views of the raw topic: re-read records and re-sent payloads.

Payloads are compared by their exact bytes. Both operators are one aggregation keyed by the
payload bytes. A payload that a shipper re-sends very often only makes its own group larger; the
map-side partial aggregate folds its copies inside each task, so the shuffle carries one row per
payload per task however hot it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.sources.records import distinct_records

RAW_COLUMNS = ["kpartition", "koffset", "kafka_ts", "kafka_key", "value"]


def _arrival() -> F.Column:
    return F.struct("kafka_ts", "kpartition", "koffset")


def dedupe_raw_records(raw: DataFrame) -> DataFrame:
    """One row per record, minus re-sent payloads: for identical non-empty payload bytes only
    the earliest record by (kafka_ts, kpartition, koffset) is kept; null or empty payloads are
    all kept."""
    has_payload = F.col("value").isNotNull() & (F.length("value") > 0)
    # Copies of one record share their bytes and arrival, so they need no separate pass here.
    firsts = (raw.where(has_payload).groupBy("value")
              .agg(F.min(F.struct("kafka_ts", "kpartition", "koffset", "kafka_key")).alias("_r"))
              .select("_r.kpartition", "_r.koffset", "_r.kafka_ts", "_r.kafka_key", "value"))
    empty = distinct_records(raw.where(~has_payload)).select(*RAW_COLUMNS)
    return firsts.unionByName(empty)


def resent_payloads(raw: DataFrame) -> DataFrame:
    """Payloads that reached the topic at two or more offsets: first record, copies, time span."""
    records = distinct_records(raw)
    groups = (records.where(F.col("value").isNotNull() & (F.length("value") > 0))
              .groupBy("value")
              .agg(F.min(_arrival()).alias("_first"), F.count(F.lit(1)).alias("copies"),
                   F.min("kafka_ts").alias("first_kafka_ts"), F.max("kafka_ts").alias("last_kafka_ts")))
    return groups.where(F.col("copies") >= 2).select(
        F.col("_first.kpartition").alias("first_kpartition"),
        F.col("_first.koffset").alias("first_koffset"),
        "copies", "first_kafka_ts", "last_kafka_ts")


# The same results stated in plain SQL over the raw_messages table, used to check the jobs.
DEDUPE_RAW_RECORDS_SQL = """
WITH records AS (
    SELECT DISTINCT kpartition, koffset, kafka_ts, kafka_key, value FROM raw_messages),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY kafka_ts, kpartition, koffset) AS rn
    FROM records WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT kpartition, koffset, kafka_ts, kafka_key, value FROM ranked WHERE rn = 1
UNION ALL
SELECT kpartition, koffset, kafka_ts, kafka_key, value FROM records
WHERE value IS NULL OR octet_length(value) = 0
"""

RESENT_PAYLOADS_SQL = """
WITH records AS (
    SELECT DISTINCT kpartition, koffset, kafka_ts, value FROM raw_messages
    WHERE value IS NOT NULL AND octet_length(value) > 0),
groups AS (
    SELECT value, count(*) AS copies, min(kafka_ts) AS first_kafka_ts,
           max(kafka_ts) AS last_kafka_ts
    FROM records GROUP BY value HAVING count(*) >= 2),
firsts AS (
    SELECT value, kpartition, koffset,
           row_number() OVER (PARTITION BY value ORDER BY kafka_ts, kpartition, koffset) AS rn
    FROM records)
SELECT f.kpartition AS first_kpartition, f.koffset AS first_koffset, g.copies,
       g.first_kafka_ts, g.last_kafka_ts
FROM groups g JOIN firsts f ON g.value = f.value AND f.rn = 1
"""
