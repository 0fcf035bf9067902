"""Schemas and column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

# Captured records of a Kafka topic: partition, offset, broker time, key and payload bytes.
RAW_RECORD_SCHEMA = StructType([
    StructField("kpartition", IntegerType()),
    StructField("koffset", LongType()),
    StructField("kafka_ts", TimestampType()),
    StructField("kafka_key", BinaryType()),
    StructField("value", BinaryType()),
])

METRIC_RECORD_SCHEMA = StructType([
    StructField("kpartition", IntegerType()),
    StructField("koffset", LongType()),
    StructField("kafka_ts", TimestampType()),
    StructField("value", BinaryType()),
])

FARM_RULE_SCHEMA = StructType([
    StructField("rule_order", IntegerType()),
    StructField("pattern", StringType()),
    StructField("farm", StringType()),
])

GAUGE_SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("host", StringType()),
    StructField("component", StringType()),
    StructField("farm", StringType()),
    StructField("metric", StringType()),
    StructField("interval", StringType()),
    StructField("info", StringType()),
    StructField("port", StringType()),
    StructField("value", DoubleType()),
    StructField("event_time", TimestampType()),
    StructField("updated_at", TimestampType()),
])

RECORD_KEY = ["kpartition", "koffset"]
SAMPLE_KEY = ["kpartition", "koffset", "ordinal"]

# The seven labels a sample may carry, in the order they are stored.
LABELS = ["host", "component", "farm", "metric", "interval", "info", "port"]
# A gauge series: the metric name plus all seven labels (nulls compare equal).
SERIES = ["name"] + LABELS

SAMPLE_COLUMNS = [
    "kpartition", "koffset", "ordinal", "name", "time", "event_time", "host", "component",
    "farm", "metric", "interval", "info", "port", "value",
]
GAUGE_COLUMNS = [f.name for f in GAUGE_SCHEMA.fields]
