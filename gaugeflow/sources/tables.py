"""Batch readers for the captured tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.schemas import FARM_RULE_SCHEMA, GAUGE_SCHEMA, METRIC_RECORD_SCHEMA, RAW_RECORD_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log topic as captured: kpartition, koffset, kafka_ts, kafka_key, value."""
    return read_table(spark, tables_dir, "raw_messages", RAW_RECORD_SCHEMA)


def read_metric_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric topic as captured: kpartition, koffset, kafka_ts, value."""
    return read_table(spark, tables_dir, "metric_records", METRIC_RECORD_SCHEMA)


def read_gauge_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored gauge snapshot, one row per series."""
    return read_table(spark, tables_dir, "gauge_state", GAUGE_SCHEMA)


def read_farm_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered host-to-farm rules (rule_order, pattern, farm)."""
    return read_table(spark, tables_dir, "farm_rules", FARM_RULE_SCHEMA)
