"""How often the log jobs read and parse their records."""

import pytest

from gaugeflow import jobs
from gaugeflow.sources.records import TASKS_PER_READ, distinct_records
from gaugeflow.sources.tables import read_raw_records


def _parses(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


@pytest.mark.parametrize("name", ["farm_rules_audit", "assign_farm", "classify_message",
                                  "route_by_class", "extract_component", "resolve_host",
                                  "resolve_log_path"])
def test_a_condition_does_not_parse_the_envelopes_again(spark, tables_dir, name):
    once = _parses(jobs.parse_envelope(spark, tables_dir))
    assert 0 < _parses(getattr(jobs, name)(spark, tables_dir)) <= once


def test_live_gauges_are_found_without_extracting_samples_again(spark, tables_dir):
    assert _parses(jobs.raw_to_exposition(spark, tables_dir)) == 0


def test_records_are_dealt_to_more_tasks_than_read_them(spark, tables_dir):
    raw = read_raw_records(spark, tables_dir).repartition(3)
    assert distinct_records(raw).rdd.getNumPartitions() == 3 * TASKS_PER_READ
