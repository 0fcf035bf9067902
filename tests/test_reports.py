"""Reports and views over a small topic, with every expected row written out."""

import datetime as dt
import json

import pytest
from helpers import T0, flat, nested, raw_frame

from gaugeflow import jobs
from gaugeflow.plans import reports
from gaugeflow.schemas import FARM_RULE_SCHEMA, METRIC_RECORD_SCHEMA

ON_TIME, LATE = "2026-03-02 00:00:00", "2026-03-01 23:00:00"
NORTHD = "/var/log/ovn/ovn-northd-stats.log"


def count(value, time=ON_TIME, name="c"):
    return f"[OTHER_COUNT] [{time}] [{name}] {value}"


# Made-up records: every layout, nulls, unusable ones and an unknown class.
PAYLOADS = [
    nested(count(5), "edge-a-n1"),                                                          # 0
    flat(count(6, LATE), "edge-a-n1"),                                                      # 1
    json.dumps({"message": count(7, "-"), "hostname": "Unknown", "host": {"name": "b"},
                "log_path": "Unknown", "log": {"file": {"path": "/x/nohyphen.log"}}}),       # 2
    json.dumps({"message": count(8, "~")}),                                                 # 3
    json.dumps({"message": count(9), "hostname": None, "host": {"name": "b"}, "log_path": NORTHD}),  # 4
    json.dumps({"message": 5, "hostname": 6, "log_path": None}),                            # 5
    "not json", None, "[1]",                                                                # 6 7 8
    nested("[LACP] [x] up", "edge-a-n1"),                                                   # 9
    json.dumps({"message": "no tag", "host": "b", "log_path": NORTHD}),                     # 10
]
RULES = [(1, "edge", "e"), (2, None, "n"), (3, "edge-a", "never"), (4, "x", None), (5, "default", "rest"),
         (6, "b", "late")]


def at(n):
    return T0 + dt.timedelta(seconds=n)


def metric(labels, value=1, name="n", time=ON_TIME):
    return json.dumps({"name": name, "type": "gauge", "time": time, "labels": labels,
                       "values": {"doubleValue": value}}).encode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("small"))
    raw = raw_frame(spark, PAYLOADS)
    raw.union(raw.where("koffset in (0, 5, 9)")).write.parquet(f"{root}/raw_messages.parquet")
    spark.createDataFrame(RULES, FARM_RULE_SCHEMA).write.parquet(f"{root}/farm_rules.parquet")
    values = [metric({"host": "edge-1", "farm": "old", "port": "1"}), metric({"host": "edge-1", "farm": "e"}, 2),
              metric({"host": None, "farm": "old", "port": "2"}), metric({"host": "b", "farm": "old"}, 3, "m"),
              metric({"host": "edge-1", "farm": "old", "port": "1"}, 4, time="-"), b"{"]
    rows = [(0, i, at(i), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows + rows[:2], METRIC_RECORD_SCHEMA).write.parquet(f"{root}/metric_records.parquet")
    return root


E, R = "e", "rest"
LACP = ("LACP", "unknown_class")
EXPECTED = {
    "resolve_host": [(0, 0, "edge-a-n1", True), (0, 1, "edge-a-n1", True), (0, 2, "b", True),
                     (0, 3, "Unknown", True), (0, 4, None, True), (0, 5, None, False),
                     (0, 9, "edge-a-n1", True), (0, 10, None, False)],
    "resolve_log_path": [(0, 0, "/var/log/ovn/ovn-controller-stats.log", True), (0, 1, NORTHD, True),
                         (0, 2, "/x/nohyphen.log", True), (0, 3, "Unknown", True), (0, 4, NORTHD, True),
                         (0, 5, None, False), (0, 9, "/var/log/ovn/ovn-controller-stats.log", True),
                         (0, 10, NORTHD, True)],
    "envelope_formats": [("bare", 1, 1), ("flat", 2, 1), ("invalid_json", 1, 0), ("mixed", 3, 3),
                         ("nested", 2, 2), ("not_object", 1, 0), ("undecodable", 1, 0)],
    "message_outcomes": [("OTHER_COUNT", "ok", 5, 5), (*LACP, 1, 0), (None, "bad_envelope", 3, 0),
                         (None, "invalid_json", 1, 0)],
    "reject_summary": [(E, "ovn-controller", LACP[1], 1, at(9), at(9)),
                       (None, None, "bad_envelope", 3, at(5), at(10)),
                       (None, None, "invalid_json", 1, at(6), at(6))],
    "class_volume_by_host": [("edge-a-n1", "OTHER_COUNT", 2, 2, 2, at(0), at(1)),
                             ("edge-a-n1", "LACP", 1, 0, 0, at(9), at(9)),
                             ("b", "OTHER_COUNT", 1, 1, 1, at(2), at(2)),
                             ("Unknown", "OTHER_COUNT", 1, 1, 1, at(3), at(3)),
                             (None, "OTHER_COUNT", 1, 1, 1, at(4), at(4))],
    "host_inventory": [("edge-a-n1", E, ["ovn-controller", "ovn-northd"], 3, at(0), at(9)),
                       ("b", R, [], 1, at(2), at(2)), ("Unknown", R, [], 1, at(3), at(3)),
                       (None, "other", ["ovn-northd"], 1, at(4), at(4))],
    "timestamp_quality": [("edge-a-n1", 2, 0, None), ("b", 1, 1, "-"), ("Unknown", 1, 1, "~"),
                          (None, 1, 0, None)],
    "late_samples": [(0, 1, 0, "other_count", "edge-a-n1", T0 - dt.timedelta(hours=1), at(1), 3601.0)],
    "flat_metric_view": [
        (0, 0, 0, "other_count", ON_TIME, "c", "edge-a-n1", E, "ovn-controller", None, 5.0),
        (0, 1, 0, "other_count", LATE, "c", "edge-a-n1", E, "ovn-northd", None, 6.0),
        (0, 2, 0, "other_count", "-", "c", "b", R, None, None, 7.0),
        (0, 3, 0, "other_count", "~", "c", "Unknown", R, None, None, 8.0),
        (0, 4, 0, "other_count", ON_TIME, "c", None, "other", "ovn-northd", None, 9.0)],
    "farm_rules_audit": [(1, "edge", E, "active", 1, E), (2, None, "n", "skipped", 0, "n"),
                         (3, "edge-a", "never", "unreachable", 0, "never"), (4, "x", None, "active", 0, "other"),
                         (5, "default", "rest", "active", 2, R), (6, "b", "late", "unreachable", 0, "late")],
    "refarm_metric_records": [(0, 0, "edge-1", "old", E, True), (0, 1, "edge-1", E, E, False),
                              (0, 2, None, "old", "other", True), (0, 3, "b", "old", R, True),
                              (0, 4, "edge-1", "old", E, True)],
    "series_cardinality": [("n", "old", 2), ("n", E, 1), ("m", "old", 1)],
    "series_cardinality_approx": [("n", "old", 2), ("n", E, 1), ("m", "old", 1)],
    "raw_to_exposition": [
        ('other_count{component="ovn-controller",host="edge-a-n1",farm="e",metric="c"} 5',),
        ('other_count{component="ovn-northd",farm="other",metric="c"} 9',)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, folder, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED[name], key=str)


@pytest.mark.parametrize("name", ["message_outcomes", "host_inventory", "class_volume_by_host"])
@pytest.mark.parametrize("late", [True, False])
def test_copies_are_dropped_early_and_late(spark, folder, monkeypatch, name, late):
    monkeypatch.setattr(reports, "fills_cluster", lambda records: late)
    test_rows(spark, folder, name)


def test_metric_records(spark, folder):
    got = {r.koffset: r for r in jobs.build_metric_records(spark, folder).collect()}
    assert tuple(got[4]) == (0, 4, 0, "other_count", "gauge", ON_TIME, {
        "host": None, "component": "ovn-northd", "farm": "other", "metric": "c"}, 9.0)
    assert sorted(got) == [0, 1, 2, 3, 4]


def test_stopwatch_quantiles(spark):
    rows = [("a", "maximum", float(v)) for v in range(1, 101)] + [("a", "minimum", 1e9), ("b", "maximum", 3.0)]
    got = reports.stopwatch_quantiles_approx(spark.createDataFrame(rows, "metric string, info string, value double"))
    assert sorted(map(tuple, got.collect())) == [("a", 100, 50.0, 95.0), ("b", 1, 3.0, 3.0)]


def test_exposition_file_is_in_order(spark, folder, tmp_path):
    jobs.write_metric_json_exposition(spark, folder, str(tmp_path / "text"))
    (file,) = (tmp_path / "text").glob("part-*")
    lines = file.read_text().splitlines()
    assert lines == sorted(lines)
    assert len(lines) == 4


def test_infinity_survives_a_metric_document(spark):
    from pyspark.sql import functions as F

    from gaugeflow.operators.documents import metric_document
    from gaugeflow.sources.metrics import metric_outcomes
    odd = '"doubleValue":"Infinity"'
    rows = [(v, odd) for v in (float("inf"), float("-inf"), 1.5, float("nan"))]
    samples = spark.createDataFrame(rows, "value double, host string").select(
        "*", F.lit("n").alias("name"), F.lit(ON_TIME).alias("time"),
        *[F.lit(None).cast("string").alias(c) for c in ("component", "farm", "metric", "interval", "info", "port")])
    records = samples.select(F.lit(0).alias("kpartition"), F.monotonically_increasing_id().alias("koffset"),
                             F.lit(T0).alias("kafka_ts"), metric_document().cast("binary").alias("value"))
    got = metric_outcomes(records).collect()
    assert sorted(r.value for r in got if r.reason is None) == [float("-inf"), 1.5, float("inf")]
    assert [r.reason for r in got if r.reason] == ["bad_record"]
    assert {r.host for r in got} == {odd}


def test_history_of_an_empty_topic_is_a_complete_file(spark, tmp_path):
    from gaugeflow.plans import exchange
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in (
        "name", "host", "component", "farm", "metric", "interval", "info", "port", "line")) + ", event_time timestamp")
    exchange.write_history(empty, str(tmp_path / "text"))
    assert [f.read_text() for f in (tmp_path / "text").glob("part-*")] == ["# EOF\n"]
