"""Cases with expected values written out: null labels, repeated keys, skewed clocks, line ends."""

import datetime as dt

from helpers import nested, raw_frame
from pyspark.sql import functions as F

from gaugeflow.functions.jsonvalue import as_string, field, parse_single_json
from gaugeflow.operators.farms import FarmRule, farm_of
from gaugeflow.operators.gauges import gauge_minute_samples
from gaugeflow.operators.replay import replay_snapshot
from gaugeflow.plans.logs import logs_to_metrics
from gaugeflow.plans.reports import metric_catalog
from gaugeflow.schemas import GAUGE_SCHEMA

LABELS = "name string, host string, component string, farm string, metric string, interval string, " \
         "info string, port string"
SAMPLES = f"{LABELS}, value double, event_time timestamp, kafka_ts timestamp, kpartition int, koffset long"


def at(minute, second=0):
    return dt.datetime(2026, 3, 2, 0, minute, second)


def series(host="h", metric="m"):
    return ("n", host, "c", "f", metric, None, None, None)


def test_catalog_counts_hosts_of_a_null_metric(spark):
    rows = [(*series(h, None), 1.0, at(1), at(1), 0, i) for i, h in enumerate(["a", "b", "b", None])]
    row = metric_catalog(spark.createDataFrame(rows, SAMPLES)).first()
    assert (row.metric, row.samples, row.hosts, row.series) == (None, 4, 2, 3)


def test_replay_takes_the_snapshot_first_even_if_it_is_newer(spark):
    state = spark.createDataFrame([(*series(), 5.0, at(0, 30), at(1, 40))], GAUGE_SCHEMA)
    rows = spark.createDataFrame([(*series(), 7.0, at(0, 5), at(0, 5), 0, 0)], SAMPLES)
    row = replay_snapshot(state, rows).first()
    assert (row.value, row.updated_at) == (5.0, at(0, 10))


def test_minutes_are_utc_in_any_time_zone(spark):
    rows = spark.createDataFrame([(*series(), 1.0, at(1), at(1), 0, 0)], SAMPLES).persist()
    rows.count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert gauge_minute_samples(rows, "2026-03-02 00:01:00+00:00",
                                    "2026-03-02 00:01:00+00:00").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_last_value_of_a_repeated_key_counts(spark):
    rows = spark.createDataFrame([('{"a": "x", "a": "y"}',)], "t string")
    assert rows.select(as_string(field(parse_single_json(rows, F.col("t")), ".a"))).first()[0] == "y"


def test_carriage_return_ends_no_log_range(spark):
    lines = [nested(f"[CLUSTER] [2026-03-02 10:00:00] Log: [10, 20]{end}") for end in ("", "\r")]
    got = logs_to_metrics(raw_frame(spark, lines), [])
    assert {(r.koffset, r.value) for r in got.collect()} == {(0, 10.0), (0, 20.0)}


def test_thousands_of_farm_rules(spark):
    rules = [FarmRule(i, f"host-{i}-", f"farm{i}") for i in range(3000)] + [FarmRule(9999, "default", None)]
    hosts = spark.createDataFrame([("host-2999-a",), ("host-5-b",), ("x",), ("",), (None,)], "host string")
    got = [r[0] for r in hosts.select(farm_of(F.col("host"), rules)).collect()]
    assert got == ["farm2999", "farm5", "other", "other", "other"]
