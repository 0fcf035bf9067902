"""Histories of series, with expected values written out; all samples are made up for the tests."""

import datetime as dt
import json
import random
from collections import Counter

from helpers import T0, nested, raw_frame, rules_list
from pyspark.sql import functions as F

from gaugeflow import jobs
from gaugeflow.operators import history
from gaugeflow.operators.envelope import open_envelope
from gaugeflow.operators.farms import load_rules
from gaugeflow.plans import exchange, logs
from gaugeflow.plans.reports import silent_hosts
from gaugeflow.sources import metrics, tables
from gaugeflow.sources.records import decode_payload

SAMPLES = ("name string, host string, component string, farm string, metric string, interval string, "
           "info string, port string, value double, event_time timestamp, kafka_ts timestamp, "
           "kpartition int, koffset long, ordinal int, time string")


def after(hours):
    return T0 + dt.timedelta(hours=hours)


def samples(spark, name, points, host="h", metric="m", interval=None, port=None, farm="f"):
    """One sample per (hours, value), arriving in the order given."""
    rows = [(name, host, "c", farm, metric, interval, None, port, float(v), None if h is None else after(h),
             T0, 0, i, 0, str(h)) for i, (h, v) in enumerate(points)]
    return spark.createDataFrame(rows, SAMPLES)


def test_previous_sample_matches_a_plain_walk(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), h, rng.random()) for h in rng.sample(range(400), 120)]
    frame = spark.createDataFrame([(k, after(h), v) for k, h, v in rows],
                                  "k string, event_time timestamp, value double")
    expected, last = set(), {}
    for k, h, v in sorted(rows, key=lambda r: r[1]):
        expected.add((k, after(h), v, last.get(k)))
        last[k] = (after(h), v)
    got = history.with_previous(frame, ["k"], ["value"]).collect()
    assert {(r.k, r.event_time, r.value, r.previous and tuple(r.previous)) for r in got} == expected


def test_counter_resets(spark):
    # A late copy at hour 1, equal values, a fall over several days, and a time that is unknown.
    rows = samples(spark, "coverage", [(0, 5), (1, 9), (1, 2), (2, 9), (90, 4), (None, 1)],
                   host=None, interval="total")
    other = samples(spark, "coverage", [(0, 5), (1, 3)], interval="5s")
    got = [tuple(r) for r in history.counter_resets(rows.union(other)).collect()]
    assert got == [(None, "c", "m", after(90), 4.0, after(2), 9.0, 5.0)]


def test_status_periods(spark):
    points = [(1, 1), (2, 1), (30, 1), (31, 0.5), (60, 0.5), (61, -1), (62, 7), (63, 1)]
    got = history.northd_status_periods(samples(spark, "northd_status", points)).orderBy("started")
    assert [tuple(r)[2:] for r in got.collect()] == [
        (after(1), after(31), "active", 3), (after(31), after(61), "standby", 2),
        (after(61), after(62), "paused", 1), (after(62), after(63), "other", 1),
        (after(63), None, "active", 1)]


def test_hourly_rollup(spark):
    rows = samples(spark, "n", [(0.5, 4), (0, 2), (0, 99), (1, -1), (None, 5)])
    got = history.hourly_rollup(rows).orderBy("hour").select(
        "hour", "samples", "min_value", "max_value", "mean_value", "last_value")
    assert [tuple(r) for r in got.collect()] == [(T0, 2, 2.0, 4.0, 3.0, 4.0),
                                                 (after(1), 1, -1.0, -1.0, -1.0, -1.0)]


def test_port_traffic_across_a_restart(spark):
    rows = samples(spark, "ofctl_dump_ports", [(0, 10), (0.2, 15), (0.4, -1), (0.6, 3), (30, 4)],
                   metric="rx_pkts", port="1")
    rows = rows.union(samples(spark, "ofctl_dump_ports", [(0, 7), (0.2, float("nan"))],
                              metric="tx_pkts", port="1"))
    got = history.port_traffic(rows).orderBy("hour").select("hour", "farm", "rx_pkts", "tx_pkts")
    assert [tuple(r) for r in got.collect()] == [(T0, "f", 8.0, None), (after(30), "f", 1.0, None)]


def test_silent_hosts(spark):
    # The last record is broken, so it shows no host alive; "a" is exactly at the limit.
    raw = raw_frame(spark, [nested("x", "edge-b"), nested("x", "edge-a"), nested("x", "new"), "{"])
    got = silent_hosts(open_envelope(decode_payload(raw)), rules_list(),
                       F.lit("2026-03-02 00:00:03+00:00").cast("timestamp"), 2)
    assert [tuple(r) for r in got.collect()] == [("edge-b", "b", T0, 3.0)]


def test_history_files(spark, tmp_path):
    rows = samples(spark, "b", [(1, 2), (0, 1), (0, 8)]).union(samples(spark, "a", [(0, 0.5)]))
    lines = exchange.metric_history(rows)
    exchange.write_history(lines.coalesce(1), str(tmp_path / "text"))
    expected = {"a": ["0.5 1772409600"], "b": ["1 1772409600", "2 1772413200"]}
    seen = []
    for file in (tmp_path / "text").glob("part-*"):
        text = file.read_text().split("\n")
        if text == [""]:
            continue
        assert text[-2:] == ["# EOF", ""]
        assert len([x for x in text if x.startswith("# TYPE")]) == len({x[0] for x in text[:-2]} - {"#"})
        seen += [x for x in text if x and x[0] != "#"]
    assert sorted(seen) == [f'{n}{{component="c",host="h",farm="f",metric="m"}} {x}'
                            for n in "ab" for x in expected[n]]


def test_reconciliation(spark, tmp_path):
    nan = float("nan")
    expected = samples(spark, "n", [(0, 1), (0, 1), (0, 1), (1, nan)], host=None)
    delivered = samples(spark, "n", [(0, 1), (1, nan), (1, nan), (2, 5)], host=None, farm="old")
    matched = exchange.matched_samples(expected, delivered)
    assert [tuple(r) for r in exchange.reconciliation(matched).collect()] == [(None, "n", 4, 4, 2, 2)]
    exchange.write_missing(matched, str(tmp_path / "missing"))
    documents = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "missing")).collect()]
    assert len(documents) == 2
    assert {f.suffix for f in (tmp_path / "missing").glob("part-*")} == {".gz"}
    assert documents[0] == documents[1]
    assert documents[0]["labels"] == {"host": None, "component": "c", "farm": "f", "metric": "m"}


def test_rejects_are_written_as_tables(spark, tables_dir):
    rules = load_rules(tables.read_farm_rules(spark, tables_dir))
    raw, records = (read(spark, tables_dir) for read in (tables.read_raw_records,
                                                         tables.read_metric_records))
    for stored, plain in ((jobs.reject_bad_messages, logs.reject_bad_messages(raw, rules)),
                          (jobs.metric_json_rejects, metrics.metric_json_rejects(records))):
        rows = stored(spark, tables_dir)
        assert rows.inputFiles()
        assert Counter(rows.collect()) == Counter(plain.collect())
