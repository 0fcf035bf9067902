"""Farm rules, gauge state and exposition on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from gaugeflow.functions.exposition import exposition_line
from gaugeflow.operators import gauges
from gaugeflow.operators.farms import FarmRule, farm_of
from gaugeflow.schemas import GAUGE_SCHEMA


def test_farm_rules_first_match_and_fallbacks(spark):
    rules = [FarmRule(1, None, "x"), FarmRule(2, "", "y"), FarmRule(3, "edge-a-gpu", "gpu"),
             FarmRule(4, "edge-a", None), FarmRule(5, "default", "dflt"), FarmRule(6, "lab", "lab")]
    hosts = ["edge-a-gpu-1", "edge-a-n1", "EDGE-A-n1", "lab-1", "", None]
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    got = {r["host"]: r["farm"] for r in df.select("host", farm_of(F.col("host"), rules).alias("farm")).collect()}
    assert got == {"edge-a-gpu-1": "gpu", "edge-a-n1": "other", "EDGE-A-n1": "dflt",
                   "lab-1": "dflt", "": "other", None: "other"}
    assert spark.createDataFrame([("h",)], "host string").select(
        farm_of(F.col("host"), []).alias("f")).first()["f"] == "other"


def _decoded(spark, rows):
    schema = ("name string, host string, component string, farm string, metric string, "
              "interval string, info string, port string, value double, event_time timestamp, "
              "kafka_ts timestamp, kpartition int, koffset bigint")
    return spark.createDataFrame(rows, schema)


T = dt.datetime(2026, 3, 2, 12, 0, 0)


def test_latest_gauges_orders_by_time_then_arrival(spark):
    s = ("coverage", "h", "c", "f", "m", "total", None, None)
    rows = [
        (*s, 1.0, T, T, 0, 1),
        (*s, 2.0, T, T + dt.timedelta(seconds=1), 0, 2),     # same time, arrives later: wins
        (*s, 3.0, None, T + dt.timedelta(hours=1), 0, 3),    # no time: lowest
        (*s[:5], None, None, None, 9.0, T, T, 0, 4),         # another series (NULL labels)
    ]
    out = {(r["interval"], r["value"]) for r in gauges.latest_gauges(_decoded(spark, rows)).collect()}
    assert out == {("total", 2.0), (None, 9.0)}
    arrival = gauges.latest_gauges_arrival_order(_decoded(spark, rows)).collect()
    assert {r["value"] for r in arrival} == {3.0, 9.0}


def test_expiry_boundary(spark):
    def g(host, age):
        return ("n", host, None, "f", None, None, None, None, 1.0, None, T - dt.timedelta(seconds=age))
    state = spark.createDataFrame([g("fresh", 0), g("edge", 60), g("inside", 59.5)], GAUGE_SCHEMA)
    kept = {r["host"] for r in gauges.expire_stale_gauges(state).collect()}
    assert kept == {"fresh", "inside"}
    stale = gauges.stale_series(state).collect()
    assert [(r["host"], r["age_seconds"]) for r in stale] == [("edge", 60.0)]


def test_merge_prefers_sample_on_tie(spark):
    state = spark.createDataFrame(
        [("n", "h", None, "f", None, None, None, None, 1.0, T, T)], GAUGE_SCHEMA)
    samples = _decoded(spark, [("n", "h", None, "f", None, None, None, None, 5.0, T, T, 0, 1)])
    out = gauges.merge_gauge_snapshot(state, samples).collect()
    assert [(r["value"], r["updated_at"]) for r in out] == [(5.0, T)]


def test_exposition_lines(spark):
    rows = [("cov", "h\"1", "c\\x", "f", "m", "total", None, None, 5127.0, None, T),
            ("cov", "h", None, None, None, None, None, "p\n1", 0.1, None, T),
            ("cov", "h", None, None, None, None, None, None, 1e-7, None, T),
            ("cov", "h", None, None, None, None, None, None, float("inf"), None, T),
            ("cov", "h", None, None, None, None, None, None, 1.5e20, None, T)]
    df = spark.createDataFrame(rows, GAUGE_SCHEMA)
    lines = [r["line"] for r in df.select(exposition_line().alias("line")).collect()]
    assert lines == [
        'cov{component="c\\\\x",host="h\\"1",farm="f",interval="total",metric="m"} 5127',
        'cov{host="h",port="p\\n1"} 0.1',
        'cov{host="h"} 0.0000001',
        'cov{host="h"} +Inf',
        'cov{host="h"} 150000000000000000000',
    ]
