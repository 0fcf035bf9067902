"""Metric documents: encode, decode back, and rejects with reasons."""

import datetime as dt
import json

from helpers import nested, raw_frame, rules_list

from gaugeflow.operators.documents import encode_metric_json
from gaugeflow.plans.logs import logs_to_metrics
from gaugeflow.schemas import METRIC_RECORD_SCHEMA
from gaugeflow.sources.metrics import decode_metric_json, metric_json_rejects

TS = "2026-03-02 10:00:00"


def test_round_trip_through_documents(spark):
    raw = raw_frame(spark, [nested(f"[COVERAGE] [{TS}] a 1.0/sec 2.0/sec 3.0/sec total: 4"),
                            nested(f"[NORTHD_STATUS] [{TS}] Status: active")])
    samples = logs_to_metrics(raw, rules_list())
    docs = encode_metric_json(samples).orderBy("koffset", "ordinal").collect()
    parsed = [json.loads(r["doc"]) for r in docs]
    assert set(parsed[0]) == {"name", "type", "time", "labels", "values"}
    assert parsed[0]["labels"] == {"host": "edge-a-n1", "component": "ovn-controller", "farm": "a",
                                   "metric": "a", "interval": "info_5s"}
    assert "metric" not in parsed[-1]["labels"]
    t = dt.datetime(2026, 3, 2)
    records = spark.createDataFrame(
        [(0, i, t, r["doc"].encode()) for i, r in enumerate(docs)], METRIC_RECORD_SCHEMA)
    back = decode_metric_json(records).orderBy("koffset").collect()
    want = samples.orderBy("koffset", "ordinal").collect()
    assert [(b["name"], b["metric"], b["interval"], b["value"]) for b in back] == [
        (w["name"], w["metric"], w["interval"], w["value"]) for w in want]


def test_metric_rejects(spark):
    t = dt.datetime(2026, 3, 2)
    good = {"name": "n", "type": "gauge", "time": TS, "labels": {"host": "h", "info": None},
            "values": {"doubleValue": 1}}
    bad_labels = dict(good, labels={"host": 1})
    payloads = [json.dumps(good), None, b"\xff", "{} x", json.dumps(dict(good, name="")),
                json.dumps(bad_labels), json.dumps(dict(good, values={"doubleValue": "1"}))]
    rows = [(0, i, t, p.encode() if isinstance(p, str) else p) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, METRIC_RECORD_SCHEMA)
    got = {r["koffset"]: r["reason"] for r in metric_json_rejects(records).collect()}
    assert got == {1: "undecodable", 2: "undecodable", 3: "invalid_json", 4: "bad_record",
                   5: "bad_record", 6: "bad_record"}
    assert [r["koffset"] for r in decode_metric_json(records).collect()] == [0]
