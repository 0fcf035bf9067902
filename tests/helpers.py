"""Builders of small raw topic records for tests."""

import datetime as dt
import json

from gaugeflow.schemas import RAW_RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def nested(message, host="edge-a-n1", path="/var/log/ovn/ovn-controller-stats.log"):
    return json.dumps({"message": message, "host": {"name": host}, "log": {"file": {"path": path}}})


def flat(message, host="edge-a-n1", path="/var/log/ovn/ovn-northd-stats.log"):
    return json.dumps({"message": message, "hostname": host, "log_path": path})


def raw_frame(spark, payloads, partition=0):
    """One record per payload (str, bytes or None), offsets from 0, one second apart."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((partition, i, T0 + dt.timedelta(seconds=i), None, value))
    return spark.createDataFrame(rows, RAW_RECORD_SCHEMA)


def rules_list():
    from gaugeflow.operators.farms import FarmRule
    return [FarmRule(1, "edge-a-gpu", "gpu"), FarmRule(2, "edge-a", "a"),
            FarmRule(3, "edge-b", "b"), FarmRule(4, "default", "other")]
