"""Snapshot replay against a batch-by-batch simulation written plainly in Python."""

import datetime as dt

from gaugeflow.operators.replay import replay_snapshot
from gaugeflow.schemas import GAUGE_SCHEMA, SERIES
from gaugeflow.sources.metrics import decode_metric_json
from gaugeflow.sources.tables import read_gauge_state, read_metric_records

EPOCH = dt.datetime(1970, 1, 1)


def _micros(t):
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def simulate(state_rows, sample_rows, batch=10, ttl=60):
    """Apply samples batch by batch, in time order, to a dict of series -> row."""
    state = {tuple(r[c] for c in SERIES): dict(r) for r in state_rows}
    batches = {}
    for r in sample_rows:
        b = (_micros(r["kafka_ts"]) // (batch * 10**6) + 1) * batch * 10**6
        batches.setdefault(b, []).append(r)

    def order(r):
        return (r["event_time"] is not None, r["event_time"] or EPOCH, r["kafka_ts"],
                r["kpartition"], r["koffset"])

    for b in sorted(batches):
        end = EPOCH + dt.timedelta(microseconds=b)
        latest = {}
        for r in batches[b]:
            key = tuple(r[c] for c in SERIES)
            if key not in latest or order(r) > order(latest[key]):
                latest[key] = r
        for key, r in latest.items():
            old = state.get(key)
            keep_old = (old is not None and old["event_time"] is not None
                        and (r["event_time"] is None or old["event_time"] > r["event_time"]))
            row = dict(old) if keep_old else {c: r[c] for c in SERIES} | {
                "value": r["value"], "event_time": r["event_time"]}
            row["updated_at"] = end
            state[key] = row
        for key in [k for k, v in state.items()
                    if (end - v["updated_at"]).total_seconds() >= ttl]:
            del state[key]
    return state


def _as_dict(rows):
    return {tuple(r[c] for c in SERIES): (r["value"], r["event_time"], r["updated_at"]) for r in rows}


def test_replay_matches_simulation_on_captured_tables(spark, tables_dir):
    state = read_gauge_state(spark, tables_dir)
    decoded = decode_metric_json(read_metric_records(spark, tables_dir))
    got = _as_dict(replay_snapshot(state, decoded).collect())
    want = simulate([r.asDict() for r in state.collect()], [r.asDict() for r in decoded.collect()])
    assert got == {k: (v["value"], v["event_time"], v["updated_at"]) for k, v in want.items()}


def test_replay_drop_and_restart(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    state = spark.createDataFrame(
        [("n", "old", None, "f", None, None, None, None, 1.0, t0, t0),
         ("n", "kept", None, "f", None, None, None, None, 2.0, t0 + dt.timedelta(minutes=9), t0)],
        GAUGE_SCHEMA)
    schema = ("name string, host string, component string, farm string, metric string, "
              "interval string, info string, port string, value double, event_time timestamp, "
              "kafka_ts timestamp, kpartition int, koffset bigint")

    def s(host, value, et_min, arrive_s, off):
        return ("n", host, None, "f", None, None, None, None, value,
                None if et_min is None else t0 + dt.timedelta(minutes=et_min),
                t0 + dt.timedelta(seconds=arrive_s), 0, off)

    rows = [s("kept", 3.0, 5, 30, 1),       # older than the snapshot's event time: state kept
            s("gap", 4.0, 1, 35, 2),
            s("other", 0.0, 1, 200, 3),     # a batch 165 s later expires gap and the rest
            s("gap", 5.0, None, 205, 4),    # gap restarts from this sample alone
            s("other", 1.0, 2, 230, 5)]
    decoded = spark.createDataFrame(rows, schema)
    got = _as_dict(replay_snapshot(state, decoded).collect())
    want = simulate([r.asDict() for r in state.collect()], [r.asDict() for r in decoded.collect()])
    assert got == {k: (v["value"], v["event_time"], v["updated_at"]) for k, v in want.items()}
    assert {k[1] for k in got} == {"gap", "other"}
