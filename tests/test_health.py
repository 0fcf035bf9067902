"""Health of the daemons on the captured tables, against plain walks over all samples."""

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeflow import jobs
from gaugeflow.operators.farms import OTHER
from gaugeflow.plans import logs
from gaugeflow.sources.rules import read_rules
from gaugeflow.sources.tables import read_raw_records


@pytest.fixture(scope="module")
def samples(spark, tables_dir):
    """All samples, without those whose daemon had an earlier arrival at the same time."""
    rows = logs.samples_of(logs.record_outcomes(read_raw_records(spark, tables_dir),
                                                read_rules(spark, tables_dir))).collect()
    return sorted((r for r in rows if r.event_time),
                  key=lambda r: (r.event_time, r.kafka_ts, r.kpartition, r.koffset, r.ordinal))


def series(samples, key):
    """Times and rows of each key, in order; the first arrival of a time counts."""
    out = defaultdict(dict)
    for r in samples:
        out[key(r)].setdefault(r.event_time, r)
    return out


def rounded(rows):
    return sorted((tuple(round(x, 4) if isinstance(x, float) else x for x in r) for r in rows), key=str)


def test_engine_recomputes(spark, tables_dir, samples):
    engine = series([s for s in samples if s.name == "inc_engine"],
                    lambda r: (r.host, r.component, r.metric, r.info))
    sums, farms = defaultdict(lambda: defaultdict(float)), {}
    for (host, component, node, info), rows in engine.items():
        values = [r.value for r in rows.values()]
        for a, b in zip(values, values[1:]):
            sums[host, component, node][info] += b - a if b >= a else b
            farms[host] = next(iter(rows.values())).farm
    want = []
    for (host, component, node), s in sums.items():
        r, c = s["recompute"], s["compute"]
        want.append((host, component, node, farms[host], r, c, s["cancel"], r / (r + c) if r + c else None))
    got = jobs.engine_recomputes(spark, tables_dir).select(
        "host", "component", "node", "farm", "recomputes", "computes", "cancels", "recompute_share")
    assert want and rounded(got.collect()) == rounded(want)


def test_cluster_replica_lag(spark, tables_dir, samples):
    replicas = series([s for s in samples if s.metric == "highest_log_index"],
                      lambda r: (r.host, r.component))
    every = [r for rows in replicas.values() for r in rows.values()]
    want = []
    for (host, component), rows in replicas.items():
        lags = [(t, max(x.value for x in every if (x.farm, x.component) == (r.farm, r.component)
                        and x.event_time <= t) - r.value) for t, r in rows.items()]
        most = max(lag for _, lag in lags)
        want.append((host, component, r.farm if (r := next(iter(rows.values()))) else None, len(rows), *lags[-1],
                     most, next(t for t, lag in lags if lag == most)))
    got = jobs.cluster_replica_lag(spark, tables_dir).select(
        "host", "component", "farm", "samples", "last_time", "last_lag", "max_lag", "max_lag_time")
    assert want and rounded(got.collect()) == rounded(want)


def test_mac_table_forecast(spark, tables_dir, samples):
    most = {(r.kpartition, r.koffset): r.value for r in samples if r.metric == "maximum_mac_entries"}
    tables = series([s for s in samples if s.metric == "current_mac_entries"],
                    lambda r: (r.host, r.component))
    want = []
    for (host, component), rows in tables.items():
        if len(rows) > 1:
            last = list(rows.values())[-1]
            x = [(t - last.event_time).total_seconds() for t in rows]
            y = [r.value for r in rows.values()]
            mx, my = sum(x) / len(x), sum(y) / len(y)
            slope = sum((a - mx) * (b - my) for a, b in zip(x, y)) / sum((a - mx) ** 2 for a in x)
            predicted, capacity = my + slope * (86_400 - mx), most[last.kpartition, last.koffset]
            want.append((host, component, last.farm, last.event_time, last.value, capacity, predicted,
                         predicted / capacity if capacity else None))
    got = jobs.mac_table_forecast(spark, tables_dir).select(
        "host", "component", "farm", "last_time", "entries", "capacity", "predicted_entries", "predicted_share")
    got, want = ({r[:2]: r[2:] for r in map(tuple, rows)} for rows in (got.collect(), want))
    assert want and got.keys() == want.keys()
    for daemon, (*known, predicted, share) in want.items():
        assert got[daemon][:4] == tuple(known)
        assert got[daemon][4] == pytest.approx(predicted, rel=1e-6)
        assert got[daemon][5] == (share and pytest.approx(share, rel=1e-6))


def test_active_northd_count(spark, tables_dir, samples):
    daemons = series([s for s in samples if s.name == "northd_status"], lambda r: (r.host, r.component))
    want = []
    for farm in {r.farm for rows in daemons.values() for r in rows.values()}:
        own = [rows for rows in daemons.values() if next(iter(rows.values())).farm == farm]
        spans = []
        for t in sorted({t for rows in own for t in rows}):
            active = sum([r.value == 1 for u, r in rows.items() if u <= t][-1:] == [True] for rows in own)
            if not spans or spans[-1][1] != active:
                spans.append((t, active))
        want += [(farm, t, end, n) for (t, n), end in zip(spans, [t for t, _ in spans[1:]] + [None])]
    got = jobs.active_northd_count(spark, tables_dir).select("farm", "started", "ended", "active")
    assert want and sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def plain_farm(host, rules):
    for r in rules:
        if host and r.pattern and (r.pattern == "default" or r.pattern in host):
            return OTHER if r.farm is None else r.farm
    return OTHER


def test_farm_incidents(spark, tables_dir):
    resets = {(r.host, r.component, r.event_time, True) for r in jobs.counter_resets(spark, tables_dir).collect()}
    periods = jobs.northd_status_periods(spark, tables_dir).collect()
    first = {}
    for r in periods:
        first[r.host, r.component] = min(r.started, first.get((r.host, r.component), r.started))
    changes = {(r.host, r.component, r.started, False) for r in periods
               if r.started > first[r.host, r.component]}
    rules, farms = read_rules(spark, tables_dir), defaultdict(list)
    for event in sorted(resets | changes, key=lambda e: e[2]):
        farms[plain_farm(event[0], rules)].append(event)
    want = []
    for farm, events in farms.items():
        groups = []
        for e in events:
            if not groups or e[2] - groups[-1][-1][2] > dt.timedelta(seconds=900):
                groups.append([])
            groups[-1].append(e)
        want += [(farm, g[0][2], g[-1][2], len({e[:2] for e in g if e[3]}), sum(not e[3] for e in g),
                  len({e[0] for e in g})) for g in groups]
    got = jobs.farm_incidents(spark, tables_dir).select(
        "farm", "started", "ended", "restarted", "role_changes", "hosts")
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_reject_line_shapes(spark, tables_dir):
    raw, rules = read_raw_records(spark, tables_dir), read_rules(spark, tables_dir)
    rows = logs.record_outcomes(raw, rules).where(
        F.col("reject_reason").isin("unknown_class", "no_match", "parse_error", "no_samples")).collect()
    shapes = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.kafka_ts, r.kpartition, r.koffset)):
        shape = re.sub(r"[A-Za-z0-9]+", lambda m: "#" if re.search("[0-9]", m[0]) else m[0], r.message)
        shapes[r.reject_reason, re.sub("[ \t\n\v\f\r]+", " ", shape)].append(r)
    want = [(*k, len(g), len({r.host for r in g} - {None}), g[0].kafka_ts, g[-1].kafka_ts, g[0].message)
            for k, g in shapes.items()]
    got = jobs.reject_line_shapes(spark, tables_dir).select(
        "reject_reason", "shape", "records", "hosts", "first_kafka_ts", "last_kafka_ts", "example")
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
