"""Line grammars: every class, all-or-nothing records and reject reasons."""

from helpers import flat, nested, raw_frame, rules_list

from gaugeflow.plans.logs import logs_to_metrics, reject_bad_messages

TS = "2026-03-02 10:00:00"


def samples(spark, lines):
    raw = raw_frame(spark, [nested(m) for m in lines])
    rows = logs_to_metrics(raw, rules_list()).orderBy("koffset", "ordinal").collect()
    return [r.asDict() for r in rows]


def reasons(spark, payloads):
    raw = raw_frame(spark, payloads)
    return {r["koffset"]: r["reject_reason"]
            for r in reject_bad_messages(raw, rules_list()).collect()}


def test_coverage(spark):
    out = samples(spark, [f"[COVERAGE] [{TS}] flow_miss  1.5/sec 2.0/sec 0.25/sec total: 123456789012345678901"])
    assert [(r["metric"], r["interval"], r["value"]) for r in out] == [
        ("flow_miss", "info_5s", 1.5), ("flow_miss", "info_1m", 2.0),
        ("flow_miss", "info_1h", 0.25), ("flow_miss", "total", 1.2345678901234568e20)]
    assert out[0]["name"] == "coverage" and out[0]["time"] == TS
    assert out[0]["event_time"] is not None and out[0]["farm"] == "a"
    assert out[0]["component"] == "ovn-controller"


def test_cluster_keys_and_log_range(spark):
    out = samples(spark, [f"[CLUSTER] [{TS}] Term: 7", f"[CLUSTER] [{TS}] Log: [10, 20]",
                          f"[CLUSTER] [{TS}] Election timer: 1000"])
    assert [(r["metric"], r["value"]) for r in out] == [
        ("term", 7.0), ("lowest_log_index", 10.0), ("highest_log_index", 20.0),
        ("election_timer", 1000.0)]


def test_stopwatch_blocks(spark):
    block = ("|Statistics for 'flow_gen' | Total samples: 5 | Maximum: 40 msec | Minimum: 1 msec"
             " | 95th percentile: 30.5 msec | Short term average: 2.5 msec"
             " | Long term average: 3.25 msec ")
    out = samples(spark, [f"[STOPWATCH] [{TS}] " + block + block.replace("flow_gen", "pinctrl")])
    assert len(out) == 12
    assert [(r["metric"], r["info"], r["value"]) for r in out[:6]] == [
        ("flow_gen", "total_samples", 5.0), ("flow_gen", "maximum", 40.0),
        ("flow_gen", "minimum", 1.0), ("flow_gen", "percentile_95th", 30.5),
        ("flow_gen", "short_term_average", 2.5), ("flow_gen", "long_term_average", 3.25)]
    assert out[6]["metric"] == "pinctrl"


def test_memory_pairs(spark):
    out = samples(spark, [f"[MEMORY] [{TS}] lflow-cache:12 ports: 3 idl-cells:400"])
    assert [(r["metric"], r["value"]) for r in out] == [
        ("lflow-cache", 12.0), ("ports", 3.0), ("idl-cells", 400.0)]


def test_northd_status_values(spark):
    out = samples(spark, [f"[NORTHD_STATUS] [{TS}] Status: {s}"
                          for s in ("active", "standby", "paused", "weird")])
    assert [(r["metric"], r["value"]) for r in out] == [
        (None, 1.0), (None, 0.5), (None, -1.0), (None, 0.0)]


def test_inc_engine_and_lflow_cache(spark):
    inc = f"[INC_ENGINE] [{TS}] |Node: lflow | - recompute: 3 | - compute: 4 | - cancel: 0 "
    lf = (f"[LFLOW_CACHE] [{TS}] | Enabled : true | high-watermark : 5 | total : 6 | cache-expr : 7"
          " | cache-matches : 8 | trim count : 9 | Mem usage (KB) : 10")
    out = samples(spark, [inc, lf])
    assert [(r["metric"], r["info"], r["value"]) for r in out[:3]] == [
        ("lflow", "recompute", 3.0), ("lflow", "compute", 4.0), ("lflow", "cancel", 0.0)]
    assert [(r["metric"], r["value"]) for r in out[3:]] == [
        ("enable", 1.0), ("high_watermark", 5.0), ("total", 6.0), ("cache_expr", 7.0),
        ("cache_matches", 8.0), ("trim_count", 9.0), ("mem_usage", 10.0)]


def test_counts_fdb_and_ports(spark):
    lines = [
        f"[DPCTL_CT_STATS] [{TS}] total: 42",
        f"[FDB_STATS] [{TS}] Current/maximum MAC entries in the table: 5/100",
        f"[FDB_STATS] [{TS}] Total number of learned MAC entries: 9",
        f"[OTHER_COUNT] [{TS}] [flows] 17",
        f"[OFCTL_DUMP_PORTS] [{TS}] port LOCAL: rx pkts=1, bytes=2, drop=?, errs=0, frame=0, "
        "over=0, crc=0 | tx pkts=3, bytes=4, drop=0, errs=0, coll=0 ",
    ]
    out = samples(spark, lines)
    got = [(r["name"], r["metric"], r["port"], r["value"]) for r in out]
    assert got[:5] == [
        ("dpctl_ct_stats", "total", None, 42.0),
        ("fdb_stats", "current_mac_entries", None, 5.0),
        ("fdb_stats", "maximum_mac_entries", None, 100.0),
        ("fdb_stats", "learned_mac_entries", None, 9.0),
        ("other_count", "flows", None, 17.0)]
    ports = got[5:]
    assert len(ports) == 12 and ports[0] == ("ofctl_dump_ports", "rx_pkts", "LOCAL", 1.0)
    assert ports[2] == ("ofctl_dump_ports", "rx_drop", "LOCAL", -1.0)


def test_reject_reasons_and_odd_payloads(spark):
    payloads = [
        None,                                                     # skipped: null
        b"",                                                      # skipped: empty
        b"\xff\xfe not utf-8",                                    # skipped: undecodable
        "not json",                                               # invalid_json
        nested("[COVERAGE] x") + " trailing",                     # invalid_json
        '["a list"]',                                             # bad_envelope
        '{"hostname": "h", "log_path": "/p/a-b.log"}',            # bad_envelope: no message
        nested("[LACP] something"),                               # unknown_class
        nested(" [COVERAGE] leading space"),                      # unknown_class
        nested(f"[COVERAGE] [{TS}] x 5/sec 1.0/sec 1.0/sec total: 3"),   # no_match
        nested("[MEMORY] no time here"),                          # parse_error
        nested(f"[CLUSTER] [{TS}] Role: leader"),                 # no_samples
        flat(f"[OTHER_COUNT] [{TS}] [ok] 5"),                     # a good record
    ]
    got = reasons(spark, payloads)
    assert got == {3: "invalid_json", 4: "invalid_json", 5: "bad_envelope", 6: "bad_envelope",
                   7: "unknown_class", 8: "unknown_class", 9: "no_match", 10: "parse_error",
                   11: "no_samples"}


def test_copies_of_a_record_count_once(spark):
    from gaugeflow.schemas import RAW_RECORD_SCHEMA
    import datetime as dt
    value = nested(f"[OTHER_COUNT] [{TS}] [ok] 5").encode()
    t = dt.datetime(2026, 3, 2)
    raw = spark.createDataFrame([(0, 7, t, None, value)] * 3 + [(1, 7, t, None, value)],
                                RAW_RECORD_SCHEMA)
    out = logs_to_metrics(raw, rules_list()).collect()
    assert sorted((r["kpartition"], r["koffset"]) for r in out) == [(0, 7), (1, 7)]
