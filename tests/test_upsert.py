"""Keyed loads: overlapping and repeated loads neither duplicate nor lose rows."""

from pyspark.sql import functions as F

from helpers import nested, raw_frame, rules_list

from gaugeflow.plans.logs import logs_to_metrics
from gaugeflow.plans.upsert import OFFSET_RANGE, load_into, merge, read_metrics

TS = "2026-03-02 10:00:00"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_overlapping_and_repeated_loads(spark, tmp_path):
    raw = raw_frame(spark, [nested(f"[OTHER_COUNT] [{TS}] [c{i}] {i}") for i in range(6)])
    rules = rules_list()
    table = str(tmp_path / "metrics")
    load_into(spark, table, 1, logs_to_metrics(raw.where("koffset < 4"), rules))
    second = logs_to_metrics(raw.where("koffset >= 2"), rules)
    load_into(spark, table, 2, second)
    want = _rows(logs_to_metrics(raw, rules))
    assert _rows(read_metrics(spark, table, 2)) == want
    # Retrying the second load rewrites version 2 from the same inputs.
    load_into(spark, table, 2, second)
    assert _rows(read_metrics(spark, table, 2)) == want
    # Loading it once more on top changes nothing either.
    load_into(spark, table, 3, second)
    assert _rows(read_metrics(spark, table, 3)) == want


def test_a_load_writes_only_the_ranges_it_touches(spark, tmp_path):
    raw = raw_frame(spark, [nested(f"[OTHER_COUNT] [{TS}] [c{i}] {i}") for i in range(4)])
    samples = logs_to_metrics(raw, rules_list()).withColumn(
        "koffset", F.col("koffset") % 2 * OFFSET_RANGE + F.col("koffset"))
    table = tmp_path / "metrics"
    load_into(spark, str(table), 1, samples)
    before = {f: f.stat().st_mtime_ns for f in table.rglob("*.parquet")}
    small = samples.where("koffset = 0").withColumn("value", F.lit(-1.0))
    load_into(spark, str(table), 2, small)
    written = set(table.rglob("*.parquet")) - set(before)
    assert {f.parent.relative_to(table).as_posix() for f in written} == {"p=0/r=0/version=2"}
    assert all(f.stat().st_mtime_ns == t for f, t in before.items())
    assert _rows(read_metrics(spark, str(table), 2)) == _rows(
        samples.where("koffset != 0").unionByName(small))
    assert _rows(read_metrics(spark, str(table), 1)) == _rows(samples)


def test_a_merge_deals_rows_once(spark):
    old = spark.createDataFrame([(0, 1, 0, "a"), (0, 1, 1, "b"), (0, 2, 0, "c")],
                                "kpartition int, koffset long, ordinal int, name string")
    new = old.where("ordinal = 1").withColumn("name", F.lit("new"))
    merged = merge(new, old)
    assert _rows(merged) == [(0, 1, 0, "a"), (0, 1, 1, "new"), (0, 2, 0, "c")]
    plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange ") == 1
