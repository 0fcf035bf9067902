"""Gauge state: latest value per series, expiry by a refresh interval, snapshot upserts.

A series is the metric name plus the seven labels; NULL labels are equal to each other, which is
exactly how Spark groups. "Latest" is a ``max_by`` over an ordering struct, so every operator is
a single hash aggregation on the series key with a map-side partial aggregate: a series that
holds a third of all samples is reduced inside each task before the shuffle, and no series is
ever collected into one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import seconds_between
from gaugeflow.schemas import GAUGE_COLUMNS, SERIES

DEFAULT_TTL_SECONDS = 60


def sample_order() -> Column:
    """Ordering of samples of one series: (event_time, kafka_ts, kpartition, koffset).

    Struct comparison puts NULL first, so a NULL event_time is the lowest.
    """
    return F.struct("event_time", "kafka_ts", "kpartition", "koffset")


def latest_per_series(samples: DataFrame, order: Column, updated_at: Column) -> DataFrame:
    """One row per series: value and event_time of the sample with the greatest ``order``."""
    winner = F.max_by(F.struct(F.col("value"), F.col("event_time"), updated_at.alias("updated_at")),
                      order)
    return (samples.groupBy(*SERIES).agg(winner.alias("_w"))
            .select(*SERIES, "_w.value", "_w.event_time", "_w.updated_at"))


def latest_gauges(decoded: DataFrame) -> DataFrame:
    """Latest value of every series by written time; updated_at is that sample's event_time."""
    return latest_per_series(decoded, sample_order(), F.col("event_time"))


def latest_gauges_arrival_order(decoded: DataFrame) -> DataFrame:
    """Latest value of every series by arrival on the topic; updated_at is its kafka_ts."""
    return latest_per_series(decoded, F.struct("kafka_ts", "kpartition", "koffset"),
                             F.col("kafka_ts"))


def _as_of_column(df: DataFrame, column: str, as_of) -> Column:
    if as_of is None:
        return df.select(F.max(column)).scalar()
    if isinstance(as_of, (dt.datetime, str)):
        return F.lit(as_of).cast("timestamp")
    return as_of


def live(gauges: DataFrame, as_of: Column, ttl_seconds: float) -> Column:
    """True for rows updated less than ``ttl_seconds`` before ``as_of`` (or after it)."""
    return F.col("updated_at").isNotNull() & (
        seconds_between(as_of, F.col("updated_at")) < F.lit(float(ttl_seconds)))


def expire_stale_gauges(state: DataFrame, as_of=None,
                        ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Keep gauge rows updated within ``ttl_seconds`` of ``as_of`` (default: newest updated_at)."""
    at = _as_of_column(state, "updated_at", as_of)
    return state.where(live(state, at, ttl_seconds)).select(*GAUGE_COLUMNS)


def stale_series(state: DataFrame, as_of=None,
                 ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """The rows :func:`expire_stale_gauges` drops, with their age in seconds."""
    at = _as_of_column(state, "updated_at", as_of)
    return (state.where(~F.coalesce(live(state, at, ttl_seconds), F.lit(False)))
            .select(*SERIES, "updated_at",
                    seconds_between(at, F.col("updated_at")).alias("age_seconds")))


def current_gauges(decoded: DataFrame, as_of=None,
                   ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Live gauges at ``as_of`` (default: newest event_time of the samples).

    The default is taken from the per-series latest rows (each holds its series' newest
    event_time), so the samples are aggregated once and the subquery reuses that exchange.
    """
    latest = latest_gauges(decoded)
    at = _as_of_column(latest, "event_time", as_of)
    return latest.where(live(latest, at, ttl_seconds)).select(*GAUGE_COLUMNS)


def merge_gauge_snapshot(state: DataFrame, decoded: DataFrame, as_of=None,
                         ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Upsert samples into a snapshot, then expire stale series.

    Candidates per series are its snapshot row and its samples (updated_at = event_time). The
    winner has the greatest updated_at; on a tie a sample beats the snapshot row, and samples
    are ordered by (event_time, kafka_ts, kpartition, koffset). One union and one aggregation.
    """
    from_state = state.select(
        *SERIES, "value", "event_time", "updated_at", F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("kafka_ts"), F.lit(None).cast("int").alias("kpartition"),
        F.lit(None).cast("long").alias("koffset"))
    from_samples = decoded.select(
        *SERIES, "value", "event_time", F.col("event_time").alias("updated_at"),
        F.lit(1).alias("_src"), "kafka_ts", "kpartition", "koffset")
    order = F.struct("updated_at", "_src", "event_time", "kafka_ts", "kpartition", "koffset")
    merged = latest_per_series(from_state.unionByName(from_samples), order, F.col("updated_at"))
    return expire_stale_gauges(merged, as_of, ttl_seconds)


def gauge_minute_samples(decoded: DataFrame, first_minute: str, last_minute: str) -> DataFrame:
    """What a scrape at each minute boundary M would read, for M in [first, last].

    A sample counts for the one minute M with M - 60 s < event_time <= M, that is event_time
    rounded up to the minute, so each sample lands in exactly one group: a single aggregation
    on (minute, series), no range join. The bounds are texts that name their offset from UTC.
    """
    t = F.col("event_time")
    floor = F.date_trunc("minute", t)
    minute = F.when(floor == t, floor).otherwise(floor + F.expr("INTERVAL 1 MINUTE"))
    lo = F.lit(first_minute).cast("timestamp")
    hi = F.lit(last_minute).cast("timestamp")
    placed = (decoded.where(t.isNotNull()).withColumn("minute", minute)
              .where((F.col("minute") >= lo) & (F.col("minute") <= hi)))
    return (placed.groupBy("minute", *SERIES)
            .agg(F.max_by(F.col("value"), sample_order()).alias("value"))
            .select("minute", *SERIES, "value"))


def series_cardinality(decoded: DataFrame) -> DataFrame:
    """Exact number of distinct series per (name, farm).

    Two aggregations: distinct series (shuffled on the full series key, so one hot farm is
    spread across many tasks), then a count per (name, farm).
    """
    return (decoded.select(*SERIES).distinct()
            .groupBy("name", "farm").agg(F.count(F.lit(1)).alias("series")))


def series_cardinality_approx(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct series per (name, farm), at least 1.

    One aggregation with fixed-size sketches; at ``rsd`` 0.01 the estimate is well within 5%.
    Labels are hashed together with a NULL marker per label, so NULL and empty differ.
    """
    labels = [F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")) for c in SERIES]
    key = F.xxhash64(*labels)
    return (decoded.groupBy("name", "farm")
            .agg(F.greatest(F.approx_count_distinct(key, rsd), F.lit(1)).cast("long")
                 .alias("series")))


# The default expiry stated in plain SQL over the gauge_state table, used to check the jobs.
EXPIRE_STALE_GAUGES_SQL = """
SELECT name, host, component, farm, metric, "interval", info, port, value, event_time, updated_at
FROM gauge_state, (SELECT max(updated_at) AS as_of FROM gauge_state) m
WHERE updated_at IS NOT NULL AND epoch_us(m.as_of) - epoch_us(updated_at) < 60000000
"""

STALE_SERIES_SQL = """
SELECT name, host, component, farm, metric, "interval", info, port, updated_at,
       (epoch_us(m.as_of) - epoch_us(updated_at)) / 1000000.0 AS age_seconds
FROM gauge_state, (SELECT max(updated_at) AS as_of FROM gauge_state) m
WHERE NOT coalesce(updated_at IS NOT NULL
                   AND epoch_us(m.as_of) - epoch_us(updated_at) < 60000000, false)
"""
