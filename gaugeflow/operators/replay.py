"""Replay of the metric topic against a stored snapshot, batch by batch, as the exporter runs.

Batches are the samples grouped by arrival time floored to ``batch_seconds``; a batch ends at
B = floor + batch_seconds, and empty intervals are no batch. At each batch, every series with
samples takes its latest sample unless the state holds a greater non-null event time, its
updated_at becomes B, and then every series whose updated_at is ``ttl_seconds`` or more before B
is dropped.

Instead of looping over batches, the replay is expressed per series. A series is touched by the
snapshot (at its updated_at) and by each batch that carries its samples. It is dropped between
two consecutive touches t and t' exactly when some batch B' (of any series) has
t + ttl <= B' < t'; after a drop it restarts from the next touch alone. So each touch only needs
the first batch at or after t + ttl. That lookup joins the touches with the batch ends on an hour
bucket, and falls back to a per-hour table of first batch ends, whose size is bounded by the
covered time span, not by the data. Then a window per series (over at most one row per batch)
numbers the segments between drops, and one aggregation keeps the winner of each series' last
segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.schemas import GAUGE_COLUMNS, SERIES

BUCKET_SECONDS = 3600


def _secs(ts) -> F.Column:
    return F.unix_micros(ts)


def replay_snapshot(state: DataFrame, decoded: DataFrame, batch_seconds: int = 10,
                    ttl_seconds: int = 60) -> DataFrame:
    """The snapshot after the last batch of ``decoded`` applied to ``state``."""
    step = batch_seconds * 1_000_000
    ttl = ttl_seconds * 1_000_000
    batch_end = (F.floor(_secs("kafka_ts") / step) + 1) * step
    rows = decoded.where(F.col("kafka_ts").isNotNull()).withColumn("_b", batch_end.cast("long"))

    # One touch per (series, batch): the batch's latest sample.
    order = F.struct("event_time", "kafka_ts", "kpartition", "koffset")
    batch_touches = (rows.groupBy(*SERIES, "_b")
                     .agg(F.max_by(F.struct("value", "event_time"), order).alias("_w"))
                     .select(*SERIES, F.col("_b").alias("_t"), F.col("_b").alias("_rank"),
                             "_w.value", "_w.event_time"))
    snapshot_touches = state.select(*SERIES, _secs("updated_at").alias("_t"),
                                    F.lit(-1).cast("long").alias("_rank"), "value", "event_time")
    touches = batch_touches.unionByName(snapshot_touches)

    # Batch ends, bucketed by hour, and for every hour of the covered span the first batch end
    # in a later hour. The hour table has one row per hour of the span, whatever the data volume.
    hour = BUCKET_SECONDS * 1_000_000
    ends = rows.select(F.col("_b").alias("_e")).distinct().withColumn(
        "_h", F.floor(F.col("_e") / hour))
    hour_first = ends.groupBy("_h").agg(F.min("_e").alias("_first"))
    span = ends.agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
    hours = span.select(F.explode(F.sequence(F.col("_lo") - 1, F.col("_hi"))).alias("_h"))
    later = (hours.join(hour_first, "_h", "left")
             .withColumn("_later", F.min("_first").over(
                 Window.orderBy("_h").rowsBetween(1, Window.unboundedFollowing)))
             .select(F.col("_h").alias("_hl"), "_later"))
    lo = span.select(F.col("_lo") - 1).scalar()

    # First batch end at or after t + ttl: in the same hour, else the first of a later hour.
    probe = touches.withColumn("_a", F.col("_t") + ttl).withColumn("_ha", F.floor(F.col("_a") / hour))
    probes = probe.select("_a", "_ha").distinct()
    same = (probes.join(ends, (probes["_ha"] == ends["_h"]) & (ends["_e"] >= probes["_a"]))
            .groupBy("_a").agg(F.min("_e").alias("_same")))
    next_end = (probes.join(same, "_a", "left")
                .join(later, F.greatest(F.col("_ha"), lo) == F.col("_hl"), "left")
                .select("_a", F.coalesce("_same", "_later").alias("_next")))
    probe = probe.join(next_end, "_a", "left")

    # The snapshot comes before every batch, even where its row is newer than a batch's end.
    # A drop after a touch happens when the next batch end past the ttl comes before the next
    # touch of the same series (or exists at all after the last touch).
    by_series = Window.partitionBy(*SERIES).orderBy("_rank")
    whole = by_series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flagged = probe.withColumn("_following", F.lead("_t").over(by_series)).withColumn(
        "_drop_after", F.col("_next").isNotNull()
        & (F.col("_following").isNull() | (F.col("_next") < F.col("_following"))))
    segment = F.coalesce(F.sum(F.col("_drop_after").cast("int")).over(
        by_series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    segmented = (flagged.withColumn("_seg", segment)
                 .withColumn("_last_seg", F.max("_seg").over(whole))
                 .withColumn("_dropped_at_end", F.last("_drop_after").over(whole)))
    kept = segmented.where((F.col("_seg") == F.col("_last_seg")) & ~F.col("_dropped_at_end"))
    winner = F.max_by(F.struct("value", "event_time"), F.struct("event_time", "_rank"))
    result = kept.groupBy(*SERIES).agg(winner.alias("_w"), F.max_by("_t", "_rank").alias("_updated"))
    return result.select(*SERIES, "_w.value", "_w.event_time",
                         F.timestamp_micros("_updated").alias("updated_at")).select(*GAUGE_COLUMNS)
