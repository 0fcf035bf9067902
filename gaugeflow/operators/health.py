"""Health of the daemons, from the history of their gauges: failovers, lag, recomputes, incidents.

All of these take one sample per daemon and time, the first to arrive, so that late copies change
nothing, and treat nulls in host or component as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.farms import FarmRule, farm_of
from gaugeflow.operators.history import ARRIVAL, DAY, increases, one_per_time, whole, with_previous

DAEMON = ["host", "component"]


def _finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def engine_recomputes(samples: DataFrame) -> DataFrame:
    """How often each engine node was recomputed, computed and cancelled, and the recomputed share.

    Only growth of the counters between samples counts, so a node needs two samples of a counter.
    """
    known = samples.where((F.col("name") == "inc_engine") & _finite(F.col("value")))
    grown = increases(known, [*DAEMON, "metric", "info"])
    counts = {name: F.sum(F.when(F.col("info") == info, F.col("increase")).otherwise(0.0))
              for name, info in (("recomputes", "recompute"), ("computes", "compute"),
                                 ("cancels", "cancel"))}
    summed = grown.groupBy(*DAEMON, F.col("metric").alias("node")).agg(
        F.max("farm").alias("farm"), *[c.alias(name) for name, c in counts.items()])
    both = F.col("recomputes") + F.col("computes")
    return summed.withColumn("recompute_share", F.when(both != 0, F.col("recomputes") / both))


def cluster_replica_lag(samples: DataFrame) -> DataFrame:
    """How many log entries each database replica is and was behind the best of its cluster.

    A cluster is a component of a farm. The best log index so far is formed within days, into which
    the best of all days before is carried, so that no task holds the history of a cluster.
    """
    cluster = ["farm", "component"]
    known = samples.where((F.col("name") == "cluster") & (F.col("metric") == "highest_log_index")
                          & _finite(F.col("value")))
    rows = one_per_time(known, DAEMON, ["value", "farm"]).withColumn("day", whole(DAY))
    days = rows.groupBy(*cluster, "day").agg(F.max("value").alias("value"))
    earlier = Window.partitionBy(*cluster).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("value", F.max("value").over(earlier)).where("value is not null")
    carried = carried.select(*cluster, "day", "value", F.lit(True).alias("carried"),
                             F.timestamp_seconds(F.col("day") * DAY).alias("event_time"))
    # Samples of the same second count as well, as a range ends with all equal times.
    so_far = Window.partitionBy(*cluster, "day").orderBy("event_time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    lagging = (rows.unionByName(carried, allowMissingColumns=True)
               .withColumn("lag", F.max("value").over(so_far) - F.col("value"))
               .where("carried is null"))
    return lagging.groupBy(*DAEMON).agg(
        F.max("farm").alias("farm"), F.count("*").alias("samples"),
        F.max("event_time").alias("last_time"), F.max_by("lag", "event_time").alias("last_lag"),
        F.max("lag").alias("max_lag"),
        F.min_by("event_time", F.struct(-F.col("lag"), "event_time")).alias("max_lag_time"))


def mac_table_forecast(samples: DataFrame, horizon_seconds: float = 86_400) -> DataFrame:
    """How full the MAC table of each daemon will be, by the straight line through its samples.

    Daemons with a single sample have no trend and no row.
    """
    record = ["kpartition", "koffset", "kafka_ts", *DAEMON, "farm", "event_time"]
    entries, capacity = (F.max(F.when(F.col("metric") == f"{m}_mac_entries", F.col("value")))
                         for m in ("current", "maximum"))
    pairs = (samples.where((F.col("name") == "fdb_stats") & F.col("event_time").isNotNull())
             .groupBy(*record).agg(entries.alias("entries"), capacity.alias("capacity"))
             .where("entries is not null and capacity is not null"))
    rows = one_per_time(pairs, DAEMON, ["entries", "capacity", "farm"])
    time = F.unix_micros("event_time") / 1e6
    at = F.unix_micros("last_time") / 1e6 + float(horizon_seconds)
    trends = rows.groupBy(*DAEMON).agg(
        F.max("farm").alias("farm"), F.max("event_time").alias("last_time"),
        F.max_by("entries", "event_time").alias("entries"),
        F.max_by("capacity", "event_time").alias("capacity"),
        F.regr_slope("entries", time).alias("slope"), F.avg("entries").alias("mean"),
        F.avg(time).alias("mean_time"), F.count("*").alias("samples")).where("samples > 1")
    return trends.select(
        *DAEMON, "farm", "last_time", "entries", "capacity",
        (F.col("mean") + F.col("slope") * (at - F.col("mean_time"))).alias("predicted_entries"),
    ).withColumn("predicted_share", F.when(F.col("capacity") != 0,
                                           F.col("predicted_entries") / F.col("capacity")))


def active_northd_count(samples: DataFrame) -> DataFrame:
    """From when to when each farm had no, one or several active northbound daemons.

    Only times at which the number changes are put in order over the lifetime of a farm.
    """
    active = (F.col("value") == 1).cast("long")
    rows = one_per_time(samples.where(F.col("name") == "northd_status"), DAEMON, ["value", "farm"])
    rows = with_previous(rows.withColumn("active", active), DAEMON, ["active"])
    change = F.col("active") - F.coalesce("previous.active", F.lit(0))
    begins = rows.groupBy("farm").agg(F.min("event_time").alias("event_time")).withColumns(
        {"change": F.lit(0).cast("long"), "begins": F.lit(True)})
    changes = (rows.select("farm", "event_time", change.alias("change")).where("change != 0")
               .unionByName(begins, allowMissingColumns=True)
               .groupBy("farm", "event_time")
               .agg(F.sum("change").alias("change"), F.max("begins").alias("begins"))
               .where("change != 0 or begins"))
    order = Window.partitionBy("farm").orderBy("event_time")
    return changes.select("farm", F.col("event_time").alias("started"),
                          F.lead("event_time").over(order).alias("ended"),
                          F.sum("change").over(order).alias("active"))


def farm_incidents(resets: DataFrame, periods: DataFrame, rules: list[FarmRule],
                   gap_seconds: float = 900) -> DataFrame:
    """Restarts and role changes of a farm's daemons, joined while gaps are at most ``gap_seconds``.

    ``resets`` are the rows of counter_resets, and ``periods`` those of northd_status_periods, of
    which the first of each daemon is no change. The many counters of a restarted daemon are one
    event before the events of a farm are put in order.
    """
    first = F.min("started").over(Window.partitionBy(*DAEMON))
    changed = periods.withColumn("first", first).where("started > first")
    events = (resets.select(*DAEMON, F.col("event_time").alias("at"), F.lit(True).alias("restart"))
              .unionByName(changed.select(*DAEMON, F.col("started").alias("at"),
                                          F.lit(False).alias("restart"))).distinct()
              .withColumn("farm", farm_of(F.col("host"), rules)))
    order = Window.partitionBy("farm").orderBy("at")
    gap = F.unix_micros("at") - F.unix_micros(F.lag("at").over(order))
    events = events.withColumn("begins", F.coalesce(gap > int(gap_seconds * 1_000_000),
                                                    F.lit(True)).cast("long"))
    return (events.withColumn("incident", F.sum("begins").over(order)).groupBy("farm", "incident")
            .agg(F.min("at").alias("started"), F.max("at").alias("ended"),
                 F.count_distinct(F.when(F.col("restart"), F.struct(*DAEMON))).alias("restarted"),
                 F.count_if(~F.col("restart")).alias("role_changes"),
                 F.count_distinct(F.struct("host")).alias("hosts"))
            .drop("incident"))
