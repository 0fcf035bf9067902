"""History of gauge series: restarts, status periods, hourly rollups and port traffic.

A series has one sample per time: of several, the one that arrived first counts, so a payload that
is sent again later changes nothing. A sample meets the one before it in a window of its own day,
into which the last sample of the day before is carried. So no task holds the whole history of a
series, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.extractors import OFCTL_DUMP_PORTS_METRICS
from gaugeflow.schemas import SERIES

HOUR, DAY = 3600, 86_400
ARRIVAL = ["kafka_ts", "kpartition", "koffset"]


def whole(seconds: int) -> Column:
    """How many spans of so many seconds lie between 1970 in UTC and the sample."""
    return F.floor(F.unix_seconds("event_time") / seconds)


def _hour() -> Column:
    return F.timestamp_seconds(whole(HOUR) * HOUR)


def one_per_time(samples: DataFrame, keys: list[str], values: list[str],
                 arrival: list[str] = ARRIVAL) -> DataFrame:
    """The keys, event_time and values of the first sample to arrive for each key and time."""
    return (samples.where(F.col("event_time").isNotNull()).groupBy(*keys, "event_time")
            .agg(F.min_by(F.struct(*values), F.struct(*arrival)).alias("_first"))
            .select(*keys, "event_time", "_first.*"))


def with_previous(samples: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Add ``previous``: event_time and values of the key's sample before, null for its first.

    Times must be unique within a key.
    """
    kept = F.struct("event_time", *values)
    rows = samples.withColumn("_day", whole(DAY)).withColumn("_carried", F.lit(False))
    last = rows.groupBy(*keys, "_day").agg(F.max_by(kept, F.col("event_time")).alias("_last"))
    next_day = F.lead("_day").over(Window.partitionBy(*keys).orderBy("_day"))
    carried = (last.withColumn("_next", next_day).where(F.col("_next").isNotNull())
               .select(*keys, F.col("_next").alias("_day"), "_last.*", F.lit(True).alias("_carried")))
    in_day = Window.partitionBy(*keys, "_day").orderBy("event_time")
    return (rows.unionByName(carried, allowMissingColumns=True)
            .withColumn("previous", F.lag(kept).over(in_day))
            .where(~F.col("_carried")).drop("_day", "_carried"))


def counter_resets(decoded: DataFrame) -> DataFrame:
    """Samples at which the running total of a coverage counter is lower than before.

    The farm is no part of a counter, as a new farm label does not restart a daemon.
    """
    keys = ["host", "component", "metric"]
    totals = decoded.where((F.col("name") == "coverage") & (F.col("interval") == "total"))
    rows = with_previous(one_per_time(totals, keys, ["value"]), keys, ["value"])
    return rows.where(F.col("value") < F.col("previous.value")).select(
        *keys, "event_time", F.col("value").alias("total"),
        F.col("previous.event_time").alias("previous_time"),
        F.col("previous.value").alias("previous_total"),
        (F.col("previous.value") - F.col("value")).alias("drop"))


def northd_status_periods(decoded: DataFrame) -> DataFrame:
    """From when to when each northbound daemon was active, on standby, paused or something else.

    A period ends where the daemon's next one starts; the last one is open. Samples are first
    summed up to runs within a day, so that only runs are put in order over a daemon's lifetime.
    """
    keys = ["host", "component"]
    value = F.col("value")
    status = (F.when(value == 1, "active").when(value == 0.5, "standby").when(value == -1, "paused")
              .otherwise("other"))
    rows = one_per_time(decoded.where(F.col("name") == "northd_status"), keys, ["value"])
    rows = with_previous(rows.select(*keys, "event_time", status.alias("status")), keys, ["status"])
    starts = (~F.col("previous.status").eqNullSafe(F.col("status"))).cast("int")
    in_day = Window.partitionBy(*keys, "day").orderBy("event_time")
    runs = (rows.select(*keys, "event_time", "status", whole(DAY).alias("day"), starts.alias("starts"))
            .withColumn("run", F.sum("starts").over(in_day))
            .groupBy(*keys, "day", "run")
            .agg(F.min("event_time").alias("started"), F.max("status").alias("status"),
                 F.count(F.lit(1)).alias("samples"), F.max("starts").alias("starts")))
    in_order = Window.partitionBy(*keys).orderBy("started")
    periods = (runs.withColumn("period", F.sum("starts").over(in_order))
               .groupBy(*keys, "period")
               .agg(F.min("started").alias("started"), F.max("status").alias("status"),
                    F.sum("samples").alias("samples")))
    return periods.select(*keys, "started", F.lead("started").over(in_order).alias("ended"), "status",
                          "samples")


def hourly_rollup(decoded: DataFrame) -> DataFrame:
    """One row per series and UTC hour: number, least, greatest, mean and last value."""
    value = F.col("value")
    return (one_per_time(decoded, SERIES, ["value"]).groupBy(_hour().alias("hour"), *SERIES)
            .agg(F.count(F.lit(1)).alias("samples"), F.min(value).alias("min_value"),
                 F.max(value).alias("max_value"), F.avg(value).alias("mean_value"),
                 F.max_by(value, F.col("event_time")).alias("last_value")))


def increases(samples: DataFrame, keys: list[str]) -> DataFrame:
    """By how much each counter has grown since the sample before: keys, event_time, farm, increase.

    A counter that falls has restarted, and its new value is the increase.
    """
    value, before = F.col("value"), F.col("previous.value")
    rows = one_per_time(samples, keys, ["value", "farm"], [*ARRIVAL, "ordinal"])
    rows = with_previous(rows, keys, ["value"]).where(F.col("previous").isNotNull())
    return rows.select(*keys, "event_time", "farm",
                       F.when(value < before, value).otherwise(value - before).alias("increase"))


def port_traffic(samples: DataFrame) -> DataFrame:
    """Hourly increase of every switch port's counters.

    An increase counts for the hour of its sample, however old the sample before is. Unknown
    counters (-1) are left out.
    """
    value = F.col("value")
    known = samples.where((F.col("name") == "ofctl_dump_ports") & (value >= 0)
                          & (value < float("inf")))
    grown = increases(known, ["host", "component", "port", "metric"])
    return grown.groupBy("host", "component", "port", _hour().alias("hour")).agg(
        F.max("farm").alias("farm"),
        *[F.sum(F.when(F.col("metric") == m, F.col("increase"))).alias(m)
          for m in OFCTL_DUMP_PORTS_METRICS])
