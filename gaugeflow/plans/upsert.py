"""Keyed, replay-safe loading of samples into a metrics table.

Each load replaces the rows whose key (kpartition, koffset, ordinal) it carries and inserts the
rest, so loading overlapping record ranges, or the same range twice, never duplicates or drops a
row. The table is a folder of parts: ``p`` is the topic partition, ``r`` a range of offsets and
``version`` the load that wrote the part. A load merges and writes only the ranges that it has
samples of; readers take the newest version of each range, up to the last load that they know to
be complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.schemas import RECORD_KEY, SAMPLE_COLUMNS, SAMPLE_KEY

# Samples are stored by ranges of so many offsets of a topic partition.
OFFSET_RANGE = 1_000_000

_RANGE = ["p", "r"]
_SCHEMA = ("kpartition int, koffset long, ordinal int, name string, time string, "
           "event_time timestamp, host string, component string, farm string, metric string, "
           "interval string, info string, port string, value double, p int, r long, version int")


def read_metrics(spark: SparkSession, table_dir: str, version: int,
                 ranges: list[str] | None = None) -> DataFrame:
    """The table after load number ``version``, or only its ranges ``p/r`` of the list."""
    parts = spark.read.schema(_SCHEMA).parquet(table_dir).where(F.col("version") <= version)
    if ranges is not None:
        parts = parts.where(F.concat_ws("/", *_RANGE).isin(ranges))
    newest = parts.groupBy(*_RANGE).agg(F.max("version").alias("version"))
    return parts.join(newest, [*_RANGE, "version"], "left_semi").select(*SAMPLE_COLUMNS)


def merge(new: DataFrame, old: DataFrame) -> DataFrame:
    """The rows of ``new``, and those of ``old`` whose key ``new`` does not have.

    Both sides are dealt once, by ranges of records, and stay so: a range goes to few tasks, and
    so to few files.
    """
    both = new.withColumn("_old", F.lit(0)).unionByName(old.withColumn("_old", F.lit(1)))
    newest = Window.partitionBy(*SAMPLE_KEY).orderBy("_old")
    return (both.repartitionByRange(both.rdd.getNumPartitions(), *RECORD_KEY).withColumn("_rank", F.rank().over(newest))
            .where("_rank = 1").drop("_old", "_rank"))


def load_into(spark: SparkSession, table_dir: str, version: int, load: DataFrame) -> None:
    """Merge ``load`` into the table as load number ``version``; the first has number 1.

    Re-running a load with the same number replaces what it wrote from the same inputs, so a
    retried load leaves the table unchanged.
    """
    place = {"p": F.col("kpartition"), "r": F.floor(F.col("koffset") / OFFSET_RANGE)}
    new = load.select(*SAMPLE_COLUMNS).persist()
    try:
        if version > 1:
            ranges = new.withColumns(place).select(F.concat_ws("/", *_RANGE)).distinct()
            merged = merge(new, read_metrics(spark, table_dir, version - 1,
                                             [x[0] for x in ranges.collect()]))
        else:
            merged = new.repartitionByRange(*RECORD_KEY)
        (merged.withColumns({**place, "version": F.lit(version)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*_RANGE, "version").parquet(table_dir))
    finally:
        new.unpersist()
