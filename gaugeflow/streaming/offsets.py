"""Which records of a topic have landed, kept as ranges of offsets.

Offsets of a topic partition come nearly without gaps, so the ranges stay few however many records
and batches have landed. A record is known to have landed however late its copy comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = "kpartition int, first long, last long"

#: Records are compared with ranges within blocks of so many offsets, each in one task.
BLOCK = 1_000_000


def _block(offset: str) -> F.Column:
    return F.floor(F.col(offset) / BLOCK)


def _merged(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Ranges that overlap or follow each other, joined within the same ``keys``."""
    order = Window.partitionBy(*keys).orderBy("first")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("long")
    return (ranges.withColumn("_starts", starts).withColumn("_nth", F.sum("_starts").over(order))
            .groupBy(*keys, "_nth").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("_nth"))


def with_landed(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges after ``records`` have landed as well."""
    own = records.select("kpartition", _block("koffset").alias("_block"),
                         F.col("koffset").alias("first"), F.col("koffset").alias("last"))
    own = _merged(own, ["kpartition", "_block"]).drop("_block")
    return _merged(ranges.unionByName(own), ["kpartition"])


def not_landed(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """The records that are in none of the ranges, each once.

    Ranges and records go through one window per block, in the order of offsets. A record is a copy
    if a range or a record before it reaches its offset.
    """
    rows = records.withColumns({"_block": _block("koffset"), "_last": F.col("koffset"),
                                "_record": F.lit(True)})
    touched = F.broadcast(rows.select("kpartition", "_block").distinct())
    known = ranges.select(
        "kpartition", F.explode(F.sequence(_block("first"), _block("last"))).alias("_block"),
        F.col("first").alias("koffset"), F.col("last").alias("_last"), F.lit(False).alias("_record"))
    known = known.join(touched, ["kpartition", "_block"], "left_semi")
    earlier = (Window.partitionBy("kpartition", "_block").orderBy("koffset", "_record")
               .rowsBetween(Window.unboundedPreceding, -1))
    copy = F.coalesce(F.max("_last").over(earlier) >= F.col("koffset"), F.lit(False))
    return (rows.unionByName(known, allowMissingColumns=True).withColumn("_copy", copy)
            .where("_record and not _copy").select(*records.columns))
