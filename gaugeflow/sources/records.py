"""Record-level handling shared by both topics: one row per record, payload decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.schemas import RECORD_KEY

PREVIEW_CHARS = 200

# Records that one task reads are worked on by so many.
TASKS_PER_READ = 8


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: rows sharing (kpartition, koffset) are copies of one record.

    Re-reads are byte-identical, so any copy may stand for the record. This is the one shuffle of
    the log job, hashed on the record key, so it spreads evenly whatever the host skew. A line can
    give hundreds of samples, so records are dealt to more tasks than read them: what one task has
    to hold does not grow with the input.
    """
    tasks = max(records.rdd.getNumPartitions() * TASKS_PER_READ,
                records.sparkSession.sparkContext.defaultParallelism)
    return records.repartition(tasks, *RECORD_KEY).dropDuplicates(RECORD_KEY)


def fills_cluster(records: DataFrame) -> bool:
    """Whether reading the records takes as many tasks as there are cores.

    Where it does not, as with one small file, work is better done after a shuffle.
    """
    return records.rdd.getNumPartitions() >= records.sparkSession.sparkContext.defaultParallelism


def decoded_text(value: Column) -> Column:
    """The payload as text, or NULL when it is null, empty or not valid UTF-8."""
    text = F.try_validate_utf8(value.cast("string"))
    return F.when(F.length(value) > 0, text)


def decode_payload(records: DataFrame) -> DataFrame:
    """Keep records whose payload is non-null, non-empty UTF-8 and add it as ``text``.

    The text is kept exactly: no trimming or normalization; a byte order mark stays.
    """
    return (records.withColumn("text", decoded_text(F.col("value")))
            .filter(F.col("text").isNotNull()))


def preview(text: Column) -> Column:
    """The first 200 characters of a text."""
    return F.substring(text, 1, PREVIEW_CHARS)
