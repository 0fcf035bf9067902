"""Text files for other systems: timestamped history, and samples that a topic has lost."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.exposition import exposition_line
from gaugeflow.operators.documents import metric_document
from gaugeflow.operators.history import one_per_time
from gaugeflow.schemas import LABELS, SERIES

_SAMPLE = ["name", "time", *[c for c in LABELS if c != "farm"], "value"]


def metric_history(decoded: DataFrame) -> DataFrame:
    """Every series and time as an exposition line that ends in the time in seconds since 1970."""
    seconds = F.unix_seconds("event_time").cast("string")
    return one_per_time(decoded, SERIES, ["value"]).select(
        *SERIES, "event_time", F.concat_ws(" ", exposition_line(), seconds).alias("line"))


def write_history(history: DataFrame, folder: str) -> None:
    """Write the lines of :func:`metric_history` as text files, each complete in itself.

    In a file the lines of a name follow one TYPE line, a series' lines stand together in order of
    time, and the last line is ``# EOF``. An empty history gives a file with that line alone.
    """

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = None
        for batch in batches:
            lines = []
            for of, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if of != name:
                    lines.append(f"# TYPE {of} gauge")
                    name = of
                lines.append(line)
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
        if name is not None:
            yield pa.RecordBatch.from_arrays([pa.array(["# EOF"])], ["value"])

    order = [*SERIES, "event_time"]
    text = (history.repartitionByRange(*order).sortWithinPartitions(*order).select("name", "line")
            .mapInArrow(framed, "value string"))
    if history.isEmpty():
        text = history.sparkSession.createDataFrame([("# EOF",)], "value string").coalesce(1)
    text.write.option("lineSep", "\n").text(folder)


def matched_samples(expected: DataFrame, delivered: DataFrame) -> DataFrame:
    """How often each sample is expected and delivered; the farm is that of the expected side.

    Samples are the same if all but the farm is equal, nulls and NaN included.
    """
    sides = expected.select(*_SAMPLE, "farm", F.lit(1).alias("e"), F.lit(0).alias("d")).unionByName(
        delivered.select(*_SAMPLE, F.lit(None).cast("string").alias("farm"), F.lit(0).alias("e"),
                         F.lit(1).alias("d")))
    return sides.groupBy(*_SAMPLE).agg(F.max("farm").alias("farm"), F.sum("e").alias("expected"),
                                       F.sum("d").alias("delivered"))


def reconciliation(matched: DataFrame) -> DataFrame:
    """Per host and name: samples expected, delivered, missing and surplus."""
    more = F.col("expected") - F.col("delivered")
    return matched.groupBy("host", "name").agg(
        F.sum("expected").alias("expected"), F.sum("delivered").alias("delivered"),
        F.sum(F.greatest(more, F.lit(0))).alias("missing"),
        F.sum(F.greatest(-more, F.lit(0))).alias("surplus"))


def write_missing(matched: DataFrame, folder: str) -> None:
    """Write each missing sample, as often as it is missing, as a JSON metric document per line.

    The text files are compressed by gzip, as documents repeat their keys and most labels.
    """
    missing = matched.where("expected > delivered").select(
        "*", F.explode(F.sequence(F.lit(1), F.col("expected") - F.col("delivered"))))
    missing.select(metric_document().alias("value")).write.option("lineSep", "\n").text(
        folder, compression="gzip")
