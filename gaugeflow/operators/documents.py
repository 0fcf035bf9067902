"""Metric documents: gauge samples as nested records, JSON text and the flat view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAUGE_TYPE = "gauge"
# The class whose samples carry no metric label.
NO_METRIC_CLASS = "northd_status"


def _optional(key: str) -> Column:
    return F.when(F.col(key).isNotNull(), F.array(F.struct(F.lit(key).alias("k"),
                                                         F.col(key).alias("v"))))


def labels_map(name: Column = None) -> Column:
    """host, component and farm always (NULL kept as a NULL entry); metric unless the class is
    northd_status; interval, info and port only where non-NULL."""
    name = F.col("name") if name is None else name
    always = F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).alias("v"))
                       for k in ("host", "component", "farm")])
    metric = F.when(name != NO_METRIC_CLASS, F.array(F.struct(F.lit("metric").alias("k"),
                                                              F.col("metric").alias("v"))))
    entries = F.flatten(F.array(
        always,
        *[F.coalesce(e, F.array().cast("array<struct<k:string,v:string>>"))
          for e in (metric, _optional("interval"), _optional("info"), _optional("port"))]))
    return F.map_from_entries(entries)


def build_metric_records(samples: DataFrame) -> DataFrame:
    """Nested gauge records: name, type, time, label map and value, one per sample."""
    return samples.select("kpartition", "koffset", "ordinal", "name",
                          F.lit(GAUGE_TYPE).alias("type"), "time",
                          labels_map().alias("labels"), F.col("value").alias("double_value"))


def metric_document(name: Column = None) -> Column:
    """One sample as a JSON metric document; NULL label values are written as JSON null.

    JSON has no infinity, so it is written as a number beyond the range of doubles, which readers
    take for infinity. It has nothing for NaN either: such a value is written as the text "NaN", and
    readers of the metric topic reject the document.
    """
    doc = F.struct(
        F.col("name").alias("name"), F.lit(GAUGE_TYPE).alias("type"), F.col("time").alias("time"),
        labels_map(name).alias("labels"),
        F.struct(F.col("value").alias("doubleValue")).alias("values"))
    # Within a text the quotes would be escaped, so this meets only the value itself.
    return F.regexp_replace(F.to_json(doc, {"ignoreNullFields": "false"}),
                            '"doubleValue":"(-?)Infinity"', '"doubleValue":$11e999')


def encode_metric_json(samples: DataFrame) -> DataFrame:
    """Every gauge sample as a JSON metric document, keyed like the samples table."""
    return samples.select("kpartition", "koffset", "ordinal", metric_document().alias("doc"))


def flat_metric_view(samples: DataFrame) -> DataFrame:
    """Samples in the flat layout: command, time, metric, host, farm, component, interval, value."""
    return samples.select("kpartition", "koffset", "ordinal", F.col("name").alias("command"),
                          "time", "metric", "host", "farm", "component", "interval", "value")
