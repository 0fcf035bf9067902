"""gaugeflow: turn virtual-network daemon logs into labelled gauge metrics with Spark.

The package reads JSON-wrapped diagnostic lines (from a Kafka topic or captured Parquet
tables), works out each line's host, component and farm, extracts gauge samples from eleven
kinds of line with native Spark expressions, sets unusable records aside with a reason, keeps
the latest value of every series and renders text exposition lines. Every job is a DataFrame
transformation, so the same code runs on tables and on Structured Streaming inputs.
"""

__version__ = "0.1.0"
