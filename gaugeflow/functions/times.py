"""Timestamp handling for line and record times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def line_time_to_timestamp(text: Column) -> Column:
    """Read a time text as UTC when it is exactly ``yyyy-MM-dd HH:mm:ss``, else NULL.

    An explicit ``+00:00`` offset keeps the result independent of the session time zone, and the
    strict parser rejects impossible dates such as February 30 instead of failing the job.
    """
    return F.when(
        text.rlike(_LINE_TIME),
        F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")),
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with fractions (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
