"""Text exposition of gauges: ``name{label="value",...} value``, one line per series."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Label order within a line.
EXPOSITION_LABELS = ["component", "host", "farm", "interval", "info", "metric", "port"]


def escape_label(text: Column) -> Column:
    """Backslash, double quote and newline escaped as \\\\, \\" and \\n; nothing else changes."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    return F.replace(out, F.lit("\n"), F.lit("\\n"))


def _value_formatter():
    """The vectorised number formatter, built so that it ships to Python workers by value.

    Whole values print as exact integer digits; other finite values as the shortest decimal
    that reads back to the same double, without exponent (from Python's float repr); NaN,
    +Inf, -Inf. Gauge values are never NULL (a sample without a value is rejected upstream).
    """

    def format_values(values: pd.Series) -> pd.Series:
        import math
        from decimal import Decimal

        def one(v: float) -> str:
            if math.isnan(v):
                return "NaN"
            if math.isinf(v):
                return "+Inf" if v > 0 else "-Inf"
            if v == int(v):
                return str(int(v))
            return format(Decimal(repr(v)), "f")

        return values.astype("float64").map(one)

    return F.pandas_udf(format_values, StringType())


def format_value(value: Column) -> Column:
    """A double as exposition text (see :func:`_value_formatter`)."""
    return _value_formatter()(value)


def exposition_line(name: Column = None) -> Column:
    """The exposition line of a row with ``name``, the labels and ``value``."""
    name = F.col("name") if name is None else name
    parts = [F.when(F.col(c).isNotNull(),
                    F.concat(F.lit(c + '="'), escape_label(F.col(c)), F.lit('"')))
             for c in EXPOSITION_LABELS]
    return F.concat(name, F.lit("{"), F.concat_ws(",", *parts), F.lit("} "),
                    format_value(F.col("value")))
