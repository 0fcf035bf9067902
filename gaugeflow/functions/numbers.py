"""Text-to-number conversions with the semantics the line grammars need.

Spark's casts accept forms that a log number never takes (``1d``, ``0x1p3``, ASCII-only
trimming), and in ANSI mode a failed cast aborts the job. These helpers validate the text with
a pattern first and return NULL for anything that is not a number, so a bad value can reject
one record instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.patterns import SPACE

# A decimal number: optional sign, digits with an optional fraction or a fraction alone, an
# optional exponent; or inf, infinity, nan in any case. White space may surround it.
_NUMBER = (
    "^" + SPACE + "*"
    r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:infinity|inf|nan))"
    + SPACE + r"*\z"
)
_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_INTEGER = r"^[+-]?[0-9]+$"


def text_to_double(text: Column) -> Column:
    """Nearest double of a decimal number written as text; NULL when it is not a number."""
    # Of the texts that fit the pattern, only a nan with a sign has no cast.
    return F.when(text.rlike(_NUMBER), F.coalesce(
        F.btrim(text, F.lit(_SPACES)).try_cast("double"), F.lit(float("nan"))))


def digits_to_double(text: Column) -> Column:
    """Nearest double of a run of ASCII digits; NULL for an empty run."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("double"))


def integer_to_double(text: Column) -> Column:
    """Nearest double of an optionally signed ASCII integer; NULL for anything else."""
    return F.when(text.rlike(_INTEGER), text.try_cast("double"))
