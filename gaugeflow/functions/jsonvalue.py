"""Strict JSON parsing into VARIANT values.

``try_parse_json`` stops after the first complete value and ignores what follows. A payload
must be exactly one JSON value, so the text is parsed inside a two-element array whose second
element is a fixed marker string: the parse yields that marker as the last of exactly two
elements only when the text is one complete value, white space aside. (Text that itself carries
``,"\\u0000end-of-payload"`` after a value would defeat this; log payloads never do.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKER = "\u0000end-of-payload"
_MARKER_JSON = '"\\u0000end-of-payload"'


def parse_single_json(rows: DataFrame, text: Column) -> Column:
    """A VARIANT array ``[value, marker]``; NULL unless ``text`` is exactly one JSON value.

    An object may repeat a key, and the last value counts. Spark reads that only on request, by a
    setting of the session that ``rows`` belong to: a batch of a stream has a session of its own.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _MARKER_JSON + "]")))
    complete = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_MARKER))
                & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(complete, wrapped)


def starts_object(text: Column) -> Column:
    """True when the first non-white-space character is ``{`` (JSON white space only)."""
    return text.rlike(r"^[ \t\n\r]*\{")


def field(parsed: Column, path: str) -> Column:
    """The VARIANT at ``path`` inside the parsed value; SQL NULL when the key is absent."""
    return F.try_variant_get(parsed, "$[0]" + path, "variant")


def fields(parsed: Column, keys: list[str]) -> Column:
    """A struct of the VARIANTs under ``keys`` of the parsed object; SQL NULL for an absent key."""
    return F.try_variant_get(parsed, "$[0]", "struct<" + ",".join(f"{k}:variant" for k in keys) + ">")


def inner(value: Column, key: str) -> Column:
    """The VARIANT under ``key`` of a VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(value, "$." + key, "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT: STRING, VOID (JSON null), BIGINT, DECIMAL(..), OBJECT<..>, ..."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return json_type(value) == "STRING"


def is_object(value: Column) -> Column:
    return json_type(value).startswith("OBJECT")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")
