"""Opening the JSON envelope of raw log records.

Shippers wrap each daemon log line in a JSON object, either nested (``message``, ``host.name``,
``log.file.path``) or flat (``message``, ``hostname``, ``log_path``); both layouts, and mixtures
of them, share one topic. The host comes from the flat key unless it is absent or the string
``Unknown``, then from the nested one, else ``Unknown``; the log path likewise. An explicit JSON
null under a flat key does not fall back. Any record that cannot be read this way gets a
reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.jsonvalue import (
    as_string, fields, inner, json_type, parse_single_json, starts_object,
)

UNKNOWN = "Unknown"

INVALID_JSON = "invalid_json"
BAD_ENVELOPE = "bad_envelope"
UNKNOWN_CLASS = "unknown_class"

# The eleven line classes with an extractor; the extractor is the class in lower case.
KNOWN_CLASSES = [
    "COVERAGE", "CLUSTER", "STOPWATCH", "MEMORY", "NORTHD_STATUS", "INC_ENGINE",
    "LFLOW_CACHE", "DPCTL_CT_STATS", "FDB_STATS", "OTHER_COUNT", "OFCTL_DUMP_PORTS",
]


# Where each field of the two layouts lies: a key of the envelope, or one of another field.
_KEYS = ["message", "hostname", "host", "log_path", "log"]
_INNER = {"host_name": ("host", "name"), "file": ("log", "file")}
_FIELDS = [*_KEYS, *_INNER, "file_path"]


def _absent_or_object(value: Column) -> Column:
    return value["kind"].isNull() | value["kind"].startswith("OBJECT")


def _flat_or_nested(flat: Column, parent_ok: Column, nested: Column):
    """(value, ok) for a key that prefers a flat field and falls back to a nested one.

    ``parent_ok`` says whether every nested parent that is present is an object.
    """
    flat_used = flat["kind"].isNotNull() & ~F.coalesce(flat["text"] == UNKNOWN, F.lit(False))
    flat_ok = flat["kind"].isin("VOID", "STRING")
    nested_ok = parent_ok & (nested["kind"].isNull() | nested["kind"].isin("VOID", "STRING"))
    value = (F.when(flat_used, F.when(flat_ok, flat["text"]))
             .when(~nested_ok, F.lit(None).cast("string"))
             .when(nested["kind"].isNull(), F.lit(UNKNOWN))
             .otherwise(nested["text"]))
    return value, F.when(flat_used, flat_ok).otherwise(nested_ok)


def open_envelope(decoded: DataFrame) -> DataFrame:
    """Add the envelope fields of each decoded record.

    Adds ``json_ok`` (the text is exactly one JSON value), ``is_object``, ``message``, ``host``,
    ``host_ok``, ``log_path``, ``path_ok`` and ``reject_reason`` (invalid_json or bad_envelope).
    A rejected record has NULL message, host and log_path.

    One projection parses the text, the next takes all keys at once, the next their JSON types and
    texts, and the later ones only compare those.
    """
    parsed = decoded.withColumn("_parsed", parse_single_json(decoded, F.col("text")))
    keyed = parsed.withColumn("_keys", fields(F.col("_parsed"), _KEYS))
    found = (keyed.withColumns({f"_{n}": F.col("_keys")[n] for n in _KEYS})
             .withColumns({f"_{n}": inner(F.col(f"_{of}"), key) for n, (of, key) in _INNER.items()})
             .withColumn("_file_path", inner(F.col("_file"), "path")))
    typed = found.withColumns({f"_{n}": F.struct(
        json_type(F.col(f"_{n}")).alias("kind"), as_string(F.col(f"_{n}")).alias("text"))
        for n in _FIELDS})
    of = {n: F.col(f"_{n}") for n in _FIELDS}

    json_ok = F.col("_parsed").isNotNull()
    host, host_ok = _flat_or_nested(of["hostname"], _absent_or_object(of["host"]),
                                    of["host_name"])
    path, path_ok = _flat_or_nested(
        of["log_path"], _absent_or_object(of["log"]) & _absent_or_object(of["file"]),
        of["file_path"])
    is_object = F.col("is_object")
    checked = (typed
               .withColumns({"json_ok": json_ok,
                             "is_object": json_ok & starts_object(F.col("text"))})
               .withColumns({"host_any": F.when(is_object, host),
                             "path_any": F.when(is_object, path),
                             "host_ok": F.when(is_object, F.coalesce(host_ok, F.lit(False))),
                             "path_ok": F.when(is_object, F.coalesce(
                                 path_ok & path.isNotNull(), F.lit(False)))}))
    fits = (is_object & F.coalesce(of["message"]["kind"] == "STRING", F.lit(False))
            & F.col("host_ok") & F.col("path_ok"))
    good = F.col("reject_reason").isNull()
    return (checked
            .withColumn("reject_reason", F.when(~F.col("json_ok"), INVALID_JSON)
                        .when(~fits, BAD_ENVELOPE))
            .withColumns({"message": F.when(good, of["message"]["text"]),
                          "host": F.when(good, F.col("host_any")),
                          "log_path": F.when(good, F.col("path_any"))})
            .drop("_parsed", "_keys", *[f"_{n}" for n in _FIELDS]))


def extract_component(log_path: Column) -> Column:
    """The file name of a log path up to (not including) its last hyphen; NULL without one.

    The extension is not checked: ``ovn-northd-inc-engine.log`` gives ``ovn-northd-inc``.
    """
    file_name = F.substring_index(log_path, "/", -1)
    after_last_hyphen = F.substring_index(file_name, "-", -1)
    return F.when(
        file_name.contains("-"),
        F.substring(file_name, F.lit(1), F.length(file_name) - F.length(after_last_hyphen) - 1),
    )


def classify_message(message: Column) -> Column:
    """Text between a ``[`` that starts the line and the first ``]`` after it; NULL otherwise."""
    return F.when(message.rlike(r"(?s)^\[.*?\]"), F.regexp_extract(message, r"(?s)^\[(.*?)\]", 1))


def route_by_class(message_class: Column) -> Column:
    """Name of the extractor for a class (the class in lower case), NULL for unknown classes.

    Matching is exact and case-sensitive.
    """
    return F.when(message_class.isin(KNOWN_CLASSES), F.lower(message_class))
