"""The eleven line extractors: from a log line to its gauge samples, or a reason for none.

Each extractor is a function of the ``message`` column that returns a struct
``(time, reason, samples)``: ``time`` is the text of the line's second bracket pair,
``samples`` an array of ``(metric, interval, info, port, value)`` in emission order and
``reason`` one of ``no_match``, ``parse_error`` or ``no_samples`` when the line yields nothing. A
line yields all of its samples or none. Everything is built from Spark's regular-expression,
array and higher-order functions, so extraction runs inside the executors' JVM over whole
partitions; no Python runs per row.

Grammars (patterns in the notation of :mod:`gaugeflow.functions.patterns`):

* single-record classes must match from the first character; trailing text is ignored;
* repeated-block classes take the time from the first match of their time pattern anywhere in
  the line (none is ``parse_error``) and then find blocks left to right, without overlap;
* every capture group is made of non-newline characters, so all groups of one match can be
  produced by a single ``regexp_replace`` into newline-joined text and split apart, one regex
  pass per match instead of one per group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import digits_to_double, integer_to_double, text_to_double
from gaugeflow.functions.patterns import java_pattern

NO_MATCH = "no_match"
PARSE_ERROR = "parse_error"
NO_SAMPLES = "no_samples"

SAMPLE_TYPE = ("struct<metric:string,interval:string,info:string,port:string,value:double>")



def _null_text() -> Column:
    return F.lit(None).cast("string")


def _text(value) -> Column:
    if value is None:
        return _null_text()
    return value if isinstance(value, Column) else F.lit(value)


def sample(metric, value: Column, interval=None, info=None, port=None) -> Column:
    """One gauge sample of a line."""
    return F.struct(
        _text(metric).alias("metric"),
        _text(interval).alias("interval"),
        _text(info).alias("info"),
        _text(port).alias("port"),
        value.cast("double").alias("value"),
    )


PARSED_TYPE = "struct<matched:boolean,time:string,groups:array<string>,blocks:array<array<string>>>"


def parsed(matched: Column, time: Column | None = None, groups: Column | None = None,
           blocks: Column | None = None) -> Column:
    """First phase of an extractor: whether the line fits, its time, and the raw capture groups.

    ``groups`` holds the groups of a single-record match (group 1, the time, first); ``blocks``
    the groups of each repeated block. Nothing here is converted yet.
    """
    return F.struct(
        matched.alias("matched"),
        (time if time is not None else _null_text()).alias("time"),
        (groups if groups is not None else F.lit(None).cast("array<string>")).alias("groups"),
        (blocks if blocks is not None else F.lit(None).cast("array<array<string>>")).alias("blocks"),
    )


def no_samples() -> Column:
    return F.array().cast(f"array<{SAMPLE_TYPE}>")


def parse_failure() -> Column:
    """A sample array that marks the line as a parse error."""
    return F.lit(None).cast(f"array<{SAMPLE_TYPE}>")


def match_groups(text: Column, pattern: str, count: int) -> Column:
    """Groups 1..count of the match of ``pattern`` at the start of ``text``, as an array.

    ``pattern`` must be a java pattern anchored with ``^``; the text must match it.
    """
    replacement = "\n".join(f"${i}" for i in range(1, count + 1))
    return F.split(F.regexp_replace(text, pattern + "(?s:.*)", replacement), "\n")


def find_blocks(text: Column, pattern: str) -> Column:
    """All non-overlapping matches of ``pattern`` in ``text``, left to right, as strings."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


# ---------------------------------------------------------------------------------------------
# Grammar patterns, as the log producers write them.

# [COVERAGE] [time] <counter> <5 s rate>/sec <1 min rate>/sec <1 h rate>/sec total: <count>
COVERAGE_LINE = java_pattern(
    r"\[COVERAGE\] \[(.*?)\] (\S+)\s+(\d+\.\d+)/sec\s+(\d+\.\d+)/sec\s+(\d+\.\d+)/sec\s+total: (\d+)",
    anchored=True)
# [CLUSTER] [time] <key>: <value>
CLUSTER_LINE = java_pattern(r"\[CLUSTER\] \[(.*?)\] (.*): (.*)", anchored=True)
# Cluster keys that carry one number each.
CLUSTER_KEYS = ["Term", "Election timer", "Entries not yet committed", "Entries not yet applied",
                "Disconnections"]
STOPWATCH_TIME = java_pattern(r"\[STOPWATCH\]\s*\[(.*?)\]")
STOPWATCH_BLOCK = (
    r"\|\s*Statistics for '(\S*)'\s*\|\s*Total samples: (\d*)\s*\|\s*Maximum: (\d*) msec \s*"
    r"\|\s*Minimum: (\d*) msec\s*\|\s*95th percentile: (\d*.\d*) msec\s*"
    r"\|\s*Short term average: (\d*.\d*) msec\s*\|\s*Long term average: (\d*.\d*) msec\s*"
)
# Characters of "[STOPWATCH] [YYYY-MM-DD HH:MM:SS]" skipped before looking for blocks.
STOPWATCH_SKIP = 33
STOPWATCH_INFO = ["total_samples", "maximum", "minimum", "percentile_95th", "short_term_average",
                  "long_term_average"]
MEMORY_TIME = java_pattern(r"\[MEMORY\]\s*\[(.*?)\]")
MEMORY_PAIR = r"(\w[\w-]*):\s*(\d+)"
# Characters of "[MEMORY] [YYYY-MM-DD HH:MM:SS]" skipped before looking for pairs.
MEMORY_SKIP = 30
NORTHD_STATUS_LINE = java_pattern(r"\[NORTHD_STATUS\] \[(.*?)\] Status: (\S+)", anchored=True)
INC_ENGINE_TIME = java_pattern(r"\[INC_ENGINE\]\s*\[(.*?)\]")
INC_ENGINE_BLOCK = (
    r"\|\s*Node:\s*(\S*)\s*\|\s*-\s*recompute:\s*(\d*)\s*\|\s*-\s*compute:\s*(\d*)\s*"
    r"\|\s*-\s*cancel:\s*(\d*)\s*"
)
INC_ENGINE_INFO = ["recompute", "compute", "cancel"]
LFLOW_CACHE_LINE = java_pattern(
    r"\[LFLOW_CACHE\]\s*\[(.*?)\]\s*\|\s*Enabled\s*:\s*(\S*)\s*\|\s*high-watermark\s*:\s*(\d*)\s*"
    r"\|\s*total\s*:\s*(\d*)\s*\|\s*cache-expr\s*:\s*(\d*)\s*\|\s*cache-matches\s*:\s*(\d*)\s*"
    r"\|\s*trim count\s*:\s*(\d*)\s*\|\s*Mem usage \(KB\)\s*:\s*(\d*)",
    anchored=True)
LFLOW_CACHE_METRICS = ["high_watermark", "total", "cache_expr", "cache_matches", "trim_count",
                       "mem_usage"]
DPCTL_CT_STATS_LINE = java_pattern(r"\[DPCTL_CT_STATS\]\s*\[(.*?)\]\s*(\S*):\s*(\d*)", anchored=True)
FDB_STATS_LINE = java_pattern(r"\[FDB_STATS\]\s*\[(.*?)\]\s*(.*):\s*(\S*)", anchored=True)
FDB_CURRENT_MAXIMUM_KEY = "Current/maximum MAC entries in the table"
FDB_STATIC_KEY = "Current static MAC entries in the table "
FDB_TOTAL_PREFIX = "Total number of "
FDB_PAIR = java_pattern(r"(\d*)/(\d*)", anchored=True)
FDB_TOTAL_NAME = java_pattern(r"(.* MAC entries)", anchored=True)
OTHER_COUNT_LINE = java_pattern(r"\[OTHER_COUNT\]\s*\[(.*?)\]\s*\[(\S*?)\]\s*(\d*)", anchored=True)
OFCTL_DUMP_PORTS_TIME = java_pattern(r"\[OFCTL_DUMP_PORTS\] \[(.*?)\]")
OFCTL_DUMP_PORTS_BLOCK = (
    r"port\s*(\S*):\s*rx pkts=(\S*), bytes=(\S*), drop=(\S*), errs=(\S*), frame=(\S*), "
    r"over=(\S*), crc=(\S*)\s*\|\s*tx pkts=(\S*), bytes=(\S*), drop=(\S*), errs=(\S*), "
    r"coll=(\S*)\s*"
)
OFCTL_DUMP_PORTS_METRICS = ["rx_pkts", "rx_bytes", "rx_drop", "rx_errs", "rx_frame", "rx_over",
                            "rx_crc", "tx_pkts", "tx_bytes", "tx_drop", "tx_errs", "tx_coll"]

_MEMORY_PAIR = java_pattern(MEMORY_PAIR)


# ---------------------------------------------------------------------------------------------
# Each class: parse(message) -> parsed struct; build(groups, blocks) -> samples (NULL for a
# parse error, empty for nothing to emit); the reason when the line does not fit.

def _single(pattern: str, count: int) -> Callable[[Column], Column]:
    def parse(message: Column) -> Column:
        return parsed(message.rlike(pattern), groups=match_groups(message, pattern, count))
    return parse


def _blocks(time_pattern: str, block: str, count: int, skip: int = 0) -> Callable[[Column], Column]:
    anywhere = java_pattern(block)
    at_start = java_pattern(block, anchored=True)

    def parse(message: Column) -> Column:
        body = F.substring(message, skip + 1, 1 << 30) if skip else message
        found = F.transform(find_blocks(body, anywhere), lambda b: match_groups(b, at_start, count))
        return parsed(message.rlike(time_pattern), F.regexp_extract(message, time_pattern, 1),
                      blocks=found)
    return parse


def _build_coverage(g: Column, blocks: Column) -> Column:
    name = g[1]
    return F.array(
        sample(name, g[2].try_cast("double"), interval="info_5s"),
        sample(name, g[3].try_cast("double"), interval="info_1m"),
        sample(name, g[4].try_cast("double"), interval="info_1h"),
        sample(name, digits_to_double(g[5]), interval="total"),
    )


def _build_cluster(g: Column, blocks: Column) -> Column:
    key, text = g[1], g[2]
    items = F.split(F.regexp_replace(text, r"^[\[\]]+|[\[\]]+\z", ""), ", ")
    log_range = F.when(
        F.size(items) >= 2,
        F.array(sample("lowest_log_index", text_to_double(F.get(items, 0))),
                sample("highest_log_index", text_to_double(F.get(items, 1)))),
    ).otherwise(parse_failure())
    return (F.when(key.isin(CLUSTER_KEYS),
                   F.array(sample(F.replace(F.lower(key), F.lit(" "), F.lit("_")),
                                  text_to_double(text))))
            .when(key == "Log", log_range)
            .otherwise(no_samples()))


def _build_stopwatch(g: Column, blocks: Column) -> Column:
    return F.flatten(F.transform(blocks, lambda b: F.array(
        sample(b[0], digits_to_double(b[1]), info="total_samples"),
        sample(b[0], digits_to_double(b[2]), info="maximum"),
        sample(b[0], digits_to_double(b[3]), info="minimum"),
        sample(b[0], text_to_double(b[4]), info="percentile_95th"),
        sample(b[0], text_to_double(b[5]), info="short_term_average"),
        sample(b[0], text_to_double(b[6]), info="long_term_average"),
    )))


def _build_memory(g: Column, blocks: Column) -> Column:
    return F.transform(blocks, lambda b: sample(b[0], digits_to_double(b[1])))


def _build_northd_status(g: Column, blocks: Column) -> Column:
    status = g[1]
    value = (F.when(status == "active", F.lit(1.0)).when(status == "standby", F.lit(0.5))
             .when(status == "paused", F.lit(-1.0)).otherwise(F.lit(0.0)))
    return F.array(sample(None, value))


def _build_inc_engine(g: Column, blocks: Column) -> Column:
    return F.flatten(F.transform(blocks, lambda b: F.array(
        *[sample(b[0], digits_to_double(b[i + 1]), info=name)
          for i, name in enumerate(INC_ENGINE_INFO)])))


def _build_lflow_cache(g: Column, blocks: Column) -> Column:
    enabled = F.when(g[1] == "true", F.lit(1.0)).otherwise(F.lit(0.0))
    return F.array(
        sample("enable", enabled),
        *[sample(name, digits_to_double(g[i + 2])) for i, name in enumerate(LFLOW_CACHE_METRICS)],
    )


def _build_dpctl_ct_stats(g: Column, blocks: Column) -> Column:
    return F.array(sample(g[1], digits_to_double(g[2])))


def _build_fdb_stats(g: Column, blocks: Column) -> Column:
    key, text = g[1], g[2]
    current_maximum = F.when(
        text.rlike(FDB_PAIR),
        F.array(sample("current_mac_entries", digits_to_double(F.regexp_extract(text, FDB_PAIR, 1))),
                sample("maximum_mac_entries", digits_to_double(F.regexp_extract(text, FDB_PAIR, 2)))),
    ).otherwise(parse_failure())
    rest = F.substring(key, len(FDB_TOTAL_PREFIX) + 1, 1 << 30)
    total = F.when(
        rest.rlike(FDB_TOTAL_NAME),
        F.array(sample(F.replace(F.lower(F.regexp_extract(rest, FDB_TOTAL_NAME, 1)), F.lit(" "),
                                 F.lit("_")),
                       integer_to_double(text))),
    ).otherwise(parse_failure())
    return (F.when(key == FDB_CURRENT_MAXIMUM_KEY, current_maximum)
            .when(key == FDB_STATIC_KEY, F.array(sample("static_mac_entries", integer_to_double(text))))
            .when(key.startswith(FDB_TOTAL_PREFIX), total)
            .otherwise(no_samples()))


def _build_other_count(g: Column, blocks: Column) -> Column:
    return F.array(sample(g[1], digits_to_double(g[2])))


def _build_ofctl_dump_ports(g: Column, blocks: Column) -> Column:
    return F.flatten(F.transform(blocks, lambda b: F.array(
        *[sample(name, F.coalesce(text_to_double(b[i + 1]), F.lit(-1.0)), port=b[0])
          for i, name in enumerate(OFCTL_DUMP_PORTS_METRICS)])))


def _parse_memory(message: Column) -> Column:
    body = F.substring(message, MEMORY_SKIP + 1, 1 << 30)
    keys = F.regexp_extract_all(body, F.lit(_MEMORY_PAIR), F.lit(1))
    counts = F.regexp_extract_all(body, F.lit(_MEMORY_PAIR), F.lit(2))
    return parsed(message.rlike(MEMORY_TIME), F.regexp_extract(message, MEMORY_TIME, 1),
                  blocks=F.zip_with(keys, counts, lambda k, v: F.array(k, v)))


@dataclass(frozen=True)
class LineClass:
    """How one class of line becomes samples."""
    parse: Callable[[Column], Column]
    build: Callable[[Column, Column], Column]
    unmatched: str


# Extractor of each class, keyed by the extractor name (the class in lower case).
EXTRACTORS: dict[str, LineClass] = {
    "coverage": LineClass(_single(COVERAGE_LINE, 6), _build_coverage, NO_MATCH),
    "cluster": LineClass(_single(CLUSTER_LINE, 3), _build_cluster, NO_MATCH),
    "stopwatch": LineClass(_blocks(STOPWATCH_TIME, STOPWATCH_BLOCK, 7, STOPWATCH_SKIP),
                           _build_stopwatch, PARSE_ERROR),
    "memory": LineClass(_parse_memory, _build_memory, PARSE_ERROR),
    "northd_status": LineClass(_single(NORTHD_STATUS_LINE, 2), _build_northd_status, NO_MATCH),
    "inc_engine": LineClass(_blocks(INC_ENGINE_TIME, INC_ENGINE_BLOCK, 4), _build_inc_engine,
                            PARSE_ERROR),
    "lflow_cache": LineClass(_single(LFLOW_CACHE_LINE, 8), _build_lflow_cache, NO_MATCH),
    "dpctl_ct_stats": LineClass(_single(DPCTL_CT_STATS_LINE, 3), _build_dpctl_ct_stats, NO_MATCH),
    "fdb_stats": LineClass(_single(FDB_STATS_LINE, 3), _build_fdb_stats, NO_MATCH),
    "other_count": LineClass(_single(OTHER_COUNT_LINE, 3), _build_other_count, NO_MATCH),
    "ofctl_dump_ports": LineClass(_blocks(OFCTL_DUMP_PORTS_TIME, OFCTL_DUMP_PORTS_BLOCK, 13),
                                  _build_ofctl_dump_ports, PARSE_ERROR),
}


def _by_extractor(extractor: Column, branches: dict[str, Column]) -> Column:
    expr = None
    for name, branch in branches.items():
        expr = F.when(extractor == name, branch) if expr is None else expr.when(extractor == name, branch)
    return expr


def extract_samples(logs: DataFrame, message: str = "message", extractor: str = "extractor",
                    extractors: dict[str, LineClass] | None = None) -> DataFrame:
    """Add ``time``, ``samples`` and ``extract_reason`` by the extractor named in each row.

    Three projections, so that no regular expression runs twice: parse the line (one CASE, one
    branch evaluated per row), build the samples from the captured groups, then decide the
    reason. Rows whose extractor is NULL get NULLs.
    """
    chosen = extractors or EXTRACTORS
    ex = F.col(extractor)
    msg = F.col(message)
    step1 = logs.withColumn("_parsed", _by_extractor(
        ex, {n: c.parse(msg).cast(PARSED_TYPE) for n, c in chosen.items()}))
    p = F.col("_parsed")
    step2 = step1.withColumn("_samples", F.when(p["matched"], _by_extractor(
        ex, {n: c.build(p["groups"], p["blocks"]) for n, c in chosen.items()})))
    samples = F.col("_samples")
    unmatched = _by_extractor(ex, {n: F.lit(c.unmatched) for n, c in chosen.items()})
    reason = (F.when(ex.isNull(), _null_text())
              .when(~p["matched"], unmatched)
              .when(samples.isNull() | F.exists(samples, lambda s: s["value"].isNull()),
                    F.lit(PARSE_ERROR))
              .when(F.size(samples) == 0, F.lit(NO_SAMPLES)))
    step3 = step2.select(
        "*",
        F.when(p["matched"], F.coalesce(p["time"], p["groups"][0])).alias("time"),
        reason.alias("extract_reason"))
    return (step3.withColumn("samples", F.when(F.col("extract_reason").isNull(), samples))
            .drop("_parsed", "_samples"))
