"""Jobs against their plain-SQL statements, run in DuckDB over the same captured tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from gaugeflow import jobs
from gaugeflow.operators import dedupe, gauges

CASES = [
    ("dedupe_raw_records", dedupe.DEDUPE_RAW_RECORDS_SQL, ["raw_messages"]),
    ("resent_payloads", dedupe.RESENT_PAYLOADS_SQL, ["raw_messages"]),
    ("expire_stale_gauges", gauges.EXPIRE_STALE_GAUGES_SQL, ["gauge_state"]),
    ("stale_series", gauges.STALE_SERIES_SQL, ["gauge_state"]),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name,sql,tables", CASES)
def test_job_matches_sql(spark, tables_dir, name, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    expected = Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    got = Counter(tuple(_norm(v) for v in row) for row in getattr(jobs, name)(spark, tables_dir).collect())
    assert got == expected
