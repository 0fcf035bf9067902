"""The number grammar of the line values."""

import math

from pyspark.sql import functions as F

from gaugeflow.functions.numbers import text_to_double

CASES = {
    "1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "1e3": 1000.0, "1.": 1.0, "-inf": -math.inf,
    "+Infinity": math.inf, "NaN": math.nan, "-nan": math.nan,
    "\u00a07\u3000": 7.0, "\x1c8\r": 8.0, "1e999": math.inf, "-INF\n": -math.inf, "+nan": math.nan,
    # Not numbers: underscores, non-ASCII digits, hex, type suffixes, empty text.
    "1_0": None, "٣": None, "0x10": None, "1d": None, "": None, "abc": None,
}


def test_text_to_double(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", text_to_double(F.col("t")).alias("v")).collect()}
    for text, want in CASES.items():
        if isinstance(want, float) and math.isnan(want):
            assert math.isnan(got[text]), text
        else:
            assert got[text] == want, text
