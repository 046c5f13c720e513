"""Number and boolean parsing of landed text, against Python's own reading of the same rules."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tracewright.functions.columns import parse_boolean, parse_double, parse_long

# Made-up field texts covering signs, exponents, bare dots, overflow and junk.
TEXTS = [
    "0", "7", "-7", "+7", "007", "9223372036854775807", "9223372036854775808", "-9223372036854775808",
    "1.5", "0.50000000", ".5", "5.", "1e5", "1E-3", "-2.5e+2", "1e", "e5", ".", "+", "-", "", " 1", "1 ",
    "NA", "nan", "inf", "0x10", "1_000", "1,5", "true", "TRUE", "False", "yes", "1.0", None,
]

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _long(t):
    if t is None or not _INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def _double(t):
    return float(t) if t is not None and _DEC.fullmatch(t) else None


def _bool(t):
    if t is None:
        return None
    return {"1": True, "true": True, "0": False, "false": False}.get(t.lower())


def test_parsers_follow_the_text_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = df.select(
        "t",
        parse_long(F.col("t")).alias("l"),
        parse_double(F.col("t")).alias("d"),
        parse_boolean(F.col("t")).alias("b"),
    ).collect()
    for r in got:
        assert r.l == _long(r.t), r.t
        assert r.d == _double(r.t), r.t
        assert r.b == _bool(r.t), r.t
