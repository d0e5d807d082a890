"""Randomised checks of the line rules against plain-Python models of them."""

import math
import random
import re

from pyspark.sql import functions as F

from ratewright.functions.text import parse_int, parse_number, split_fields

ALPHABET = ["1", "2", "0", "9", "+", "-", ".", "e", "E", " ", "\t", "\r", ",", ":", "x", "１"]
INT32 = (-(2**31), 2**31 - 1)
PAD = " \t\r"


def model_split(s: str, sep: str) -> list[str]:
    """Split at every separator; with at least one separator, drop empty fields at the end."""
    parts = s.split(sep)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_int(s: str):
    if not re.fullmatch(r"[ \t\r]*[+-]?[0-9]+[ \t\r]*", s):
        return None
    v = int(s.strip(PAD))
    return v if INT32[0] <= v <= INT32[1] else None


def model_number(s: str):
    t = s.strip(PAD)
    if not re.fullmatch(r"[ \t\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*", s):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _strings(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = rng.choice([0, 1, 2, 3, 5, 8, 12])
        out.append("".join(rng.choice(ALPHABET) for _ in range(k)))
    # Hand-picked shapes the random draw may miss.
    out += ["", ",", ",,", "1,2,3,,", "1,,3", " 12 ", "+0", "-0", "2147483647", "2147483648", "-2147483648",
            "1e999", ".5", "5.", "1e5", "\r", "12.0", "1,2,3\r"]
    return out


def test_split_matches_model(spark):
    values = _strings(3000, 1)
    df = spark.createDataFrame([(v,) for v in values], "line string")
    got = df.select("line", split_fields(F.col("line"), ",").alias("c"), split_fields(F.col("line"), ":").alias("k")).collect()
    for r in got:
        assert r["c"] == model_split(r["line"], ","), repr(r["line"])
        assert r["k"] == model_split(r["line"], ":"), repr(r["line"])


def test_int_and_number_parsing_match_models(spark):
    values = _strings(3000, 2)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", parse_int(F.col("s")).alias("i"), parse_number(F.col("s")).alias("d")).collect()
    for r in got:
        assert r["i"] == model_int(r["s"]), repr(r["s"])
        want = model_number(r["s"])
        assert (r["d"] is None and want is None) or r["d"] == want, repr(r["s"])
