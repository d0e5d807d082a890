"""Vertex lines ``id,name,role`` and edge lines ``src,dst,relation``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.text import parse_long, split_fields
from ratewright.sources.lines import keep_valid


def load_vertices(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """``id BIGINT, attr1, attr2``: padded 64-bit id, two attributes as written.

    Lines need at least three fields; fields beyond the third are ignored.
    """
    f = split_fields(F.col("line"))
    df = lines.select("line", f.alias("f"))
    df = df.select(
        "line",
        F.when(F.size("f") >= 3, parse_long(F.get(F.col("f"), 0))).alias("id"),
        F.get(F.col("f"), 1).alias("attr1"),
        F.get(F.col("f"), 2).alias("attr2"),
    )
    return keep_valid(df, F.col("id").isNotNull(), on_error, "vertex", ["id", "attr1", "attr2"])


def load_edges(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """``src, dst BIGINT, attr``: two padded 64-bit ids and the relation as written."""
    f = split_fields(F.col("line"))
    df = lines.select("line", f.alias("f"))
    three = F.size("f") >= 3
    df = df.select(
        "line",
        F.when(three, parse_long(F.get(F.col("f"), 0))).alias("src"),
        F.when(three, parse_long(F.get(F.col("f"), 1))).alias("dst"),
        F.get(F.col("f"), 2).alias("attr"),
    )
    valid = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return keep_valid(df, valid, on_error, "edge", ["src", "dst", "attr"])
