"""Follower lists ``key:id,id,...``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.text import split_fields


def list_ids(lines: DataFrame) -> DataFrame:
    """``key`` and ``ids`` of every line that has a list.

    The line is split at ':' (trailing empty parts dropped); lines with fewer
    than two parts carry no list. The list is the second part split at ','
    with trailing empty entries dropped; later parts are ignored.
    """
    parts = split_fields(F.col("line"), ":")
    df = lines.select(parts.alias("p")).where(F.size("p") >= 2)
    return df.select(F.get(F.col("p"), 0).alias("key"), split_fields(F.get(F.col("p"), 1), ",").alias("ids"))


def count_list_ids(lines: DataFrame, feed_day: dt.date | None = None) -> DataFrame:
    """One row ``n_ids``: listed ids over all lines with a list, repeats included.

    Sums list sizes instead of exploding them, so a 3,000-id line costs one row.
    """
    if feed_day is not None:
        lines = lines.where(F.col("feed_day") == F.lit(feed_day))
    return list_ids(lines).agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)).cast("bigint").alias("n_ids"))
