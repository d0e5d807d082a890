"""The ratings feed: ``user,item,rate`` lines typed into ratings.

A line is valid when it has exactly three fields (trailing empty fields do not
count), the first two are padded decimal integers in 32-bit range and the third
a finite decimal number. Validation is a single projection, so it runs once per
line inside whole-stage code generation and parallelises with the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.text import is_blank, parse_int, parse_number, split_fields
from ratewright.sources.lines import keep_valid, read_text_lines, select_where

EXPLICIT = "explicit"
PLAYS = "plays"

RATING_COLUMNS = ["feed_day", "feed", "user_id", "item_id", "rating", "arrived_at"]
QUARANTINE_COLUMNS = ["feed_day", "feed", "line", "n_fields", "reason", "arrived_at"]

# Reasons a rating line is rejected, in the order they are tested.
REASONS = ("blank", "field_count", "user_id", "item_id", "rating")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add parsed ``user_id``, ``item_id``, ``rating``, ``n_fields`` and ``reason``.

    ``reason`` is null for a valid line, else the first rule it breaks.
    """
    fields = split_fields(F.col("line"))
    df = lines.withColumn("_fields", fields).withColumn("n_fields", F.size("_fields").cast("int"))
    three = F.col("n_fields") == 3
    f = F.col("_fields")
    df = (
        df.withColumn("user_id", F.when(three, parse_int(F.get(f, 0))))
        .withColumn("item_id", F.when(three, parse_int(F.get(f, 1))))
        .withColumn("rating", F.when(three, parse_number(F.get(f, 2))))
    )
    reason = (
        F.when(is_blank(F.col("line")), F.lit("blank"))
        .when(~three, F.lit("field_count"))
        .when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("item_id").isNull(), F.lit("item_id"))
        .when(F.col("rating").isNull(), F.lit("rating"))
    )
    return df.withColumn("reason", reason).drop("_fields")


def _feed_filter(lines: DataFrame, feed: str | None) -> DataFrame:
    return lines if feed is None else lines.where(F.col("feed") == feed)


def load_ratings(lines: DataFrame, feed: str | None = None, on_error: str = "fail") -> DataFrame:
    """Typed ratings, one row per valid line, repeats kept.

    ``feed`` restricts to one feed (``'explicit'`` or ``'plays'``); the filter is
    on a stored column, so it reaches the Parquet scan.
    """
    parsed = parse_rating_lines(_feed_filter(lines, feed))
    valid: Column = F.col("reason").isNull()
    return keep_valid(parsed, valid, on_error, "rating", RATING_COLUMNS)


def rating_quarantine(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Every rejected rating line with the first reason it fails."""
    parsed = parse_rating_lines(_feed_filter(lines, feed))
    return select_where(parsed, F.col("reason").isNotNull(), QUARANTINE_COLUMNS)


def all_user_ids(lines: DataFrame) -> DataFrame:
    """Field 0 of every three-field line, as written, repeats kept."""
    fields = split_fields(F.col("line"))
    return lines.select(fields.alias("f")).where(F.size("f") == 3).select(F.get("f", 0).alias("user"))


def load_rating_folders(
    spark: SparkSession, root: str, feed_day: dt.date | None = None, on_error: str = "fail"
) -> DataFrame:
    """Typed ratings from plain text files in folders ``<root>/feed_day=<yyyy-MM-dd>``, one day or all.

    Returns ``feed_day, user_id, item_id, rating``. A line feed, a carriage
    return or both end a line.
    """
    lines = read_text_lines(spark, root).select(
        "line",
        F.col("feed_day").cast("date").alias("feed_day"),
        F.lit(EXPLICIT).alias("feed"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
    )
    if feed_day is not None:
        lines = lines.where(F.col("feed_day") == F.lit(feed_day))
    return load_ratings(lines, on_error=on_error).select("feed_day", "user_id", "item_id", "rating")
