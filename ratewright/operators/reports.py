"""Feed health reports over the raw rating lines.

Validation depends only on the line text, so the quality report first
collapses identical lines per (day, feed) with a partially aggregated count
and parses each distinct line once; re-sent files then cost almost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.dates import utc_date
from ratewright.sources.ratings import parse_rating_lines


def rating_feed_quality_report(lines: DataFrame) -> DataFrame:
    """Per (feed_day, feed): delivered, valid, rejected by reason and re-delivered lines."""
    distinct = lines.groupBy("feed_day", "feed", "line").agg(F.count(F.lit(1)).alias("copies"))
    parsed = parse_rating_lines(distinct)
    r = F.col("reason")
    c = F.col("copies")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("bigint")

    return parsed.groupBy("feed_day", "feed").agg(
        F.sum(c).cast("bigint").alias("n_lines"),
        total(r.isNull()).alias("n_valid"),
        total(r == "blank").alias("n_blank"),
        total(r == "field_count").alias("n_field_count"),
        total(r.isin("user_id", "item_id", "rating")).alias("n_bad_value"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
    )


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Per feed_day: lines, unknown arrivals, late arrivals and the worst delay in days."""
    late_days = F.datediff(utc_date(F.col("arrived_at")), F.col("feed_day"))
    is_late = late_days > 0
    return lines.groupBy("feed_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(F.col("arrived_at").isNull()).cast("bigint").alias("n_unknown"),
        F.count_if(is_late).cast("bigint").alias("n_late"),
        F.max(F.when(is_late, late_days)).cast("int").alias("max_days_late"),
    )


def approx_distinct_users_by_day(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (feed_day, feed).

    Sketches merge map-side, so the state per group is fixed-size whatever the
    number of lines; ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    return ratings.groupBy("feed_day", "feed").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users")
    )


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed: exact count and approximate 50th, 90th and 99th percentiles.

    Greenwald-Khanna summaries with rank error at most n / ``accuracy``.
    """
    q = F.percentile_approx("rating", [0.5, 0.9, 0.99], accuracy)
    return ratings.groupBy("feed").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "feed", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def add_day_keys(lines: DataFrame, n: int = 7, as_of: Column | None = None) -> DataFrame:
    """``line, arrived_at`` plus today / yesterday / n-days-before keys as ``yyyy-MM-dd``.

    ``as_of`` is a date column; by default the UTC date of ``arrived_at``.
    A negative ``n`` moves forward.
    """
    as_of = utc_date(F.col("arrived_at")) if as_of is None else as_of
    fmt = "yyyy-MM-dd"
    return lines.select(
        "line",
        "arrived_at",
        F.date_format(as_of, fmt).alias("today"),
        F.date_format(F.date_sub(as_of, 1), fmt).alias("yesterday"),
        F.date_format(F.date_sub(as_of, n), fmt).alias("n_days_before"),
    )
