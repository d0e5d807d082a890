"""Jobs over the ratings feed: typing, quarantine, splits, snapshots and reports.

Each ``*_job(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` and returns the result DataFrame. Where a result can be stated
in SQL, the ``*_SQL`` constant beside the job is that statement for DuckDB
over the same tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.text import is_digits_and_dots, split_fields
from ratewright.operators import activity
from ratewright.operators import ratings_ops as ops
from ratewright.operators import reports
from ratewright.plans.sql_text import PARSED_RATING_LINES, fields, md5_bucket
from ratewright.session import run_dir
from ratewright.sources import ratings as rsrc
from ratewright.sources.lines import filter_min_fields, read_table, scan_delimited, select_where

SNAPSHOT_DAY = dt.date(2026, 11, 15)


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines")


def explicit_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of the explicit feed; invalid lines are left out."""
    return rsrc.load_ratings(rating_lines(spark, tables_dir), feed=rsrc.EXPLICIT, on_error="drop")


def scan_delimited_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = scan_delimited(rating_lines(spark, tables_dir))
    return df.select("feed_day", "feed", "line", "fields", "n_fields", "arrived_at")


SCAN_DELIMITED_SQL = f"""
SELECT feed_day, feed, line, f AS fields, CAST(len(f) AS INTEGER) AS n_fields, arrived_at
FROM (SELECT *, {fields('line')} AS f FROM rating_lines)
"""


def load_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rsrc.load_ratings(rating_lines(spark, tables_dir), on_error="drop")


LOAD_RATINGS_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT * FROM valid_ratings
"""


def store_typed_ratings(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write typed ratings (by feed_day) and the quarantine side table under ``out_dir``."""
    parsed = rsrc.parse_rating_lines(lines).persist()
    ratings_path, quarantine_path = f"{out_dir}/ratings", f"{out_dir}/quarantine"
    ok = select_where(parsed, F.col("reason").isNull(), rsrc.RATING_COLUMNS)
    # Rows of a day are brought together, so that a day gets few files.
    ok.hint("rebalance", "feed_day").write.partitionBy("feed_day").parquet(ratings_path)
    select_where(parsed, F.col("reason").isNotNull(), rsrc.QUARANTINE_COLUMNS).write.parquet(quarantine_path)
    parsed.unpersist()
    return ratings_path, quarantine_path


def rating_lines_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, quarantine = store_typed_ratings(rating_lines(spark, tables_dir), run_dir(spark, "rating-ingest"))
    return spark.read.parquet(quarantine)


RATING_LINES_QUARANTINE_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT feed_day, feed, line, CAST(n_fields AS INTEGER) AS n_fields, reason, arrived_at
FROM parsed_rating_lines WHERE reason IS NOT NULL
"""


def filter_min_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_min_fields(rating_lines(spark, tables_dir), 3).select("feed_day", "feed", "line", "arrived_at")


FILTER_MIN_FIELDS_SQL = f"""
SELECT feed_day, feed, line, arrived_at FROM rating_lines WHERE len({fields('line')}) >= 3
"""


def all_user_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rsrc.all_user_ids(rating_lines(spark, tables_dir))


ALL_USER_IDS_SQL = f"""
SELECT f[1] AS "user" FROM (SELECT {fields('line')} AS f FROM rating_lines) WHERE len(f) = 3
"""


def user_item_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.user_item_pairs(explicit_ratings(spark, tables_dir))


USER_ITEM_PAIRS_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT user_id, item_id FROM valid_ratings WHERE feed = 'explicit'
"""


def distinct_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_users(explicit_ratings(spark, tables_dir))


DISTINCT_USERS_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT DISTINCT user_id FROM valid_ratings WHERE feed = 'explicit'
"""


def collapse_repeated_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.collapse_repeated_pairs(explicit_ratings(spark, tables_dir))


COLLAPSE_REPEATED_PAIRS_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n_ratings,
       min(feed_day) AS first_day, max(feed_day) AS last_day
FROM valid_ratings WHERE feed = 'explicit' GROUP BY user_id, item_id
"""


def train_test_split_keyed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = ops.train_test_split_keyed(explicit_ratings(spark, tables_dir))
    return split.select("feed_day", "user_id", "item_id", "rating", "split")


TRAIN_TEST_SPLIT_KEYED_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT feed_day, user_id, item_id, rating,
       CASE WHEN {md5_bucket("'11:' || user_id || ':' || item_id")} < 60 THEN 'train' ELSE 'test' END AS split
FROM valid_ratings WHERE feed = 'explicit'
"""


def train_test_split_random_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 60/40 split of the valid explicit ratings."""
    ratings = explicit_ratings(spark, tables_dir).select("feed_day", "user_id", "item_id", "rating")
    return ops.train_test_split_random(ratings)


def ratings_snapshot_as_of_job(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """Snapshot of explicit ratings as of ``as_of``, written to a folder named by the day."""
    lines = rating_lines(spark, tables_dir).where(F.col("feed_day") <= F.lit(as_of))
    snap = ops.ratings_snapshot_as_of(rsrc.load_ratings(lines, feed=rsrc.EXPLICIT, on_error="drop"), as_of)
    path = f"{run_dir(spark, 'snapshots')}/all_ratings_{as_of.isoformat()}"
    snap.write.parquet(path)
    return spark.read.parquet(path)


RATINGS_SNAPSHOT_AS_OF_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT user_id, item_id, arg_max(rating, (feed_day, arrived_at IS NOT NULL, arrived_at, rating)) AS rating,
       max(feed_day) AS feed_day
FROM valid_ratings WHERE feed = 'explicit' AND feed_day <= DATE '{SNAPSHOT_DAY.isoformat()}'
GROUP BY user_id, item_id
"""


def merge_into_latest(spark: SparkSession, table_dir: str, updates: DataFrame, version: int) -> str:
    """Merge ``updates`` into the latest-rating table kept under ``table_dir``.

    Each merge writes a new version folder from the previous one, so a failed
    merge leaves the last good version readable and nothing is overwritten.
    """
    prev = None if version == 0 else spark.read.parquet(f"{table_dir}/v{version - 1}")
    path = f"{table_dir}/v{version}"
    ops.merge_latest(prev, updates).write.parquet(path)
    return path


def upsert_ratings_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a new latest-rating table."""
    return spark.read.parquet(
        merge_into_latest(spark, run_dir(spark, "latest-ratings"), load_ratings_job(spark, tables_dir), 0)
    )


UPSERT_RATINGS_LATEST_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT feed, user_id, item_id,
       arg_max(rating, (feed_day, arrived_at IS NOT NULL, arrived_at, rating)) AS rating,
       max(feed_day) AS feed_day,
       arg_max_null(arrived_at, (feed_day, arrived_at IS NOT NULL, arrived_at, rating)) AS arrived_at
FROM valid_ratings GROUP BY feed, user_id, item_id
"""


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrival_report(rating_lines(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = """
SELECT feed_day, count(*) AS n_lines,
       count(*) FILTER (WHERE arrived_at IS NULL) AS n_unknown,
       count(*) FILTER (WHERE CAST(timezone('UTC', arrived_at) AS DATE) > feed_day) AS n_late,
       CAST(max(CASE WHEN CAST(timezone('UTC', arrived_at) AS DATE) > feed_day
                THEN date_diff('day', feed_day, CAST(timezone('UTC', arrived_at) AS DATE)) END) AS INTEGER) AS max_days_late
FROM rating_lines GROUP BY feed_day
"""


def add_day_keys_job(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    return reports.add_day_keys(rating_lines(spark, tables_dir), n)


ADD_DAY_KEYS_SQL = """
SELECT line, arrived_at,
       strftime(d, '%Y-%m-%d') AS today,
       strftime(d - INTERVAL 1 DAY, '%Y-%m-%d') AS yesterday,
       strftime(d - INTERVAL 7 DAY, '%Y-%m-%d') AS n_days_before
FROM (SELECT *, CAST(timezone('UTC', arrived_at) AS DATE) AS d FROM rating_lines)
"""


def approx_distinct_users_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_users_by_day(load_ratings_job(spark, tables_dir))


def approx_rating_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_rating_quantiles(load_ratings_job(spark, tables_dir))


def rating_feed_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rating_feed_quality_report(rating_lines(spark, tables_dir))


RATING_FEED_QUALITY_REPORT_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT feed_day, feed, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
       count(*) FILTER (WHERE reason IN ('user_id', 'item_id', 'rating')) AS n_bad_value,
       count(*) - count(DISTINCT line) AS n_repeats
FROM parsed_rating_lines GROUP BY feed_day, feed
"""


def flag_numeric_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = rating_lines(spark, tables_dir)
    return lines.select("line", F.transform(split_fields(F.col("line")), is_digits_and_dots).alias("is_numeric"))


FLAG_NUMERIC_FIELDS_SQL = f"""
SELECT line, list_transform({fields('line')},
       lambda x: regexp_full_match(x, '[.\\p{{Nd}}]*') AND NOT regexp_matches(x, '[\\x{{10000}}-\\x{{10FFFF}}]')) AS is_numeric
FROM rating_lines
"""


def rating_in_force_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star rating that stood when its user played the item, for every play."""
    return activity.rating_in_force(load_ratings_job(spark, tables_dir))


RATING_IN_FORCE_SQL = f"""
WITH {PARSED_RATING_LINES},
plays AS (SELECT user_id, item_id, rating AS plays, arrived_at AS played_at FROM valid_ratings WHERE feed = 'plays'),
given AS (
  SELECT user_id, item_id, arrived_at AS rated_at, max(rating) AS rating
  FROM valid_ratings WHERE feed = 'explicit' AND arrived_at IS NOT NULL GROUP BY ALL
)
SELECT p.user_id, p.item_id, plays, played_at, g.rating, g.rated_at
FROM plays p ASOF LEFT JOIN given g ON p.user_id = g.user_id AND p.item_id = g.item_id AND p.played_at > g.rated_at
"""


def active_users_in_range_job(spark: SparkSession, tables_dir: str, spans: DataFrame | None = None) -> DataFrame:
    """Distinct active users of each span of days; by default of the week and the month up to each feed day.

    ``spans`` has ``first_day`` and ``last_day``. The lines are read once, to store
    the daily summaries; the spans are answered from these.
    """
    folder = f"{run_dir(spark, 'daily-users')}/days"
    activity.store_daily_users(load_ratings_job(spark, tables_dir), folder)
    stored = activity.daily_users(spark, folder)
    return activity.active_users(activity.spans_to_each_day(stored) if spans is None else spans, stored)
