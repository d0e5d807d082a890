"""Relational operators over typed ratings.

All groupings here are keyed aggregations with partial (map-side)
aggregation, so a very active user, whose lines may be a large share of the
feed, is pre-combined inside each task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.hashing import md5_bucket

SPLIT_SEED = 11


def user_item_pairs(ratings: DataFrame) -> DataFrame:
    """The pairs to score, one per rating, repeats kept."""
    return ratings.select("user_id", "item_id")


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Users with at least one rating."""
    return ratings.select("user_id").distinct()


def collapse_repeated_pairs(ratings: DataFrame) -> DataFrame:
    """One row per (user, item): mean rating, count and first/last feed day."""
    return ratings.groupBy("user_id", "item_id").agg(
        F.avg("rating").alias("rating"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("feed_day").alias("first_day"),
        F.max("feed_day").alias("last_day"),
    )


def keyed_split_bucket(key: Column, seed: int = SPLIT_SEED) -> Column:
    """Bucket 0..99 of ``'<seed>:' || key`` by MD5; stable across runs and layouts."""
    return md5_bucket(F.concat(F.lit(f"{seed}:"), key), 100)


def pair_key(user: Column, item: Column) -> Column:
    return F.concat_ws(":", user.cast("string"), item.cast("string"))


def train_test_split_keyed(
    ratings: DataFrame, train_percent: int = 60, seed: int = SPLIT_SEED, key: Column | None = None
) -> DataFrame:
    """Add ``split`` = 'train' / 'test' from a hash of the user and item.

    Repeats of a pair land on the same side, and the split does not depend on
    partitioning, so reruns and other cluster layouts reproduce it.
    """
    key = pair_key(F.col("user_id"), F.col("item_id")) if key is None else key
    bucket = keyed_split_bucket(key, seed)
    return ratings.withColumn("split", F.when(bucket < train_percent, "train").otherwise("test"))


def train_test_split_random(ratings: DataFrame, train_fraction: float = 0.6, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: each row is 'train' with probability ``train_fraction``.

    The draw is a hash of the seed, the row and which of its equal copies it is,
    so it depends neither on files nor on partitions. Equal rows are counted
    before they are shuffled and written out again after.
    """
    columns = ratings.columns
    counted = ratings.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_copy"), *columns), 11) / F.lit(float(2**53))
    return copies.select(*columns, F.when(draw < train_fraction, "train").otherwise("test").alias("split"))


def _latest_order(df: DataFrame) -> Column:
    """Sort key of the row that wins a merge: day, then arrival (null first), then rating."""
    return F.struct(
        F.col("feed_day").alias("d"),
        F.col("arrived_at").isNotNull().alias("has_arrival"),
        F.col("arrived_at").alias("a"),
        F.col("rating").alias("r"),
    )


def latest_per_key(ratings: DataFrame, keys: list[str]) -> DataFrame:
    """The winning row per key: latest feed day, then latest arrival, then largest rating.

    ``max`` over a struct is associative, commutative and idempotent, so merging
    in any batches and any order gives the same result.
    """
    best = ratings.groupBy(*keys).agg(F.max(_latest_order(ratings)).alias("w"))
    return best.select(
        *keys,
        F.col("w.r").alias("rating"),
        F.col("w.d").alias("feed_day"),
        F.col("w.a").alias("arrived_at"),
    )


LATEST_KEYS = ["feed", "user_id", "item_id"]
LATEST_COLUMNS = ["feed", "user_id", "item_id", "rating", "feed_day", "arrived_at"]


def merge_latest(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a latest-rating table keyed by (feed, user, item)."""
    src = updates.select(*LATEST_COLUMNS)
    both = src if target is None else target.select(*LATEST_COLUMNS).unionByName(src)
    return latest_per_key(both, LATEST_KEYS).select(*LATEST_COLUMNS)


def ratings_snapshot_as_of(explicit_ratings: DataFrame, as_of: dt.date) -> DataFrame:
    """Each pair's latest rating delivered on or before ``as_of``."""
    upto = explicit_ratings.where(F.col("feed_day") <= F.lit(as_of))
    return latest_per_key(upto, ["user_id", "item_id"]).select("user_id", "item_id", "rating", "feed_day")
