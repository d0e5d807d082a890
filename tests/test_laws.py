"""Invariants the jobs promise, checked on the tables and against exact answers."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewright.operators import ratings_ops as ops
from ratewright.plans import feed_jobs, graph_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_quality_report_adds_up(spark, tables):
    rep = feed_jobs.rating_feed_quality_report_job(spark, tables).collect()
    for r in rep:
        assert r["n_valid"] + r["n_blank"] + r["n_field_count"] + r["n_bad_value"] == r["n_lines"]
        assert 0 <= r["n_repeats"] < r["n_lines"]


def test_degrees_sum_to_edge_count(spark, tables):
    deg = graph_jobs.graph_vertex_degrees_job(spark, tables).agg(F.sum("in_degree"), F.sum("out_degree")).first()
    n_edges = graph_jobs.graph_build_count_job(spark, tables).first()["n_edges"]
    assert deg[0] == deg[1] == n_edges


def test_approximate_answers_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ratings = feed_jobs.load_ratings_job(spark, tables).cache()
    exact = {
        (r["feed_day"], r["feed"]): r["n"]
        for r in ratings.groupBy("feed_day", "feed").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    approx = {(r["feed_day"], r["feed"]): r["approx_users"] for r in feed_jobs.approx_distinct_users_by_day_job(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    values = {}
    for r in ratings.select("feed", "rating").collect():
        values.setdefault(r["feed"], []).append(r["rating"])
    for r in feed_jobs.approx_rating_quantiles_job(spark, tables).collect():
        v = np.sort(values[r["feed"]])
        n = len(v)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = np.searchsorted(v, r[col], "left"), np.searchsorted(v, r[col], "right")
            assert r[col] in set(v.tolist())
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    ratings.unpersist()


def test_latest_merge_ignores_batching_and_repeats(spark, tables):
    ratings = feed_jobs.load_ratings_job(spark, tables)
    once = ops.merge_latest(None, ratings)
    days = sorted(r["feed_day"] for r in ratings.select("feed_day").distinct().collect())
    mid = days[len(days) // 2] if days else dt.date(2026, 11, 1)
    late_first = ops.merge_latest(ops.merge_latest(None, ratings.where(F.col("feed_day") > mid)), ratings.where(F.col("feed_day") <= mid))
    twice = ops.merge_latest(once, ratings)
    key = ops.LATEST_COLUMNS

    def rows(df):
        return sorted((tuple(r) for r in df.select(*key).collect()), key=repr)

    assert rows(once) == rows(late_first) == rows(twice)
    assert once.count() == once.select(*ops.LATEST_KEYS).distinct().count()
