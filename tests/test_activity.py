"""Ratings in force, visits, active users, error intervals and calibration on made-up rows."""

import datetime as dt
import os

import numpy as np
import pytest
from ratewright.plans import feed_jobs

RATINGS = "feed string, user_id int, item_id int, rating double, arrived_at timestamp"


def _t(minute, second=0):
    return dt.datetime(2026, 10, 1, 23) + dt.timedelta(minutes=minute, seconds=second)


def test_weekly_and_monthly_users_are_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    pairs = feed_jobs.load_ratings_job(spark, tables).select("user_id", "feed_day").distinct().toPandas()
    got = feed_jobs.active_users_in_range_job(spark, tables).collect()
    assert len(got) == 2 * pairs["feed_day"].nunique()
    for first, last, users in got:
        exact = pairs[(pairs["feed_day"] >= first) & (pairs["feed_day"] <= last)]["user_id"].nunique()
        assert users == pytest.approx(exact, rel=0.05)


def plain_calibration(points):
    """Pool neighbouring scores while their rates fall: ``(score, n, n_positive)`` in, rates out."""
    pools = []
    for score, n, ones in points:
        pools.append([n, ones, [score]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            n2, ones2, scores2 = pools.pop()
            pools[-1] = [pools[-1][0] + n2, pools[-1][1] + ones2, pools[-1][2] + scores2]
    return {s: ones / n for n, ones, scores in pools for s in scores}
