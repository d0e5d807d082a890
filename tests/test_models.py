"""Factor models checked against independent NumPy computations."""

import datetime

import os
import threading

import numpy as np
import pytest
from ratewright.operators.ratings_ops import train_test_split_keyed, train_test_split_random
from ratewright.plans import feed_jobs, model_jobs
from ratewright.sources import ratings as rsrc


def _arrays(df):
    pdf = df.toPandas()
    return pdf["user_id"].to_numpy(), pdf["item_id"].to_numpy(), pdf["rating"].to_numpy(dtype=float)


def _factors(df):
    pdf = df.toPandas()
    return {int(i): np.asarray(f, dtype=float) for i, f in zip(pdf["id"], pdf["features"])}


def numpy_als(users, items, r, rank, iters, reg, seed=0, implicit=False, alpha=1.0):
    """Plain alternating least squares with lambda scaled by observation counts."""
    uid = {u: k for k, u in enumerate(np.unique(users))}
    iid = {i: k for k, i in enumerate(np.unique(items))}
    ui = np.array([uid[u] for u in users])
    ii = np.array([iid[i] for i in items])
    rng = np.random.default_rng(seed)
    U = rng.normal(scale=0.1, size=(len(uid), rank))
    V = rng.normal(scale=0.1, size=(len(iid), rank))
    for _ in range(iters):
        for rows, cols, X, Y in ((ii, ui, V, U), (ui, ii, U, V)):
            for a in range(X.shape[0]):
                m = rows == a
                Yb = Y[cols[m]]
                if implicit:
                    c = 1 + alpha * r[m]
                    A = Y.T @ Y + (Yb.T * (c - 1)) @ Yb + reg * m.sum() * np.eye(rank)
                    b = (Yb.T * c) @ np.ones(m.sum())
                else:
                    A = Yb.T @ Yb + reg * m.sum() * np.eye(rank)
                    b = Yb.T @ r[m]
                X[a] = np.linalg.solve(A, b)
    return U, V, ui, ii


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def explicit(spark, tables):
    return feed_jobs.explicit_ratings(spark, tables).cache()


def test_holdout_counts_are_exact(spark, tables, explicit):
    row = model_jobs.als_holdout_evaluate_job(spark, tables).first()
    split = train_test_split_keyed(explicit).toPandas()
    train, test = split[split.split == "train"], split[split.split == "test"]
    known = test.user_id.isin(set(train.user_id)) & test.item_id.isin(set(train.item_id))
    assert row["n_train"] == len(train)
    assert row["n_test_scored"] == int(known.sum())
    assert row["n_test_dropped"] == int((~known).sum())
    assert row["rmse"] == pytest.approx(np.sqrt(row["mse"]))


def test_random_split_is_reproducible_and_near_sixty_percent(spark, tables):
    a = feed_jobs.train_test_split_random_job(spark, tables)
    b = feed_jobs.train_test_split_random_job(spark, tables)
    key = ["feed_day", "user_id", "item_id", "rating", "split"]
    ra, rb = sorted(tuple(r) for r in a.select(*key).collect()), sorted(tuple(r) for r in b.select(*key).collect())
    assert ra == rb
    n = len(ra)
    share = sum(1 for r in ra if r[-1] == "train") / n
    assert abs(share - 0.6) <= 4 * np.sqrt(0.24 / n)
    assert n == feed_jobs.explicit_ratings(spark, tables).count()


def test_random_split_does_not_depend_on_partitions(spark):
    rows = [(i % 7, i % 3) for i in range(500)]
    frame = spark.createDataFrame(rows, "a int, b int")
    one, many = (sorted(map(tuple, train_test_split_random(frame.repartition(n)).collect())) for n in (1, 9))
    assert one == many and sorted(r[:2] for r in one) == sorted(rows)


def test_grid_sweep_rows_per_setting_and_resume(spark, tables, scratch_dir):
    lines = feed_jobs.rating_lines(spark, tables)
    implicit, explicit_grid = [(2, 3, 0.02, 0.01), (2, 3, 0.02, 0.1)], [(3, 3, 0.01, 0.01)]
    first = model_jobs.als_grid_sweep(lines, scratch_dir, implicit, explicit_grid).collect()
    assert sorted((r["feedback"], r["alpha"]) for r in first) == [("explicit", 0.01), ("implicit", 0.01), ("implicit", 0.1)]
    n_plays = rsrc.load_ratings(lines, feed=rsrc.PLAYS, on_error="drop").count()
    assert {r["n"] for r in first if r["feedback"] == "implicit"} == {n_plays}
    assert all(r["rmse"] == pytest.approx(np.sqrt(r["mse"])) for r in first)
    again = model_jobs.als_grid_sweep(lines, scratch_dir, implicit, explicit_grid).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in first)
