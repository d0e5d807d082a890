"""Factor-model jobs: train, score, evaluate, persist and sweep settings.

The ratings are typed once per job and every fit reads the same typed rows.
Metrics are single aggregates; only their one-row results reach the driver
(to log them). Sweeps record every finished setting in a results folder, so a
restarted sweep skips what is already done.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from dataclasses import replace
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ratewright.operators import als as als_ops
from ratewright.operators.als import AlsParams
from ratewright.operators.metrics import error_interval, join_predictions, regression_error, regression_error_by
from ratewright.operators.normal_equations import deal_out, factorize
from ratewright.operators.ratings_ops import train_test_split_keyed
from ratewright.plans.feed_jobs import explicit_ratings, rating_lines
from ratewright.plans.sql_text import PARSED_RATING_LINES, dot
from ratewright.session import run_dir
from ratewright.sources import models
from ratewright.sources import ratings as rsrc
from ratewright.sources.lines import filter_min_fields, read_table
from ratewright.sources.sinks import finished_attempt, write_once

log = logging.getLogger("ratewright")

# Settings of the in-sample training job: rank 1, 12 sweeps, lambda 0.02.
TRAIN_DEFAULTS = AlsParams(rank=1, max_iter=12, reg=0.02, alpha=0.01)

# The rank sweep: ranks 40 to 50, 20 sweeps, lambda 0.01.
RANK_SWEEP = [AlsParams(rank=r, max_iter=20, reg=0.01) for r in range(40, 51)]

# Hand-recorded settings as (rank, sweeps, lambda, alpha). The first series
# varies alpha and is fitted as implicit feedback on play counts; the second
# is explicit feedback on star ratings.
IMPLICIT_GRID = [
    (5, 15, 0.02, 0.01),
    (10, 20, 0.005, 0.01),
    (10, 20, 0.01, 0.01),
    (10, 20, 0.02, 0.01),
    (10, 20, 0.05, 0.01),
    (10, 20, 0.01, 0.1),
    (15, 20, 0.01, 0.01),
]
EXPLICIT_GRID = [
    (15, 20, 0.01, 0.01),
    (20, 20, 0.01, 0.01),
    (20, 20, 0.02, 0.01),
    (21, 20, 0.01, 0.01),
    (25, 20, 0.01, 0.01),
    (30, 20, 0.01, 0.01),
    (40, 20, 0.01, 0.01),
    (50, 20, 0.01, 0.01),
]


def user_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_factors")


def item_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_factors")


def day_explicit_lines(lines: DataFrame, feed_day: dt.date | None = None) -> DataFrame:
    """Explicit-feed lines of one day (all days when ``feed_day`` is None)."""
    lines = lines.where(F.col("feed") == rsrc.EXPLICIT)
    return lines if feed_day is None else lines.where(F.col("feed_day") == F.lit(feed_day))


# --- scoring a saved model -------------------------------------------------


def als_predict_saved_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return als_ops.score_ratings(
        explicit_ratings(spark, tables_dir), user_factors(spark, tables_dir), item_factors(spark, tables_dir)
    ).select("user_id", "item_id", "prediction")


_SAVED_PREDICTIONS = f"""
predictions AS (
  SELECT r.user_id, r.item_id, {dot('u.features', 'i.features')} AS prediction
  FROM valid_ratings r
  JOIN item_factors i ON i.id = r.item_id
  JOIN user_factors u ON u.id = r.user_id
  WHERE r.feed = 'explicit'
)"""

ALS_PREDICT_SAVED_SQL = f"""
WITH {PARSED_RATING_LINES}, {_SAVED_PREDICTIONS}
SELECT user_id, item_id, prediction FROM predictions
"""


def join_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_predictions(explicit_ratings(spark, tables_dir), als_predict_saved_job(spark, tables_dir))


JOIN_PREDICTIONS_SQL = f"""
WITH {PARSED_RATING_LINES}, {_SAVED_PREDICTIONS}
SELECT r.user_id, r.item_id, r.rating, p.prediction
FROM valid_ratings r JOIN predictions p ON p.user_id = r.user_id AND p.item_id = r.item_id
WHERE r.feed = 'explicit'
"""


def pair_weighted_error(scored_lines: DataFrame) -> DataFrame:
    """Error over the ratings-by-predictions join, without building the join.

    ``scored_lines`` has one row per rating line with its pair's prediction.
    A pair with ``a`` lines joins its ``a`` predictions into ``a * a`` rows,
    each prediction equal, so the joined error is ``sum(a * sse_pair) /
    sum(a * a)``. Aggregating per pair first keeps a heavily repeated pair at
    one row instead of ``a`` squared.
    """
    per_pair = scored_lines.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("a"), F.sum(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("sse")
    )
    total = per_pair.agg(F.sum(F.col("a") * F.col("a")).alias("n"), F.sum(F.col("a") * F.col("sse")).alias("sse"))
    return total.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.col("sse") / F.col("n")).alias("mse"),
    ).select("n", "mse", F.sqrt("mse").alias("rmse"))


def saved_model_error_join_weighted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = als_ops.score_ratings(
        explicit_ratings(spark, tables_dir), user_factors(spark, tables_dir), item_factors(spark, tables_dir)
    )
    return pair_weighted_error(scored)


SAVED_MODEL_ERROR_JOIN_WEIGHTED_SQL = f"""
WITH {PARSED_RATING_LINES}, {_SAVED_PREDICTIONS}
SELECT count(*) AS n, avg((r.rating - p.prediction) ^ 2) AS mse, sqrt(avg((r.rating - p.prediction) ^ 2)) AS rmse
FROM valid_ratings r JOIN predictions p ON p.user_id = r.user_id AND p.item_id = r.item_id
WHERE r.feed = 'explicit'
"""


def regression_error_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = als_ops.score_ratings(
        explicit_ratings(spark, tables_dir),
        user_factors(spark, tables_dir),
        item_factors(spark, tables_dir),
        keep=["feed_day", "user_id", "item_id", "rating"],
        how="left",
    )
    return regression_error_by(scored, ["feed_day"])


REGRESSION_ERROR_BY_DAY_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT feed_day, count(p) AS n, avg((rating - p) ^ 2) AS mse, sqrt(avg((rating - p) ^ 2)) AS rmse
FROM (
  SELECT r.feed_day, r.rating,
         CASE WHEN u.id IS NOT NULL AND i.id IS NOT NULL THEN {dot('u.features', 'i.features')} END AS p
  FROM valid_ratings r
  LEFT JOIN item_factors i ON i.id = r.item_id
  LEFT JOIN user_factors u ON u.id = r.user_id
  WHERE r.feed = 'explicit'
)
GROUP BY feed_day
"""


def rating_error_interval_job(spark: SparkSession, tables_dir: str, seed: int = 11) -> DataFrame:
    """The saved model's error with the interval that chance alone would give it."""
    ratings = explicit_ratings(spark, tables_dir)
    return error_interval(als_ops.score_ratings(ratings, user_factors(spark, tables_dir), item_factors(spark, tables_dir)), seed)


# --- training ---------------------------------------------------------------


def als_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = als_ops.als_train(explicit_ratings(spark, tables_dir), TRAIN_DEFAULTS)
    return als_ops.factor_rows(model)


def als_train_implicit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays = rsrc.load_ratings(rating_lines(spark, tables_dir), feed=rsrc.PLAYS, on_error="drop")
    return als_ops.factor_rows(als_ops.als_train_implicit(plays))


def als_holdout_evaluate(ratings: DataFrame, params: AlsParams = TRAIN_DEFAULTS) -> DataFrame:
    """Fit on the keyed train side; report error on test lines whose user and item were trained."""
    split = train_test_split_keyed(ratings).cache()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    if train.isEmpty():
        scored = test.select("user_id", "item_id", "rating", F.lit(None).cast("double").alias("prediction"))
    else:
        model = als_ops.als_train(train, params)
        scored = als_ops.score_ratings(
            test, model.userFactors, model.itemFactors, keep=["user_id", "item_id", "rating"], how="left"
        )
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    err = scored.agg(
        F.count("prediction").alias("n_test_scored"),
        (F.count(F.lit(1)) - F.count("prediction")).alias("n_test_dropped"),
        F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"),
    )
    row = {**n_train.first().asDict(), **err.first().asDict()}
    split.unpersist()
    out = ratings.sparkSession.createDataFrame(
        [(row["n_train"], row["n_test_scored"], row["n_test_dropped"], row["mse"])],
        "n_train bigint, n_test_scored bigint, n_test_dropped bigint, mse double",
    )
    return out.select("*", F.sqrt("mse").alias("rmse"))


def als_holdout_evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return als_holdout_evaluate(explicit_ratings(spark, tables_dir))


def train_report_save(
    ratings: DataFrame, params: AlsParams, model_base: str, run: str = "train"
) -> tuple[dict, str | None]:
    """Fit on all ratings, score each once, log the error and save a model version.

    With no ratings there is nothing to fit: the report is ``n = 0`` with null
    errors and no model version is written.
    """
    if ratings.isEmpty():
        log.warning("%s: no valid ratings, nothing fitted", run)
        return {"n": 0, "mse": None, "rmse": None}, None
    model = als_ops.als_train(ratings, params)
    metrics = regression_error(als_ops.score_with_model(ratings, model)).first().asDict()
    path = models.save_model_version(model, model_base)
    log.info("%s saved to %s", run, path)
    log.info("MSE: %s, RMSE: %s", metrics["mse"], metrics["rmse"])
    return metrics, path


def _metrics_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def als_train_report_save(
    lines: DataFrame, model_base: str, feed_day: dt.date | None = None, params: AlsParams = TRAIN_DEFAULTS
) -> DataFrame:
    """The training job: drop short lines, type them, fit, report in-sample error, save."""
    kept = filter_min_fields(day_explicit_lines(lines, feed_day), 3)
    ratings = rsrc.load_ratings(kept, on_error="drop").persist(StorageLevel.MEMORY_AND_DISK)
    m, _ = train_report_save(ratings, params, model_base)
    ratings.unpersist()
    return _metrics_frame(lines.sparkSession, [(m["n"], m["mse"], m["rmse"])], "n bigint, mse double, rmse double")


def als_train_report_save_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return als_train_report_save(rating_lines(spark, tables_dir), run_dir(spark, "models"))


def als_train_entry(
    lines: DataFrame, model_base: str, params: AlsParams = AlsParams(rank=1, max_iter=12, reg=0.02, alpha=0.01)
) -> DataFrame:
    """Default training, then training with caller-given settings; alpha does not apply to explicit fits."""
    ratings = rsrc.load_ratings(filter_min_fields(day_explicit_lines(lines), 3), on_error="drop").cache()
    rows = []
    for run, p in (("train", TRAIN_DEFAULTS), ("train_with_params", params)):
        m, _ = train_report_save(ratings, p, model_base, run)
        rows.append((run, m["n"], m["mse"], m["rmse"]))
    ratings.unpersist()
    return _metrics_frame(lines.sparkSession, rows, "run string, n bigint, mse double, rmse double")


def als_train_entry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return als_train_entry(rating_lines(spark, tables_dir), run_dir(spark, "models"))


def als_save_load_roundtrip(spark: SparkSession, users: DataFrame, items: DataFrame, base: str) -> DataFrame:
    """Save factor tables as a new model version, load it back and return its factors."""
    path = models.save_factor_tables_version(spark, users, items, base)
    return als_ops.factor_rows(models.load_model(path))


def als_save_load_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return als_save_load_roundtrip(
        spark, user_factors(spark, tables_dir), item_factors(spark, tables_dir), run_dir(spark, "models")
    )


ALS_SAVE_LOAD_ROUNDTRIP_SQL = """
SELECT 'user' AS side, CAST(id AS INTEGER) AS id, features FROM user_factors
UNION ALL
SELECT 'item' AS side, CAST(id AS INTEGER) AS id, features FROM item_factors
"""


# --- sweeps -----------------------------------------------------------------

# Settings of a sweep that are fitted side by side, and blocks per side of each fit while its tasks can hold them.
# Other fits keep the cluster busy, so each has as few blocks as it can and sends factors to few places.
FITS_AT_ONCE = 6
BLOCKS_PER_FIT = 3
# From this rank on, explicit fits are solved by dense blocks.
HIGH_RANK = 25


def _setting_key(p: AlsParams) -> str:
    kind = "implicit" if p.implicit else "explicit"
    return f"{kind}-r{p.rank}-i{p.max_iter}-l{p.reg}-a{p.alpha}"


def run_sweep(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    settings: Iterable[tuple[str, AlsParams]],
    state_dir: str,
    holdout: bool = False,
) -> DataFrame:
    """Fit each (input name, setting) once and record its error.

    ``inputs`` maps a name to typed ratings; each is staged once under
    ``state_dir``, and results are kept by that name, so it must tell inputs
    apart. Settings are fitted side by side. A setting whose result is already recorded there is skipped, so a
    stopped sweep resumes where it stopped. The error is
    in-sample, or with ``holdout`` the error on the keyed test side of a fit
    on the train side (test lines with an unseen user or item are left out).
    """
    staged = {name: write_once(spark, df, f"{state_dir}/{name}/input").cache() for name, df in inputs.items()}
    settings = list(settings)

    def result_of(setting: tuple[str, AlsParams]) -> tuple[str, str]:
        name, p = setting
        key = _setting_key(p) + ("-holdout" if holdout else "")
        return key, f"{state_dir}/{name}/{key}"

    def sides(name: str) -> tuple[DataFrame, DataFrame]:
        """Rows to fit on and rows to score."""
        if not holdout:
            return staged[name], staged[name]
        split = train_test_split_keyed(staged[name])
        return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")

    # Fits of high rank share the blocks of their input. A restarted sweep deals it out as before.
    dealt = {}
    for name in inputs:
        high = [p for n, p in settings if n == name and not p.implicit and p.rank >= HIGH_RANK]
        if all(finished_attempt(spark, result_of((name, p))[1]) for p in high):
            continue
        fit_rows, _ = sides(name)
        if n := fit_rows.count():
            blocks = als_ops.block_count(n, max(p.rank for p in high), spread=BLOCKS_PER_FIT)
            dealt[name] = (*deal_out(fit_rows, blocks), blocks)

    def fit(setting: tuple[str, AlsParams]) -> str:
        name, p = setting
        key, folder = result_of(setting)
        if done := finished_attempt(spark, folder):
            return done
        fit_rows, scored_rows = sides(name)
        if p.implicit:
            fit_rows = als_ops.sum_plays(fit_rows)
        n = fit_rows.count()
        if n == 0:
            m = {"n": 0, "mse": None, "rmse": None}
        elif p.implicit or p.rank < HIGH_RANK:
            blocks = als_ops.block_count(n, p.rank, spread=BLOCKS_PER_FIT)
            model = als_ops.als_train(fit_rows, replace(p, num_user_blocks=blocks, num_item_blocks=blocks))
            m = regression_error(als_ops.score_with_model(scored_rows, model)).first()
        else:
            m = regression_error(als_ops.score_ratings(scored_rows, *factorize(*dealt[name], p))).first()
        row = (key, "implicit" if p.implicit else "explicit", p.rank, p.max_iter, p.reg, p.alpha, m["n"], m["mse"], m["rmse"])
        result = spark.createDataFrame(
            [row],
            "setting string, feedback string, rank int, max_iter int, reg double, alpha double, n bigint, mse double, rmse double",
        ).coalesce(1)
        write_once(spark, result, folder)
        log.info("%s: MSE: %s, RMSE: %s", key, m["mse"], m["rmse"])
        return finished_attempt(spark, folder)

    # The longest fits start first, so that none is left running alone at the end.
    longest_first = sorted(settings, key=lambda s: s[1].rank * s[1].max_iter, reverse=True)
    with ThreadPool(FITS_AT_ONCE) as pool:
        results = pool.map(inheritable_thread_target(spark)(fit), longest_first, chunksize=1)
    for df in [*staged.values(), *(side for users, items, _ in dealt.values() for side in (users, items))]:
        df.unpersist()
    return spark.read.parquet(*results)


def als_rank_sweep(
    lines: DataFrame, state_dir: str, feed_day: dt.date | None = None, grid: list[AlsParams] = RANK_SWEEP
) -> DataFrame:
    """In-sample error of explicit fits over a grid (default ranks 40 to 50)."""
    spark = lines.sparkSession
    ratings = rsrc.load_ratings(day_explicit_lines(lines, feed_day), on_error="drop")
    name = f"explicit-{feed_day or 'all'}"
    res = run_sweep(spark, {name: ratings}, [(name, p) for p in grid], state_dir)
    return res.select("rank", "max_iter", "reg", "n", "mse", "rmse")


def als_rank_sweep_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """With the ``state_dir`` of a stopped run, the sweep goes on where that one stopped."""
    return als_rank_sweep(rating_lines(spark, tables_dir), state_dir or run_dir(spark, "rank-sweep"))


def als_grid_sweep(
    lines: DataFrame, state_dir: str, implicit_grid=IMPLICIT_GRID, explicit_grid=EXPLICIT_GRID
) -> DataFrame:
    """The hand-recorded grid: implicit fits on play counts, explicit fits on star ratings.

    Grids are lists of (rank, sweeps, lambda, alpha). Errors are in-sample
    against the raw values, as the recorded runs were.
    """
    spark = lines.sparkSession
    inputs = {
        "plays": rsrc.load_ratings(lines, feed=rsrc.PLAYS, on_error="drop"),
        "explicit": rsrc.load_ratings(lines, feed=rsrc.EXPLICIT, on_error="drop"),
    }
    settings = [("plays", AlsParams(rank=r, max_iter=i, reg=l, alpha=a, implicit=True)) for r, i, l, a in implicit_grid]
    settings += [("explicit", AlsParams(rank=r, max_iter=i, reg=l, alpha=a)) for r, i, l, a in explicit_grid]
    res = run_sweep(spark, inputs, settings, state_dir)
    return res.select("feedback", "rank", "max_iter", "reg", "alpha", "n", "mse", "rmse")


def als_grid_sweep_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """With the ``state_dir`` of a stopped run, the sweep goes on where that one stopped."""
    return als_grid_sweep(rating_lines(spark, tables_dir), state_dir or run_dir(spark, "grid-sweep"))


# Ranks compared on held-out ratings, with the training job's sweeps and lambda.
HOLDOUT_RANKS = [AlsParams(rank=r, max_iter=12, reg=0.02) for r in (1, 2, 5, 10, 20)]


def als_holdout_rank_sweep(lines: DataFrame, state_dir: str, grid: list[AlsParams] = HOLDOUT_RANKS) -> DataFrame:
    """Held-out error per rank on the keyed 60/40 split, to choose a rank.

    In-sample error keeps falling as the rank grows; the held-out error shows
    where extra factors stop generalising.
    """
    spark = lines.sparkSession
    ratings = rsrc.load_ratings(day_explicit_lines(lines), on_error="drop")
    res = run_sweep(spark, {"explicit": ratings}, [("explicit", p) for p in grid], state_dir, holdout=True)
    return res.select("rank", "max_iter", "reg", F.col("n").alias("n_test_scored"), "mse", "rmse")


def als_holdout_rank_sweep_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """With the ``state_dir`` of a stopped run, the sweep goes on where that one stopped."""
    return als_holdout_rank_sweep(rating_lines(spark, tables_dir), state_dir or run_dir(spark, "holdout-rank-sweep"))
