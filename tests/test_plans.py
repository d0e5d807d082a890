"""Physical plans: filters reach the scan, columns are pruned, no pair products."""

import os

import pytest

from ratewright.plans import feed_jobs
from ratewright.sources.ratings import load_ratings


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_feed_filter_reaches_the_scan(spark, data_root, capsys):
    tables = os.path.join(data_root, "sf0.001")
    text = plan_text(feed_jobs.explicit_ratings(spark, tables), capsys)
    assert "EqualTo(feed,explicit)" in text


def test_single_column_job_reads_one_column(spark, data_root, capsys):
    tables = os.path.join(data_root, "sf0.001")
    text = plan_text(feed_jobs.all_user_ids_job(spark, tables), capsys)
    assert "ReadSchema: struct<line:string>" in text


def test_parse_runs_once_per_line(spark, data_root, capsys):
    tables = os.path.join(data_root, "sf0.001")
    text = plan_text(feed_jobs.load_ratings_job(spark, tables), capsys)
    # The kept rows come out of a generator above the parse, never a filter repeating it.
    assert "Generate" in text
    assert text.count("split(") <= 2


def test_loading_ratings_moves_no_rows(spark, data_root, capsys):
    folders = [os.path.join(data_root, sf, "rating_lines.parquet") for sf in ("sf0.001", "sf0.01")]
    text = plan_text(load_ratings(spark.read.parquet(*folders), on_error="drop"), capsys)
    assert "Exchange" not in text


def test_snapshot_reads_only_days_up_to_its_own(spark, data_root, capsys):
    lines = feed_jobs.rating_lines(spark, os.path.join(data_root, "sf0.001")).where("feed_day <= date'2026-10-05'")
    text = plan_text(load_ratings(lines, on_error="drop"), capsys)
    assert "LessThanOrEqual(feed_day" in text
