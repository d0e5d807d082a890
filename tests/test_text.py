"""Field splitting and value checks on small made-up lines."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ratewright.functions.text import is_digits_and_dots, position_map, split_fields
from ratewright.operators.reports import add_day_keys
from ratewright.sources import ratings as rsrc
from ratewright.sources.graph_lines import load_edges, load_vertices
from ratewright.sources.id_lists import count_list_ids


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_split_drops_trailing_empty_fields(spark):
    cases = {"1,2,3,,": 3, "1,,3": 3, "1,2,": 2, "": 1, ",,": 0, "1,2,3\r": 3, "1,2,3,,\r": 5}
    df = _lines(spark, list(cases)).select("line", F.size(split_fields(F.col("line"))).alias("n"))
    assert {r["line"]: r["n"] for r in df.collect()} == cases


def test_rating_parse_and_reasons(spark):
    # Made-up feed lines covering each rejection rule.
    lines = {
        "1,2,3.5": None,
        "1,2,3.5,,": None,
        " 1 , 2 ,4.5\r": None,
        "+7,-2,-3": None,
        "1,2,1e2": None,
        "": "blank",
        "  ": "blank",
        "1,2": "field_count",
        "1,2,3,4": "field_count",
        "1;2;3": "field_count",
        "x,2,3": "user_id",
        "1.0,2,3": "user_id",
        "3000000000,2,3": "user_id",
        "１,2,3": "user_id",
        "1,,3": "item_id",
        "1,2,n/a": "rating",
        "1,2,": "field_count",
        "1,2,4,5": "field_count",
        "1,2, ": "rating",
        "1,2,1e999": "rating",
    }
    df = _lines(spark, list(lines)).withColumn("feed_day", F.lit(dt.date(2026, 10, 1))).withColumn(
        "feed", F.lit("explicit")
    ).withColumn("arrived_at", F.lit(None).cast("timestamp"))
    got = {r["line"]: r["reason"] for r in rsrc.parse_rating_lines(df).collect()}
    assert got == lines
    typed = {(r["user_id"], r["item_id"], r["rating"]) for r in rsrc.load_ratings(df, on_error="drop").collect()}
    assert typed == {(1, 2, 3.5), (1, 2, 4.5), (7, -2, -3.0), (1, 2, 100.0)}
    with pytest.raises(Exception):
        rsrc.load_ratings(df, on_error="fail").collect()


def test_digits_and_dots(spark):
    yes = ["", ".", "1.2.3", "12", "１２"]
    no = ["-1", "1e5", " 1", "12\n", "²", "\U0001d7d8"]
    df = _lines(spark, yes + no).select("line", is_digits_and_dots(F.col("line")).alias("ok"))
    got = {r["line"]: r["ok"] for r in df.collect()}
    assert all(got[x] for x in yes) and not any(got[x] for x in no)
    assert spark.range(1).select(is_digits_and_dots(F.lit(None).cast("string")).alias("x")).first()["x"] is False


def test_position_map(spark):
    df = _lines(spark, ["a,b,a", "", ",,"]).select("line", position_map(split_fields(F.col("line"))).alias("m"))
    got = {r["line"]: r["m"] for r in df.collect()}
    assert got == {"a,b,a": {"a": 2, "b": 1}, "": {"": 0}, ",,": {}}


def test_day_keys_cross_month_and_leap_day(spark):
    df = spark.createDataFrame([("x", dt.datetime(2024, 3, 1, 12, 0))], "line string, arrived_at timestamp")
    r = add_day_keys(df, 1).first()
    assert (r["today"], r["yesterday"], r["n_days_before"]) == ("2024-03-01", "2024-02-29", "2024-02-29")
    assert add_day_keys(df, -1).first()["n_days_before"] == "2024-03-02"
    nulls = spark.createDataFrame([("x", None)], "line string, arrived_at timestamp")
    assert add_day_keys(nulls).first()["today"] is None


def test_vertex_and_edge_lines(spark):
    v = load_vertices(_lines(spark, [" 1 , a,b,extra", "v123,x,y", "2,only", "3,,artist"]), on_error="drop")
    assert sorted(tuple(r) for r in v.collect()) == [(1, " a", "b"), (3, "", "artist")]
    e = load_edges(_lines(spark, ["1, 2 ,likes", "1,2,", "u1,2,x", "4,4,follows,0.3"]), on_error="drop")
    assert sorted(tuple(r) for r in e.collect()) == [(1, 2, "likes"), (4, 4, "follows")]


def test_count_list_ids(spark):
    df = _lines(spark, ["a:1,2,2", "b:", "c", "d:4:5", ""])
    assert count_list_ids(df).first()["n_ids"] == 4
    assert count_list_ids(_lines(spark, ["k"])).first()["n_ids"] == 0
