"""Reading line tables and the field view of their lines."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.text import split_fields

ON_ERROR_MODES = ("fail", "drop")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as a ``line`` column, with a column for each ``name=value`` folder level."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_delimited(lines: DataFrame, sep: str = ",", line_col: str = "line") -> DataFrame:
    """Add ``fields`` (trailing empty fields dropped) and ``n_fields`` to a line table."""
    return lines.withColumn("fields", split_fields(F.col(line_col), sep)).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def filter_min_fields(lines: DataFrame, n: int = 3, sep: str = ",", line_col: str = "line") -> DataFrame:
    """Lines with at least ``n`` fields, unchanged."""
    return lines.where(F.size(split_fields(F.col(line_col), sep)) >= n)


def filter_exact_fields(lines: DataFrame, n: int = 32, sep: str = ",", line_col: str = "line") -> DataFrame:
    """Lines with exactly ``n`` fields, unchanged."""
    return lines.where(F.size(split_fields(F.col(line_col), sep)) == n)


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")


def select_where(df: DataFrame, cond: Column, columns: list[str]) -> DataFrame:
    """``df.where(cond).select(columns)``, evaluating ``cond`` after the projection.

    A plain filter over parsed columns is pushed below the projection that
    parses them, and Catalyst then inlines the whole parse into the filter
    (once per reference). Emitting the kept row through a generator keeps
    the parse computed once per line.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(cond, F.array(row)))).select(*columns)


def keep_valid(df: DataFrame, valid: Column, on_error: str, what: str, columns: list[str]) -> DataFrame:
    """Rows where ``valid`` holds, projected to ``columns``.

    With ``on_error='fail'`` an invalid row raises inside the task, so the job
    fails and writes nothing instead of silently losing rows.
    """
    check_on_error(on_error)
    ok = F.coalesce(valid, F.lit(False))
    if on_error == "fail":
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"invalid {what} line: "), F.coalesce(F.col("line"), F.lit("<null>"))))
        )
    return select_where(df, ok, columns)
