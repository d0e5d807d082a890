"""Small pieces that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def fold_of(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id's decimal digits, modulo ``folds``: a split that never moves."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def runs_of(lengths: Sequence[int], most: int) -> Iterator[slice]:
    """Cut a sequence of lengths into runs that add up to about ``most``, or one length."""
    run = np.cumsum(lengths) // most
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(lengths)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if a < b:
            yield slice(a, b)


def in_slices(texts: Sequence[str], most_chars: int = 4_000_000) -> Iterator[slice]:
    """Cut a batch into runs of about ``most_chars`` characters or one text, to bound what a task holds at once."""
    return runs_of([len(t) for t in texts], most_chars)


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns, and all of them in ``document``, so that no other name can clash with an operator's own."""
    return docs.select(*needed, F.struct("*").alias("document"))


# A table of up to so many rows is sent to every task; a larger one is joined by shuffling.
BROADCAST_ROWS = 50_000


def join_small(rows: DataFrame, few: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join with a table that is usually small, leaving ``rows`` in place where it is."""
    small = few.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(few) if small else few, on, how)
