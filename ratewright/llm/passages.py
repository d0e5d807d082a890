"""Passages that repeat word by word across documents, wherever lines break.

A passage is a run of ``PASSAGE_WORDS`` words. Every run has a hash, and those with
the least hash among as many neighbours are picked. The choice depends on the words
alone, so copies of a text pick the same runs, whatever stands around them: of a
copied text of ``2 * PASSAGE_WORDS - 1`` words or more, at least one is always found.
Picked runs follow each other closely enough to touch, and those that repeat are
joined to one passage again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.texts import in_slices, whole_text
from ratewright.session import ensure_checkpoint_dir

PASSAGE_WORDS = 26
FACTOR = 0x9E3779B97F4A7C15
NO_RUN = np.uint64(2**64 - 1)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, from the words' own hashes."""
    n = len(words) - size + 1
    power = np.cumprod(np.full(len(words), FACTOR, np.uint64))
    back = np.cumprod(np.full(n, pow(FACTOR, -1, 2**64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power)])
    mixed = (sums[size:] - sums[:n]) * back
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _sliding(best: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` of each ``size`` neighbouring values, by doubling."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = best(values[:-step], values[step:])
        width += step
    return values


def pick_runs(words: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the picked runs. ``ends`` are where texts end in ``words``; no run spans two texts."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = run_hashes(words, size)
    # The last places of a text start no run. They are enough to keep neighbours of two texts apart.
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(words))
    hashes[left[: len(hashes)] < size] = NO_RUN
    edge = np.full(size - 1, NO_RUN)
    least = _sliding(np.minimum, np.concatenate([edge, hashes, edge]), size)
    places = np.flatnonzero((hashes == _sliding(np.maximum, np.where(least == NO_RUN, 0, least), size)) & (hashes != NO_RUN))
    return places, hashes[places]


def _runs(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, copy, word, line, key`` of the picked runs; ``copy`` tells texts with the same id apart."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            texts = [t.encode("utf-8", "surrogatepass").lower() for t in batch["text"]]
            for part in in_slices(texts):
                split = [[line.split() for line in t.split(b"\n")] for t in texts[part]]
                line_ends = np.cumsum([len(line) for t in split for line in t])
                first_line = np.cumsum([0, *map(len, split)])
                ends = line_ends[first_line[1:] - 1]
                flat = chain.from_iterable(chain.from_iterable(split))
                words = np.fromiter(map(xxhash.xxh3_64_intdigest, flat), np.uint64, ends[-1])
                places, keys = pick_runs(words, ends, size)
                text = np.searchsorted(ends, places, side="right")
                copies = np.array([xxhash.xxh32_intdigest(t) for t in texts[part]], np.uint32).view(np.int32)
                yield pd.DataFrame(
                    {
                        "doc_id": ids[part][text],
                        "copy": copies[text],
                        "word": places - np.concatenate([[0], ends])[text],
                        "line": np.searchsorted(line_ends, places, side="right") - first_line[text],
                        "key": keys.view(np.int64),
                    }
                )

    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return texts.mapInPandas(run, "doc_id long, copy int, word int, line int, key long")


def repeated_passages(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """Passages to remove: ``doc_id, line, word, n_words, kept_doc_id, kept_line, kept_word``.

    Each is ``n_words`` long, starts in ``line`` at ``word`` (counted from the start
    of the text) and may go on over several lines. All its words stand in earlier
    documents (by ``doc_id``) as well; ``kept_*`` tell where its beginning does.
    Words are equal if they differ in the case of A-Z alone. What a text repeats of
    itself is left to ``repetition``. Null and empty texts and rows without
    ``doc_id`` have no passages.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = _runs(docs, size)
    place = F.struct("doc_id", "word", "line")
    first = found.groupBy("key").agg(F.min(place).alias("kept"), F.max("doc_id").alias("last"))
    shared = first.where("last > kept.doc_id").select("key", "kept")
    repeats = found.join(shared, "key").where("doc_id > kept.doc_id")
    in_text = Window.partitionBy("doc_id", "copy").orderBy("word")
    begins = F.coalesce(F.col("word") > F.lag("word").over(in_text) + size, F.lit(True))
    return (
        repeats.withColumn("begins", begins.cast("int"))
        .withColumn("passage", F.sum("begins").over(in_text))
        .groupBy("doc_id", "copy", "passage")
        .agg(F.min(F.struct("word", "line", "kept")).alias("at"), F.max("word").alias("last"))
        .select(
            "doc_id",
            "at.line",
            "at.word",
            (F.col("last") + size - F.col("at.word")).alias("n_words"),
            F.col("at.kept.doc_id").alias("kept_doc_id"),
            F.col("at.kept.line").alias("kept_line"),
            F.col("at.kept.word").alias("kept_word"),
        )
    )
