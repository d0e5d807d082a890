"""Quality classifier by compression.

Two zstandard dictionaries are built from texts labelled good and bad. A text
that shares its strings with the good ones compresses better with their
dictionary. The difference of the two compressed sizes, per byte, is turned into
a probability by a logistic curve fitted on labelled texts that neither
dictionary has seen.

Only the dictionaries come from a sample: up to ``MAX_SAMPLES`` texts of each
label. Every text is scored as a whole, in short blocks, so that the dictionary
counts as much at the end of a long text as at its start.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.texts import fold_of, whole_text

MAX_SAMPLES = 4000
MAX_SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 65_536
BLOCK_BYTES = 300
LEVEL = 3


class CompressionModel(NamedTuple):
    """Dictionaries of good and bad texts, and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the plain texts where they are too few to train one."""
    samples = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)


def size_differences(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """Bytes that the good dictionary saves over the bad one, per byte of text; 0 for an empty text."""
    by_good, by_bad = _compressor(good), _compressor(bad)
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        blocks = _blocks(text)
        if blocks:
            saved = sum(len(by_bad.compress(b)) - len(by_good.compress(b)) for b in blocks)
            out[i] = saved / sum(map(len, blocks))
    return out


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method, with a slight pull towards 0."""
    a = np.column_stack([x, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        pull = np.array([1e-4, 1e-4])
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag(pull), a.T @ (y - p) - pull * w)
        w = w + step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def train(texts: list[str], labels: list[int]) -> CompressionModel | None:
    """A model from labelled texts (1 good, 0 bad), or None unless both labels have two texts or more.

    Even places of each label build the dictionaries, odd ones the curve.
    """
    by_label = {k: [t for t, y in zip(texts, labels, strict=True) if y == k and t] for k in (0, 1)}
    if min(map(len, by_label.values())) < 2:
        return None
    good, bad = (_dictionary(by_label[k][::2]) for k in (1, 0))
    held = by_label[1][1::2], by_label[0][1::2]
    y = np.array([1.0] * len(held[0]) + [0.0] * len(held[1]))
    return CompressionModel(good, bad, *_logistic(size_differences([*held[0], *held[1]], good, bad), y))


def quality_score(text: Column, model: CompressionModel | None) -> Column:
    """Probability that a text is good; 0.5 without a model. ``text`` holds no nulls."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            z = model.slope * size_differences(list(texts), model.good, model.bad) + model.offset
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -500, 500))))

    return score(text)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, folds: int = 5, label: str = "quality"
) -> tuple[list[str], list[int]]:
    """Texts and labels to learn from: a fixed, bounded choice by hash of the id.

    Ids of fold 0 are held out; null labels and texts over
    ``MAX_SAMPLE_CHARS`` characters are left out.
    """
    known = labels.where((fold_of("doc_id", folds) != 0) & F.col(label).isin(0, 1)).select("doc_id", label)
    chosen = None
    for k in (0, 1):
        some = known.where(F.col(label) == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_SAMPLES)
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = (
        docs.select("doc_id", whole_text().alias("text"))
        .where(F.length("text") <= MAX_SAMPLE_CHARS)
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text")
        .limit(2 * MAX_SAMPLES)
        .collect()
    )
    return [r["text"] for r in rows], [r[label] for r in rows]


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    A null text counts as empty; empty texts get the curve's value at no
    difference. Without both labels to learn from, every score is 0.5.
    """
    model = train(*labelled_sample(docs, labels))
    return docs.select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), quality_score(whole_text(), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
