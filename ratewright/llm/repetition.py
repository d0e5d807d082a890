"""Quality rules on repetition: how much of a text lies inside repeated passages.

Words are numbered, and windows of several lengths are hashed by adding up
mixed word numbers with fixed odd factors, for a whole batch of texts at once.
A word counts as repeated at a length if any window over it occurs twice or more
in the same text. A text fails if the characters of its repeated words, or of
its repeated lines, exceed a share of all its characters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.texts import in_slices, whole_text

BASE_WINDOW = 8
# Largest share of characters inside repeated windows, by window length in words,
# and inside repeated lines.
MAX_SHARES = {5: 0.30, 8: 0.25, 10: 0.20}
MAX_LINE_SHARE = 0.30

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
COLUMNS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "line_share": "double",
    **{f"share_{n}": "double" for n in MAX_SHARES},
}


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits (the finalizer of SplitMix64)."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated_words(words: np.ndarray, text_of: np.ndarray, n: int) -> np.ndarray:
    """Marks each word inside an ``n``-word window that its text holds twice or more.

    ``words`` are word numbers of all texts in order, ``text_of`` their text numbers.
    """
    count = len(words) - n + 1
    if count < 2:
        return np.zeros(len(words), dtype=bool)
    mixed, factor = _mix(words.astype(np.uint64)), 1
    window = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        window += mixed[i : i + count] * np.uint64(factor)
        factor = factor * 0xD6E8FEB86659FD93 % 2**64
    whole = np.flatnonzero(text_of[:count] == text_of[n - 1 :])
    keys = _mix(window[whole] ^ _mix(text_of[whole].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    starts = whole[twice]
    size = len(words) + 1
    return np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + n, minlength=size))[:-1] > 0


def _line_facts(text: str) -> tuple[int, int]:
    """Repeated lines that hold a word, and their characters."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    if len(lines) < 2:
        return 0, 0
    seen = set(lines)
    if len(seen) == len(lines):
        return 0, 0
    return len(lines) - len(seen), sum(map(len, lines)) - sum(map(len, seen))


def measure(texts: list[str]) -> pd.DataFrame:
    """One row of ``COLUMNS`` per text."""
    numbers: dict[bytes, int] = {}
    ids: list[int] = []
    counts = []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").split()
        counts.append(len(words))
        ids.extend([numbers.setdefault(w, len(numbers)) for w in words])
    lengths = np.array([len(w.decode("utf-8", "surrogatepass")) for w in numbers], dtype=np.int64)
    words, n_words = np.array(ids, dtype=np.int64), np.array(counts, dtype=np.int64)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    chars = np.array([len(t) - sum(map(t.count, SPACES)) for t in texts], dtype=np.int64)
    lines = [_line_facts(t) for t in texts]
    out = {
        "n_words": n_words,
        "word_chars": chars,
        "n_symbols": np.array([sum(map(t.count, SYMBOLS)) for t in texts], dtype=np.int64),
        "n_dup_lines": np.array([x[0] for x in lines], dtype=np.int64),
    }
    size = lengths[words] if len(words) else words
    total = np.maximum(np.bincount(text_of, weights=size, minlength=len(texts)), 1)
    for n in sorted({*MAX_SHARES, BASE_WINDOW}):
        covered = repeated_words(words, text_of, n)
        if n == BASE_WINDOW:
            out["n_repeat_words"] = np.bincount(text_of[covered], minlength=len(texts)).astype(np.int64)
        if n in MAX_SHARES:
            out[f"share_{n}"] = np.bincount(text_of[covered], weights=size[covered], minlength=len(texts)) / total
    out["line_share"] = np.array([x[1] / max(len(t), 1) for x, t in zip(lines, texts, strict=True)])
    return pd.DataFrame({c: out[c] for c in COLUMNS})


def repetition_facts(text: Column) -> Column:
    """A struct of ``COLUMNS`` for a text column without nulls."""

    @F.pandas_udf(", ".join(f"{c} {t}" for c, t in COLUMNS.items()))
    def facts(texts: pd.Series) -> pd.DataFrame:
        parts = [measure(list(texts.iloc[s])) for s in in_slices(texts)]
        return pd.concat(parts, ignore_index=True) if parts else measure([])

    return facts(text)


def quality_by_repetition(docs: DataFrame) -> DataFrame:
    """``doc_id``, the facts, ``base_failed`` and ``kept`` for every row of ``docs``.

    A null text counts as empty. Texts under 20 words, or with more than 30 % of
    their words in repeated 8-word windows, fail at once; of the others, those
    within every share of ``MAX_SHARES`` and ``MAX_LINE_SHARE`` are kept.
    """
    facts = docs.select("doc_id", repetition_facts(whole_text()).alias("f")).select("doc_id", "f.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    fine = F.col("line_share") <= MAX_LINE_SHARE
    for n, most in MAX_SHARES.items():
        fine = fine & (F.col(f"share_{n}") <= most)
    return facts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)
