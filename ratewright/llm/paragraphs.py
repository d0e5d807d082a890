"""Paragraphs that repeat across documents, exactly or nearly.

Every paragraph (a line of a text) gets MinHash values of its word shingles, cut
into bands. The number of rows per band and of bands is tuned so that paragraphs
at the wanted similarity share a band with near certainty. Paragraphs that do are
compared by the exact Jaccard similarity of their shingles, linked ones form
groups, and of each group all but the first paragraph can be removed.

Equal paragraphs are handled as one. Texts are read twice and never shuffled
except for those that hold a paragraph to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.groups import Links, label_groups, run_numbers, whole_runs
from ratewright.llm.texts import join_small, whole_text
from ratewright.session import ensure_checkpoint_dir

# Shorter lines repeat by chance or as headings and greetings in texts that are otherwise their own.
MIN_WORDS = 15


def tune_bands(similarity: float, recall: float = 0.999, most_hashes: int = 64) -> tuple[int, int]:
    """Bands and rows per band: the most rows, thus fewest chance meetings, that reach ``recall`` at ``similarity``."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        share = similarity**rows
        bands = 1 if share >= 1 else int(np.ceil(np.log(1 - recall) / np.log(1 - share)))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def shingle_hashes(line: str, size: int) -> np.ndarray:
    """Hashes of the different ``size``-word runs, A-Z in lower case; the whole line if it is shorter."""
    words = line.encode("utf-8", "surrogatepass").lower().split()
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    n = max(len(words) - size + 1, 1)
    spans = map(slice, (np.concatenate([[0], stops])[:n]).tolist(), (stops[-n:] - 1).tolist())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, map(joined.__getitem__, spans)), np.uint64, n)


def band_keys(hashes: np.ndarray, ends: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per line and band, from the least of differently mixed hashes. ``ends`` are where lines end in ``hashes``."""
    rng = np.random.default_rng(11)
    starts = np.concatenate([[0], ends[:-1]])
    keys = np.zeros((len(ends), bands), dtype=np.uint64)
    for band in range(bands):
        for _ in range(rows):
            factor, plus = rng.integers(1, 1 << 63, 2, dtype=np.uint64)
            mixed = hashes * (factor | np.uint64(1)) + plus
            mixed ^= mixed >> np.uint64(32)
            least = np.minimum.reduceat(mixed * np.uint64(0x9E3779B97F4A7C15), starts)
            keys[:, band] = (keys[:, band] ^ least) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(band)
            keys[:, band] ^= keys[:, band] >> np.uint64(29)
    return keys


def _lines(batch: pd.DataFrame, min_words: int) -> Iterator[tuple[int, int, str, int]]:
    """Document, number, text and words of every line with ``min_words`` words or more."""
    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
        for number, line in enumerate(text.split("\n")):
            words = len(line.encode("utf-8", "surrogatepass").split())
            if words >= min_words:
                yield doc_id, number, line, words


def _line_key(line: str) -> int:
    """The line by its words, A-Z in lower case: lines that differ in spaces or case alone are equal."""
    words = line.encode("utf-8", "surrogatepass").lower().split()
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


def _paragraphs(docs: DataFrame, min_words: int, shingle: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, line, n_words, key, bands`` of every long enough line."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                found = list(_lines(batch.iloc[start : start + 1000], min_words))
                if found:
                    hashes = [shingle_hashes(x[2], shingle) for x in found]
                    keys = band_keys(np.concatenate(hashes), np.cumsum([len(h) for h in hashes]), bands, rows)
                    yield pd.DataFrame(
                        {
                            "doc_id": [x[0] for x in found],
                            "line": [x[1] for x in found],
                            "n_words": [x[3] for x in found],
                            "key": [_line_key(x[2]) for x in found],
                            "bands": list(keys.view(np.int64)),
                        }
                    )

    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return texts.mapInPandas(run, "doc_id long, line int, n_words int, key long, bands array<long>")


def _meetings(distinct: DataFrame) -> DataFrame:
    """``meeting, key``: sets of different paragraphs that share a band, each set once."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "band"):
            if len(rows):
                number = run_numbers(rows["band"].to_numpy())
                mixed = rows["key"].to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(31)
                starts = np.flatnonzero(np.diff(number, prepend=-1))
                members = np.add.reduceat(mixed * mixed, starts).view(np.int64)
                together = np.bincount(number)[number] > 1
                yield pd.DataFrame({"meeting": members[number][together], "key": rows["key"].to_numpy()[together]})

    banded = distinct.select("key", F.explode("bands").alias("band"))
    return banded.repartition("band").sortWithinPartitions("band").mapInPandas(run, "meeting long, key long").distinct()


def _shingles(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``key, shingles`` of the paragraphs in ``wanted`` (``key, doc_id, line``), read from their texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, lines in zip(batch["text"], batch["lines"], strict=True):
                split = text.split("\n")
                for x in lines:
                    # Rows that share an id may have other texts: take the line only where it is the one meant.
                    if x["line"] < len(split) and _line_key(split[x["line"]]) == x["key"]:
                        out.append((x["key"], np.unique(shingle_hashes(split[x["line"]], shingle)).tobytes()))
            yield pd.DataFrame(out, columns=["key", "shingles"])

    of_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("line", "key")).alias("lines"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return join_small(texts, of_doc, "doc_id").mapInPandas(run, "key long, shingles binary").dropDuplicates(["key"])


def link_by_jaccard(sets: list[np.ndarray], similarity: float) -> Links:
    """Link sets whose Jaccard similarity is ``similarity`` or more.

    Each set is compared with those not yet reached, starting from the ones just
    reached, so a group of copies costs little more than one comparison each.
    """
    links, sizes = Links(len(sets)), np.array([len(s) for s in sets])
    left = np.arange(len(sets))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            flat = np.concatenate([sets[i] for i in left])
            starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
            common = np.add.reduceat(np.isin(flat, sets[one]), starts, dtype=np.int64)
            near = common >= similarity * (sizes[left] + sizes[one] - common) - 1e-9
            links.add(np.full(near.sum(), one), left[near])
            reached.extend(left[near])
            left = left[~near]
    return links


def _near_links(met: DataFrame, similarity: float) -> DataFrame:
    """``src, dst`` over paragraph keys, verified within each set that shared a band."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "meeting"):
            keys = rows["key"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
            cuts = np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1 if len(rows) else []
            out = []
            for place in np.split(np.arange(len(rows)), cuts):
                member, leader = link_by_jaccard([sets[i] for i in place], similarity).stars()
                out.append(pd.DataFrame({"src": keys[place[member]], "dst": keys[place[leader]]}))
            yield pd.concat(out)

    return met.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(run, "src long, dst long")


def repeated_paragraphs(
    docs: DataFrame, similarity: float = 0.8, shingle: int = 5, min_words: int = MIN_WORDS
) -> DataFrame:
    """Paragraphs to remove: ``doc_id, line, n_words, kept_doc_id, kept_line, exact``.

    One row for every paragraph that repeats one of an earlier document (by
    ``doc_id``, then line), with the one that stays. ``exact`` tells whether the
    words are the same. Lines under ``min_words`` words are left alone, as are
    null and empty texts and rows without ``doc_id``. A paragraph that repeats
    within its own document counts as well.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bands, rows = tune_bands(similarity)
    found = _paragraphs(docs, min_words, shingle, bands, rows).checkpoint()
    distinct = found.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.min("bands").alias("bands"))
    distinct = distinct.checkpoint()
    meetings = _meetings(distinct).checkpoint()
    wanted = meetings.select("key").distinct().join(distinct, "key").select("key", "first.doc_id", "first.line")
    links = _near_links(meetings.join(_shingles(docs, wanted, shingle), "key"), similarity).distinct().checkpoint()
    ends = links.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    groups = label_groups(ends, links).select(F.col("doc_id").alias("key"), F.col("component_id").alias("group"))
    named = distinct.select("key", "first").join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    kept = named.groupBy("group").agg(F.min(F.struct("first.doc_id", "first.line", "key")).alias("kept"))
    leaders = named.join(kept, "group").select("key", "kept")
    return (
        found.select("doc_id", "line", "n_words", "key")
        .join(leaders, "key")
        .where((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("line") != F.col("kept.line")))
        .select(
            "doc_id",
            "line",
            "n_words",
            F.col("kept.doc_id").alias("kept_doc_id"),
            F.col("kept.line").alias("kept_line"),
            (F.col("key") == F.col("kept.key")).alias("exact"),
        )
    )
