"""Near-duplicate documents by SimHash, searched with an index in Gray order.

A fingerprint has a bit set where more than half of a text's word shingles have
it set in their hash. Texts whose fingerprints differ in few bits are linked, and
linked texts form a group.

Finding the pairs: a fingerprint is cut into six parts. Two that differ in at
most four bits agree on two whole parts, so each is looked up once for each of
the fifteen pairs of parts. Among those that share two parts, an index is built
over the fingerprints in Gray order, where neighbours share most bits: a node
keeps the bits that all below it have in common. Two nodes are compared by these
bits alone, and if they already differ in too many, all their pairs are dropped
at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.groups import Links, label_groups, run_numbers, whole_runs
from ratewright.llm.texts import whole_text
from ratewright.session import ensure_checkpoint_dir

HASH_SEED = 42
PARTS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
MAX_SUPPORTED_BITS = len(PARTS) - 2
FANOUT = 4
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's ``shingle``-word runs, repeats included, with A-Z in lower case; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], stops[:-1]])
    n = max(len(words) - shingle + 1, 1)
    spans = map(slice, starts[:n].tolist(), (stops[-n:] - 1).tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, n, 65_536):
        bits = np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprints as signed 64-bit numbers; ``text`` holds no nulls."""

    @F.pandas_udf("long")
    def f(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).astype(np.int64))

    return f(text)


def gray_rank(value: Column) -> Column:
    """Place of a 64-bit number in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _lookup_keys(value: Column) -> Column:
    """One key for each pair of parts: the pair's number above the two parts' bits."""
    part = [F.shiftrightunsigned(value, at).bitwiseAND((1 << width) - 1) for at, width in PARTS]
    return F.array(
        *[
            F.lit(i << 22).bitwiseOR(F.shiftleft(part[a], 11)).bitwiseOR(part[b])
            for i, (a, b) in enumerate(combinations(range(len(PARTS)), 2))
        ]
    )


def _levels(bits: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The index, leaves first: per node the bits all below it have set, those any has set, and its first child.

    ``group`` numbers runs of rows that share a key; a node never spans two runs.
    """
    levels = [(bits, bits, np.arange(len(bits) + 1))]
    while len(group) > group[-1] + 1:
        first_of_group = np.searchsorted(group, group)
        starts = np.flatnonzero((np.arange(len(group)) - first_of_group) % FANOUT == 0)
        all_set, any_set, _ = levels[-1]
        node = np.bitwise_and.reduceat(all_set, starts), np.bitwise_or.reduceat(any_set, starts)
        levels.append((*node, np.append(starts, len(group))))
        group = group[starts]
    return levels


def link_similar(bits: np.ndarray, group: np.ndarray, max_bits: int) -> Links:
    """Link rows of the same group whose ``bits`` differ in at most ``max_bits`` places.

    Rows are sorted by group and Gray rank, and groups are numbered from 0.
    """
    links = Links(len(bits))
    levels = _levels(bits, group)
    roots = np.arange(len(levels[-1][0]))
    waiting = [(len(levels) - 1, roots, roots)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        if level == 0:
            links.add(a, b)
            continue
        first = levels[level][2]
        na, nb = first[a + 1] - first[a], first[b + 1] - first[b]
        count = na * nb
        pair = np.repeat(np.arange(len(a)), count)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        x, y = first[a][pair] + nth // nb[pair], first[b][pair] + nth % nb[pair]
        all_set, any_set, _ = levels[level - 1]
        # Bits on which the two nodes differ for certain: set in all of one, in none of the other.
        apart = (all_set[x] & ~any_set[y]) | (all_set[y] & ~any_set[x])
        near = (x <= y) & (np.bitwise_count(apart) <= max_bits)
        if level == 1:
            near &= x < y
        waiting.append((level - 1, x[near], y[near]))
    return links


def similar_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``src, dst`` links that join all similar rows of ``fingerprint, doc_id`` (both distinct)."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "key"):
            bits, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["doc_id"].to_numpy()
            if len(rows) > 1:
                member, leader = link_similar(bits, run_numbers(rows["key"].to_numpy()), max_bits).stars()
                yield pd.DataFrame({"src": ids[member], "dst": ids[leader]})

    looked_up = prints.select("fingerprint", "doc_id", F.explode(_lookup_keys(F.col("fingerprint"))).alias("key"))
    return (
        looked_up.repartition("key")
        .withColumn("rank", gray_rank(F.col("fingerprint")).bitwiseXOR(F.lit(-(2**63))))
        .sortWithinPartitions("key", "rank")
        .mapInPandas(search, "src long, dst long")
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the row's group, its own if it
    has no near-duplicate. Null and empty texts have fingerprint 0 and are linked
    like any other. Equal fingerprints are searched once, however many rows share
    them.
    """
    if not 0 <= max_bits <= MAX_SUPPORTED_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_SUPPORTED_BITS}")
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), fingerprints(whole_text(), shingle).alias("fingerprint")
    ).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    groups = label_groups(distinct.select("doc_id"), similar_links(distinct, max_bits))
    named = distinct.join(groups, "doc_id", "left").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
