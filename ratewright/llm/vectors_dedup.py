"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors again and again by a random direction, half to each
side. Vectors close to a split go to both sides, so that near-duplicates rarely
part; over several trees, each with other directions, a pair is all but certain
to share a leaf. Vectors are compared within leaves only, in double precision,
and the links found are merged into groups.

Where to split is taken from a bounded sample, the same tree for every label. All
vectors go through the trees. A pair that meets in several leaves is counted in
the first of them, so links are counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.groups import Links, label_groups
from ratewright.session import ensure_checkpoint_dir

TREES = 5
LEAF_ROWS = 2000
SAMPLE_ROWS = 50_000
BLOCK_ROWS = 1024


def grow_forest(sample: np.ndarray, depth: int, trees: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per tree the directions of its inner nodes and where they split, the root first.

    The children of node i are 2i+1 and 2i+2.
    """
    rng = np.random.default_rng(seed)
    forest = []
    for _ in range(trees):
        directions = rng.normal(size=(2**depth - 1, sample.shape[1]))
        directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
        splits = np.zeros(len(directions))
        rows = [np.arange(len(sample))]
        for node in range(len(directions)):
            here = rows[node]
            along = sample[here] @ directions[node]
            splits[node] = np.median(along) if len(here) else 0.0
            rows += [here[along < splits[node]], here[along >= splits[node]]]
        forest.append((directions, splits))
    return forest


def leaves_of(vectors: np.ndarray, forest: list, depth: int, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and leaf numbers: every leaf that each vector falls into, over all trees."""
    rows, leaves = [], []
    for tree, (directions, splits) in enumerate(forest):
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for _ in range(depth):
            side = np.einsum("ij,ij->i", vectors[row], directions[node]) - splits[node]
            left, right = side < margin, side >= -margin
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
        rows.append(row)
        leaves.append(node + tree * 2 ** (depth + 1))
    return np.concatenate(rows), np.concatenate(leaves)


def _compare(leaf: int, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, met: list, least: float) -> pd.DataFrame:
    """Links within one leaf: per vector the linked rows first met here, and the first of its group."""
    width = max(map(len, met))
    shared = np.full((len(ids), width), -1, dtype=np.int64)
    for i, x in enumerate(met):
        shared[i, : len(x)] = x
    # Only leaves before this one matter, and those of no other vector never match.
    shared[shared >= leaf] = -1
    found, n_links = Links(len(ids)), np.zeros(len(ids), dtype=np.int64)
    for i in range(0, len(ids), BLOCK_ROWS):
        for j in range(i, len(ids), BLOCK_ROWS):
            near = vectors[i : i + BLOCK_ROWS] @ vectors[j : j + BLOCK_ROWS].T >= least
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            a, b = a + i, b + j
            before = np.zeros(len(a), dtype=bool)
            for k in range(width):
                before |= ((shared[a, k, None] == shared[b]) & (shared[b] >= 0)).any(axis=1)
            a, b = a[~before], b[~before]
            found.add(a, b)
            n_links += np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
            n_links += np.bincount(b, weights=copies[a], minlength=len(ids)).astype(np.int64)
    return pd.DataFrame({"vec_id": ids, "n_links": n_links, "leader": ids[found.group]})


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 5
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors of the same label are linked if their cosine is at least
    ``threshold``. ``n_links`` are the vectors linked directly,
    ``component_id`` the smallest ``vec_id`` reachable over links, and the row with
    that id is ``kept``. Null vectors or labels, zero vectors and those with null
    or non-finite components link with nothing. Equal vectors are compared once.
    Different vectors that share an id count and link each for itself.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("label").isNotNull() & fine & F.exists("embedding", lambda x: x != 0))
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    # Ids may repeat, so each distinct vector goes by a number of its own.
    distinct = distinct.withColumns({"width": F.size("embedding"), "vec_id": F.monotonically_increasing_id()}).checkpoint()
    compared = _compare_in_leaves(distinct, threshold, trees, leaf_rows, seed).checkpoint()
    links = compared.where("vec_id <> leader").select(F.col("vec_id").alias("src"), F.col("leader").alias("dst"))
    groups = label_groups(distinct.select(F.col("vec_id").alias("doc_id")), links).withColumnRenamed("doc_id", "vec_id")
    counted = compared.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    members = distinct.join(counted, "vec_id").join(groups.withColumnRenamed("component_id", "group"), "vec_id").checkpoint()
    smallest = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "group").select(
        "label", "embedding", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    out = rows.join(named, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _unit(embeddings: pd.Series) -> np.ndarray:
    """Rows scaled to length 1; first by the largest component, so that squares neither vanish nor overflow."""
    x = np.stack(embeddings.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare_in_leaves(distinct: DataFrame, threshold: float, trees: int, leaf_rows: int, seed: int) -> DataFrame:
    """``vec_id, n_links, leader`` for each vector in each of its leaves."""
    largest = distinct.groupBy("label", "width").count().agg(F.max("count")).first()[0] or 0
    sample = distinct.select("width", "embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    deepest = max(int(np.log2(SAMPLE_ROWS / 16)), 0)
    depth = min(int(np.ceil(np.log2(max(largest / leaf_rows, 1)))), deepest)
    forests = {w: grow_forest(_unit(x["embedding"]), depth, trees, seed) for w, x in sample.groupby("width")}
    chord = np.sqrt(2 * (1 - threshold))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                vectors = _unit(part["embedding"])
                # Two linked vectors lie about this far apart along a random direction.
                margin = chord / np.sqrt(width)
                forest = forests.get(width)
                if forest is None:
                    row, leaf = np.arange(len(part)), np.zeros(len(part), dtype=np.int64)
                else:
                    row, leaf = leaves_of(vectors, forest, depth, margin)
                met = pd.Series(leaf).groupby(row).agg(list)
                out = part[["label", "width", "vec_id", "copies"]].iloc[row].reset_index(drop=True)
                data = [v.tobytes() for v in vectors]
                yield out.assign(leaf=leaf, vector=[data[r] for r in row], met=met.loc[row].to_list())

    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("vec_id")
        vectors = np.frombuffer(b"".join(leaf["vector"]), np.float64).reshape(len(leaf), -1)
        ids, copies = leaf["vec_id"].to_numpy(), leaf["copies"].to_numpy()
        return _compare(int(leaf["leaf"].iloc[0]), ids, copies, vectors, leaf["met"].to_list(), threshold)

    label = distinct.schema["label"].dataType.simpleString()
    routed = distinct.mapInPandas(
        route, f"label {label}, width int, vec_id long, copies long, leaf long, vector binary, met array<long>"
    )
    return routed.groupBy("label", "width", "leaf").applyInPandas(compare, "vec_id long, n_links long, leader long")
