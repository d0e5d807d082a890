"""Groups of linked rows: inside one task, and across the whole table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.operators.graph import connected_components


class Links:
    """Merges rows ``0..n-1`` of one task into groups, keeping one number per row and no pairs."""

    def __init__(self, n: int):
        self.group = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link ``a[i]`` with ``b[i]`` for every i."""
        group = self.group
        while len(a):
            x, y = group[a], group[b]
            differ = x != y
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
            while (group != group[group]).any():
                group[:] = group[group]

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Every row that is not the first of its group, and that first row."""
        member = np.flatnonzero(self.group != np.arange(len(self.group)))
        return member, self.group[member]


def label_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id, component_id`` for the ids in ``nodes``: the smallest id reachable over ``src, dst``."""
    found = connected_components(nodes.select(F.col("doc_id").alias("id")).distinct(), links)
    return found.select(F.col("id").alias("doc_id"), F.col("component").alias("component_id"))


def whole_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``key``, cut so that rows with the same key always come together."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch[key].to_numpy() == batch[key].iloc[-1]
        if kept and kept[-1][key].iloc[-1] == batch[key].iloc[-1] and last.all():
            kept.append(batch)
            continue
        yield pd.concat([*kept, batch[~last]], ignore_index=True)
        kept = [batch[last]]
    if kept:
        yield pd.concat(kept, ignore_index=True)


def run_numbers(keys: np.ndarray) -> np.ndarray:
    """0 for the first run of equal keys, 1 for the next, and so on."""
    return np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
