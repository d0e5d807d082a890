"""Toxicity classifier that does not hold the mention of a group against a text.

A text is described by which words it has, and which beginnings of words. The
features that tell labelled texts apart best go into a logistic model. Where toxic
texts often name a group, such a model learns to distrust the name itself. So every
labelled text that names a group is read a second time with the names exchanged for
others of their kind, and the fit is penalised for every change in score that this
makes.

The model is learned from a bounded sample, up to ``quality.MAX_SAMPLES`` texts of
each label; all texts are scored as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.quality import labelled_sample
from ratewright.llm.texts import fold_of, whole_text

LETTERS = re.compile(r"[^\W\d_]+")
# Lengths of the beginnings of words that count beside whole words.
STEMS = (4, 5, 6)
MAX_FEATURES = 1000
# Texts of the sample that must have a feature.
LEAST_TEXTS = 4
PENALTY = 10.0
# Words whose features a task remembers before it starts anew. This bounds memory and does not change results.
MAX_KNOWN = 300_000

# Names of groups of people; each is exchanged for the next in its line.
GROUPS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)


class ToxicityModel(NamedTuple):
    """Weight of each feature, and the offset."""

    weights: dict[str, float]
    offset: float


def exchanged(words: set[str], groups: tuple[tuple[str, ...], ...] = GROUPS) -> set[str]:
    """The words with every group name replaced by the next of its kind."""
    following = {name: line[(i + 1) % len(line)] for line in groups for i, name in enumerate(line)}
    return {following.get(w, w) for w in words}


def words_of(text: str) -> set[str]:
    return {m.group() for m in LETTERS.finditer(text.lower())}


def features_of(words: set[str]) -> set[str]:
    """Whole words, and their beginnings followed by a dash."""
    return words | {w[:n] + "-" for w in words for n in STEMS if len(w) > n}


def _telling_features(texts: list[str], toxic: np.ndarray, most: int) -> list[str]:
    """The features whose presence differs most between the labels, by the signed root of chi-square."""
    counts = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        counts[int(label)].update(features_of(words_of(text)))
    names = sorted(f for f in counts[0].keys() | counts[1].keys() if counts[0][f] + counts[1][f] >= LEAST_TEXTS)
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    have = np.array([[counts[0][f], counts[1][f]] for f in names]).reshape(-1, 2)
    share = have.sum(axis=1) / n.sum()
    apart = have[:, 1] / n[1] - have[:, 0] / n[0]
    strength = np.abs(apart) / np.sqrt(np.maximum(share * (1 - share), 1e-9))
    return [names[i] for i in np.argsort(-strength, kind="stable")[:most]]


def _presence(texts: list[str], names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row per text and a column per feature, with a last column of ones; and what exchanging names changes in it."""
    place = {f: i for i, f in enumerate(names)}

    def row(words: set[str]) -> np.ndarray:
        x = np.zeros(len(names) + 1, dtype=np.float32)
        x[[place[f] for f in features_of(words) & place.keys()]] = 1
        x[-1] = 1
        return x

    x, change = np.zeros((len(texts), len(names) + 1), dtype=np.float32), []
    for i, text in enumerate(texts):
        words = words_of(text)
        x[i], others = row(words), exchanged(words)
        if others != words:
            change.append(x[i] - row(others))
    return x, np.array(change, dtype=np.float32).reshape(-1, x.shape[1])


def train(
    texts: list[str],
    labels: list[int],
    toxic_share: float | None = None,
    penalty: float = PENALTY,
    pull: float = 0.01,
    most: int = MAX_FEATURES,
    steps: int = 30,
) -> ToxicityModel | None:
    """A model from labelled texts (1 toxic), or None without texts of both labels.

    ``toxic_share`` is how many of all texts are toxic, where the sample has more.
    ``penalty`` weighs the squared score changes between texts and their exchanged
    versions, ``pull`` draws all weights towards 0. The fit is Newton's method on a
    convex function, so it has one solution.
    """
    y = np.array(labels, dtype=np.float64)
    if len(np.unique(y)) < 2:
        return None
    names = _telling_features(texts, y, most)
    x, change = _presence(texts, names)
    share = y.mean() if toxic_share is None else toxic_share
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    held = np.full(x.shape[1], pull)
    held[-1] = 1e-6
    fixed = np.diag(held) + penalty * (change.T @ change).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -30, 30).astype(np.float64)))
        root = np.sqrt(weight * p * (1 - p)).astype(np.float32)
        slope = x.T @ (weight * (p - y)).astype(np.float32) + fixed @ w
        curved = x * root[:, None]
        step = np.linalg.solve(curved.T @ curved + fixed, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return ToxicityModel({f: float(v) for f, v in zip(names, w, strict=False)}, float(w[-1]))


class Scorer:
    """Scores texts with one model, remembering which features each word has."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known: dict[str, list[str]] = {}

    def __call__(self, text: str) -> float:
        weights, known, found = self.model.weights, self.known, set()
        for word in words_of(text):
            features = known.get(word)
            if features is None:
                if len(known) >= MAX_KNOWN:
                    known.clear()
                features = known[word] = [f for f in features_of({word}) if f in weights]
            found.update(features)
        z = self.model.offset + sum(weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Probability that a text is toxic; 0 without a model. ``text`` holds no nulls."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield pd.Series([scorer(t) for t in texts], dtype="float64")

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, folds: int = 5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Learns from the labelled documents outside fold 0. A null text counts as
    empty; texts without any known feature get the score of the offset. Repeated
    rows get the same score. Without texts of both labels every score is 0.
    """
    texts, toxic = labelled_sample(docs, labels, folds, "toxic")
    known = labels.where((fold_of("doc_id", folds) != 0) & F.col("toxic").isin(0, 1))
    model = train(texts, toxic, known.agg(F.avg("toxic")).first()[0])
    return docs.select(
        "doc_id", (fold_of("doc_id", folds) == 0).alias("held_out"), toxicity_score(whole_text(), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
