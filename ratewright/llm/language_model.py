"""Score texts with a hidden Markov language model learned from the corpus.

Hidden states emit word classes: a word's class is a hash of its last four
bytes, so short function words have classes of their own and long words are
grouped by ending. Within its class a word is drawn by how often the corpus holds
it. The probability of a text is therefore the exact likelihood of its classes,
by the scaled forward recursion, times the share of each word in its class. Both
parts, and with them the model, cover every word of the corpus however large its
vocabulary grows, while the states' parameters keep a fixed size.

States are learned by Baum-Welch. Each pass runs forward and backward over all
texts to learn from, adds up expected counts per task and then across tasks, and
re-estimates the states from the sums.

For words, texts are packed into blocks that list each different word once. What
is looked up in the corpus counts is then a block's vocabulary, not every word of
every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.texts import in_slices, whole_text
from ratewright.session import ensure_checkpoint_dir

STATES = 8
CLASSES = 1 << 14
END_CLASS = CLASSES
PASSES = 3
SMOOTHING = 0.1
# Words handled at once by the recursions; bounds a task's memory.
WORDS_AT_ONCE = 500_000

# No word holds white space, so this stands for the end of a text in word lists.
END = " "


class States(NamedTuple):
    """Probabilities of the first state, of the next state by state, and of classes by class and state."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def word_classes(words: list[bytes]) -> np.ndarray:
    """Class of each word, from its last four bytes."""
    tails = np.frombuffer(b"".join([w[-4:].rjust(4, b"\0") for w in words]), "<u4").astype(np.uint64)
    return ((tails * np.uint64(0x9E3779B1) >> np.uint64(11)) % np.uint64(CLASSES)).astype(np.int64)


def initial_states(class_counts: np.ndarray, n_states: int = STATES, seed: int = 7) -> States:
    """States that mostly stay, each with its own seeded leaning among the classes."""
    rng = np.random.default_rng(seed)
    lean = np.exp(rng.normal(0.0, 1.0, (len(class_counts), n_states)))
    emit = (class_counts[:, None] + SMOOTHING) * lean
    move = np.full((n_states, n_states), 0.1 / max(n_states - 1, 1))
    np.fill_diagonal(move, 0.9 if n_states > 1 else 1.0)
    return States(np.full(n_states, 1 / n_states), move, emit / emit.sum(axis=0))


def _batches(ends: np.ndarray) -> Iterator[np.ndarray]:
    """Text numbers, longest first, in groups of about ``WORDS_AT_ONCE`` words."""
    sizes = np.diff(ends, prepend=0)
    order = np.argsort(-sizes, kind="stable")
    group = np.cumsum(sizes[order]) // WORDS_AT_ONCE
    return iter(np.split(order, np.flatnonzero(np.diff(group)) + 1)) if len(order) else iter(())


def _steps(ends: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each text, and how many texts have a word at each step (texts are longest first)."""
    sizes = np.diff(ends, prepend=0)[texts]
    alive = len(texts) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
    return ends[texts] - sizes, alive


def log10_likelihood(classes: np.ndarray, ends: np.ndarray, states: States) -> np.ndarray:
    """log10 probability of each text's classes. ``ends`` are where texts end in ``classes``; none is empty."""
    out = np.zeros(len(ends))
    for texts in _batches(ends):
        starts, alive = _steps(ends, texts)
        logs = np.zeros(len(texts))
        a = np.broadcast_to(states.first, (len(texts), len(states.first)))
        for t, n in enumerate(alive):
            a = a[:n] * states.emit[classes[starts[:n] + t]]
            scale = a.sum(axis=1)
            logs[:n] += np.log10(scale)
            a = (a / scale[:, None]) @ states.move
        out[texts] = logs
    return out


def expected_counts(classes: np.ndarray, ends: np.ndarray, states: States) -> States:
    """Baum-Welch counts of first states, moves and emissions, summed over the texts."""
    first, move, emit = (np.zeros_like(x) for x in states)
    table = states.emit.astype(np.float32)
    moves = states.move.astype(np.float32)
    for texts in _batches(ends):
        starts, alive = _steps(ends, texts)
        at = [starts[:n] + t for t, n in enumerate(alive)]
        seen = classes[np.concatenate(at)]
        stops = np.cumsum(alive)
        likely = table[seen]
        forward = np.empty_like(likely)
        a = np.broadcast_to(states.first.astype(np.float32), (len(texts), len(states.first)))
        for n, stop in zip(alive, stops, strict=True):
            a = a[:n] * likely[stop - n : stop]
            a /= a.sum(axis=1, keepdims=True)
            forward[stop - n : stop] = a
            a = a @ moves
        after = np.ones((len(texts), len(states.first)), dtype=np.float32)
        for t in range(len(alive) - 1, -1, -1):
            n, stop = alive[t], stops[t]
            here = forward[stop - n : stop]
            both = here * after[:n]
            both /= both.sum(axis=1, keepdims=True)
            if t:
                # What follows from the step before: emission here times all that comes later.
                later = likely[stop - n : stop] * after[:n]
                before = forward[stops[t - 1] - alive[t - 1] : stops[t - 1]][:n]
                back = later @ moves.T
                total = (before * back).sum(axis=1, keepdims=True)
                move += (before / total).T @ later * moves
                after[:n] = back / back.sum(axis=1, keepdims=True)
            else:
                first += both.sum(axis=0)
            forward[stop - n : stop] = both
        for k in range(emit.shape[1]):
            emit[:, k] += np.bincount(seen, weights=forward[:, k], minlength=len(emit))
    return States(first, move, emit)


def estimated(counts: States, class_counts: np.ndarray) -> States:
    """States from expected counts, smoothed so that nothing is impossible."""
    prior = (class_counts + SMOOTHING) / (class_counts + SMOOTHING).sum()
    emit = counts.emit + 50 * prior[:, None]
    move, first = counts.move + SMOOTHING, counts.first + SMOOTHING
    return States(first / first.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


BLOCK_SCHEMA = (
    "block long, doc_ids binary, learn binary, ends binary, sequence binary, "
    "classes binary, words array<string>, counts array<long>"
)


def _pack(block: int, batch: pd.DataFrame) -> pd.DataFrame:
    """One row for a batch of texts: its different words, and each text as places in that list."""
    numbers: dict[bytes | None, int] = {None: 0}
    parts, counts = [], []
    for run in in_slices(batch["text"]):
        places: list[int] = []
        for text in batch["text"].iloc[run]:
            words = text.encode("utf-8", "surrogatepass").lower().split()
            places += [numbers.setdefault(w, len(numbers)) for w in words]
            places.append(0)
            counts.append(len(words) + 1)
        parts.append(np.array(places, dtype="<u4"))
    sequence, sizes = np.concatenate(parts), np.array(counts)
    words = list(numbers)[1:]
    learn = batch["learn"].to_numpy(dtype=bool)
    return pd.DataFrame(
        {
            "block": [block],
            "doc_ids": [batch["doc_id"].to_numpy(dtype="<i8").tobytes()],
            "learn": [learn.tobytes()],
            "ends": [np.cumsum(sizes).astype("<i8").tobytes()],
            "sequence": [sequence.tobytes()],
            "classes": [np.append(END_CLASS, word_classes(words)).astype("<i4").tobytes()],
            "words": [[END, *(w.decode("utf-8", "surrogatepass") for w in words)]],
            "counts": [np.bincount(sequence[np.repeat(learn, sizes)], minlength=len(numbers))],
        }
    )


def packed_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Blocks of texts, each written once to the shared folder and read by every later pass."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        for i, batch in enumerate(batches):
            if len(batch):
                yield _pack((task << 32) + i, batch)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"), learn.alias("learn"))
    return rows.where(F.col("doc_id").isNotNull()).mapInPandas(pack, BLOCK_SCHEMA).checkpoint()


def _read(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word places, text ends and the texts to learn from, of one block."""
    return np.frombuffer(row.sequence, "<u4"), np.frombuffer(row.ends, "<i8"), np.frombuffer(row.learn, dtype=bool)


def train_states(blocks: DataFrame, class_counts: np.ndarray, passes: int = PASSES) -> States:
    """Baum-Welch over all texts to learn from.

    Every task adds up its own counts, one row per class; Spark adds up the
    tasks. What reaches the driver is one row per class, whatever the input.
    """
    states = initial_states(class_counts)
    names = [f"s{k}" for k in range(STATES)]
    rows = len(class_counts)

    for _ in range(passes):
        now = states

        def count(batches: Iterator[pd.DataFrame], now: States = now) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                for row in batch.itertuples():
                    sequence, ends, learn = _read(row)
                    if learn.any():
                        sizes = np.diff(ends, prepend=0)
                        classes = np.frombuffer(row.classes, "<i4")[sequence[np.repeat(learn, sizes)]]
                        found = expected_counts(classes, np.cumsum(sizes[learn]), now)
                        total = found if total is None else States(*(a + b for a, b in zip(total, found, strict=True)))
            if total is not None:
                table = np.vstack([total.emit, total.move, total.first])
                yield pd.DataFrame(table, columns=names).assign(at=np.arange(len(table)))

        read = blocks.select("classes", "sequence", "ends", "learn")
        counted = read.mapInPandas(count, ", ".join(f"{n} double" for n in names) + ", at long")
        summed = counted.groupBy("at").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        table = np.zeros((rows + STATES + 1, STATES))
        table[summed["at"]] = summed[names]
        states = estimated(States(table[-1], table[rows:-1], table[:rows]), class_counts)
    return states


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text; learn from those where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. A text's tokens are its words, A-Z in lower case, and one end; a null
    text has the end alone. ``n_known`` are tokens that the learned texts hold.
    Scores are log10 probabilities: ``base_score`` by word counts alone,
    ``score`` by the hidden Markov model. Rows without ``doc_id`` are left out.
    With nothing to learn from, all tokens are unknown and equally likely.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    blocks = packed_texts(docs, ~held_out)
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select(
        "block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n")
    )
    corpus = listed.where("n > 0").groupBy("word").agg(F.sum("n").alias("total")).checkpoint()
    class_counts, class_words = _class_sizes(corpus)
    n, v = int(class_counts.sum()), int(class_words.sum())
    states = train_states(blocks, class_counts)
    known = (
        listed.select("block", "place", "word")
        .join(corpus, "word")
        .groupBy("block")
        .agg(F.collect_list("place").alias("places"), F.collect_list("total").alias("totals"))
    )
    class_share = np.log10(class_counts + 0.1 * (class_words + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sequence, ends, learn = _read(row)
                of_word = np.frombuffer(row.classes, "<i4")
                total = np.zeros(len(of_word))
                if row.places is not None:
                    total[row.places] = row.totals
                starts = np.concatenate([[0], ends[:-1]])

                def add_up(per_word: np.ndarray, sequence=sequence, starts=starts) -> np.ndarray:
                    return np.add.reduceat(per_word[sequence], starts)

                counts = add_up(np.log10(total + 0.1))
                sizes = ends - starts
                yield pd.DataFrame(
                    {
                        "doc_id": np.frombuffer(row.doc_ids, "<i8"),
                        "held_out": ~learn,
                        "n_tokens": sizes,
                        "n_known": add_up((total > 0).astype(np.int64)),
                        "train_tokens": n,
                        "base_score": counts - sizes * np.log10(n + 0.1 * (v + 1)),
                        "score": log10_likelihood(of_word[sequence], ends, states)
                        + counts
                        - add_up(class_share[of_word]),
                    }
                )

    return blocks.drop("words", "counts").join(known, "block", "left").mapInPandas(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def _class_sizes(corpus: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and different words of each class in the learned texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, words = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
        for batch in batches:
            of_word = np.array([], dtype=np.int64)
            if len(batch):
                of_word = word_classes([w.encode("utf-8", "surrogatepass") for w in batch["word"]])
                of_word[(batch["word"] == END).to_numpy()] = END_CLASS
            tokens += np.bincount(of_word, weights=batch["total"], minlength=CLASSES + 1)
            words += np.bincount(of_word, minlength=CLASSES + 1)
        at = np.flatnonzero(words)
        yield pd.DataFrame({"class": at, "tokens": tokens[at], "words": words[at]})

    sums = (
        corpus.mapInPandas(count, "class long, tokens double, words double")
        .groupBy("class")
        .agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words"))
        .toPandas()
    )
    out = np.zeros((2, CLASSES + 1))
    out[:, sums["class"]] = sums[["tokens", "words"]].to_numpy().T
    return out[0], out[1]
