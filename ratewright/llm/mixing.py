"""Mix sources to target weights, repeating none beyond a number of epochs.

Each source has a weight. Water-filling shares a word budget by weight: a
source whose share exceeds ``max_epochs`` times its size stops there, and the
excess goes to the others by weight until no source is above its limit.

A source is then taken in whole repetitions plus a seeded fraction of its
documents. The fraction is drawn by a hash of id and text, so reruns agree, and
is described by a few cut values per source. Documents are therefore never
moved or ranked as a whole, however many rows one source holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.texts import WORD, join_small, packed, whole_text
from ratewright.session import ensure_checkpoint_dir

# Draws are 62-bit; their top 12 bits split a source into slices for the running sums.
DRAW_BITS = 62
SLICE_SHIFT = DRAW_BITS - 12
DRAW_ROUNDS = 3


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def _draw(seed: int) -> Column:
    h = F.xxhash64(F.lit(seed), F.col("doc_id"), whole_text())
    return F.shiftrightunsigned(h, 64 - DRAW_BITS)


def water_fill(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source_key, source_size, weight`` (one row per source).

    With sources in order of limit per weight, the level when all before a
    source are clamped rises up to the first unclamped one and falls after it,
    so the final level is the largest of them.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    clamped = F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    free = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sources.withColumn("level_here", (budget - clamped) / free)
        .withColumn("level", F.max("level_here").over(everything))
        .withColumn("target", F.least(cap, F.col("level") * F.col("weight")))
        .drop("level_here", "level")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``source_key, source_size, target`` for rows of ``source_key, size``.

    ``weights`` go to the sources in code-point order (null last), repeating.
    """
    per_source = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source_key.name").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    return water_fill(per_source.withColumn("weight", weight), budget, max_epochs).select(
        "source_key", "source_size", "target"
    )


def _cuts(rows: DataFrame, rooms: DataFrame) -> DataFrame:
    """The largest draw per source up to which documents fit into its ``room``.

    Sizes are first summed per slice of draws; only the slice in which the room
    runs out is summed row by row.
    """
    sliced = rows.withColumn("slice", F.shiftright("draw", SLICE_SHIFT))
    per_slice = sliced.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size"))
    running = Window.partitionBy("source_key").orderBy("slice")
    edge = (
        per_slice.withColumn("upto", F.sum("slice_size").over(running))
        .join(rooms, "source_key")
        .where(F.col("upto") > F.col("room"))
        .groupBy("source_key")
        .agg(F.min(F.struct("slice", (F.col("upto") - F.col("slice_size")).alias("below"), "room")).alias("edge"))
    )
    in_slice = Window.partitionBy("source_key").orderBy("draw")
    first_out = (
        sliced.join(edge, "source_key")
        .where(F.col("slice") == F.col("edge.slice"))
        .withColumn("upto", F.col("edge.below") + F.sum("size").over(in_slice))
        .where(F.col("upto") > F.col("edge.room"))
        .groupBy("source_key")
        .agg(F.min("draw").alias("first_out"))
    )
    return rooms.join(first_out, "source_key", "left").select(
        "source_key", F.coalesce(F.col("first_out") - 1, F.lit(2**DRAW_BITS)).alias("cut")
    )


def mix_rates(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How to take each source: ``source_key, source_size, target, whole, rounds``.

    ``whole`` is the number of full repetitions. ``rounds`` lists the draws for
    the fraction left: a document is taken by the first round in which it is no
    larger than ``room`` and its draw is at most ``cut``. The first round fills
    the fraction up to the first document that no longer fits; further rounds
    among smaller documents make up what that one would have brought.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _measured(packed(docs, "doc_id", "source", "text"), seed).select("source_key", "size", "draw").checkpoint()
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = (
        source_targets(rows, weights, share, max_epochs)
        .withColumn("whole", F.floor(epochs))
        .withColumn("room", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
        .withColumn("rounds", F.array().cast("array<struct<room:bigint,cut:bigint>>"))
        .checkpoint()
    )
    for _ in range(DRAW_ROUNDS):
        left = (
            join_small(rows, rates.select("source_key", "room", "rounds"), "source_key")
            .where(~_drawn() & (F.col("size") <= F.col("room")) & (F.col("size") > 0))
            .select("source_key", "size", "draw")
        )
        cuts = _cuts(left, rates.select("source_key", "room"))
        taken = (
            join_small(left, cuts, "source_key")
            .where(F.col("draw") <= F.col("cut"))
            .groupBy("source_key")
            .agg(F.sum("size").alias("got"))
        )
        rates = (
            rates.join(cuts, "source_key")
            .join(taken, "source_key", "left")
            .withColumn("rounds", F.concat("rounds", F.array(F.struct("room", "cut"))))
            .withColumn("room", F.col("room") - F.coalesce("got", F.lit(0)))
            .drop("cut", "got")
            .checkpoint()
        )
    return rates.drop("room")


def with_times(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """``doc_id, document, size, source_size, target, times``: how often the mix takes each row of ``docs``.

    ``document`` holds the row's own columns.

    Null or empty texts have size 0, null sources form one source. Rows with
    the same id and text are taken alike. No rows give no rows.
    """
    times = F.col("whole") + (_drawn() & (F.col("size") > 0)).cast("long")
    rows = join_small(_measured(packed(docs, "doc_id", "source", "text"), seed), rates, "source_key")
    return rows.select("doc_id", "document", "size", "source_size", "target", times.alias("times"))


def mixed_documents(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns only."""
    taken = with_times(docs, mix_rates(docs, seed=seed, **settings), seed).where(F.col("times") > 0)
    copies = taken.select("document", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy"))
    return copies.select("document.*")


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "*",
        F.struct(F.col("source").alias("name")).alias("source_key"),
        word_count(whole_text()).alias("size"),
        _draw(seed).alias("draw"),
    )


def _drawn() -> Column:
    """Whether one of the draws so far took the row."""
    return F.exists("rounds", lambda r: (F.col("size") <= r["room"]) & (F.col("draw") <= r["cut"]))
