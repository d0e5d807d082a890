"""The openings that conversations share, as a tree.

A node stands for a sequence of first turns; every conversation that begins so is a
member. Training on a node's turns once for all its members saves their tokens in
all the others, which the tree adds up.

Turns stand in columns by position, eight to a row, and one ``ROLLUP`` over these
columns aggregates all openings together. A longer conversation goes on in further
rows, keyed by a fingerprint of all turns before: the node that the last row ended
at. A node's subtree is summed up without walking it. In each subtree every node
belongs to its smallest member, and so does all below it on that member's path;
whatever the other members have above their own nodes is shared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.ordering import placed
from ratewright.llm.texts import WORD
from ratewright.session import ensure_checkpoint_dir

# Turns in a row, and rows of a conversation that are added up at once.
WIDTH = 8
RUN_ROWS = 4096

TURNS = [f"t{i}" for i in range(WIDTH)]
KEY = ["key_a", "key_b"]
TURN = "struct<id:binary,words:bigint>"


def _turn(role: Column, text: Column) -> Column:
    """What tells turns apart, and the words of the text."""
    digest = F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text))
    return F.struct(F.unhex(digest).alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))


def _fingerprint(turns: list[Column]) -> list[Column]:
    """Two 64-bit numbers for the turns of a row; null turns at the end do not count."""
    return [F.xxhash64(F.lit(half), F.col("block"), *turns) for half in KEY]


def _key_after(turns: list[Column]) -> list[Column]:
    """Key of the node that the given turns of a row lead to."""
    return [F.col(f"before_{k}").bitwiseXOR(x).alias(k) for k, x in zip(KEY, _fingerprint(turns), strict=True)]


def _words(turns: list[Column]) -> Column:
    return sum((F.coalesce(t["words"], F.lit(0)) for t in turns), F.lit(0).cast("long"))


def turn_rows(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, block, t0..t7, size`` and what lies before the row: ``before_key_a, before_key_b, before_words``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    listed = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", _turn(role, text).alias("t")).checkpoint()
    at = F.col("place") % WIDTH
    rows = (
        placed(listed, "conv_id", "turn", "t")
        .groupBy("conv_id", F.floor(F.col("place") / WIDTH).alias("block"))
        .agg(*[F.max(F.when(at == i, F.col("t"))).alias(t) for i, t in enumerate(TURNS)], F.max("size").alias("size"))
    )
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(listed, "conv_id", "left_anti")
        none = F.lit(None).cast(TURN)
        rows = rows.unionByName(
            silent.select("conv_id", F.lit(0).cast("long").alias("block"), *[none.alias(t) for t in TURNS], F.lit(0).cast("long").alias("size"))
        )
    columns = [F.col(t) for t in TURNS]
    values = dict(zip(["a", "b"], _fingerprint(columns), strict=True)) | {"words": _words(columns)}
    rows = rows.withColumns(values | {"run": F.floor(F.col("block") / RUN_ROWS)}).checkpoint()

    def sums(window) -> dict[str, Column]:
        """Totals of the rows before."""
        of = {"before_key_a": F.bit_xor("a"), "before_key_b": F.bit_xor("b"), "before_words": F.sum("words")}
        return {name: F.coalesce(total.over(window), F.lit(0)) for name, total in of.items()}

    def before(*group: str, order: str):
        return Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    # Runs of rows are added up one by one, then what lies before each run; few conversations have a second run.
    runs = rows.where(F.col("size") > RUN_ROWS * WIDTH).groupBy("conv_id", "run")
    runs = runs.agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("words").alias("words"))
    earlier = runs.withColumns(sums(before("conv_id", order="run"))).where("run > 0")
    earlier = earlier.select("conv_id", "run", *[F.col(x).alias(f"run_{x}") for x in ("before_key_a", "before_key_b", "before_words")])
    joined = rows.withColumns(sums(before("conv_id", "run", order="block"))).join(earlier, ["conv_id", "run"], "left")
    return joined.select(
        "conv_id",
        "block",
        *TURNS,
        "size",
        *[F.col(f"before_{k}").bitwiseXOR(F.coalesce(f"run_before_{k}", F.lit(0))).alias(f"before_{k}") for k in KEY],
        (F.col("before_words") + F.coalesce("run_before_words", F.lit(0))).alias("before_words"),
    )


def _openings(rows: DataFrame, *totals: str) -> DataFrame:
    """One row per node: its key, its parent's, ``depth``, words ``before`` its last turn and the totals over its members."""
    before = ["before_key_a", "before_key_b", "before_words"]
    rolled = rows.sparkSession.sql(
        f"""
        SELECT block, {", ".join(before + TURNS)}, {WIDTH} - bit_count(grouping_id()) AS taken, {", ".join(totals)}
        FROM {{rows}} GROUP BY block, {", ".join(before)}, ROLLUP ({", ".join(TURNS)})
        """,
        rows=rows,
    )
    taken = F.col("taken")
    # Rolled-up columns are null, and so are those past a conversation's end; the latter lead to no node.
    node = F.when(taken == 0, F.col("block") == 0).otherwise(F.get(F.array(*[F.col(t).isNotNull() for t in TURNS]), taken - 1))
    earlier = [F.when(taken > i + 1, F.col(t)) for i, t in enumerate(TURNS)]
    first_of_row = (taken == 1) & (F.col("block") > 0)
    parent = [
        F.when(first_of_row, F.col(f"before_{k}")).when(taken > 0, x).alias(f"parent_{k}")
        for k, x in zip(KEY, _key_after(earlier), strict=True)
    ]
    names = [t.rsplit(" ", 1)[1] for t in totals]
    depth = (F.col("block") * WIDTH + taken).alias("depth")
    before_last = (F.col("before_words") + _words(earlier)).alias("before")
    return rolled.where(node).select(*_key_after([F.col(t) for t in TURNS]), *parent, depth, before_last, *names)


def _ids_digest(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of its ``conv_id`` values, ascending and comma-joined, as ``ends_sha256``.

    Ids are joined in pieces where they lie sorted, so a node with a great many is never held at once.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["ids"] = batch["conv_id"].astype(str)
            pieces = batch.groupby(KEY, sort=False).agg(first=("conv_id", "min"), ids=("ids", ",".join))
            yield pieces.reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["key_a"], batch["key_b"], batch["ids"], strict=True):
                if key == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(*key, state.hexdigest())], columns=[*KEY, "ends_sha256"])

    pieces = ends.orderBy(*KEY, "conv_id").mapInPandas(join, "key_a long, key_b long, first long, ids string")
    sorted_pieces = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first")
    return sorted_pieces.mapInPandas(digest, "key_a long, key_b long, ends_sha256 string")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    ``conversations`` may list further ids, of conversations without turns. Turns
    are ordered by ``turn``, null first, ties by their content; null roles and
    texts count as empty, and turns without an id are left out.

    ``conv_id`` is the smallest member, which with ``depth`` names the node, and
    ``parent_conv_id`` that of the node one turn shorter. ``n_convs`` counts
    members, ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes of the
    subtree that have none. ``saved_tokens`` are the words that need not be read
    again when each node of the subtree is read once for all its members.
    ``ends_sha256`` is a digest of the ids that end here. No conversations, no rows.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = turn_rows(turns, conversations).checkpoint()
    nodes = _openings(rows, "min(conv_id) AS conv_id", "count(*) AS n_convs").checkpoint()
    children = nodes.where("depth > 0").groupBy(*[F.col(f"parent_{k}").alias(k) for k in KEY]).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, KEY, "left").fillna(0, ["n_children"]).checkpoint()

    columns = [F.col(t) for t in TURNS]
    last = rows.where(F.col("block") == F.greatest(F.floor((F.col("size") - 1) / WIDTH), F.lit(0)))
    ends = last.select("conv_id", *_key_after(columns), (F.col("before_words") + _words(columns)).alias("shared"))
    # Words of each conversation that a smaller one begins with as well, and whether it is the smallest at a leaf.
    own = nodes.select("conv_id", F.col("before").alias("shared"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    own = own.unionByName(ends.select("conv_id", "shared", F.lit(0).cast("long").alias("leaf")))
    own = own.groupBy("conv_id").agg(F.min("shared").alias("shared"), F.max("leaf").alias("leaf"))
    totals = _openings(
        rows.join(own, "conv_id"), "sum(shared) AS shared", "min_by(shared, conv_id) AS first_shared", "sum(leaf) AS n_leaves"
    ).select(*KEY, "shared", "first_shared", "n_leaves")

    parents = nodes.select(*[F.col(k).alias(f"parent_{k}") for k in KEY], F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("first_shared") - (F.col("n_convs") - 1) * F.col("before")
    return (
        nodes.join(totals, KEY)
        .join(_ids_digest(ends.select("conv_id", *KEY)), KEY, "left")
        .join(parents, [f"parent_{k}" for k in KEY], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            saved.alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
