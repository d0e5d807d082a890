"""A manifest of a table as a tree of digests, and proofs that single rows belong to it.

Every row is a leaf. Rows of a group stand in order; runs of eight digests are
hashed into one, level by level, until one is left for the group. The groups'
digests are joined in the same way into the root, which changes with any row. The
proof of a row is the digests beside its path: with them and the row alone, anyone
can compute the root again.

The leaves are cut into blocks of a few thousand, each a whole subtree. Going up,
a block yields one digest. Going down, the leaves of a block are cogrouped with the
one proof that leads from its top to the root; the task then builds the block's
levels, completes the proofs and folds them. No task holds more than a block.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.ordering import numbered, placed
from ratewright.session import ensure_checkpoint_dir

FAN_IN = 8
# Levels of a block: 4,096 leaves.
BLOCK_LEVELS = 4

NODES = "tree long, size long, place long, digest string"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256, in hexadecimal, of a row: per value its length in UTF-8 bytes, a colon and the value; a dash for null."""

    def entry(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(entry, columns)), 256)


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(size: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    levels = 0
    while size > 1:
        size = -(-size // FAN_IN)
        levels += 1
    return levels


def built(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and ``levels`` levels above them."""
    out = [nodes]
    for _ in range(levels):
        below = out[-1]
        out.append([digest_of("".join(below[i : i + FAN_IN])) for i in range(0, len(below), FAN_IN)])
    return out


def proofs(levels: list[list[str]], above: str) -> list[str]:
    """The proof of every node of the lowest level, given that of the top.

    A proof lists, from the node up, the digests before and after it in its run as
    ``before:after``, with a slash between levels.
    """
    out = [above]
    for level in reversed(levels[:-1]):
        upper, out = out, []
        for i in range(len(level)):
            run = i - i % FAN_IN
            beside = f"{''.join(level[run:i])}:{''.join(level[i + 1 : run + FAN_IN])}"
            rest = upper[i // FAN_IN]
            out.append(f"{beside}/{rest}" if rest else beside)
    return out


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf leads to by a proof."""
    for level in proof.split("/") if proof else []:
        before, after = level.split(":")
        leaf = digest_of(before + leaf + after)
    return leaf


def _grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, then one node for every block of them, and so on until each tree has one."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        nodes = block.sort_values("place")["digest"].tolist()
        above = block.iloc[:1][["tree", "size", "place"]]
        above = above.assign(size=-(-size // span), place=above["place"] // span)
        return above.assign(digest=built(nodes, min(levels, height(size)))[-1])

    span = FAN_IN**levels
    tables = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        below = tables[-1].select("tree", "size", "place", "digest")
        block = F.floor(F.col("place") / span).alias("block")
        tables.append(below.groupBy("tree", block).applyInPandas(top, NODES).checkpoint())
        largest = -(-largest // span)
    return tables


def _proved(nodes: DataFrame, tops: DataFrame, levels: int) -> DataFrame:
    """``key, tree, place, digest, subroot, proof, folded`` for all nodes, from the proofs of their blocks' tops."""

    def prove(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        here = built(block["digest"].tolist(), min(levels, height(int(block["size"].iloc[0]))))
        proof = proofs(here, top["proof"].iloc[0])
        folded = [fold(x, p) if x else None for x, p in zip(block["presented"], proof, strict=True)]
        block = block[["key", "tree", "place", "digest"]]
        return block.assign(subroot=top["subroot"].iloc[0], proof=proof, folded=folded)

    span = FAN_IN**levels
    blocks = nodes.withColumn("block", F.floor(F.col("place") / span)).groupBy("tree", "block")
    tops = tops.select("tree", F.col("place").alias("block"), "subroot", "proof").groupBy("tree", "block")
    return blocks.cogroup(tops).applyInPandas(
        prove, "key string, tree long, place long, digest string, subroot string, proof string, folded string"
    )


def _proofs_down(tables: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Proofs of the first of the tables that ``_grown`` returned, from those of its trees' last nodes."""
    none = F.lit(None).cast("string")
    for nodes in reversed(tables[1:-1]):
        tops = _proved(nodes.withColumns({"key": none, "presented": none}), tops, levels)
    return _proved(tables[0], tops, levels)


def prove_rows(leaves: DataFrame, group: str, order: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``<order>, leaf, subroot, root, proof, folded_root`` for every row of ``leaves``.

    ``leaves`` has the ``group`` and ``order`` columns, ``leaf``, the digest of the
    row when the manifest was made, and ``presented``, the digest of the row as
    it is now. ``folded_root`` is what ``presented`` leads to by the proof: the root,
    if the row is unchanged. Groups stand in the order of their values, null first,
    as do rows; rows with the same id stand in the order of their digests. Every
    repeated row is a leaf of its own. An empty table has no rows and no root.
    """
    spark = leaves.sparkSession
    ensure_checkpoint_dir(spark)
    id_type = leaves.schema[order].dataType
    # Texts are read and hashed once; from here on there are digests only.
    known = leaves.select(F.col(group).alias("group"), F.col(order).alias("id"), "leaf", "presented").checkpoint()
    nodes = placed(known, "group", "id", "leaf", "presented").select(
        F.col("first").alias("tree"), "size", "place", F.col("leaf").alias("digest"), "presented", F.col("id").cast("string").alias("key")
    )
    groups = _grown(nodes.checkpoint(), levels)

    subroots = numbered(groups[-1].select("tree", "digest"), "tree").checkpoint()
    one_tree = subroots.select(
        F.lit(0).cast("long").alias("tree"),
        F.lit(subroots.count()).cast("long").alias("size"),
        "place",
        "digest",
        F.lit(None).cast("string").alias("presented"),
        F.col("tree").cast("string").alias("key"),
    )
    joined = _grown(one_tree, levels)
    top = joined[-1].first()
    root = F.lit(top["digest"] if top else None).cast("string")

    no_proof = joined[-1].select("tree", "place", F.lit("").alias("subroot"), F.lit("").alias("proof"))
    proved = _proofs_down(joined, no_proof, levels).select(
        F.col("key").cast("long").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof"
    )
    return _proofs_down(groups, proved, levels).select(
        F.col("key").cast(id_type).alias(order),
        F.col("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        "proof",
        F.col("folded").alias("folded_root"),
    )
