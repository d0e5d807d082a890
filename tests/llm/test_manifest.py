"""Manifest digests, proofs and folded roots against plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ratewright.llm import merkle

SCHEMA = "id long, lang string, text string, root int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """All levels, lowest first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, i):
    for level in levels[:-1]:
        run = i - i % 8
        yield "".join(level[run:i]), "".join(level[i + 1 : run + 8])
        i //= 8


def plain_manifest(rows, changed):
    """``id, leaf, subroot, root, folded root, siblings`` of each row; ``changed`` maps a text to what it is now."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:3]))) for g in langs}
    trees = {g: plain_tree([leaf_of(*r[:3]) for r in groups[g]]) for g in langs}
    top = plain_tree([trees[g][-1][0] for g in langs])
    for k, g in enumerate(langs):
        for i, r in enumerate(groups[g]):
            folded, beside = leaf_of(r[0], r[1], changed(r[2])), ""
            for before, after in [*siblings(trees[g], i), *siblings(top, k)]:
                folded, beside = digest(before + folded + after), beside + before + after
            yield r[0], trees[g][0][i], trees[g][-1][0], top[-1][0], folded, beside


def found(df, levels, changed):
    leaf, now = merkle.row_digest("id", "lang", "text"), merkle.row_digest("id", "lang", changed)
    leaves = df.select("id", "lang", leaf.alias("leaf"), now.alias("presented"))
    out = merkle.prove_rows(leaves, "lang", "id", levels)
    assert out.columns == ["id", "leaf", "subroot", "root", "proof", "folded_root"]
    return [(r[0], r[1], r[2], r[3], r[5], r[4].translate({ord(":"): None, ord("/"): None})) for r in out.collect()]


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_plain_trees(spark, levels):
    # Groups of many sizes, more than eight of them, null ids, texts and groups, and repeated rows.
    sizes = {None: 3, "": 1, "de": 150, "en": 65, "é": 8, **{f"x{i}": 9 for i in range(9)}}
    rows = [(i * 7 % 997, g, None if i % 5 == 0 else f"Text {i}é", i) for g, n in sizes.items() for i in range(n)]
    rows += [(None, "en", "A", 0), (None, "en", "B", 0), rows[10], rows[10]]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = sorted(plain_manifest(rows, lambda t: t.replace("T", "t") if t else t), key=repr)
    got = sorted(found(df, levels, F.translate("text", "T", "t")), key=repr)
    assert got == want
    unchanged = [r for r in got if r[3] == r[4]]
    assert 0 < len(unchanged) < len(got)


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(1, "en", "a", 0)], SCHEMA)
    leaf = leaf_of(1, "en", "a")
    assert found(df, 4, F.col("text")) == [(1, leaf, leaf, leaf, leaf, "")]
    assert found(df.where("false"), 4, F.col("text")) == []


def test_a_proof_can_be_checked_alone(spark):
    nodes = [digest(str(i)) for i in range(100)]
    levels = merkle.built(nodes, merkle.height(100))
    for leaf, proof in zip(nodes, merkle.proofs(levels, ""), strict=True):
        assert merkle.fold(leaf, proof) == levels[-1][0]
        assert merkle.fold(digest("other"), proof) != levels[-1][0]
