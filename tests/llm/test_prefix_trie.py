"""Shared openings of conversations against a tree built in plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ratewright.llm import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_openings(conversations):
    """The columns of ``shared_openings`` for a dict of lists of ``(role, text)``."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        paths = [tuple(turns[:d]) for d in range(len(turns) + 1)]
        for parent, path in zip([None, *paths], paths, strict=False):
            members[path].append(c)
            children[parent].add(path)
        ends[paths[-1]].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, inside in members.items():
        words = len(WORD.findall(path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            saved[path[:d]] += (len(inside) - 1) * words
            leaves[path[:d]] += path not in children
    for path, inside in members.items():
        ids = ",".join(map(str, sorted(ends[path])))
        parent = min(members[path[:-1]]) if path else None
        yield (
            min(inside), len(path), parent, len(inside), len(children.get(path, ())), leaves[path], saved[path],
            hashlib.sha256(ids.encode()).hexdigest(),
        )


def made_up_conversations(rng):
    """Conversations invented for this test: without turns, of one turn, and of up to 90, many beginning like another."""
    out = {}
    for c in range(70):
        turns = [("user" if i % 2 else "", rng.choice(["x", "yy  zz", ""])) for i in range(rng.choice([0, 1, 3, 8, 9, 16, 17, 90]))]
        if c % 3 and out:
            other = rng.choice(list(out.values()))
            turns = other[: rng.randrange(len(other) + 1)] + turns * (c % 2)
        out[c] = turns
    return out


@pytest.mark.parametrize("run_rows", [prefix_trie.RUN_ROWS, 2])
def test_openings_equal_a_plain_tree(spark, monkeypatch, run_rows):
    monkeypatch.setattr(prefix_trie, "RUN_ROWS", run_rows)
    rng = random.Random(5)
    conversations = made_up_conversations(rng)
    rows = [(c, i, r or None, t or None, "other") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of nobody", "")], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = [tuple(r) for r in prefix_trie.shared_openings(turns, ids).collect()]
    assert sorted(got, key=repr) == sorted(plain_openings(conversations), key=repr)


def test_ties_nulls_and_no_conversations(spark):
    # Null comes first; turns with the same number have an order of their own, the same in every conversation.
    rows = [(c, turn, "user", text, "") for c in (3, 4) for turn, text in [(1, "b"), (None, "a"), (1, "c"), (1, "c")]]
    got = prefix_trie.shared_openings(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r["depth"], r["conv_id"], r["n_convs"], r["saved_tokens"]) for r in got) == [(d, 3, 2, min(5 - d, 4)) for d in range(5)]
    assert prefix_trie.shared_openings(spark.createDataFrame([], SCHEMA)).count() == 0
