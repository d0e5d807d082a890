"""Operators that learn or search by chance, against all pairs and held-out texts."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewright.llm import jobs, language_model, paragraphs, passages, quality, vectors_dedup
from plain_groups import components


def test_likelihood_sums_over_every_path_of_states():
    rng = np.random.default_rng(1)
    states = language_model.States(*(rng.dirichlet(np.ones(n), m).squeeze() for n, m in ((3, 1), (3, 3), (5, 3))))
    states = states._replace(emit=states.emit.T)
    texts = [[0, 4, 2, 2], [1], [3, 3, 0, 1, 2, 4]]
    expected = [
        np.log10(
            sum(
                states.first[path[0]]
                * np.prod([states.emit[c, s] for c, s in zip(text, path, strict=True)])
                * np.prod([states.move[a, b] for a, b in itertools.pairwise(path)])
                for path in itertools.product(range(3), repeat=len(text))
            )
        )
        for text in texts
    ]
    flat, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
    assert language_model.log10_likelihood(flat, ends, states) == pytest.approx(expected)
    counts = language_model.expected_counts(flat, ends, states)
    assert counts.emit.sum() == pytest.approx(11, rel=1e-4) and counts.move.sum() == pytest.approx(8, rel=1e-4)
    assert counts.emit.sum(axis=1) == pytest.approx(np.bincount(flat), rel=1e-4)


def test_states_beat_word_counts_on_held_out_texts(documents, texts):
    rows = language_model.score_texts(documents, F.col("doc_id") % 5 == 0).collect()
    assert len(rows) == documents.count()
    by_id = {r["doc_id"]: r["text"] for r in documents.collect()}
    learned = [w for r in rows if not r["held_out"] for w in [*(by_id[r["doc_id"]] or "").encode().lower().split(), None]]
    known = set(learned)
    for r in rows:
        own = [*(by_id[r["doc_id"]] or "").encode().lower().split(), None]
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in known for w in own))
        assert r["train_tokens"] == len(learned)
        if len(own) < 50:
            base = sum(np.log10((learned.count(w) + 0.1) / (len(learned) + 0.1 * (len(known) + 1))) for w in own)
            assert r["base_score"] == pytest.approx(base)
    prose = [r for r in rows if r["held_out"] and 20 < r["n_tokens"] < 5000]
    assert sum(r["score"] for r in prose) > sum(r["base_score"] for r in prose)


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = [(centres[i % 60] + rng.normal(size=16) * rng.choice([0.0, 0.1, 0.2])).tolist() for i in range(1500)]
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i * 3, v, None if i % 50 == 0 else i % 2) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {
        i: (np.array(v) / np.linalg.norm(v), label)
        for i, v, label in rows
        if v and None not in v and label is not None and np.isfinite(v).all() and any(v)
    }
    links = [
        (a, b)
        for a, b in itertools.combinations(usable, 2)
        if usable[a][1] == usable[b][1] and len(usable[a][0]) == len(usable[b][0]) and usable[a][0] @ usable[b][0] >= 0.98
    ]
    best = components([r[0] for r in rows], links)
    got = vectors_dedup.near_duplicate_vectors(frame, leaf_rows=100).collect()
    assert len(got) == len(rows)
    assert sum(r["n_links"] for r in got) >= 0.999 * 2 * len(links)
    assert np.mean([r["component_id"] == best[r["vec_id"]] for r in got]) >= 0.999
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_repeated_paragraphs_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    lines = [rng.choices(words, k=rng.randrange(8, 70)) for _ in range(150)]
    for _ in range(250):
        line = list(rng.choice(lines[:60]))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            line[rng.randrange(len(line))] = rng.choice(words)
        lines.append(line)
    rng.shuffle(lines)
    docs = [(i, "\n".join(" ".join(x) for x in lines[i * 4 : i * 4 + 4])) for i in range(100)] + [(200, None), (201, "")]
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    sets = {
        (d, n): {tuple(line.split()[i : i + 5]) for i in range(len(line.split()) - 4)}
        for d, text in docs
        for n, line in enumerate((text or "").split("\n"))
        if len(line.split()) >= paragraphs.MIN_WORDS
    }
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    best = components(sets, links)
    expected = {(*k, *v) for k, v in best.items() if k != v}
    found = {(r["doc_id"], r["line"], r["kept_doc_id"], r["kept_line"]) for r in got}
    assert len(found ^ expected) <= 0.01 * len(expected)


def test_copied_passages_are_found_whatever_lines_they_stand_in(spark, scratch_dir):
    rng = random.Random(6)

    def some(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    docs, own = [], some(400)
    for i in range(60):
        copied = some(51)
        docs.append((2 * i, " ".join(some(70) + copied + some(70))))
        inside = " ".join(some(90) + copied + some(90))
        wrapped = some(20) + copied + some(20)
        docs.append((2 * i + 1, inside if i % 2 else "\n".join(" ".join(wrapped[j : j + 7]) for j in range(0, 91, 7))))
    docs += [(900, " ".join(own)), (901, None), (902, ""), (903, "same " * 300)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = jobs.find_repeated_paragraphs(spark, scratch_dir).collect()
    assert {(r["doc_id"], r["kept_doc_id"]) for r in got} == {(2 * i + 1, 2 * i) for i in range(60)}
    texts = dict(docs)
    for r in got:
        words, kept = texts[r["doc_id"]].split(), texts[r["kept_doc_id"]].split()
        assert r["n_words"] >= passages.PASSAGE_WORDS
        assert words[r["word"] :][: r["n_words"]] == kept[r["kept_word"] :][: r["n_words"]]
        assert words[r["word"]] in texts[r["doc_id"]].split("\n")[r["line"]].split()


def test_compression_tells_good_from_bad(spark):
    rng = random.Random(8)
    good = [" ".join(rng.choices("rain falls on the quiet town and people walk home".split(), k=80)) for _ in range(200)]
    bad = [" ".join(rng.choices("BUY!! $$$ now*** click ### FREE&&& win%%% cash!!".split(), k=80)) for _ in range(60)]
    texts = [*good, *bad, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(260)] + [(260, None)], "doc_id long, quality int")
    rows = quality.score_documents(docs, labels).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 260]
    assert all(r["predicted"] == int(r["doc_id"] < 200) for r in held)
    unlabelled = quality.score_documents(docs, labels.limit(0)).collect()
    assert {(r["score"], r["predicted"]) for r in unlabelled} == {(0.5, 1)}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(docs, F.lit(False)).count() == 0
    assert paragraphs.repeated_paragraphs(docs).count() == 0
    assert quality.score_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors_dedup.near_duplicate_vectors(vectors).count() == 0


def test_vectors_that_share_an_id_count_for_themselves(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.001], 0), (3, [1.0, 0.002], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vectors_dedup.near_duplicate_vectors(frame).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == [(1, 0, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1)]
