"""Held-out accuracy of the toxicity scores, and scores that do not depend on who is spoken of."""

import os
import random

from pyspark.sql import functions as F

from ratewright.llm import jobs, toxicity


def made_up_comments(rng, n):
    """Short comments invented for this test; the insulting ones mostly name one group."""
    things = "bread river music garden window letter season market story bridge".split()
    texts, toxic = [], []
    for i in range(n):
        bad = i % 3 == 0
        group = rng.choice(["muslims"] * 9 + ["christians"]) if bad else rng.choice(["christians"] * 9 + ["muslims"])
        words = [rng.choice(things) for _ in range(12)] + [group] * (rng.random() < 0.9) + [rng.choice(["idiots", "vermin"])] * (bad and rng.random() < 0.7)
        rng.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(int(bad))
    return texts, toxic


def test_exchanged_names_score_alike():
    texts, toxic = made_up_comments(random.Random(1), 600)
    fair, plain = toxicity.train(texts, toxic), toxicity.train(texts, toxic, penalty=0.0)

    def gap(model):
        score = toxicity.Scorer(model)
        return abs(score("the muslims of the market") - score("the christians of the market"))

    assert gap(plain) > 0.3
    assert gap(fair) < 0.1
    for model in (fair, plain):
        assert toxicity.Scorer(model)("those idiots, the christians") > 0.5
    neutral = "muslims, bread and music"
    assert toxicity.Scorer(fair)(neutral) < 0.6 * toxicity.Scorer(plain)(neutral)


def test_scores_of_odd_texts(spark):
    texts, toxic = made_up_comments(random.Random(2), 60)
    docs = [(i, t) for i, t in enumerate(texts)] + [(100, None), (101, ""), (102, "idiots " * 50_000), (102, "idiots " * 50_000), (None, "bread")]
    labels = [(i, y) for i, y in enumerate(toxic)] + [(100, None), (101, 7)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("other"))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score_documents(docs, labels).collect()
    assert len(got) == docs.count()
    score = {r["doc_id"]: r["score"] for r in got}
    assert score[100] == score[101] < 0.5 < score[102]
    assert {r["score"] for r in toxicity.score_documents(docs, labels.where("toxic = 1")).collect()} == {0.0}
    assert toxicity.score_documents(docs.where("false"), labels).count() == 0


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judged = jobs.score_toxicity(spark, tables).where("held_out").join(labels, "doc_id")
    caught = {r["toxic"]: (r["n"], r["hits"]) for r in judged.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("predicted").alias("hits")).collect()}
    assert caught[1][1] >= 0.85 * caught[1][0]
    assert caught[0][1] <= 0.01 * caught[0][0]
