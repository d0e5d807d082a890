"""Prepare a corpus for training: filter, de-duplicate, redact, mix and encode.

``run`` applies the stages in order. Each stage's result is written as Parquet to
the session's shared folder and read again, so a stage that has finished is never
computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm import bpe, mixing, quality, secret_scan, simhash
from ratewright.llm.jobs import digested
from ratewright.llm.texts import join_small, packed, read_table, tokenizer_file, whole_text
from ratewright.session import run_dir

MIN_QUALITY = 0.3
# Stretches of text whose token ids a task remembers: few, since the executors still hold what earlier stages used.
MAX_KNOWN = 50_000


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the compression classifier takes for good, with a probability of 0.3 or more."""
    model = quality.train(*quality.labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(quality.quality_score(whole_text(), model) >= MIN_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each near-duplicate group, one with the smallest id.

    Rows are told apart by id and text, so ids may repeat.
    """
    row_key = F.xxhash64("doc_id", whole_text())
    keys = docs.select("doc_id", row_key.alias("row_key"))
    found = simhash.near_duplicate_groups(docs.select(row_key.alias("doc_id"), "text"))
    others = found.where("doc_id <> component_id").select(F.col("doc_id").alias("row_key"), "component_id").distinct().checkpoint()
    firsts = others.select(F.col("component_id").alias("row_key"), "component_id").distinct()
    members = join_small(keys, others.unionByName(firsts), "row_key").distinct().checkpoint()
    kept = members.groupBy("component_id").agg(F.min_by("row_key", F.struct("doc_id", "row_key")).alias("kept"))
    dropped = join_small(members, kept.checkpoint(), "component_id").where("row_key <> kept").select("row_key").checkpoint()
    left = join_small(packed(docs, "doc_id", "text").select("document", row_key.alias("row_key")), dropped, "row_key", "left_anti")
    # Rows with the same id and text share a key: of these one stays.
    repeated = keys.groupBy("row_key").count().where("count > 1").select("row_key").checkpoint()
    once = join_small(left, repeated, "row_key", "left_anti")
    first = join_small(left, repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return once.unionByName(first).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document is dropped."""
    return secret_scan.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target, repeating documents where the target exceeds the source."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with digests to check them by."""
    encoded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"), MAX_KNOWN)
    return digested(encoded, "ids")


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicate documents", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
