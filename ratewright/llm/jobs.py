"""The corpus operators applied to whole tables of a folder.

Each function takes the session and a folder with ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``, and returns one row per document,
vector or repeated paragraph. Where an operator yields token ids or texts, the
rows carry digests of them, so that results can be compared without storing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm import (
    bpe,
    language_model,
    mixing,
    paragraphs,
    passages,
    quality,
    repetition,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    vectors_dedup,
)
from ratewright.llm.texts import fold_of, read_table, tokenizer_file
from ratewright.session import run_dir


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document, learned from nine tenths of them; the rest is marked ``held_out``."""
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), fold_of("doc_id", 10) == 0)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the sure ones and the list of all."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def count(kind: str):
        return F.size(F.filter("sure_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.with_secrets(docs).select(
        "doc_id",
        *[count(kind) for kind in secret_scan.SURE_KINDS],
        F.sha2(secret_scan.list_spans(F.col("sure_spans")), 256).alias("base_sha256"),
        secret_scan.list_spans(F.array_sort(F.concat("sure_spans", "linked_spans"))).alias("spans"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of every document, no source more than twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.with_times(docs, mixing.mix_rates(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    return digested(bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json")))


def digested(encoded: DataFrame, *more: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of encoded documents, and ``more`` of their columns."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def find_repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph that repeats an earlier one, exactly or nearly, with the one that stays.

    Whole lines have no ``word``. Passages that repeat whatever lines they stand in
    begin at ``word`` and may overlap the lines listed.
    """
    docs = read_table(spark, tables_dir, "documents")
    copied = passages.repeated_passages(docs).withColumn("exact", F.lit(True))
    return paragraphs.repeated_paragraphs(docs).unionByName(copied, allowMissingColumns=True)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return vectors_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, by how well it compresses with good and bad texts."""
    return quality.score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, whoever it speaks of."""
    return toxicity.score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token store and return what it holds of each."""
    path = run_dir(spark, "token-store")
    token_files.write_token_store(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def check_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition and symbol counts of every document, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    return repetition.quality_by_repetition(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
