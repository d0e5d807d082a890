"""The corpus pipeline from end to end."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ratewright.llm.texts import tokenizer_file


def test_pipeline_returns_ids_of_whole_texts(spark, data_root):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables")
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = corpus_pipeline.run(spark, tables).collect()
    known = {r["doc_id"] for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").collect()}
    assert len(rows) > 100 and {r["doc_id"] for r in rows} <= known
    for r in rows:
        text = library.decode(r["ids"], skip_special_tokens=False)
        assert hashlib.sha256(text.encode()).hexdigest() == r["decoded_sha256"]
        assert library.encode(text, add_special_tokens=False).ids == r["ids"] and len(r["ids"]) == r["n_tokens"]


def test_pipeline_of_no_documents(spark, data_root, scratch_dir):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
