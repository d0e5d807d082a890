"""Token files: one array of ids for many documents, with compact boundaries.

The ids of consecutive documents lie in one binary array without separators.
Where each document ends is a rising list of numbers, stored by Elias and Fano's
scheme: the low bits of every number side by side, the high bits as unary gaps.
That takes about two bits plus the low bits per document, where a table of 64-bit
offsets takes 64. A sample of positions lets ``offset`` find any boundary by
reading a few bytes.

A token store is a folder of Parquet files written by Spark, so it can lie in
any store that the cluster reaches and a lost task is simply written again. Each
row is one block of documents in rising order of id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewright.llm.texts import in_slices, whole_text
from ratewright.llm.vocabulary import Vocabulary, vocabulary

SELECT_STEP = 256
# Different words whose ids a worker keeps, about 200 bytes each.
MAX_KNOWN_WORDS = 1_300_000
# Stands for a missing document id in the files; it sorts first, as null does.
NO_ID = -(1 << 63)
BLOCK_SCHEMA = (
    "first_doc_id long, block int, n_docs long, n_ids long, id_bytes int, ids binary, "
    "low_bits int, low binary, high binary, samples binary, doc_ids binary"
)


class Boundaries(NamedTuple):
    """A rising list of numbers: ``low_bits`` of each in ``low``, the rest in ``high``.

    Bit ``(x >> low_bits) + i`` of ``high`` is set for the i-th number x.
    ``samples`` holds the place of every ``SELECT_STEP``-th set bit.
    """

    low_bits: int
    low: bytes
    high: bytes
    samples: bytes


def encode_boundaries(values: np.ndarray) -> Boundaries:
    """Encode non-negative numbers in rising order; equal neighbours are fine."""
    n = len(values)
    if n == 0:
        return Boundaries(0, b"", b"", b"")
    low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1)
    shifts = np.arange(low_bits)
    low = np.packbits(((values[:, None] >> shifts) & 1).astype(np.uint8).ravel(), bitorder="little").tobytes()
    places = (values >> low_bits) + np.arange(n)
    bits = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
    bits[places] = 1
    high = np.packbits(bits, bitorder="little").tobytes()
    return Boundaries(low_bits, low, high, places[::SELECT_STEP].astype("<u4").tobytes())


def decode_boundaries(b: Boundaries, n: int) -> np.ndarray:
    """All ``n`` numbers."""
    places = np.flatnonzero(np.unpackbits(np.frombuffer(b.high, np.uint8), bitorder="little"))[:n]
    bits = np.unpackbits(np.frombuffer(b.low, np.uint8), bitorder="little", count=n * b.low_bits)
    low = bits.reshape(n, b.low_bits).astype(np.int64) @ (1 << np.arange(b.low_bits, dtype=np.int64))
    return ((places - np.arange(n)) << b.low_bits) + low


def offset(b: Boundaries, i: int) -> int:
    """The ``i``-th number, from the nearest sample and the bits after it."""
    place = int(np.frombuffer(b.samples, "<u4", count=1, offset=4 * (i // SELECT_STEP))[0])
    left = i % SELECT_STEP
    byte, seen = place // 8, -1
    drop = place % 8
    while True:
        bits = b.high[byte] & (0xFF << drop) & 0xFF
        drop = 0
        ones = bits.bit_count()
        if seen + ones >= left:
            break
        seen += ones
        byte += 1
    for _ in range(left - seen - 1):
        bits &= bits - 1
    place = byte * 8 + (bits & -bits).bit_length() - 1
    start = i * b.low_bits
    chunk = int.from_bytes(b.low[start // 8 : (start + b.low_bits + 7) // 8], "little")
    return ((place - i) << b.low_bits) + ((chunk >> (start % 8)) & ((1 << b.low_bits) - 1))


def encode_by_word(texts: list[str], words: Vocabulary, end_id: int) -> tuple[bytes, np.ndarray]:
    """Packed ids of all texts in order, ``end_id`` after each, and where each text ends.

    For vocabularies whose tokens never hold white space: a text's ids are then
    those of its words between ASCII white space.
    """
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    flat = list(chain.from_iterable(split))
    ids = list(map(words.known.get, flat))
    unknown = [i for i, x in enumerate(ids) if x is None]
    if unknown:
        found = words.learn([[flat[i] for i in unknown]])
        for i in unknown:
            ids[i] = found[flat[i]]
    end, left = np.array([end_id], dtype=words.id_type).tobytes(), iter(ids)
    of_text = [b"".join(islice(left, len(s))) + end for s in split]
    return b"".join(of_text), np.cumsum([len(x) for x in of_text]) // words.id_type.itemsize


def ids_between(row, first: int, last: int) -> np.ndarray:
    """Token ids of the documents ``first`` to ``last`` of a stored block, by two look-ups in its boundaries."""
    b = Boundaries(row.low_bits, row.low, row.high, row.samples)
    begin = offset(b, first - 1) if first else 0
    return np.frombuffer(row.ids, f"<u{row.id_bytes}")[begin : offset(b, last)].astype("<u4")


def _pack(block: int, doc_ids: np.ndarray, ids: bytes, ends: np.ndarray, id_bytes: int) -> dict:
    b = encode_boundaries(ends)
    return {
        "first_doc_id": int(doc_ids[0]), "block": block, "n_docs": len(doc_ids), "n_ids": int(ends[-1]), "id_bytes": id_bytes,
        "ids": ids, "low_bits": b.low_bits, "low": b.low, "high": b.high,
        "samples": b.samples, "doc_ids": doc_ids.astype("<i8").tobytes(),
    }


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every text and write the ids to ``path``, in rising order of ``doc_id``.

    A null text counts as empty and consists of ``end_id`` alone. Ids take two
    bytes where the vocabulary allows. Rows that share an id lie side by side,
    those without one come first.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Spark runs a task per core already; the library's own threads would only wait for one.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = vocabulary(tokenizer_file, MAX_KNOWN_WORDS)
        parts = (batch.iloc[s] for batch in batches for s in in_slices(batch["text"]))
        for block, part in enumerate(parts):
            ids, ends = encode_by_word(list(part["text"]), words, end_id)
            yield pd.DataFrame([_pack(block, part["doc_id"].to_numpy(), ids, ends, words.id_type.itemsize)])

    ordered = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), whole_text().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the store.

    ``ids`` are little-endian unsigned 32-bit numbers and ``start`` is how many
    ids lie before the document in the whole store. Only the blocks' sizes are
    put in order for that, one small row for thousands of documents.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("first_doc_id", "block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("first_doc_id", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = decode_boundaries(Boundaries(row.low_bits, row.low, row.high, row.samples), row.n_docs)
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row.ids, f"<u{row.id_bytes}").astype("<u4")
                yield pd.DataFrame(
                    {
                        "doc_id": np.frombuffer(row.doc_ids, "<i8"),
                        "start": starts + row.base,
                        "n_tokens": ends - starts,
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
                    }
                )

    found = blocks.join(F.broadcast(bases), ["first_doc_id", "block"]).mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def find_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """``doc_id, ids`` of some documents of the store, without decoding the blocks they lie in."""
    wanted = np.unique(np.array(doc_ids, dtype=np.int64))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                held = np.frombuffer(row.doc_ids, "<i8")
                places = np.flatnonzero(np.isin(held, wanted))
                yield pd.DataFrame({"doc_id": held[places], "ids": [ids_between(row, i, i).tobytes() for i in places.tolist()]})

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    return blocks.where(F.col("first_doc_id") <= int(wanted.max(initial=NO_ID))).mapInPandas(find, "doc_id long, ids binary")
