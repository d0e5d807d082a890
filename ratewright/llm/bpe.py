"""Encode whole texts with a byte-level BPE vocabulary, and decode them again.

A long text is cut in halves until the pieces are short. The pieces are encoded
independently, in one parallel call to the tokenizer library, and joined in
pairs: around each join a window of tokens from both sides is put together as
text and encoded anew, and the window grows until its outer tokens are the ones
that both sides have already. The result is then exactly the encoding of the
uncut text.

Why that is exact: byte-level vocabularies never merge across the start of a
word that follows a space, whatever stands before it. Such places are the only
window ends used; where there are none, the window grows to the whole of both
sides.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratewright.llm.texts import runs_of, whole_text
from ratewright.llm.vocabulary import Vocabulary, vocabulary

PIECE_CHARS = 4096
FIRST_WINDOW = 2
# A task holds about so many characters as text at once, and the ids of so many units of up to so many characters.
CHARS_AT_ONCE = 250_000
MAX_KNOWN = 500_000
# Threads of the tokenizer library in a task; each holds memory of its own.
THREADS = 2
MAX_KNOWN_CHARS = 64

# A space before anything but white space: no token spans the place before it.
WORD_START = re.compile(r" (?=\S)")


class Piece(NamedTuple):
    """An encoded stretch of text: its units between word starts, and the packed token ids of each."""

    units: list[str]
    ids: list[bytes]


def split_units(text: str) -> list[str]:
    """The text cut before each word start; each part encodes the same alone as in place."""
    parts = WORD_START.split(text)
    return [parts[0], *[" " + p for p in parts[1:]]] if parts[0] else [" " + p for p in parts[1:]]


class TreeEncoder:
    """Encodes batches of texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary, piece_chars: int = PIECE_CHARS):
        self.vocabulary = vocabulary
        self.piece_chars = piece_chars

    def _encode_pieces(self, texts: list[str]) -> list[Piece]:
        """Each piece on its own."""
        split = [split_units(t) for t in texts]
        known = self.vocabulary.learn([[u for u in units if len(u) <= MAX_KNOWN_CHARS] for units in split])
        long = [u for units in split for u in units if len(u) > MAX_KNOWN_CHARS]
        of_long = iter(self.vocabulary.encode(long))
        return [Piece(units, [known[u] if len(u) <= MAX_KNOWN_CHARS else next(of_long) for u in units]) for units in split]

    def _halves(self, text: str) -> list[str]:
        """Leaves of the tree of halves, left to right."""
        if len(text) <= self.piece_chars:
            return [text]
        middle = len(text) // 2
        return self._halves(text[:middle]) + self._halves(text[middle:])

    def _join(self, left: Piece, right: Piece) -> Piece:
        """Encode a growing window around the join until its outer units are what both sides have."""
        size = FIRST_WINDOW
        while True:
            a, b = max(len(left.units) - size, 0), min(size, len(right.units))
            units = split_units("".join(left.units[a:]) + "".join(right.units[:b]))
            ids = self.vocabulary.encode(units)
            if (a == 0 or ids[0] == left.ids[a]) and (b == len(right.units) or ids[-1] == right.ids[b - 1]):
                return Piece(left.units[:a] + units + right.units[b:], left.ids[:a] + ids + right.ids[b:])
            size *= 2

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        leaves = [self._halves(t) for t in texts]
        pieces = iter(self._encode_pieces(list(chain.from_iterable(leaves))))
        out = []
        for halves in leaves:
            row = [next(pieces) for _ in halves]
            while len(row) > 1:
                joined = [self._join(a, b) for a, b in zip(row[::2], row[1::2], strict=False)]
                row = joined + row[len(joined) * 2 :]
            out.append(np.frombuffer(b"".join(row[0].ids), self.vocabulary.id_type))
        return out


def encode_documents(docs: DataFrame, tokenizer_file: str, max_known: int = MAX_KNOWN) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``.

    ``ids`` are the token ids of the whole text and ``decoded`` the text they
    stand for. A null text counts as empty and has no ids. Repeated rows give
    repeated results. A task remembers the ids of ``max_known`` stretches of text:
    fewer take less memory and more time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        pa.default_memory_pool().release_unused()
        words = vocabulary(tokenizer_file, max_known)
        encoder = TreeEncoder(words)
        for batch in batches:
            column = batch.column("text")
            for run in runs_of(pc.utf8_length(column).to_numpy(), CHARS_AT_ONCE):
                part = batch.slice(run.start, run.stop - run.start)
                texts = part.column("text").to_pylist()
                # Documents taken several times lie side by side; each is encoded once.
                once = list(dict.fromkeys(texts))
                ids = dict(zip(once, encoder.encode(once), strict=True))
                decoded = {text: words.decode(x) for text, x in ids.items()}
                ends = np.cumsum([0, *(len(ids[t]) for t in texts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate([ids[t] for t in texts]).astype(np.int32))
                columns = [part.column("doc_id"), lists, pa.array([decoded[t] for t in texts], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])
                # Arrow keeps what it has freed, which would add up with the ids that a task remembers.
                pa.default_memory_pool().release_unused()

    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
