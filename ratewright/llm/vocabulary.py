"""Token ids from a vocabulary file, keeping those of stretches of text that occur again."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

LIBRARY_BATCH = 20_000
# So many stretches are kept, then the task starts anew. This bounds memory and does not change results.
MAX_KNOWN = 800_000


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A tokenizer without truncation or padding. Ids are packed as two bytes each, or four if there are over 65,536."""

    def __init__(self, tokenizer_file: str, max_known: int = MAX_KNOWN):
        self.max_known = max_known
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str | bytes, bytes] = {}
        self._token_bytes: list[bytes] = []

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, straight from the library."""
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.id_type).tobytes() for e in encoded]

    def learn(self, stretches: Iterable[list]) -> dict[str | bytes, bytes]:
        """Packed ids of every listed stretch of text (or its UTF-8 bytes), each encoded once while it is kept."""
        wanted = set().union(*stretches)
        new = list(wanted.difference(self.known))
        if len(self.known) + len(new) > self.max_known:
            self.known.clear()
            new = list(wanted)
        for i in range(0, len(new), LIBRARY_BATCH):
            part = new[i : i + LIBRARY_BATCH]
            texts = [x if isinstance(x, str) else x.decode("utf-8", "surrogatepass") for x in part]
            self.known.update(zip(part, self.encode(texts), strict=True))
        return self.known

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids of a byte-level vocabulary stand for, special tokens included."""
        if not self._token_bytes:
            table, special = _byte_of_character(), self.tokenizer.get_added_tokens_decoder()
            for i in range(self.tokenizer.get_vocab_size()):
                token = self.tokenizer.id_to_token(i)
                self._token_bytes.append(token.encode() if i in special else bytes(map(table.__getitem__, token)))
        return b"".join(map(self._token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(tokenizer_file: str, max_known: int = MAX_KNOWN) -> Vocabulary:
    """The vocabulary of a file, read once per worker process."""
    return Vocabulary(tokenizer_file, max_known)
