"""Byte-level BPE ids of whole texts, with repeated words encoded once."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

# Words kept with their ids before a worker starts afresh.
CACHED_WORDS = 500_000

# A space before a white-space character or the end: there, a text can't be cut at its spaces.
_UNCUT = re.compile(r" (?=\s|$)")


class Encoder:
    """Encode texts with a ``tokenizers`` file whose vocabulary is byte-level BPE.

    Its split pattern starts a new token at every single space that a visible
    character follows. So a text is cut there, each different piece goes through
    the tokenizer once, and the ids are strung together. Texts with white-space
    runs that this rule doesn't cover are encoded whole. The ids are those of
    the whole text either way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.spaced: dict[str, bytes] = {}  # word: ids of a space and the word

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        if _UNCUT.search(text):
            return self._encode([text])[0]
        first, *rest = text.split(" ")
        new = set(rest).difference(self.spaced)
        if new:
            if len(self.spaced) + len(new) > CACHED_WORDS:
                self.spaced.clear()
                new = set(rest)
            new = list(new)
            self.spaced.update(zip(new, self._encode([" " + x for x in new])))
        return (self._encode([first])[0] if first else b"") + b"".join(map(self.spaced.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a file; a reused worker keeps the words it knows."""
    return Encoder(path)
