"""Token ids of whole texts, word by word.

A byte-level BPE vocabulary splits a text before it looks up ids, and where white
space comes one character at a time, every space opens a new word and every line
break stands alone.  So the ids of such a text are those of its words.  Most words
repeat: their ids are kept, and only new words are encoded.  A text with longer
runs of white space is encoded whole.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import tiktoken

# How this kind of vocabulary splits a text before it looks up ids.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Strings that stand for one id wherever a text holds them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# Words whose ids a worker keeps, at about 250 bytes each.
KEPT_WORDS = 600_000

_RUN = re.compile(r"\s\s")


class _Words(dict):
    """Ids of words that follow ``before``; a new word is encoded when first asked for."""

    def __init__(self, encode, before: str):
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(self.before + word)
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts with the ranks file at ``path`` (a base64 token and its id a line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self._first, self._later = _Words(self._encode, ""), _Words(self._encode, " ")
        self._line_break = self._encode("\n")

    def _encode(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of ``text``."""
        if any(token in text for token in SPECIAL_TOKENS):
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        if _RUN.search(text):
            return self._encode(text)
        lines = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            lines.append(self._first[first] + b"".join(map(self._later.__getitem__, later)))
        return self._line_break.join(lines)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker."""
    return WordEncoder(path)
