"""Token ids of whole texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
# Split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file of a tokenizer folder, TOKENIZER_DIR by default. Tasks get its content, not its path."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_bytes()


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Ids by token of a rank file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class UnusualSpace(ValueError):
    """White space next to a space: the pieces around it depend on each other."""


class WordIds(dict):
    """Ids of a word with its leading space, as little-endian 32-bit numbers, computed when first needed.

    With ``plain``, the name of a special token in a text is ordinary text.
    """

    def __init__(self, vocabulary: bytes, plain: bool) -> None:
        special = {} if plain else END_OF_TEXT
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens=special)

    def ids(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise UnusualSpace
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = self.ids(" " + word)
        return ids


@lru_cache(1)
def word_ids(vocabulary: bytes, plain: bool = False) -> WordIds:
    return WordIds(vocabulary, plain)


def encode(text: str | None, words: WordIds) -> bytes:
    """Ids of a text as little-endian 32-bit numbers; none for null and empty texts.

    No token crosses a single space between two words, so most texts are looked up word by word.
    """
    first, *rest = (text or "").split(" ")
    try:
        if rest and (not first or first[-1].isspace()):
            raise UnusualSpace
        return words.ids(first) + b"".join(map(words.__getitem__, rest))
    except UnusualSpace:
        return words.ids(text)
