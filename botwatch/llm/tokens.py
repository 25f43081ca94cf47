"""Byte-level BPE encoding with a given vocabulary, one pre-token at a time.

Pre-tokens repeat a lot, so each worker process remembers what they encode
to and merges bytes only for new ones.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import regex
import tiktoken

# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Characters whose class needs no Unicode tables: ASCII, Latin letters and
# common punctuation.  Texts of these alone are split with ``re``, which is
# several times faster and finds the same pre-tokens.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PLAIN_TEXT = re.compile(rf"[\t\n\r\x20-\x7e{_LATIN}\u00a1\u00ab\u00bb\u00bf\u2010-\u2027]*")
_PLAIN_SPLIT = re.compile(SPLIT_PATTERN.replace(r"\p{L}", _LATIN).replace(r"\p{N}", "0-9")
                          .replace(f" ?{_LATIN}+", f" ?[{_LATIN}]+").replace(" ?0-9+", " ?[0-9]+"))
_SPLIT = regex.compile(SPLIT_PATTERN)

# Pre-tokens remembered by each worker process, and the longest one remembered.
MEMO_WORDS = 600_000
MEMO_CHARS = 48


def pretokens(text: str) -> list[str]:
    """The matches of the split pattern."""
    return (_PLAIN_SPLIT if _PLAIN_TEXT.fullmatch(text) else _SPLIT).findall(text)


class Memo(dict):
    """Results of ``function`` by pre-token, emptied when full."""

    def __init__(self, function):
        super().__init__()
        self._function = function

    def __missing__(self, word: str):
        result = self._function(word.encode())
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = result
        return result


def special_splitter(special: Iterable[str]) -> Callable[[str], list[str]]:
    """A function that cuts a text around the special strings in it."""
    if not special:
        return lambda text: [text]
    return re.compile("(" + "|".join(map(re.escape, special)) + ")").split


class Encoder:
    """Token ids of texts as bytes: unsigned 32-bit integers, little-endian as on
    every machine Spark supports.

    ``special`` maps strings that stand for one token each, wherever they
    occur in a text, to their ids.
    """

    def __init__(self, rank_file: bytes, special: tuple[tuple[str, int], ...] = ()):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines())}
        self._merge = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={})._encode_single_piece
        self._words = Memo(lambda word: array("I", self._merge(word)).tobytes())
        self._special = {string: array("I", [i]).tobytes() for string, i in special}
        self._special_split = special_splitter(self._special)
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._bytes |= {i: string.encode() for string, i in special}

    def encode(self, text: str) -> bytes:
        return b"".join(self._special.get(part) or b"".join(map(self._words.__getitem__, pretokens(part)))
                        for part in self._special_split(text))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(rank_file: bytes, special: tuple[tuple[str, int], ...] = ()) -> Encoder:
    """The encoder of this worker process for a vocabulary."""
    return Encoder(rank_file, special)


def read_file(path: str) -> bytes:
    """A vocabulary file, read where the job is started and then broadcast."""
    with open(path, "rb") as file:
        return file.read()
