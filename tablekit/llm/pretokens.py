"""Split text into the pre-tokens of a byte-level vocabulary, and load its ranks."""

from __future__ import annotations

import base64
from collections.abc import Callable

import regex
from pyspark.sql import SparkSession

# The split pattern published with the vocabulary.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The characters that the pattern's \s matches.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_RUNS_INTO_SPACE = tuple(c + " " for c in WHITE_SPACE)

# Words longer than this are rare and are not remembered.
REMEMBERED_CHARS = 64


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: one "base64 rank" pair per line.

    The file is a vocabulary, so its size does not depend on the data.
    """
    ranks = {}
    for (line,) in spark.read.text(path).collect():
        if line:
            token, rank = line.split()
            ranks[base64.b64decode(token)] = int(rank)
    return ranks


class WordMemory(dict):
    """Remember ``compute(word)`` for up to ``limit`` words; forget all when full."""

    def __init__(self, compute: Callable[[str], object], limit: int = 200_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word: str) -> object:
        value = self.compute(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def words_of(text: str) -> list[str]:
    """Cut ``text`` before spaces, where the pattern always ends a match.

    A match never runs on from a character that is not white space into a
    space, so splitting each word by itself gives the matches of the whole
    text. Text in which a space follows other white space stays in one piece.
    """
    if " " not in text:
        return [text]
    if any(pair in text for pair in _RUNS_INTO_SPACE):
        return SPLIT.findall(text)
    first, *rest = text.split(" ")
    words = [" " + word for word in rest]
    if first:
        words.insert(0, first)
    return words
