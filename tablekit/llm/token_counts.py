"""Token counts under a unigram model, with the work on shared prefixes done once.

The best segmentation of a pre-token maximises the sum of its tokens' log
probabilities. The forward scores that find it depend on the prefix alone, so
pre-tokens go into a trie whose nodes keep the best score and the number of
tokens of their prefix: the counts of a new pre-token start where the trie ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.bpe import vocabulary_path
from tablekit.llm.pretokens import REMEMBERED_CHARS, SPLIT, WordMemory, load_ranks, words_of
from tablekit.operators.custom import ship_library
from tablekit.sources.tables import load_table

# The trie starts anew at this size, which bounds a task's memory and changes no count.
TRIE_NODES = 1_200_000
# Words and pre-tokens whose counts are remembered.
REMEMBERED = 600_000


def rank_log_probabilities(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities by Zipf's law: a token of rank r is as likely as 1 / (r + 1) says."""
    norm = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - norm for token, rank in ranks.items()}


@dataclass(slots=True)
class Node:
    """The best segmentation of a prefix: its log probability and number of tokens."""

    score: float
    tokens: int
    next: dict[int, Node] | None = None


class UnigramTrie:
    """Count the tokens of pre-tokens; every single byte must have a log probability."""

    def __init__(self, log_probabilities: dict[bytes, float], limit: int = TRIE_NODES):
        self.log_probabilities = log_probabilities
        self.longest = max(map(len, log_probabilities))
        self.limit = limit
        self.root = Node(0.0, 0)
        self.nodes = 0
        self.matches = WordMemory(lambda match: self.count(match.encode()), REMEMBERED)
        self.words = WordMemory(lambda word: sum(map(self.matches.__getitem__, SPLIT.findall(word))), REMEMBERED)

    def forward(self, data: bytes, end: int, path: list[Node]) -> Node:
        """The node of ``data[:end]`` from those of all shorter prefixes; of equal scores, the fewest tokens."""
        known = self.log_probabilities.get
        best, tokens = -math.inf, 0
        for start in range(max(0, end - self.longest), end):
            own = known(data[start:end])
            if own is not None:
                before = path[start]
                score = before.score + own
                if score > best or (score == best and before.tokens < tokens - 1):
                    best, tokens = score, before.tokens + 1
        return Node(best, tokens)

    def count(self, data: bytes) -> int:
        """Tokens in the best segmentation of ``data``."""
        if self.nodes >= self.limit:
            self.root, self.nodes = Node(0.0, 0), 0
        path = [self.root]
        kept = len(data) <= 4 * REMEMBERED_CHARS
        for end, byte in enumerate(data, 1):
            known = path[-1].next
            node = known and known.get(byte)
            if not node:
                node = self.forward(data, end, path)
                if kept:
                    if known is None:
                        known = path[-1].next = {}
                    known[byte] = node
                    self.nodes += 1
            path.append(node)
        return path[-1].tokens

    def count_text(self, text: str) -> int:
        return sum(map(self.words.__getitem__, words_of(text)))


def token_count(text: Column, log_probabilities: dict[bytes, float]) -> Column:
    """Tokens of a whole text under the unigram model; 0 for null and empty texts."""
    ship_library()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = UnigramTrie(log_probabilities)
        for texts in batches:
            yield pd.Series([trie.count_text(t) for t in texts], dtype="int64")

    return F.pandas_udf(run, "long")(F.coalesce(text, F.lit("")))


def token_counts_job(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The number of tokens of every document."""
    model = rank_log_probabilities(load_ranks(spark, vocabulary or vocabulary_path()))
    docs = load_table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text"), model).alias("n_tokens"))
