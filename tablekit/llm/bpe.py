"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings of neighbouring spans form a monoid. A span is cut in halves, the
halves are encoded by themselves, and a join re-encodes a window around the
seam. The window doubles until the tokens on both of its edges agree with
their neighbours.

A pair of tokens agrees when encoding its bytes gives the pair back. A
sequence in which all adjacent pairs agree is the encoding of its bytes: the
first merge across a seam would also happen when that pair is encoded alone.
So a join may stop there, and the tokens outside the window are final.
"""

from __future__ import annotations

import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.pretokens import SPLIT, WordMemory, load_ranks, words_of
from tablekit.operators.custom import ship_library
from tablekit.sources.tables import load_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Ids are stored one after the other as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Spans up to this many bytes are merged directly, and up to the second number
# by looking at every pair again after each merge.
LEAF_BYTES = 6
SHORT_BYTES = 64
# Encodings of spans up to this many bytes are remembered, since words share them.
REMEMBERED_BYTES = 16
# Longest run of tokens that decoding joins in one step.
LEAF_TOKENS = 4096
REMEMBERED_SPANS = 200_000
# Texts that a task holds as strings, with their ids, before it passes the ids on.
TEXTS_AT_ONCE = 250

# Stands for "no token" and lies above every rank.
NO_RANK = 1 << 40

Ids = tuple[int, ...]


class TreeEncoder:
    """Encode and decode with the given ranks (bytes to rank; all single bytes present)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.spans: dict[bytes, Ids] = {}
        self.agreeing: dict[tuple[int, int], bool] = {}
        self.matches = WordMemory(self.encode_match)
        self.words = WordMemory(self.encode_word)

    def merge(self, data: bytes) -> Ids:
        """Merge the lowest-ranked pair first, the leftmost among equals."""
        if len(data) > SHORT_BYTES:
            return self.merge_long(data)
        known = self.spans.get(data)
        if known is not None:
            return known
        rank_of = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [rank_of(data[i : i + 2], NO_RANK) for i in range(len(data) - 1)]
        while ranks:
            best = min(ranks)
            if best == NO_RANK:
                break
            at = ranks.index(best)
            merged = parts[at] = parts[at] + parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + merged, NO_RANK)
            if at < len(ranks):
                ranks[at] = rank_of(merged + parts[at + 1], NO_RANK)
        return self.remember(data, tuple([self.ranks[p] for p in parts]))

    def remember(self, data: bytes, ids: Ids) -> Ids:
        if len(data) <= REMEMBERED_BYTES:
            if len(self.spans) >= REMEMBERED_SPANS:
                self.spans.clear()
            self.spans[data] = ids
        return ids

    def merge_long(self, data: bytes) -> Ids:
        """As :meth:`merge`, with the open pairs in a heap."""
        size = len(data)
        ends = list(range(1, size + 1))  # end of the part that starts here, 0 once merged away
        starts = list(range(-1, size))  # start of the part before the one that starts here
        heap: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            middle = ends[start]
            if middle < size:
                rank = self.ranks.get(data[start : ends[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, ends[middle]))

        for i in range(size):
            offer(i)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or middle >= size or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[start], ends[middle] = end, 0
            if end < size:
                starts[end] = start
            offer(start)
            if starts[start] >= 0:
                offer(starts[start])
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[data[at : ends[at]]])
            at = ends[at]
        return tuple(ids)

    def agree(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        pair = (left, right)
        known = self.agreeing.get(pair)
        if known is None:
            if len(self.agreeing) >= 4 * REMEMBERED_SPANS:
                self.agreeing.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == pair
            self.agreeing[pair] = known
        return known

    def join(self, left: Ids, right: Ids) -> Ids:
        """The encoding of two neighbouring spans, from the encodings of each."""
        if not left or not right or self.agree(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            lo, hi = max(0, len(left) - width), min(len(right), width)
            window = self.merge(b"".join([self.tokens[t] for t in left[lo:] + right[:hi]]))
            if (lo == 0 or self.agree(left[lo - 1], window[0])) and (
                hi == len(right) or self.agree(window[-1], right[hi])
            ):
                return left[:lo] + window + right[hi:]
            width *= 2

    def encode_span(self, data: bytes) -> Ids:
        """Encode halves recursively and join them."""
        known = self.spans.get(data)
        if known is not None:
            return known
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.remember(data, self.join(self.encode_span(data[:half]), self.encode_span(data[half:])))

    def encode_match(self, match: str) -> bytes:
        """The stored ids of one match of the split pattern."""
        data = match.encode()
        whole = self.ranks.get(data)
        ids = self.encode_span(data) if whole is None else (whole,)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(self, word: str) -> bytes:
        matches = SPLIT.findall(word)
        if len(matches) == 1:
            return self.encode_match(word)  # remembered as a word, so not as a match too
        return b"".join(map(self.matches.__getitem__, matches))

    def encode(self, text: str) -> bytes:
        """The stored ids of a whole text; matches never merge with each other."""
        return b"".join(map(self.words.__getitem__, words_of(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the stored ids stand for."""
        return self.decode_span(np.frombuffer(ids, ID_TYPE).tolist())

    def decode_span(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode_span(ids[:half]) + self.decode_span(ids[half:])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text: (key, ids binary), one row per input row.

    ``ids`` holds little-endian unsigned 32-bit integers. A null text counts as
    empty and gives no ids. Other columns are ignored, repeated rows are kept,
    and an empty table gives an empty result.
    """
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(ranks)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                keys, texts = batch.slice(start, TEXTS_AT_ONCE).columns
                ids = pa.array([encoder.encode(t) for t in texts.to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([keys, ids], [key, "ids"])

    source = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], key: str = "doc_id") -> DataFrame:
    """Add ``decoded`` (binary) to a table of (key, ids) made by :func:`encode_texts`."""
    ship_library()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TreeEncoder(ranks)
        for batch in batches:
            yield batch.assign(decoded=[encoder.decode(ids) for ids in batch["ids"]])

    source = encoded.select(key, "ids")
    kind = source.schema[key].dataType.simpleString()
    return source.mapInPandas(run, f"`{key}` {kind}, ids binary, decoded binary")


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def bpe_round_trip_job(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    ranks = load_ranks(spark, vocabulary or vocabulary_path())
    encoded = encode_texts(load_table(spark, tables_dir, "documents"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
