"""Align the tokens of two tokenizers over the same bytes.

Byte offsets at which tokens of both end cut a text into groups. A range of bytes
gives a fragment: tokens before its first such offset, closed groups, and tokens
after the last. Fragments of neighbouring ranges are joined by closing what is
open between them. Joining is associative, so the ranges of a very long text are
aligned by different tasks and joined as a tree.

Ranges are cut for each tokenizer where its own tokens surely end, which is near
the same place for both, but seldom at it.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.checkpoints import checkpointed, new_path
from tablekit.llm.pretokens import WHITE_SPACE
from tablekit.operators.custom import ship_library
from tablekit.operators.sizing import broadcast_if_small
from tablekit.sources.tables import load_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Texts above this length are cut into ranges of about this length.
RANGE_CHARS = 1 << 16
# Fragments joined at a time.
FAN = 8
# Characters worked on at a time, and words whose alignment a task remembers.
CHARS_AT_ONCE = 250_000
REMEMBERED_WORDS = 200_000

# A space that follows anything but white space starts a new token in both tokenizers.
WORD_START = regex.compile(r"(?<=\S)(?= )")
RUNS_INTO_SPACE = tuple(c + " " for c in WHITE_SPACE)
# Where the split pattern of the byte-level tokenizer always ends a match.
BYTE_CUT = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=[^\s\p{L}\p{N}'])(?=[\s\p{L}\p{N}])")
SPACE_MARK = "▁"


class Tokens:
    """Token ids with the byte offset at which each ends."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray):
        self.ids, self.ends = ids, ends

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate((self.ids, other.ids)), np.concatenate((self.ends, other.ends)))

    def __getitem__(self, part: slice) -> Tokens:
        return Tokens(self.ids[part], self.ends[part])

    def upto(self, end: int) -> int:
        """How many tokens end at ``end`` or before."""
        return int(np.searchsorted(self.ends, end, "right"))


def union(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The different values of two sorted arrays."""
    both = np.sort(np.concatenate((one, other)), kind="stable")
    return both[np.diff(both, prepend=-1) > 0]


def common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The values that two sorted arrays without repeats share."""
    both = np.sort(np.concatenate((one, other)), kind="stable")
    return both[1:][np.diff(both) == 0]


def words_of(text: str) -> list[str]:
    """Cut " " + ``text`` before every space that follows anything but white space."""
    text = " " + text
    if any(pair in text for pair in RUNS_INTO_SPACE):
        return WORD_START.split(text)
    return [" " + word for word in text[1:].split(" ")]


def links_of(a: Tokens, b: Tokens) -> np.ndarray:
    """All pairs of tokens that share bytes, as ``a << 16 | b``, for tokens over the same bytes.

    Between two neighbouring ends lies exactly one such pair.
    """
    ends = union(a.ends, b.ends)
    left, right = a.ids[np.searchsorted(a.ends, ends)], b.ids[np.searchsorted(b.ends, ends)]
    return left.astype(np.int64) << 16 | right


def group_texts(a: Tokens, b: Tokens, ends: np.ndarray) -> list[str]:
    """Each group as "a1,a2|b1,b2", where ``ends`` are those of the groups."""
    left, right = list(map(str, a.ids.tolist())), list(map(str, b.ids.tolist()))
    found, i, k = [], 0, 0
    for j, m in zip(np.searchsorted(a.ends, ends, "right").tolist(), np.searchsorted(b.ends, ends, "right").tolist(), strict=True):
        found.append(f"{','.join(left[i:j])}|{','.join(right[k:m])}")
        i, k = j, m
    return found


class Fragment:
    """A range of bytes: open tokens, closed groups (texts and links), open tokens.

    Without any offset at which tokens of both end, ``groups`` is None and all tokens are in ``left``.
    """

    def __init__(self, left: tuple[Tokens, Tokens], groups: list[str] | None, links: np.ndarray, right: tuple[Tokens, Tokens]):
        self.left, self.groups, self.links, self.right = left, groups, links, right

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> Fragment:
        """The fragment of the tokens that end in a range."""
        none = (a[:0], b[:0])
        ends = common(a.ends, b.ends)
        if not len(ends):
            return cls((a, b), None, np.zeros(0, np.int64), none)
        (i, j), (k, m) = (a.upto(ends[0]), a.upto(ends[-1])), (b.upto(ends[0]), b.upto(ends[-1]))
        inner = a[i:j], b[k:m]
        return cls((a[:i], b[:k]), group_texts(*inner, ends[1:]), links_of(*inner), (a[j:], b[m:]))

    def packed(self) -> bytes:
        tokens = [(t.ids, t.ends) for t in (*self.left, *self.right)]
        return pickle.dumps((tokens, self.groups, self.links))

    @classmethod
    def unpacked(cls, data: bytes) -> Fragment:
        tokens, groups, links = pickle.loads(data)
        a, b, c, d = (Tokens(*t) for t in tokens)
        return cls((a, b), groups, links, (c, d))

    def closed_left(self) -> tuple[list[str], np.ndarray]:
        """Groups and links once everything before the fragment is closed."""
        a, b = self.left
        if self.groups is None or not len(a.ends):
            return self.groups or [], self.links
        return [*group_texts(a, b, a.ends[-1:]), *self.groups], np.concatenate((links_of(a, b), self.links))

    def join(self, after: Fragment) -> Fragment:
        """The fragment of both ranges."""
        open_ = self.right if self.groups is not None else self.left
        middle = Fragment.of(open_[0] + after.left[0], open_[1] + after.left[1])
        if self.groups is None:
            left, groups, links = middle.left, middle.groups, middle.links
        elif middle.groups is None:
            left, groups, links = self.left, self.groups, self.links
        else:
            more, more_links = middle.closed_left()
            left, groups, links = self.left, self.groups + more, np.concatenate((self.links, more_links))
        if after.groups is not None:
            return Fragment(left, (groups or []) + after.groups, np.concatenate((links, after.links)), after.right)
        if self.groups is not None and middle.groups is None:
            return Fragment(left, groups, links, middle.left)
        return Fragment(left, groups, links, middle.right)


class TwoTokenizers:
    """Encode ranges of " " + text with both tokenizers."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy, and each thread would hold memory
        self.byte = Tokenizer.from_str(byte_model.decode())
        self.byte.encode_special_tokens = True
        self.piece = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.pieces = [self.piece.id_to_piece(i) for i in range(self.piece.get_piece_size())]
        self.piece_bytes = [
            bytes([int(p[3:-1], 16)]) if self.piece.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(self.pieces)
        ]
        self.piece_sizes = np.array(list(map(len, self.piece_bytes)))
        sizes = {i: len(t) for t, i in self.byte.get_vocab().items()}  # one character stands for each byte
        self.byte_sizes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])

    def neighbours(self) -> set[str]:
        """Characters that follow each other in some piece; between all others a piece always ends."""
        return {p[i : i + 2] for p in self.pieces for i in range(len(p) - 1)}

    def encode(self, a_texts: list[str], b_texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = [e.ids for e in self.byte.encode_batch_fast(a_texts, add_special_tokens=False)]
        # The model puts a space before a text: it stands for the text's own, or is dropped with a line feed that no piece runs across.
        own = [t.startswith(" ") and t != " " for t in b_texts]
        b = self.piece.encode([t[1:] if is_own else "\n" + t for t, is_own in zip(b_texts, own, strict=True)], num_threads=1)
        return a, [ids if is_own else ids[2:] for ids, is_own in zip(b, own, strict=True)]

    def same_bytes(self, text: str, pieces: list[int]) -> bool:
        return b"".join(map(self.piece_bytes.__getitem__, pieces)) == text.encode()

    def fragment(self, a_text: str, b_text: str, a_start: int, b_start: int) -> Fragment | None:
        """The fragment of one range; None if the pieces don't give the text back."""
        (a,), (b,) = self.encode([a_text], [b_text])
        if not self.same_bytes(b_text, b):
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return Fragment.of(Tokens(a, a_start + np.cumsum(self.byte_sizes[a])), Tokens(b, b_start + np.cumsum(self.piece_sizes[b])))


class WordTable:
    """Alignments of words, which begin and end with a token of both tokenizers."""

    def __init__(self, tokenizers: TwoTokenizers):
        self.tokenizers = tokenizers
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 5), np.int64)  # tokens of each kind, groups, links, 1 if the pieces give the word back
        self.links = np.zeros(0, np.int64)
        self.firsts = np.zeros(0, np.int64)

    def add(self, words: list[str]) -> None:
        t = self.tokenizers
        a_ids, b_ids = t.encode(words, words)
        good = [t.same_bytes(w, b) for w, b in zip(words, b_ids, strict=True)]
        kept = [i for i, is_good in enumerate(good) if is_good]
        a = np.array([x for i in kept for x in a_ids[i]], np.int64)
        b = np.array([x for i in kept for x in b_ids[i]], np.int64)
        a, b = Tokens(a, np.cumsum(t.byte_sizes[a])), Tokens(b, np.cumsum(t.piece_sizes[b]))
        last = np.cumsum([len(words[i].encode()) for i in kept])
        ends = common(a.ends, b.ends)
        texts, upto = group_texts(a, b, ends), np.searchsorted(ends, last, "right")
        links = np.searchsorted(union(a.ends, b.ends), last, "right")
        sizes = np.zeros((len(words), 5), np.int64)
        sizes[kept] = np.column_stack(
            (*(np.diff(x, prepend=0) for x in (np.searchsorted(a.ends, last, "right"), np.searchsorted(b.ends, last, "right"), upto, links)), np.ones(len(kept)))
        )
        joined = [""] * len(words)
        for i, start, end in zip(kept, [0, *upto[:-1].tolist()], upto.tolist(), strict=True):
            joined[i] = ";".join(texts[start:end])
        self.numbers.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        self.groups += joined
        self.firsts = np.append(self.firsts, len(self.links) + np.cumsum(sizes[:, 3]) - sizes[:, 3])
        self.links = np.append(self.links, links_of(a, b))
        self.sizes = np.append(self.sizes, sizes, axis=0)

    def align(self, texts: list[str]) -> pd.DataFrame:
        """One row for each text; see ``SUMMARY``."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.clear()
        words = [words_of(text) if text else [] for text in texts]
        new = dict.fromkeys(w for own in words for w in own if w not in self.numbers)
        if new:
            self.add(list(new))
        numbers = [list(map(self.numbers.__getitem__, own)) for own in words]
        every = np.array([n for own in numbers for n in own], np.int64)
        lengths = np.array(list(map(len, words)), np.int64)
        text_of = np.repeat(np.arange(len(texts)), lengths)
        sums = np.column_stack([np.bincount(text_of, self.sizes[every, i], len(texts)) for i in range(5)]).astype(np.int64)
        good = (sums[:, 4] == lengths) & (lengths > 0)
        sums[~good] = 0
        # Links of all words, text by text.
        count = np.where(good[text_of], self.sizes[every, 3], 0)
        place = np.arange(count.sum()) + np.repeat(self.firsts[every] - (np.cumsum(count) - count), count)
        found, times = np.unique(np.repeat(text_of, count) << 32 | self.links[place], return_counts=True)
        cuts = np.searchsorted(found >> 32, np.arange(1, len(texts)))
        digests = [digest([self.groups[n] for n in own]) if is_good else "" for own, is_good in zip(numbers, good.tolist(), strict=True)]
        return summary(sums[:, :4], digests, np.split((found & 0xFFFFFFFF).astype(np.int64), cuts), np.split(times, cuts))


def digest(groups: list[str]) -> str:
    return hashlib.sha256(";".join(groups).encode()).hexdigest()


# Tokens of both kinds, groups and links, the digest of the groups, and each different link with its number.
SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<long>"


def summary(sums: np.ndarray, digests: list[str], links: list[np.ndarray], times: list[np.ndarray]) -> pd.DataFrame:
    columns = dict(zip(("n_a", "n_b", "n_groups", "n_links"), sums.T, strict=True))
    return pd.DataFrame({**columns, "groups_sha256": digests, "links": links, "times": times})


def cut_ranges(text: str, size: int, neighbours: set[str]) -> Iterator[tuple[str, str, int, int]]:
    """(text for the first tokenizer, text for the second, first byte of each) for every range of about ``size`` characters."""
    text = " " + text
    a = b = a_byte = b_byte = 0
    while a < len(text) or b < len(text):
        goal = max(a, b) + size
        found = BYTE_CUT.search(text, min(goal, len(text)))
        a_end = found.start() if found else len(text)
        b_end = min(goal, len(text))
        while b_end < len(text) and text[b_end - 1 : b_end + 1].replace(" ", SPACE_MARK) in neighbours:
            b_end += 1
        yield text[a:a_end], text[b:b_end], a_byte, b_byte
        a_byte += len(text[a:a_end].encode())
        b_byte += len(text[b:b_end].encode())
        a, b = a_end, b_end


def align_texts(
    docs: DataFrame, byte_model: bytes, piece_model: bytes, key: str = "doc_id", text: str = "text", range_chars: int = RANGE_CHARS
) -> DataFrame:
    """(row, key) and the columns of ``SUMMARY`` for every row, written to the shared folder; ``row`` tells rows apart.

    A text that is null or empty, or that the pieces don't give back byte by byte (as one that
    holds the piece model's own mark for spaces), has no tokens.
    """
    ship_library()
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    is_long = F.length("text") > range_chars

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable(TwoTokenizers(byte_model, piece_model))
        for batch in batches:
            part = np.cumsum(batch["text"].str.len()) // CHARS_AT_ONCE
            for _, rows in batch.groupby(part):
                found = table.align(rows["text"].tolist())
                yield pd.concat((rows[["row", "key"]].reset_index(drop=True), found), axis=1)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        neighbours = TwoTokenizers(byte_model, piece_model).neighbours()
        for batch in batches:
            for row, name, value in batch.itertuples(index=False):
                for place, part in enumerate(cut_ranges(value, range_chars, neighbours)):
                    yield pd.DataFrame([(row, name, place, *part)], columns=["row", "key", "place", "a", "b", "a_start", "b_start"])

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = TwoTokenizers(byte_model, piece_model)
        for batch in batches:
            parts = zip(batch["a"], batch["b"], batch["a_start"], batch["b_start"], strict=True)
            yield batch[["row", "key", "place"]].assign(fragment=[found and found.packed() for found in (tokenizers.fragment(*part) for part in parts)])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        parts = rows.sort_values("place")["fragment"]
        joined = None if parts.isna().any() else reduce(Fragment.join, map(Fragment.unpacked, parts)).packed()
        return rows.iloc[:1][["row", "key", "place"]].assign(place=rows["place"].iat[0] // FAN, fragment=[joined])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, name, stored in batch[["row", "key", "fragment"]].itertuples(index=False):
                groups, links = Fragment.unpacked(stored).closed_left() if stored else ([], np.zeros(0, np.int64))
                ids = [x.count(",") + 1 for g in groups for x in g.split("|")]
                found, times = np.unique(links, return_counts=True)
                sums = np.array([[sum(ids[::2]), sum(ids[1::2]), len(groups), len(links)]])
                yield summary(sums, [digest(groups) if groups else ""], [found], [times]).assign(row=row, key=name)

    short = source.filter(~is_long).mapInPandas(whole, f"row long, key {kind}, {SUMMARY}")
    ranges = f"row long, key {kind}, place long"
    parts = checkpointed(source.filter(is_long).mapInPandas(cut, f"{ranges}, a string, b string, a_start long, b_start long"))
    last = parts.agg(F.max("place")).first()[0] or 0
    spread = parts.repartition(max(1, parts.sparkSession.sparkContext.defaultParallelism), "row", "place")
    fragments = spread.mapInPandas(align, f"{ranges}, fragment binary")
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("place") / FAN)).applyInPandas(join, f"{ranges}, fragment binary")
        last //= FAN
    long_ = fragments.mapInPandas(finish, f"row long, key {kind}, {SUMMARY}")
    path = new_path(docs.sparkSession, "aligned")
    both = short.withColumn("row", 2 * F.col("row")).unionByName(long_.withColumn("row", 2 * F.col("row") + 1))
    both.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, n, best): in how many texts a pair of ids is linked, and whether no link of its first id is in more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("link", 16)))
    return counts.withColumn("best", F.col("n") == most)


def align_tokenizers(
    docs: DataFrame, byte_model: bytes, piece_model: bytes, key: str = "doc_id", text: str = "text", range_chars: int = RANGE_CHARS
) -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row.

    Links are pairs of tokens that share bytes, and the count of a pair of ids is the number of
    texts that link it. ``count_sum`` adds up the counts of a text's links, and ``n_best`` says how
    many of them have the highest count of their first id. Texts without tokens (see
    :func:`align_texts`) get zeros and an empty digest. Repeated rows are kept, other columns are
    ignored, and an empty table gives an empty result.
    """
    aligned = align_texts(docs, byte_model, piece_model, key, text, range_chars)
    counts = broadcast_if_small(checkpointed(count_links(aligned)))
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("times"))))
    sums = links.join(counts, "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best"), F.sum(F.col("times") * F.col("n")).alias("total")
    )
    zero = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("best", zero).alias("n_best"), F.coalesce("total", zero).alias("count_sum"), "groups_sha256",
    )


def alignment_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Both tokenizers aligned over every document; their files lie in ``folder`` or where TOKENIZER_DIR says."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    models = [spark.read.format("binaryFile").load(f"{folder}/{name}").first()["content"] for name in (BYTE_FILE, PIECE_FILE)]
    return align_tokenizers(load_table(spark, tables_dir, "documents"), *map(bytes, models))
