"""Collocations: phrases whose words occur together more often than by chance, per language.

Every word starts a suffix of its piece of text, cut off after five words. The
suffixes are split up by their first words, and each group of such prefixes fits
a memory budget: a prefix that starts too many suffixes is made longer by a word.
For each group a task builds the suffix tree below its prefixes on its own. A
phrase occurs as often as the leaves below its node say.

A first pass counts words and, in a table of fixed size, neighbouring pairs. A
suffix ends early where the next pair is too rare to be in a frequent phrase.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed, new_path
from tablekit.llm.pretokens import WordMemory
from tablekit.operators.custom import ship_library
from tablekit.operators.sizing import broadcast_if_small
from tablekit.sources.tables import load_table

LONGEST = 5
MIN_COUNT = 100
TOP = 2_000
NO_LANGUAGE = "und"

# Pieces of text end here; the mark itself can't be part of a word.
PIECE_END = re.compile(rb"[.,;:!?\n-\r]+")
MARK = b"."
# Bits of the number of places in which pairs of words are counted. Pairs that share a place
# are taken for more frequent than they are, which costs time but changes no result.
PAIR_BITS = 26
# Places for which one row says which are frequent.
PLACES_A_ROW = 1 << 16
# Different words or phrases that a task counts before it passes the counts on.
COUNTED = 500_000
PAIRS_AT_ONCE = 4_000_000
# The memory budget: suffixes in the tree of one group.
GROUP_ROWS = 500_000


def words_of(text: str) -> list[bytes]:
    """The words of a text, A-Z as a-z, with marks between pieces."""
    return PIECE_END.sub(b" . ", text.encode().lower()).split()


class PairPlaces:
    """Where pairs of neighbouring words are counted."""

    def __init__(self) -> None:
        # Odd numbers stand for words and 0 for marks.
        self.numbers = WordMemory(lambda word: 0 if word == MARK else xxhash.xxh64_intdigest(word) | 1, limit=COUNTED)

    def places(self, words: list[bytes], lang: str) -> tuple[np.ndarray, np.ndarray]:
        """For each word but the last: the place of it and the next, and whether both are words."""
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.uint64, len(words))
        mixed = numbers[:-1] * np.uint64(0x9E3779B97F4A7C15) + numbers[1:] + np.uint64(xxhash.xxh32_intdigest(lang))
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(64 - PAIR_BITS)).astype(np.int32), (numbers[:-1] > 0) & (numbers[1:] > 0)


def counted_rows(counts: dict[str, Counter]) -> pd.DataFrame:
    """(lang, phrase, n) of what was counted, which is forgotten."""
    rows = [(lang, phrase.decode(), n) for lang, own in counts.items() for phrase, n in own.items()]
    counts.clear()
    return pd.DataFrame(rows, columns=["lang", "phrase", "n"])


def count_words_and_pairs(texts: DataFrame) -> DataFrame:
    """(lang, phrase, place, n): counts of words by language (no place) and of pairs by place (no language)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = defaultdict(Counter)
        pairs, found, waiting = PairPlaces(), [], 0

        def pair_rows() -> pd.DataFrame:
            place, n = np.unique(np.concatenate(found or [np.zeros(0, np.int32)]), return_counts=True)
            found.clear()
            return pd.DataFrame({"lang": None, "phrase": None, "place": place, "n": n})

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words = words_of(text)
                counts[lang].update(words)
                if len(words) > 1:
                    places, both = pairs.places(words, lang)
                    found.append(places[both])
                    waiting += len(words)
                if waiting >= PAIRS_AT_ONCE:
                    yield pair_rows()
                    waiting = 0
            if sum(map(len, counts.values())) >= COUNTED:
                yield counted_rows(counts).assign(place=-1)
        yield counted_rows(counts).assign(place=-1)
        yield pair_rows()

    return texts.mapInPandas(run, "lang string, phrase string, place int, n long")


def frequent_places(pairs: DataFrame, min_count: int) -> np.ndarray:
    """One bit for each place: whether pairs are counted there ``min_count`` times or more."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(PLACES_A_ROW, bool)
        bits[rows["place"].to_numpy() % PLACES_A_ROW] = True
        return pd.DataFrame({"part": [rows["place"].iat[0] // PLACES_A_ROW], "bits": [np.packbits(bits).tobytes()]})

    frequent = pairs.groupBy("place").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count).select("place")
    packed = np.zeros((1 << PAIR_BITS) // 8, np.uint8).reshape(-1, PLACES_A_ROW // 8)
    for part, bits in frequent.groupBy(F.floor(F.col("place") / PLACES_A_ROW)).applyInPandas(pack, "part int, bits binary").collect():
        packed[part] = np.frombuffer(bits, np.uint8)
    return packed.ravel()


def cut_suffixes(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, phrase, n): suffixes of two to five words, each up to the first pair that is too rare."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = defaultdict(Counter)
        pairs = PairPlaces()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words = words_of(text)
                if len(words) < 2:
                    continue
                places, both = pairs.places(words, lang)
                goes_on = both & (frequent[places >> 3] >> (7 - (places & 7)) & 1).astype(bool)
                length = np.zeros(len(places) + LONGEST, np.int64)
                for _ in range(LONGEST - 1):
                    length[: len(places)] = goes_on * (1 + length[1 : len(places) + 1])
                starts = np.flatnonzero(length)
                counts[lang].update([b" ".join(words[i : i + n + 1]) for i, n in zip(starts.tolist(), length[starts].tolist(), strict=True)])
                if len(counts[lang]) >= COUNTED:
                    yield counted_rows(counts)
            if sum(map(len, counts.values())) >= COUNTED:
                yield counted_rows(counts)
        yield counted_rows(counts)

    return texts.mapInPandas(run, "lang string, phrase string, n long")


def group_by_prefix(suffixes: DataFrame, group_rows: int) -> DataFrame:
    """Add ``prefix`` and its length ``depth``: the first words that no more than ``group_rows`` rows share."""
    grouped = suffixes.withColumn("prefix", F.substring_index("phrase", " ", 1)).withColumn("depth", F.lit(1))
    for depth in range(2, LONGEST + 1):
        large = checkpointed(grouped.groupBy("lang", "prefix").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > group_rows))
        if large.isEmpty():
            break
        longer = F.col("rows").isNotNull()
        grouped = grouped.join(broadcast_if_small(large), ["lang", "prefix"], "left").select(
            "lang", "phrase", "n",
            F.when(longer, F.substring_index("phrase", " ", depth)).otherwise(F.col("prefix")).alias("prefix"),
            F.when(longer, depth).otherwise(F.col("depth")).alias("depth"),
        )
    return grouped


def tree_counts(leaves: list[tuple[str, int, int]], min_count: int) -> Iterator[tuple[str, int]]:
    """(phrase, n) of the inner nodes and leaves of two words or more, from (phrase, n, depth) of the leaves.

    The leaves below a node follow each other in order, so the tree is walked without being held.
    A node above its prefix has more leaves in other groups: it is returned however rare it is here.
    """
    path: list[str] = []
    totals: list[int] = []
    prefix = 0
    for phrase, n, depth in [*sorted(leaves, key=lambda leaf: leaf[0] + " "), ("", 0, 0)]:
        words = phrase.split(" ") if phrase else []
        shared = next((i for i, (a, b) in enumerate(zip_longest(path, words)) if a != b), len(path))
        while len(path) > shared:
            total = totals.pop()
            if len(path) > 1 and (total >= min_count or len(path) < prefix):
                yield " ".join(path), total
            path.pop()
            if totals:
                totals[-1] += total
        for word in words[shared:]:
            path.append(word)
            totals.append(0)
        if totals:
            totals[-1] += n
        prefix = depth


def phrase_counts(suffixes: DataFrame, min_count: int, group_rows: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of two to five words that occur ``min_count`` times or more."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        found = [
            (lang, *node)
            for lang, own in rows.groupby("lang")
            for node in tree_counts(list(zip(own["phrase"], own["n"].tolist(), own["depth"].tolist(), strict=True)), min_count)
        ]
        return pd.DataFrame(found, columns=["lang", "phrase", "n"])

    groups = max(1, -(-suffixes.count() // group_rows))
    grouped = group_by_prefix(suffixes, group_rows).withColumn("group", F.pmod(F.xxhash64("lang", "prefix"), F.lit(groups)))
    counted = grouped.select("group", "lang", "phrase", "n", "depth").groupBy("group").applyInPandas(build, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of each language.

    A phrase has 2 to 5 words and occurs ``a`` times, ``min_count`` or more. Cut in two it scores
    floor(1000 * a * n / (l * r)), where ``l`` and ``r`` count its parts and ``n`` all words of the
    language; the cut with the lowest score counts. A phrase that only occurs within one longer
    phrase is left out. Ties go to the higher ``a``, then to the phrase that sorts first. A null
    language counts as ``und`` and a null text as empty; other columns are ignored, and an empty
    table gives an empty result.
    """
    ship_library()
    texts = docs.select(F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    path = new_path(docs.sparkSession, "counts")
    count_words_and_pairs(texts).write.parquet(path)
    both = docs.sparkSession.read.parquet(path)
    words = both.filter((F.col("place") < 0) & (F.col("phrase") != MARK.decode()))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    common = words.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    suffixes = checkpointed(cut_suffixes(texts, frequent_places(both.filter("place >= 0"), min_count)))
    phrases = checkpointed(phrase_counts(suffixes, min_count, group_rows))
    counts = checkpointed(common.unionByName(phrases))

    size = F.size(F.split("phrase", " "))
    cuts = phrases.withColumnRenamed("n", "a").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring(phrase, length(first) + 2)")})
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(19, 0)) * cast(n as decimal(19, 0)) * 1000bd) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))

    # What occurs only within a longer phrase also does within one that is a single word longer.
    longer = phrases.filter(size > 2)
    inner = [F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)")]
    covered = longer.select("lang", F.explode(F.array(*inner)).alias("phrase"), F.col("n").alias("a"))
    kept = lowest.select("lang", "phrase", "cut.*").join(covered, ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language in the documents."""
    return collocations(load_table(spark, tables_dir, "documents"))
