"""Log probabilities of whole texts under a causal self-attention model and under word counts.

Texts are read as words in lower case (A-Z only) with a single space before each.
The words are counted over all texts to learn from. From these counts follow a
base score, which takes every word by itself, and how frequent each token id is.
A small attention model learns from all ids of the same texts how they follow on
each other: it starts from excerpts, then every task goes on with its own texts, and
what they have learned is averaged. The model then scores every text in overlapping
windows, each id once.

Most words of a text are among the most frequent ones, whose counts every task
has. Only the others are joined with the table of all counts.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed, new_path
from tablekit.llm.attention import LEAD, WINDOW, Classes, count_follows, learn_stream, score_stream, train
from tablekit.llm.common import held_out
from tablekit.llm.pretokens import SPLIT, load_ranks
from tablekit.llm.recurrent import Adam, Parameters
from tablekit.operators.custom import ship_library
from tablekit.sources.tables import load_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# The end of a text counts as a word, and no other word is empty.
END = b""
# Words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
# Every task gets the counts of words that make up more than one in so many of all words. There can't
# be more of them than that, and there are far fewer.
COMMON_SHARE = 1 << 21
# The attention model starts from so many texts, and from so many excerpts of each on average.
# After that it learns from all texts at this rate.
SAMPLE_TEXTS = 5_000
EXCERPTS = 16
STEPS = 3_000
RATE = 0.001
# Ids learned from or scored at a time, unless one text has more.
IDS_AT_ONCE = 1_000_000
SEED = 9


def words_of(text: str) -> list[bytes]:
    """The words of a text: runs without ASCII white space, A-Z as a-z."""
    return text.encode().lower().split()


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """(word binary, n): how often each word occurs; the end of each text counts as a word too."""
    ship_library()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch["text"]:
                counts.update(words_of(value))
                counts[END] += 1
                if len(counts) >= COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    counted = texts.select(F.coalesce(text, F.lit("")).alias("text")).mapInPandas(run, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class IdEncoder:
    """Token ids of words, each with a space before it; one more id stands for the end of a text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1

    def encode(self, words: list[bytes]) -> np.ndarray:
        return self.encoding.encode_to_numpy(b" ".join([b"", *words]).decode()).astype(np.int32)

    def framed(self, words: list[bytes]) -> np.ndarray:
        """The ids of a text between those that give its first id a context and that of its end."""
        return np.concatenate((np.full(LEAD + 1, self.end, np.int32), self.encode(words), [self.end]), dtype=np.int32)


def id_counts(counts: DataFrame, ranks: dict[bytes, int]) -> np.ndarray:
    """How often each token id occurs in all texts, from the counts of their words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = IdEncoder(ranks)
        total = np.zeros(encoder.end + 1)
        for batch in batches:
            for word, n in zip(batch["word"], batch["n"], strict=True):
                np.add.at(total, encoder.encode([word]) if word else encoder.end, n)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"id": found, "n": total[found]})

    total = np.zeros(max(ranks.values()) + 2)
    found = counts.mapInPandas(run, "id int, n double").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total[found["id"].to_numpy(int)] = found["n"]
    return total


def encoded_texts(texts: DataFrame, text: str, ranks: dict[bytes, int]) -> DataFrame:
    """(ids binary): the framed token ids of every text, computed once."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = IdEncoder(ranks)
        for batch in batches:
            yield pd.DataFrame({"ids": [encoder.framed(words_of(value)).tobytes() for value in batch["text"]]})

    path = new_path(texts.sparkSession, "encoded")
    texts.select(F.coalesce(text, F.lit("")).alias("text")).mapInPandas(run, "ids binary").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def streams_of(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The ids of successive texts, about IDS_AT_ONCE at a time, unless one text has more."""
    for batch in batches:
        texts, size = [], 0
        for ids in batch["ids"]:
            texts.append(ids)
            size += len(ids) // 4
            if size >= IDS_AT_ONCE:
                yield np.frombuffer(b"".join(texts), np.int32)
                texts, size = [], 0
        if texts:
            yield np.frombuffer(b"".join(texts), np.int32)


def follow_counts(encoded: DataFrame, counts: np.ndarray) -> np.ndarray:
    """How often each frequent id follows on each other in all texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = count_follows(counts, streams_of(batches)).ravel()
        found = np.flatnonzero(total)
        yield pd.DataFrame({"pair": found, "n": total[found]})

    total = count_follows(counts, [])
    found = encoded.mapInPandas(run, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    total.ravel()[found["pair"].to_numpy(int)] = found["n"]
    return total


def excerpts(encoded: DataFrame, rows: int, end: int, sample_texts: int) -> np.ndarray:
    """Windows of successive ids to start from, of a number that doesn't depend on that of the texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                stream = np.concatenate((np.frombuffer(b"".join(batch["ids"]), np.int32), np.full(WINDOW + 1, end, np.int32)))
                rng = np.random.default_rng(zlib.crc32(stream.tobytes()))
                starts = rng.integers(0, len(stream) - WINDOW, size=EXCERPTS * len(batch))
                yield pd.DataFrame({"ids": [stream[i : i + WINDOW + 1].tobytes() for i in starts]})

    draw = F.pmod(F.xxhash64("ids", F.lit(SEED)), F.lit(1 << 30)) / F.lit(1 << 30)
    picked = encoded.filter(draw < sample_texts / max(1, rows))
    found = sorted(picked.mapInPandas(run, "ids binary").toPandas()["ids"])
    return np.frombuffer(b"".join(found), np.int32).reshape(-1, WINDOW + 1)


def learn_from_all(encoded: DataFrame, classes: Classes, network: Parameters, rate: float = RATE) -> Parameters:
    """The weights after every id of all texts has been learned from.

    Each task goes on from ``network`` with its own texts. The results are averaged, each as heavy
    as the windows behind it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = {name: value.copy() for name, value in network.items()}
        adam = Adam(own, rate)
        windows = sum(learn_stream(classes, own, adam, stream) for stream in streams_of(batches))
        if windows:
            weights = np.concatenate([value.ravel() for value in own.values()]).astype(float)
            yield pd.DataFrame({"at": np.arange(len(weights)), "weight": weights * windows, "windows": windows})

    learned = encoded.mapInPandas(run, "at int, weight double, windows long").groupBy("at")
    found = learned.agg((F.sum("weight") / F.sum("windows")).alias("weight")).toPandas().sort_values("at")["weight"].to_numpy(np.float32)
    if not len(found):
        return network
    ends = np.cumsum([value.size for value in network.values()])
    parts = np.split(found, ends[:-1])
    return {name: part.reshape(value.shape) for (name, value), part in zip(network.items(), parts, strict=True)}


@dataclass
class LanguageModel:
    """What the texts to learn from have taught: all word counts, the common ones, and the attention model."""

    counts: DataFrame
    tokens: int
    words: int
    common: dict[bytes, int]
    ranks: dict[bytes, int]
    classes: Classes
    network: Parameters


def fit_language_model(
    texts: DataFrame, vocabulary: str, text: str = "text", sample_texts: int = SAMPLE_TEXTS, steps: int = STEPS, common_share: int = COMMON_SHARE
) -> LanguageModel:
    """Count the words of all ``texts`` and fit the attention model to all of their ids.

    ``sample_texts`` and ``steps`` only say how the weights start. They depend a little on how the
    texts are dealt to tasks. Without any texts, all ids are equally likely.
    """
    ship_library()
    ranks = load_ranks(texts.sparkSession, vocabulary)
    counts = checkpointed(word_counts(texts, text))
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = counts.filter((F.col("word") != END) & (F.col("n") > tokens / common_share)).toPandas()
    common = dict(zip(map(bytes, top["word"]), top["n"].tolist(), strict=True))
    ends = counts.filter(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common[END] = ends
    found = id_counts(counts, ranks)
    encoded = encoded_texts(texts, text, ranks)
    windows = excerpts(encoded, ends, len(found) - 1, sample_texts)
    classes, network = train(found, windows, steps, follows=follow_counts(encoded, found))
    network = learn_from_all(encoded, classes, network)
    return LanguageModel(counts, tokens, words, common, ranks, classes, network)


def score_texts(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, base_score, score) of every row; the scores are log10 probabilities.

    The tokens are the words of the text and its end. ``n_known`` counts those that occur in the
    texts learned from, and ``base_score`` adds up log10((c + 0.5) / (N + 0.5 * (V + 1))), where c is
    a token's count, N that of all and V that of different ones. ``score`` is what the attention
    model says. A null text counts as empty, repeated rows are kept, other columns are ignored and
    an empty table gives an empty result.
    """
    ship_library()
    common, ranks, classes, network = model.common, model.ranks, model.classes, model.network

    def score(streams: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(s) for s in streams])
        return score_stream(classes, network, np.concatenate(streams), sizes) / math.log(10)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = IdEncoder(ranks)
        logs = {word: math.log10(n + 0.5) for word, n in common.items()}
        known_end = int(common[END] > 0)
        for batch in batches:
            sizes, known, sums, rare, times, streams, scores, waiting = [], [], [], [], [], [], [], 0
            for value in batch["text"]:
                words = words_of(value)
                found = list(map(logs.get, words))
                others: Counter[bytes] = Counter()
                if None in found:
                    others.update([word for word, log in zip(words, found, strict=True) if log is None])
                    found = [log for log in found if log is not None]
                sizes.append(len(words) + 1)
                known.append(len(found) + known_end)
                sums.append(math.fsum(found) + logs[END])
                rare.append(list(others))
                times.append(list(others.values()))
                streams.append(encoder.framed(words))
                waiting += len(streams[-1])
                if waiting >= IDS_AT_ONCE:
                    scores.append(score(streams))
                    streams, waiting = [], 0
            if streams:
                scores.append(score(streams))
            found = {"n_tokens": sizes, "known": known, "logs": sums, "rare": rare, "times": times}
            yield pd.DataFrame({"row": batch["row"], "key": batch["key"], **found, "score": np.concatenate(scores or [[]])})

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    columns = "n_tokens long, known long, logs double, rare array<binary>, times array<long>, score double"
    path = new_path(docs.sparkSession, "scored")
    source.mapInPandas(run, f"row long, key {docs.schema[key].dataType.simpleString()}, {columns}").write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))))
    counted = rare.join(model.counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"),
    )
    total = F.log10(F.lit(model.tokens + 0.5 * (model.words + 1)))
    return scored.join(counted, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"),
        "score",
    )


def language_model_job(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The log probability of every document; a fifth of the ids is held out from learning."""
    docs = load_table(spark, tables_dir, "documents")
    aside: Column = held_out(F.col("doc_id"), 1)
    model = fit_language_model(docs.filter(~aside), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", aside.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
