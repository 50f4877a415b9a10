"""Toxicity scores of whole texts from a bidirectional recurrent network.

A text is read as overlapping windows of words. Each word enters the network
through a word input and a character input: how much likelier toxic texts are to
hold the word itself, and to hold the runs of characters in it. So inflected and
compound forms of an insult count too. The network reads a window in both
directions, pools its states by attention and gives the window a score; the text
gets the highest score of its windows.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed
from tablekit.llm.common import held_out
from tablekit.llm.labelled import labelled_sample
from tablekit.llm.pretokens import WordMemory
from tablekit.llm.recurrent import Adam, Parameters, forward, gradient, new_parameters, sigmoid
from tablekit.operators.custom import ship_library
from tablekit.sources.tables import load_table

WORD = re.compile(r"\w+")
RUN_LENGTHS = (3, 4, 5)

WINDOW = 48
STRIDE = 32
HIDDEN = 8
# Labelled documents of each class that the network is fitted on.
PER_CLASS = 2_000
# Windows scored at a time.
BATCH_WINDOWS = 4_096
BATCH_TEXTS_SCORED = 500
# A word or run of characters counts as if it had been seen in so many more texts of the usual mix.
PRIOR_TEXTS = 2.0
SEED = 11
# Training: rounds, steps in each and texts in a step.
ROUNDS = 4
STEPS = 80
BATCH_TEXTS = 128


def runs(word: str) -> list[str]:
    """The runs of 3 to 5 characters in a word, its start and end marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for n in RUN_LENGTHS for i in range(len(marked) - n + 1)]


def evidence(toxic: np.ndarray, texts: np.ndarray, share: float) -> np.ndarray:
    """Log odds of "toxic" in texts that hold a feature, less those of all texts."""
    inside = (toxic + PRIOR_TEXTS * share) / (texts - toxic + PRIOR_TEXTS * (1 - share))
    return (np.log(inside) - np.log(share / (1 - share))).astype(np.float32)


# The inputs of a word: its own evidence, and the highest and the mean of its runs.
INPUTS = 3


def windows(words: int) -> np.ndarray:
    """First word of each window over a text of so many words; the last window ends with the text."""
    return np.unique(np.minimum(np.arange(0, max(1, words), STRIDE), max(0, words - WINDOW)))


def cut(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of word inputs, with a mask of the places that hold a word before ``ends``."""
    places = starts[:, None] + np.arange(WINDOW)
    mask = (places < ends[:, None]).astype(np.float32)
    if not len(inputs):
        return np.zeros((*places.shape, INPUTS), np.float32), mask
    return inputs[np.minimum(places, len(inputs) - 1)] * mask[:, :, None], mask


@dataclass
class ToxicityModel:
    """Evidence of words and of runs of characters, and the network's weights."""

    words: dict[str, float]
    runs: dict[str, float]
    network: Parameters

    def inputs(self, word: str) -> tuple[float, float, float]:
        of_runs = [self.runs.get(r, 0.0) for r in runs(word)]
        return self.words.get(word, 0.0), max(of_runs), sum(of_runs) / len(of_runs)


def window_logits(network: Parameters, inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The network's logit for each window, a bounded number at a time."""
    found = [
        forward(network, *cut(inputs, starts[i : i + BATCH_WINDOWS], ends[i : i + BATCH_WINDOWS]))[0]
        for i in range(0, len(starts), BATCH_WINDOWS)
    ]
    return np.concatenate(found) if found else np.zeros(0, np.float32)


def score_texts(texts: list[str], word_rows: WordMemory, network: Parameters) -> np.ndarray:
    """The highest window score of each text."""
    inputs, starts, ends, firsts, offset, count = [], [], [], [], 0, 0
    for text in texts:
        words = WORD.findall(text.lower())
        inputs.append(np.array(list(map(word_rows.__getitem__, words)), np.float32).reshape(-1, INPUTS))
        at = windows(len(words)) + offset
        offset += len(words)
        starts.append(at)
        ends.append(np.full(len(at), offset))
        firsts.append(count)
        count += len(at)
    if not count:
        return np.zeros(0)
    logits = window_logits(network, np.concatenate(inputs), np.concatenate(starts), np.concatenate(ends))
    return sigmoid(np.maximum.reduceat(logits, firsts).astype(np.float64))


class Vocabulary:
    """Numbers for the features of the sampled texts, and in how many texts each occurs."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}

    def number(self, feature: str) -> int:
        return self.numbers.setdefault(feature, len(self.numbers))

    def evidence(self, per_text: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(texts, toxic texts) that hold each feature."""
        texts, bad = np.zeros(len(self.numbers)), np.zeros(len(self.numbers))
        for found, label in zip(per_text, toxic, strict=True):
            texts[found] += 1
            bad[found] += label
        return texts, bad


def fit_toxicity(sample: pd.DataFrame, rounds: int = ROUNDS) -> ToxicityModel | None:
    """Train on texts with labels 0 and 1; None unless both occur.

    A text's own label is left out of the evidence that its words bring in
    training, as it is for texts the network hasn't seen. In each round every
    text is represented by the window that scores highest so far.
    """
    sample = sample.drop_duplicates("text")
    toxic = sample["label"].to_numpy(np.float32)
    if not 0 < toxic.sum() < len(toxic):
        return None
    share = float(toxic.mean())
    word_ids, run_ids = Vocabulary(), Vocabulary()
    # The runs of word i are every_run[run_ends[i] : run_ends[i + 1]].
    every_run, run_ends = array("i"), array("q", [0])
    texts = []
    for text in sample.pop("text"):
        words = WORD.findall(text.lower())
        ids = np.array([word_ids.number(w) for w in words], np.int32)
        for i, w in zip(ids.tolist(), words, strict=True):
            if i == len(run_ends) - 1:
                every_run.extend([run_ids.number(r) for r in runs(w)])
                run_ends.append(len(every_run))
        texts.append(ids)
    every_run, run_ends = np.frombuffer(every_run, np.int32) if every_run else np.zeros(0, np.int32), np.frombuffer(run_ends, np.int64)

    def runs_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs of several words, the first of each word and their numbers."""
        sizes = run_ends[words + 1] - run_ends[words]
        firsts = np.cumsum(sizes) - sizes
        return every_run[np.arange(sizes.sum()) + np.repeat(run_ends[words] - firsts, sizes)], firsts, sizes

    distinct = [np.unique(ids) for ids in texts]
    held = [np.unique(runs_of(ids)[0]) for ids in distinct]
    word_texts, word_toxic = word_ids.evidence(distinct, toxic)
    run_texts, run_toxic = run_ids.evidence(held, toxic)

    inputs = []
    for ids, own, label in zip(texts, distinct, toxic, strict=True):
        rows = np.zeros((len(own), INPUTS), np.float32)
        if len(own):
            of_runs, firsts, sizes = runs_of(own)
            of_runs = evidence(run_toxic[of_runs] - label, run_texts[of_runs] - 1, share)
            rows[:, 0] = evidence(word_toxic[own] - label, word_texts[own] - 1, share)
            rows[:, 1] = np.maximum.reduceat(of_runs, firsts)
            rows[:, 2] = np.add.reduceat(of_runs, firsts) / sizes
        inputs.append(rows[np.searchsorted(own, ids)])
    lengths = np.array([len(x) for x in inputs])
    offsets = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    places = [windows(n) for n in lengths]
    starts = np.concatenate([at + o for at, o in zip(places, offsets, strict=True)])
    text_of = np.repeat(np.arange(len(places)), [len(at) for at in places])
    ends = (offsets + lengths)[text_of]
    everything = np.concatenate(inputs)

    rng = np.random.default_rng(SEED)
    network = new_parameters(INPUTS, HIDDEN, rng)
    adam = Adam(network, rate=0.02)
    # Before the first round, the strongest input stands for a window's score.
    parts = [slice(i, i + BATCH_WINDOWS) for i in range(0, len(starts), BATCH_WINDOWS)]
    logits = np.concatenate([cut(everything, starts[part], ends[part])[0].max(axis=(1, 2)) for part in parts])
    for _ in range(rounds):
        best = np.lexsort((logits, text_of))[np.append(np.flatnonzero(np.diff(text_of)), len(text_of) - 1)]
        x, mask = cut(everything, starts[best], ends[best])
        for _ in range(STEPS):
            part = rng.choice(len(best), min(len(best), BATCH_TEXTS), replace=False)
            adam.step(gradient(network, x[part], mask[part], toxic[part], np.ones(len(part), np.float32)))
        logits = window_logits(network, everything, starts, ends)

    def table(ids: Vocabulary, in_toxic: np.ndarray, in_all: np.ndarray) -> dict[str, float]:
        values = evidence(in_toxic, in_all, share)
        return {name: float(values[i]) for name, i in ids.numbers.items() if in_all[i] > 1}

    return ToxicityModel(table(word_ids, word_toxic, word_texts), table(run_ids, run_toxic, run_texts), network)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = PER_CLASS
) -> ToxicityModel | None:
    """Fit on a bounded sample of the rows of ``docs`` that ``labels`` marks with 0 or 1.

    The labels are sampled first, so that only a few texts are looked up and none are shuffled.
    """
    marks = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).filter("_label in (0, 1)").distinct()
    counts = {r["_label"]: r["count"] for r in marks.groupBy("_label").count().collect()}
    share = F.when(F.col("_label") == 1, per_class / max(1, counts.get(1, 0))).otherwise(per_class / max(1, counts.get(0, 0)))
    draw = F.pmod(F.xxhash64("_key", F.lit(SEED)), F.lit(1 << 30)) / F.lit(1 << 30)
    picked = F.broadcast(marks.filter(draw < share))
    marked = checkpointed(docs.select(key, text).join(picked, F.col(key) == F.col("_key")))
    return fit_toxicity(labelled_sample(marked, "_label", per_class, key, text))


def toxicity_of(text: Column, model: ToxicityModel | None) -> Column:
    """The toxicity score of a whole text, from 0 to 1.

    A null text counts as empty, and an empty text gets the score of a window
    without words. Without a model (no labels of both kinds) every score is 0.
    """
    ship_library()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = WordMemory(model.inputs) if model else None
        for batch in batches:
            texts, scores = batch.tolist(), np.zeros(len(batch))
            for i in range(0, len(texts) if model else 0, BATCH_TEXTS_SCORED):
                part = slice(i, i + BATCH_TEXTS_SCORED)
                scores[part] = score_texts(texts[part], rows, model.network)
            yield pd.Series(scores)

    return F.pandas_udf(run, "double")(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, predicted) for every row; predicted is 1 from score 0.5 on.

    Repeated rows are kept, other columns are ignored, and an empty table gives
    an empty result.
    """
    scored = docs.select(key, toxicity_of(F.col(text), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = load_table(spark, tables_dir, "documents")
    labels = load_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
