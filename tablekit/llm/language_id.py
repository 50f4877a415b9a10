"""Language identification by error-correcting output codes.

Every language has a codeword. One binary classifier per bit predicts that bit
from the character n-grams of a text, and decoding picks the codeword with the
smallest logistic loss, so a few wrong bits do no harm. Where the two best
codewords have nearly the same loss, the text is flagged as ambiguous. The
classifiers also learn from mixes of two languages, whose bits are undecided
where the codewords differ, so that such texts do come out between the two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import held_out
from tablekit.llm.labelled import labelled_sample
from tablekit.operators.custom import ship_library
from tablekit.sources.tables import load_table

UNKNOWN = "und"

# Each n-gram of 1 to 3 characters is counted in one of so many buckets.
BUCKETS = 1 << 13
ORDERS = 3
# Labelled documents per language that the classifiers are fitted on.
PER_LANGUAGE = 400
# A text is ambiguous when the losses of its two best codewords differ by less than this for each
# bit that tells them apart. Of held-out texts in one language, about 1 in 1,000 is below, and about
# 1 in 100 when cut to 40 characters; of texts half in one language and half in another, most are.
MIN_GAP = 0.75
SEED = 7
# Characters that are counted at a time.
CHUNK_CHARS = 1 << 20


def features(text: str) -> np.ndarray | None:
    """Square roots of the n-gram shares of a text, scaled to length 1; None without letters.

    Case and everything but letters are ignored, except that words have ends.
    """
    text = text.lower()
    counts = np.zeros(BUCKETS)
    letters = False
    for start in range(0, len(text), CHUNK_CHARS):
        # The last characters of the chunk before are read again, to start the n-grams that cross.
        again = min(start, ORDERS - 1)
        chunk = text[start - again : start + CHUNK_CHARS]
        codes = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.uint64)
        kinds, places = np.unique(codes, return_inverse=True)
        is_letter = np.array([chr(c).isalpha() for c in kinds.tolist()], bool)
        letters = letters or bool(is_letter.any())
        codes = np.where(is_letter, kinds, np.uint64(32))[places]
        gram = np.zeros(len(codes), np.uint64)
        for order in range(ORDERS):
            gram = gram[: len(codes) - order] * np.uint64(0x100000001B3) + codes[order:] + np.uint64(1)
            bucket = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKETS.bit_length() + 1)
            counts += np.bincount(bucket[max(0, again - order) :].astype(np.int64), minlength=BUCKETS)
    if not letters:
        return None
    shares = np.sqrt(counts)
    return (shares / np.linalg.norm(shares)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language.

    Up to 5 languages get the exhaustive code, in which each way to part the
    languages in two is a bit. More languages get random bits, of which the
    draw with the largest least distance is taken.
    """
    if languages <= 5:
        parts = range(1, max(2, 1 << (languages - 1)))
        return np.array([[1 if part >> i & 1 else -1 for part in parts] for i in range(languages)])
    rng = np.random.default_rng(SEED)
    bits = 15 + 5 * math.ceil(math.log2(languages))

    def spread(code: np.ndarray) -> int:
        return int((code @ code.T - bits * np.eye(languages)).max())

    return min((rng.choice([-1, 1], (languages, bits)) for _ in range(50)), key=spread)


@dataclass
class LanguageModel:
    """Languages, their codewords and one linear classifier per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """The language of a text, its probability among the codewords and whether another is about as likely."""
        x = features(text) if self.languages else None
        if x is None:
            return UNKNOWN, 0.0, False
        margins = x @ self.weights + self.bias
        losses = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        shares = np.exp(losses.min() - losses)
        best, *others = np.argsort(losses, kind="stable")[:2].tolist()
        ambiguous = any(losses[i] - losses[best] < MIN_GAP * (self.codes[i] != self.codes[best]).sum() for i in others)
        return self.languages[best], float(shares[best] / shares.sum()), bool(ambiguous)


def with_mixes(rows: list[np.ndarray], targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of all texts, and a mix of two texts for every other one, where the two differ in language.

    Each text gives half of the n-grams, and the target of a bit is the mean of both. ``rows`` is
    emptied on the way, so that the features are held once.
    """
    rng = np.random.default_rng(SEED)
    size = len(rows)
    one = rng.permutation(size)[: size // 2]
    other = rng.integers(size, size=len(one))
    differ = (targets[one] != targets[other]).any(axis=1)
    one, other = one[differ], other[differ]
    x = np.empty((size + len(one), BUCKETS), np.float32)
    for i in reversed(range(size)):
        x[i] = rows.pop()
    for i, (a, b) in enumerate(zip(one, other, strict=True), size):
        x[i] = np.sqrt((x[a] ** 2 + x[b] ** 2) / 2)
    return x, np.concatenate((targets, (targets[one] + targets[other]) / 2)).astype(np.float32)


def fit_bits(x: np.ndarray, targets: np.ndarray, steps: int = 300, rate: float = 20.0, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions for all bits at once (targets from -1 to 1), by gradient descent with momentum."""
    weights, bias = np.zeros((x.shape[1], targets.shape[1]), np.float32), np.zeros(targets.shape[1], np.float32)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        pull = ((targets + 1) / 2 - 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30)))) / len(x)
        speed = 0.9 * speed + rate * (x.T @ pull - decay * weights)
        bias_speed = 0.9 * bias_speed + pull.sum(axis=0)
        weights += speed
        bias += bias_speed
    return weights, bias


def fit_language_model(
    docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", per_language: int = PER_LANGUAGE
) -> LanguageModel:
    """Fit on a bounded sample of the rows of ``docs`` that have a label.

    Without any labelled text the model knows no language.
    """
    sample = labelled_sample(docs, label, per_language, key, text)
    known = [(x, name) for x, name in zip(map(features, sample.pop("text")), sample["label"], strict=True) if x is not None]
    languages = sorted({name for _, name in known})
    codes = codewords(len(languages)) if languages else np.zeros((0, 1))
    if not known:
        return LanguageModel([], codes, np.zeros((BUCKETS, 1)), np.zeros(1))
    place = {name: i for i, name in enumerate(languages)}
    targets = codes[[place[name] for _, name in known]]
    rows = [x for x, _ in known]
    known.clear()
    weights, bias = fit_bits(*with_mixes(rows, targets))
    return LanguageModel(languages, codes, weights, bias)


def language_of(text: Column, model: LanguageModel) -> Column:
    """(lang_pred, score, ambiguous) of a whole text, as a struct column.

    ``ambiguous`` says that another language is about as likely. A null text, a
    text without letters and any text under a model that knows no language get
    ``und`` with score 0 and are not ambiguous.
    """
    ship_library()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return F.pandas_udf(run, "lang_pred string, score double, ambiguous boolean")(F.coalesce(text, F.lit("")))


def predict_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score, ambiguous) for every row.

    Repeated rows are kept, other columns are ignored, and an empty table gives
    an empty result.
    """
    found = docs.select(key, language_of(F.col(text), model).alias("_found"))
    return found.select(key, "_found.lang_pred", "_found.score", "_found.ambiguous")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the ids is held out from learning."""
    docs = load_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    return predict_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous"
    )
