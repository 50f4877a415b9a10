"""Text probabilities: word counts against a plain calculation, and the attention model on held-out texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm.attention import HIDDEN, LEAD, attend, frequent_tokens, gradient, log_probabilities, score_stream, train
from tablekit.llm.language_model import VOCABULARY_FILE, encoded_texts, fit_language_model, follow_counts, id_counts, score_texts, words_of


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in which each word says which comes next, with odd rows and clashing columns."""
    rng = random.Random(4)
    names = ["Red", "green", "blue", "grey", "pink", "black"]
    follow = {name: rng.sample(names, 2) for name in names}
    rows = [(1_000, None), (1_001, ""), (1_002, " \t\n"), (1_003, "unheard-of \x85 wörds"), (1_004, "x" * 30_000), (None, "red"), (7, "red")]
    for i in range(300):
        words = [rng.choice(names)]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        rows.append((i, " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({"row": F.lit(1), "key": F.lit("k"), "n": F.lit(2)})


def test_scores_follow_from_the_counts_of_all_words(docs, vocabulary):
    learned = docs.filter("doc_id < 250")
    model = fit_language_model(learned, vocabulary, steps=400, common_share=6)  # few common words: most are joined
    found = score_texts(docs, model).collect()
    counts = Counter(w for r in learned.collect() for w in [*words_of(r["text"]), b""])
    size = sum(counts.values()) + 0.5 * (len(counts) + 1)
    assert len(found) == docs.count()
    wanted = sorted(
        (r["doc_id"] or 0, len(tokens), sum(t in counts for t in tokens), round(sum(math.log10((counts[t] + 0.5) / size) for t in tokens), 6))
        for r in docs.collect()
        for tokens in [[*words_of(r["text"] or ""), b""]]
    )
    assert wanted == sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found)
    # Texts that were not learned from: the order of words must help.
    new = [r for r in found if r["doc_id"] is not None and 250 <= r["doc_id"] < 300]
    assert sum(r["score"] for r in new) > 0.7 * sum(r["base_score"] for r in new)
    assert score_texts(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(docs, vocabulary):
    model = fit_language_model(docs.limit(0), vocabulary)
    found = {r["doc_id"]: r for r in score_texts(docs.filter("doc_id >= 1000"), model).collect()}
    assert found[1_001]["score"] == pytest.approx(-math.log10(len(model.ranks) + 1), abs=1e-4)
    assert all(r["n_known"] == 0 and r["base_score"] == 0 for r in found.values())


def test_every_text_is_learned_from(docs, vocabulary):
    learned = docs.filter("doc_id < 250")
    model = fit_language_model(learned, vocabulary, sample_texts=0)  # nothing to start from
    assert np.abs(model.network["class"]).max() > 0
    encoded = encoded_texts(learned, "text", model.ranks)
    counts = id_counts(model.counts, model.ranks)
    frequent = frequent_tokens(counts).tolist()
    pairs = Counter(pair for r in encoded.collect() for pair in pairwise(np.frombuffer(r["ids"], np.int32).tolist()))
    found = follow_counts(encoded, counts)
    end = len(counts) - 1  # texts follow on each other in any order, with ends between them
    assert all(found[j, i] == pairs[a, b] for i, a in enumerate(frequent) for j, b in enumerate(frequent) if (a, b) != (end, end))


@pytest.fixture(scope="module")
def trained():
    windows = np.random.default_rng(1).integers(0, 300, (50, 33))
    counts = np.bincount(windows.ravel(), minlength=400).astype(float)
    return (windows, *train(counts, windows, 30, rate=0.05))


def test_probabilities_add_up(trained):
    windows, classes, network = trained
    ids = np.arange(400)
    hidden = attend(network, classes.place[windows[:1, :-1]])[0][0, :1]
    each = log_probabilities(network, np.repeat(hidden, 400, axis=0), classes.place[ids]) + classes.rare[ids]
    assert np.exp(each).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_equals_small_differences(trained):
    windows, classes, network = trained
    exact = {name: value.astype(float) for name, value in network.items()}
    places = classes.place[windows]

    def loss() -> float:
        hidden = attend(exact, places[:, :-1])[0].reshape(-1, HIDDEN)
        return -log_probabilities(exact, hidden, places[:, LEAD + 1 :].ravel()).mean()

    for name, slope in gradient(exact, places[:, :-1], places[:, LEAD + 1 :]).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = exact[name][at]
        exact[name][at] = before + 1e-3
        up = loss()
        exact[name][at] = before - 1e-3
        down = loss()
        exact[name][at] = before
        assert (up - down) / 2e-3 == pytest.approx(slope[at], rel=0.02)


def test_windows_score_every_token_once(trained):
    windows, classes, network = trained
    stream = windows[:40].ravel()
    whole = score_stream(classes, network, stream, np.array([len(stream)]))
    # Any token is scored from at least the lead before it, so texts that overlap by the lead add up.
    cut = LEAD + 24 * 7 + 1
    parts = [stream[:cut], stream[cut - LEAD - 1 :]]
    apart = score_stream(classes, network, np.concatenate(parts), np.array([len(p) for p in parts]))
    assert whole[0] == pytest.approx(apart.sum(), rel=1e-5)
