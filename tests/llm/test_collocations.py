"""Collocations against a plain version that counts every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablekit.llm.collocations import COUNTED, collocations, tree_counts


def plain(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            inside = any(
                len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in candidates.items()
            )
            if not inside:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with a passage that repeats, words of odd characters and a very long text."""
    rng = random.Random(5)
    words = ["The", "the", "of", "a\x01", "a", "b", "été", "\x1c", " ", "x-y", "'s"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "; "]
    passage = "once upon a time there was an old king; the end"

    def text(n):
        return "".join(rng.choice(words) + rng.choice(ends) for _ in range(n)) + rng.choice(["", passage])

    made = [(rng.choice(["en", "de", None]), text(rng.randint(0, 60))) for _ in range(250)]
    return [*made, ("en", None), ("en", ""), ("fr", "only here"), ("de", text(4_000)), ("en", "b " * 500)]


@pytest.mark.parametrize("group_rows", [40, 100_000])
def test_equals_the_plain_version(spark, rows, group_rows):
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"n": F.lit(1), "phrase": F.lit("x"), "place": F.lit(3)})
    found = collocations(docs.repartition(3), min_count=8, top=60, group_rows=group_rows).collect()
    assert sorted(map(tuple, found)) == sorted(plain(rows, 8, 60))


def test_marks_end_phrases_after_very_many_words(spark):
    # A made-up text with more different words than a task remembers.
    rows = [("en", " ".join(f"w{i}" for i in range(COUNTED)) + " old red, green." * 20)]
    found = collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=8).collect()
    assert [r["phrase"] for r in found] == ["old red"]
    assert list(map(tuple, found)) == plain(rows, 8, 60)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_tree_counts_add_up_leaves():
    leaves = [("a b c", 3, 1), ("a b", 2, 1), ("a b\x01", 1, 1), ("b c d e f", 4, 3), ("b c d e", 1, 3)]
    assert dict(tree_counts(leaves, 4)) == {"a b": 5, "b c": 5, "b c d": 5, "b c d e": 5, "b c d e f": 4}
