"""Aligned tokenizers against a plain version that encodes whole texts and compares all pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm.alignment import BYTE_FILE, PIECE_FILE, align_tokenizers

BYTE_OF = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
BYTE_OF |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in BYTE_OF.values())}


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in (BYTE_FILE, PIECE_FILE)]


def spans(tokens):
    """(id, first byte, end) of each token."""
    at, found = 0, []
    for i, data in tokens:
        found.append((i, at, at + len(data)))
        at += len(data)
    return found


def brute_force(texts, files):
    byte = Tokenizer.from_str(files[0].decode())
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    aligned, counts = [], Counter()
    for text in texts:
        groups, links = [], []
        if text:
            encoded = byte.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(BYTE_OF[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
            b = [(i, piece.id_to_piece(i)) for i in piece.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if piece.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                a, b = spans(a), spans(b)
                first = 0
                for end in sorted({e for *_, e in a} & {e for *_, e in b}):
                    own = [[t for t in side if first <= t[1] and t[2] <= end] for side in (a, b)]
                    groups.append("|".join(",".join(str(t[0]) for t in side) for side in own))
                    links += [(x[0], y[0]) for x in own[0] for y in own[1] if x[1] < y[2] and y[1] < x[2]]
                    first = end
        aligned.append((groups, links))
        counts.update(set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [
        (
            sum(g.split("|")[0].count(",") + 1 for g in groups), sum(g.split("|")[1].count(",") + 1 for g in groups), len(groups), len(links),
            sum(counts[link] == most[link[0]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for groups, links in aligned
    ]


def made_up_texts():
    rng = random.Random(8)
    parts = ["the", "thth", " ", "  ", "\n", "\t", "'s", "'", "12", "7", ".", ",", "é", "中文", "\U0001f600", "<|endoftext|>", "<s>", "\x1c", "　", "er", "Wor", "ld", "ﬁ", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]
    return [None, "", " ", "a", "a", "▁", "a ▁ b", "中" * 3_000, "x" * 3_000, "word " * 900, *texts]


@pytest.mark.parametrize("range_chars", [25, 100_000])
def test_equals_brute_force_however_texts_are_cut(spark, files, range_chars):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"key": F.lit(1), "row": F.lit(2), "n": F.lit(3)})
    found = {r["doc_id"]: tuple(r)[1:] for r in align_tokenizers(docs.repartition(4), *files, range_chars=range_chars).collect()}
    wanted = brute_force(texts, files)
    assert [i for i in range(len(texts)) if found[i] != wanted[i]] == []
    assert align_tokenizers(docs.limit(0), *files).count() == 0
