"""Operators on texts: exact round trips, brute-force versions and odd rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import os
import pathlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tablekit.llm import simhash, warc
from tablekit.llm.bpe import ID_TYPE, TreeEncoder, decode_ids, encode_texts, vocabulary_path
from tablekit.llm.chat import ChatTemplate, chat_digests, escape, format_conversations, unescape
from tablekit.llm.language_id import features, fit_language_model, predict_languages
from tablekit.llm.pretokens import SPLIT, load_ranks
from tablekit.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups
from tablekit.llm.token_counts import UnigramTrie, rank_log_probabilities, token_count
from tablekit.llm.toxicity import fit_toxicity_model, score_toxicity
from tablekit.llm.warc import read_archives, write_archives

# Made-up texts: empty, null, repeated, very long, with white space of all kinds and without letters.
ODD_TEXTS = ["", None, "a", "a", "x" * 50_000, " \n  tab\tand\x1c  space   ", "12 34", "naïve \U0001f600 's", "word " * 9_000]


@pytest.fixture(scope="module")
def ranks(spark):
    return load_ranks(spark, vocabulary_path())


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None if i % 3 else "en", "s", 5, 6, 7) for i, text in enumerate(ODD_TEXTS)]
    # The last columns clash with names that operators use.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, ids int, fp int")


def test_bpe_equals_the_public_encoder(ranks):
    public = tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    own, rng = TreeEncoder(ranks), random.Random(1)
    pieces = ["ab", " ", "  ", "\n", "é", "thth", "aaaa", "1", "'s", ".", "\x1c", "\U0001f600", "a" * 50, "zq" * 30, "=-="]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(1_000)] + ["a" * 20_001, "abc" * 9_000]
    for text in texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, ID_TYPE).tolist() == public.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_bpe_round_trip_of_odd_rows(odd_docs, ranks):
    decoded = decode_ids(encode_texts(odd_docs, ranks), ranks).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert encode_texts(odd_docs.limit(0), ranks).count() == 0


def test_bpe_remembers_a_word_once(ranks):
    own = TreeEncoder(ranks)
    own.encode("once more, once")
    assert own.words and not own.words.keys() & own.matches.keys()


def test_bpe_of_many_texts_in_a_batch(spark, ranks):
    docs = spark.range(0, 1_001, numPartitions=1).selectExpr("id AS doc_id", "if(id % 7 = 0, null, concat('text ', id)) AS text")
    own = TreeEncoder(ranks)
    found = {r["doc_id"]: bytes(r["ids"]) for r in encode_texts(docs, ranks).collect()}
    assert found == {r["doc_id"]: own.encode(r["text"] or "") for r in docs.collect()}


def test_token_counts_equal_all_segmentations():
    log_probabilities = {b"a": -1.5, b"b": -1.7, b"c": -2.1, b"ab": -2.9, b"bc": -2.2, b"abc": -4.05, b"ca": -3.3}
    trie, rng = UnigramTrie(log_probabilities, limit=40), random.Random(2)

    def best(data: bytes) -> int:
        found = []
        for cuts in itertools.product([False, True], repeat=len(data) - 1):
            ends = [i for i, cut in enumerate(cuts, 1) if cut] + [len(data)]
            parts = [data[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in log_probabilities for p in parts):
                found.append((-sum(log_probabilities[p] for p in parts), len(parts)))
        return min(found)[1]

    for _ in range(200):
        data = bytes(rng.choices(b"abc", k=rng.randint(1, 8)))
        assert trie.count(data) == best(data)


def test_token_counts_of_odd_rows(odd_docs, ranks):
    counted = odd_docs.select("text", token_count(F.col("text"), rank_log_probabilities(ranks)).alias("n")).collect()
    assert all((r["n"] == 0) == (not r["text"]) for r in counted)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(60)]
    for text in texts[:20]:  # near copies, each with one word changed
        parts = text.split()
        parts[rng.randrange(120)] = "changed"
        texts.append(" ".join(parts))
    texts += [texts[0].upper(), "", None, " \n", "one two", "ONE  two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [fingerprint(t or "") for t in texts]
    groups = list(range(len(texts)))
    for _ in texts:
        groups = [min(groups[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4) for a in prints]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert found == dict(enumerate(groups))
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == set(groups)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("depth", [12, 2])
def test_links_are_whole_over_many_leaves(spark, monkeypatch, depth):
    """With few levels a tree, pairs of quarters shape the leaves."""
    monkeypatch.setattr(simhash, "LEAF_ROWS", 40)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 30)
    monkeypatch.setattr(simhash, "MAX_DEPTH", depth)
    rng = random.Random(8)
    values = {rng.getrandbits(64) for _ in range(400)}
    for value in list(values):
        for bits in (1, 3, 4, 5):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = np.array(sorted(values), np.uint64).view(np.int64)
    links = simhash.near_links(spark.createDataFrame([(int(v),) for v in signed], "fp long")).collect()
    near = np.bitwise_count(signed.view(np.uint64)[:, None] ^ signed.view(np.uint64)) <= 4
    place = {int(v): i for i, v in enumerate(signed)}

    def groups(pairs):
        root = list(range(len(signed)))

        def top(i):
            while root[i] != i:
                i = root[i]
            return i

        for a, b in pairs:
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
        return [top(i) for i in range(len(signed))]

    assert groups((place[r["node"]], place[r["parent"]]) for r in links) == groups(np.argwhere(near).tolist())


def test_one_row_stays_of_each_group_whatever_the_keys(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    rows = [(None, one), (None, two), (None, two), (7, three), (7, one), (7, one.upper()), (3, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [((r["text"] or "").lower(), r["doc_id"]) for r in drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and set(kept) == {("", 3), (one, 7), (two, None), (three, 7)}


def test_languages_of_held_out_documents(spark, data_dir, odd_docs):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    known = fit_language_model(docs.filter("doc_id % 3 > 0"))
    found = predict_languages(docs.filter("doc_id % 3 = 0"), known).join(docs, "doc_id").filter("lang is not null")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    odd = {r["doc_id"]: r["lang_pred"] for r in predict_languages(odd_docs, known).collect()}
    assert [i for i, name in odd.items() if name == "und"] == [0, 1, 6]
    assert features("12 ") is None


@pytest.mark.parametrize("languages", [["de", "en"], ["de", "en", "es", "fr"]])
def test_texts_in_two_languages_are_ambiguous(spark, data_dir, languages):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).filter(F.col("lang").isin(languages))
    known = fit_language_model(docs.filter("doc_id % 3 > 0"))
    texts = docs.filter("doc_id % 3 = 0 and length(text) >= 400").orderBy("doc_id").select("lang", "text").toPandas()
    german, english = (texts["text"][texts["lang"] == lang].str[:400].tolist()[:200] for lang in ("de", "en"))
    both = [known.predict(f"{one} {other}")[2] for one, other in zip(german, english)]
    assert sum(both) >= 0.75 * len(both)
    short = [known.predict(text[:60])[2] for text in german + english]
    assert sum(short) <= 0.03 * len(short)


def test_toxicity_of_held_out_documents(spark, data_dir, odd_docs):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    model = fit_toxicity_model(docs, labels.filter("doc_id % 3 > 0"))
    found = score_toxicity(docs.join(labels.filter("doc_id % 3 = 0"), "doc_id", "left_semi"), model).join(labels, "doc_id")
    clean, toxic = found.filter("toxic = 0"), found.filter("toxic = 1")
    assert clean.filter("predicted = 1").count() <= 0.02 * clean.count()
    assert toxic.filter("predicted = 1").count() >= 0.8 * toxic.count()
    assert score_toxicity(odd_docs, model).filter("score between 0 and 1").count() == len(ODD_TEXTS)
    assert score_toxicity(odd_docs, None).filter("score = 0").count() == len(ODD_TEXTS)


def test_chat_reads_back_and_marks_loss(spark):
    # Made-up turns that hold the template's own control strings.
    control = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|"
    turns = [(1, 1, "assistant", control), (1, 0, "user", control), (2, 0, "assistant", None), (2, 0, "odd\\role\n", "x"), (None, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_digests(table).collect()}
    assert unescape(escape(control)) == control
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["first_fault"]) == (2, len(control), None)
    assert found[2]["first_fault"] == "assistant after start" and found[None]["n_turns"] == 1
    learned = format_conversations(table, ChatTemplate()).filter("loss and conversation = '1'").collect()
    assert [unescape(r["text"]) for r in learned] == [control]


def test_chat_hashes_cover_every_turn(spark):
    # Made-up turns.
    said = [("user", "a|b <|im_end|>"), ("assistant", "first\n"), ("user", ""), ("assistant", "naïve \U0001f600")]
    rows = [(7, i, role, text) for i, (role, text) in enumerate(said)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    (found,) = chat_digests(table).collect()
    turns = "".join(f"{role}\n{text}\n" for role, text in said)
    learned = "".join(text for role, text in said if role == "assistant")
    assert found["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
    assert (found["loss_chars"], found["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_digests(table.limit(0)).count() == 0


def test_archives_of_no_pages(spark, scratch_dir):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch_dir + "/archives")
    assert read_archives(spark, scratch_dir + "/archives").count() == 0


def test_archives_keep_every_page(spark, scratch_dir):
    big = "".join(random.Random(5).choices("abcdefgh", k=17_000_000))  # above the size that a zero byte ends
    rows = [(1, "http://a.invalid/\r\nx", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", big), (6, "u", "\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, scratch_dir + "/archives")
    found = {int(r["page_id"]): r for r in read_archives(spark, scratch_dir + "/archives").collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: "2", 2: None, 3: "4", 4: None, 5: None, 6: None}
    assert all(bytes(found[i]["payload"]).decode() == (html or "") for i, _, html in rows if i in (2, 4, 5, 6))
    assert found[1]["payload_bytes"] == 4 and found[1]["payload_digest"] == found[2]["payload_digest"]


def test_archives_are_closed_by_their_bytes(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(warc, "CHUNKS_PER_ARCHIVE", 2)
    rng = random.Random(6)
    rows = [(i, "u", "".join(rng.choices("abcdefgh", k=rng.randint(0, 30_000)))) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    write_archives(pages, scratch_dir + "/archives")
    sizes = [f.stat().st_size for f in pathlib.Path(scratch_dir, "archives").glob("part-*")]
    assert len(sizes) > 5 and max(sizes) < 2 * (20_000 + 30_000)
    found = {int(r["page_id"]): r for r in read_archives(spark, scratch_dir + "/archives").collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        assert bytes(found[i]["payload"]).decode() == html
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
