"""Vector searches against brute force, with copies, ties and unusable vectors."""

from __future__ import annotations

import math

import numpy as np

from tablekit.llm import neighbours, topk
from tablekit.llm.neighbours import nearest_neighbours
from tablekit.llm.topk import top_inner_products


def _table(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 12)).round(3)
    x[100:160] = x[100]  # copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, [None] * 12), (902, [math.nan] * 12), (903, [math.inf] * 12)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def _expected(x, query, k):
    scores = x @ x[query]
    order = np.lexsort((np.arange(len(x)), -scores.round(9)))
    return [int(i) for i in order if i != query][:k]


def test_top_products_are_exact(spark):
    x, table = _table(spark)
    found = {}
    for r in top_inner_products(table, "id % 50 = 0", 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    whole = np.floor(256 * x)
    assert found == {q: _expected(whole, q, 5) for q in range(0, 400, 50)}
    assert top_inner_products(table.limit(0), "id % 50 = 0", 5).count() == 0


def test_top_products_over_many_blocks(spark, monkeypatch):
    for name, value in {"BLOCK_VECTORS": 50, "BLOCK_QUERIES": 3, "SCORES_AT_ONCE": 200}.items():
        monkeypatch.setattr(topk, name, value)
    x, table = _table(spark)
    whole = np.floor(256 * x)
    found = {}
    for r in top_inner_products(table, "id % 20 = 0", 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == {q: [(i, int(whole[q] @ whole[i])) for i in _expected(whole, q, 5)] for q in range(0, 400, 20)}
    # With fewer vectors than places in the result there is no cutoff.
    few = top_inner_products(table.filter("vec_id < 4"), "id = 0", 5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in few] == [(i, int(whole[0] @ whole[i])) for i in _expected(whole[:4], 0, 5)]


def test_neighbours_reach_their_recall(spark):
    x, table = _table(spark)
    found = nearest_neighbours(table, "id % 20 = 0", 20).collect()
    pairs = {(r["query_id"], r["vec_id"]) for r in found}
    wanted = {(q, i) for q in range(0, 400, 20) for i in _expected(x, q, 20)}
    assert len(pairs) == len(wanted) and len(pairs & wanted) >= 0.9 * len(wanted)
    assert nearest_neighbours(table.limit(0), "id % 20 = 0", 20).count() == 0
    few = nearest_neighbours(table.filter("vec_id < 3"), "id = 0", 20).collect()
    assert [r["rank"] for r in few] == [1, 2]


def test_neighbours_over_many_cells_leaves_and_blocks(spark, monkeypatch):
    for name, value in {"CELL_ROWS": 40, "LEAF_ROWS": 8, "QUERIES_AT_ONCE": 4, "QUERY_BLOCK": 3}.items():
        monkeypatch.setattr(neighbours, name, value)
    x, table = _table(spark)
    sizes = []
    searched = neighbours.kd_boxes
    monkeypatch.setattr(neighbours, "kd_boxes", lambda points, rows: sizes.append(len(found := searched(points, rows))) or found)
    pairs = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(table, "id % 4 = 0", 5).collect()}
    assert sizes[0] >= 8
    wanted = {(q, i) for q in range(0, 400, 4) for i in _expected(x, q, 5)}
    assert len(pairs) == len(wanted) and len(pairs & wanted) >= 0.9 * len(wanted)
