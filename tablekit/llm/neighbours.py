"""Approximate nearest neighbours by largest inner product, over stable projections.

One more component makes all vectors equally long, so the largest inner product
is the smallest distance. Random Gaussian projections to a few dimensions are
stable: a projected squared distance is the true one times a chi-square variable.
A kd-tree over the projections yields neighbours in the order of their projected
distance, and each is verified with its whole vector. The search of a query stops
when a vector that beats its k-th neighbour would, by the chi-square distribution,
almost surely have been projected nearer than all that is left.

The upper part of the tree shares the vectors out over Spark's tasks. A query
first searches its own cell. With the neighbours found there, the same test picks
the other cells it still has to visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed
from tablekit.llm.vectors import best_of_each_query, dimensions_of, first_copies, usable_vectors
from tablekit.operators.custom import ship_library
from tablekit.sources.tables import load_table

PROJECTED = 8
# Chance with which the stopping test keeps a true neighbour.
CONFIDENCE = 0.97
SEED = 5
# Vectors that shape the upper part of the tree, the size of its cells and of the leaves below.
SAMPLE_ROWS = 20_000
CELL_ROWS = 8_192
LEAF_ROWS = 512
MAX_CELLS = 4_096
QUERIES_AT_ONCE = 2_048
# Queries of one cell above this number are cut into blocks, which search the cell one by one.
QUERY_BLOCK = 32_768


def chi_square_bound(degrees: int, confidence: float) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(confidence) * math.sqrt(spread)) ** 3


def kd_boxes(points: np.ndarray, leaf_rows: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Leaves of a kd-tree over all space: (low corner, high corner, rows)."""
    side = np.full(points.shape[1], np.inf)
    open_, done = [(-side, side, np.arange(len(points)))], []
    while open_:
        low, high, rows = open_.pop()
        own = points[rows]
        axis = int(np.argmax(own.max(axis=0) - own.min(axis=0))) if len(rows) else 0
        middle = float(np.median(own[:, axis])) if len(rows) else 0.0
        inside = own[:, axis] < middle
        if len(rows) <= leaf_rows or not inside.any():
            done.append((low, high, rows))
            continue
        upto, beyond = high.copy(), low.copy()
        upto[axis] = beyond[axis] = middle
        open_ += [(low, upto, rows[inside]), (beyond, high, rows[~inside])]
    return done


def box_distances(points: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    total = np.zeros((len(points), len(lows)))
    for axis in range(points.shape[1]):
        x = points[:, axis, None]
        total += np.maximum(np.maximum(lows[:, axis] - x, x - highs[:, axis]), 0) ** 2
    return total


@dataclass
class Projection:
    """Projects vectors, lengthened to the norm of the longest one, and queries."""

    matrix: np.ndarray
    longest: float

    def vectors(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (x**2).sum(axis=1), 0))
        return x @ self.matrix[:-1] + rest[:, None] * self.matrix[-1]

    def queries(self, q: np.ndarray) -> np.ndarray:
        return q @ self.matrix[:-1]

    def radius(self, q: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Projected squared distance within which anything better than ``score`` almost surely lies."""
        distance = (q**2).sum(axis=1) + self.longest**2 - 2 * score
        return np.maximum(distance, 0) * chi_square_bound(self.matrix.shape[1], CONFIDENCE) + 1e-9


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products, added component by component so that equal rows score equally."""
    total = np.zeros(len(a))
    for axis in range(a.shape[1]):
        total += a[:, axis] * b[:, axis]
    return total


def search_cell(
    projection: Projection, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int
) -> pd.DataFrame:
    """The k best vectors of a cell for each query; ``floor`` is the k-th score that a query already has."""
    leaves = kd_boxes(projection.vectors(vectors), LEAF_ROWS)
    lows, highs = np.stack([leaf[0] for leaf in leaves]), np.stack([leaf[1] for leaf in leaves])
    nearness = box_distances(projection.queries(queries), lows, highs)
    order = np.argsort(nearness, axis=1)
    # Up to k + 1 copies of a vector are there, so ties at rank k fit in 2k + 1 places; one more is the query itself.
    places = 2 * k + 2
    scores, found = np.full((len(queries), places), -np.inf), np.full((len(queries), places), -1)
    for turn in range(len(leaves)):
        leaf_of = order[:, turn]
        reached = np.maximum(-np.partition(-scores, k, axis=1)[:, k], floor)
        waiting = nearness[np.arange(len(queries)), leaf_of] <= projection.radius(queries, reached)
        if not waiting.any():
            break
        for leaf in np.unique(leaf_of[waiting]):
            at = np.flatnonzero(waiting & (leaf_of == leaf))
            rows = leaves[leaf][2]
            merged = np.concatenate((scores[at], queries[at] @ vectors[rows].T), axis=1)
            names = np.concatenate((found[at], np.broadcast_to(rows, (len(at), len(rows)))), axis=1)
            best = np.argpartition(-merged, places - 1, axis=1)[:, :places]
            scores[at], found[at] = np.take_along_axis(merged, best, 1), np.take_along_axis(names, best, 1)
    query, place = np.nonzero(found >= 0)
    row = found[query, place]
    out = pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row], "score": exact_products(queries[query], vectors[row])})
    out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out.groupby("query_id", sort=False).head(k)


def nearest_neighbours(table: DataFrame, query_filter: str, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest vectors found for each query.

    ``query_filter`` is an SQL condition on ``id`` that picks the queries; every
    other row is a candidate. Scores are inner products in double precision, and
    ties go to the smaller id. Vectors that are null, zero or hold null or
    non-finite components take no part; shorter ones count as filled up with
    zeros. An empty table gives an empty result. Only the sample that shapes the
    cells reaches the Spark driver.
    """
    ship_library()
    dimensions = dimensions_of(table, vector)
    vectors = usable_vectors(table, key, vector, dimensions)
    vectors = checkpointed(vectors.filter(F.exists("vector", lambda x: x != 0)))
    candidates = checkpointed(first_copies(vectors, k))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = candidates.agg(F.count("id"), F.sqrt(F.max(norm))).first()
    matrix = np.random.default_rng(SEED).normal(size=(dimensions + 1, PROJECTED))
    projection = Projection(matrix, longest or 0.0)
    sample = candidates.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    points = projection.vectors(np.stack(sample)) if len(sample) else np.zeros((0, PROJECTED))
    cells = kd_boxes(points, len(points) / min(MAX_CELLS, max(1.0, rows / CELL_ROWS)))
    lows, highs = np.stack([cell[0] for cell in cells]), np.stack([cell[1] for cell in cells])

    def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = projection.vectors(np.stack(batch["vector"]))
                yield batch.assign(cell=box_distances(at, lows, highs).argmin(axis=1))

    def visits(first: bool, count: bool):
        """The cells that each query visits, or only how many queries visit each cell."""

        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), QUERIES_AT_ONCE):
                    part = batch.iloc[i : i + QUERIES_AT_ONCE]
                    q = np.stack(part["vector"])
                    away = box_distances(projection.queries(q), lows, highs)
                    at, cell = np.arange(len(q)), away.argmin(axis=1)
                    if not first:
                        near = away <= projection.radius(q, part["floor"].to_numpy())[:, None]
                        near[at, cell] = False
                        at, cell = np.nonzero(near)
                    if count:
                        visited, n = np.unique(cell, return_counts=True)
                        yield pd.DataFrame({"cell": visited, "n": n})
                    else:
                        yield part.iloc[at].assign(cell=cell)

        return route

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, ids = np.stack(group["vector"][~asks]), group["id"][~asks].to_numpy()
        asking = group[asks]
        parts = [asking.iloc[i : i + QUERIES_AT_ONCE] for i in range(0, len(asking), QUERIES_AT_ONCE)]
        return pd.concat(
            [search_cell(projection, ids, x, p["id"].to_numpy(), np.stack(p["vector"]), p["floor"].to_numpy(), k) for p in parts]
        )

    columns = "id long, vector array<double>"
    placed = checkpointed(candidates.mapInPandas(home, f"{columns}, cell long"))
    # A cell that the sample made too large is cut into blocks, and its queries visit each.
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("id") / (2 * CELL_ROWS)).cast("int").alias("blocks"))
    placed = placed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    told = ["id", "vector", F.lit(float("-inf")).alias("floor"), F.lit(False).alias("asks")]

    def found_by(queries: DataFrame, first: bool) -> DataFrame:
        asking = queries.select("id", "vector", "floor")
        load = asking.mapInPandas(visits(first, True), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
        # Neither vectors nor queries of a group outgrow their blocks, so a task's memory is bounded.
        plan = blocks.join(load, "cell").select("cell", "blocks", F.ceil(F.col("n") / QUERY_BLOCK).cast("int").alias("turns"))
        plan = F.broadcast(checkpointed(plan))  # at most MAX_CELLS rows
        sent = asking.mapInPandas(visits(first, False), f"{columns}, floor double, cell long").join(plan, "cell")
        sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        sent = sent.withColumn("turn", F.pmod(F.xxhash64("id"), "turns").cast("int"))
        asked = placed.join(plan, "cell").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
        group = ["cell", "block", "turn"]
        both = asked.select(*group, *told).union(sent.select(*group, "id", "vector", "floor", F.lit(True)))
        return both.groupBy(*group).applyInPandas(search, "query_id long, vec_id long, score double")

    queries = vectors.filter(query_filter).withColumn("floor", F.lit(float("-inf")))
    near = checkpointed(best_of_each_query(found_by(queries, True), k))
    floors = near.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("_floor"))
    informed = queries.join(floors, "id", "left").select("id", "vector", F.coalesce("_floor", "floor").alias("floor"))
    return best_of_each_query(near.drop("rank").unionByName(found_by(informed, False)), k)


def neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_neighbours(load_table(spark, tables_dir, "embeddings"), "id % 20 = 0", 20)
