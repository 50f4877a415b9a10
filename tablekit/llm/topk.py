"""Exact top-k inner products of integer vectors by a three-phase uniform threshold.

The components of all vectors are shared out over a few nodes, and a score is the
sum of the nodes' partial scores.

1. Every node lists its best partial scores for each query. The listed vectors are
   scored in full, and the k-th best score is a safe cutoff.
2. The queries take their cutoff, divided by the number of nodes, back to all
   nodes. A vector that stays below this threshold at every node stays below the
   cutoff in total, so the entries at or above it suffice.
3. Of these, vectors whose known partial scores leave the cutoff within reach are
   scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed
from tablekit.llm.vectors import best_of_each_query, dimensions_of, first_copies, usable_vectors
from tablekit.operators.custom import ship_library
from tablekit.sources.tables import load_table

NODES = 2
SCALE = 256
# Largest blocks of vectors and queries that meet in one task, and the scores held at a time.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096
SCORES_AT_ONCE = 4_000_000
ENTRY = "node int, query_id long, vec_id long, part long"


def partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; in floating point only where no sum can be rounded."""
    if len(vectors) and float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1] < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def node_entries(vectors: DataFrame, queries: DataFrame, dimensions: int, rows: int, asked: int, k: int | None) -> DataFrame:
    """Partial scores (node, query_id, vec_id, part) from all nodes.

    With ``k``, the k best per query and block; without, those that reach the
    query's ``threshold``. Each block of vectors meets each block of queries.
    """
    ship_library()
    width = max(1, math.ceil(dimensions / NODES))
    vector_blocks, query_blocks = max(1, math.ceil(rows / BLOCK_VECTORS)), max(1, math.ceil(asked / BLOCK_QUERIES))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    sides = vectors.select(
        F.lit(False).alias("asks"), "id", "vector", F.lit(0.0).alias("threshold"), block(vector_blocks).alias("i"), every(query_blocks).alias("j")
    ).union(queries.select(F.lit(True), "id", "vector", "threshold", every(vector_blocks).alias("i"), block(query_blocks).alias("j")))
    shared = sides.withColumn("node", every(NODES)).withColumn("vector", F.slice("vector", F.col("node") * width + 1, F.lit(width)))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy(bool)
        found = []
        if asks.any() and not asks.all():
            vectors, queries = np.stack(group["vector"][~asks]), np.stack(group["vector"][asks])
            ids, query_ids = group["id"][~asks].to_numpy(), group["id"][asks].to_numpy()
            thresholds = group["threshold"][asks].to_numpy()
            step = max(1, SCORES_AT_ONCE // len(ids))
            for at in range(0, len(query_ids), step):
                scores = partial_scores(queries[at : at + step], vectors)
                if k is None:
                    query, vector = np.nonzero(scores >= thresholds[at : at + step, None])
                else:
                    best = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
                    query, vector = np.repeat(np.arange(len(best)), best.shape[1]), best.ravel()
                found.append(pd.DataFrame({"query_id": query_ids[at + query], "vec_id": ids[vector], "part": scores[query, vector]}))
        entries = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "part": []}, dtype="int64")
        return entries.assign(node=group["node"].iat[0])[["node", "query_id", "vec_id", "part"]]

    entries = shared.groupBy("node", "i", "j").applyInPandas(compare, ENTRY)
    return entries.filter("query_id <> vec_id")


def exact_scores(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the whole inner product to pairs of ids."""
    asked = vectors.select(F.col("id").alias("query_id"), F.col("vector").alias("_q"))
    found = vectors.select(F.col("id").alias("vec_id"), F.col("vector").alias("_v"))
    products = F.zip_with("_q", "_v", lambda a, b: a * b)
    score = F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x)
    return pairs.join(found, "vec_id").join(asked, "query_id").select("query_id", "vec_id", score.alias("score"))


def top_inner_products(table: DataFrame, query_filter: str, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best vectors for each query, ties to the smaller id.

    Components count as floor(scale * x). ``query_filter`` is an SQL condition on
    ``id`` that picks the queries; every other row is a candidate. Vectors that are
    null or hold null or non-finite components take no part; shorter ones count
    as filled up with zeros. An empty table gives an empty result.
    """
    dimensions = dimensions_of(table, vector)
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    vectors = checkpointed(usable_vectors(table, key, vector, dimensions).withColumn("vector", whole))
    candidates = checkpointed(first_copies(vectors, k))
    queries = vectors.filter(query_filter).withColumn("threshold", F.lit(0.0))
    rows, asked = candidates.count(), queries.count()

    listed = node_entries(candidates, queries, dimensions, rows, asked, k + 1).select("query_id", "vec_id").distinct()
    cutoffs = best_of_each_query(exact_scores(listed, vectors), k).groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count("score").alias("n"))
    # With fewer than k scores there is no cutoff yet, and everything suffices.
    cutoff = F.when(F.col("n") == k, F.col("cutoff").cast("double")).otherwise(F.lit(float("-inf")))
    informed = checkpointed(
        queries.drop("threshold").join(cutoffs, queries["id"] == cutoffs["query_id"], "left").select("id", "vector", F.coalesce(cutoff, F.lit(float("-inf"))).alias("cutoff"))
    )
    sent = node_entries(candidates, informed.select("id", "vector", (F.col("cutoff") / NODES).alias("threshold")), dimensions, rows, asked, None)
    seen = sent.groupBy("query_id", "vec_id").agg(F.sum("part").alias("known"), F.count("part").alias("nodes"))
    bounds = informed.select(F.col("id").alias("query_id"), "cutoff")
    reach = F.col("known") + F.when(F.col("nodes") < NODES, (NODES - F.col("nodes")) * F.col("cutoff") / NODES).otherwise(0.0)
    within = seen.join(bounds, "query_id").filter((F.col("cutoff") == float("-inf")) | (reach >= F.col("cutoff")))
    return best_of_each_query(exact_scores(within.select("query_id", "vec_id"), vectors), k)


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest inner products for every embedding whose id is divisible by 50."""
    return top_inner_products(load_table(spark, tables_dir, "embeddings"), "id % 50 = 0", 5)
