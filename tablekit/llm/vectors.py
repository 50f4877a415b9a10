"""Clean vector tables for search, with copies of a vector reduced to those a top-k can need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, key: str, vector: str, dimensions: int) -> DataFrame:
    """(id, vector array<double>): one row per key, shorter vectors filled up with zeros.

    Rows with a null key, a null vector or a component that is null, NaN or
    infinite are left out. Of rows that repeat a key, the smallest vector counts.
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    rows = table.select(F.col(key).alias("id"), values.alias("vector")).dropna()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    padding = F.array_repeat(F.lit(0.0), F.lit(dimensions) - F.size("vector"))
    filled = rows.filter(F.coalesce(finite, F.lit(False))).withColumn("vector", F.concat("vector", padding))
    return filled.groupBy("id").agg(F.min("vector").alias("vector"))


def dimensions_of(table: DataFrame, vector: str) -> int:
    """Length of the longest vector."""
    return max(0, table.agg(F.max(F.size(vector))).first()[0] or 0)


def first_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Of equal vectors, the ``k + 1`` rows with the smallest ids.

    Equal vectors have equal scores and ties go to small ids, so a query, itself
    perhaps among them, never needs more.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    return vectors.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= k + 1).drop("_copy")


def best_of_each_query(scored: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): highest scores first, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
