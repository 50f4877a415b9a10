"""Sparse matrix products over coordinate tables (i, j, v).

An absent cell is zero. A result cell exists when at least one pair of
present cells meets on the inner index. With ``truncate_terms`` every product
term is truncated toward zero to an integer before it is added, and the
result is a long.

The product is a join on the inner index followed by a grouped sum. A right
factor whose size is proven small is broadcast, so the left matrix is never
shuffled for the join; the grouped sum runs a partial aggregate in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed
from tablekit.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def _term(a: Column, b: Column, truncate_terms: bool) -> Column:
    product = a * b
    return product.cast("long") if truncate_terms else product.cast("double")


def _cells(m: DataFrame) -> DataFrame:
    return m.select(F.col("i").cast("long"), F.col("j").cast("long"), F.col("v"))


def matrix_multiply(
    a: DataFrame,
    b: DataFrame,
    truncate_terms: bool = True,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """C = A × B as cells (i, j, v)."""
    left = _cells(a).select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("av"))
    right = broadcast_if_small(
        _cells(b).select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("bv")), broadcast_rows
    )
    terms = left.join(right, "k").select("i", "j", _term(F.col("av"), F.col("bv"), truncate_terms).alias("t"))
    return terms.groupBy("i", "j").agg(F.sum("t").alias("v"))


def gram(a: DataFrame, truncate_terms: bool = True) -> DataFrame:
    """G = Aᵀ × A as cells (i, j, v) over the column indices of A.

    The join is on the row index of A; each row meets only its own cells,
    so a row with k present cells yields k² terms, bounded by the width of A.
    A is partitioned by row once and both sides of the join are read from
    that one shuffle, so A is scanned and shuffled a single time.
    """
    cells = _cells(a).repartition("i")
    left = cells.select(F.col("i").alias("r"), F.col("j").alias("i"), F.col("v").alias("av"))
    right = cells.select(F.col("i").alias("r"), F.col("j").alias("j"), F.col("v").alias("bv"))
    terms = left.join(right, "r").select("i", "j", _term(F.col("av"), F.col("bv"), truncate_terms).alias("t"))
    return terms.groupBy("i", "j").agg(F.sum("t").alias("v"))


def matrix_chain(
    a: DataFrame,
    b: DataFrame,
    steps: int,
    truncate_terms: bool = True,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    checkpoint_every: int = 8,
) -> DataFrame:
    """C(steps) where C(0) = A and C(t+1) = C(t) × B, each step by :func:`matrix_multiply`.

    A is hash-partitioned by its row index once. A product by a broadcast B
    keeps every row of C in its partition, so each step's grouped sum on
    (i, j) needs no further shuffle. Long chains are checkpointed every
    ``checkpoint_every`` steps to keep the plan small.
    """
    if steps < 0:
        raise ValueError("steps must not be negative")
    current = _cells(a)
    if steps == 0:
        return current
    right = broadcast_if_small(
        _cells(b).select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("bv")), broadcast_rows
    )
    current = current.repartition("i")
    for step in range(1, steps + 1):
        left = current.select("i", F.col("j").alias("k"), F.col("v").alias("av"))
        terms = left.join(right, "k").select(
            "i", "j", _term(F.col("av"), F.col("bv"), truncate_terms).alias("t")
        )
        current = terms.groupBy("i", "j").agg(F.sum("t").alias("v"))
        if checkpoint_every and step % checkpoint_every == 0 and step < steps:
            current = checkpointed(current)
    return current
