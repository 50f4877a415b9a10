"""Products of the tall matrix A (matrix_cells) and the square matrix B (factor_cells).

Both are coordinate tables (i, j, v); an absent cell is zero. Every product
term is truncated toward zero to an integer before it is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators.matrix import gram, matrix_chain, matrix_multiply
from tablekit.sources.tables import load_table

CHAIN_STEPS = 3


def matrix_product(a: DataFrame, b: DataFrame) -> DataFrame:
    """C = A × B with truncated terms: (i, j, v bigint)."""
    return matrix_multiply(a, b, truncate_terms=True)


MATRIX_PRODUCT_SQL = """
SELECT a.i AS i, b.j AS j, CAST(sum(CAST(trunc(a.v * b.v) AS BIGINT)) AS BIGINT) AS v
FROM matrix_cells a JOIN factor_cells b ON a.j = b.i
GROUP BY a.i, b.j
"""


def matrix_gram(a: DataFrame) -> DataFrame:
    """G = Aᵀ × A with truncated terms: (i, j, v bigint), symmetric."""
    return gram(a, truncate_terms=True)


MATRIX_GRAM_SQL = """
SELECT a.j AS i, b.j AS j, CAST(sum(CAST(trunc(a.v * b.v) AS BIGINT)) AS BIGINT) AS v
FROM matrix_cells a JOIN matrix_cells b ON a.i = b.i
GROUP BY a.j, b.j
"""


def matrix_chain_product(a: DataFrame, b: DataFrame, steps: int = CHAIN_STEPS) -> DataFrame:
    """C(steps) with C(0) = A and C(t+1) = C(t) × B, truncating every term."""
    return matrix_chain(a, b, steps, truncate_terms=True)


def _chain_sql(steps: int) -> str:
    """SQL for C(steps): one product step per common table expression."""
    parts = ["c0 AS (SELECT i, j, v FROM matrix_cells)"]
    for t in range(1, steps + 1):
        parts.append(
            f"c{t} AS (SELECT c.i AS i, b.j AS j, CAST(sum(CAST(trunc(c.v * b.v) AS BIGINT)) AS BIGINT) AS v"
            f" FROM c{t - 1} c JOIN factor_cells b ON c.j = b.i GROUP BY c.i, b.j)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT i, j, v FROM c{steps}"


MATRIX_CHAIN_SQL = _chain_sql(CHAIN_STEPS)


# Jobs over a directory of Parquet tables: (spark, tables_dir) -> DataFrame.


def matrix_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix_product(load_table(spark, tables_dir, "matrix_cells"), load_table(spark, tables_dir, "factor_cells"))


def matrix_gram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix_gram(load_table(spark, tables_dir, "matrix_cells"))


def matrix_chain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix_chain_product(
        load_table(spark, tables_dir, "matrix_cells"), load_table(spark, tables_dir, "factor_cells")
    )
