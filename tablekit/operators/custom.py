"""Operators that run user code: scalar (UDF), row expansion (UDTF) and chunked map/reduce.

These are the only operators that run Python on executors. Values travel in
Arrow batches; NULL reaches user code as ``None``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def ship_library() -> None:
    """Pickle this library's functions by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules["tablekit"])


def apply_scalar(
    df: DataFrame, column: str, fn: Callable[[object], object], return_type: DataType | str, out: str
) -> DataFrame:
    """Add ``out`` = ``fn(value)`` for every value of ``column`` (NULL arrives as None)."""
    ship_library()
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out, udf(F.col(column)))


def flat_map_rows(
    df: DataFrame, cols: Sequence[str], fn: Callable[..., Iterable[tuple]], schema: StructType | str
) -> DataFrame:
    """Turn each row into any number of rows: ``fn(*values)`` yields tuples of ``schema``.

    A row that yields nothing is dropped. Runs as an Arrow-batched UDF
    returning an array of structs, expanded with ``inline``.
    """
    ship_library()
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)

    def expand(*values: object) -> list[tuple]:
        return [tuple(r) for r in fn(*values)]

    udf = F.udf(expand, ArrayType(schema), useArrow=True)
    return df.select(F.inline(udf(*[F.col(c) for c in cols])))


def map_reduce(
    df: DataFrame,
    map_fn: Callable[[pd.DataFrame], pd.DataFrame],
    partial_schema: StructType | str,
    keys: Sequence[str],
    merge_exprs: Sequence[Column],
) -> DataFrame:
    """Run ``map_fn`` on every chunk of rows, then merge the partial results by key.

    A chunk is one Arrow batch of a partition (its size is
    ``spark.sql.execution.arrow.maxRecordsPerBatch``). ``merge_exprs`` must be
    associative (sum, min, max, ...) so the result does not depend on how the
    input is cut into chunks. Select only the columns ``map_fn`` needs first:
    the map is opaque to column pruning.
    """
    ship_library()

    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            yield map_fn(chunk)

    partials = df.mapInPandas(run, partial_schema)
    return partials.groupBy(*keys).agg(*merge_exprs)
