"""Projections, filters, sorts, top-k and set operations.

Each is one declarative step, so Catalyst can push filters and projections
into the scan and fuse neighbouring steps into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.missing import any_missing, is_floating, is_missing, nan_to_null
from tablekit.operators.positions import leading_rows


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project by name, in the order given."""
    return df.select(*[F.col(n) for n in names])


def select_positions(df: DataFrame, positions: Sequence[int] | slice) -> DataFrame:
    """Project by 0-based column position, or by a half-open ``slice`` of them."""
    cols = df.columns
    if isinstance(positions, slice):
        picked = cols[positions]
    else:
        for p in positions:
            if not -len(cols) <= p < len(cols):
                raise IndexError(f"column position {p} out of range for {len(cols)} columns")
        picked = [cols[p] for p in positions]
    return df.select(*[df[c] for c in picked])


def filter_equal(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Rows where every column equals its value (AND). NULL never matches."""
    if not conditions:
        return df
    pred = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in conditions.items()])
    return df.filter(pred)


def filter_range(
    df: DataFrame, column: str, lo: Any = None, hi: Any = None, inclusive: bool = True
) -> DataFrame:
    """Rows with ``lo <= column <= hi`` (or strict bounds when not ``inclusive``).

    Either bound may be omitted. NaN never lies in a range.
    """
    col = F.col(column)
    preds: list[Column] = []
    if lo is not None:
        preds.append(col >= lo if inclusive else col > lo)
    if hi is not None:
        preds.append(col <= hi if inclusive else col < hi)
    if is_floating(df.schema[column].dataType):
        preds.append(~F.isnan(col))
    if not preds:
        return df
    return df.filter(reduce(lambda a, b: a & b, preds))


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is missing (NULL, or NaN for floating columns)."""
    return df.filter(is_missing(column, df.schema[column].dataType))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value (NULL or NaN) in any of ``subset`` (all by default)."""
    return df.filter(~any_missing(df, list(subset) if subset is not None else None))


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose string column contains ``needle`` literally, case-sensitive."""
    return df.filter(F.col(column).contains(F.lit(needle)))


def _sort_key(df: DataFrame, name: str, ascending: bool, nulls: str) -> Column:
    col = F.col(name)
    if is_floating(df.schema[name].dataType):
        col = nan_to_null(col)
    if ascending:
        return col.asc_nulls_first() if nulls == "first" else col.asc_nulls_last()
    return col.desc_nulls_first() if nulls == "first" else col.desc_nulls_last()


def sort_keys(
    df: DataFrame,
    by: Sequence[str],
    ascending: bool | Sequence[bool] = True,
    nulls: str = "last",
) -> list[Column]:
    """Sort expressions for ``by``; NaN sorts with the missing values."""
    if nulls not in ("first", "last"):
        raise ValueError("nulls must be 'first' or 'last'")
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    if len(asc) != len(by):
        raise ValueError("one direction per sort column")
    return [_sort_key(df, n, a, nulls) for n, a in zip(by, asc)]


def sort_rows(
    df: DataFrame,
    by: Sequence[str],
    ascending: bool | Sequence[bool] = True,
    nulls: str = "last",
) -> DataFrame:
    """Global sort (range-partitioned, spills to disk)."""
    return df.orderBy(*sort_keys(df, by, ascending, nulls))


def first_rows(df: DataFrame, order_by: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows under an ordering, in that order.

    For few rows every task keeps its own first ``n`` and no full sort happens
    (see :func:`tablekit.operators.positions.leading_rows`).
    """
    return leading_rows(df, order_by, n)


def top_group(df: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    """The key with the most rows, as one row (key, n); ties go to the smallest key.

    No rows for an empty input. Counting runs with map-side partial
    aggregation, so a hot key costs one partial row per task.
    """
    name = out_key or key
    counts = df.groupBy(F.col(key).alias(name)).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col(name).asc_nulls_last()).limit(1)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates."""
    if not dfs:
        raise ValueError("need at least one table")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows (of ``cols`` when given); NULL is a value. Map-side de-duplicated."""
    if cols is not None:
        df = df.select(*cols)
    return df.distinct()
