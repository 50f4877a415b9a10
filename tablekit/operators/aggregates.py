"""Aggregations.

All of them are declarative ``groupBy``/``agg`` plans, so Spark runs a partial
(map-side) aggregate in every task and shuffles only one row per key and task.
A hot key therefore costs no more shuffle than a cold one.

Missing values follow :mod:`tablekit.functions.missing`: floating columns have
NaN turned into NULL before averaging, extremes and correlation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.missing import is_floating, is_missing, nan_to_null
from tablekit.functions.text import tokenize


def _value(df: DataFrame, column: str) -> Column:
    """The column with NaN read as NULL when it is floating."""
    col = F.col(column)
    return nan_to_null(col) if is_floating(df.schema[column].dataType) else col


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "n") -> DataFrame:
    """Frequency of each value, rows with a missing key left out, most frequent first.

    Ties are ordered by the key ascending.
    """
    present = df
    for c in cols:
        present = present.filter(~is_missing(c, df.schema[c].dataType))
    counts = present.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), *[F.col(c).asc() for c in cols])


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; a NULL key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def column_sum(df: DataFrame, column: str, name: str = "total") -> DataFrame:
    """Sum of the present values; 0 when there are none."""
    total = F.sum(_value(df, column))
    zero = F.lit(0).cast(df.select(F.sum(F.col(column))).schema[0].dataType)
    return df.agg(F.coalesce(total, zero).alias(name))


def column_extremes(df: DataFrame, column: str, low: str = "min", high: str = "max") -> DataFrame:
    """Smallest and largest present value, in one pass; NULL when none is present."""
    value = _value(df, column)
    return df.agg(F.min(value).alias(low), F.max(value).alias(high))


def column_mean(df: DataFrame, column: str, missing: str = "skip", name: str = "mean") -> DataFrame:
    """Mean of a column.

    ``missing='skip'`` averages the present values (Spark's ``avg``);
    ``missing='zero'`` divides the sum of present values by all rows, as a
    missing value counted as 0 would. NULL when nothing is averaged.
    """
    value = _value(df, column)
    if missing == "skip":
        return df.agg(F.avg(value).alias(name))
    if missing == "zero":
        total = F.coalesce(F.sum(value).cast("double"), F.lit(0.0))
        return df.agg(F.try_divide(total, F.count(F.lit(1)).cast("double")).alias(name))
    raise ValueError("missing must be 'skip' or 'zero'")


def group_mean(df: DataFrame, keys: Sequence[str], column: str, name: str = "mean") -> DataFrame:
    """Mean of the present values per key; a rate when the column is 0/1."""
    return df.groupBy(*keys).agg(F.avg(_value(df, column)).alias(name))


def distinct_count_expr(cols: Sequence[str]) -> Column:
    """Number of distinct values of ``cols``, NULL counted as one value."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def distinct_count(df: DataFrame, cols: Sequence[str], name: str = "n") -> DataFrame:
    """One row: the exact number of distinct values; NULL counts as one."""
    return df.agg(distinct_count_expr(cols).alias(name))


def uniqueness_check(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row (n_rows, n_distinct, is_unique): whether no value of ``cols`` repeats."""
    counted = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        distinct_count_expr(cols).alias("n_distinct"),
    )
    return counted.withColumn("is_unique", F.col("n_rows") == F.col("n_distinct"))


def approx_distinct(df: DataFrame, column: str, lg_k: int = 14, name: str = "n_estimate") -> DataFrame:
    """Estimated number of distinct present values of a column (HLL sketch).

    Each task builds a DataSketches HLL sketch with 2**lg_k buckets; the
    sketches are merged and estimated. lg_k = 14 gives a relative standard
    error near 0.8%, so a 5% error is about six standard errors. Values are
    hashed to 64 bits first (after adding 0.0, which folds -0.0 into 0.0), so
    any column type works; NULL is left out.
    """
    col = F.col(column)
    if is_floating(df.schema[column].dataType):
        col = col + F.lit(0.0)
    hashed = F.when(col.isNotNull(), F.xxhash64(col))
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)).cast("long").alias(name))


def missing_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column: rows (column_name, n_missing), in column order.

    One pass: the row count and every column's count of present values are
    aggregates of the same scan (NaN counts as absent in floating columns);
    the single result row is then unpivoted.
    """
    names = list(cols) if cols is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [
        F.count(nan_to_null(F.col(f"`{n}`")) if is_floating(types[n]) else F.col(f"`{n}`")).alias(f"p{i}")
        for i, n in enumerate(names)
    ]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *present)
    pairs = [
        F.struct(F.lit(n).alias("column_name"), (F.col("_rows") - F.col(f"p{i}")).alias("n_missing"))
        for i, n in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*pairs)))


def correlation(df: DataFrame, x: str, y: str, missing: str = "zero", name: str = "corr") -> DataFrame:
    """Pearson correlation of two columns.

    ``missing='zero'`` reads a missing value as 0 (as ``DataFrame.stat.corr``
    does with NULL); ``missing='skip'`` leaves rows with a missing value out.
    NULL when fewer than two rows take part or a column is constant.
    """
    return df.agg(correlation_expr(df, x, y, missing).alias(name))


def correlation_expr(df: DataFrame, x: str, y: str, missing: str = "zero") -> Column:
    vx, vy = _value(df, x).cast("double"), _value(df, y).cast("double")
    if missing == "zero":
        vx, vy = F.coalesce(vx, F.lit(0.0)), F.coalesce(vy, F.lit(0.0))
    elif missing == "skip":
        both = vx.isNotNull() & vy.isNotNull()
        vx, vy = F.when(both, vx), F.when(both, vy)
    else:
        raise ValueError("missing must be 'zero' or 'skip'")
    # Rounding can leave a constant column a deviation above 0, so compare its extremes.
    varies = (F.min(vx) < F.max(vx)) & (F.min(vy) < F.max(vy))
    return F.when(varies, F.try_divide(F.covar_pop(vx, vy), F.stddev_pop(vx) * F.stddev_pop(vy)))


def group_concat(df: DataFrame, keys: Sequence[str], column: str, sep: str = ",", name: str = "joined") -> DataFrame:
    """Per key, the values of ``column`` sorted by code point and joined with ``sep``.

    Repeats are kept. Values are first counted per (key, value), so a group
    holding many copies of few values carries one entry per distinct value
    into the collecting aggregate, not one per row.
    """
    counted = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_copies"))
    entries = F.sort_array(F.collect_list(F.struct(F.col(column).alias("v"), F.col("_copies").alias("c"))))
    expanded = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["v"], e["c"].cast("int"))))
    return counted.groupBy(*keys).agg(
        F.array_join(expanded, sep).alias(name),
        F.sum("_copies").alias("n_rows"),
    )


def token_counts(df: DataFrame, column: str, skip: int = 0, name: str = "token") -> DataFrame:
    """Frequency of whitespace tokens after the first ``skip`` of each line.

    Repeats within a line count each time.
    """
    tokens = df.select(F.explode(tokenize(column, skip)).alias(name))
    return tokens.groupBy(name).agg(F.count(F.lit(1)).alias("n"))
