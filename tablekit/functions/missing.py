"""Missing values.

A value is missing when it is NULL, or NaN in a floating column. Spark keeps the
two apart (``isnan(NULL)`` is false and a NaN makes ``avg`` and ``max`` NaN), so
aggregates over floating columns first turn NaN into NULL with :func:`nan_to_null`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, dtype: DataType | None = None) -> Column:
    """True when ``c`` is NULL, or NaN when ``dtype`` is floating.

    Never NULL itself, so it can be counted with ``count_if``.
    """
    col = _col(c)
    if dtype is not None and is_floating(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_to_null(c: str | Column) -> Column:
    """The value of a floating column with NaN replaced by NULL."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def any_missing(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when any of ``columns`` (all columns by default) is missing in a row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else df.columns
    flags = [is_missing(F.col(n), types[n]) for n in names]
    if not flags:
        return F.lit(False)
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return out
