"""Labelled, left-closed ranges as a CASE expression (no Python per row)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the passenger analyses: below 20, 20 up to 40, 40 and over.
AGE_BAND_EDGES = (20.0, 40.0)
AGE_BAND_LABELS = ("1-20", "20-40", "40+")


def bucketize(
    c: str | Column,
    edges: Sequence[float],
    labels: Sequence[str],
    unknown: str = "unknown",
    zero_is_unknown: bool = True,
) -> Column:
    """Label of the range holding each value.

    ``labels[0]`` covers values below ``edges[0]``, ``labels[k]`` covers
    ``edges[k-1] <= x < edges[k]`` and the last label covers ``x >= edges[-1]``.
    NULL and NaN (and 0 when ``zero_is_unknown``) get ``unknown``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    if list(edges) != sorted(edges):
        raise ValueError("edges must be ascending")
    col = F.col(c) if isinstance(c, str) else c
    missing = col.isNull() | F.isnan(col)
    if zero_is_unknown:
        missing = missing | (col == 0)
    out = F.when(missing, F.lit(unknown))
    for edge, label in zip(edges, labels[:-1]):
        out = out.when(col < edge, F.lit(label))
    return out.otherwise(F.lit(labels[-1]))


def age_band(c: str | Column) -> Column:
    """Passenger age band: unknown, 1-20, 20-40 or 40+."""
    return bucketize(c, AGE_BAND_EDGES, AGE_BAND_LABELS)
