"""What several operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column, remainder: int = 0) -> Column:
    """True for the fifth of the ids that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == remainder
