"""Row positions without a single-partition window over the data.

A DataFrame has no row order. Two kinds of position are supported:

* **file order** - the order of rows in the files a scan reads (files by path,
  then by offset). Spark packs file splits into partitions by size, so
  ``monotonically_increasing_id`` alone is not file order. Instead every row is
  tagged with its split (``_metadata.file_path``, ``_metadata.file_block_start``)
  and an id that grows within the split; a small table with one row per split
  gives each split's first position.
* **sort order** - the rank under an ordering. The data is range-partitioned and
  sorted within partitions; a table with one row per partition gives each
  partition's first position.

In both cases the only global step runs over the per-split or per-partition
table, whose size is bounded by the number of input splits or partitions,
never by the number of rows. When only a range of positions is wanted, that
table is first cut to the splits overlapping the range (each holds at least
one wanted row), so it can be broadcast and the data is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed

# Up to so many leading rows, every task keeps its own and one task merges them; nothing is sorted whole or written.
TOP_ROWS = 10_000

# A position range spanning at most this many rows broadcasts its split table:
# each split that overlaps the range holds at least one of its rows.
BROADCAST_RANGE_ROWS = 1_000_000


def _attach_offsets(
    tagged: DataFrame,
    group_cols: list[str],
    name: str,
    lo: int | None = None,
    hi: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add ``name``: global position = first position of the row's group + rank in group.

    ``tagged`` carries ``_mid``, an id that grows by one per row inside a group.
    With a range [lo, hi) only groups overlapping it are kept, before the
    join; a bounded range then broadcasts at most ``hi - lo`` group rows, so
    the data side is never shuffled. ``few_groups`` states that the groups are
    shuffle partitions, whose number the session bounds, so their table is
    broadcast whatever the range.
    """
    groups = tagged.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first_mid")
    )
    before = Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select(
        *group_cols,
        "_rows",
        "_first_mid",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
    )
    if lo is not None:
        offsets = offsets.filter(F.col("_start") + F.col("_rows") > lo)
    if hi is not None:
        offsets = offsets.filter(F.col("_start") < hi)
    offsets = offsets.drop("_rows")
    if few_groups or (lo is not None and hi is not None and hi - lo <= BROADCAST_RANGE_ROWS):
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, group_cols)
    placed = joined.withColumn(name, F.col("_start") + (F.col("_mid") - F.col("_first_mid")))
    return placed.drop(*group_cols, "_mid", "_first_mid", "_start")


def _file_tagged(scan: DataFrame) -> DataFrame:
    return scan.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )


def with_file_position(scan: DataFrame, name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in file order.

    ``scan`` must come straight from a file source (its ``_metadata`` column
    is used). The result does not depend on how files are split for reading.
    """
    return _attach_offsets(_file_tagged(scan), ["_file", "_block"], name)


# For a range of up to so many rows, the files that hold it are listed and the others left unread.
LISTED_RANGE_ROWS = 10_000


def _files_of_range(scan: DataFrame, skip: int, n: int) -> tuple[DataFrame, int]:
    """``scan`` cut to the files that hold the wanted rows, and how many rows lie in the files before them.

    Each of these files holds a wanted row, so there are at most ``n``.
    """
    files = scan.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.withColumn("start", before).filter((F.col("start") < skip + n) & (F.col("start") + F.col("rows") > skip))
    held = placed.orderBy("start").collect()
    return scan.filter(F.col("_metadata.file_path").isin([r["file"] for r in held])), held[0]["start"] if held else 0


def file_order_range(scan: DataFrame, skip: int, n: int | None, name: str = "position") -> DataFrame:
    """Rows at file positions ``skip`` .. ``skip + n - 1`` (all remaining when ``n`` is None)."""
    if skip < 0 or (n is not None and n < 0):
        raise ValueError("skip and n must not be negative")
    start = 0
    if n is not None and n <= LISTED_RANGE_ROWS:
        scan, start = _files_of_range(scan, skip, n)
    lo, hi = skip - start, None if n is None else skip - start + n
    placed = _attach_offsets(_file_tagged(scan), ["_file", "_block"], name, lo, hi)
    pred = F.col(name) >= lo
    if hi is not None:
        pred = pred & (F.col(name) < hi)
    return placed.filter(pred).withColumn(name, F.col(name) + start)


def _sorted_tagged(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Rows with their range partition and an id that grows within it, written once.

    Partition sizes and rows are both read from the written table: planned
    twice, a range shuffle may cut the rows at different places.
    """
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpointed(
        ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    )


def with_sorted_position(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 0-based rank of each row under ``order_by``.

    The ordering should be total (end with a unique key) for positions to be
    reproducible. Rows are range-partitioned, so no task holds more than its
    share of the data.
    """
    return _attach_offsets(_sorted_tagged(df, order_by), ["_part"], name, few_groups=True)


def row_at(df: DataFrame, position: int, order_by: Sequence[Column]) -> DataFrame:
    """The row with exactly ``position`` rows before it under ``order_by``.

    No row when ``position`` is at or past the row count. Deep positions are
    found by counting the rows of range partitions.
    """
    if position < 0:
        raise ValueError("position must not be negative")
    if position < TOP_ROWS:
        return df.orderBy(*order_by).offset(position).limit(1)
    placed = _attach_offsets(
        _sorted_tagged(df, order_by), ["_part"], "_position", position, position + 1, few_groups=True
    )
    return placed.filter(F.col("_position") == position).drop("_position")


def leading_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order_by``, in that order.

    Beyond ``TOP_ROWS`` they are ranked over range partitions, so that no task
    holds them all.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    if n <= TOP_ROWS:
        return df.orderBy(*order_by).limit(n)
    placed = _attach_offsets(_sorted_tagged(df, order_by), ["_part"], "_position", 0, n, few_groups=True)
    return placed.filter(F.col("_position") < n).orderBy("_position").drop("_position")
