"""Line-oriented text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(
    spark: SparkSession,
    path: str | Sequence[str],
    line_sep: str | None = None,
    with_path: bool = False,
) -> DataFrame:
    """One row per line: ``DataFrame[value: string]`` (plus ``path`` when asked).

    ``line_sep`` replaces the default of any of \\r, \\r\\n and \\n; a record
    separator such as "\\x1e" keeps lines that themselves hold newlines whole.
    Files are split for reading, so a large file is read by many tasks.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.option("wholetext", "false")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(paths)
    if with_path:
        df = df.select("value", F.col("_metadata.file_path").alias("path"))
    return df


def write_lines(
    df: DataFrame,
    column: str,
    path: str,
    line_sep: str | None = None,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    file_rows: int = 0,
) -> None:
    """Write one string column as text lines (optionally one folder per partition value).

    ``file_rows`` limits the lines of a file (0: no limit).
    """
    writer = df.select(column, *partition_by).write.mode(mode).option("maxRecordsPerFile", file_rows)
    if line_sep is not None:
        writer = writer.option("lineSep", line_sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
