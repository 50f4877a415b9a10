"""Tables stored as one Parquet dataset per table under a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name``: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a table lazily; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))
