"""Readers and writers: Parquet tables, CSV files and text lines."""

from tablekit.sources.csv import read_csv, read_csv_headerless, read_csv_range, write_csv
from tablekit.sources.schemas import (
    CAR_LISTINGS_SCHEMA,
    FLIGHTS_SCHEMA,
    PASSENGERS_SCHEMA,
    positional,
    schema_of,
)
from tablekit.sources.tables import load_table, table_path
from tablekit.sources.text import read_lines, write_lines

__all__ = [
    "CAR_LISTINGS_SCHEMA",
    "FLIGHTS_SCHEMA",
    "PASSENGERS_SCHEMA",
    "load_table",
    "positional",
    "read_csv",
    "read_csv_headerless",
    "read_csv_range",
    "read_lines",
    "schema_of",
    "table_path",
    "write_csv",
    "write_lines",
]
