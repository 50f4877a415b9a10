"""A store of flights by month, loaded from CSV files once.

Every load writes the lines of the files that it hasn't seen yet as one batch of
Parquet files, divided by year and month, and then adds the batch to a list. Only
listed batches are read, so a load that fails half way leaves nothing behind that
counts, and loading the same files again changes nothing. Lines that don't fit the
columns are kept as text in the same batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tablekit.sources.csv import read_csv
from tablekit.sources.schemas import FLIGHTS_SCHEMA

LINE = "_line"
MONTH = ("Year", "Month")
LOADED_FILES = "path string, modificationTime timestamp, length long, batch string"


def loaded_files(spark: SparkSession, store: str) -> DataFrame:
    """(path, modificationTime, length, batch) of every file that the store holds."""
    try:
        return spark.read.schema(LOADED_FILES).parquet(f"{store}/loaded")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOADED_FILES)


def load_flights(spark: SparkSession, csv: str | Sequence[str], store: str, multi_line: bool = False) -> None:
    """Add the lines of CSV files with a header row to the store, unless it holds these files already."""
    present = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv*").load([csv] if isinstance(csv, str) else list(csv))
    known = ["path", "modificationTime", "length"]
    # One row for each file: small beside the files themselves.
    new = [r["path"] for r in present.select(*known).join(loaded_files(spark, store), known, "left_anti").select("path").collect()]
    if not new:
        return
    schema = StructType([*FLIGHTS_SCHEMA.fields]).add(LINE, StringType())
    lines = read_csv(spark, new, schema=schema, mode="PERMISSIVE", multi_line=multi_line, corrupt=LINE)
    good = F.col(LINE).isNull()
    values = [F.when(good, F.col(f.name)).alias(f.name) for f in FLIGHTS_SCHEMA.fields]
    batch = uuid.uuid4().hex
    # Rebalancing gathers each month in few files and spreads a month that is much larger than the others.
    rows = lines.select(*values, LINE, good.alias("readable")).hint("rebalance", *MONTH)
    rows.write.partitionBy("readable", *MONTH).parquet(f"{store}/flights/batch={batch}")
    listed = present.select(*known).filter(F.col("path").isin(new)).withColumn("batch", F.lit(batch))
    listed.coalesce(1).write.mode("append").parquet(f"{store}/loaded")


def _batches(spark: SparkSession, store: str, readable: bool) -> DataFrame:
    listed = [r["batch"] for r in loaded_files(spark, store).select("batch").distinct().collect()]
    types = {f.name: f.dataType for f in FLIGHTS_SCHEMA.fields}
    schema = StructType([f for f in FLIGHTS_SCHEMA.fields if f.name not in MONTH]).add(LINE, StringType())
    schema = schema.add("batch", "string").add("readable", "boolean")
    for name in MONTH:
        schema = schema.add(name, types[name])
    if not listed:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{store}/flights")
    return rows.filter(F.col("batch").isin(listed) & (F.col("readable") == readable))


def stored_flights(spark: SparkSession, store: str) -> DataFrame:
    """All stored flights; filters on Year and Month leave the files of other months unread."""
    return _batches(spark, store, True).select(*FLIGHTS_SCHEMA.names)


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """The CSV lines that don't fit the columns, as (line)."""
    return _batches(spark, store, False).select(F.col(LINE).alias("line"))


def month_counts(flights: DataFrame) -> DataFrame:
    """Per (year, month): rows, first and last FlightDate."""
    return flights.groupBy(F.col("Year").alias("year"), F.col("Month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("FlightDate").alias("first_date"), F.max("FlightDate").alias("last_date")
    )


MONTH_COUNTS_SQL = """
SELECT Year AS year, Month AS month, count(*) AS n_rows, min(FlightDate) AS first_date, max(FlightDate) AS last_date
FROM flights GROUP BY 1, 2
"""
