"""Incremental versions of the count jobs, fed by files arriving in a folder.

Each ``start_*`` function returns the running StreamingQuery; each
``*_counts`` function reads the published result as a batch DataFrame. After
all files have been read the published result equals the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField

from tablekit.functions.text import tokenize
from tablekit.plans.enrolment import STUDENT_TOKENS
from tablekit.plans.flights import CANCEL_MONTH, CANCEL_YEAR, cancelled_in
from tablekit.plans.logs import NEEDLE
from tablekit.sources.csv import CSV_DIALECT, CSV_READ_OPTIONS
from tablekit.sources.schemas import FLIGHTS_SCHEMA
from tablekit.streaming.counts import published_counts, start_running_counts


def _text_stream(spark: SparkSession, source_dir: str, line_sep: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(source_dir)


def start_cancellation_counts(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    year: int = CANCEL_YEAR,
    month: int = CANCEL_MONTH,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    multi_line: bool = False,
) -> StreamingQuery:
    """Count cancelled flights per airline for one month over arriving flight CSV files.

    Files are read with the declared flight schema and a header row. Late
    rows (an old date in a new file) are simply counted when they arrive. A row
    that does not fit the schema stops the stream.
    """
    reader = (
        spark.readStream.schema(FLIGHTS_SCHEMA)
        .options(**CSV_DIALECT)
        .options(**CSV_READ_OPTIONS)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("multiLine", str(multi_line).lower())
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    flights = reader.csv(source_dir)
    cancelled = flights.filter(cancelled_in(year, month)).select(F.col("Airline").alias("airline"))
    return start_running_counts(cancelled, ["airline"], checkpoint_dir, output_dir, available_now)


def cancellation_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Published cancellations per airline: (airline, n)."""
    return published_counts(spark, output_dir, [StructField("airline", StringType())])


def start_log_match_count(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    needle: str = NEEDLE,
    line_sep: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a running count of arriving log lines that contain ``needle``."""
    lines = _text_stream(spark, source_dir, line_sep, max_files_per_trigger)
    matching = lines.filter(F.col("value").contains(F.lit(needle)))
    return start_running_counts(matching, [], checkpoint_dir, output_dir, available_now)


def log_match_total(spark: SparkSession, output_dir: str) -> DataFrame:
    """Published count of matching log lines: one row (n)."""
    return published_counts(spark, output_dir, [])


def start_course_enrolment(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    skip: int = STUDENT_TOKENS,
    line_sep: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep course mention counts current over arriving enrolment files."""
    lines = _text_stream(spark, source_dir, line_sep, max_files_per_trigger)
    courses = lines.select(F.explode(tokenize("value", skip)).alias("course"))
    return start_running_counts(courses, ["course"], checkpoint_dir, output_dir, available_now)


def course_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Published course mention counts: (course, n)."""
    return published_counts(spark, output_dir, [StructField("course", StringType())])

