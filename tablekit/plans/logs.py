"""Server error logs: lines containing a text.

Matching is a literal, case-sensitive substring test on the JVM; a count is a
global aggregate with a partial count per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.relational import filter_contains
from tablekit.sources.tables import load_table
from tablekit.sources.text import read_lines

NEEDLE = "notice"

def read_log_lines(spark: SparkSession, path: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """Log text files as (line); ``line_sep`` ends each line when not newline."""
    return read_lines(spark, path, line_sep=line_sep).select(F.col("value").alias("line"))


def log_matching_lines(lines: DataFrame, needle: str = NEEDLE) -> DataFrame:
    """Every line containing ``needle`` (repeats kept), with its source."""
    return filter_contains(lines, "line", needle).select("source", "line")


LOG_MATCHING_LINES_SQL = "SELECT source, line FROM log_lines WHERE contains(line, 'notice')"


def log_match_count(lines: DataFrame, needle: str = NEEDLE) -> DataFrame:
    """One row n: lines containing ``needle``; 0 when none does."""
    return lines.agg(F.count_if(F.col("line").contains(F.lit(needle))).alias("n"))


LOG_LINES_SQL = "SELECT line AS value FROM log_lines"

LOG_MATCH_COUNT_SQL = "SELECT count(*) FILTER (WHERE contains(line, 'notice')) AS n FROM log_lines"


# "[timestamp] [level] message": the text inside the second pair of brackets.
LEVEL_PATTERN = r"^[ \t]*\[[^\]]*\][ \t]*\[([^\]]*)\]"


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Lines per (source, level); levels compared exactly ("notice" and "Notice" differ).

    A line without a "[time] [level]" prefix has level NULL.
    """
    level = F.regexp_extract(F.col("line"), LEVEL_PATTERN, 1)
    return lines.groupBy("source", F.when(level != "", level).alias("level")).agg(F.count(F.lit(1)).alias("n"))


LOG_LEVEL_COUNTS_SQL = f"""
SELECT source, NULLIF(regexp_extract(line, '{LEVEL_PATTERN}', 1), '') AS level, count(*) AS n
FROM log_lines GROUP BY 1, 2
"""


# "[Www Mmm dd hh:mm:ss yyyy] [level] message", after any white space: month, day, hour, minute, second, year and level.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
ENTRY_PATTERN = (
    rf"^(?U:\s*)\[[A-Za-z]{{3}} ({'|'.join(MONTHS)}) ([0-9]{{2}}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) ([0-9]{{4}})\] \[([^\]]*)\] "
)
MESSAGE_PATTERN = ENTRY_PATTERN + r"([^\n\r]*)"


def log_entries(lines: DataFrame) -> DataFrame:
    """Add ``time`` (as written, without time zone), ``level`` and ``message`` to every line.

    They are NULL where a line doesn't start with "[Www Mmm dd hh:mm:ss yyyy] [level] " or names a
    date that doesn't exist. The message ends at the first line break.
    """
    part = [F.regexp_extract("line", MESSAGE_PATTERN, i) for i in range(9)]
    month = F.array_position(F.array(*map(F.lit, MONTHS)), part[1]).cast("int")
    day, hour, minute, second, year = (F.try_to_number(part[i], F.lit("9999")).cast("int") for i in range(2, 7))
    time = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8, 6)"))
    marked = lines.withColumn("time", F.when(part[0] != "", time))
    readable = F.col("time").isNotNull()
    return marked.withColumns({"level": F.when(readable, part[7]), "message": F.when(readable, part[8])})


def log_message_patterns(lines: DataFrame) -> DataFrame:
    """(level, pattern, n, first_seen, last_seen): the kinds of messages, with "#" for every run of digits.

    All lines that :func:`log_entries` can't read form one row of NULLs and their number.
    """
    entries = log_entries(lines)
    return entries.groupBy("level", F.regexp_replace("message", "[0-9]+", "#").alias("pattern")).agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen")
    )


_TIME_SQL = "try_strptime(regexp_extract(line, '^\\s*\\[[A-Za-z]{3} ([^\\]]*)\\]', 1), '%b %d %H:%M:%S %Y')"
_ENTRY_SQL = "'^\\s*\\[[A-Za-z]{3} [A-Z][a-z]{2} \\d\\d \\d\\d:\\d\\d:\\d\\d \\d{4}\\] \\[([^\\]]*)\\] ([^\\n\\r]*)'"
_ENTRIES_SQL = f"""
SELECT source, CASE WHEN ok THEN time END AS time, CASE WHEN ok THEN regexp_extract(line, {_ENTRY_SQL}, 1) END AS level,
       CASE WHEN ok THEN regexp_extract(line, {_ENTRY_SQL}, 2) END AS message
FROM (SELECT *, {_TIME_SQL} AS time, regexp_matches(line, {_ENTRY_SQL}) AND {_TIME_SQL} IS NOT NULL AS ok FROM log_lines)
"""

LOG_MESSAGE_PATTERNS_SQL = f"""
SELECT level, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS n, min(time) AS first_seen, max(time) AS last_seen
FROM ({_ENTRIES_SQL}) GROUP BY 1, 2
"""


def _bursts(times: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Join rows (source, started, ended, n) of the same ``keys`` that are at most the gap apart."""
    order = Window.partitionBy(*keys).orderBy("started")
    pause = F.unix_seconds(F.col("started").cast("timestamp")) - F.unix_seconds(F.lag("ended").over(order).cast("timestamp"))
    numbered = times.withColumn("_new", F.coalesce((pause > gap_seconds).cast("int"), F.lit(0))).withColumn("_burst", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_burst").agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("n").alias("n")).drop("_burst")


def log_incidents(lines: DataFrame, levels: Sequence[str] = ("error", "crit"), gap_minutes: int = 30) -> DataFrame:
    """(source, started, ended, n): bursts of messages of the given levels at most ``gap_minutes`` apart.

    Bursts are found within each day first and then joined across days, so that one task never
    holds all messages of a busy server.
    """
    entries = log_entries(lines).filter(F.col("level").isin(*levels))
    seconds = entries.groupBy("source", F.col("time").alias("started")).agg(F.count(F.lit(1)).alias("n"))
    days = seconds.withColumns({"ended": F.col("started"), "day": F.col("started").cast("date")})
    whole = _bursts(_bursts(days, ["source", "day"], gap_minutes * 60).drop("day"), ["source"], gap_minutes * 60)
    return whole.select("source", "started", "ended", "n")


LOG_INCIDENTS_SQL = f"""
SELECT source, min(time) AS started, max(time) AS ended, count(*) AS n
FROM (
  SELECT source, time, count(*) FILTER (WHERE pause > INTERVAL 30 MINUTE) OVER (PARTITION BY source ORDER BY time) AS burst
  FROM (SELECT source, time, time - lag(time) OVER (PARTITION BY source ORDER BY time) AS pause
        FROM ({_ENTRIES_SQL}) WHERE level IN ('error', 'crit'))
) GROUP BY source, burst
"""


def log_message_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_message_patterns(load_table(spark, tables_dir, "log_lines"))


def log_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_incidents(load_table(spark, tables_dir, "log_lines"))


def log_level_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_level_counts(load_table(spark, tables_dir, "log_lines"))


def log_matching_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_matching_lines(load_table(spark, tables_dir, "log_lines"))


def log_match_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_match_count(load_table(spark, tables_dir, "log_lines"))
