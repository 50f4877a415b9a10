"""Restaurant shift rosters: who works with whom.

A roster line is ``"Worker Name,YYYY-MM-DD"`` and belongs to the restaurant
``store_id``. It is split at every comma with no trimming: field 0 is the
worker, field 1 the shift date, kept as text. A shift is a (store_id, date)
pair. Lines with fewer than two fields are set aside.

The ``*_SQL`` constants state the results over a ``shift_lines`` view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import split_field
from tablekit.operators.aggregates import group_concat
from tablekit.operators.pairs import co_occurrence
from tablekit.sources.tables import load_table
from tablekit.sources.text import read_lines

# Lines whose text is a roster line; the store comes from the folder name.
STORE_FOLDER = "store_id"


def read_roster_lines(spark: SparkSession, path: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """Roster text files laid out as ``<path>/store_id=<id>/...``: (store_id, line).

    The store id is read from the folder name of each file; ``line_sep``
    ends each line when not newline.
    """
    lines = read_lines(spark, path, line_sep=line_sep, with_path=True)
    store = F.regexp_extract(F.col("path"), rf"/{STORE_FOLDER}=([0-9]+)/", 1)
    return lines.select(store.cast("long").alias("store_id"), F.col("value").alias("line"))


def shift_line_fields(lines: DataFrame) -> DataFrame:
    """Every roster line split leniently into worker and shift date fields.

    ``worker`` is the text before the first comma (all of it without a comma);
    ``shift_date`` is the text between the first and second comma, NULL
    without a comma.
    """
    return lines.select(
        "store_id",
        "line",
        split_field("line", ",", 0, strict=False).alias("worker"),
        split_field("line", ",", 1, strict=False).alias("shift_date"),
    )


SHIFT_LINE_FIELDS_SQL = """
SELECT store_id, line,
       string_split(line, ',')[1] AS worker,
       CASE WHEN len(string_split(line, ',')) >= 2 THEN string_split(line, ',')[2] END AS shift_date
FROM shift_lines
"""


def split_roster(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shifts, rejected): parsed (store_id, worker, shift_date) lines, and the
    lines set aside for lacking a date field, with their text."""
    fields = shift_line_fields(lines)
    ok = F.col("shift_date").isNotNull()
    shifts = fields.filter(ok).select("store_id", "worker", "shift_date")
    rejected = fields.filter(~ok).select("store_id", "line")
    return shifts, rejected


def shift_coworkers(lines: DataFrame, include_solo: bool = True) -> DataFrame:
    """Ordered co-worker pairs with the number of shared line pairs, most first.

    Within a shift every ordered pair of lines naming different workers adds 1
    to (worker_a, worker_b); a shift with exactly one line adds 1 to
    (worker, NULL). Sorted by n, worker_a, worker_b, all descending, NULL last.
    """
    shifts, _ = split_roster(lines)
    pairs = co_occurrence(shifts, ["store_id", "shift_date"], "worker", include_solo=include_solo)
    out = pairs.select(F.col("member_a").alias("worker_a"), F.col("member_b").alias("worker_b"), "n")
    return out.orderBy(F.col("n").desc(), F.col("worker_a").desc_nulls_last(), F.col("worker_b").desc_nulls_last())


_SHIFTS_SQL = """
WITH parsed AS (
  SELECT store_id, string_split(line, ',')[1] AS worker, string_split(line, ',')[2] AS d
  FROM shift_lines WHERE len(string_split(line, ',')) >= 2
)"""

SHIFT_COWORKERS_SQL = (
    _SHIFTS_SQL
    + """,
pairs AS (
  SELECT a.worker AS worker_a, b.worker AS worker_b, count(*) AS n
  FROM parsed a JOIN parsed b ON a.store_id = b.store_id AND a.d = b.d AND a.worker <> b.worker
  GROUP BY 1, 2
),
solo AS (
  SELECT min(worker) AS worker_a, CAST(NULL AS VARCHAR) AS worker_b, count(*) AS n
  FROM parsed GROUP BY store_id, d HAVING count(*) = 1
)
SELECT worker_a, worker_b, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM solo)
GROUP BY worker_a, worker_b
ORDER BY n DESC, worker_a DESC NULLS LAST, worker_b DESC NULLS LAST
"""
)


def coworker_summary(lines: DataFrame) -> DataFrame:
    """Most and least frequent pair and mean count over :func:`shift_coworkers`.

    Most: largest n, ties to the largest names (NULL lowest). Least: smallest
    n, ties to the smallest names (NULL first). One aggregate; all NULL when
    there are no pairs.
    """
    pairs = shift_coworkers(lines)
    key = F.struct(F.col("n"), F.col("worker_a"), F.col("worker_b"))
    summary = pairs.agg(F.max(key).alias("most"), F.min(key).alias("least"), F.avg("n").alias("avg_n"))
    return summary.select(
        F.col("most.worker_a").alias("most_a"),
        F.col("most.worker_b").alias("most_b"),
        F.col("most.n").alias("most_n"),
        F.col("least.worker_a").alias("least_a"),
        F.col("least.worker_b").alias("least_b"),
        F.col("least.n").alias("least_n"),
        "avg_n",
    )


COWORKER_SUMMARY_SQL = (
    "WITH cw AS ("
    + SHIFT_COWORKERS_SQL.replace("ORDER BY n DESC, worker_a DESC NULLS LAST, worker_b DESC NULLS LAST", "")
    + """)
SELECT m.worker_a AS most_a, m.worker_b AS most_b, m.n AS most_n,
       l.worker_a AS least_a, l.worker_b AS least_b, l.n AS least_n, s.avg_n
FROM (SELECT avg(n) AS avg_n FROM cw) s
LEFT JOIN (SELECT * FROM cw ORDER BY n DESC, worker_a DESC NULLS LAST, worker_b DESC NULLS LAST LIMIT 1) m ON TRUE
LEFT JOIN (SELECT * FROM cw ORDER BY n ASC, worker_a ASC NULLS FIRST, worker_b ASC NULLS FIRST LIMIT 1) l ON TRUE
"""
)


def shared_shift_days(lines: DataFrame) -> DataFrame:
    """Ordered pairs of different workers with the number of distinct shifts both worked."""
    shifts, _ = split_roster(lines)
    pairs = co_occurrence(shifts, ["store_id", "shift_date"], "worker", include_solo=False, distinct_members=True)
    return pairs.select(F.col("member_a").alias("worker_a"), F.col("member_b").alias("worker_b"), "n")


SHARED_SHIFT_DAYS_SQL = (
    _SHIFTS_SQL
    + """,
members AS (SELECT DISTINCT store_id, d, worker FROM parsed)
SELECT a.worker AS worker_a, b.worker AS worker_b, count(*) AS n
FROM members a JOIN members b ON a.store_id = b.store_id AND a.d = b.d AND a.worker <> b.worker
GROUP BY 1, 2
"""
)


def shift_members(lines: DataFrame) -> DataFrame:
    """Per shift: the workers of all its lines sorted by code point and joined with ",".

    A worker listed twice appears twice. Lines are first counted per worker,
    so a shift holding many copies of few workers collects few entries.
    """
    shifts, _ = split_roster(lines)
    joined = group_concat(shifts, ["store_id", "shift_date"], "worker", ",", "workers")
    return joined.select("store_id", "shift_date", "workers", F.col("n_rows").alias("n_lines"))


SHIFT_MEMBERS_SQL = (
    _SHIFTS_SQL
    + """
SELECT store_id, d AS shift_date, string_agg(worker, ',' ORDER BY worker COLLATE "binary") AS workers,
       count(*) AS n_lines
FROM parsed GROUP BY store_id, d
"""
)


def write_roster_report(lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write the co-worker pairs and the roster lines set aside (no date field) under ``out_dir``."""
    root = out_dir.rstrip("/")
    shift_coworkers(lines).write.mode(mode).parquet(f"{root}/coworkers")
    split_roster(lines)[1].write.mode(mode).parquet(f"{root}/rejected")


# Jobs over a directory of Parquet tables: (spark, tables_dir) -> DataFrame.


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "shift_lines")


def coworker_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coworker_summary(_lines(spark, tables_dir))


def shared_shift_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_shift_days(_lines(spark, tables_dir))


def shift_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shift_members(_lines(spark, tables_dir))


def shift_line_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shift_line_fields(_lines(spark, tables_dir))


def shift_coworkers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shift_coworkers(_lines(spark, tables_dir))
