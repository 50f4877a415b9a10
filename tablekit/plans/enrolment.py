"""Course enrolment lines: ``student course course ...``.

Tokens are the maximal runs of non-white-space; the first ``skip`` tokens
of a line (the student) are not courses. Counting explodes the course tokens
and aggregates them with a partial count per task, so a very popular course
costs one partial row per task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablekit.checkpoints import checkpointed
from tablekit.functions.text import tokenize
from tablekit.operators.aggregates import token_counts
from tablekit.operators.custom import flat_map_rows, ship_library
from tablekit.operators.pairs import co_occurrence
from tablekit.operators.positions import with_sorted_position
from tablekit.operators.sizing import broadcast_if_small
from tablekit.plans.receipts import TOKENS_SQL
from tablekit.sources.tables import load_table
from tablekit.sources.text import read_lines

STUDENT_TOKENS = 1

# Runs of characters that are not Unicode white space (Python's \s also
# counts the separators \x1c-\x1f, which are not white space here).
_TOKEN = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")


def read_enrolment_lines(spark: SparkSession, path: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """Enrolment text files as (line); ``line_sep`` ends each line when not newline."""
    return read_lines(spark, path, line_sep=line_sep).select(F.col("value").alias("line"))


def course_enrolment(lines: DataFrame, skip: int = STUDENT_TOKENS) -> DataFrame:
    """Mentions per course token, most first, ties by course ascending."""
    counts = token_counts(lines, "line", skip, "course")
    return counts.orderBy(F.col("n").desc(), F.col("course").asc())


COURSE_ENROLMENT_SQL = f"""
SELECT course, count(*) AS n
FROM (SELECT unnest({TOKENS_SQL}[2:]) AS course FROM enrolment_lines)
GROUP BY course ORDER BY n DESC, course
"""


def enrolment_tokens(lines: DataFrame) -> DataFrame:
    """Every line with its whitespace tokens in order ([] for a blank line)."""
    return lines.select("line", tokenize("line").alias("tokens"))


ENROLMENT_TOKENS_SQL = f"SELECT line, {TOKENS_SQL} AS tokens FROM enrolment_lines"


def student_course_rows(line: str | None) -> Iterable[tuple[str, str]]:
    """User function: (student, course) for every token after the first."""
    tokens = _TOKEN.findall(line or "")
    return [(tokens[0], course) for course in tokens[1:]]


STUDENT_COURSE_SCHEMA = StructType([StructField("student", StringType()), StructField("course", StringType())])


def student_courses(
    lines: DataFrame, rows_of_line: Callable[[str | None], Iterable[tuple[str, str]]] = student_course_rows
) -> DataFrame:
    """(student, course) rows that a user function makes of each line, by default one per course mention."""
    return flat_map_rows(lines, ["line"], rows_of_line, STUDENT_COURSE_SCHEMA)


STUDENT_COURSES_SQL = f"""
SELECT t[1] AS student, unnest(t[2:]) AS course
FROM (SELECT {TOKENS_SQL} AS t FROM enrolment_lines)
"""


def _courses_taken(lines: DataFrame) -> DataFrame:
    """(student, course): every different course of every student, computed once."""
    tokens = lines.select(tokenize("line").alias("tokens")).filter(F.size("tokens") > 1)
    courses = F.explode(F.slice("tokens", 2, F.size("tokens")))
    return checkpointed(tokens.select(F.col("tokens")[0].alias("student"), courses.alias("course")).distinct())


# Pairs of an own and another course that one task adds up to scores.
TASK_SCORES = 2_000_000


def course_suggestions(lines: DataFrame, k: int = 3, task_scores: int = TASK_SCORES) -> DataFrame:
    """(student, rank, course, score): the ``k`` best courses that a student doesn't take yet.

    A course scores the number of different students who take it together with each of the
    student's own courses, added up; ties go to the course that sorts first. Students with the same
    courses get the same suggestions, which are worked out once for each set of courses. A course
    that most students take is one row of the table of pairs, however many they are. A small table
    of sets forms very many scores, so the sets are dealt to as many tasks as their scores need.
    """
    taken = _courses_taken(lines)
    together = checkpointed(co_occurrence(taken, ["student"], "course", include_solo=False, distinct_members=True))
    students = checkpointed(taken.groupBy("student").agg(F.array_sort(F.collect_set("course")).alias("own")))
    pairs = together.select(F.col("member_a").alias("with"), F.col("member_b").alias("course"), "n")
    others = pairs.groupBy("with").agg(F.count(F.lit(1)).alias("others"))
    sets = checkpointed(students.select("own").distinct().withColumn("set", F.monotonically_increasing_id()))
    held = sets.select(F.explode("own").alias("with")).groupBy("with").agg(F.count(F.lit(1)).alias("sets"))
    rows = held.join(others, "with").agg(F.sum(F.col("sets") * F.col("others"))).first()[0] or 0
    scores = (
        sets.repartition(max(1, math.ceil(rows / task_scores)), "set")
        .select("set", "own", F.explode("own").alias("with"))
        .join(broadcast_if_small(pairs), "with")
        .filter(~F.array_contains("own", F.col("course")))
        .groupBy("set", "course").agg(F.sum("n").alias("score"))
    )
    best = Window.partitionBy("set").orderBy(F.col("score").desc(), "course")
    suggested = scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return students.join(sets, "own").join(suggested, "set").select("student", "rank", "course", "score")


COURSE_SUGGESTIONS_SQL = f"""
WITH taken AS (
  SELECT DISTINCT t[1] AS student, unnest(t[2:]) AS course FROM (SELECT {TOKENS_SQL} AS t FROM enrolment_lines)
), pairs AS (
  SELECT a.course AS own, b.course, count(*) AS n FROM taken a JOIN taken b USING (student) WHERE a.course <> b.course GROUP BY ALL
), scores AS (
  SELECT t.student, p.course, CAST(sum(p.n) AS BIGINT) AS score FROM taken t JOIN pairs p ON p.own = t.course
  WHERE NOT EXISTS (SELECT 1 FROM taken o WHERE o.student = t.student AND o.course = p.course) GROUP BY ALL
)
SELECT student, CAST(row_number() OVER (PARTITION BY student ORDER BY score DESC, course) AS INT) AS rank, course, score
FROM scores QUALIFY rank <= 3
"""


# Courses that one task gives their slots together.
TIMETABLE_BLOCK = 2_000


def _lowest_free_slots(block: pd.DataFrame) -> pd.DataFrame:
    """Give each course, in order of place, the lowest slot that no clashing course before it has."""
    slots: dict[int, int] = {}
    for row in block.sort_values("place").itertuples():
        held = set(row.held).union(slots[other] for other in row.near)
        slots[row.place] = next(slot for slot in range(1, len(held) + 2) if slot not in held)
    return pd.DataFrame({"place": list(slots), "slot": np.array(list(slots.values()), np.int32)})


def exam_timetable(lines: DataFrame, block_courses: int = TIMETABLE_BLOCK) -> DataFrame:
    """(course, n_students, n_clashes, slot): exam slots in which no student has two exams.

    Two courses clash when a student takes both. Courses get their slots in order of clashes, most
    first, ties by name, each the lowest slot that is still free for it; so no course could move to
    a lower slot on its own. Students and clashes are joined and counted by Spark. The courses are
    then placed in blocks of ``block_courses``: a block learns which slots the courses before it
    hold, and one task settles the clashes within the block, at most half its size squared. An
    empty table gives an empty timetable.
    """
    ship_library()
    taken = _courses_taken(lines)
    together = co_occurrence(taken, ["student"], "course", include_solo=False, distinct_members=True)
    clashes = checkpointed(together.select(F.col("member_a").alias("course"), F.col("member_b").alias("other")))
    students = taken.groupBy("course").agg(F.count(F.lit(1)).alias("n_students"))
    counted = students.join(clashes.groupBy("course").agg(F.count(F.lit(1)).alias("n_clashes")), "course", "left").fillna(0, ["n_clashes"])
    courses = checkpointed(with_sorted_position(counted, [F.col("n_clashes").desc(), F.col("course")], "place"))
    places = broadcast_if_small(courses.select("course", "place"))
    earlier = places.select(F.col("course").alias("other"), F.col("place").alias("before"))
    earlier = checkpointed(clashes.join(places, "course").join(earlier, "other").filter("before < place").select("place", "before"))
    slots = lines.sparkSession.createDataFrame([], "place long, slot int")
    for start in range(0, courses.count(), block_courses):
        block = courses.filter(F.col("place").between(start, start + block_courses - 1)).select("place")
        clashing = earlier.join(F.broadcast(block), "place")
        placed = slots.withColumnRenamed("place", "before")
        held = clashing.join(placed, "before").groupBy("place").agg(F.collect_set("slot").alias("held"))
        near = clashing.filter(F.col("before") >= start).groupBy("place").agg(F.collect_list("before").alias("near"))
        known = block.join(held, "place", "left").join(near, "place", "left")
        known = known.select("place", *[F.coalesce(c, F.array().cast(t)).alias(c) for c, t in (("held", "array<int>"), ("near", "array<long>"))])
        slots = checkpointed(slots.union(known.groupBy().applyInPandas(_lowest_free_slots, "place long, slot int")))
    return courses.join(slots, "place").select("course", "n_students", "n_clashes", "slot")


EXAM_COUNTS_SQL = f"""
WITH taken AS (
  SELECT DISTINCT t[1] AS student, unnest(t[2:]) AS course FROM (SELECT {TOKENS_SQL} AS t FROM enrolment_lines)
)
SELECT a.course, count(DISTINCT a.student) AS n_students, count(DISTINCT b.course) AS n_clashes
FROM taken a LEFT JOIN taken b ON a.student = b.student AND a.course <> b.course GROUP BY a.course
"""


# Jobs over a directory of Parquet tables: (spark, tables_dir) -> DataFrame.


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "enrolment_lines")


def enrolment_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrolment_tokens(_lines(spark, tables_dir))


def student_courses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_courses(_lines(spark, tables_dir))


def course_enrolment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_enrolment(_lines(spark, tables_dir))


def course_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_suggestions(_lines(spark, tables_dir))


def exam_timetable_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_timetable(_lines(spark, tables_dir))
