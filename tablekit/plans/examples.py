"""Worked examples: each general operator applied to a workload table.

``<operator>_example(spark, tables_dir)`` runs one operator from
``tablekit.operators`` or ``tablekit.functions`` over a whole table with the
arguments a user would typically pass, so every operator can be run, timed
and checked on its own data. ``<OPERATOR>_SQL`` states the same result over
the tables as SQL views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import bucketize, is_missing, parse_number, split_field, sum_numbers, tokenize
from tablekit.functions.bands import AGE_BAND_EDGES, AGE_BAND_LABELS
from tablekit.operators import (
    apply_scalar,
    co_occurrence,
    column_extremes,
    column_mean,
    column_sum,
    correlation,
    distinct_count,
    distinct_rows,
    drop_incomplete,
    filter_contains,
    filter_equal,
    filter_missing,
    filter_range,
    first_rows,
    flat_map_rows,
    group_concat,
    group_count,
    group_mean,
    map_reduce,
    matrix_multiply,
    missing_count,
    row_at,
    row_count,
    select_columns,
    select_positions,
    sort_rows,
    token_counts,
    top_group,
    union_all,
    uniqueness_check,
    value_counts,
)
from tablekit.operators.relational import sort_keys
from tablekit.plans import enrolment, flights, numbers, passengers, receipts, shifts
from tablekit.plans.flights import missing_profile_sql
from tablekit.plans.receipts import TOKENS_SQL
from tablekit.sources.schemas import CAR_LISTINGS_SCHEMA
from tablekit.sources.tables import load_table

_AGE = "CASE WHEN NOT isnan(Age) THEN Age END"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


# Projections and filters


def select_columns_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_columns(_t(spark, tables_dir, "passengers"), ["Name", "Sex", "Age", "Survived"])


SELECT_COLUMNS_SQL = "SELECT Name, Sex, Age, Survived FROM passengers"


def select_positions_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_positions(_t(spark, tables_dir, "passengers"), [1, 2])


SELECT_POSITIONS_SQL = "SELECT Survived, Pclass FROM passengers"


def filter_equal_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    hit = filter_equal(_t(spark, tables_dir, "flights"), {"Year": 2021, "Month": 9, "Cancelled": True})
    return hit.select("FlightDate", "Airline", "Origin", "Dest")


FILTER_EQUAL_SQL = "SELECT FlightDate, Airline, Origin, Dest FROM flights WHERE Year = 2021 AND Month = 9 AND Cancelled"


def filter_range_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    month = filter_equal(_t(spark, tables_dir, "flights"), {"Year": 2021, "Month": 11, "Diverted": True})
    return filter_range(month, "DayofMonth", 20, 30).select("FlightDate", "Airline", "DayofMonth")


FILTER_RANGE_SQL = """
SELECT FlightDate, Airline, DayofMonth FROM flights
WHERE Year = 2021 AND Month = 11 AND Diverted AND DayofMonth BETWEEN 20 AND 30
"""


def filter_missing_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_missing(_t(spark, tables_dir, "flights"), "DepTime").select("FlightDate", "Airline", "Cancelled")


FILTER_MISSING_SQL = "SELECT FlightDate, Airline, Cancelled FROM flights WHERE DepTime IS NULL OR isnan(DepTime)"


def drop_incomplete_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete(_t(spark, tables_dir, "passengers"))


DROP_INCOMPLETE_SQL = passengers.COMPLETE_PASSENGER_ROWS_SQL


def filter_contains_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_contains(_t(spark, tables_dir, "log_lines"), "line", "notice")


FILTER_CONTAINS_SQL = "SELECT * FROM log_lines WHERE contains(line, 'notice')"


# Joins


def co_occurrence_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    roster, _ = shifts.split_roster(_t(spark, tables_dir, "shift_lines"))
    return co_occurrence(roster, ["store_id", "shift_date"], "worker")


CO_OCCURRENCE_SQL = shifts.SHIFT_COWORKERS_SQL


def matrix_multiply_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix_multiply(_t(spark, tables_dir, "matrix_cells"), _t(spark, tables_dir, "factor_cells"))


MATRIX_MULTIPLY_SQL = """
SELECT a.i AS i, b.j AS j, CAST(sum(CAST(trunc(a.v * b.v) AS BIGINT)) AS BIGINT) AS v
FROM matrix_cells a JOIN factor_cells b ON a.j = b.i GROUP BY a.i, b.j
"""


# Aggregations


def row_count_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_count(_t(spark, tables_dir, "flights"))


ROW_COUNT_SQL = "SELECT count(*) AS n FROM flights"


def value_counts_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_counts(_t(spark, tables_dir, "passengers"), ["Sex"])


VALUE_COUNTS_SQL = "SELECT Sex, count(*) AS n FROM passengers WHERE Sex IS NOT NULL GROUP BY Sex ORDER BY n DESC, Sex"


def group_count_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_count(_t(spark, tables_dir, "passengers"), ["Sex"])


GROUP_COUNT_SQL = "SELECT Sex, count(*) AS n FROM passengers GROUP BY Sex"


def column_sum_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_sum(_t(spark, tables_dir, "passengers"), "SibSp")


COLUMN_SUM_SQL = "SELECT CAST(coalesce(sum(SibSp), 0) AS BIGINT) AS total FROM passengers"


def column_extremes_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_extremes(_t(spark, tables_dir, "passengers"), "Age")


COLUMN_EXTREMES_SQL = f"SELECT min({_AGE}) AS min, max({_AGE}) AS max FROM passengers"


def column_mean_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_mean(_t(spark, tables_dir, "passengers"), "Age", missing="zero")


COLUMN_MEAN_SQL = f"SELECT CASE WHEN count(*) > 0 THEN coalesce(sum({_AGE}), 0) / count(*) END AS mean FROM passengers"


def group_mean_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_mean(_t(spark, tables_dir, "passengers"), ["Pclass"], "Survived")


GROUP_MEAN_SQL = "SELECT Pclass, avg(Survived) AS mean FROM passengers GROUP BY Pclass"


def distinct_count_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_count(_t(spark, tables_dir, "passengers"), ["Ticket"])


DISTINCT_COUNT_SQL = "SELECT count(*) AS n FROM (SELECT DISTINCT Ticket FROM passengers)"


def uniqueness_check_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uniqueness_check(_t(spark, tables_dir, "passengers"), ["PassengerId"])


UNIQUENESS_CHECK_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT PassengerId FROM passengers)) AS n_distinct,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT PassengerId FROM passengers)) AS is_unique
FROM passengers
"""


def missing_count_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_count(_t(spark, tables_dir, "car_listings"))


MISSING_COUNT_SQL = missing_profile_sql("car_listings", CAR_LISTINGS_SCHEMA)


def correlation_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation(_t(spark, tables_dir, "passengers"), "Survived", "Fare", missing="skip")


CORRELATION_SQL = """
SELECT CASE WHEN stddev_pop(Survived) > 0 AND stddev_pop(Fare) > 0
            THEN covar_pop(Survived, Fare) / (stddev_pop(Survived) * stddev_pop(Fare)) END AS corr
FROM passengers WHERE Fare IS NOT NULL AND NOT isnan(Fare)
"""


def group_concat_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    roster, _ = shifts.split_roster(_t(spark, tables_dir, "shift_lines"))
    return group_concat(roster, ["store_id", "shift_date"], "worker")


GROUP_CONCAT_SQL = shifts.SHIFT_MEMBERS_SQL


def token_counts_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_counts(_t(spark, tables_dir, "enrolment_lines"), "line", skip=1)


TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS n FROM (SELECT unnest({TOKENS_SQL}[2:]) AS token FROM enrolment_lines) GROUP BY token
"""


# Sorts, top-k and positions


def sort_rows_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = _t(spark, tables_dir, "passengers").select("PassengerId", "Name", "Fare")
    return sort_rows(cols, ["Fare", "PassengerId"], [False, True])


SORT_ROWS_SQL = """
SELECT PassengerId, Name, Fare FROM passengers
ORDER BY CASE WHEN NOT isnan(Fare) THEN Fare END DESC NULLS LAST, PassengerId
"""


def first_rows_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = _t(spark, tables_dir, "passengers").select("PassengerId", "Name", "Fare")
    return first_rows(cols, sort_keys(cols, ["Fare", "PassengerId"], [False, True]), 5)


FIRST_ROWS_SQL = SORT_ROWS_SQL + " LIMIT 5"


def row_at_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_at(_t(spark, tables_dir, "passengers"), 10, [F.col("PassengerId").asc()])


ROW_AT_SQL = "SELECT * FROM passengers ORDER BY PassengerId LIMIT 1 OFFSET 10"


def top_group_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    cancelled = filter_equal(_t(spark, tables_dir, "flights"), {"Year": 2021, "Month": 9, "Cancelled": True})
    return top_group(cancelled, "Airline")


TOP_GROUP_SQL = flights.MOST_CANCELLED_AIRLINE_SQL


# Set operations


def union_all_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _t(spark, tables_dir, "flights")
    cancelled = table.filter(F.col("Cancelled")).select(F.col("FlightDate").alias("flight_date"))
    diverted = table.filter(F.col("Diverted")).select(F.col("FlightDate").alias("flight_date"))
    return union_all(cancelled, diverted)


UNION_ALL_SQL = flights.CANCELLED_AND_DIVERTED_DATES_SQL


def distinct_rows_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rows(_t(spark, tables_dir, "flights"), ["Year", "Month", "Airline"])


DISTINCT_ROWS_SQL = "SELECT DISTINCT Year, Month, Airline FROM flights"


# Scalar functions


def split_field_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "shift_lines")
    return lines.select("line", split_field("line", ",", 1, strict=False).alias("field"))


SPLIT_FIELD_SQL = """
SELECT line, CASE WHEN len(string_split(line, ',')) >= 2 THEN string_split(line, ',')[2] END AS field
FROM shift_lines
"""


def tokenize_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "enrolment_lines")
    return lines.select("line", tokenize("line", skip=1).alias("courses"))


TOKENIZE_SQL = f"SELECT line, {TOKENS_SQL}[2:] AS courses FROM enrolment_lines"


def parse_number_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "receipt_lines")
    return lines.select("line", parse_number(F.get(tokenize("line"), 1), strict=False).alias("amount"))


PARSE_NUMBER_SQL = receipts.RECEIPT_AMOUNTS_SQL


def sum_numbers_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "number_lines").select("line", sum_numbers("line").alias("total"))


SUM_NUMBERS_SQL = numbers.NUMBER_LINE_SUMS_SQL


def bucketize_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _t(spark, tables_dir, "passengers")
    return table.select("PassengerId", bucketize("Age", AGE_BAND_EDGES, AGE_BAND_LABELS).alias("band"))


BUCKETIZE_SQL = """
SELECT PassengerId, CASE WHEN Age IS NULL OR isnan(Age) OR Age = 0 THEN 'unknown'
                         WHEN Age < 20 THEN '1-20' WHEN Age < 40 THEN '20-40' ELSE '40+' END AS band
FROM passengers
"""


def is_missing_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _t(spark, tables_dir, "passengers")
    types = {f.name: f.dataType for f in table.schema.fields}
    return table.select(
        "PassengerId",
        is_missing("Age", types["Age"]).alias("age_missing"),
        is_missing("Fare", types["Fare"]).alias("fare_missing"),
        is_missing("Cabin", types["Cabin"]).alias("cabin_missing"),
    )


IS_MISSING_SQL = """
SELECT PassengerId, Age IS NULL OR isnan(Age) AS age_missing, Fare IS NULL OR isnan(Fare) AS fare_missing,
       Cabin IS NULL AS cabin_missing
FROM passengers
"""


# User code


def apply_scalar_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _t(spark, tables_dir, "passengers").select("PassengerId", "Age")
    return apply_scalar(table, "Age", passengers.python_age_band, "string", "band").select("PassengerId", "band")


APPLY_SCALAR_SQL = BUCKETIZE_SQL


def flat_map_rows_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "enrolment_lines")
    return flat_map_rows(lines, ["line"], enrolment.student_course_rows, enrolment.STUDENT_COURSE_SCHEMA)


FLAT_MAP_ROWS_SQL = enrolment.STUDENT_COURSES_SQL


def map_reduce_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _t(spark, tables_dir, "flights").select("Airline", "Year", "Month", "Cancelled")
    return map_reduce(
        table,
        flights.count_cancellations_chunk,
        flights.CHUNK_COUNT_SCHEMA,
        ["airline"],
        [F.sum("n").alias("n")],
    )


MAP_REDUCE_SQL = flights.CANCELLATIONS_BY_AIRLINE_SQL
