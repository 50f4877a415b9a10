"""Passenger-manifest profiling: missing values, extremes, uniqueness, rates and bands.

An Age or Fare is missing when it is NULL or NaN. Every single-row answer is
one aggregate over one scan; per-group answers use partial aggregation.
The ``*_SQL`` constants state the results over a ``passengers`` view.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.bands import age_band
from tablekit.functions.missing import any_missing, is_missing, nan_to_null
from tablekit.operators.aggregates import (
    approx_distinct,
    column_extremes,
    column_mean,
    correlation_expr,
    distinct_count,
    distinct_count_expr,
    missing_count,
    uniqueness_check,
    value_counts,
)
from tablekit.operators.custom import apply_scalar
from tablekit.operators.positions import row_at
from tablekit.operators.relational import drop_incomplete, first_rows, select_positions, sort_keys
from tablekit.plans.flights import missing_profile_sql
from tablekit.sources.csv import read_csv, read_csv_headerless, read_csv_range
from tablekit.sources.schemas import PASSENGERS_SCHEMA
from tablekit.sources.tables import load_table

OLDER_THAN = 60

_AGE_MISSING_SQL = "(Age IS NULL OR isnan(Age))"
_AGE_VALUE_SQL = "CASE WHEN NOT isnan(Age) THEN Age END"
_AGE_BAND_SQL = """CASE WHEN Age IS NULL OR isnan(Age) OR Age = 0 THEN 'unknown'
            WHEN Age < 20 THEN '1-20' WHEN Age < 40 THEN '20-40' ELSE '40+' END"""


# Readers


def read_passengers_csv(
    spark: SparkSession, path: str | Sequence[str], infer: bool = False, multi_line: bool = False
) -> DataFrame:
    """Passenger CSV files with a header row.

    Typed by the declared schema, or by inference from the values when
    ``infer`` (one more pass over the files). ``multi_line`` reads quoted
    fields that hold line breaks.
    """
    return read_csv(spark, path, schema=None if infer else PASSENGERS_SCHEMA, multi_line=multi_line)


def passengers_csv_read(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Passenger CSV files read with the header for names and the declared types."""
    return read_csv(spark, path, schema=PASSENGERS_SCHEMA, multi_line=multi_line)


def passengers_headerless_read(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Passenger CSV files read by position (_c0 .. _c11), the header line skipped."""
    return read_csv_headerless(spark, path, schema=PASSENGERS_SCHEMA, skip_header=True, multi_line=multi_line)


def passengers_row_range(
    spark: SparkSession, path: str | Sequence[str], skip: int = 0, n: int = 200, multi_line: bool = False
) -> DataFrame:
    """Passenger rows at data positions skip .. skip + n - 1 in file order."""
    return read_csv_range(spark, path, skip, n, schema=PASSENGERS_SCHEMA, multi_line=multi_line)


PASSENGERS_CSV_READ_SQL = "SELECT * FROM passengers"

PASSENGERS_HEADERLESS_READ_SQL = """
SELECT PassengerId AS _c0, Survived AS _c1, Pclass AS _c2, Name AS _c3, Sex AS _c4, Age AS _c5,
       SibSp AS _c6, Parch AS _c7, Ticket AS _c8, Fare AS _c9, Cabin AS _c10, Embarked AS _c11
FROM passengers
"""

PASSENGERS_ROW_RANGE_SQL = "SELECT * FROM passengers ORDER BY PassengerId LIMIT 200 OFFSET 0"

PASSENGERS_ROW_RANGE_100_SQL = "SELECT * FROM passengers ORDER BY PassengerId LIMIT 200 OFFSET 100"


# Profiles


def completeness_report(passengers: DataFrame) -> DataFrame:
    """One row: all rows, and rows with no missing value in any column."""
    return passengers.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~any_missing(passengers)).alias("n_complete")
    )


def _complete_sql() -> str:
    tests = []
    for f in PASSENGERS_SCHEMA.fields:
        tests.append(f"{f.name} IS NOT NULL")
        if f.name in ("Age", "Fare"):
            tests.append(f"NOT isnan({f.name})")
    return " AND ".join(tests)


COMPLETENESS_REPORT_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE {_complete_sql()}) AS n_complete
FROM passengers
"""


def complete_passenger_rows(passengers: DataFrame) -> DataFrame:
    """Rows with a value in every column, unchanged."""
    return drop_incomplete(passengers)


COMPLETE_PASSENGER_ROWS_SQL = f"SELECT * FROM passengers WHERE {_complete_sql()}"


def older_survivors(passengers: DataFrame, older_than: float = OLDER_THAN) -> DataFrame:
    """Name and Age of survivors with a recorded Age strictly above ``older_than``."""
    age = F.col("Age")
    return passengers.filter(
        (F.col("Survived") == 1) & age.isNotNull() & ~F.isnan(age) & (age > older_than)
    ).select("Name", "Age")


OLDER_SURVIVORS_SQL = """
SELECT Name, Age FROM passengers WHERE Survived = 1 AND NOT isnan(Age) AND Age > 60
"""


def survival_by_age_group(passengers: DataFrame) -> DataFrame:
    """Survival rate per age band, lowest rate first (ties by band name)."""
    rates = passengers.groupBy(age_band("Age").alias("age_group")).agg(
        F.avg(F.col("Survived").cast("double")).alias("survival_rate")
    )
    return rates.orderBy(F.col("survival_rate").asc(), F.col("age_group").asc())


SURVIVAL_BY_AGE_GROUP_SQL = f"""
SELECT {_AGE_BAND_SQL} AS age_group, avg(Survived) AS survival_rate
FROM passengers GROUP BY 1 ORDER BY survival_rate, age_group
"""


def age_extremes(passengers: DataFrame) -> DataFrame:
    """Youngest and oldest recorded Age, one pass."""
    return column_extremes(passengers, "Age", "min_age", "max_age")


AGE_EXTREMES_SQL = f"""
SELECT min({_AGE_VALUE_SQL}) AS min_age, max({_AGE_VALUE_SQL}) AS max_age FROM passengers
"""


def names_unique(passengers: DataFrame) -> DataFrame:
    """(n_rows, n_distinct, is_unique) for Name; NULL counts as one name."""
    return uniqueness_check(passengers, ["Name"])


NAMES_UNIQUE_SQL = """
SELECT n_rows, n_distinct, n_rows = n_distinct AS is_unique
FROM (SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT Name FROM passengers)) AS n_distinct
      FROM passengers)
"""


def distinct_fares(passengers: DataFrame) -> DataFrame:
    """One row n: distinct Fare values, NULL counted as one."""
    return distinct_count(passengers, ["Fare"], "n")


DISTINCT_FARES_SQL = "SELECT count(*) AS n FROM (SELECT DISTINCT Fare FROM passengers)"


def approx_distinct_fares(passengers: DataFrame, lg_k: int = 14) -> DataFrame:
    """One row n_estimate: HLL-sketch estimate of the distinct present fares."""
    return approx_distinct(passengers, "Fare", lg_k, "n_estimate")


def age_survival_correlation(passengers: DataFrame) -> DataFrame:
    """Pearson correlation of Survived and Age: missing ages as 0, and skipped."""
    return passengers.agg(
        correlation_expr(passengers, "Survived", "Age", "zero").alias("corr_zero"),
        correlation_expr(passengers, "Survived", "Age", "skip").alias("corr_skip"),
    )


def _corr_sql(age: str, where: str) -> str:
    return f"""(SELECT CASE WHEN stddev_pop(Survived) > 0 AND stddev_pop(a) > 0
                  THEN covar_pop(Survived, a) / (stddev_pop(Survived) * stddev_pop(a)) END
           FROM (SELECT Survived, {age} AS a FROM passengers {where}))"""


AGE_SURVIVAL_CORRELATION_SQL = f"""
SELECT {_corr_sql(f"CASE WHEN {_AGE_MISSING_SQL} THEN 0.0 ELSE Age END", "")} AS corr_zero,
       {_corr_sql("Age", f"WHERE NOT {_AGE_MISSING_SQL}")} AS corr_skip
"""


def mean_age_by_sex(passengers: DataFrame) -> DataFrame:
    """Mean recorded Age per Sex value (exact values; NULL is a group)."""
    return passengers.groupBy(F.col("Sex").alias("sex")).agg(F.avg(nan_to_null("Age")).alias("avg_age"))


MEAN_AGE_BY_SEX_SQL = f"SELECT Sex AS sex, avg({_AGE_VALUE_SQL}) AS avg_age FROM passengers GROUP BY Sex"


def sex_counts(passengers: DataFrame) -> DataFrame:
    """Passengers per non-NULL Sex value, most first, ties by value."""
    return value_counts(passengers.select(F.col("Sex").alias("sex")), ["sex"], "n")


SEX_COUNTS_SQL = """
SELECT Sex AS sex, count(*) AS n FROM passengers WHERE Sex IS NOT NULL GROUP BY Sex ORDER BY n DESC, sex
"""


def mean_age(passengers: DataFrame) -> DataFrame:
    """One row: mean of the recorded ages."""
    return column_mean(passengers, "Age", "skip", "mean_age")


MEAN_AGE_SQL = f"SELECT avg({_AGE_VALUE_SQL}) AS mean_age FROM passengers"


def missing_age_flags(passengers: DataFrame) -> DataFrame:
    """Every passenger with ``age_missing``: whether Age is NULL or NaN."""
    return passengers.select("PassengerId", is_missing("Age", passengers.schema["Age"].dataType).alias("age_missing"))


MISSING_AGE_FLAGS_SQL = f"SELECT PassengerId, {_AGE_MISSING_SQL} AS age_missing FROM passengers"


def missing_ages(passengers: DataFrame) -> DataFrame:
    """One row n_missing: passengers without a recorded Age."""
    age_type = passengers.schema["Age"].dataType
    return passengers.agg(F.count_if(is_missing("Age", age_type)).alias("n_missing"))


MISSING_AGES_SQL = f"SELECT count(*) FILTER (WHERE {_AGE_MISSING_SQL}) AS n_missing FROM passengers"


def passenger_missing_profile(passengers: DataFrame) -> DataFrame:
    """Missing values per column, one pass."""
    return missing_count(passengers)


def passenger_profile(passengers: DataFrame) -> DataFrame:
    """Youngest age, name uniqueness, distinct fares and age-survival correlation in one row."""
    return passengers.agg(
        F.min(nan_to_null("Age")).alias("min_age"),
        (F.count(F.lit(1)) == distinct_count_expr(["Name"])).alias("names_unique"),
        distinct_count_expr(["Fare"]).alias("distinct_fares"),
        correlation_expr(passengers, "Survived", "Age", "zero").alias("corr_survived_age"),
    )


PASSENGER_PROFILE_SQL = f"""
SELECT (SELECT min({_AGE_VALUE_SQL}) FROM passengers) AS min_age,
       (SELECT count(*) FROM passengers) = (SELECT count(*) FROM (SELECT DISTINCT Name FROM passengers)) AS names_unique,
       ({DISTINCT_FARES_SQL}) AS distinct_fares,
       {_corr_sql(f"CASE WHEN {_AGE_MISSING_SQL} THEN 0.0 ELSE Age END", "")} AS corr_survived_age
"""


# Orders and positions


def _age_order(passengers: DataFrame):
    return sort_keys(passengers, ["Age", "PassengerId"], [False, True], nulls="last")


def passengers_by_age(passengers: DataFrame) -> DataFrame:
    """All passengers, oldest first, missing ages last, ties by PassengerId (NaN shown as NULL)."""
    cols = passengers.select(
        "PassengerId", "Name", "Sex", nan_to_null("Age").alias("Age"), "Survived"
    )
    return cols.orderBy(*_age_order(cols))


PASSENGERS_BY_AGE_SQL = f"""
SELECT PassengerId, Name, Sex, {_AGE_VALUE_SQL} AS Age, Survived FROM passengers
ORDER BY {_AGE_VALUE_SQL} DESC NULLS LAST, PassengerId
"""


def oldest_passengers(passengers: DataFrame, n: int = 1) -> DataFrame:
    """The first ``n`` passengers of :func:`passengers_by_age` (a top-n, no full sort)."""
    cols = passengers.select("PassengerId", "Name", nan_to_null("Age").alias("Age"))
    return first_rows(cols, _age_order(cols), n)


OLDEST_PASSENGERS_SQL = f"""
SELECT PassengerId, Name, {_AGE_VALUE_SQL} AS Age FROM passengers
ORDER BY {_AGE_VALUE_SQL} DESC NULLS LAST, PassengerId LIMIT 1
"""


def passenger_at_position(passengers: DataFrame, position: int = 0) -> DataFrame:
    """The row with ``position`` rows before it in file order (PassengerId ascending)."""
    return row_at(passengers, position, [F.col("PassengerId").asc()])


PASSENGER_AT_POSITION_SQL = "SELECT * FROM passengers ORDER BY PassengerId LIMIT 1 OFFSET 0"


def passenger_columns_by_position(passengers: DataFrame, positions: Sequence[int] | slice = (1, 2)) -> DataFrame:
    """Every row with only the columns at the given 0-based positions."""
    return select_positions(passengers, positions)


PASSENGER_COLUMNS_BY_POSITION_SQL = "SELECT Survived, Pclass FROM passengers"


# Bands


def age_bands(passengers: DataFrame) -> DataFrame:
    """Every passenger with its age band (Age shown with NaN as NULL)."""
    return passengers.select("PassengerId", nan_to_null("Age").alias("Age"), age_band("Age").alias("age_group"))


AGE_BANDS_SQL = f"SELECT PassengerId, {_AGE_VALUE_SQL} AS Age, {_AGE_BAND_SQL} AS age_group FROM passengers"


def python_age_band(age: float | None) -> str:
    """The age band of one value, as plain Python (a user function for :func:`age_bands_udf`)."""
    if age is None or math.isnan(age) or age == 0:
        return "unknown"
    if age < 20:
        return "1-20"
    if age < 40:
        return "20-40"
    return "40+"


def age_bands_udf(passengers: DataFrame, band_fn: Callable[[float | None], str] = python_age_band) -> DataFrame:
    """Age bands from a user function called on each Age value (NULL arrives as None)."""
    banded = apply_scalar(passengers.select("PassengerId", "Age"), "Age", band_fn, "string", "age_group")
    return banded.select("PassengerId", nan_to_null("Age").alias("Age"), "age_group")


AGE_BANDS_UDF_SQL = AGE_BANDS_SQL


# Jobs over a directory of Parquet tables: (spark, tables_dir) -> DataFrame.


def _passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "passengers")


def age_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_extremes(_passengers(spark, tables_dir))


def names_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names_unique(_passengers(spark, tables_dir))


def distinct_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_fares(_passengers(spark, tables_dir))


def approx_distinct_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_fares(_passengers(spark, tables_dir))


def age_survival_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_survival_correlation(_passengers(spark, tables_dir))


def mean_age_by_sex_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_age_by_sex(_passengers(spark, tables_dir))


def sex_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sex_counts(_passengers(spark, tables_dir))


def mean_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_age(_passengers(spark, tables_dir))


def missing_age_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_age_flags(_passengers(spark, tables_dir))


def complete_passenger_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_passenger_rows(_passengers(spark, tables_dir))


def passengers_by_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passengers_by_age(_passengers(spark, tables_dir))


def missing_ages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_ages(_passengers(spark, tables_dir))


def passenger_missing_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_missing_profile(_passengers(spark, tables_dir))


def oldest_passengers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oldest_passengers(_passengers(spark, tables_dir))


def passenger_at_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_at_position(_passengers(spark, tables_dir))


def passenger_columns_by_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_columns_by_position(_passengers(spark, tables_dir))


def age_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_bands(_passengers(spark, tables_dir))


def age_bands_udf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_bands_udf(_passengers(spark, tables_dir))


PASSENGER_MISSING_PROFILE_SQL = missing_profile_sql("passengers", PASSENGERS_SCHEMA)


def completeness_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completeness_report(_passengers(spark, tables_dir))


def older_survivors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return older_survivors(_passengers(spark, tables_dir))


def survival_by_age_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival_by_age_group(_passengers(spark, tables_dir))


def passenger_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_profile(_passengers(spark, tables_dir))
