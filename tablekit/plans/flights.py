"""Flight analyses over the 61-column flight table.

Each analysis takes the flight DataFrame (from the CSV reader or a Parquet
table) and returns a lazy result. Filters are plain column predicates, so a
Parquet scan gets them pushed down and reads only the columns used.
Counts run as partial aggregates in every task: the busiest airline or date
costs one partial row per task, however many rows it has.

The ``*_SQL`` constants state each result in SQL over a ``flights`` view
with the default parameters; tests compare the analyses with them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablekit.functions.missing import is_floating
from tablekit.operators.aggregates import missing_count
from tablekit.operators.custom import map_reduce
from tablekit.sources.csv import read_csv
from tablekit.sources.schemas import FLIGHTS_SCHEMA
from tablekit.sources.tables import load_table

# Default month, day range and route of the standard flight questions.
CANCEL_YEAR, CANCEL_MONTH = 2021, 9
DIVERT_YEAR, DIVERT_MONTH, DIVERT_FIRST_DAY, DIVERT_LAST_DAY = 2021, 11, 20, 30
ROUTE_ORIGIN, ROUTE_DEST = "Nashville, TN", "Chicago, IL"


def read_flights_csv(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Flight CSV files with a header row, typed by the declared 61-column schema.

    ``multi_line`` reads quoted fields that hold line breaks (each file is
    then read by one task).
    """
    return read_csv(spark, path, schema=FLIGHTS_SCHEMA, multi_line=multi_line)


def cancelled_in(year: int, month: int) -> Column:
    return (F.col("Year") == year) & (F.col("Month") == month) & F.col("Cancelled")


def diverted_in(year: int, month: int, first_day: int, last_day: int) -> Column:
    return (
        F.col("Diverted")
        & (F.col("Year") == year)
        & (F.col("Month") == month)
        & F.col("DayofMonth").between(first_day, last_day)
    )


def on_route(origin: str, dest: str) -> Column:
    return (F.col("OriginCityName") == origin) & (F.col("DestCityName") == dest)


def cancellations_by_airline(flights: DataFrame, year: int = CANCEL_YEAR, month: int = CANCEL_MONTH) -> DataFrame:
    """Cancelled flights per airline in one month: (airline, n).

    Airline values are compared exactly as stored; repeated rows count.
    """
    return (
        flights.filter(cancelled_in(year, month))
        .groupBy(F.col("Airline").alias("airline"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


CANCELLATIONS_BY_AIRLINE_SQL = """
SELECT Airline AS airline, count(*) AS n
FROM flights
WHERE Year = 2021 AND Month = 9 AND Cancelled
GROUP BY Airline
"""


def most_cancelled_airline(flights: DataFrame, year: int = CANCEL_YEAR, month: int = CANCEL_MONTH) -> DataFrame:
    """The airline with the most cancellations in the month; ties go to the smallest name.

    At most one row. Planned as a top-1 over the per-airline counts.
    """
    counts = cancellations_by_airline(flights, year, month)
    return counts.orderBy(F.col("n").desc(), F.col("airline").asc_nulls_last()).limit(1)


MOST_CANCELLED_AIRLINE_SQL = """
SELECT Airline AS airline, count(*) AS n
FROM flights
WHERE Year = 2021 AND Month = 9 AND Cancelled
GROUP BY Airline
ORDER BY n DESC, airline ASC NULLS LAST
LIMIT 1
"""


def diverted_flights(
    flights: DataFrame,
    year: int = DIVERT_YEAR,
    month: int = DIVERT_MONTH,
    first_day: int = DIVERT_FIRST_DAY,
    last_day: int = DIVERT_LAST_DAY,
) -> DataFrame:
    """One row n: diverted flights between two days of a month, both inclusive."""
    return flights.filter(diverted_in(year, month, first_day, last_day)).agg(F.count(F.lit(1)).alias("n"))


DIVERTED_FLIGHTS_SQL = """
SELECT count(*) AS n
FROM flights
WHERE Diverted AND Year = 2021 AND Month = 11 AND DayofMonth BETWEEN 20 AND 30
"""


def route_avg_airtime(flights: DataFrame, origin: str = ROUTE_ORIGIN, dest: str = ROUTE_DEST) -> DataFrame:
    """One row: mean AirTime of flights from ``origin`` to ``dest`` that recorded one."""
    return flights.filter(on_route(origin, dest)).agg(F.avg("AirTime").alias("avg_airtime"))


ROUTE_AVG_AIRTIME_SQL = """
SELECT avg(AirTime) AS avg_airtime
FROM flights
WHERE OriginCityName = 'Nashville, TN' AND DestCityName = 'Chicago, IL'
"""


def _per_flight(total: Column, flights_n: Column) -> Column:
    return F.try_divide(F.coalesce(total, F.lit(0.0)), flights_n.cast("double"))


def route_airtime_per_flight(flights: DataFrame, origin: str = ROUTE_ORIGIN, dest: str = ROUTE_DEST) -> DataFrame:
    """One row: total recorded AirTime on the route divided by all its flights.

    Flights without AirTime count in the divisor. NULL when no flight matches.
    Sums are associative, so the result does not depend on input splits.
    """
    return flights.filter(on_route(origin, dest)).agg(
        _per_flight(F.sum("AirTime"), F.count(F.lit(1))).alias("airtime_per_flight")
    )


ROUTE_AIRTIME_PER_FLIGHT_SQL = """
SELECT CASE WHEN count(*) > 0 THEN coalesce(sum(AirTime), 0) / count(*) END AS airtime_per_flight
FROM flights
WHERE OriginCityName = 'Nashville, TN' AND DestCityName = 'Chicago, IL'
"""


def missing_departure_dates(flights: DataFrame) -> DataFrame:
    """Distinct dates with at least one flight without DepTime: (flight_date)."""
    return flights.filter(F.col("DepTime").isNull()).select(F.col("FlightDate").alias("flight_date")).distinct()


MISSING_DEPARTURE_DATES_SQL = """
SELECT DISTINCT FlightDate AS flight_date FROM flights WHERE DepTime IS NULL
"""


def missing_departure_date_count(flights: DataFrame) -> DataFrame:
    """One row n: how many dates have a flight without DepTime (a NULL date counts once)."""
    return missing_departure_dates(flights).agg(F.count(F.lit(1)).alias("n"))


MISSING_DEPARTURE_DATE_COUNT_SQL = """
SELECT count(*) AS n FROM (SELECT DISTINCT FlightDate FROM flights WHERE DepTime IS NULL)
"""


def flight_answers(
    flights: DataFrame,
    year: int = CANCEL_YEAR,
    month: int = CANCEL_MONTH,
    origin: str = ROUTE_ORIGIN,
    dest: str = ROUTE_DEST,
    divert_year: int = DIVERT_YEAR,
    divert_month: int = DIVERT_MONTH,
    first_day: int = DIVERT_FIRST_DAY,
    last_day: int = DIVERT_LAST_DAY,
) -> DataFrame:
    """The four standard flight answers from one scan, in one row.

    most_cancelled_airline, diverted, avg_airtime, missing_departure_dates -
    each by the rules of its own analysis. A single grouping-sets aggregate
    counts per airline and per date in the same pass: each row feeds both
    sets inside the task's partial aggregate, so only one partial row per
    airline or date per task is shuffled. A one-row aggregate then reads the
    four answers off that small result.
    """
    route_air = F.when(on_route(origin, dest), F.col("AirTime"))
    parts = flights.groupingSets([["Airline"], ["FlightDate"]], "Airline", "FlightDate").agg(
        F.grouping("FlightDate").alias("by_airline"),
        F.count_if(cancelled_in(year, month)).alias("n_cancelled"),
        F.count_if(diverted_in(divert_year, divert_month, first_day, last_day)).alias("n_diverted"),
        F.sum(route_air).alias("air_sum"),
        F.count(route_air).alias("air_n"),
        F.count_if(F.col("DepTime").isNull()).alias("n_missing_dep"),
    )
    by_airline = F.col("by_airline") == 1
    winner_rank = F.when(
        by_airline & (F.col("n_cancelled") > 0),
        F.struct(-F.col("n_cancelled"), F.col("Airline").isNull(), F.col("Airline")),
    )
    return parts.agg(
        F.min_by(F.col("Airline"), winner_rank).alias("most_cancelled_airline"),
        F.coalesce(F.sum(F.when(by_airline, F.col("n_diverted"))), F.lit(0)).cast("long").alias("diverted"),
        F.try_divide(
            F.sum(F.when(by_airline, F.col("air_sum"))), F.sum(F.when(by_airline, F.col("air_n"))).cast("double")
        ).alias("avg_airtime"),
        F.count_if(~by_airline & (F.col("n_missing_dep") > 0)).alias("missing_departure_dates"),
    )


FLIGHT_ANSWERS_SQL = """
SELECT
  (SELECT Airline FROM flights
   WHERE Year = 2021 AND Month = 9 AND Cancelled
   GROUP BY Airline ORDER BY count(*) DESC, Airline ASC NULLS LAST LIMIT 1) AS most_cancelled_airline,
  (SELECT count(*) FROM flights
   WHERE Diverted AND Year = 2021 AND Month = 11 AND DayofMonth BETWEEN 20 AND 30) AS diverted,
  (SELECT avg(AirTime) FROM flights
   WHERE OriginCityName = 'Nashville, TN' AND DestCityName = 'Chicago, IL') AS avg_airtime,
  (SELECT count(*) FROM (SELECT DISTINCT FlightDate FROM flights WHERE DepTime IS NULL)) AS missing_departure_dates
"""


def count_cancellations_chunk(chunk: pd.DataFrame, year: int = CANCEL_YEAR, month: int = CANCEL_MONTH) -> pd.DataFrame:
    """Per-chunk user function: cancelled flights per airline in one chunk of rows."""
    cancelled = chunk["Cancelled"].astype("boolean").fillna(False).astype(bool)
    hit = chunk[(chunk["Year"] == year) & (chunk["Month"] == month) & cancelled]
    counts = hit.groupby("Airline", dropna=False, sort=False).size()
    return pd.DataFrame(
        {"airline": pd.Series(counts.index, dtype=object), "n": counts.to_numpy(dtype="int64")}
    )


CHUNK_COUNT_SCHEMA = StructType([StructField("airline", StringType()), StructField("n", LongType())])


def chunked_cancellations(
    flights: DataFrame, count_chunk: Callable[[pd.DataFrame], pd.DataFrame] = count_cancellations_chunk
) -> DataFrame:
    """Cancellations per airline from partial counts that user code makes of each chunk of flights.

    ``count_chunk`` gets the chunks as they are, with the columns Airline, Year, Month and Cancelled,
    and returns (airline, n). The counts are added up by airline, so the result doesn't depend on
    how the flights are cut into chunks.
    """
    inputs = flights.select("Airline", "Year", "Month", "Cancelled")
    return map_reduce(inputs, count_chunk, CHUNK_COUNT_SCHEMA, ["airline"], [F.sum("n").alias("n")])


CHUNKED_CANCELLATIONS_SQL = CANCELLATIONS_BY_AIRLINE_SQL


def flights_daily_summary(flights: DataFrame) -> DataFrame:
    """Per date: flights, cancellations, diversions and flights without DepTime."""
    return flights.groupBy(F.col("FlightDate").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("Cancelled")).alias("n_cancelled"),
        F.count_if(F.col("Diverted")).alias("n_diverted"),
        F.count_if(F.col("DepTime").isNull()).alias("n_missing_deptime"),
    )


FLIGHTS_DAILY_SUMMARY_SQL = """
SELECT FlightDate AS flight_date,
       count(*) AS n_flights,
       count(*) FILTER (WHERE Cancelled) AS n_cancelled,
       count(*) FILTER (WHERE Diverted) AS n_diverted,
       count(*) FILTER (WHERE DepTime IS NULL) AS n_missing_deptime
FROM flights
GROUP BY FlightDate
"""


def airline_monthly_cancellations(flights: DataFrame) -> DataFrame:
    """Per (year, month, airline): all flights and cancelled flights."""
    return flights.groupBy(
        F.col("Year").alias("year"), F.col("Month").alias("month"), F.col("Airline").alias("airline")
    ).agg(F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col("Cancelled")).alias("n_cancelled"))


AIRLINE_MONTHLY_CANCELLATIONS_SQL = """
SELECT Year AS year, Month AS month, Airline AS airline,
       count(*) AS n_flights, count(*) FILTER (WHERE Cancelled) AS n_cancelled
FROM flights
GROUP BY Year, Month, Airline
"""


def route_airtime_summary(flights: DataFrame) -> DataFrame:
    """Per directed city pair: flights, flights with AirTime, and both airtime averages."""
    return flights.groupBy(
        F.col("OriginCityName").alias("origin_city"), F.col("DestCityName").alias("dest_city")
    ).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count("AirTime").alias("n_airtime"),
        F.avg("AirTime").alias("avg_airtime"),
        _per_flight(F.sum("AirTime"), F.count(F.lit(1))).alias("airtime_per_flight"),
    )


ROUTE_AIRTIME_SUMMARY_SQL = """
SELECT OriginCityName AS origin_city, DestCityName AS dest_city,
       count(*) AS n_flights, count(AirTime) AS n_airtime, avg(AirTime) AS avg_airtime,
       coalesce(sum(AirTime), 0) / count(*) AS airtime_per_flight
FROM flights
GROUP BY OriginCityName, DestCityName
"""


def cancelled_and_diverted_dates(flights: DataFrame) -> DataFrame:
    """The date of every cancelled flight plus the date of every diverted flight.

    A multiset: a flight both cancelled and diverted gives two rows. One scan
    emits one row per set flag (``sequence(1, flags)``) instead of scanning
    twice for a union.
    """
    copies = F.col("Cancelled").cast("int") + F.col("Diverted").cast("int")
    return (
        flights.filter(F.col("Cancelled") | F.col("Diverted"))
        .select(F.col("FlightDate").alias("flight_date"), F.explode(F.sequence(F.lit(1), copies)).alias("_copy"))
        .drop("_copy")
    )


CANCELLED_AND_DIVERTED_DATES_SQL = """
SELECT FlightDate AS flight_date FROM flights WHERE Cancelled
UNION ALL
SELECT FlightDate AS flight_date FROM flights WHERE Diverted
"""


def flight_missing_profile(flights: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column, in one pass."""
    return missing_count(flights)


def missing_profile_sql(view: str, schema: StructType) -> str:
    """SQL counting missing values per column of ``view``, one row per column."""

    def test(name: str, floating: bool) -> str:
        quoted = f'"{name}"'
        return f"{quoted} IS NULL OR isnan({quoted})" if floating else f"{quoted} IS NULL"

    rows = [
        f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {test(f.name, is_floating(f.dataType))}) AS n_missing FROM {view}"
        for f in schema.fields
    ]
    return "\nUNION ALL\n".join(rows)


FLIGHT_MISSING_PROFILE_SQL = missing_profile_sql("flights", FLIGHTS_SCHEMA)


def airline_delay_summary(flights: DataFrame) -> DataFrame:
    """Per (year, month, airline): flights, operated flights, mean delays and on-time rate.

    Means are over the flights that recorded the delay; the on-time rate is the
    share of recorded arrivals less than 15 minutes late (ArrDel15 = 0).
    """
    arrived = F.col("ArrDel15").isNotNull()
    return flights.groupBy(
        F.col("Year").alias("year"), F.col("Month").alias("month"), F.col("Airline").alias("airline")
    ).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(~F.col("Cancelled")).alias("n_operated"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.avg(F.when(arrived, (F.col("ArrDel15") == 0).cast("double"))).alias("on_time_rate"),
    )


AIRLINE_DELAY_SUMMARY_SQL = """
SELECT Year AS year, Month AS month, Airline AS airline,
       count(*) AS n_flights, count(*) FILTER (WHERE NOT Cancelled) AS n_operated,
       avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay,
       avg(CASE WHEN ArrDel15 IS NOT NULL THEN CAST(ArrDel15 = 0 AS DOUBLE) END) AS on_time_rate
FROM flights
GROUP BY Year, Month, Airline
"""

# Rank accuracy of the delay percentiles: the returned value's rank is within
# n / PERCENTILE_ACCURACY of the requested rank in a group of n delays.
PERCENTILE_ACCURACY = 10_000


def delay_percentiles(flights: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per (year, month, airline): approximate median and 95th-percentile arrival delay.

    Each task keeps a mergeable quantile sketch per group, so a busy airline
    costs sketch memory, not all its delays in one task. NULL delays
    (cancelled or diverted flights) are left out; n_delays counts the rest.
    """
    grid = F.percentile_approx("ArrDelay", [0.5, 0.95], accuracy)
    summary = flights.groupBy(
        F.col("Year").alias("year"), F.col("Month").alias("month"), F.col("Airline").alias("airline")
    ).agg(F.count("ArrDelay").alias("n_delays"), grid.alias("_p"))
    return summary.select(
        "year", "month", "airline", "n_delays",
        F.col("_p")[0].alias("p50_arr_delay"), F.col("_p")[1].alias("p95_arr_delay"),
    )


BUSIEST_ROUTES_TOP = 10


def busiest_routes(flights: DataFrame, n: int = BUSIEST_ROUTES_TOP) -> DataFrame:
    """The ``n`` directed airport pairs with the most flights, with their cancellation rate.

    Ties by origin then destination. A top-n over partial counts: no full sort.
    """
    counts = flights.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg(F.col("Cancelled").cast("double")).alias("cancel_rate"),
    )
    return counts.orderBy(F.col("n_flights").desc(), F.col("origin").asc(), F.col("dest").asc()).limit(n)


BUSIEST_ROUTES_SQL = """
SELECT Origin AS origin, Dest AS dest, count(*) AS n_flights, avg(CAST(Cancelled AS DOUBLE)) AS cancel_rate
FROM flights GROUP BY Origin, Dest
ORDER BY n_flights DESC, origin, dest LIMIT 10
"""


# Jobs over a directory of Parquet tables: (spark, tables_dir) -> DataFrame.


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "flights")


def flights_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights_daily_summary(_flights(spark, tables_dir))


def airline_monthly_cancellations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_monthly_cancellations(_flights(spark, tables_dir))


def route_airtime_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_airtime_summary(_flights(spark, tables_dir))


def cancelled_and_diverted_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancelled_and_diverted_dates(_flights(spark, tables_dir))


def flight_missing_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_missing_profile(_flights(spark, tables_dir))


def airline_delay_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_delay_summary(_flights(spark, tables_dir))


def busiest_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_routes(_flights(spark, tables_dir))


def cancellations_by_airline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellations_by_airline(_flights(spark, tables_dir))


def most_cancelled_airline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_cancelled_airline(_flights(spark, tables_dir))


def diverted_flights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diverted_flights(_flights(spark, tables_dir))


def route_avg_airtime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_avg_airtime(_flights(spark, tables_dir))


def route_airtime_per_flight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_airtime_per_flight(_flights(spark, tables_dir))


def missing_departure_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_departure_dates(_flights(spark, tables_dir))


def missing_departure_date_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_departure_date_count(_flights(spark, tables_dir))


def flight_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_answers(_flights(spark, tables_dir))


def chunked_cancellations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunked_cancellations(_flights(spark, tables_dir))


def delay_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_percentiles(_flights(spark, tables_dir))


def duplicate_flight_rows(flights: DataFrame) -> DataFrame:
    """Per (year, month): all rows, different rows, and whole-row copies of another row.

    Rows are told apart by two 64-bit hashes, so that only these are shuffled, not all columns.
    Among 10^12 rows, the chance that two different ones agree in both is below 10^-14.
    """
    # Hashes skip nulls, so where they are is hashed too.
    values = [F.col(c) for c in flights.columns] + [F.isnull(c) for c in flights.columns]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (0, 1)]
    distinct = flights.groupBy(F.col("Year").alias("year"), F.col("Month").alias("month"), *hashes).agg(F.count(F.lit(1)).alias("_copies"))
    months = distinct.groupBy("year", "month").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return months.withColumn("n_copies", F.col("n_rows") - F.col("n_distinct"))


DUPLICATE_FLIGHT_ROWS_SQL = """
SELECT Year AS year, Month AS month, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(c) - count(*) AS BIGINT) AS n_copies
FROM (SELECT *, count(*) AS c FROM flights GROUP BY ALL) GROUP BY Year, Month
"""


def duplicate_flight_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_flight_rows(_flights(spark, tables_dir))
