"""How delays and cancellations pass from one flight to the next.

Clock values are local hhmm numbers. A moment is counted in minutes since 1970,
every day having 1,440 of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.sources.tables import load_table

DAY = 1_440


def late_aircraft_delays(flights: DataFrame) -> DataFrame:
    """Per (year, month, airline): late departures, and those whose aircraft had come in late just before.

    The flight before has the same Tail_Number and FlightDate and the latest CRSDepTime that is
    earlier; of several at that time, one late arrival is enough. Cancelled flights and those without
    a tail number take no part. Copies count each time; they are counted before the rows are
    matched, so that a tail number that many rows share stays small.
    """
    flown = flights.filter(~F.col("Cancelled") & F.col("Tail_Number").isNotNull())
    times = flown.groupBy("Tail_Number", "FlightDate", "CRSDepTime", "Year", "Month", "Airline").agg(
        F.count_if(F.col("DepDel15") == 1).alias("late"), F.coalesce(F.max(F.col("ArrDel15") == 1), F.lit(False)).alias("came_late")
    )
    earlier = Window.partitionBy("Tail_Number", "FlightDate").orderBy("CRSDepTime").rangeBetween(Window.unboundedPreceding, -1)
    timed = F.when(F.col("CRSDepTime").isNotNull(), F.struct("CRSDepTime", "came_late"))
    before = F.when(F.col("CRSDepTime").isNotNull(), F.max(timed).over(earlier)["came_late"])
    matched = times.withColumn("after", F.when(before, F.col("late")).otherwise(0)).filter("late > 0")
    return matched.groupBy(F.col("Year").alias("year"), F.col("Month").alias("month"), F.col("Airline").alias("airline")).agg(
        F.sum("late").alias("n_late"), F.sum("after").cast("long").alias("n_after_late_arrival")
    )


LATE_AIRCRAFT_DELAYS_SQL = """
WITH flown AS (
  SELECT *, row_number() OVER () AS id FROM flights WHERE NOT Cancelled AND Tail_Number IS NOT NULL
), late AS (SELECT * FROM flown WHERE DepDel15 = 1
), before AS (
  SELECT l.id, arg_max(f.came_late, f.CRSDepTime) AS came_late
  FROM late l JOIN (
    SELECT Tail_Number, FlightDate, CRSDepTime, coalesce(bool_or(ArrDel15 = 1), false) AS came_late FROM flown GROUP BY ALL
  ) f ON f.Tail_Number = l.Tail_Number AND f.FlightDate = l.FlightDate AND f.CRSDepTime < l.CRSDepTime
  GROUP BY l.id
)
SELECT Year AS year, Month AS month, Airline AS airline, count(*) AS n_late,
       count(*) FILTER (WHERE came_late) AS n_after_late_arrival
FROM late LEFT JOIN before USING (id) GROUP BY 1, 2, 3
"""


def clock_minutes(hhmm: Column) -> Column:
    return F.floor(hhmm / 100) * 60 + hhmm % 100


def due(clock: str) -> Column:
    """The moment at which a flight is due on its FlightDate."""
    return F.unix_date("FlightDate") * DAY + clock_minutes(F.col(clock))


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def rebooking_waits(flights: DataFrame) -> DataFrame:
    """Every cancelled flight with the minutes until the next flight left between the same cities.

    A flight leaves DepDelay minutes after it is due. One that left at the very moment at which the
    cancelled flight was due doesn't count. NULL if none left later. Each day of a route is searched
    by itself; where no later flight left on that day, the first one of the next day with any counts.
    """
    left = ~F.col("Cancelled") & is_finite(F.col("DepDelay"))
    moment = due("CRSDepTime") + F.when(left, F.col("DepDelay")).otherwise(0.0)
    events = flights.filter(F.col("Cancelled") | left).select(
        F.col("FlightDate").alias("flight_date"), F.col("Airline").alias("airline"),
        F.col("Flight_Number_Operating_Airline").alias("flight_number"), F.col("OriginCityName").alias("origin_city"),
        F.col("DestCityName").alias("dest_city"), F.col("CRSDepTime").alias("crs_dep_time"),
        "Cancelled", moment.alias("moment"), F.floor(moment / DAY).alias("day"),
    )
    # Read backwards, the last departure passed is the next one. At the same moment cancelled flights come first.
    departure = F.when(~F.col("Cancelled"), F.col("moment"))
    backwards = Window.partitionBy("origin_city", "dest_city", "day").orderBy(F.col("moment").desc(), F.col("Cancelled").desc())
    next_ = F.last(departure, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    days = events.groupBy("origin_city", "dest_city", "day").agg(F.min(departure).alias("first"))
    later = Window.partitionBy("origin_city", "dest_city").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("first_later", F.last("first", ignorenulls=True).over(later)).drop("first")
    cancelled = events.withColumn("next", next_).filter("Cancelled")
    same = [cancelled[c].eqNullSafe(days[c]) for c in ("origin_city", "dest_city", "day")]
    columns = ("flight_date", "airline", "flight_number", "origin_city", "dest_city", "crs_dep_time")
    wait = F.coalesce("next", "first_later") - F.col("moment")
    return cancelled.join(days, same, "left").select(*[cancelled[c] for c in columns], wait.alias("wait_minutes"))


REBOOKING_WAITS_SQL = """
WITH timed AS (
  SELECT *, (FlightDate - DATE '1970-01-01') * 1440 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS due FROM flights
), gone AS (
  SELECT DISTINCT OriginCityName, DestCityName, due + DepDelay AS gone_at FROM timed WHERE NOT Cancelled AND isfinite(DepDelay)
), cancelled AS (SELECT * FROM timed WHERE Cancelled)
SELECT c.FlightDate AS flight_date, c.Airline AS airline, c.Flight_Number_Operating_Airline AS flight_number,
       c.OriginCityName AS origin_city, c.DestCityName AS dest_city, c.CRSDepTime AS crs_dep_time, g.gone_at - c.due AS wait_minutes
FROM cancelled c ASOF LEFT JOIN gone g
  ON c.OriginCityName = g.OriginCityName AND c.DestCityName = g.DestCityName AND c.due < g.gone_at
"""


def missed_connections(flights: DataFrame, min_layover: int = 45, max_layover: int = 180) -> DataFrame:
    """Per (year, month, airport): planned changes of plane, and those missed because the first flight came in too late.

    Both flights have the same marketing network, the second doesn't go back, and between the planned
    times lie ``min_layover`` to ``max_layover`` minutes. The flights of an airport meet by
    stretches of time as long as a layover can be, and copies are counted beforehand.
    """
    usable = ~F.col("Cancelled") & ~F.col("Diverted") & is_finite(F.col("DepDelay")) & is_finite(F.col("ArrDelay"))
    flown = flights.filter(usable)
    next_day = F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), DAY).otherwise(0)
    network = F.col("Marketing_Airline_Network").alias("network")
    first = flown.groupBy(
        F.col("Dest").alias("airport"), network, (due("CRSArrTime") + next_day).alias("arrives"), F.col("Origin").alias("from"), "ArrDelay"
    ).agg(F.count(F.lit(1)).alias("n_first"))
    onward = flown.groupBy(
        F.col("Origin").alias("airport"), network, due("CRSDepTime").alias("departs"), F.col("Dest").alias("to"), "DepDelay",
        F.year("FlightDate").alias("year"), F.month("FlightDate").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n_onward"))
    stretch = max(1, max_layover - min_layover)
    low = F.floor((F.col("arrives") + min_layover) / stretch)
    first = first.withColumn("stretch", F.explode(F.array(low, low + 1)))
    onward = onward.withColumn("stretch", F.floor(F.col("departs") / stretch))
    layover = F.col("departs") - F.col("arrives")
    pairs = first.join(onward, ["airport", "network", "stretch"]).filter(
        layover.between(min_layover, max_layover) & (F.col("to") != F.col("from"))
    )
    n = F.col("n_first") * F.col("n_onward")
    return pairs.groupBy("year", "month", "airport").agg(
        F.sum(n).alias("n_connections"), F.sum(F.when(F.col("ArrDelay") > layover + F.col("DepDelay"), n).otherwise(0)).alias("n_missed")
    )


MISSED_CONNECTIONS_SQL = """
WITH timed AS (
  SELECT *, (FlightDate - DATE '1970-01-01') * 1440 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS departs,
         (FlightDate - DATE '1970-01-01') * 1440 + CRSArrTime // 100 * 60 + CRSArrTime % 100
           + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END AS arrives
  FROM flights WHERE NOT Cancelled AND NOT Diverted AND isfinite(DepDelay) AND isfinite(ArrDelay)
)
SELECT year(o.FlightDate)::INT AS year, month(o.FlightDate)::INT AS month, o.Origin AS airport, count(*) AS n_connections,
       count(*) FILTER (WHERE f.ArrDelay > o.departs - f.arrives + o.DepDelay) AS n_missed
FROM timed f JOIN timed o ON o.Origin = f.Dest AND o.Marketing_Airline_Network = f.Marketing_Airline_Network
  AND o.departs BETWEEN f.arrives + 45 AND f.arrives + 180 AND o.Dest <> f.Origin
GROUP BY 1, 2, 3
"""


def late_aircraft_delays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_aircraft_delays(load_table(spark, tables_dir, "flights"))


def rebooking_waits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebooking_waits(load_table(spark, tables_dir, "flights"))


def missed_connections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_connections(load_table(spark, tables_dir, "flights"))
