"""How likely a flight is to arrive 15 or more minutes late, told when it leaves the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed
from tablekit.operators.sizing import broadcast_if_small
from tablekit.sources.tables import load_table

SPLIT_DATE = "2021-10-01"

# Delays are told apart by the minute between these; most flights outside are surely late or on time.
LEAST_DELAY, MOST_DELAY = -15, 60
# The planned time on the way, in steps of so many minutes up to the last.
LENGTH_STEP, LENGTHS = 45, 8
# Each level splits the groups of the one before. A group counts as if it held so many more flights
# that were late as often as the wider group around it.
LEVELS = (("delay",), ("delay", "length"), ("delay", "length", "airline"))
PRIOR_FLIGHTS = 60


def _known(value: str):
    return F.col(value).isNotNull() & ~F.isnan(value)


def _features(flights: DataFrame) -> DataFrame:
    """Add what is known at departure: ``delay`` by the minute and planned ``length``."""
    delay = F.round(F.greatest(F.lit(LEAST_DELAY), F.least(F.lit(MOST_DELAY), F.col("DepDelay")))).cast("int")
    length = F.when(_known("CRSElapsedTime"), F.greatest(F.lit(0), F.least(F.lit(LENGTHS), F.floor(F.col("CRSElapsedTime") / LENGTH_STEP))))
    return flights.withColumns({"delay": delay, "length": F.coalesce(length, F.lit(-1)).cast("int"), "airline": F.col("Airline")})


def late_shares(flights: DataFrame, split_date: str = SPLIT_DATE) -> tuple[float, list[DataFrame]]:
    """The share of late arrivals before ``split_date``: of all flights, and by the groups of each level."""
    past = flights.filter((F.col("FlightDate") < F.lit(split_date).cast("date")) & _known("DepDelay") & _known("ArrDel15"))
    counts = checkpointed(
        _features(past).groupBy(*LEVELS[-1]).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("ArrDel15") == 1).alias("late"))
    )
    n, late = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("late"), F.lit(0))).first()
    overall = (late + 1) / (n + 2)
    shares, wider = [], None
    for level, keys in enumerate(LEVELS):
        groups = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
        around = F.lit(overall)
        if wider is not None:
            groups, around = groups.join(wider, list(LEVELS[level - 1])), F.col(f"p{level - 1}")
        wider = groups.select(*keys, ((F.col("late") + PRIOR_FLIGHTS * around) / (F.col("n") + PRIOR_FLIGHTS)).alias(f"p{level}"))
        shares.append(wider)
    return overall, shares


def late_arrival_forecast(flights: DataFrame, split_date: str = SPLIT_DATE) -> DataFrame:
    """Every flight from ``split_date`` on that left with a known delay, and ``p_late``.

    Learns from flights before that date only, and looks at nothing that isn't known when a flight
    leaves the gate. A group of flights that never occurred before gets the share of the wider group
    around it; without any past flights every probability is 0.5.
    """
    overall, shares = late_shares(flights, split_date)
    left = flights.filter((F.col("FlightDate") >= F.lit(split_date).cast("date")) & ~F.col("Cancelled") & _known("DepDelay"))
    scored = _features(left.select("FlightDate", "Airline", "Flight_Number_Operating_Airline", "Origin", "Dest", "CRSDepTime", "DepDelay", "CRSElapsedTime"))
    for keys, table in zip(LEVELS, shares, strict=True):
        scored = scored.join(broadcast_if_small(table), list(keys), "left")
    return scored.select(
        F.col("FlightDate").alias("flight_date"), "airline", F.col("Flight_Number_Operating_Airline").alias("flight_number"),
        F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), F.col("CRSDepTime").alias("crs_dep_time"),
        F.coalesce(*[f"p{level}" for level in reversed(range(len(LEVELS)))], F.lit(overall)).alias("p_late"),
    )


def late_arrival_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_forecast(load_table(spark, tables_dir, "flights"))
