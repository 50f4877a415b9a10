"""Fastest connections between cities, over any number of flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed
from tablekit.operators.sizing import broadcast_if_small
from tablekit.plans.delays import is_finite
from tablekit.sources.tables import load_table


def route_times(flights: DataFrame) -> DataFrame:
    """(origin_city, dest_city, airtime): the mean recorded time in the air of each directed city pair."""
    usable = is_finite(F.col("AirTime")) & (F.col("AirTime") > 0)
    route = [F.col("OriginCityName").alias("origin_city"), F.col("DestCityName").alias("dest_city")]
    return flights.filter(usable).groupBy(*route).agg(F.avg("AirTime").alias("airtime"))


def fastest_connections(flights: DataFrame) -> DataFrame:
    """(origin_city, dest_city, airtime, path): the least time in the air between two cities, and the cities on the way.

    Each step makes the connections that the last step improved one route longer and keeps the
    fastest for every pair, so there are as many steps as the longest fastest connection has
    routes. A step is written to the checkpoint folder before the next one starts.
    """
    routes = route_times(flights).filter("origin_city <> dest_city")
    routes = checkpointed(routes)
    onward = broadcast_if_small(routes.select(F.col("origin_city").alias("via"), F.col("dest_city").alias("to"), F.col("airtime").alias("more")))
    # Among equally fast connections the one that was known first stays, so that the steps come to an end.
    step = F.struct("airtime", F.lit(0).alias("step"), F.array("origin_city", "dest_city").alias("path"))
    best = routes.select("origin_city", "dest_city", step.alias("best"))
    number = 0
    while not best.filter(F.col("best.step") == number).isEmpty():
        last = best.filter(F.col("best.step") == number)
        longer = last.join(onward, (F.col("dest_city") == F.col("via")) & (F.col("to") != F.col("origin_city")))
        number += 1
        step = F.struct(
            (F.col("best.airtime") + F.col("more")).alias("airtime"), F.lit(number).alias("step"), F.concat("best.path", F.array("to")).alias("path")
        )
        found = longer.select("origin_city", F.col("to").alias("dest_city"), step.alias("best"))
        best = checkpointed(best.unionByName(found).groupBy("origin_city", "dest_city").agg(F.min("best").alias("best")))
    return best.select("origin_city", "dest_city", "best.airtime", "best.path")


def fastest_connections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fastest_connections(load_table(spark, tables_dir, "flights"))
