"""Passengers who travelled together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import TOKEN_PATTERN, tokenize
from tablekit.operators.components import component_roots
from tablekit.sources.tables import load_table


def travel_parties(passengers: DataFrame) -> DataFrame:
    """(passenger_id, party_id, party_size, n_survived): everyone connected by shared tickets and cabins.

    Cabin may list several cabins; a part without a digit names none. A blank ticket links nobody.
    ``party_id`` is the smallest PassengerId of the party. Everybody on a ticket or in a cabin is
    linked to the first there, so a ticket that many share needs no pairs.
    """
    tickets = passengers.filter(F.col("Ticket").rlike(TOKEN_PATTERN)).select("PassengerId", F.lit("ticket").alias("kind"), F.col("Ticket").alias("name"))
    cabins = passengers.select("PassengerId", F.lit("cabin").alias("kind"), F.explode(tokenize("Cabin")).alias("name")).filter(F.col("name").rlike("[0-9]"))
    shared = tickets.union(cabins)
    first = shared.groupBy("kind", "name").agg(F.min("PassengerId").alias("parent"))
    links = shared.join(first, ["kind", "name"]).filter(F.col("PassengerId") > F.col("parent"))
    roots = component_roots(links.select(F.col("PassengerId").alias("node"), "parent")).withColumnRenamed("node", "PassengerId")
    placed = passengers.select("PassengerId", "Survived").join(roots, "PassengerId", "left")
    placed = placed.select(F.col("PassengerId").alias("passenger_id"), F.coalesce("parent", "PassengerId").alias("party_id"), "Survived")
    sizes = placed.groupBy("party_id").agg(F.count(F.lit(1)).alias("party_size"), F.count_if(F.col("Survived") == 1).alias("n_survived"))
    return placed.drop("Survived").join(sizes, "party_id").select("passenger_id", "party_id", "party_size", "n_survived")


def travel_parties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return travel_parties(load_table(spark, tables_dir, "passengers"))
