"""Used-car listings: adverts per brand, and what each car should cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed
from tablekit.sources.csv import read_csv
from tablekit.sources.schemas import CAR_LISTINGS_SCHEMA
from tablekit.sources.tables import load_table


def read_car_listings_csv(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Listing CSV files with a header row, typed by the declared schema."""
    return read_csv(spark, path, schema=CAR_LISTINGS_SCHEMA, multi_line=multi_line)


def brand_counts(listings: DataFrame, col: str | int = "brand") -> DataFrame:
    """Adverts per non-NULL value of ``col``, most first, ties by value ascending.

    ``col`` is a column name or a 0-based position (0 is the brand column of
    the listings file). Values compare exactly as stored. Counting is a
    partial aggregate per task, so the result does not depend on how the file
    is split.
    """
    if isinstance(col, int):
        col = listings.columns[col]
    counts = listings.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col(col).asc())


BRAND_COUNTS_SQL = """
SELECT brand, count(*) AS n FROM car_listings WHERE brand IS NOT NULL GROUP BY brand ORDER BY n DESC, brand
"""


def brand_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_counts(load_table(spark, tables_dir, "car_listings"))


# Each level splits the cars of the one before. A group counts as if it held so many more adverts at the
# price that the wider group around it suggests.
PRICE_LEVELS = (("year",), ("year", "brand"), ("year", "brand", "model"))
PRIOR_ADVERTS = 25
# Logarithms of prices are added up as whole numbers, so that taking some away again leaves no trace.
LOG_UNITS = 1_000_000


def car_price_estimates(listings: DataFrame) -> DataFrame:
    """Every advert with ``estimate``: the price that other adverts of such cars suggest.

    Adverts that are equal in everything but the price are one car, whose own prices never enter
    its estimate. It is the mean of logarithms, taken from wide groups of cars to narrow ones. A
    price counts if it is a finite number above 0. NULL if no other car has such a price.
    """
    car = [c for c in listings.columns if c != "price"]
    usable = (F.col("price") > 0) & ~F.isnan("price") & (F.col("price") < float("inf"))
    log = F.when(usable, F.round(F.ln(F.when(usable, F.col("price"))) * LOG_UNITS).cast("long"))
    sums = [F.count("log").alias("n"), F.coalesce(F.sum("log"), F.lit(0)).alias("total")]
    cars = checkpointed(listings.withColumn("log", log).groupBy(*car).agg(*sums))
    n, total = cars.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    others = F.lit(n) - F.col("n")
    rated = cars.withColumn("mean", F.when(others > 0, (F.lit(total) - F.col("total")) / others))
    for keys in PRICE_LEVELS:
        groups = cars.groupBy(*[F.col(k).alias(f"of_{k}") for k in keys]).agg(F.sum("n").alias("group_n"), F.sum("total").alias("group_total"))
        joined = rated.join(groups, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys])
        mean = (F.col("group_total") - F.col("total") + PRIOR_ADVERTS * F.col("mean")) / (F.col("group_n") - F.col("n") + PRIOR_ADVERTS)
        rated = joined.withColumn("mean", mean).select(*cars.columns, "mean")
    rated = rated.select(*[F.col(c).alias(f"of_{c}") for c in car], F.exp(F.col("mean") / LOG_UNITS).alias("estimate"))
    found = listings.join(rated, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in car])
    return found.select(
        "brand", "model", "year", "price", "transmission", "mileage", F.col("fuelType").alias("fuel_type"), F.col("engineSize").alias("engine_size"), "estimate"
    )


def car_price_estimates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return car_price_estimates(load_table(spark, tables_dir, "car_listings"))
