"""Messages of whitespace-separated numbers: the sum of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import NUMBER_PATTERN, sum_numbers
from tablekit.plans.receipts import TOKENS_SQL
from tablekit.sources.tables import load_table


def number_line_sums(lines: DataFrame) -> DataFrame:
    """Every line with ``total``: its numbers added left to right.

    0.0 for a blank line; NULL when a token is not a number.
    """
    return lines.select("line", sum_numbers(F.col("line")).alias("total"))


NUMBER_LINE_SUMS_SQL = f"""
SELECT line,
       CASE WHEN len(list_filter(t, lambda x: NOT regexp_full_match(x, '{NUMBER_PATTERN}'))) = 0
            THEN list_reduce(list_prepend(0.0::DOUBLE, list_transform(t, lambda x: x::DOUBLE)), lambda a, b: a + b)
       END AS total
FROM (SELECT line, {TOKENS_SQL} AS t FROM number_lines)
"""


def number_line_sums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_line_sums(load_table(spark, tables_dir, "number_lines"))
