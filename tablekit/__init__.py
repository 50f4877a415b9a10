"""tablekit: batch analytics over CSV tables and line-oriented text on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``tablekit.sources``    - CSV and text readers (typed, positional, file-ordered).
* ``tablekit.functions``  - column expressions (missing values, tokens, numbers, bands).
* ``tablekit.operators``  - reusable relational, aggregate, pair, matrix and
  user-code operators.
* ``tablekit.plans``      - ready-made analyses (flights, passengers, rosters, logs,
  receipts, enrolments, number lines, car listings, matrices) and the jobs that
  run them over a directory of tables.
* ``tablekit.streaming``  - incremental versions of the count jobs over arriving files.

Every function builds a lazy plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
