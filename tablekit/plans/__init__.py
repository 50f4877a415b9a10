"""Ready-made analyses, one module per data domain.

Each analysis takes DataFrames and returns a lazy DataFrame; each
``<name>_job(spark, tables_dir)`` runs one over ``<tables_dir>/<table>.parquet``.
``*_SQL`` constants state the results as SQL over the tables, for testing.

* ``flights``        - cancellations, diversions, airtime, missing departures, delays, routes
* ``passengers``     - manifest profiling, bands, positions and CSV readers
* ``shifts``         - roster fields, co-worker pairs, shift members
* ``logs``           - matching lines and level counts
* ``receipts``       - strict and lenient revenue, amounts
* ``enrolment``      - course mentions, tokens, per-line user code
* ``numbers``        - per-line sums of numbers
* ``cars``           - adverts per brand
* ``matrices``       - sparse products, Gram matrix and product chains
* ``survival_model`` - survival classifier (Spark ML)
* ``examples``       - one worked example per general operator
"""
