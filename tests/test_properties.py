"""Properties: results do not depend on how the input is partitioned or batched."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from tablekit.plans import enrolment, flights, shifts
from tablekit.sources import load_table
from tests.conftest import same_rows


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(1, 13))
def test_flight_answers_ignore_partitioning(spark, data_dir, parts):
    table = load_table(spark, os.path.join(data_dir, "odd"), "flights")
    base = flights.route_airtime_summary(table).collect()
    assert same_rows(flights.route_airtime_summary(table.repartition(parts)).collect(), base)
    assert same_rows(
        flights.flight_answers(table.repartition(parts)).collect(), flights.flight_answers(table).collect()
    )


@settings(max_examples=3, deadline=None)
@given(parts=st.integers(1, 11), batch=st.sampled_from(["3", "64", "10000"]))
def test_chunked_counts_ignore_chunking(spark, data_dir, parts, batch):
    table = load_table(spark, os.path.join(data_dir, "odd"), "flights")
    expected = flights.cancellations_by_airline(table).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = flights.chunked_cancellations(table.repartition(parts)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert same_rows(got, expected)


@settings(max_examples=2, deadline=None)
@given(parts=st.integers(1, 9))
def test_pairs_and_counts_ignore_partitioning(spark, data_dir, parts):
    where = os.path.join(data_dir, "odd")
    lines = load_table(spark, where, "shift_lines")
    assert same_rows(
        shifts.shift_coworkers(lines.repartition(parts)).collect(), shifts.shift_coworkers(lines).collect(), ordered=True
    )
    courses = load_table(spark, where, "enrolment_lines")
    assert same_rows(
        enrolment.course_enrolment(courses.repartition(parts)).collect(),
        enrolment.course_enrolment(courses).collect(),
        ordered=True,
    )


def test_co_workers_are_symmetric(spark, data_dir):
    pairs = shifts.shift_coworkers(load_table(spark, os.path.join(data_dir, "sf0.01"), "shift_lines"))
    found = {(r[0], r[1]): r[2] for r in pairs.collect() if r[1] is not None}
    assert all(found[(b, a)] == n for (a, b), n in found.items())


@settings(max_examples=4, deadline=None)
@given(split_bytes=st.sampled_from(["2048", "8192", "65536", "134217728"]), skip=st.integers(0, 2500), n=st.integers(0, 600))
def test_row_ranges_ignore_file_splits(spark, split_bytes, skip, n):
    import tempfile

    from pyspark.sql import functions as F

    from tablekit.sources import read_csv_range, write_csv

    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "rows")
    data = spark.range(0, 2000).select(F.col("id"), F.concat(F.lit("v"), F.col("id")).alias("v"))
    write_csv(data.repartitionByRange(3, "id").sortWithinPartitions("id"), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = [r["id"] for r in read_csv_range(spark, path, skip, n, schema=data.schema).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == list(range(skip, min(skip + n, 2000)))
