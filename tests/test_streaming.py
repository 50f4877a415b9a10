"""Streaming counts: equal to the batch jobs, and exact across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablekit.plans import enrolment, flights, logs
from tablekit.sources import load_table, write_csv, write_lines
from tablekit.streaming import (
    cancellation_counts,
    course_counts,
    log_match_total,
    start_cancellation_counts,
    start_course_enrolment,
    start_log_match_count,
)


def _drop(df, path, parts, fmt, line_sep=None):
    """Write ``df`` as ``parts`` files into a new folder ``path``."""
    cut = df.withColumn("_o", F.monotonically_increasing_id()).repartitionByRange(parts, "_o").drop("_o")
    if fmt == "csv":
        write_csv(cut, path)
    else:
        write_lines(cut, "line", path, line_sep=line_sep)


def _halves(df):
    """Split rows in two by a hash of all columns (copies of a row stay together)."""
    even = F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0
    return df.filter(even), df.filter(~even)


def test_cancellation_stream_restarts_exactly(spark, data_dir, scratch_dir):
    table = load_table(spark, os.path.join(data_dir, "odd"), "flights")
    first, second = _halves(table)
    source = os.path.join(scratch_dir, "source")
    checkpoint, output = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "out")
    _drop(first, os.path.join(source, "a"), 3, "csv")
    q = start_cancellation_counts(spark, os.path.join(source, "*"), checkpoint, output, max_files_per_trigger=1)
    q.awaitTermination()
    partial = {r["airline"]: r["n"] for r in cancellation_counts(spark, output).collect()}
    assert partial == {r["airline"]: r["n"] for r in flights.cancellations_by_airline(first).collect()}
    _drop(second, os.path.join(source, "b"), 2, "csv")
    q = start_cancellation_counts(spark, os.path.join(source, "*"), checkpoint, output, max_files_per_trigger=1)
    q.awaitTermination()
    final = {r["airline"]: r["n"] for r in cancellation_counts(spark, output).collect()}
    assert final == {r["airline"]: r["n"] for r in flights.cancellations_by_airline(table).collect()}


def test_log_and_course_streams_equal_batch(spark, data_dir, scratch_dir):
    where = os.path.join(data_dir, "odd")
    log_lines = load_table(spark, where, "log_lines")
    _drop(log_lines, os.path.join(scratch_dir, "logs"), 3, "text", line_sep="\x1e")
    q = start_log_match_count(
        spark, os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "c1"), os.path.join(scratch_dir, "o1"),
        line_sep="\x1e", max_files_per_trigger=1,
    )
    q.awaitTermination()
    assert log_match_total(spark, os.path.join(scratch_dir, "o1")).first()["n"] == logs.log_match_count(log_lines).first()["n"]

    lines = load_table(spark, where, "enrolment_lines")
    _drop(lines, os.path.join(scratch_dir, "enrol"), 3, "text")
    q = start_course_enrolment(
        spark, os.path.join(scratch_dir, "enrol"), os.path.join(scratch_dir, "c2"), os.path.join(scratch_dir, "o2"),
        max_files_per_trigger=2,
    )
    q.awaitTermination()
    got = sorted(tuple(r) for r in course_counts(spark, os.path.join(scratch_dir, "o2")).collect())
    assert got == sorted(tuple(r) for r in enrolment.course_enrolment(lines).collect())


def test_nothing_published_reads_as_zero(spark, scratch_dir):
    assert log_match_total(spark, os.path.join(scratch_dir, "missing")).first()["n"] == 0
    assert cancellation_counts(spark, os.path.join(scratch_dir, "missing")).count() == 0


def test_log_stream_restarts_exactly(spark, data_dir, scratch_dir):
    lines = load_table(spark, os.path.join(data_dir, "sf0.01"), "log_lines")
    first, second = _halves(lines)
    source = os.path.join(scratch_dir, "logs")
    checkpoint, output = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "out")
    _drop(first, os.path.join(source, "a"), 2, "text", line_sep="\x1e")
    start_log_match_count(spark, os.path.join(source, "*"), checkpoint, output, line_sep="\x1e").awaitTermination()
    assert log_match_total(spark, output).first()["n"] == logs.log_match_count(first).first()["n"]
    _drop(second, os.path.join(source, "b"), 2, "text", line_sep="\x1e")
    start_log_match_count(spark, os.path.join(source, "*"), checkpoint, output, line_sep="\x1e").awaitTermination()
    assert log_match_total(spark, output).first()["n"] == logs.log_match_count(lines).first()["n"]


def test_a_malformed_flight_stops_the_stream(spark, data_dir, scratch_dir):
    table = load_table(spark, os.path.join(data_dir, "odd"), "flights").limit(2)
    # A year that is no number, made up for this test.
    broken = table.withColumns({"Year": F.lit("2021x"), "Month": F.lit(9), "Cancelled": F.lit(True)})
    write_csv(broken, os.path.join(scratch_dir, "in"))
    q = start_cancellation_counts(
        spark, os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "out")
    )
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()


def test_course_stream_restarts_exactly(spark, data_dir, scratch_dir):
    table = load_table(spark, os.path.join(data_dir, "odd"), "enrolment_lines")
    source, checkpoint, output = (os.path.join(scratch_dir, name) for name in ("source", "ckpt", "out"))
    for name, part in zip("ab", _halves(table), strict=True):
        _drop(part, os.path.join(source, name), 2, "text")
        start_course_enrolment(spark, os.path.join(source, "*"), checkpoint, output).awaitTermination()
    final = {r["course"]: r["n"] for r in course_counts(spark, output).collect()}
    assert final == {r["course"]: r["n"] for r in enrolment.course_enrolment(table).collect()}
