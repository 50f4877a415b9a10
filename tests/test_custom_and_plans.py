"""User-code operators against their expression-only equivalents, the classifier,
and the shape of the physical plans (pushdown, no Cartesian products, no Python
outside the user-code operators)."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from tablekit.functions import age_band, tokenize
from tablekit.operators import apply_scalar, flat_map_rows, map_reduce
from tablekit.plans import enrolment, flights, passengers, shifts, survival_model
from tablekit.plans.passengers import python_age_band
from tablekit.sources import load_table


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_apply_scalar_equals_the_band_expression(spark):
    ages = [None, 0.0, 0.42, 19.5, 20.0, 39.99, 40.0, 71.0, float("nan"), -2.0]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "id int, age double")
    by_udf = apply_scalar(df, "age", python_age_band, "string", "band").select("id", "band")
    by_expr = df.select("id", age_band("age").alias("band"))
    assert sorted(by_udf.collect()) == sorted(by_expr.collect())


def test_apply_scalar_passes_null_as_none(spark):
    df = spark.createDataFrame([(None,), ("x",)], "s string")
    out = apply_scalar(df, "s", lambda v: "none" if v is None else v, "string", "o")
    assert sorted(r["o"] for r in out.collect()) == ["none", "x"]


def test_flat_map_rows_equals_explode(spark, data_dir):
    lines = load_table(spark, os.path.join(data_dir, "odd"), "enrolment_lines")
    by_udf = enrolment.student_courses(lines)
    tokens = lines.select(tokenize("line").alias("t"))
    by_expr = tokens.select(F.col("t")[0].alias("student"), F.explode(F.slice("t", 2, 1000)).alias("course"))
    assert sorted(by_udf.collect()) == sorted(by_expr.collect())


def test_flat_map_rows_any_number_of_rows(spark):
    df = spark.createDataFrame([(0,), (3,)], "k int")
    out = flat_map_rows(df, ["k"], lambda k: [(k, i) for i in range(k)], "k int, i int")
    assert sorted(tuple(r) for r in out.collect()) == [(3, 0), (3, 1), (3, 2)]


def test_map_reduce_merges_partials(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("k"))

    def count_chunk(chunk):
        return chunk.groupby("k", as_index=False).size().rename(columns={"size": "n"})

    out = map_reduce(df.repartition(4), count_chunk, "k long, n long", ["k"], [F.sum("n").alias("n")])
    expected = df.groupBy("k").count().collect()
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in expected)


def test_classifier_beats_majority_on_held_out_rows(spark, data_dir):
    table = load_table(spark, os.path.join(data_dir, "sf0.01"), "passengers")
    scored = survival_model.survival_classifier(table)
    assert scored.count() == table.count()
    report = survival_model.held_out_accuracy(scored).first()
    assert report["n_held_out"] > 50
    assert report["accuracy"] >= report["majority_accuracy"]
    assert scored.filter((F.col("p_survived") < 0) | (F.col("p_survived") > 1)).count() == 0


def test_filters_and_columns_reach_the_parquet_scan(spark, data_dir):
    table = load_table(spark, os.path.join(data_dir, "sf0.01"), "flights")
    plan = _plan(flights.cancellations_by_airline(table))
    assert "PushedFilters: [IsNotNull(Year), IsNotNull(Month), IsNotNull(Cancelled), EqualTo(Year,2021)" in plan
    assert "ReadSchema: struct<Airline:string,Cancelled:boolean,Year:int,Month:int>" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda t: shifts.shift_coworkers(t["shift_lines"]),
        lambda t: shifts.shared_shift_days(t["shift_lines"]),
        lambda t: flights.flight_answers(t["flights"]),
        lambda t: passengers.passenger_profile(t["passengers"]),
        lambda t: enrolment.course_enrolment(t["enrolment_lines"]),
    ],
)
def test_plans_have_no_cartesian_product_or_python(spark, data_dir, build):
    where = os.path.join(data_dir, "sf0.01")
    tables = {n: load_table(spark, where, n) for n in ("shift_lines", "flights", "passengers", "enrolment_lines")}
    plan = _plan(build(tables))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_flight_answers_scans_once(spark, data_dir):
    table = load_table(spark, os.path.join(data_dir, "sf0.01"), "flights")
    assert _plan(flights.flight_answers(table)).count("FileScan parquet") == 1


USER_CODE_JOBS = {"age_bands_udf", "apply_scalar", "chunked_cancellations", "flat_map_rows", "map_reduce", "student_courses"}
# Jobs that look at neighbouring rows; each window has a key that splits the rows up.
KEYED_WINDOW_JOBS = {"late_aircraft_delays", "rebooking_waits", "course_suggestions", "log_incidents"}


def test_every_job_plan_shape(spark, data_dir):
    from tablekit.__main__ import available_jobs

    where = os.path.join(data_dir, "sf0.01")
    for name, (job, _) in available_jobs().items():
        plan = _plan(job(spark, where))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        python = any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"))
        assert python == (name in USER_CODE_JOBS), name
        if " Window " in plan or "+- Window" in plan:
            assert name in KEYED_WINDOW_JOBS and not re.search(r"windowspecdefinition\([^ ,()]+ (ASC|DESC)", plan), name


def test_matrix_chain_shuffles_once(spark, data_dir):
    from tablekit.operators import matrix_chain

    where = os.path.join(data_dir, "sf0.01")
    a, b = load_table(spark, where, "matrix_cells"), load_table(spark, where, "factor_cells")
    plan = _plan(matrix_chain(a, b, 5))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 5


def test_co_workers_read_the_checkpointed_members(spark, data_dir):
    lines = load_table(spark, os.path.join(data_dir, "sf0.01"), "shift_lines")
    plan = _plan(shifts.shift_coworkers(lines))
    assert spark.sparkContext.getCheckpointDir()
    assert "FileScan" not in plan and "Scan ExistingRDD" in plan


def test_duplicate_rows_tell_nulls_and_zeros_apart(spark):
    values = [(None, 5.0), (5.0, None), (5.0, None), (0.0, 1.0), (-0.0, 1.0), (float("nan"), 1.0), (float("nan"), 1.0), (None, None)]
    rows = spark.createDataFrame([(2021, 9, *v) for v in values], "Year int, Month int, DepDelay double, ArrDelay double")
    (found,) = flights.duplicate_flight_rows(rows).collect()
    assert found.asDict() == {"year": 2021, "month": 9, "n_rows": 8, "n_distinct": 5, "n_copies": 3}
