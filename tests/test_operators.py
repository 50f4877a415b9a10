"""Relational, aggregate, pair, matrix and position operators on small built rows."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablekit.operators import (
    approx_distinct,
    co_occurrence,
    column_extremes,
    column_mean,
    column_sum,
    correlation,
    distinct_count,
    distinct_rows,
    drop_incomplete,
    filter_contains,
    filter_equal,
    filter_missing,
    filter_range,
    first_rows,
    gram,
    group_concat,
    group_count,
    group_mean,
    matrix_chain,
    matrix_multiply,
    missing_count,
    row_at,
    row_count,
    select_columns,
    select_positions,
    sort_rows,
    token_counts,
    top_group,
    union_all,
    uniqueness_check,
    value_counts,
    with_sorted_position,
)
from tests.conftest import same_rows


def test_column_mean_skip_and_zero(spark):
    df = spark.createDataFrame([(60.0,), (80.0,), (None,)], "t double")
    assert column_mean(df, "t", "skip").first()[0] == pytest.approx(70.0)
    assert column_mean(df, "t", "zero").first()[0] == pytest.approx(46.666667, abs=1e-6)
    empty = df.filter(F.lit(False))
    assert column_mean(empty, "t", "skip").first()[0] is None
    assert column_mean(empty, "t", "zero").first()[0] is None


def test_sum_and_extremes_on_empty_input(spark):
    empty = spark.createDataFrame([], "x double, k long")
    assert column_sum(empty, "x").first()[0] == 0.0
    assert column_sum(empty, "k").first()[0] == 0
    assert tuple(column_extremes(empty, "x").first()) == (None, None)
    assert row_count(empty).first()[0] == 0


def test_correlation_reads_missing_as_zero_or_skips(spark):
    rows = [(0, 10.0), (1, 30.0), (1, None), (0, 20.0), (1, 50.0)]
    df = spark.createDataFrame(rows, "s int, a double")
    assert correlation(df, "s", "a", "zero").first()[0] == pytest.approx(0.332205, abs=1e-6)
    assert correlation(df, "s", "a", "skip").first()[0] == pytest.approx(0.845154, abs=1e-6)
    const = spark.createDataFrame([(1, 2.0), (1, 3.0)], "s int, a double")
    assert correlation(const, "s", "a").first()[0] is None
    single = spark.createDataFrame([(1, 2.0)], "s int, a double")
    assert correlation(single, "s", "a").first()[0] is None


def test_correlation_matches_stat_corr_with_zero_fill(spark):
    rows = [(0, 10.0), (1, 30.0), (1, None), (0, 20.0), (1, 50.0)]
    df = spark.createDataFrame(rows, "s int, a double")
    expected = df.fillna(0.0).stat.corr("s", "a")
    assert correlation(df, "s", "a", "zero").first()[0] == pytest.approx(expected)


def test_distinct_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1,), (None,), (1,)], "x int")
    assert distinct_count(df, ["x"]).first()[0] == 2
    assert tuple(uniqueness_check(df, ["x"]).first()) == (3, 2, False)
    assert uniqueness_check(df.filter("x is null"), ["x"]).first()["is_unique"] is True


def test_approx_distinct_is_close(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).cast("double").alias("x"))
    est = approx_distinct(df, "x").first()[0]
    assert abs(est - 5000) <= 0.05 * 5000
    zeros = spark.createDataFrame([(0.0,), (-0.0,), (None,)], "x double")
    assert approx_distinct(zeros, "x").first()[0] == 1


def test_missing_count_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "")], "x double, s string")
    assert sorted(missing_count(df).collect()) == [("s", 1), ("x", 2)]


def test_value_counts_drop_missing_but_group_count_keeps_it(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,)], "k string")
    assert [tuple(r) for r in value_counts(df, ["k"]).collect()] == [("x", 2)]
    assert sorted(group_count(df, ["k"]).collect(), key=repr) == sorted([("x", 2), (None, 1)], key=repr)


def test_group_mean_is_a_rate_for_flags(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("b", 1)], "k string, f int")
    assert sorted(tuple(r) for r in group_mean(df, ["k"], "f").collect()) == [("a", 0.5), ("b", 1.0)]


def test_top_group_ties_and_empty(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",)], "k string")
    assert tuple(top_group(df, "k").first()) == ("a", 2)
    assert top_group(df.filter(F.lit(False)), "k").count() == 0


def test_filters(spark):
    df = spark.createDataFrame(
        [(2021, 9, True, "x"), (2021, 9, False, "y"), (2021, None, True, "z")],
        "y int, m int, c boolean, s string",
    )
    assert filter_equal(df, {"y": 2021, "m": 9, "c": True}).count() == 1
    assert filter_range(df, "m", 9, 9).count() == 2
    assert filter_range(df, "m", lo=8, inclusive=False).count() == 2
    assert filter_missing(df, "m").count() == 1
    assert drop_incomplete(df).count() == 2
    assert filter_contains(df, "s", "z").count() == 1
    nan = spark.createDataFrame([(float("nan"),), (5.0,)], "v double")
    assert filter_range(nan, "v", lo=1.0).count() == 1


def test_projections(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "i int, s string, d double")
    assert select_columns(df, ["d", "i"]).columns == ["d", "i"]
    assert select_positions(df, [2, 0]).columns == ["d", "i"]
    assert select_positions(df, slice(1, 3)).columns == ["s", "d"]
    with pytest.raises(IndexError):
        select_positions(df, [5])


def test_sort_puts_nan_with_missing(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, float("nan")), (4, 7.0)], "id int, v double")
    got = [r["id"] for r in sort_rows(df, ["v", "id"], [False, True]).collect()]
    assert got == [4, 1, 2, 3]
    first = [r["id"] for r in sort_rows(df, ["v", "id"], [True, True], nulls="first").collect()]
    assert first == [2, 3, 1, 4]


def test_first_rows_and_row_at(spark):
    df = spark.range(0, 50).select(F.col("id"), (F.col("id") * 7 % 50).alias("k"))
    assert [r["k"] for r in first_rows(df, [F.col("k").desc()], 3).collect()] == [49, 48, 47]
    assert row_at(df, 10, [F.col("k").asc()]).first()["k"] == 10
    assert row_at(df, 50, [F.col("k").asc()]).count() == 0


def test_first_rows_many_uses_ranges(spark):
    df = spark.range(0, 500).select(((F.col("id") * 37) % 500).alias("k")).repartition(6)
    got = [r["k"] for r in first_rows(df, [F.col("k").desc()], 123).collect()]
    assert got == list(range(499, 499 - 123, -1))


def test_sorted_positions_span_partitions(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k")).repartition(7)
    placed = with_sorted_position(df, [F.col("k").asc()])
    assert all(r["k"] == r["position"] for r in placed.collect())


def test_row_at_large_position_uses_ranges(spark):
    df = spark.range(0, 300).select(((F.col("id") * 37) % 300).alias("k")).repartition(5)
    assert row_at(df, 123, [F.col("k").asc()]).first()["k"] == 123


def test_union_and_distinct(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,), (None,)], "x int")
    assert union_all(a, b).count() == 4
    assert distinct_rows(union_all(a, b)).count() == 2


def test_group_concat_keeps_repeats_in_code_point_order(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, "Z"), (2, "é")], "g int, v string")
    got = {r["g"]: (r["joined"], r["n_rows"]) for r in group_concat(df, ["g"], "v").collect()}
    assert got == {1: ("Z,a,b,b", 4), 2: ("é", 1)}


def test_token_counts(spark):
    df = spark.createDataFrame([("s1 C1  C2 C1",), ("s2",), ("  ",)], "line string")
    assert sorted(tuple(r) for r in token_counts(df, "line", skip=1).collect()) == [("C1", 2), ("C2", 1)]


def test_co_occurrence_counts_line_pairs(spark):
    rows = [("g1", "a"), ("g1", "a"), ("g1", "b"), ("g2", "c"), ("g3", "d"), ("g3", "d")]
    df = spark.createDataFrame(rows, "g string, m string")
    got = sorted((tuple(r) for r in co_occurrence(df, ["g"], "m").collect()), key=repr)
    assert got == sorted([("a", "b", 2), ("b", "a", 2), ("c", None, 1)], key=repr)
    shared = sorted(tuple(r) for r in co_occurrence(df, ["g"], "m", distinct_members=True).collect())
    assert shared == [("a", "b", 1), ("b", "a", 1)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from("abcd")), max_size=25))
def test_co_occurrence_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, m string") if rows else spark.createDataFrame([], "g int, m string")
    expected: dict = {}
    groups: dict = {}
    for g, m in rows:
        groups.setdefault(g, []).append(m)
    for members in groups.values():
        if len(members) == 1:
            expected[(members[0], None)] = expected.get((members[0], None), 0) + 1
        for x in members:
            for y in members:
                if x != y:
                    expected[(x, y)] = expected.get((x, y), 0) + 1
    got = {(r[0], r[1]): r[2] for r in co_occurrence(df, ["g"], "m").collect()}
    assert got == expected


def _cells(spark, dense):
    rows = [(i, j, float(v)) for i, row in enumerate(dense) for j, v in enumerate(row) if v is not None]
    return spark.createDataFrame(rows, "i long, j long, v double")


def test_matrix_terms_are_truncated(spark):
    a = _cells(spark, [[1.5, -2.5]])
    b = _cells(spark, [[1.5], [1.5]])
    assert matrix_multiply(a, b).first()["v"] == -1
    assert matrix_multiply(a, b, truncate_terms=False).first()["v"] == pytest.approx(-1.5)


def test_all_ones_product(spark):
    n = 6
    ones = _cells(spark, [[1] * n for _ in range(n)])
    cells = matrix_multiply(ones, ones).collect()
    assert len(cells) == n * n and all(r["v"] == n for r in cells)


def test_matrix_ops_match_numpy_on_integers(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(-3, 4, size=(9, 4)).astype(float)
    b = rng.integers(-3, 4, size=(4, 4)).astype(float)
    a[a == 0] = np.nan
    dense_a = [[None if np.isnan(v) else v for v in row] for row in a]
    da, db = _cells(spark, dense_a), _cells(spark, b.tolist())
    filled = np.nan_to_num(a)
    prod = {(r["i"], r["j"]): r["v"] for r in matrix_multiply(da, db).collect()}
    assert all(prod[(i, j)] == (filled @ b)[i, j] for (i, j) in prod)
    g = {(r["i"], r["j"]): r["v"] for r in gram(da).collect()}
    assert all(g[(i, j)] == (filled.T @ filled)[i, j] for (i, j) in g)
    assert all(g[(i, j)] == g[(j, i)] for (i, j) in g)
    chain = {(r["i"], r["j"]): r["v"] for r in matrix_chain(da, db, 3).collect()}
    power = filled @ b @ b @ b
    assert all(chain[(i, j)] == power[i, j] for (i, j) in chain)
    one_step = sorted(tuple(r) for r in matrix_chain(da, db, 1).collect())
    assert one_step == sorted(tuple(r) for r in matrix_multiply(da, db).collect())


def test_matrix_chain_checkpoints_long_chains(spark):
    a = _cells(spark, [[1, 0], [0, 1]])
    b = _cells(spark, [[1, 1], [0, 1]])
    got = {(r["i"], r["j"]): r["v"] for r in matrix_chain(a, b, 10, checkpoint_every=4).collect()}
    assert got[(0, 1)] == 10 and got[(1, 1)] == 1


def test_same_rows_helper():
    assert same_rows([(1, 0.1 + 0.2)], [(1, 0.3)])


def test_positions_hold_over_many_wide_rows(spark):
    n = 400_000
    df = spark.range(0, n).select(((F.col("id") * 7919) % n).alias("k"), F.repeat(F.lit("x"), 100).alias("wide"))
    for position in (9_999, 10_000, 100_000, 250_000):
        assert [r["k"] for r in row_at(df, position, [F.col("k").asc()]).collect()] == [position]
    got = [r["k"] for r in first_rows(df, [F.col("k").asc()], 50_000).select("k").collect()]
    assert got == list(range(50_000))


@pytest.mark.parametrize("age", [29.7, 0.1])
def test_correlation_with_a_constant_column_is_null(spark, age):
    df = spark.range(0, 1001, numPartitions=3).select((F.col("id") % 2).alias("s"), F.lit(age).alias("a"))
    assert correlation(df, "s", "a").first()[0] is None
    assert correlation(df, "s", "a", missing="skip").first()[0] is None
