"""Column functions: tokens, numbers, fields, bands and missing values."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablekit.functions import (
    age_band,
    bucketize,
    is_missing,
    is_number,
    nan_to_null,
    parse_number,
    split_field,
    sum_numbers,
    tokenize,
)


def one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_tokenize_drops_empty_edges(spark):
    assert one(spark, tokenize("s"), " a  b ") == ["a", "b"]
    assert one(spark, tokenize("s"), "") == []
    assert one(spark, tokenize("s"), "\t x\ty \n") == ["x", "y"]
    assert one(spark, tokenize("s", skip=1), "s1 C1 C2") == ["C1", "C2"]
    assert one(spark, tokenize("s", skip=3), "s1 C1") == []
    assert one(spark, tokenize("s"), None) is None


def test_tokenize_splits_on_unicode_space(spark):
    assert one(spark, tokenize("s"), "a\u00a0b\u2003c\u3000") == ["a", "b", "c"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from(["a", "bc", "1.5", " ", "  ", "\t", "\n", "x"]), max_size=8))
def test_tokenize_agrees_with_str_split(spark, parts):
    text = "".join(parts)
    assert one(spark, tokenize("s"), text) == text.split()


@pytest.mark.parametrize(
    "token,ok",
    [("12", True), ("-3.5", True), (".5", True), ("5.", True), ("1e3", True), ("7E-1", True), ("+2", True),
     ("12,50", False), ("N/A", False), ("nan", False), ("inf", False), ("1_0", False), ("1d", False),
     ("", False), ("-", False), ("1e", False)],
)
def test_number_pattern(spark, token, ok):
    assert one(spark, is_number("s"), token) is ok


def test_parse_number_strict_and_lenient(spark):
    assert one(spark, parse_number("s", strict=False), "x") is None
    assert one(spark, parse_number("s", strict=False), "1.234e+01") == pytest.approx(12.34)
    with pytest.raises(PySparkException):
        one(spark, parse_number("s", strict=True), "x")
    assert one(spark, parse_number("s", strict=True), None) is None


def test_sum_numbers(spark):
    assert one(spark, sum_numbers("s"), "10 15 5 18 23 111 18") == 200.0
    assert one(spark, sum_numbers("s"), "7e1") == 70.0
    assert one(spark, sum_numbers("s"), "   ") == 0.0
    assert one(spark, sum_numbers("s"), "1 2 x") is None
    with pytest.raises(PySparkException):
        one(spark, sum_numbers("s", strict=True), "1 2 x")


def test_split_field(spark):
    # Made-up roster lines.
    assert one(spark, split_field("s", ",", 1), "Ann Lee,2022-01-02") == "2022-01-02"
    assert one(spark, split_field("s", ",", 0), " Ann ,x") == " Ann "
    assert one(spark, split_field("s", "|", 1, strict=False), "a|b|c") == "b"
    assert one(spark, split_field("s", ",", 1, strict=False), "no comma") is None
    with pytest.raises(PySparkException):
        one(spark, split_field("s", ",", 1, strict=True), "no comma")


def test_age_bands(spark):
    ages = [None, 0.0, 0.5, 19.9, 20.0, 39.9, 40.0, -1.0, float("nan")]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["unknown", "unknown", "1-20", "1-20", "20-40", "20-40", "40+", "1-20", "unknown"]


def test_bucketize_checks_its_arguments():
    with pytest.raises(ValueError):
        bucketize("x", [1.0, 2.0], ["a", "b"])
    with pytest.raises(ValueError):
        bucketize("x", [2.0, 1.0], ["a", "b", "c"])


def test_missing_values(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    flags = [r[0] for r in df.select(is_missing("x", df.schema["x"].dataType)).collect()]
    assert flags == [False, True, True]
    values = [r[0] for r in df.select(nan_to_null("x")).collect()]
    assert values[0] == 1.0 and values[1] is None and values[2] is None
    assert not any(isinstance(v, float) and math.isnan(v) for v in values)
    assert df.select(F.avg(nan_to_null("x"))).first()[0] == 1.0
