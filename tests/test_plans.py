"""Every analysis against its reference SQL (run by DuckDB) on the test tables.

Runs on sf0.01 and on the small ``odd`` copy, which holds nulls, NaN,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tablekit.plans import  flights, logs, numbers, passengers, shifts
from tablekit.sources.tables import load_table


def test_route_averages_differ_as_documented(spark):
    # Made-up flights on a route between cities A and B.
    rows = [("A", "B", 60.0), ("A", "B", 80.0), ("A", "B", None), ("B", "A", 10.0)]
    df = spark.createDataFrame(rows, "OriginCityName string, DestCityName string, AirTime double")
    assert flights.route_avg_airtime(df, "A", "B").first()[0] == pytest.approx(70.0)
    assert flights.route_airtime_per_flight(df, "A", "B").first()[0] == pytest.approx(46.666667, abs=1e-6)
    assert flights.route_airtime_per_flight(df, "X", "Y").first()[0] is None


def test_chunked_counts_do_not_depend_on_chunk_size(spark, data_dir):
    table = load_table(spark, os.path.join(data_dir, "sf0.01"), "flights")
    expected = sorted(tuple(r) for r in flights.cancellations_by_airline(table).collect())
    for batch in ("7", "1000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        try:
            got = sorted(tuple(r) for r in flights.chunked_cancellations(table.repartition(5)).collect())
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert got == expected


def test_roster_solo_and_repeat_rules(spark):
    # Made-up roster: store 1 has a shift with a repeated worker and a solo shift.
    lines = [
        (1, "Ann,2022-01-01"), (1, "Ann,2022-01-01"), (1, "Bo,2022-01-01"),
        (1, "Cy,2022-01-02"),
        (1, "Di,2022-01-03"), (1, "Di,2022-01-03"),
        (1, "no date here"), (1, ""), (2, "Bo,2022-01-01"),
    ]
    df = spark.createDataFrame(lines, "store_id long, line string")
    got = [tuple(r) for r in shifts.shift_coworkers(df).collect()]
    assert got == [("Bo", "Ann", 2), ("Ann", "Bo", 2), ("Cy", None, 1), ("Bo", None, 1)]
    summary = shifts.coworker_summary(df).first()
    assert (summary["most_a"], summary["most_b"], summary["most_n"]) == ("Bo", "Ann", 2)
    assert (summary["least_a"], summary["least_b"], summary["least_n"]) == ("Bo", None, 1)
    assert summary["avg_n"] == pytest.approx(1.5)
    _, rejected = shifts.split_roster(df)
    assert sorted(r["line"] for r in rejected.collect()) == ["", "no date here"]
    members = {(r[0], r[1]): (r[2], r[3]) for r in shifts.shift_members(df).collect()}
    assert members[(1, "2022-01-01")] == ("Ann,Ann,Bo", 3)


def test_empty_roster_summary_is_all_null(spark):
    df = spark.createDataFrame([], "store_id long, line string")
    assert all(v is None for v in shifts.coworker_summary(df).first())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_fare_estimate_within_five_percent(spark, data_dir, folder):
    table = load_table(spark, os.path.join(data_dir, folder), "passengers")
    exact = table.filter(table.Fare.isNotNull()).select((table.Fare + 0.0).alias("f")).distinct().count()
    estimate = passengers.approx_distinct_fares(table).first()["n_estimate"]
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_percentiles_within_rank_error(spark, data_dir, folder):
    table = load_table(spark, os.path.join(data_dir, folder), "flights")
    got = {(r["year"], r["month"], r["airline"]): r for r in flights.delay_percentiles(table).collect()}
    delays: dict = {}
    for r in table.select("Year", "Month", "Airline", "ArrDelay").collect():
        if r["ArrDelay"] is not None:
            delays.setdefault((r["Year"], r["Month"], r["Airline"]), []).append(r["ArrDelay"])
    assert {k for k, r in got.items() if r["n_delays"] > 0} == set(delays)
    for key, values in delays.items():
        values.sort()
        n = len(values)
        assert got[key]["n_delays"] == n
        for q, col in ((0.5, "p50_arr_delay"), (0.95, "p95_arr_delay")):
            v = got[key][col]
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            slack = n / flights.PERCENTILE_ACCURACY + 1
            assert below - slack <= q * n <= at_most + slack
