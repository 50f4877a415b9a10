"""Flights that follow on each other: delays passed on, waits, connections, and the store by month."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tablekit.plans import delays, flight_store, routes
from tablekit.sources.csv import write_csv
from tablekit.sources.schemas import FLIGHTS_SCHEMA
from tablekit.sources.tables import load_table
from tests.conftest import duck_for, same_rows

CASES = [
    (delays.late_aircraft_delays, delays.LATE_AIRCRAFT_DELAYS_SQL),
    (delays.rebooking_waits, delays.REBOOKING_WAITS_SQL),
    (delays.missed_connections, delays.MISSED_CONNECTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("analysis,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_sql(spark, data_dir, folder, analysis, sql):
    where = os.path.join(data_dir, folder)
    actual = analysis(load_table(spark, where, "flights")).collect()
    assert same_rows(actual, duck_for(where).execute(sql).fetchall())


def test_late_aircraft_against_brute_force(spark):
    """Made-up flights of three aircraft with many equal departure times."""
    rng = random.Random(3)
    rows = [
        (rng.choice(["T1", "T2", None]), date(2021, 5, rng.randint(1, 2)), rng.choice([None, 600, 700, 800, 900]), 2021, 5, rng.choice("AB"),
         rng.random() < 0.1, rng.choice([None, 0.0, 1.0, 1.0]), rng.choice([None, 0.0, 0.0, 1.0]))
        for _ in range(120)
    ]
    columns = "Tail_Number string, FlightDate date, CRSDepTime int, Year int, Month int, Airline string, Cancelled boolean, DepDel15 double, ArrDel15 double"
    late, after = Counter(), Counter()
    flown = [r for r in rows if not r[6] and r[0]]
    for r in flown:
        if r[7] == 1:
            late[r[5]] += 1
            earlier = [q for q in flown if q[:2] == r[:2] and None not in (q[2], r[2]) and q[2] < r[2]]
            latest = max((q[2] for q in earlier), default=None)
            after[r[5]] += any(q[8] == 1 for q in earlier if q[2] == latest)
    found = delays.late_aircraft_delays(spark.createDataFrame(rows, columns)).collect()
    assert sorted(map(tuple, found)) == sorted((2021, 5, a, n, after[a]) for a, n in late.items())


def shortest(times):
    """Floyd and Warshall's algorithm."""
    cities = {c for pair in times for c in pair}
    best = defaultdict(lambda: math.inf, times)
    for via, a, b in itertools.product(cities, repeat=3):
        if best[a, via] + best[via, b] < best[a, b]:
            best[a, b] = best[a, via] + best[via, b]
    return {pair: t for pair, t in best.items() if pair[0] != pair[1] and t < math.inf}


def check_connections(flights):
    times = {(r[0], r[1]): r[2] for r in routes.route_times(flights).collect()}
    wanted = shortest({pair: t for pair, t in times.items() if pair[0] != pair[1]})
    found = routes.fastest_connections(flights).collect()
    assert {(r["origin_city"], r["dest_city"]): pytest.approx(r["airtime"]) for r in found} == wanted and len(found) == len(wanted)
    for r in found:
        assert (r["path"][0], r["path"][-1]) == (r["origin_city"], r["dest_city"])
        assert sum(times[pair] for pair in itertools.pairwise(r["path"])) == pytest.approx(r["airtime"])


def test_fastest_connections(spark, data_dir):
    check_connections(load_table(spark, os.path.join(data_dir, "sf0.001"), "flights"))
    # Made-up chain of cities with a slow direct flight, an unreachable pair and unusable times.
    rows = [(str(i), str(i + 1), 10.0) for i in range(9)] + [("0", "9", 500.0), ("a", "b", 5.0), ("a", "a", 1.0)]
    rows += [("b", "a", t) for t in (None, math.nan, 0.0, -3.0, math.inf)]
    check_connections(spark.createDataFrame(rows, "OriginCityName string, DestCityName string, AirTime double"))


def test_store_keeps_all_rows_once(spark, data_dir, scratch_dir):
    flights = load_table(spark, os.path.join(data_dir, "odd"), "flights")
    csv, store = f"{scratch_dir}/csv", f"{scratch_dir}/store"
    assert flight_store.stored_flights(spark, store).count() == 0
    write_csv(flights, csv)
    names = ",".join(FLIGHTS_SCHEMA.names)
    broken = ["not a date" + "," * 60, "2021-09-01,too,few"]  # deliberately malformed
    with open(f"{csv}/part-broken.csv", "w") as file:
        file.write("\n".join([names, *broken, ""]))
    for _ in range(2):
        flight_store.load_flights(spark, csv, store)
        stored = flight_store.stored_flights(spark, store)
        assert stored.schema.simpleString() == FLIGHTS_SCHEMA.simpleString()
        assert same_rows(stored.collect(), flights.select(*FLIGHTS_SCHEMA.names).collect())
        assert sorted(r["line"] for r in flight_store.rejected_lines(spark, store).collect()) == sorted(broken)
    # Another file is added to what is there.
    write_csv(flights.limit(5), f"{scratch_dir}/more")
    flight_store.load_flights(spark, f"{scratch_dir}/more", store)
    assert flight_store.stored_flights(spark, store).count() == flights.count() + 5
    one_month = flight_store.stored_flights(spark, store).filter((F.col("Year") == 2021) & (F.col("Month") == 9))
    files = {r[0] for r in one_month.select(F.input_file_name()).distinct().collect()}
    assert files and all("Year=2021/Month=9/" in f for f in files)
    wanted = duck_for(os.path.join(data_dir, "odd")).execute(flight_store.MONTH_COUNTS_SQL).fetchall()
    counted = flight_store.month_counts(flight_store.stored_flights(spark, store)).collect()
    assert sum(r["n_rows"] for r in counted) == sum(r[2] for r in wanted) + 5
