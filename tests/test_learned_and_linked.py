"""Forecasts, estimates, suggestions, parties and log entries: reference SQL, brute force and laws."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import pytest
from pyspark.sql import functions as F

from tablekit.plans import cars, enrolment, forecast, logs, parties
from tablekit.sources.tables import load_table
from tests.conftest import duck_for, same_rows

CASES = [
    (enrolment.course_suggestions, "enrolment_lines", enrolment.COURSE_SUGGESTIONS_SQL),
    (logs.log_message_patterns, "log_lines", logs.LOG_MESSAGE_PATTERNS_SQL),
    (logs.log_incidents, "log_lines", logs.LOG_INCIDENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("analysis,table,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_sql(spark, data_dir, folder, analysis, table, sql):
    where = os.path.join(data_dir, folder)
    assert same_rows(analysis(load_table(spark, where, table)).collect(), duck_for(where).execute(sql).fetchall())


def test_suggestions_are_dealt_by_the_scores_they_need(spark):
    lines = spark.createDataFrame([(f"s{i} c{i % 7} c{i % 5} c{i % 11}",) for i in range(200)], "line string")
    dealt = enrolment.course_suggestions(lines, task_scores=100)
    asked = re.findall(r"hashpartitioning\(set#\d+L, (\d+)\), REPARTITION_BY_NUM", dealt._jdf.queryExecution().toString())
    assert asked and int(asked[0]) > 20
    assert sorted(dealt.collect()) == sorted(enrolment.course_suggestions(lines).collect())


def test_suggestions_against_brute_force(spark):
    """Made-up enrolments: one course that nearly all take, ties, repeats and odd white space."""
    rng = random.Random(2)
    lines = [f"s{rng.randint(0, 30)} all " + " ".join(rng.choices("abcdefgh", k=rng.randint(0, 4))) for _ in range(60)] + ["", " ", "alone"]
    taken = defaultdict(set)
    for line in lines:
        tokens = line.split()
        if len(tokens) > 1:
            taken[tokens[0]].update(tokens[1:])
    wanted = []
    for student, own in taken.items():
        scores = Counter()
        for other in taken.values():
            for course in other - own:
                scores[course] += len(own & other)
        best = sorted((-score, course) for course, score in scores.items() if score)[:3]
        wanted += [(student, rank, course, -score) for rank, (score, course) in enumerate(best, 1)]
    found = enrolment.course_suggestions(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert same_rows(found.collect(), wanted)


@pytest.mark.parametrize(("folder", "block"), [("sf0.01", 2_000), ("odd", 7)])
def test_timetable_keeps_its_laws(spark, data_dir, folder, block):
    lines = load_table(spark, os.path.join(data_dir, folder), "enrolment_lines")
    found = enrolment.exam_timetable(lines, block).collect()
    counts = duck_for(os.path.join(data_dir, folder)).execute(enrolment.EXAM_COUNTS_SQL).fetchall()
    assert same_rows([r[:3] for r in found], counts)
    slots = {r["course"]: r["slot"] for r in found}
    courses_of = defaultdict(set)
    for r in enrolment.student_courses(lines).collect():
        courses_of[r["student"]].add(r["course"])
    clashing = defaultdict(set)
    for courses in courses_of.values():
        for course in courses:
            clashing[course] |= courses - {course}
    for course, slot in slots.items():
        others = {slots[other] for other in clashing[course]}
        assert slot not in others and set(range(1, slot)) <= others


def test_timetable_of_an_empty_table(spark):
    assert enrolment.exam_timetable(spark.createDataFrame([], "line string")).count() == 0


def test_unreadable_log_times(spark):
    # Made-up log lines.
    good = "[Fri Feb 29 23:59:59 2020] [error] disk 12 full\nmore"
    bad = ["[Mon Feb 29 10:00:00 2021] [error] x", "[Mon Feb 28 24:00:00 2021] [error] x", "[Mon Feb 28 10:00:60 2021] [error] x",
           "[Mon Foo 28 10:00:00 2021] [error] x", "[Mon Feb 28 10:00:00 2021]  [error] x", "[Mon Feb 28 10:00:00 2021] [error]x", "", None]
    rows = spark.createDataFrame([("host", x) for x in ["   " + good, good, *bad]], "source string, line string")
    time = datetime(2020, 2, 29, 23, 59, 59)
    assert same_rows(logs.log_message_patterns(rows).collect(), [("error", "disk # full", 2, time, time), (None, None, len(bad), None, None)])
    assert same_rows(logs.log_incidents(rows).collect(), [("host", time, time, 2)])


def test_incidents_cross_midnight(spark):
    # Made-up log lines, 20 minutes apart around midnight.
    lines = [f"[Sat Jan {d} {t}:00 2022] [crit] x" for d, t in [("01", "23:30"), ("01", "23:50"), ("02", "00:10"), ("02", "00:40"), ("02", "01:11")]]
    found = logs.log_incidents(spark.createDataFrame([("h", x) for x in lines], "source string, line string")).collect()
    assert sorted((r["started"].hour, r["ended"].hour, r["n"]) for r in found) == [(1, 1, 1), (23, 0, 4)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parties_against_brute_force(spark, data_dir, folder):
    table = load_table(spark, os.path.join(data_dir, folder), "passengers")
    rows = table.select("PassengerId", "Ticket", "Cabin", "Survived").collect()
    party = {r["PassengerId"]: r["PassengerId"] for r in rows}
    keys = [[("t", r["Ticket"])] * bool((r["Ticket"] or "").strip()) + [("c", c) for c in (r["Cabin"] or "").split() if any(d in "0123456789" for d in c)] for r in rows]
    changed = True
    while changed:
        least = {}
        for r, own in zip(rows, keys, strict=True):
            for key in own:
                least[key] = min(least.get(key, math.inf), party[r["PassengerId"]])
        changed = False
        for r, own in zip(rows, keys, strict=True):
            low = min([party[r["PassengerId"]], *(least[k] for k in own)])
            changed |= low != party[r["PassengerId"]]
            party[r["PassengerId"]] = low
    size, survived = Counter(party[r["PassengerId"]] for r in rows), Counter(party[r["PassengerId"]] for r in rows if r["Survived"] == 1)
    wanted = [(i, p, size[p], survived[p]) for i, p in party.items()]
    assert same_rows(parties.travel_parties(table).collect(), wanted)


def test_forecast_beats_the_simple_rule_and_knows_no_future(spark, data_dir):
    flights = load_table(spark, os.path.join(data_dir, "sf0.1"), "flights")
    scored = forecast.late_arrival_forecast(flights)
    late = flights.filter("FlightDate >= '2021-10-01' and not Cancelled and DepDelay is not null and not isnan(DepDelay)")
    assert scored.count() == late.count() and scored.filter("p_late is null or p_late < 0 or p_late > 1").isEmpty()
    # Copies of a row agree, so a flight's row is found by what it shares with its forecast.
    keys = {"FlightDate": "flight_date", "Flight_Number_Operating_Airline": "flight_number", "Origin": "origin", "CRSDepTime": "crs_dep_time", "Airline": "airline", "Dest": "dest"}
    known = late.dropna(subset=["ArrDel15"]).withColumnsRenamed(keys).groupBy(*keys.values()).agg(F.first("ArrDel15").alias("late"), F.first("DepDelay").alias("delay"))
    errors = known.join(scored, list(keys.values())).agg(
        F.avg((F.col("p_late") - F.col("late")) ** 2), F.avg(((F.col("delay") >= 15).cast("int") - F.col("late")) ** 2)
    ).first()
    assert errors[0] < 0.95 * errors[1]

    later = F.col("FlightDate") >= "2021-10-01"
    hidden = [c for c in flights.columns if c.startswith("Arr") or c in ("TaxiOut", "TaxiIn", "WheelsOff", "WheelsOn", "AirTime", "ActualElapsedTime", "Diverted", "DivAirportLandings")]
    changed = flights.withColumns({c: F.when(~later, F.col(c)) for c in hidden})
    assert forecast.late_arrival_forecast(changed).exceptAll(scored).isEmpty()
    none = forecast.late_arrival_forecast(flights.filter(later).limit(20))
    assert {r["p_late"] for r in none.collect()} <= {0.5}


def test_price_estimates(spark, data_dir):
    listings = load_table(spark, os.path.join(data_dir, "sf0.1"), "car_listings")
    found = cars.car_price_estimates(listings).collect()
    assert len(found) == listings.count() and all(r["estimate"] > 0 for r in found)
    priced = [r for r in found if r["price"] and 0 < r["price"] < math.inf]
    middle = median(r["price"] for r in priced)
    error = sum(abs(math.log(r["estimate"] / r["price"])) for r in priced)
    assert error < sum(abs(math.log(middle / r["price"])) for r in priced)

    # Other prices of a car, made up for the test, leave its own estimate as it was.
    few = load_table(spark, os.path.join(data_dir, "odd"), "car_listings").limit(300)
    car = few.filter("price > 0").drop("price").first().asDict()
    same = F.lit(True)
    for name, value in car.items():
        same = same & F.col(name).eqNullSafe(F.lit(value))
    changed = few.withColumn("price", F.when(same & (F.col("price") > 0), F.col("price") * 7.3 + 1).otherwise(F.col("price")))
    one, other = ({r["estimate"] for r in cars.car_price_estimates(t.filter(same).union(t.filter(~same))).withColumnsRenamed({"fuel_type": "fuelType", "engine_size": "engineSize"}).filter(same).collect()} for t in (few, changed))
    assert one == other and len(one) == 1
    alone = cars.car_price_estimates(few.filter(same)).collect()
    assert {r["estimate"] for r in alone} == {None}


def test_student_courses_take_any_function(spark):
    # Made-up enrolment lines.
    lines = spark.createDataFrame([("s a b",), ("",)], "line string")
    found = enrolment.student_courses(lines, lambda line: [(line, str(len(line)))]).collect()
    assert same_rows(found, [("s a b", "5"), ("", "0")])
