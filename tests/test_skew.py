"""Hot keys: results stay exact when one group holds a third of all rows and
adaptive execution splits it across tasks."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekit.operators import co_occurrence, group_concat
from tablekit.plans import enrolment


@pytest.fixture()
def skew_settings(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _rows():
    # Made-up roster: shift 0 holds a third of all lines and 60 distinct workers.
    rows = [(0, f"w{i % 60}") for i in range(900)]
    rows += [(g, f"w{(g * 7 + j) % 200}") for g in range(1, 601) for j in range(3)]
    rows += [(1000 + g, f"solo{g}") for g in range(20)]
    return rows


def _brute_force(rows):
    groups: dict = {}
    for g, m in rows:
        groups.setdefault(g, []).append(m)
    out: Counter = Counter()
    for members in groups.values():
        if len(members) == 1:
            out[(members[0], None)] += 1
        counts = Counter(members)
        for a, ca in counts.items():
            for b, cb in counts.items():
                if a != b:
                    out[(a, b)] += ca * cb
    return out


@pytest.mark.parametrize(("block_members", "task_pairs"), [(7, 10**9), (10**9, 10**9), (7, 100)])
def test_co_occurrence_exact_with_a_hot_group(spark, skew_settings, block_members, task_pairs):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, m string").repartition(8)
    pairs = co_occurrence(df, ["g"], "m", block_members=block_members, task_pairs=task_pairs)
    got = {(r[0], r[1]): r[2] for r in pairs.collect()}
    assert got == dict(_brute_force(rows))
    shared = co_occurrence(df, ["g"], "m", distinct_members=True, block_members=block_members, task_pairs=task_pairs)
    groups: dict = {}
    for g, m in rows:
        groups.setdefault(g, set()).add(m)
    expected: Counter = Counter()
    for ms in groups.values():
        for x in ms:
            for y in ms:
                if x != y:
                    expected[(x, y)] += 1
    assert {(r[0], r[1]): r[2] for r in shared.collect()} == dict(expected)


def test_group_concat_exact_with_a_hot_group(spark, skew_settings):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, m string").repartition(8)
    got = {r["g"]: r["joined"] for r in group_concat(df, ["g"], "m").collect()}
    expected: dict = {}
    for g, m in rows:
        expected.setdefault(g, []).append(m)
    assert got == {g: ",".join(sorted(ms)) for g, ms in expected.items()}


def test_counts_exact_with_a_hot_course(spark, skew_settings):
    # Made-up enrolment lines: one course is on a third of all mentions.
    lines = [(f"s{i} HOT101 C{i % 13} C{i % 5}",) for i in range(3000)]
    df = spark.createDataFrame(lines, "line string").repartition(8)
    got = {r["course"]: r["n"] for r in enrolment.course_enrolment(df).collect()}
    expected = Counter(tok for (line,) in lines for tok in line.split()[1:])
    assert got == dict(expected)
    assert df.select(F.col("line")).count() == 3000


def test_pairs_set_the_number_of_partitions(spark):
    rows = [(g, m) for g in (None, "a", "b") for m in range(20)]
    df = spark.createDataFrame(rows, "g string, m long")
    pairs = co_occurrence(df, ["g"], "m", task_pairs=100)
    assert {(r[0], r[1]): r[2] for r in pairs.collect()} == {(a, b): 3 for a in range(20) for b in range(20) if a != b}
    # 1,200 pairs make 12 partitions on both sides, and the join needs no other shuffle.
    plan = pairs._jdf.queryExecution().toString().split("Physical Plan")[1].split("Initial Plan")[0]
    assert plan.count("REPARTITION_BY_NUM") == 2 and "CartesianProduct" not in plan
    assert not re.search(r"Exchange hashpartitioning\([^\n]*_at[^\n]*ENSURE_REQUIREMENTS", plan)
