"""Every worked operator example against its reference SQL on the test tables."""

from __future__ import annotations

import os

import pytest

from tablekit.plans import examples
from tests.conftest import duck_for, same_rows

NAMES = sorted(n[: -len("_example")] for n in dir(examples) if n.endswith("_example"))
ORDERED = {"value_counts", "sort_rows", "first_rows"}


def test_every_example_has_sql():
    assert all(hasattr(examples, f"{n.upper()}_SQL") for n in NAMES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_example_matches_sql(spark, data_dir, folder, name):
    where = os.path.join(data_dir, folder)
    actual = getattr(examples, f"{name}_example")(spark, where).collect()
    expected = duck_for(where).execute(getattr(examples, f"{name.upper()}_SQL")).fetchall()
    assert same_rows(actual, expected, ordered=name in ORDERED)
