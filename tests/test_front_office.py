"""Roster reports against independent SQL over the same tables."""

from __future__ import annotations

from importlib import resources

import pytest

from courtvalue.plans import front_office
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["surplus_value", "roster_construction", "roster_move_balance"])
def test_report_matches_sql(spark, sf001, name):
    sql = resources.files("courtvalue.plans").joinpath(f"{name}.sql").read_text()
    assert_same(getattr(front_office, f"{name}_job")(spark, sf001), sql, sf001)
