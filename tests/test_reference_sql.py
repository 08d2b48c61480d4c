"""Each analysis with reference SQL returns the same rows as that SQL (DuckDB)."""

from __future__ import annotations

import os

import pytest

from shoplytics.operators import sql as reference
from shoplytics.plans import jobs
from tests.oracle import run_sql, same_rows

ORDERED = {"hour_weekday_pattern", "session_bounce_detail"}


@pytest.mark.parametrize("name", reference.names())
def test_matches_reference_sql(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001)
    ok, why = same_rows(result.collect(), run_sql(sf001, reference.statement(name)), ordered=name in ORDERED)
    assert ok, f"{name}: {why}"


@pytest.mark.parametrize("name", reference.names())
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    result = getattr(jobs, name)(spark, odd)
    ok, why = same_rows(result.collect(), run_sql(odd, reference.statement(name)), ordered=name in ORDERED)
    assert ok, f"{name}: {why}"
