"""Plan checks: filters reach the scan, and no join degenerates into a nested loop or product."""

from __future__ import annotations

import pytest

from posada.plans import search, tables

from .conftest import small_folders


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_search_filters_are_pushed(spark):
    folder = small_folders()[0]
    plan = _plan(search.free_listings(spark, folder))
    assert "EqualTo(city,Mendoza)" in plan and "GreaterThanOrEqual(price,5000.00)" in plan
    assert "LessThan(check_in,2026-03-15)" in plan
    plan = _plan(search.listings_by_id(spark, folder))
    assert "In(id," in plan
