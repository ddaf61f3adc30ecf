"""Repeated raw price rows: nothing is counted before equal rows meet."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricemart import schemas
from pricemart.plans import quality


def test_equal_rows_meet_before_they_are_counted(spark):
    at = dt.datetime(2026, 8, 7, 9, 0)
    row, empty = ("1001", "U91", Decimal("180.00"), "07/08/2026 08:00:00", at), (None, None, None, None, at)
    rows = [row, ("1001 ", *row[1:]), row, empty, row, empty]
    found = quality.duplicate_price_rows(spark.createDataFrame(rows, schemas.TABLES["price_loads"]))
    assert {tuple(r) for r in found.collect()} == {(*row, 3), (*empty, 2)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]
