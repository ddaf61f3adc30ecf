"""The latest price per key, found without sorting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricemart import jobs
from pricemart.operators.latest import latest_per_key, latest_price_per_key


def test_latest_price_equals_the_general_form_and_sorts_nothing(spark):
    def at(*time):
        return dt.datetime(*time, tzinfo=dt.timezone.utc)

    rows = [
        ("a", at(2026, 8, 7, 9), "1.00"),
        ("a", at(2026, 8, 7, 9), "99999999.99"),
        ("a", at(2026, 8, 7, 8, 59, 59, 999999), "3.00"),
        ("b", at(1901, 1, 1), "0.01"),
        ("b", at(1900, 1, 1), "5.00"),
        (None, at(9999, 12, 30), "7.25"),
        (None, at(9999, 12, 29, 23, 59, 59, 999999), "8.25"),
    ]
    seen = spark.createDataFrame([(k, t, Decimal(p)) for k, t, p in rows], "k string, last_updated timestamp, price decimal(10,2)")
    found = latest_price_per_key(seen, ["k"])
    general = latest_per_key(seen, ["k"], ["last_updated", "price"])
    assert found.schema.simpleString() == general.schema.simpleString()
    assert found.exceptAll(general).isEmpty() and general.exceptAll(found).isEmpty()
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()


def test_daily_prices_are_reduced_without_sorting_observations(spark, table_root):
    plan = jobs.daily_prices(spark, table_root)._jdf.queryExecution().executedPlan().toString()
    # What is sorted are stations, whose attributes are texts.
    observations = next(part for part in plan.split("Join") if "price_date" in part and "Aggregate" in part)
    assert "HashAggregate(keys=[station_code" in observations
