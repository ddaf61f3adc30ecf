"""Raw tables are read as they are now, and means are rounded once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricemart.functions import mean_half_up, parse_decimal
from pricemart.plans.staging import stage_prices
from pricemart.sources.tables import read_table
from tests import fixtures


def test_new_rows_are_seen_in_the_same_session(spark, tmp_path):
    path = str(tmp_path / "price_loads.parquet")
    prices = fixtures.raw_prices(spark)
    prices.write.parquet(path)
    assert read_table(spark, str(tmp_path), "price_loads").count() == len(fixtures.PRICES)
    prices.write.mode("append").parquet(path)
    assert read_table(spark, str(tmp_path), "price_loads").count() == 2 * len(fixtures.PRICES)


def test_a_mean_just_below_a_half_is_rounded_down(spark):
    # 20,000 prices whose mean is 1.00049995.
    prices = spark.range(20_000).select(F.when(F.col("id") < 9_999, "1.001").otherwise("1.000").cast("decimal(12,3)").alias("p"))
    assert prices.agg(mean_half_up("p", 3).alias("m")).first().m == Decimal("1.000")


def test_a_trailing_line_break_is_no_number(spark):
    row = spark.createDataFrame([("189.9\n", "189.9")], "a string, b string").select(parse_decimal("a", 10, 2), parse_decimal("b", 10, 2)).first()
    assert tuple(row) == (None, Decimal("189.90"))
