"""Invariants: results do not depend on partitioning; fact keys are unique."""

from __future__ import annotations

from pricemart import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_results_do_not_depend_on_partitioning(spark, table_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {n: _rows(getattr(jobs, n)(spark, table_root)) for n in ["daily_prices", "current_prices", "update_counts"]}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {n: _rows(getattr(jobs, n)(spark, table_root)) for n in one}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_fact_keys_are_unique(spark, table_root):
    fact = jobs.fact_prices(spark, table_root)
    assert fact.select("price_key").distinct().count() == fact.count()
