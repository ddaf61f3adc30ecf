"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricemart import jobs


def test_approx_daily_station_counts(spark, table_root):
    approx = jobs.approx_daily_station_counts(spark, table_root)
    exact = jobs.daily_prices(spark, table_root).groupBy("price_date", "fuel_type").agg(
        F.count_distinct("station_code").alias("n")
    )
    keys = ["price_date", "fuel_type"]
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys], "full_outer").collect()
    assert joined and all(r.approx_station_count is not None and r.n is not None for r in joined)
    assert all(abs(r.approx_station_count - r.n) <= 0.05 * r.n for r in joined)


def test_approx_brand_coverage(spark, table_root):
    approx = {r.brand: r for r in jobs.approx_brand_coverage(spark, table_root).collect()}
    exact = {r.brand: r for r in jobs.brand_coverage(spark, table_root).collect()}
    assert approx.keys() == exact.keys()
    for brand, e in exact.items():
        a = approx[brand]
        assert abs(a.approx_station_count - e.station_count) <= 0.05 * e.station_count
        assert abs(a.approx_fuel_types - e.fuel_types_offered) <= 0.05 * e.fuel_types_offered
        assert a.avg_price == e.avg_price


def test_fuel_price_quantiles_ranks(spark, table_root):
    q = {(r.price_date, r.fueltype_name): r for r in jobs.fuel_price_quantiles(spark, table_root).collect()}
    fuels = spark.read.parquet(f"{table_root}/fuel_codes.parquet")
    rows = (
        jobs.daily_prices(spark, table_root)
        .join(fuels, F.col("fuel_type") == F.col("fueltype_code"))
        .select("price_date", "fueltype_name", "price_per_litre_aud")
        .collect()
    )
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.price_date, r.fueltype_name), []).append(float(r.price_per_litre_aud))
    assert q.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert q[key].observations == n
        slack = max(1, 0.01 * n)
        for p, got in [(0.1, q[key].p10), (0.5, q[key].p50), (0.9, q[key].p90)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the quantile is an observed value"
            assert min(abs(r - p * n) for r in ranks) <= slack + 1


def test_distinct_counts_sketch_large_groups_and_count_small_ones(spark):
    from pricemart.operators.distinct import distinct_counts

    big = spark.range(20000).select(F.lit("big").alias("g"), (F.col("id") % 5000).cast("string").alias("v"))
    small = spark.createDataFrame([("small", str(i)) for i in range(7)] + [(None, "x"), (None, None)], "g string, v string")
    out = {r.g: r.n for r in distinct_counts(big.unionByName(small), ["g"], {"n": "v"}).collect()}
    assert abs(out["big"] - 5000) <= 0.05 * 5000
    assert out["small"] == 7.0 and out[None] == 1.0
