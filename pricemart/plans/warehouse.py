"""The warehouse models wired together from raw tables, and the full build.

``WarehouseModels`` composes the lazily evaluated models from a raw
station table and a raw price table; nothing runs until a result is
written or collected. ``build_warehouse`` publishes every model by layer
(staging as views, the rest as fully replaced Parquet tables, the fact
partitioned by date) and runs the data tests.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.operators.publish import publish_table, publish_view
from pricemart.plans import daily as daily_mod
from pricemart.plans import marts, reports, staging
from pricemart.session import new_run_dir
from pricemart.sources.tables import latest_load, read_table


@dataclass
class WarehouseModels:
    """Models over one raw station load and a set of raw price rows."""

    raw_stations: DataFrame
    raw_prices: DataFrame
    fuel_codes: DataFrame
    brand_register: DataFrame
    # When set, the daily table is computed once and kept (memory, spilling
    # to disk) for every model built on it.
    reuse_daily: bool = False

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, reuse_daily: bool = False) -> "WarehouseModels":
        """Models over the raw tables in ``root``: the current station load, all prices."""
        return cls(
            raw_stations=latest_load(read_table(spark, root, "station_loads")),
            raw_prices=read_table(spark, root, "price_loads"),
            fuel_codes=read_table(spark, root, "fuel_codes"),
            brand_register=read_table(spark, root, "brand_register"),
            reuse_daily=reuse_daily,
        )

    @cached_property
    def staged_stations(self) -> DataFrame:
        return staging.stage_stations(self.raw_stations)

    @cached_property
    def staged_prices(self) -> DataFrame:
        return staging.stage_prices(self.raw_prices)

    @cached_property
    def daily(self) -> DataFrame:
        daily = daily_mod.daily_prices(self.staged_prices, self.staged_stations)
        if not self.reuse_daily:
            return daily
        # The fact, the date dimension and the "latest date" subqueries all
        # read the daily table; writing it computes the reduction once.
        spark = daily.sparkSession
        path = new_run_dir(spark, "daily")
        daily.write.parquet(path)
        return spark.read.schema(daily.schema).parquet(path)

    def on_latest_day(self) -> "WarehouseModels":
        """The same models over the observations of the latest day with a daily price.

        The day is part of the daily key, so leaving the others out before
        the reduction changes none of its rows, and nothing older is shuffled.
        """
        codes = self.staged_stations.select("station_code")
        known = staging.valid_prices(self.staged_prices).join(codes, "station_code", "left_semi")
        day = F.to_date("last_updated")
        models = replace(self)
        models.staged_prices = self.staged_prices.where(day == known.select(F.max(day)).scalar())
        return models

    @cached_property
    def enriched(self) -> DataFrame:
        return marts.enrich_stations(self.staged_stations, self.brand_register)

    @cached_property
    def dim_station(self) -> DataFrame:
        return marts.dim_station(self.staged_stations, self.enriched)

    @cached_property
    def dim_fuel_type(self) -> DataFrame:
        return marts.dim_fuel_type(self.fuel_codes)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.daily)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_prices(self.daily)

    def daily_summary(self) -> DataFrame:
        return reports.daily_summary(self.fact, self.dim_date, self.dim_fuel_type, self.dim_station)

    def price_movement(self) -> DataFrame:
        return reports.price_movement(self.fact, self.dim_date, self.dim_fuel_type)

    def brand_coverage(self) -> DataFrame:
        return reports.brand_coverage(self.fact, self.dim_fuel_type, self.dim_station)

    def cheapest_stations(self) -> DataFrame:
        return reports.cheapest_stations(self.fact, self.dim_date, self.dim_fuel_type, self.dim_station)


@dataclass
class PublishedWarehouse:
    """Tables of a full build, read back from where they were published."""

    root: str
    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def publish_marts(t: dict[str, DataFrame], root: str) -> PublishedWarehouse:
    """Publish what follows from the tables ``t``: dimensions, reports and data tests.

    ``t`` holds the staged stations and prices, both lookups, the daily table
    and the fact. Each table is read back from storage before the models that
    depend on it are built, so no lineage is recomputed, and fully replaced.
    """
    from pricemart.plans.quality import run_data_tests

    def gold(name: str, df: DataFrame) -> DataFrame:
        t[name] = publish_table(df, root, "gold", name)
        return t[name]

    enriched = marts.enrich_stations(t["stage_stations"], t["brand_register"])
    t["enrich_stations"] = publish_table(enriched, root, "silver", "enrich_stations")
    fact = t["fact_prices"]
    stations = gold("dim_station", marts.dim_station(t["stage_stations"], t["enrich_stations"]))
    fuels = gold("dim_fuel_type", marts.dim_fuel_type(t["fuel_codes"]))
    dates = gold("dim_date", marts.dim_date(t["daily_prices"]))
    gold("daily_summary", reports.daily_summary(fact, dates, fuels, stations))
    gold("price_movement", reports.price_movement(fact, dates, fuels))
    gold("brand_coverage", reports.brand_coverage(fact, fuels, stations))
    gold("cheapest_stations", reports.cheapest_stations(fact, dates, fuels, stations))
    gold("data_tests", run_data_tests(t))
    return PublishedWarehouse(root, t)


def build_warehouse(models: WarehouseModels, root: str) -> PublishedWarehouse:
    """Full build: publish every model by layer, then run the data tests.

    Staged models become session views. The daily and enriched tables go
    to silver; dimensions, the fact (partitioned by date) and the reports
    go to gold. Every table is fully replaced, so a second build on the same
    input gives the same tables.
    """
    t = {"fuel_codes": models.fuel_codes, "brand_register": models.brand_register}
    t["stage_stations"] = publish_view(models.staged_stations, "stage_stations")
    t["stage_prices"] = publish_view(models.staged_prices, "stage_prices")
    t["daily_prices"] = publish_table(models.daily, root, "silver", "daily_prices", "price_date")
    t["fact_prices"] = publish_table(marts.fact_prices(t["daily_prices"]), root, "gold", "fact_prices", "price_date")
    return publish_marts(t, root)
