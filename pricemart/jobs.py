"""Runnable jobs: one function per job, each taking ``(spark, root)``.

``root`` is the folder holding the raw tables (``station_loads``,
``price_loads``, ``fuel_codes``, ``brand_register``, ``lov_payloads``,
``price_payloads``, ``price_requests``), one Parquet table each. Every
job pins the session to UTC (times are wall-clock readings) and returns a
DataFrame; jobs that persist state write below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart import schemas
from pricemart.plans import daily as daily_mod
from pricemart.plans import competition, forecast, history, incremental, lookups, market, quality, reconcile, reports
from pricemart.plans import requests, resolution, revisions, staging, warehouse
from pricemart.plans.warehouse import PublishedWarehouse, WarehouseModels
from pricemart.session import ensure_utc, new_run_dir
from pricemart.sources import bronze
from pricemart.sources.extracts import export_csv
from pricemart.sources.payloads import flatten_stations
from pricemart.sources.tables import read_table


def _models(spark: SparkSession, root: str) -> WarehouseModels:
    ensure_utc(spark)
    return WarehouseModels.from_root(spark, root)


def _models_sharing_daily(spark: SparkSession, root: str) -> WarehouseModels:
    """Models whose daily table is kept once computed, for jobs that read it several times."""
    ensure_utc(spark)
    return WarehouseModels.from_root(spark, root, reuse_daily=True)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, for plans that use it several times."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Staging, daily grain and star schema ---------------------------------------------


def stage_stations(spark: SparkSession, root: str) -> DataFrame:
    """The current station load, trimmed and with parsed coordinates."""
    return _models(spark, root).staged_stations


def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every raw price row with trimmed keys and a parsed observation time."""
    return _models(spark, root).staged_prices


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Last valid price per known station, fuel and day."""
    return _models(spark, root).daily


def enrich_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations matched to the brand registry."""
    return _models(spark, root).enriched


def dim_station(spark: SparkSession, root: str) -> DataFrame:
    """Station dimension."""
    return _models(spark, root).dim_station


def dim_fuel_type(spark: SparkSession, root: str) -> DataFrame:
    """Fuel dimension."""
    return _models(spark, root).dim_fuel_type


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over observed dates."""
    return _models(spark, root).dim_date


def fact_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily price fact with keys hashed in place."""
    return _models(spark, root).fact


# Reports ---------------------------------------------------------------------------


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Station count and price range per day, fuel name, category and brand."""
    return _models_sharing_daily(spark, root).daily_summary()


def price_movement(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each fuel name's rounded daily average."""
    return _models_sharing_daily(spark, root).price_movement()


def brand_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stations, fuels and mean price per brand on the latest date."""
    return _models_sharing_daily(spark, root).on_latest_day().brand_coverage()


def cheapest_stations(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest stations per fuel name on the latest date, ties kept."""
    return _models_sharing_daily(spark, root).on_latest_day().cheapest_stations()


def approx_brand_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Brand coverage with sketched distinct counts."""
    m = _models_sharing_daily(spark, root).on_latest_day()
    return reports.approx_brand_coverage(m.fact, m.dim_fuel_type, m.dim_station)


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly station count, observed days and price range per fuel and brand."""
    m = _models_sharing_daily(spark, root)
    return reports.monthly_summary(m.fact, m.dim_date, m.dim_fuel_type, m.dim_station)


def weekday_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily price per fuel name and weekday."""
    m = _models_sharing_daily(spark, root)
    return reports.weekday_price_profile(m.fact, m.dim_date, m.dim_fuel_type)


def station_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Each station and fuel's daily price with the previous observed day's."""
    return reports.station_daily_series(_models(spark, root).daily)


def cheapest_by_postcode(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest stations per postcode and fuel name on the latest daily date."""
    m = _models_sharing_daily(spark, root).on_latest_day()
    return reports.cheapest_by_postcode(m.daily, m.fuel_codes)


def stale_stations(spark: SparkSession, root: str) -> DataFrame:
    """Listed stations without a daily price in the week before the latest date."""
    m = _models_sharing_daily(spark, root)
    return reports.stale_stations(m.daily, m.staged_stations)


def approx_daily_station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting stations per day and fuel code, sketched."""
    return reports.approx_daily_station_counts(_models(spark, root).daily)


def fuel_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile prices per day and fuel name."""
    m = _models(spark, root)
    return reports.fuel_price_quantiles(m.daily, m.fuel_codes)


def daily_price_panel(spark: SparkSession, root: str) -> DataFrame:
    """Price in force per station, fuel and calendar day."""
    return market.daily_price_panel(_models_sharing_daily(spark, root).daily)


def price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Daily prices far from their fuel's median of the day."""
    return market.price_anomalies(_models_sharing_daily(spark, root).daily)


def price_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Peaks and troughs of each fuel's market price."""
    m = _models_sharing_daily(spark, root)
    panel, anomalies = market.daily_price_panel(m.daily), market.price_anomalies(m.daily)
    return market.price_cycles(market.market_averages(panel, anomalies, m.fuel_codes))


def forecast_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices forecast for the coming week, and for the week just past as a test."""
    return forecast.forecast_prices(_stored(market.daily_price_panel(_models(spark, root).daily), "panel"))


def local_competition(spark: SparkSession, root: str) -> DataFrame:
    """Every station's price on the latest date against its rivals nearby."""
    m = _models_sharing_daily(spark, root)
    prices = _stored(market.prices_on_latest_day(m.daily), "latest_prices")
    return competition.local_competition(prices, competition.located_stations(m.staged_stations, m.enriched))


# Data quality ----------------------------------------------------------------------


def reconcile_feed_with_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Prices on which the change feed disagrees with each full pull."""
    ensure_utc(spark)
    return reconcile.reconcile_feed_with_pulls(read_table(spark, root, "price_payloads"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged price rows with a NULL tested column, once per such column."""
    return quality.check_not_null(_models(spark, root).staged_prices)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Station codes listed more than once in the current load."""
    return quality.check_unique(_models(spark, root).staged_stations)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose station, fuel or date key has no dimension row."""
    m = _models_sharing_daily(spark, root)
    return quality.check_relationships(m.fact, m.dim_station, m.dim_fuel_type, m.dim_date)


def load_quality_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Row count and problem counts per raw price load."""
    m = _models(spark, root)
    return quality.load_quality_by_load(m.raw_prices, m.staged_stations, m.fuel_codes)


def duplicate_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw price rows loaded more than once, with their copies."""
    return quality.duplicate_price_rows(_models(spark, root).raw_prices)


def unmatched_brands(spark: SparkSession, root: str) -> DataFrame:
    """Brands that match no registry entry, with their station counts."""
    return quality.unmatched_brands(_models(spark, root).enriched)


def brand_variants(spark: SparkSession, root: str) -> DataFrame:
    """Brands written several ways in the current station load."""
    return quality.brand_variants(_models(spark, root).staged_stations)


def station_geo_issues(spark: SparkSession, root: str) -> DataFrame:
    """Stations with missing, zero or out-of-area coordinates."""
    return quality.station_geo_issues(_models(spark, root).raw_stations)


def update_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct observations, active days and busiest day per station and fuel."""
    return quality.update_counts(_models(spark, root).staged_prices)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid observations per date and how many arrived after the lookback."""
    return quality.late_arrival_report(_models(spark, root).staged_prices)


# Lookups ---------------------------------------------------------------------------

# Default lookup parameters of the scheduled jobs.
CHANGES_SINCE = dt.datetime(2026, 5, 10, 0, 0, 0)
WATCHED_STATIONS = ("112", "1000", "2000", "2001", "2002")
NEARBY_POINT = (-33.8688, 151.2093)


def current_prices(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid price per station code and fuel."""
    return lookups.current_prices(_models(spark, root).staged_prices)


def price_changes(spark: SparkSession, root: str, since: dt.datetime = CHANGES_SINCE) -> DataFrame:
    """Staged observations updated after ``since``."""
    return lookups.price_changes(_models(spark, root).staged_prices, since)


def station_prices(spark: SparkSession, root: str, codes=WATCHED_STATIONS) -> DataFrame:
    """Current prices at the given station codes."""
    return lookups.station_prices(lookups.current_prices(_models(spark, root).staged_prices), codes)


def nearby_prices(
    spark: SparkSession,
    root: str,
    fuel: str = "E10",
    point: tuple[float, float] = NEARBY_POINT,
    radius_km: float = 5.0,
    ascending: bool = True,
) -> DataFrame:
    """One fuel's current prices within a radius of a point."""
    m = _models(spark, root)
    current = lookups.current_prices(m.staged_prices)
    return lookups.nearby_prices(current, m.staged_stations, fuel, point[0], point[1], radius_km, ascending)


def location_prices(
    spark: SparkSession, root: str, fuel: str = "E10", location: str = "2000", ascending: bool = True
) -> DataFrame:
    """One fuel's current prices in a postcode or suburb."""
    m = _models(spark, root)
    current = lookups.current_prices(m.staged_prices)
    return lookups.location_prices(current, m.staged_stations, fuel, location, ascending)


def answer_station_requests(spark: SparkSession, root: str) -> DataFrame:
    """Station requests answered with prices known at each request time."""
    ensure_utc(spark)
    return requests.answer_station_requests(
        read_table(spark, root, "price_requests"),
        stage_prices_of(spark, root),
        read_table(spark, root, "station_loads"),
    )


def answer_nearby_requests(spark: SparkSession, root: str) -> DataFrame:
    """Radius requests answered with prices known at each request time."""
    ensure_utc(spark)
    return requests.answer_nearby_requests(
        read_table(spark, root, "price_requests"),
        stage_prices_of(spark, root),
        read_table(spark, root, "station_loads"),
    )


def answer_location_requests(spark: SparkSession, root: str) -> DataFrame:
    """Postcode or suburb requests answered with prices known at each request time."""
    ensure_utc(spark)
    return requests.answer_location_requests(
        read_table(spark, root, "price_requests"),
        stage_prices_of(spark, root),
        read_table(spark, root, "station_loads"),
    )


def stage_prices_of(spark: SparkSession, root: str) -> DataFrame:
    """Every raw price row of ``root``, staged."""
    return staging.stage_prices(read_table(spark, root, "price_loads"))


# Warehouse build, history and incremental runs --------------------------------------

# Parameters of the scheduled incremental runs.
FIRST_RUN_CUTOFF = dt.datetime(2026, 4, 29, 0, 0, 0)
SECOND_RUN_DATE = dt.date(2026, 5, 2)
REPLAY_FIRST_NIGHT = dt.date(2026, 3, 16)
REPLAY_LAST_NIGHT = dt.date(2026, 5, 26)
HISTORY_MOMENT = dt.datetime(2026, 4, 20, 0, 0, 0)


def _build(spark: SparkSession, root: str) -> PublishedWarehouse:
    m = _models(spark, root)
    return warehouse.build_warehouse(m, new_run_dir(spark, "warehouse"))


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Full build of every layer; returns the published fact."""
    return _build(spark, root)["fact_prices"]


def run_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts of the 39 data tests over a full build."""
    return _build(spark, root)["data_tests"]


def price_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine failing raw price rows; accepted rows feed the daily table."""
    m = _models(spark, root)
    out = new_run_dir(spark, "price_rejects")
    classified = quality.classify_prices(m.raw_prices, m.staged_stations)
    classified.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/classified")
    stored = spark.read.schema(classified.schema).parquet(f"{out}/classified")
    rejects = stored.where(F.col("reason").isNotNull()).select(*m.raw_prices.columns, "reason")
    rejects.write.mode("overwrite").parquet(f"{out}/silver/price_rejects")
    accepted = stored.where(F.col("reason").isNull()).drop("reason")
    daily = daily_mod.daily_prices(staging.stage_prices(accepted), m.staged_stations)
    daily.write.mode("overwrite").partitionBy("price_date").parquet(f"{out}/silver/daily_prices")
    return spark.read.schema(rejects.schema).parquet(f"{out}/silver/price_rejects")


def snapshot_stations(spark: SparkSession, root: str) -> DataFrame:
    """Apply every station load in order to a type 2 history, one version per load."""
    ensure_utc(spark)
    loads = read_table(spark, root, "station_loads")
    store = history.HistoryStore(spark, new_run_dir(spark, "station_history"))
    # The load times are a handful of values (one per load), not data rows.
    times = [r[0] for r in loads.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for t in times:
        store.apply(staging.stage_stations(loads.where(F.col("loaded_at") == F.lit(t))), t)
    return store.read()


def station_history_as_of(spark: SparkSession, root: str, moment: dt.datetime = HISTORY_MOMENT) -> DataFrame:
    """Station attributes as they were at ``moment``."""
    ensure_utc(spark)
    h = history.station_history(read_table(spark, root, "station_loads"))
    return history.history_as_of(h, moment)


def station_load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stations added, removed or changed between consecutive loads."""
    ensure_utc(spark)
    return history.load_changes(read_table(spark, root, "station_loads"))


def point_in_time_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary by the brand each station carried on the price date."""
    m = _models_sharing_daily(spark, root)
    h = history.station_history(read_table(spark, root, "station_loads"))
    return history.point_in_time_daily_summary(m.fact, m.dim_date, m.dim_fuel_type, h)


def incremental_build(spark: SparkSession, root: str) -> DataFrame:
    """A full run as of the first cutoff, then an incremental run over all prices."""
    ensure_utc(spark)
    prices = stage_prices_of(spark, root)
    loads = read_table(spark, root, "station_loads")
    store = incremental.fact_store(spark, new_run_dir(spark, "fact_prices"))
    incremental.run_full(store, prices, loads, FIRST_RUN_CUTOFF)
    return incremental.run_incremental(store, prices, loads, SECOND_RUN_DATE)


def revise_late_prices(spark: SparkSession, root: str) -> DataFrame:
    """Published prices that each night's newly loaded rows revised, however old their dates."""
    m = _models(spark, root)
    run = new_run_dir(spark, "revisions")
    stations = _stored(m.staged_stations, "stations")
    latest, revised = revisions.open_stores(spark, run)
    # One value per night on which prices were loaded, not data rows.
    nights = [r[0] for r in m.raw_prices.select(F.to_date("loaded_at")).distinct().orderBy(F.to_date("loaded_at")).collect()]
    for night in nights:
        revisions.revise_night(m.raw_prices, stations, latest, revised, night)
    return revisions.read_revisions(revised)


def replay_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """The fact after the nightly schedule over the whole span.

    The nights are folded in one pass (``incremental.replayed_fact``),
    which gives the fact a night-by-night replay against a persisted store
    (``incremental.replay_nights``) leaves; the result is written as a
    date-partitioned fact and returned read back.
    """
    ensure_utc(spark)
    fact = incremental.replayed_fact(
        stage_prices_of(spark, root),
        read_table(spark, root, "station_loads"),
        REPLAY_FIRST_NIGHT,
        REPLAY_LAST_NIGHT,
    )
    store = incremental.fact_store(spark, new_run_dir(spark, "fact_replay"))
    return store.replace_all(fact)


def incremental_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows where the nightly replay and one full rebuild disagree."""
    replayed = replay_daily_runs(spark, root)
    return incremental.drift(replayed, _models(spark, root).fact)


# Ingestion: payloads, extracts and bronze loads -------------------------------------


def flatten_station_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Flatten landed station payloads and write CSV extracts, one set per fetch."""
    ensure_utc(spark)
    out = new_run_dir(spark, "station_extracts")
    flat = bronze.write_station_extracts(read_table(spark, root, "lov_payloads"), out)
    return flat.drop("fetched_at")


def flatten_price_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Flatten landed price payloads and write CSV extracts, one set per payload file."""
    ensure_utc(spark)
    out = new_run_dir(spark, "price_extracts")
    return bronze.write_price_extracts(read_table(spark, root, "price_payloads"), out)


def load_bronze_stations(spark: SparkSession, root: str) -> DataFrame:
    """Load every station fetch in order; the raw table ends with the newest one."""
    ensure_utc(spark)
    run = new_run_dir(spark, "bronze_stations")
    payloads = read_table(spark, root, "lov_payloads")
    bronze.write_station_extracts(payloads, f"{run}/extracts")
    # Fetch times are a handful of values (one per fetch), not data rows.
    fetches = [r[0] for r in payloads.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    table = f"{run}/bronze/station_loads"
    for t in fetches:
        bronze.load_station_extract(spark, f"{run}/extracts", t, table)
    return bronze.read_raw_stations(spark, table)


def load_bronze_prices(spark: SparkSession, root: str) -> DataFrame:
    """Append every full price pull in order to the raw price table, skipping repeats."""
    ensure_utc(spark)
    run = new_run_dir(spark, "bronze_prices")
    payloads = read_table(spark, root, "price_payloads")
    bronze.write_price_extracts(payloads, f"{run}/extracts")
    full = payloads.where(F.col("endpoint") == bronze.FULL_PULL)
    # Fetch times are a handful of values (one per full pull), not data rows.
    fetches = [r[0] for r in full.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    table = f"{run}/bronze/price_loads"
    for t in fetches:
        bronze.append_price_extract(spark, f"{run}/extracts", t, table)
    raw = bronze.read_raw_prices(spark, table)
    return raw if raw is not None else spark.createDataFrame([], schemas.RAW_PRICES)


def load_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Load the fuel lookup and the brand registry as seeds with declared schemas.

    Both are exported as CSV seeds and read back with their schemas (the
    all-zero business number stays text); the registry is written to
    bronze as a second table and the fuel lookup is returned.
    """
    ensure_utc(spark)
    run = new_run_dir(spark, "lookups")
    fuels = read_table(spark, root, "fuel_codes")
    brands = read_table(spark, root, "brand_register")
    export_csv(fuels, f"{run}/seeds/fuel_codes", fuels.columns)
    export_csv(brands, f"{run}/seeds/brand_register", brands.columns)
    registry = bronze.load_lookup_csv(spark, f"{run}/seeds/brand_register", schemas.BRAND_REGISTER)
    registry.write.mode("overwrite").parquet(f"{run}/bronze/brand_register")
    return bronze.load_lookup_csv(spark, f"{run}/seeds/fuel_codes", schemas.FUEL_CODES)


# Entity resolution -------------------------------------------------------------------


def brand_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every station brand text across loads with its registry entity by trigram similarity."""
    ensure_utc(spark)
    staged = staging.stage_stations(read_table(spark, root, "station_loads"))
    return resolution.brand_matches(staged, read_table(spark, root, "brand_register"))


def station_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Listings of all loads and payloads grouped into physical stations."""
    ensure_utc(spark)
    listings = resolution.station_listings(
        read_table(spark, root, "station_loads"),
        flatten_stations(read_table(spark, root, "lov_payloads")),
    )
    return resolution.resolve_stations(listings)


# Further reports -----------------------------------------------------------------------


def price_spread_by_postcode(spark: SparkSession, root: str) -> DataFrame:
    """Lowest, highest and spread of daily prices per day, postcode and fuel."""
    m = _models_sharing_daily(spark, root)
    return reports.price_spread_by_postcode(m.daily, m.fuel_codes)


def brand_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's mean daily price against the market's, per day and fuel."""
    m = _models_sharing_daily(spark, root)
    return reports.brand_price_index(m.fact, m.dim_date, m.dim_fuel_type, m.dim_station)
