"""Star schema: registry enrichment, three dimensions and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions import surrogate_key, trim_spaces
from pricemart.functions.keys import surrogate_key_sql
from pricemart.operators.joins import checked_broadcast
from pricemart.plans.daily import DAILY_PRICES_SQL
from pricemart.plans.staging import STAGE_STATIONS_SQL

# Labels given to a station whose brand matches no registry entry.
UNMATCHED_CONFIDENCE = "UNMATCHED"
UNMATCHED_METHOD = "NO_MATCH"

REGISTRY_COLUMNS = [
    "abn",
    "abr_entity_name",
    "abr_entity_type",
    "abr_match_confidence",
    "abr_match_method",
    "abr_is_verified_via_live_abr_api",
]

ENRICHED_COLUMNS = ["station_code", "station_name", "brand", *REGISTRY_COLUMNS]

DIM_STATION_COLUMNS = [
    "station_key",
    "station_code",
    "station_name",
    "brand",
    "address",
    "latitude",
    "longitude",
    *REGISTRY_COLUMNS,
]

FACT_COLUMNS = [
    "price_key",
    "date_key",
    "station_code",
    "station_key",
    "fueltype_key",
    "price_date",
    "price_per_litre_aud",
]

# Largest registry or lookup broadcast without a shuffle.
LOOKUP_BROADCAST_ROWS = 100_000


def normalized_brand(c) -> F.Column:
    """Brand as compared with the registry: lower case, no surrounding spaces."""
    return F.lower(trim_spaces(c))


def enrich_stations(staged_stations: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct (code, name, brand) of staged stations with registry columns.

    The brand matches a registry brand ignoring case and surrounding
    spaces; a NULL brand never matches. Misses get ``UNMATCHED``,
    ``NO_MATCH`` and false, with NULL entity columns. ``brand`` keeps its
    staged text.
    """
    distinct = staged_stations.select("station_code", "station_name", "brand").distinct()
    reg = registry.select(
        normalized_brand("brand").alias("_brand_norm"),
        F.col("abn"),
        F.col("entity_name").alias("abr_entity_name"),
        F.col("entity_type").alias("abr_entity_type"),
        F.col("match_confidence").alias("_confidence"),
        F.col("match_method").alias("_method"),
        F.col("is_verified_via_live_abr_api").alias("_verified"),
    )
    joined = distinct.join(
        checked_broadcast(reg, LOOKUP_BROADCAST_ROWS),
        normalized_brand(distinct["brand"]) == F.col("_brand_norm"),
        "left",
    )
    return joined.select(
        "station_code",
        "station_name",
        "brand",
        "abn",
        "abr_entity_name",
        "abr_entity_type",
        F.coalesce("_confidence", F.lit(UNMATCHED_CONFIDENCE)).alias("abr_match_confidence"),
        F.coalesce("_method", F.lit(UNMATCHED_METHOD)).alias("abr_match_method"),
        F.coalesce("_verified", F.lit(False)).alias("abr_is_verified_via_live_abr_api"),
    )


def dim_station(staged_stations: DataFrame, enriched: DataFrame) -> DataFrame:
    """Current stations with a surrogate key and registry columns.

    Every staged row pairs with every enriched row of its code, so a code
    listed on k staged rows with m enriched rows gives k times m rows; a
    staged row with no enriched row (a NULL code) appears once.
    """
    e = enriched.select(F.col("station_code").alias("_code"), *REGISTRY_COLUMNS)
    joined = staged_stations.join(e, staged_stations["station_code"] == F.col("_code"), "left")
    return joined.select(
        surrogate_key("station_code").alias("station_key"),
        "station_code",
        "station_name",
        "brand",
        "address",
        "latitude",
        "longitude",
        *REGISTRY_COLUMNS,
    )


def dim_fuel_type(fuel_codes: DataFrame) -> DataFrame:
    """The fuel lookup with a surrogate key."""
    return fuel_codes.select(
        surrogate_key("fueltype_code").alias("fueltype_key"),
        "fueltype_code",
        "fueltype_name",
        "product_category",
    )


def date_attributes(date_col: str = "price_date") -> list:
    d = F.col(date_col)
    return [
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("price_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    ]


def dim_date(daily: DataFrame) -> DataFrame:
    """Calendar attributes for each date that has a daily price."""
    return daily.select("price_date").distinct().select(*date_attributes("price_date"))


def fact_prices(daily: DataFrame) -> DataFrame:
    """The fact: keys hashed in place, never looked up, so unmapped fuels stay."""
    return daily.select(
        surrogate_key("station_code", "fuel_type", "price_date").alias("price_key"),
        F.date_format("price_date", "yyyyMMdd").cast("int").alias("date_key"),
        "station_code",
        surrogate_key("station_code").alias("station_key"),
        surrogate_key("fuel_type").alias("fueltype_key"),
        "price_date",
        "price_per_litre_aud",
    )


# DuckDB statements of the marts, used to check the Spark models.
ENRICH_STATIONS_SQL = f"""
WITH ss AS ({STAGE_STATIONS_SQL}),
d AS (SELECT DISTINCT station_code, station_name, brand FROM ss)
SELECT d.station_code, d.station_name, d.brand, r.abn,
       r.entity_name AS abr_entity_name, r.entity_type AS abr_entity_type,
       coalesce(r.match_confidence, '{UNMATCHED_CONFIDENCE}') AS abr_match_confidence,
       coalesce(r.match_method, '{UNMATCHED_METHOD}') AS abr_match_method,
       coalesce(r.is_verified_via_live_abr_api, false) AS abr_is_verified_via_live_abr_api
FROM d LEFT JOIN brand_register r ON lower(trim(d.brand, ' ')) = lower(trim(r.brand, ' '))
"""

DIM_STATION_SQL = f"""
WITH ss AS ({STAGE_STATIONS_SQL}),
e AS ({ENRICH_STATIONS_SQL})
SELECT {surrogate_key_sql("ss.station_code")} AS station_key, ss.station_code, ss.station_name,
       ss.brand, ss.address, ss.latitude, ss.longitude, e.abn, e.abr_entity_name,
       e.abr_entity_type, e.abr_match_confidence, e.abr_match_method,
       e.abr_is_verified_via_live_abr_api
FROM ss LEFT JOIN e ON ss.station_code = e.station_code
"""

DIM_FUEL_TYPE_SQL = f"""
SELECT {surrogate_key_sql("fueltype_code")} AS fueltype_key, fueltype_code, fueltype_name,
       product_category
FROM fuel_codes
"""

DIM_DATE_SQL = f"""
WITH daily AS ({DAILY_PRICES_SQL})
SELECT CAST(strftime(price_date, '%Y%m%d') AS INTEGER) AS date_key, price_date,
       CAST(year(price_date) AS INTEGER) AS year, CAST(month(price_date) AS INTEGER) AS month,
       strftime(price_date, '%b') AS month_name, strftime(price_date, '%Y-%m') AS year_month,
       CAST(day(price_date) AS INTEGER) AS day_of_month, strftime(price_date, '%a') AS day_name,
       isodow(price_date) IN (6, 7) AS is_weekend
FROM (SELECT DISTINCT price_date FROM daily)
"""

FACT_PRICES_SQL = f"""
WITH daily AS ({DAILY_PRICES_SQL})
SELECT {surrogate_key_sql("station_code", "fuel_type", "price_date")} AS price_key,
       CAST(strftime(price_date, '%Y%m%d') AS INTEGER) AS date_key, station_code,
       {surrogate_key_sql("station_code")} AS station_key,
       {surrogate_key_sql("fuel_type")} AS fueltype_key, price_date, price_per_litre_aud
FROM daily
"""
