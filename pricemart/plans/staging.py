"""Staging: trim identifiers, parse coordinates and times, drop nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions import parse_decimal, parse_wallclock, trim_spaces

STAGED_STATION_COLUMNS = [
    "station_id",
    "station_code",
    "brand",
    "brand_id",
    "station_name",
    "address",
    "latitude",
    "longitude",
    "loaded_at",
]

STAGED_PRICE_COLUMNS = ["station_code", "fuel_type", "price", "last_updated", "loaded_at"]


def stage_stations(raw: DataFrame) -> DataFrame:
    """Staged stations from raw station rows (normally one load).

    Six text columns lose surrounding spaces and are renamed; coordinates
    are read as decimal(10,6), NULL when they are not plain numbers or do
    not fit. No row is dropped and repeated rows stay.
    """
    return raw.select(
        trim_spaces("stationid").alias("station_id"),
        trim_spaces("code").alias("station_code"),
        trim_spaces("brand").alias("brand"),
        trim_spaces("brandid").alias("brand_id"),
        trim_spaces("name").alias("station_name"),
        trim_spaces("address").alias("address"),
        parse_decimal("latitude", 10, 6).alias("latitude"),
        parse_decimal("longitude", 10, 6).alias("longitude"),
        F.col("loaded_at"),
    )


def stage_prices(raw: DataFrame) -> DataFrame:
    """Staged price observations from raw price rows.

    Both keys lose surrounding spaces (case is kept); the day-first
    observation time is parsed as wall-clock time, NULL when malformed or
    impossible. No row is dropped.
    """
    return raw.select(
        trim_spaces("stationcode").alias("station_code"),
        trim_spaces("fueltype").alias("fuel_type"),
        F.col("price"),
        parse_wallclock("lastupdated").alias("last_updated"),
        F.col("loaded_at"),
    )


def valid_prices(staged: DataFrame) -> DataFrame:
    """Observations that can set a price: positive price and a parsed time."""
    return staged.where((F.col("price") > 0) & F.col("last_updated").isNotNull())


# DuckDB statements of the staged tables over the raw tables, used to check
# the Spark models on the same files.
PLAIN_DECIMAL_SQL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
WALLCLOCK_SQL = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def decimal_sql(col: str, precision: int, scale: int) -> str:
    """SQL text reading a plain decimal number, NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match(trim({col}, ' '), '{PLAIN_DECIMAL_SQL}') "
        f"THEN TRY_CAST(trim({col}, ' ') AS DECIMAL({precision},{scale})) END"
    )


def wallclock_sql(col: str) -> str:
    """SQL text parsing day-first 24-hour time, NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match(trim({col}, ' '), '{WALLCLOCK_SQL}') "
        f"THEN try_strptime(trim({col}, ' '), '%d/%m/%Y %H:%M:%S') END"
    )


STAGED_STATION_COLUMNS_SQL = f"""
       trim(stationid, ' ') AS station_id,
       trim(code, ' ') AS station_code,
       trim(brand, ' ') AS brand,
       trim(brandid, ' ') AS brand_id,
       trim(name, ' ') AS station_name,
       trim(address, ' ') AS address,
       {decimal_sql("latitude", 10, 6)} AS latitude,
       {decimal_sql("longitude", 10, 6)} AS longitude,
       timezone('UTC', loaded_at) AS loaded_at
"""

STAGE_STATIONS_SQL = f"""
SELECT {STAGED_STATION_COLUMNS_SQL}
FROM station_loads
WHERE loaded_at = (SELECT max(loaded_at) FROM station_loads)
"""

STAGE_ALL_STATION_LOADS_SQL = f"""
SELECT {STAGED_STATION_COLUMNS_SQL}
FROM station_loads
"""

STAGE_PRICES_SQL = f"""
SELECT trim(stationcode, ' ') AS station_code,
       trim(fueltype, ' ') AS fuel_type,
       price,
       {wallclock_sql("lastupdated")} AS last_updated,
       timezone('UTC', loaded_at) AS loaded_at
FROM price_loads
"""
