"""Daily grain: the last valid price per known station, fuel and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricemart.functions import cents_to_dollars
from pricemart.operators.latest import latest_price_per_key
from pricemart.plans.staging import STAGE_PRICES_SQL, STAGE_STATIONS_SQL, valid_prices

DAILY_KEY = ["station_code", "fuel_type", "price_date"]

DAILY_COLUMNS = [
    "station_code",
    "fuel_type",
    "price",
    "price_per_litre_aud",
    "last_updated",
    "brand",
    "station_name",
    "address",
    "latitude",
    "longitude",
    "price_date",
]

STATION_ATTRIBUTES = ["brand", "station_name", "address", "latitude", "longitude"]

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("price_per_litre_aud", T.DecimalType(12, 3)),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("brand", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DecimalType(10, 6)),
        T.StructField("longitude", T.DecimalType(10, 6)),
        T.StructField("price_date", T.DateType()),
    ]
)


def latest_daily_observations(staged_prices: DataFrame) -> DataFrame:
    """Valid observations reduced to one per station code, fuel and day.

    Invalid rows are dropped first, so a later zero price never hides an
    earlier valid one. The latest time wins, and on equal times the higher
    price. No station is required yet.
    """
    dated = valid_prices(staged_prices).withColumn("price_date", F.to_date("last_updated"))
    return latest_price_per_key(dated, DAILY_KEY)


def station_attributes(staged_stations: DataFrame) -> DataFrame:
    """One row per non-NULL staged station code with its attributes.

    When a code is listed more than once the attributes of one of its rows
    are used (the smallest attribute tuple, so the choice is repeatable).
    """
    packed = F.min(F.struct(*[F.col(c) for c in STATION_ATTRIBUTES])).alias("_s")
    return (
        staged_stations.where(F.col("station_code").isNotNull())
        .groupBy("station_code")
        .agg(packed)
        .select("station_code", *[F.col(f"_s.{c}").alias(c) for c in STATION_ATTRIBUTES])
    )


def attach_stations(latest: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Keep reduced rows of known stations and add station attributes.

    The reduction runs before the join, so the join sees at most one row
    per station, fuel and day however skewed the raw observations are; the
    station side has one row per code and is broadcast by adaptive
    execution when its measured size allows.
    """
    joined = latest.join(station_attributes(staged_stations), "station_code", "inner")
    return joined.select(
        "station_code",
        "fuel_type",
        "price",
        cents_to_dollars("price").alias("price_per_litre_aud"),
        "last_updated",
        *STATION_ATTRIBUTES,
        "price_date",
    )


def daily_prices(staged_prices: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """The daily table: one row per known station code, fuel and price date."""
    return attach_stations(latest_daily_observations(staged_prices), staged_stations)


# DuckDB statement of the daily table, used to check the Spark model. Among
# repeated station codes it takes the smallest attribute tuple (NULL first), as
# the model.
def daily_prices_sql(stations_sql: str, prices_sql: str) -> str:
    """The daily table over staged stations and staged prices given as SQL."""
    return f"""
WITH ss AS ({stations_sql}),
sp AS ({prices_sql}),
st AS (
  SELECT station_code,
         arg_min(struct_pack(brand := brand, station_name := station_name, address := address,
                             latitude := latitude, longitude := longitude),
                 (brand IS NOT NULL, coalesce(brand, ''), station_name IS NOT NULL,
                  coalesce(station_name, ''), address IS NOT NULL, coalesce(address, ''),
                  latitude IS NOT NULL, coalesce(latitude, 0), longitude IS NOT NULL,
                  coalesce(longitude, 0))) AS s
  FROM ss WHERE station_code IS NOT NULL GROUP BY station_code
),
v AS (
  SELECT *, CAST(last_updated AS DATE) AS price_date FROM sp
  WHERE price > 0 AND last_updated IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY station_code, fuel_type, price_date
                               ORDER BY last_updated DESC, price DESC) AS rn
  FROM v
)
SELECT r.station_code, r.fuel_type, r.price,
       CAST(round(r.price * 0.01, 3) AS DECIMAL(12,3)) AS price_per_litre_aud,
       r.last_updated, st.s.brand AS brand, st.s.station_name AS station_name,
       st.s.address AS address, st.s.latitude AS latitude, st.s.longitude AS longitude,
       r.price_date
FROM r JOIN st ON r.station_code = st.station_code
WHERE r.rn = 1
"""


DAILY_PRICES_SQL = daily_prices_sql(STAGE_STATIONS_SQL, STAGE_PRICES_SQL)
