"""Price lookups: current prices, change feed, station, radius and location queries."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions import cents_to_dollars, haversine_km, postcode_of, suburb_of
from pricemart.functions.geo import EARTH_RADIUS_KM
from pricemart.operators.latest import latest_price_per_key
from pricemart.plans.staging import STAGE_PRICES_SQL, STAGE_STATIONS_SQL, valid_prices

CURRENT_COLUMNS = ["station_code", "fuel_type", "price", "price_per_litre_aud", "last_updated"]

POSTCODE = re.compile(r"[0-9]{4}")


def current_prices(staged_prices: DataFrame) -> DataFrame:
    """Latest valid price per station code and fuel over all observations.

    No station join, so unknown codes stay; NULL codes and fuels form their
    own groups. On equal times the higher price wins.
    """
    latest = latest_price_per_key(valid_prices(staged_prices), ["station_code", "fuel_type"])
    return latest.select(
        "station_code", "fuel_type", "price", cents_to_dollars("price").alias("price_per_litre_aud"), "last_updated"
    )


def price_changes(staged_prices: DataFrame, since) -> DataFrame:
    """Staged observations updated strictly after ``since`` (invalid ones kept)."""
    return staged_prices.where(F.col("last_updated") > F.lit(since))


def station_prices(current: DataFrame, codes: Iterable[str] | DataFrame) -> DataFrame:
    """Current prices at the given station codes (a list, or a table of ``station_code``)."""
    if isinstance(codes, DataFrame):
        return current.join(codes.select("station_code").distinct(), "station_code", "left_semi")
    return current.where(F.col("station_code").isin(list(codes)))


def _bounding_box(lat: float, lon: float, radius_km: float):
    """Latitude and longitude bounds that contain every point within the radius."""
    dlat = math.degrees(radius_km / EARTH_RADIUS_KM) * 1.001 + 1e-6
    lat_lo, lat_hi = lat - dlat, lat + dlat
    widest = max(abs(lat_lo), abs(lat_hi))
    if widest >= 89.9:
        return lat_lo, lat_hi, None, None
    dlon = dlat / math.cos(math.radians(widest))
    return lat_lo, lat_hi, lon - dlon, lon + dlon


def positioned(df: DataFrame, ascending: bool, partition: list[str] | None = None) -> DataFrame:
    """Add ``position``: 1-based place by price, then station code and name.

    Without ``partition`` the whole result is one ranking; it is meant for
    lookup results, which are bounded by the station list.
    """
    price = F.col("price").asc() if ascending else F.col("price").desc()
    order = [price, F.col("station_code").asc(), F.col("station_name").asc()]
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("position", F.row_number().over(w))


def nearby_prices(
    current: DataFrame,
    staged_stations: DataFrame,
    fuel: str,
    lat: float,
    lon: float,
    radius_km: float,
    ascending: bool = True,
) -> DataFrame:
    """One fuel's current prices at stations within ``radius_km`` of a point.

    A bounding box on the station coordinates prunes candidates before the
    exact haversine test (inclusive radius; NULL coordinates never match).
    """
    lat_lo, lat_hi, lon_lo, lon_hi = _bounding_box(lat, lon, radius_km)
    box = F.col("latitude").between(lat_lo, lat_hi)
    if lon_lo is not None:
        box = box & F.col("longitude").between(lon_lo, lon_hi)
    stations = staged_stations.where(box).select("station_code", "station_name", "brand", "address", "latitude", "longitude")
    joined = current.where(F.col("fuel_type") == fuel).join(stations, "station_code")
    dist = haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    near = joined.withColumn("distance_km", dist).where(F.col("distance_km") <= radius_km)
    return positioned(near, ascending).select(
        "position", "station_code", "station_name", "brand", "address", "distance_km", "price", "last_updated"
    )


def location_match(location: str):
    """The (kind, value) a location text is matched on: a postcode or a suburb."""
    loc = location.strip(" ")
    if POSTCODE.fullmatch(loc):
        return "postcode", loc
    return "suburb", loc.lower()


def location_prices(
    current: DataFrame,
    staged_stations: DataFrame,
    fuel: str,
    location: str,
    ascending: bool = True,
) -> DataFrame:
    """One fuel's current prices at stations in a postcode or suburb.

    Four digits match the trailing postcode of the address (never a street
    number); anything else matches the suburb, ignoring case and
    surrounding spaces.
    """
    kind, value = location_match(location)
    key = postcode_of("address") if kind == "postcode" else suburb_of("address")
    stations = staged_stations.where(key == value).select("station_code", "station_name", "brand", "address")
    joined = current.where(F.col("fuel_type") == fuel).join(stations, "station_code")
    return positioned(joined, ascending).select(
        "position", "station_code", "station_name", "brand", "address", "price", "last_updated"
    )


# DuckDB statement of the current prices, used to check the Spark model.
CURRENT_PRICES_SQL = f"""
WITH sp AS ({STAGE_PRICES_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY station_code, fuel_type
                               ORDER BY last_updated DESC, price DESC) AS rn
  FROM sp WHERE price > 0 AND last_updated IS NOT NULL
)
SELECT station_code, fuel_type, price, CAST(round(price * 0.01, 3) AS DECIMAL(12,3)) AS price_per_litre_aud,
       last_updated
FROM r WHERE rn = 1
"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle distance in km as SQL text (same formula as ``haversine_km``)."""
    return (
        f"2 * {EARTH_RADIUS_KM} * asin(least(1.0, sqrt("
        f"pow(sin(radians(CAST({lat2} AS DOUBLE) - CAST({lat1} AS DOUBLE)) / 2), 2) + "
        f"cos(radians(CAST({lat1} AS DOUBLE))) * cos(radians(CAST({lat2} AS DOUBLE))) * "
        f"pow(sin(radians(CAST({lon2} AS DOUBLE) - CAST({lon1} AS DOUBLE)) / 2), 2))))"
    )


PRICE_CHANGES_SQL = f"""
SELECT * FROM ({STAGE_PRICES_SQL}) WHERE last_updated > TIMESTAMP '2026-05-10 00:00:00'
"""

STATION_PRICES_SQL = f"""
SELECT * FROM ({CURRENT_PRICES_SQL}) WHERE station_code IN ('112', '1000', '2000', '2001', '2002')
"""

NEARBY_PRICES_SQL = f"""
WITH cur AS ({CURRENT_PRICES_SQL}),
ss AS ({STAGE_STATIONS_SQL}),
j AS (
  SELECT ss.station_code, ss.station_name, ss.brand, ss.address,
         {haversine_sql("-33.8688", "151.2093", "ss.latitude", "ss.longitude")} AS distance_km,
         cur.price, cur.last_updated
  FROM cur JOIN ss ON cur.station_code = ss.station_code
  WHERE cur.fuel_type = 'E10' AND ss.latitude IS NOT NULL AND ss.longitude IS NOT NULL
)
SELECT row_number() OVER (ORDER BY price, station_code, station_name) AS position, *
FROM j WHERE distance_km <= 5
"""

LOCATION_PRICES_SQL = f"""
WITH cur AS ({CURRENT_PRICES_SQL}),
ss AS ({STAGE_STATIONS_SQL}),
j AS (
  SELECT ss.station_code, ss.station_name, ss.brand, ss.address, cur.price, cur.last_updated
  FROM cur JOIN ss ON cur.station_code = ss.station_code
  WHERE cur.fuel_type = 'E10' AND regexp_matches(ss.address, ' 2000$')
)
SELECT row_number() OVER (ORDER BY price, station_code, station_name) AS position, * FROM j
"""
