"""A small hand-built feed with known results.

Every station, brand, business number and price below is made up for the
tests. The cases cover padded keys, a later invalid price, equal times,
an impossible date, an unknown station, an unmapped fuel, a missing price,
half-up rounding, a NULL coordinate and tied cheapest stations.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pricemart import schemas

LOAD_TIME = dt.datetime(2026, 8, 10, 0, 0, 0)

STATIONS = [
    ("S1", " 1001 ", "Sandpiper", "B1", "Alpha", "1 First St, SYDNEY NSW 2000", "-33.8688", "151.2093"),
    ("S2", "1002", " kite ", "B2", "Bravo", "2 Second St, SYDNEY NSW 2000", "-33.8800005", "151.21"),
    ("S3", "1003", "Indie", "B3", "Charlie", "2000 Long Rd, PARRAMATTA NSW 2150", "-33.815", "151.0011"),
    ("S4", "1004", "Magpie Fuels", "B4", "Delta", "4 Fourth St, NEWTOWN NSW 2042", "n/a", "151.18"),
    ("S5", "1005", "Sandpiper", "B1", "Echo", "5 Fifth St, GLEBE NSW 2037", "-33.879", "151.185"),
    ("S6", "1006", "Tern", "B5", "Foxtrot", "6 Sixth St, MANLY NSW 2095", "-33.797", "151.288"),
]

PRICES = [
    ("1001", "U91", "180.9", "07/08/2026 08:00:00"),
    ("1001", "U91", "179.9", "07/08/2026 18:00:00"),
    ("1001", "U91", "0", "07/08/2026 20:00:00"),
    (" 1002", "U91 ", "180.0", "07/08/2026 09:00:00"),
    ("1003", "E10", "170.0", "07/08/2026 10:00:00"),
    ("1001", "U91", "175.9", "09/08/2026 07:00:00"),
    ("1002", "U91", "175.9", "09/08/2026 07:30:00"),
    ("1003", "U91", "185.85", "09/08/2026 10:00:00"),
    ("1005", "U91", "181.0", "09/08/2026 11:00:00"),
    ("1005", "U91", "182.0", "09/08/2026 11:00:00"),
    ("1005", "P98", "205.9", "09/08/2026 11:00:00"),
    ("1004", "P98", "199.9", "09/08/2026 23:59:59"),
    ("9999", "U91", "100.0", "09/08/2026 12:00:00"),
    ("1001", "U91", "150.0", "31/02/2026 12:00:00"),
    ("1001", "ZZZ", "120.0", "09/08/2026 12:00:00"),
    ("1002", "E10", None, "09/08/2026 12:00:00"),
]

FUELS = [
    ("U91", "Unleaded 91", "Standard"),
    ("E10", "Ethanol 10", "Standard"),
    ("P95", "Premium 95", "Premium"),
    ("P98", "Premium 98", "Premium"),
    ("DL", "Diesel", "Diesel"),
]

# Made-up registry with what the tests need: brands that stations write alike
# or differently, and one that could not be identified.
REGISTRY = [
    ("Kite", "61000000017", "KITE ROADHOUSES LTD", "Public Company", "HIGH", "BRAND_EXACT", False),
    ("Magpie Fuels", "00000000000", "NOT IDENTIFIED", "Unknown", "LOW", "BRAND_FUZZY", False),
    ("Redgum Petroleum", "62000000029", "REDGUM HOLDINGS PTY LTD", "Private Company", "HIGH", "BRAND_EXACT", False),
    ("Sandpiper", "63000000031", "SANDPIPER STATIONS PTY LTD", "Private Company", "HIGH", "BRAND_EXACT", False),
    ("Wombat Express", "64000000043", "WOMBAT STORES PTY LTD", "Private Company", "HIGH", "BRAND_EXACT", False),
]


def raw_stations(spark: SparkSession, rows=STATIONS, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    return spark.createDataFrame([(*r, loaded_at) for r in rows], schemas.RAW_STATIONS)


def raw_prices(spark: SparkSession, rows=PRICES, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    data = [(c, f, None if p is None else Decimal(p), t, loaded_at) for c, f, p, t in rows]
    return spark.createDataFrame(data, schemas.RAW_PRICES)


def fuel_codes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(FUELS, schemas.FUEL_CODES)


def brand_register(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(REGISTRY, schemas.BRAND_REGISTER)
