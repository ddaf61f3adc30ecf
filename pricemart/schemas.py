"""Declared schemas of every input. Nothing is inferred.

Inference would, for example, read the all-zero business number of the
brand registry as the integer 0, so identifiers are always declared as
text.
"""

from pyspark.sql import types as T

S = T.StringType()

FUEL_CODES = T.StructType(
    [
        T.StructField("fueltype_code", S),
        T.StructField("fueltype_name", S),
        T.StructField("product_category", S),
    ]
)

BRAND_REGISTER = T.StructType(
    [
        T.StructField("brand", S),
        T.StructField("abn", S),
        T.StructField("entity_name", S),
        T.StructField("entity_type", S),
        T.StructField("match_confidence", S),
        T.StructField("match_method", S),
        T.StructField("is_verified_via_live_abr_api", T.BooleanType()),
    ]
)

STATION_FIELDS = ["stationid", "code", "brand", "brandid", "name", "address", "latitude", "longitude"]

RAW_STATIONS = T.StructType(
    [T.StructField(c, S) for c in STATION_FIELDS] + [T.StructField("loaded_at", T.TimestampType())]
)

# Text columns of a station CSV extract (the load time is stamped on load).
STATION_EXTRACT = T.StructType([T.StructField(c, S) for c in STATION_FIELDS])

RAW_PRICES = T.StructType(
    [
        T.StructField("stationcode", S),
        T.StructField("fueltype", S),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("lastupdated", S),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRICE_FIELDS = ["stationcode", "fueltype", "price", "lastupdated"]

# Text columns of a price CSV extract; the price is still text here.
PRICE_EXTRACT = T.StructType([T.StructField(c, S) for c in PRICE_FIELDS])

STATION_ITEM = T.StructType(
    [T.StructField(c, S) for c in ["stationid", "code", "brand", "brandid", "name", "address"]]
    + [
        T.StructField(
            "location",
            T.StructType([T.StructField("latitude", S), T.StructField("longitude", S)]),
        )
    ]
)

LOV_PAYLOADS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page", T.IntegerType()),
        T.StructField(
            "stations", T.StructType([T.StructField("items", T.ArrayType(STATION_ITEM))])
        ),
    ]
)

PRICE_ENTRY = T.StructType([T.StructField(c, S) for c in PRICE_FIELDS])

PRICE_PAYLOADS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("endpoint", S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("prices", T.ArrayType(PRICE_ENTRY)),
    ]
)

PRICE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("endpoint", S),
    ]
    + [
        T.StructField(c, S)
        for c in [
            "stationcode",
            "fueltype",
            "latitude",
            "longitude",
            "radius",
            "namedlocationid",
            "sortby",
            "sortascending",
        ]
    ]
)

TABLES = {
    "fuel_codes": FUEL_CODES,
    "brand_register": BRAND_REGISTER,
    "station_loads": RAW_STATIONS,
    "price_loads": RAW_PRICES,
    "lov_payloads": LOV_PAYLOADS,
    "price_payloads": PRICE_PAYLOADS,
    "price_requests": PRICE_REQUESTS,
}
