"""Data tests, quarantine and feed-health reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions import parse_decimal, parse_wallclock, trim_spaces
from pricemart.operators import checks
from pricemart.operators.joins import checked_broadcast
from pricemart.plans.marts import ENRICH_STATIONS_SQL, UNMATCHED_CONFIDENCE
from pricemart.plans.reports import STAR_SQL
from pricemart.plans.staging import STAGE_PRICES_SQL, STAGE_STATIONS_SQL, decimal_sql, wallclock_sql

TESTED_PRICE_COLUMNS = ["station_code", "fuel_type", "price", "last_updated"]

# The warehouse's declarative tests: (table, [not-null columns], [unique columns]).
NOT_NULL_AND_UNIQUE_RULES = [
    ("fuel_codes", ["fueltype_code"], ["fueltype_code"]),
    ("brand_register", ["brand", "is_verified_via_live_abr_api"], ["brand"]),
    ("stage_stations", ["station_code"], ["station_code"]),
    ("stage_prices", ["station_code", "fuel_type", "price", "last_updated"], []),
    ("enrich_stations", ["station_code", "abr_match_confidence"], []),
    ("dim_station", ["station_key", "station_code", "abr_match_confidence"], ["station_key"]),
    ("dim_fuel_type", ["fueltype_code"], []),
    ("fact_prices", ["station_key", "fueltype_key", "date_key", "price_per_litre_aud"], []),
    ("daily_summary", ["price_date", "fueltype_name", "brand", "avg_price"], []),
    ("price_movement", ["price_date", "fueltype_name", "avg_price"], []),
    ("brand_coverage", ["brand", "station_count", "fuel_types_offered"], ["brand"]),
    ("cheapest_stations", ["fueltype_name", "station_name", "price_per_litre_aud"], []),
]

# Relationship tests: (child table, column, parent table, parent column).
RELATIONSHIP_RULES = [
    ("fact_prices", "station_key", "dim_station", "station_key"),
    ("fact_prices", "fueltype_key", "dim_fuel_type", "fueltype_key"),
    ("fact_prices", "date_key", "dim_date", "date_key"),
]


def run_data_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failure count of each declarative rule, zero counts included.

    Not-null rules of one table share one aggregation pass; unique rules
    group the column; relationship rules are anti joins. The 39 one-row
    results are unioned into one table.
    """
    parts: list[DataFrame] = []
    for table, not_null, unique in NOT_NULL_AND_UNIQUE_RULES:
        parts.append(checks.count_not_null_failures(tables[table], table, not_null))
        for col in unique:
            parts.append(checks.count_unique_failures(tables[table], table, col))
    for child, col, parent, field in RELATIONSHIP_RULES:
        parts.append(checks.count_relationship_failures(tables[child], child, col, tables[parent], field))
    return reduce(DataFrame.unionByName, parts)


def check_not_null(staged_prices: DataFrame) -> DataFrame:
    """Staged price rows with a NULL tested column, once per such column."""
    return checks.not_null_rows(staged_prices, TESTED_PRICE_COLUMNS).select(
        "column_name", "station_code", "fuel_type", "price", "last_updated", "loaded_at"
    )


def check_unique(staged_stations: DataFrame) -> DataFrame:
    """Station codes listed on more than one staged row, with their count."""
    return checks.unique_violations(staged_stations, "station_code", "occurrences")


def check_relationships(fact: DataFrame, stations: DataFrame, fuels: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows whose station, fuel or date key has no dimension row."""
    rules = [
        ("station", "station_key", stations, "station_key"),
        ("fuel_type", "fueltype_key", fuels, "fueltype_key"),
        ("date", "date_key", dates, "date_key"),
    ]
    parts = [
        checks.relationship_rows(fact.select("price_key", col), col, parent, field).select(
            F.lit(name).alias("relationship"), "price_key", F.col(col).cast("string").alias("key_value")
        )
        for name, col, parent, field in rules
    ]
    return reduce(DataFrame.unionByName, parts)


def _known_codes(staged_stations: DataFrame) -> DataFrame:
    """Distinct non-NULL staged station codes, flagged for a left join."""
    return (
        staged_stations.where(F.col("station_code").isNotNull())
        .select(F.col("station_code").alias("_known_code"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )


def reject_reason(price: str = "price", last_updated: str = "_last_updated", known: str = "_known") -> F.Column:
    """The first failing check of a price row, or NULL when it passes."""
    return (
        F.when(F.col(price).isNull() | (F.col(price) <= 0), F.lit("bad_price"))
        .when(F.col(last_updated).isNull(), F.lit("bad_timestamp"))
        .when(F.col(known).isNull(), F.lit("unknown_station"))
    )


def classify_prices(raw_prices: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Raw price rows with their first failing reason (NULL when accepted).

    The known-code side has one row per station code; adaptive execution
    broadcasts it when small, so the skewed price rows are not shuffled.
    """
    staged = raw_prices.select(
        "*",
        trim_spaces("stationcode").alias("_station_code"),
        parse_wallclock("lastupdated").alias("_last_updated"),
    )
    joined = staged.join(_known_codes(staged_stations), F.col("_station_code") == F.col("_known_code"), "left")
    return joined.select(*raw_prices.columns, reject_reason().alias("reason"))


def price_rejects(raw_prices: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Raw price rows that cannot enter the daily table, with the first reason."""
    return classify_prices(raw_prices, staged_stations).where(F.col("reason").isNotNull())


def accepted_prices(raw_prices: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Raw price rows that pass every check (the input of the daily table)."""
    return classify_prices(raw_prices, staged_stations).where(F.col("reason").isNull()).drop("reason")


def load_quality_by_load(raw_prices: DataFrame, staged_stations: DataFrame, fuel_codes: DataFrame) -> DataFrame:
    """Row count and problem counts per raw price load."""
    fuels = checked_broadcast(
        fuel_codes.select(F.col("fueltype_code").alias("_fuel_code")).distinct().withColumn("_mapped", F.lit(True))
    )
    staged = raw_prices.select(
        "*",
        trim_spaces("stationcode").alias("_code"),
        trim_spaces("fueltype").alias("_fuel"),
        parse_wallclock("lastupdated").alias("_ts"),
    )
    flagged = staged.join(_known_codes(staged_stations), F.col("_code") == F.col("_known_code"), "left").join(
        fuels, F.col("_fuel") == F.col("_fuel_code"), "left"
    )
    problems = flagged.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price") <= 0).alias("non_positive_price"),
        F.count_if(F.col("_ts").isNull()).alias("bad_timestamp"),
        F.count_if(F.col("_known").isNull()).alias("unknown_station"),
        F.count_if(F.col("_mapped").isNull()).alias("unmapped_fuel"),
        F.count_if(F.col("_ts") < F.col("loaded_at") - F.expr("INTERVAL 1 DAY")).alias("late_rows"),
    )
    # Rows per distinct row and load; partial aggregation collapses repeats
    # before the shuffle.
    repeats = (
        raw_prices.groupBy(*raw_prices.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("loaded_at")
        .agg(F.sum(F.col("_n") - 1).alias("exact_repeats"))
    )
    return problems.join(repeats, "loaded_at").select(
        "loaded_at",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in [
                "rows",
                "null_price",
                "non_positive_price",
                "bad_timestamp",
                "unknown_station",
                "unmapped_fuel",
                "late_rows",
                "exact_repeats",
            ]
        ],
    )


def duplicate_price_rows(raw_prices: DataFrame) -> DataFrame:
    """Raw price rows identical in every column that occur more than once."""
    cols = ["stationcode", "fueltype", "price", "lastupdated", "loaded_at"]
    # Most rows are there once, so counting before equal rows meet would save no
    # rows, but hold most of a file in a task's memory.
    return (
        raw_prices.repartition(*cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unmatched_brands(enriched: DataFrame) -> DataFrame:
    """Brands matching no registry entry, with the number of stations carrying each."""
    return (
        enriched.where(F.col("abr_match_confidence") == UNMATCHED_CONFIDENCE)
        .groupBy("brand")
        .agg(F.count_distinct("station_code").alias("station_count"))
    )


def brand_variants(staged_stations: DataFrame) -> DataFrame:
    """Brands written several ways (same text once lower-cased) in the station load."""
    per_text = (
        staged_stations.where(F.col("brand").isNotNull())
        .withColumn("brand_normalized", F.lower("brand"))
        .groupBy("brand_normalized", "brand")
        .agg(F.count_distinct("station_code").alias("station_count"))
    )
    variants = (
        per_text.groupBy("brand_normalized")
        .agg(F.count(F.lit(1)).alias("_texts"))
        .where(F.col("_texts") > 1)
        .select("brand_normalized")
    )
    return per_text.join(variants, "brand_normalized", "left_semi").select(
        "brand_normalized", "brand", "station_count"
    )


# Coordinates accepted as inside the state: latitude then longitude bounds.
STATE_LATITUDE = (-38.0, -28.0)
STATE_LONGITUDE = (140.0, 154.0)


def position_issue(latitude: str, longitude: str) -> F.Column:
    """What is wrong with a parsed position: ``missing``, ``zero`` or ``out_of_area``, else NULL."""
    lat, lon = F.col(latitude), F.col(longitude)
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when((lat == 0) | (lon == 0), F.lit("zero"))
        .when(~lat.between(*STATE_LATITUDE) | ~lon.between(*STATE_LONGITUDE), F.lit("out_of_area"))
    )


def station_geo_issues(raw_stations: DataFrame) -> DataFrame:
    """Stations of a load with missing, zero or out-of-area coordinates."""
    s = raw_stations.select(
        trim_spaces("stationid").alias("station_id"),
        trim_spaces("code").alias("station_code"),
        F.col("latitude").alias("latitude_text"),
        F.col("longitude").alias("longitude_text"),
        parse_decimal("latitude", 10, 6).alias("_lat"),
        parse_decimal("longitude", 10, 6).alias("_lon"),
    )
    return (
        s.withColumn("issue", position_issue("_lat", "_lon"))
        .where(F.col("issue").isNotNull())
        .select("station_id", "station_code", "latitude_text", "longitude_text", "issue")
    )


def update_counts(staged_prices: DataFrame) -> DataFrame:
    """Distinct valid observations, active days and busiest day per station code and fuel."""
    from pricemart.plans.staging import valid_prices

    obs = valid_prices(staged_prices).select("station_code", "fuel_type", "last_updated", "price").distinct()
    per_day = obs.groupBy("station_code", "fuel_type", F.to_date("last_updated").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_day.groupBy("station_code", "fuel_type").agg(
        F.sum("_n").cast("bigint").alias("observations"),
        F.count(F.lit(1)).alias("days_with_updates"),
        F.max("_n").cast("bigint").alias("max_per_day"),
    )


def late_arrival_report(staged_prices: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Valid observations per date and how many arrived after a nightly lookback."""
    from pricemart.plans.staging import valid_prices

    v = valid_prices(staged_prices).withColumn("price_date", F.to_date("last_updated"))
    delay_hours = F.floor(
        (F.unix_micros("loaded_at") - F.unix_micros("last_updated")) / F.lit(3_600_000_000)
    )
    return v.groupBy("price_date").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.to_date("loaded_at") > F.date_add("price_date", lookback_days)).alias("late_observations"),
        F.max(delay_hours).cast("bigint").alias("max_delay_hours"),
    )


# DuckDB statements of the quality jobs, used to check the Spark models.
CHECK_NOT_NULL_SQL = f"""
WITH sp AS ({STAGE_PRICES_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, * FROM sp WHERE {c} IS NULL" for c in TESTED_PRICE_COLUMNS
)}
"""

CHECK_UNIQUE_SQL = f"""
WITH ss AS ({STAGE_STATIONS_SQL})
SELECT station_code, count(*) AS occurrences FROM ss
WHERE station_code IS NOT NULL GROUP BY station_code HAVING count(*) > 1
"""

DUPLICATE_PRICE_ROWS_SQL = """
SELECT stationcode, fueltype, price, lastupdated, timezone('UTC', loaded_at) AS loaded_at,
       count(*) AS copies
FROM price_loads GROUP BY ALL HAVING count(*) > 1
"""

UNMATCHED_BRANDS_SQL = f"""
WITH e AS ({ENRICH_STATIONS_SQL})
SELECT brand, count(DISTINCT station_code) AS station_count FROM e
WHERE abr_match_confidence = '{UNMATCHED_CONFIDENCE}' GROUP BY brand
"""

UPDATE_COUNTS_SQL = f"""
WITH sp AS ({STAGE_PRICES_SQL}),
o AS (SELECT DISTINCT station_code, fuel_type, last_updated, price FROM sp
      WHERE price > 0 AND last_updated IS NOT NULL),
d AS (SELECT station_code, fuel_type, CAST(last_updated AS DATE) AS day, count(*) AS n FROM o GROUP BY ALL)
SELECT station_code, fuel_type, CAST(sum(n) AS BIGINT) AS observations, count(*) AS days_with_updates,
       max(n) AS max_per_day
FROM d GROUP BY station_code, fuel_type
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH sp AS ({STAGE_PRICES_SQL}),
v AS (SELECT *, CAST(last_updated AS DATE) AS price_date FROM sp WHERE price > 0 AND last_updated IS NOT NULL)
SELECT price_date, count(*) AS observations,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) > price_date + 2) AS late_observations,
       CAST(max(floor((epoch_us(loaded_at) - epoch_us(last_updated)) / 3600000000.0)) AS BIGINT)
         AS max_delay_hours
FROM v GROUP BY price_date
"""

_RAW_FLAGGED_SQL = f"""
ss AS ({STAGE_STATIONS_SQL}),
codes AS (SELECT DISTINCT station_code FROM ss WHERE station_code IS NOT NULL),
r AS (
  SELECT p.*, trim(stationcode, ' ') AS _code, trim(fueltype, ' ') AS _fuel,
         {wallclock_sql("lastupdated")} AS _ts,
         trim(stationcode, ' ') IN (SELECT station_code FROM codes) AS _known
  FROM price_loads p
)
"""

LOAD_QUALITY_BY_LOAD_SQL = f"""
WITH {_RAW_FLAGGED_SQL},
agg AS (
  SELECT timezone('UTC', loaded_at) AS loaded_at, count(*) AS rows,
         count(*) FILTER (WHERE price IS NULL) AS null_price,
         count(*) FILTER (WHERE price <= 0) AS non_positive_price,
         count(*) FILTER (WHERE _ts IS NULL) AS bad_timestamp,
         count(*) FILTER (WHERE _code IS NULL OR NOT _known) AS unknown_station,
         count(*) FILTER (WHERE _fuel IS NULL OR _fuel NOT IN (SELECT fueltype_code FROM fuel_codes))
           AS unmapped_fuel,
         count(*) FILTER (WHERE _ts < timezone('UTC', loaded_at) - INTERVAL 1 DAY) AS late_rows
  FROM r GROUP BY 1
),
rep AS (
  SELECT loaded_at, CAST(sum(n - 1) AS BIGINT) AS exact_repeats FROM (
    SELECT timezone('UTC', loaded_at) AS loaded_at, count(*) AS n FROM price_loads
    GROUP BY stationcode, fueltype, price, lastupdated, loaded_at
  ) GROUP BY loaded_at
)
SELECT agg.*, rep.exact_repeats FROM agg JOIN rep USING (loaded_at)
"""

PRICE_REJECTS_SQL = f"""
WITH {_RAW_FLAGGED_SQL}
SELECT * FROM (
  SELECT stationcode, fueltype, price, lastupdated, timezone('UTC', loaded_at) AS loaded_at,
         CASE WHEN price IS NULL OR price <= 0 THEN 'bad_price'
              WHEN _ts IS NULL THEN 'bad_timestamp'
              WHEN _code IS NULL OR NOT _known THEN 'unknown_station' END AS reason
  FROM r
) WHERE reason IS NOT NULL
"""

BRAND_VARIANTS_SQL = f"""
WITH ss AS ({STAGE_STATIONS_SQL}),
p AS (
  SELECT lower(brand) AS brand_normalized, brand, count(DISTINCT station_code) AS station_count
  FROM ss WHERE brand IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM p
WHERE brand_normalized IN (SELECT brand_normalized FROM p GROUP BY 1 HAVING count(*) > 1)
"""

STATION_GEO_ISSUES_SQL = f"""
WITH c AS (
  SELECT trim(stationid, ' ') AS station_id, trim(code, ' ') AS station_code,
         latitude AS latitude_text, longitude AS longitude_text,
         {decimal_sql("latitude", 10, 6)} AS lat, {decimal_sql("longitude", 10, 6)} AS lon
  FROM station_loads WHERE loaded_at = (SELECT max(loaded_at) FROM station_loads)
),
i AS (
  SELECT *, CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
                 WHEN lat = 0 OR lon = 0 THEN 'zero'
                 WHEN lat NOT BETWEEN {STATE_LATITUDE[0]} AND {STATE_LATITUDE[1]}
                   OR lon NOT BETWEEN {STATE_LONGITUDE[0]} AND {STATE_LONGITUDE[1]} THEN 'out_of_area'
            END AS issue
  FROM c
)
SELECT station_id, station_code, latitude_text, longitude_text, issue FROM i WHERE issue IS NOT NULL
"""

CHECK_RELATIONSHIPS_SQL = f"""
WITH {STAR_SQL}
SELECT 'station' AS relationship, price_key, station_key AS key_value FROM fact
WHERE station_key IS NOT NULL AND station_key NOT IN (SELECT station_key FROM ds WHERE station_key IS NOT NULL)
UNION ALL
SELECT 'fuel_type', price_key, fueltype_key FROM fact
WHERE fueltype_key IS NOT NULL AND fueltype_key NOT IN (SELECT fueltype_key FROM df WHERE fueltype_key IS NOT NULL)
UNION ALL
SELECT 'date', price_key, CAST(date_key AS VARCHAR) FROM fact
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dd WHERE date_key IS NOT NULL)
"""


def _data_tests_sql() -> str:
    from pricemart.plans import marts, reports
    from pricemart.plans.daily import DAILY_PRICES_SQL

    tables = {
        "fuel_codes": "SELECT * FROM fuel_codes",
        "brand_register": "SELECT * FROM brand_register",
        "stage_stations": STAGE_STATIONS_SQL,
        "stage_prices": STAGE_PRICES_SQL,
        "daily_prices": DAILY_PRICES_SQL,
        "enrich_stations": marts.ENRICH_STATIONS_SQL,
        "dim_station": marts.DIM_STATION_SQL,
        "dim_fuel_type": marts.DIM_FUEL_TYPE_SQL,
        "dim_date": marts.DIM_DATE_SQL,
        "fact_prices": marts.FACT_PRICES_SQL,
        "daily_summary": reports.DAILY_SUMMARY_SQL,
        "price_movement": reports.PRICE_MOVEMENT_SQL,
        "brand_coverage": reports.BRAND_COVERAGE_SQL,
        "cheapest_stations": reports.CHEAPEST_STATIONS_SQL,
    }
    parts = []
    for table, not_null, unique in NOT_NULL_AND_UNIQUE_RULES:
        for c in not_null:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM t_{table}"
            )
        for c in unique:
            parts.append(
                f"SELECT '{table}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM t_{table} "
                f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
            )
    for child, col, parent, field in RELATIONSHIP_RULES:
        parts.append(
            f"SELECT '{child}', '{col}', 'relationships', count(*) FROM t_{child} WHERE {col} IS NOT NULL "
            f"AND {col} NOT IN (SELECT {field} FROM t_{parent} WHERE {field} IS NOT NULL)"
        )
    ctes = ",\n".join(f"t_{name} AS ({sql})" for name, sql in tables.items())
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(parts)


# DuckDB statement of the 39 data-test failure counts over a full build.
RUN_DATA_TESTS_SQL = _data_tests_sql()
