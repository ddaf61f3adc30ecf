"""Reports over the star schema and the daily table.

Star joins hint a broadcast only for the fuel dimension, a lookup whose
size is checked with a cheap bounded count of its file. The date and
station dimensions are derived from the data; they are left to adaptive
execution, which broadcasts them when their measured size allows and
otherwise shuffles.

"Latest date" reports take the greatest date as a scalar subquery before
any join; the filter on it then reaches the scan of a date-partitioned
fact as a partition filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions import postcode_of, mean_half_up, round_half_up
from pricemart.operators.distinct import distinct_counts
from pricemart.operators.joins import checked_broadcast
from pricemart.plans.daily import DAILY_PRICES_SQL
from pricemart.plans.marts import DIM_DATE_SQL, DIM_FUEL_TYPE_SQL, DIM_STATION_SQL, FACT_PRICES_SQL
from pricemart.plans.staging import STAGE_STATIONS_SQL

# Upper bound on rows of a lookup broadcast by hint.
DIMENSION_BROADCAST_ROWS = 100_000


def _small(df: DataFrame) -> DataFrame:
    return checked_broadcast(df, DIMENSION_BROADCAST_ROWS)


def on_latest_date(df: DataFrame, date_col: str = "price_date") -> DataFrame:
    """Rows whose date equals the greatest date of ``df`` as a whole."""
    latest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == latest)


def star(
    fact: DataFrame,
    dates: DataFrame | None = None,
    fuels: DataFrame | None = None,
    stations: DataFrame | None = None,
    date_cols=("year_month",),
    fuel_cols=("fueltype_name", "product_category"),
    station_cols=("brand",),
) -> DataFrame:
    """Inner-join the fact to the given dimensions on their surrogate keys."""
    out = fact
    if dates is not None:
        out = out.join(dates.select("date_key", *date_cols), "date_key")
    if fuels is not None:
        out = out.join(_small(fuels.select("fueltype_key", *fuel_cols)), "fueltype_key")
    if stations is not None:
        out = out.join(stations.select("station_key", *station_cols), "station_key")
    return out


def _price_stats(price: str = "price_per_litre_aud") -> list:
    return [
        mean_half_up(price, 3).alias("avg_price"),
        F.min(price).alias("lowest_price"),
        F.max(price).alias("highest_price"),
    ]


def daily_summary(fact: DataFrame, dates: DataFrame, fuels: DataFrame, stations: DataFrame) -> DataFrame:
    """Station count and average, lowest and highest price per day, fuel and brand."""
    joined = star(fact, dates, fuels, stations)
    return joined.groupBy("price_date", "year_month", "fueltype_name", "product_category", "brand").agg(
        F.count_distinct("station_key").alias("station_count"), *_price_stats()
    )


def monthly_summary(fact: DataFrame, dates: DataFrame, fuels: DataFrame, stations: DataFrame) -> DataFrame:
    """Monthly station count, observed days and price range per fuel and brand."""
    joined = star(fact, dates, fuels, stations)
    return joined.groupBy("year_month", "fueltype_name", "product_category", "brand").agg(
        F.count_distinct("station_key").alias("station_count"),
        F.count_distinct("price_date").alias("days_observed"),
        *_price_stats(),
    )


def fuel_daily_average(fact: DataFrame, dates: DataFrame, fuels: DataFrame) -> DataFrame:
    """Rounded mean daily price per date and fuel name (no station join)."""
    joined = star(fact, dates, fuels, date_cols=(), fuel_cols=("fueltype_name",))
    return joined.groupBy("price_date", "fueltype_name").agg(
        mean_half_up("price_per_litre_aud", 3).alias("avg_price")
    )


def price_movement(fact: DataFrame, dates: DataFrame, fuels: DataFrame) -> DataFrame:
    """Change of each fuel name's rounded daily average since its previous observed date.

    The window runs after aggregation, so each fuel name's partition holds
    one row per observed day, however large the fact is.
    """
    daily = fuel_daily_average(fact, dates, fuels)
    w = Window.partitionBy("fueltype_name").orderBy("price_date")
    prev = F.lag("avg_price").over(w)
    with_prev = daily.withColumn("prev_avg_price", prev)
    change = F.col("avg_price") - F.col("prev_avg_price")
    return with_prev.select(
        "price_date",
        "fueltype_name",
        "avg_price",
        "prev_avg_price",
        round_half_up(change, 3).cast("decimal(15,3)").alias("price_movement"),
        round_half_up(change / F.nullif(F.col("prev_avg_price"), F.lit(0)) * 100, 2)
        .cast("decimal(21,2)")
        .alias("price_movement_pct"),
    )


def brand_coverage(fact: DataFrame, fuels: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations, fuels offered and mean price per brand on the fact's latest date."""
    joined = star(on_latest_date(fact), None, fuels, stations, fuel_cols=())
    return joined.groupBy("brand").agg(
        F.count_distinct("station_key").alias("station_count"),
        F.count_distinct("fueltype_key").alias("fuel_types_offered"),
        mean_half_up("price_per_litre_aud", 3).alias("avg_price"),
    )


def approx_brand_coverage(fact: DataFrame, fuels: DataFrame, stations: DataFrame) -> DataFrame:
    """Brand coverage with distinct counts estimated from sketches."""
    joined = star(on_latest_date(fact), None, fuels, stations, fuel_cols=())
    counts = distinct_counts(
        joined, ["brand"], {"approx_station_count": "station_key", "approx_fuel_types": "fueltype_key"}
    )
    avgs = joined.groupBy(F.col("brand").alias("_a_brand")).agg(
        mean_half_up("price_per_litre_aud", 3).alias("avg_price")
    )
    return counts.join(avgs, F.col("brand").eqNullSafe(F.col("_a_brand"))).select(
        "brand", "approx_station_count", "approx_fuel_types", "avg_price"
    )


def cheapest_stations(fact: DataFrame, dates: DataFrame, fuels: DataFrame, stations: DataFrame) -> DataFrame:
    """Lowest-priced stations per fuel name on the fact's latest date, ties kept.

    ``rank() = 1`` is planned as a window group limit, applied before and
    after the shuffle, so each task forwards only its cheapest rows per
    fuel name.
    """
    joined = star(
        on_latest_date(fact),
        dates,
        fuels,
        stations,
        date_cols=(),
        fuel_cols=("fueltype_name",),
        station_cols=("station_name", "brand", "address"),
    )
    w = Window.partitionBy("fueltype_name").orderBy("price_per_litre_aud")
    ranked = joined.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
    return ranked.select("fueltype_name", "station_name", "brand", "address", "price_per_litre_aud")


def weekday_price_profile(fact: DataFrame, dates: DataFrame, fuels: DataFrame) -> DataFrame:
    """Mean daily price per fuel name and weekday."""
    joined = star(fact, dates, fuels, date_cols=("day_name", "is_weekend"), fuel_cols=("fueltype_name",))
    return joined.groupBy("fueltype_name", "day_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("observations"),
        mean_half_up("price_per_litre_aud", 3).alias("avg_price"),
    ).select("fueltype_name", "day_name", "is_weekend", "observations", "avg_price")


def station_daily_series(daily: DataFrame) -> DataFrame:
    """Each station and fuel's daily price with the previous observed day's price.

    A series has at most one row per day, so its window partition stays
    small even for the busiest station.
    """
    w = Window.partitionBy("station_code", "fuel_type").orderBy("price_date")
    prev_date = F.lag("price_date").over(w)
    prev_price = F.lag("price_per_litre_aud").over(w)
    s = daily.select(
        "station_code",
        "fuel_type",
        "price_date",
        "price_per_litre_aud",
        prev_date.alias("prev_price_date"),
        prev_price.alias("prev_price"),
    )
    return s.select(
        "*",
        (F.col("price_per_litre_aud") - F.col("prev_price")).cast("decimal(13,3)").alias("change"),
        F.datediff("price_date", "prev_price_date").alias("days_since_prev"),
    )


def cheapest_by_postcode(daily: DataFrame, fuel_codes: DataFrame) -> DataFrame:
    """Cheapest stations per postcode and fuel name on the latest daily date, ties kept."""
    latest = on_latest_date(daily)
    fuels = _small(fuel_codes.select(F.col("fueltype_code").alias("fuel_type"), "fueltype_name"))
    rows = latest.join(fuels, "fuel_type").withColumn("postcode", postcode_of("address"))
    rows = rows.where(F.col("postcode").isNotNull())
    w = Window.partitionBy("postcode", "fueltype_name").orderBy("price_per_litre_aud")
    ranked = rows.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
    return ranked.select("postcode", "fueltype_name", "station_code", "station_name", "price_per_litre_aud")


def stale_stations(daily: DataFrame, staged_stations: DataFrame, max_days: int = 7) -> DataFrame:
    """Listed stations whose last daily price is over ``max_days`` before the latest date, or absent."""
    latest = daily.select(F.max("price_date")).scalar()
    last = daily.groupBy("station_code").agg(F.max("price_date").alias("last_price_date"))
    codes = staged_stations.where(F.col("station_code").isNotNull()).select("station_code").distinct()
    joined = codes.join(last, "station_code", "left").withColumn(
        "days_since", F.datediff(latest, F.col("last_price_date"))
    )
    return joined.where(F.col("last_price_date").isNull() | (F.col("days_since") > max_days)).select(
        "station_code", "last_price_date", "days_since"
    )


def approx_daily_station_counts(daily: DataFrame) -> DataFrame:
    """Distinct reporting stations per day and fuel code, estimated from one sketch per group."""
    return distinct_counts(daily, ["price_date", "fuel_type"], {"approx_station_count": "station_code"})


def fuel_price_quantiles(daily: DataFrame, fuel_codes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of daily prices per day and fuel name.

    ``percentile_approx`` returns observed values whose rank error is at
    most n / ``accuracy``.
    """
    fuels = _small(fuel_codes.select(F.col("fueltype_code").alias("fuel_type"), "fueltype_name"))
    joined = daily.join(fuels, "fuel_type")
    q = F.percentile_approx("price_per_litre_aud", [0.1, 0.5, 0.9], accuracy)
    agg = joined.groupBy("price_date", "fueltype_name").agg(
        F.count(F.lit(1)).alias("observations"), q.alias("_q")
    )
    return agg.select(
        "price_date",
        "fueltype_name",
        "observations",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p10", "p50", "p90"])],
    )


# DuckDB statements of the reports, used to check the Spark models. DuckDB
# averages decimals as doubles, so means are taken exactly in thousandths:
# round-half-up of s/n is (2s + n) // 2n for the non-negative sums here.
def avg3_sql(x: str) -> str:
    return (
        f"CAST((2 * sum(CAST({x} * 1000 AS BIGINT)) + count({x})) // (2 * count({x})) * 0.001 "
        "AS DECIMAL(13,3))"
    )


STAR_SQL = f"""
fact AS ({FACT_PRICES_SQL}),
dd AS ({DIM_DATE_SQL}),
df AS ({DIM_FUEL_TYPE_SQL}),
ds AS ({DIM_STATION_SQL})
"""

# The daily summary over fact, dimension and date tables named as in STAR_SQL.
STAR_SUMMARY_SQL = f"""
SELECT f.price_date, dd.year_month, df.fueltype_name, df.product_category, ds.brand,
       count(DISTINCT f.station_key) AS station_count, {avg3_sql("f.price_per_litre_aud")} AS avg_price,
       min(f.price_per_litre_aud) AS lowest_price, max(f.price_per_litre_aud) AS highest_price
FROM fact f JOIN dd ON f.date_key = dd.date_key JOIN df ON f.fueltype_key = df.fueltype_key
JOIN ds ON f.station_key = ds.station_key
GROUP BY 1, 2, 3, 4, 5
"""

DAILY_SUMMARY_SQL = f"WITH {STAR_SQL} {STAR_SUMMARY_SQL}"

PRICE_MOVEMENT_SQL = f"""
WITH {STAR_SQL},
d AS (
  SELECT f.price_date, df.fueltype_name, {avg3_sql("f.price_per_litre_aud")} AS avg_price
  FROM fact f JOIN dd ON f.date_key = dd.date_key JOIN df ON f.fueltype_key = df.fueltype_key
  GROUP BY 1, 2
),
m AS (
  SELECT *, lag(avg_price) OVER (PARTITION BY fueltype_name ORDER BY price_date) AS prev_avg_price FROM d
),
k AS (
  SELECT *, CAST((avg_price - prev_avg_price) * 1000 AS BIGINT) AS dn,
         CAST(prev_avg_price * 1000 AS BIGINT) AS pn FROM m
)
SELECT price_date, fueltype_name, avg_price, prev_avg_price,
       CAST(avg_price - prev_avg_price AS DECIMAL(15,3)) AS price_movement,
       CASE WHEN pn IS NULL OR pn = 0 THEN NULL
            ELSE CAST(sign(dn) * ((2 * abs(dn) * 10000 + abs(pn)) // (2 * abs(pn))) * sign(pn) * 0.01
                      AS DECIMAL(21,2)) END AS price_movement_pct
FROM k
"""

BRAND_COVERAGE_SQL = f"""
WITH {STAR_SQL}
SELECT ds.brand, count(DISTINCT f.station_key) AS station_count,
       count(DISTINCT f.fueltype_key) AS fuel_types_offered,
       {avg3_sql("f.price_per_litre_aud")} AS avg_price
FROM fact f JOIN ds ON f.station_key = ds.station_key JOIN df ON f.fueltype_key = df.fueltype_key
WHERE f.price_date = (SELECT max(price_date) FROM fact)
GROUP BY 1
"""

CHEAPEST_STATIONS_SQL = f"""
WITH {STAR_SQL},
j AS (
  SELECT df.fueltype_name, ds.station_name, ds.brand, ds.address, f.price_per_litre_aud
  FROM fact f JOIN df ON f.fueltype_key = df.fueltype_key JOIN ds ON f.station_key = ds.station_key
  JOIN dd ON f.date_key = dd.date_key
  WHERE f.price_date = (SELECT max(price_date) FROM fact)
)
SELECT * FROM j
WHERE price_per_litre_aud = (SELECT min(price_per_litre_aud) FROM j j2 WHERE j2.fueltype_name = j.fueltype_name)
"""

MONTHLY_SUMMARY_SQL = f"""
WITH {STAR_SQL}
SELECT dd.year_month, df.fueltype_name, df.product_category, ds.brand,
       count(DISTINCT f.station_key) AS station_count, count(DISTINCT f.price_date) AS days_observed,
       {avg3_sql("f.price_per_litre_aud")} AS avg_price,
       min(f.price_per_litre_aud) AS lowest_price, max(f.price_per_litre_aud) AS highest_price
FROM fact f JOIN dd ON f.date_key = dd.date_key JOIN df ON f.fueltype_key = df.fueltype_key
JOIN ds ON f.station_key = ds.station_key
GROUP BY 1, 2, 3, 4
"""

WEEKDAY_PRICE_PROFILE_SQL = f"""
WITH {STAR_SQL}
SELECT df.fueltype_name, dd.day_name, dd.is_weekend, count(*) AS observations,
       {avg3_sql("f.price_per_litre_aud")} AS avg_price
FROM fact f JOIN dd ON f.date_key = dd.date_key JOIN df ON f.fueltype_key = df.fueltype_key
GROUP BY 1, 2, 3
"""

STATION_DAILY_SERIES_SQL = f"""
WITH daily AS ({DAILY_PRICES_SQL}),
s AS (
  SELECT station_code, fuel_type, price_date, price_per_litre_aud,
         lag(price_date) OVER w AS prev_price_date, lag(price_per_litre_aud) OVER w AS prev_price
  FROM daily WINDOW w AS (PARTITION BY station_code, fuel_type ORDER BY price_date)
)
SELECT *, CAST(price_per_litre_aud - prev_price AS DECIMAL(13,3)) AS change,
       CAST(date_diff('day', prev_price_date, price_date) AS INTEGER) AS days_since_prev
FROM s
"""

CHEAPEST_BY_POSTCODE_SQL = f"""
WITH daily AS ({DAILY_PRICES_SQL}),
j AS (
  SELECT right(d.address, 4) AS postcode, f.fueltype_name, d.station_code, d.station_name,
         d.price_per_litre_aud
  FROM daily d JOIN fuel_codes f ON d.fuel_type = f.fueltype_code
  WHERE d.price_date = (SELECT max(price_date) FROM daily)
    AND regexp_matches(d.address, ' [0-9]{{4}}$')
)
SELECT * FROM j
WHERE price_per_litre_aud = (SELECT min(price_per_litre_aud) FROM j j2
                             WHERE j2.postcode = j.postcode AND j2.fueltype_name = j.fueltype_name)
"""

STALE_STATIONS_SQL = f"""
WITH daily AS ({DAILY_PRICES_SQL}),
ss AS ({STAGE_STATIONS_SQL}),
last AS (SELECT station_code, max(price_date) AS last_price_date FROM daily GROUP BY 1),
codes AS (SELECT DISTINCT station_code FROM ss WHERE station_code IS NOT NULL),
j AS (
  SELECT c.station_code, l.last_price_date,
         CAST(date_diff('day', l.last_price_date, (SELECT max(price_date) FROM daily)) AS INTEGER)
           AS days_since
  FROM codes c LEFT JOIN last l ON c.station_code = l.station_code
)
SELECT * FROM j WHERE last_price_date IS NULL OR days_since > 7
"""


def price_spread_by_postcode(daily: DataFrame, fuel_codes: DataFrame) -> DataFrame:
    """Per day, postcode and fuel name: stations, lowest and highest price and their spread.

    Shows where shopping around pays. Rows without a trailing postcode in
    the address, or with an unmapped fuel, are left out.
    """
    fuels = _small(fuel_codes.select(F.col("fueltype_code").alias("fuel_type"), "fueltype_name"))
    rows = daily.join(fuels, "fuel_type").withColumn("postcode", postcode_of("address"))
    agg = rows.where(F.col("postcode").isNotNull()).groupBy("price_date", "postcode", "fueltype_name").agg(
        F.count_distinct("station_code").alias("station_count"),
        F.min("price_per_litre_aud").alias("lowest_price"),
        F.max("price_per_litre_aud").alias("highest_price"),
    )
    return agg.withColumn("spread", (F.col("highest_price") - F.col("lowest_price")).cast("decimal(13,3)"))


def brand_price_index(fact: DataFrame, dates: DataFrame, fuels: DataFrame, stations: DataFrame) -> DataFrame:
    """Each brand's mean price relative to all stations' mean, per day and fuel name.

    ``price_index`` is 100 times the brand's mean over the mean of every
    joined row of that day and fuel, rounded half up to 2 places; below 100
    means the brand is cheaper than the market that day. Sums are kept in
    whole thousandths of a dollar, so the ratio is formed from exact
    integers; the market sums re-aggregate the brand sums, so the fact is
    scanned once.
    """
    joined = star(fact, dates, fuels, stations, date_cols=(), fuel_cols=("fueltype_name",))
    thousandths = (F.col("price_per_litre_aud") * 1000).cast("long")
    per_brand = joined.groupBy("price_date", "fueltype_name", "brand").agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum(thousandths).alias("_sum"),
    )
    market = per_brand.groupBy("price_date", "fueltype_name").agg(
        F.sum("_sum").alias("_msum"), F.sum("observations").alias("_mn")
    )
    both = per_brand.join(market, ["price_date", "fueltype_name"])
    exact = "decimal(20,0)"
    ratio = (F.col("_sum") * F.col("_mn") * 100).cast(exact) / (F.col("observations") * F.col("_msum")).cast(exact)
    return both.select(
        "price_date",
        "fueltype_name",
        "brand",
        "observations",
        round_half_up(F.col("_sum").cast(exact) / F.col("observations") / 1000, 3).cast("decimal(13,3)").alias("avg_price"),
        round_half_up(F.col("_msum").cast(exact) / F.col("_mn") / 1000, 3).cast("decimal(13,3)").alias("market_avg_price"),
        round_half_up(ratio, 2).cast("decimal(9,2)").alias("price_index"),
    )


PRICE_SPREAD_BY_POSTCODE_SQL = f"""
WITH daily AS ({DAILY_PRICES_SQL})
SELECT d.price_date, right(d.address, 4) AS postcode, f.fueltype_name,
       count(DISTINCT d.station_code) AS station_count, min(d.price_per_litre_aud) AS lowest_price,
       max(d.price_per_litre_aud) AS highest_price,
       CAST(max(d.price_per_litre_aud) - min(d.price_per_litre_aud) AS DECIMAL(13,3)) AS spread
FROM daily d JOIN fuel_codes f ON d.fuel_type = f.fueltype_code
WHERE regexp_matches(d.address, ' [0-9]{{4}}$')
GROUP BY 1, 2, 3
"""

BRAND_PRICE_INDEX_SQL = f"""
WITH {STAR_SQL},
b AS (
  SELECT f.price_date, df.fueltype_name, ds.brand, count(*) AS n,
         CAST(sum(CAST(f.price_per_litre_aud * 1000 AS BIGINT)) AS HUGEINT) AS s
  FROM fact f JOIN dd ON f.date_key = dd.date_key JOIN df ON f.fueltype_key = df.fueltype_key
  JOIN ds ON f.station_key = ds.station_key
  GROUP BY 1, 2, 3
),
m AS (SELECT price_date, fueltype_name, sum(s) AS ms, sum(n) AS mn FROM b GROUP BY 1, 2)
SELECT b.price_date, b.fueltype_name, b.brand, b.n AS observations,
       CAST((2 * b.s + b.n) // (2 * b.n) * 0.001 AS DECIMAL(13,3)) AS avg_price,
       CAST((2 * m.ms + m.mn) // (2 * m.mn) * 0.001 AS DECIMAL(13,3)) AS market_avg_price,
       CAST((2 * 10000 * b.s * m.mn + b.n * m.ms) // (2 * b.n * m.ms) * 0.01 AS DECIMAL(9,2))
         AS price_index
FROM b JOIN m USING (price_date, fueltype_name)
"""
