"""Compare the change feed with every full price pull.

The feed is a chain of differences, so one lost reply leaves it wrong until
the price changes again. A full pull shows the truth at its own time. The feed
is read once: each entry counts from the first pull after its fetch on, and a
running maximum per station and fuel gives what the feed said at every pull.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.plans.staging import decimal_sql, valid_prices, wallclock_sql
from pricemart.sources.bronze import CHANGE_FEED, FULL_PULL
from pricemart.streaming.deltas import staged_entries

_KEY = ["station_code", "fuel_type"]


def pull_numbers(payloads: DataFrame) -> DataFrame:
    """Every fetch time with the number of the first full pull at or after it.

    ``is_pull`` tells the times of full pulls. There is one row per fetch, so
    one task numbers them.
    """
    fetches = payloads.where(F.col("endpoint").isin(FULL_PULL, CHANGE_FEED))
    times = fetches.groupBy("fetched_at").agg(F.max(F.col("endpoint") == FULL_PULL).alias("is_pull"))
    earlier = Window.orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("is_pull").cast("int")).over(earlier), F.lit(0))
    return times.select("fetched_at", "is_pull", (before + 1).cast("int").alias("pull"))


def _latest_by_pull(payloads: DataFrame, endpoint: str, numbers: DataFrame) -> DataFrame:
    """The latest valid entry per pull number, station code and fuel, as ``entry``."""
    entries = valid_prices(staged_entries(payloads.where(F.col("endpoint") == endpoint)))
    numbered = entries.join(numbers.select(F.col("fetched_at").alias("loaded_at"), "pull"), "loaded_at")
    return numbered.groupBy("pull", *_KEY).agg(F.max(F.struct("last_updated", "price")).alias("entry"))


def reconcile_feed_with_pulls(payloads: DataFrame) -> DataFrame:
    """Prices on which a full pull and the feed up to then disagree, with both sides.

    NULL codes and fuels are values of their own. Repeated files and entries
    change nothing, since only the latest entry of each side counts.
    """
    numbers = pull_numbers(payloads)
    pulls = numbers.where("is_pull").select("pull", "fetched_at")
    changes = _latest_by_pull(payloads, CHANGE_FEED, numbers)
    in_order = Window.partitionBy(*_KEY).orderBy("pull")
    last = pulls.select(F.max("pull")).scalar()
    state = changes.select(
        *_KEY,
        "pull",
        F.max("entry").over(in_order).alias("feed"),
        F.coalesce(F.lead("pull").over(in_order) - 1, last).alias("_until"),
    ).where(F.col("pull") <= F.col("_until"))
    feed = state.select(F.explode(F.sequence("pull", "_until")).alias("pull"), *_KEY, "feed")
    # Both sides meet by grouping, which also matches NULL keys.
    pulled = _latest_by_pull(payloads, FULL_PULL, numbers).withColumnRenamed("entry", "pulled")
    both = feed.unionByName(pulled, allowMissingColumns=True).groupBy("pull", *_KEY)
    sides = both.agg(F.max("pulled").alias("pulled"), F.max("feed").alias("feed"))
    there, here = F.col("pulled.last_updated"), F.col("feed.last_updated")
    status = (
        F.when(F.col("feed").isNull(), "missing_in_feed")
        .when(F.col("pulled").isNull(), "missing_in_pull")
        .when(here < there, "feed_behind")
        .when(here > there, "feed_ahead")
        .when(F.col("feed.price") != F.col("pulled.price"), "price_differs")
    )
    return sides.withColumn("status", status).where("status is not null").join(pulls, "pull").select(
        "fetched_at",
        *_KEY,
        "status",
        F.col("pulled.price").alias("pull_price"),
        there.alias("pull_last_updated"),
        F.col("feed.price").alias("feed_price"),
        here.alias("feed_last_updated"),
    )


# DuckDB statement of the same comparison: the feed is looked up anew for each pull.
RECONCILE_FEED_WITH_PULLS_SQL = f"""
WITH e AS (
  SELECT endpoint, timezone('UTC', fetched_at) AS fetched_at, unnest(prices) AS u FROM price_payloads
),
v AS (
  SELECT endpoint, fetched_at, trim(u.stationcode, ' ') AS station_code, trim(u.fueltype, ' ') AS fuel_type,
         {decimal_sql("u.price", 10, 2)} AS price, {wallclock_sql("u.lastupdated")} AS last_updated
  FROM e
),
pulls AS (SELECT DISTINCT timezone('UTC', fetched_at) AS pulled_at FROM price_payloads WHERE endpoint = 'prices'),
s AS (
  SELECT pulled_at, endpoint, station_code, fuel_type, price, last_updated,
         row_number() OVER (PARTITION BY pulled_at, endpoint, station_code, fuel_type
                            ORDER BY last_updated DESC, price DESC) AS rn
  FROM pulls JOIN v ON (endpoint = 'prices' AND fetched_at = pulled_at) OR (endpoint = 'prices/new' AND fetched_at <= pulled_at)
  WHERE price > 0 AND last_updated IS NOT NULL
),
p AS (SELECT * FROM s WHERE rn = 1 AND endpoint = 'prices'),
f AS (SELECT * FROM s WHERE rn = 1 AND endpoint = 'prices/new')
SELECT coalesce(p.pulled_at, f.pulled_at) AS fetched_at, coalesce(p.station_code, f.station_code) AS station_code,
       coalesce(p.fuel_type, f.fuel_type) AS fuel_type,
       CASE WHEN f.pulled_at IS NULL THEN 'missing_in_feed' WHEN p.pulled_at IS NULL THEN 'missing_in_pull'
            WHEN f.last_updated < p.last_updated THEN 'feed_behind'
            WHEN f.last_updated > p.last_updated THEN 'feed_ahead' ELSE 'price_differs' END AS status,
       p.price AS pull_price, p.last_updated AS pull_last_updated,
       f.price AS feed_price, f.last_updated AS feed_last_updated
FROM p FULL OUTER JOIN f ON p.pulled_at = f.pulled_at AND p.station_code IS NOT DISTINCT FROM f.station_code
     AND p.fuel_type IS NOT DISTINCT FROM f.fuel_type
WHERE p.pulled_at IS NULL OR f.pulled_at IS NULL OR p.last_updated <> f.last_updated OR p.price <> f.price
"""
