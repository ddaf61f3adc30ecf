"""Forecasts of each station's price for the coming week.

Stations follow their fuel's market, which rises and falls in cycles of a few
weeks, each at its own usual distance. A forecast is therefore that distance
plus the market's level on the day of the forecast (its origin) plus the change
that the market made one cycle earlier. How long a cycle is, and whether there
is one at all, is learned per fuel from how well each length would have
forecast the market before.

Everything is a median: single bad prices move nothing. Nothing after an origin
takes part in its forecasts, so past weeks can be forecast as a test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days forecast from each origin.
HORIZON_DAYS = 7
# Days before an origin that it learns from.
HISTORY_DAYS = 180
# Days over which a station's usual distance from the market is taken.
MARGIN_DAYS = 14
# Shortest and longest cycle tried.
CYCLE_DAYS = (10, 60)
# Fewest past forecasts by which a cycle length can be judged.
MIN_TRIALS = 14
# Smallest price in dollars a litre, for stations that ask next to nothing.
LOWEST_PRICE = 0.001

_MARKET = ["origin_date", "_fuel"]


def _seen_from(panel: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Panel rows once per origin that may use them; origins are days before the latest date."""
    last = panel.select(F.max("price_date")).scalar()
    origin = F.explode(F.array(*[F.date_sub(last, days) for days in origins]))
    age = F.date_diff("origin_date", "price_date")
    # A text per fuel, NULL included, so that plain joins match NULL fuels too.
    fuel = F.coalesce(F.concat(F.lit("="), F.col("fuel_type")), F.lit(""))
    seen = panel.select(
        origin.alias("origin_date"), "station_code", "fuel_type", fuel.alias("_fuel"), "price_date", "price_per_litre_aud"
    )
    return seen.where(age.between(0, HISTORY_DAYS))


def market_levels(seen: DataFrame) -> DataFrame:
    """The market's ``level`` per origin, fuel and day: the median distance of prices from their station's median.

    Distances, not prices, so the level stays when dear stations come and go.
    Spark's exact median keeps counts of distinct values, whose number does not
    grow with that of stations.
    """
    usual = seen.groupBy(*_MARKET, "station_code").agg(F.median("price_per_litre_aud").alias("_usual"))
    distance = F.round(F.col("price_per_litre_aud") - F.col("_usual"), 4)
    return (
        seen.join(usual, [*_MARKET, "station_code"])
        .groupBy(*_MARKET, "price_date")
        .agg(F.median(distance).alias("level"))
    )


def market_changes(levels: DataFrame) -> DataFrame:
    """The market's expected ``change`` from each origin to each of the next days.

    For every cycle length, each past change is compared with the one a cycle
    before it. The length with the smallest mean error gives the expected
    change; length 0 stands for no change at all. Markets have one row a day.
    """
    by_day = Window.partitionBy(*_MARKET).orderBy(F.unix_date("price_date"))
    ahead = [
        F.struct(F.lit(n).alias("horizon"), (F.max("level").over(by_day.rangeBetween(n, n)) - F.col("level")).alias("change"))
        for n in range(1, HORIZON_DAYS + 1)
    ]
    changes = levels.withColumn("_ahead", F.array(*ahead)).select(*_MARKET, "price_date", F.inline("_ahead"))
    known = changes.where(F.col("change").isNotNull())
    cycles = known.select(*_MARKET, "horizon", "price_date", F.col("change").alias("_expected")).withColumn(
        "_cycle", F.explode(F.sequence(F.lit(CYCLE_DAYS[0]), F.lit(CYCLE_DAYS[1])))
    ).withColumn("price_date", F.date_add("price_date", F.col("_cycle")))
    none = changes.select(*_MARKET, "horizon", "price_date", F.lit(0.0).alias("_expected"), F.lit(0).alias("_cycle"))
    trials = cycles.unionByName(none).join(known, [*_MARKET, "horizon", "price_date"], "left")
    at_origin = F.col("price_date") == F.col("origin_date")
    judged = trials.groupBy(*_MARKET, "horizon", "_cycle").agg(
        F.round(F.avg(F.abs(F.col("change") - F.col("_expected"))), 6).alias("_error"),
        F.count("change").alias("_trials"),
        F.max(F.when(at_origin, F.col("_expected"))).alias("_next"),
    )
    usable = judged.where((F.col("_trials") >= MIN_TRIALS) & F.col("_next").isNotNull())
    return usable.groupBy(*_MARKET, "horizon").agg(F.min_by("_next", F.struct("_error", "_cycle")).alias("change"))


def forecast_prices(panel: DataFrame, origins: Sequence[int] = (0, HORIZON_DAYS)) -> DataFrame:
    """Forecast prices in dollars a litre for the ``HORIZON_DAYS`` days after each origin.

    ``panel`` holds the prices in force (see ``market.daily_price_panel``).
    ``origins`` are days before its latest date; an origin of a week ago gives
    forecasts that can be compared with what came. Every station code and fuel
    with a price in force on an origin gets a row per day. A market too young to
    be judged is expected to stay as it is.
    """
    seen = _seen_from(panel, origins)
    levels = market_levels(seen)
    recent = seen.where(F.date_diff("origin_date", "price_date") < MARGIN_DAYS)
    margins = (
        recent.join(levels, [*_MARKET, "price_date"])
        .groupBy(*_MARKET, "station_code", "fuel_type")
        .agg(
            F.median(F.col("price_per_litre_aud") - F.col("level")).alias("_margin"),
            F.max("price_date").alias("_last"),
        )
        .where(F.col("_last") == F.col("origin_date"))
    )
    now = levels.where(F.col("price_date") == F.col("origin_date")).select(*_MARKET, F.col("level").alias("_now"))
    days = margins.join(now, _MARKET).withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))))
    expected = F.col("_margin") + F.col("_now") + F.coalesce("change", F.lit(0.0))
    return days.join(market_changes(levels), [*_MARKET, "horizon"], "left").select(
        "origin_date",
        "station_code",
        "fuel_type",
        F.date_add("origin_date", F.col("horizon")).alias("price_date"),
        F.greatest(F.round(expected, 4), F.lit(LOWEST_PRICE)).alias("forecast_price"),
    )
