"""Latest row per key, as an aggregation rather than a window.

``row_number() over (partition by key order by t desc) = 1`` needs every
row of a key in one task, sorted; a key holding a third of the data would
then sit in one task. Taking ``max(struct(order..., values...))`` per key
gives the same row, but Spark aggregates it partially on the map side, so
each task ships at most one row per key into the shuffle however skewed
the keys are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct ``keys``: the row with the greatest ``order``.

    ``order`` columns are compared left to right (later columns break
    ties); ``values`` ride along and break any remaining tie by their own
    greatest value, so the result never depends on row order. NULL keys
    form their own groups. Rows whose first order column is NULL lose to
    any row with a value.
    """
    carried = [c for c in [*order, *values] if c not in keys]
    packed = F.max(F.struct(*[F.col(c) for c in carried])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in carried]
    )


# One more than the greatest price, in hundredths, that decimal(10,2) holds.
_PRICES = 10**10


def latest_price_per_key(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``latest_per_key`` of valid observations by ``last_updated``, then ``price``.

    Spark cannot update a structure in place, so it sorts all rows of a task to
    find the greatest one of each key. A number it can: with time and price as
    the digits of one, a task keeps an entry per key and sorts nothing. Every
    row must have a time and a positive price of type decimal(10,2).
    """
    hundredths = (F.col("price") * 100).cast("decimal(10,0)")
    digits = F.unix_micros("last_updated").cast("decimal(19,0)") * F.lit(_PRICES) + hundredths
    found = observations.groupBy(*keys).agg(F.max("last_updated").alias("last_updated"), F.max(digits).alias("_digits"))
    price = (F.pmod("_digits", F.lit(_PRICES)) / 100).cast("decimal(10,2)")
    return found.select(*keys, "last_updated", price.alias("price"))
