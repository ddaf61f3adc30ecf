"""Type 2 station history across station loads, and what it answers.

A version of a station code starts at the first load that lists it and at
every load whose tracked attributes differ from the code's previous
listing (NULL equal to NULL; a change to or from NULL counts). The
previous version closes at the load time of the next one. Codes missing
from a load stay open.

The history is computed as a set: each code's listings are reduced to one
tracked tuple per load, and a window over the code's loads (one row per
load, however large the loads are) finds the versions. Applying new loads
to an existing history seeds the window with the open versions, so
applying loads one at a time or all at once gives the same history.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricemart.functions import mean_half_up
from pricemart.operators.joins import checked_broadcast
from pricemart.plans.reports import STAR_SQL, avg3_sql, star
from pricemart.plans.staging import STAGE_ALL_STATION_LOADS_SQL, stage_stations

TRACKED = ["station_name", "brand", "address", "latitude", "longitude"]
HISTORY_COLUMNS = ["station_code", *TRACKED, "valid_from", "valid_to"]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DecimalType(10, 6)),
        T.StructField("longitude", T.DecimalType(10, 6)),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)


def listings_per_load(staged_loads: DataFrame) -> DataFrame:
    """One tracked tuple per non-NULL station code and load.

    A code listed with several different tuples in one load keeps the
    smallest, so the choice is repeatable (such codes have no defined
    history).
    """
    return (
        staged_loads.where(F.col("station_code").isNotNull())
        .groupBy("station_code", "loaded_at")
        .agg(F.min(F.struct(*[F.col(c) for c in TRACKED])).alias("_t"))
    )


def _same_tuple(a: str, b: str) -> F.Column:
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in TRACKED])


def apply_loads(history: DataFrame | None, staged_loads: DataFrame) -> DataFrame:
    """History after applying staged station loads later than any applied one.

    ``history`` is the current history (or None for none); ``staged_loads``
    holds staged rows of one or more loads, keyed by ``loaded_at``.
    """
    new = listings_per_load(staged_loads).withColumn("_existing", F.lit(False))
    if history is not None:
        open_versions = history.where(F.col("valid_to").isNull()).select(
            "station_code",
            F.col("valid_from").alias("loaded_at"),
            F.struct(*[F.col(c) for c in TRACKED]).alias("_t"),
            F.lit(True).alias("_existing"),
        )
        closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
        rows = open_versions.unionByName(new)
    else:
        closed = None
        rows = new
    w = Window.partitionBy("station_code").orderBy("loaded_at")
    marked = rows.withColumn("_prev", F.lag("_t").over(w))
    starts = marked.where(F.col("_prev").isNull() | ~_same_tuple("_t", "_prev"))
    versions = starts.select(
        "station_code",
        *[F.col(f"_t.{c}").alias(c) for c in TRACKED],
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
    )
    return versions if closed is None else closed.unionByName(versions)


def station_history(station_loads: DataFrame) -> DataFrame:
    """The whole history from every load in ``station_loads`` (raw rows)."""
    return apply_loads(None, stage_stations(station_loads))


def history_as_of(history: DataFrame, moment) -> DataFrame:
    """Each code's version in force at ``moment``: valid_from <= t < valid_to."""
    t = F.lit(moment) if not isinstance(moment, F.Column) else moment
    in_force = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.where(in_force).select("station_code", *TRACKED, "valid_from")


class HistoryStore:
    """Versions of the station history, each written to a new folder.

    ``root/versions/<n>`` holds the history after version n, and
    ``root/manifest`` one row per version with the last load time it
    covers. Applying a load that is not newer than the last applied one
    changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/manifest")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def latest(self) -> tuple[int, object] | None:
        """(version, last applied load time) of the newest version, if any."""
        m = self._manifest()
        if m is None:
            return None
        row = m.orderBy(F.col("version").desc()).limit(1).collect()
        return (row[0]["version"], row[0]["applied_upto"]) if row else None

    def read(self) -> DataFrame:
        latest = self.latest()
        if latest is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.root}/versions/{latest[0]}")

    def apply(self, staged_load: DataFrame, loaded_at) -> DataFrame:
        """Apply staged loads up to ``loaded_at``, all later than any applied one, as a new version."""
        latest = self.latest()
        if latest is not None and latest[1] is not None and loaded_at <= latest[1]:
            return self.read()
        history = None if latest is None else self.read()
        version = 1 if latest is None else latest[0] + 1
        out = apply_loads(history, staged_load)
        path = f"{self.root}/versions/{version}"
        out.select(*HISTORY_COLUMNS).write.mode("errorifexists").parquet(path)
        manifest = self.spark.createDataFrame(
            [(version, loaded_at, uuid.uuid4().hex)], "version int, applied_upto timestamp, run string"
        )
        manifest.write.mode("append").parquet(f"{self.root}/manifest")
        return self.read()


def load_changes(station_loads: DataFrame) -> DataFrame:
    """Codes added, removed or changed between each load and the previous one."""
    per_load = listings_per_load(stage_stations(station_loads))
    loads = station_loads.select("loaded_at").distinct()
    # One row per load: a global window over this tiny table is cheap.
    seq = loads.select("loaded_at", F.lag("loaded_at").over(Window.orderBy("loaded_at")).alias("_prev_load"))
    seq = checked_broadcast(seq)
    cur = per_load.join(seq.where(F.col("_prev_load").isNotNull()), "loaded_at").select(
        "station_code", "loaded_at", "_t"
    )
    prev = per_load.join(
        seq.select(F.col("_prev_load").alias("_p"), F.col("loaded_at").alias("_next")),
        per_load["loaded_at"] == F.col("_p"),
    ).select("station_code", F.col("_next").alias("loaded_at"), F.col("_t").alias("_t_prev"))
    both = cur.join(prev, ["station_code", "loaded_at"], "full_outer")
    change = (
        F.when(F.col("_t_prev").isNull(), F.lit("added"))
        .when(F.col("_t").isNull(), F.lit("removed"))
        .when(~_same_tuple("_t", "_t_prev"), F.lit("changed"))
    )
    return both.withColumn("change_type", change).where(F.col("change_type").isNotNull()).select(
        "loaded_at", "station_code", "change_type"
    )


def brand_at_price_date(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Fact rows with the brand their station carried at the end of the price date.

    A date before the code's first version takes that first version. Each
    code has few versions, so the equi-join on the code plus the interval
    test fans out by at most the number of versions.
    """
    w = Window.partitionBy("station_code").orderBy("valid_from")
    h = history.select(
        F.col("station_code").alias("_h_code"),
        F.when(F.row_number().over(w) == 1, F.lit(None)).otherwise(F.col("valid_from")).alias("_from"),
        F.col("valid_to").alias("_to"),
        F.col("brand"),
    )
    end_of_day = F.to_timestamp(F.date_add("price_date", 1)) - F.expr("INTERVAL 1 MICROSECOND")
    f = fact.withColumn("_instant", end_of_day)
    cond = (
        (F.col("station_code") == F.col("_h_code"))
        & (F.col("_from").isNull() | (F.col("_from") <= F.col("_instant")))
        & (F.col("_to").isNull() | (F.col("_to") > F.col("_instant")))
    )
    return f.join(h, cond).drop("_h_code", "_from", "_to", "_instant")


def point_in_time_daily_summary(
    fact: DataFrame, dates: DataFrame, fuels: DataFrame, history: DataFrame
) -> DataFrame:
    """Daily summary by the brand each station carried on the price date."""
    branded = brand_at_price_date(fact, history)
    joined = star(branded, dates, fuels, None, date_cols=(), fuel_cols=("fueltype_name",))
    return joined.groupBy("price_date", "fueltype_name", "brand").agg(
        F.count_distinct("station_code").alias("station_count"),
        mean_half_up("price_per_litre_aud", 3).alias("avg_price"),
        F.min("price_per_litre_aud").alias("lowest_price"),
        F.max("price_per_litre_aud").alias("highest_price"),
    )


# DuckDB statements of the history jobs, used to check the Spark models. A
# code listed with several tuples in one load keeps the smallest tuple, NULL
# first, as the model does.
_LISTINGS_SQL = f"""
s AS ({STAGE_ALL_STATION_LOADS_SQL}),
t AS (
  SELECT station_code, loaded_at,
         arg_min(struct_pack(station_name := station_name, brand := brand, address := address,
                             latitude := latitude, longitude := longitude),
                 (station_name IS NOT NULL, coalesce(station_name, ''), brand IS NOT NULL,
                  coalesce(brand, ''), address IS NOT NULL, coalesce(address, ''),
                  latitude IS NOT NULL, coalesce(latitude, 0), longitude IS NOT NULL,
                  coalesce(longitude, 0))) AS t
  FROM s WHERE station_code IS NOT NULL GROUP BY station_code, loaded_at
)
"""

SNAPSHOT_STATIONS_SQL = f"""
WITH {_LISTINGS_SQL},
m AS (SELECT *, lag(t) OVER (PARTITION BY station_code ORDER BY loaded_at) AS p FROM t),
v AS (SELECT * FROM m WHERE p IS NULL OR p IS DISTINCT FROM t)
SELECT station_code, t.station_name AS station_name, t.brand AS brand, t.address AS address,
       t.latitude AS latitude, t.longitude AS longitude, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY station_code ORDER BY loaded_at) AS valid_to
FROM v
"""

STATION_HISTORY_AS_OF_SQL = f"""
SELECT station_code, station_name, brand, address, latitude, longitude, valid_from
FROM ({SNAPSHOT_STATIONS_SQL})
WHERE valid_from <= TIMESTAMP '2026-04-20 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-04-20 00:00:00')
"""

STATION_LOAD_CHANGES_SQL = f"""
WITH {_LISTINGS_SQL},
loads AS (
  SELECT loaded_at, lag(loaded_at) OVER (ORDER BY loaded_at) AS prev
  FROM (SELECT DISTINCT timezone('UTC', loaded_at) AS loaded_at FROM station_loads)
),
cur AS (SELECT t.station_code, l.loaded_at, t.t FROM t JOIN loads l ON t.loaded_at = l.loaded_at
        WHERE l.prev IS NOT NULL),
prv AS (SELECT t.station_code, l.loaded_at, t.t FROM t JOIN loads l ON t.loaded_at = l.prev)
SELECT coalesce(c.loaded_at, p.loaded_at) AS loaded_at, coalesce(c.station_code, p.station_code) AS station_code,
       CASE WHEN p.station_code IS NULL THEN 'added' WHEN c.station_code IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type
FROM cur c FULL OUTER JOIN prv p ON c.station_code = p.station_code AND c.loaded_at = p.loaded_at
WHERE p.station_code IS NULL OR c.station_code IS NULL OR c.t IS DISTINCT FROM p.t
"""

POINT_IN_TIME_DAILY_SUMMARY_SQL = f"""
WITH {STAR_SQL},
h AS ({SNAPSHOT_STATIONS_SQL}),
hf AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY station_code ORDER BY valid_from) = 1 THEN NULL
                 ELSE valid_from END AS eff_from
  FROM h
),
j AS (
  SELECT f.*, hf.brand FROM fact f JOIN hf ON f.station_code = hf.station_code
   AND (hf.eff_from IS NULL
        OR hf.eff_from <= CAST(f.price_date AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)
   AND (hf.valid_to IS NULL
        OR hf.valid_to > CAST(f.price_date AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)
)
SELECT j.price_date, df.fueltype_name, j.brand, count(DISTINCT j.station_code) AS station_count,
       {avg3_sql("j.price_per_litre_aud")} AS avg_price, min(j.price_per_litre_aud) AS lowest_price,
       max(j.price_per_litre_aud) AS highest_price
FROM j JOIN dd ON j.date_key = dd.date_key JOIN df ON j.fueltype_key = df.fueltype_key
GROUP BY 1, 2, 3
"""
