"""Readers of the raw tables and lookups, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``root/name.parquet`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def latest_load(df: DataFrame, time_col: str = "loaded_at") -> DataFrame:
    """Rows of the newest load: those with the greatest ``time_col``.

    The greatest time is a scalar subquery, computed once and applied as a
    filter, so no join or shuffle is needed.
    """
    newest = df.select(F.max(time_col)).scalar()
    return df.where(F.col(time_col) == newest)


def load_as_of(df: DataFrame, moment, time_col: str = "loaded_at") -> DataFrame:
    """Rows of the newest load at or before ``moment`` (a timestamp literal or column)."""
    m = F.lit(moment) if not hasattr(moment, "alias") else moment
    seen = df.where(F.col(time_col) <= m)
    return latest_load(seen, time_col)
