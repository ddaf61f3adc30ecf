"""Publishing models as views or fully replaced tables, by layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazily evaluated model as a session view."""
    df.createOrReplaceTempView(name)
    return df


def table_path(root: str, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{root}/{layer}/{name}"


def publish_table(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Fully replace the Parquet table ``root/layer/name`` and return it read back.

    The returned DataFrame reads the written files, so later models start
    from the stored table instead of recomputing its lineage.
    """
    path = table_path(root, layer, name)
    if partition_by:
        # Rows of one partition meet before they are written, so it has few files.
        df.hint("rebalance", F.col(partition_by)).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    spark: SparkSession = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
