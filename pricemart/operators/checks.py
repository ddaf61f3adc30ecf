"""Declarative data tests: not-null, unique and relationship rules.

Each check returns its violating rows (so they can be inspected or
quarantined); the ``count_*`` forms return one small row per rule so a
whole suite runs as a handful of aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_rows(df: DataFrame, columns: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """One row per input row and per tested column that is NULL in it.

    A single scan: each row carries the array of its NULL tested columns,
    which is exploded. Rows with no NULL tested column produce nothing.
    """
    nulls = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    return df.select(F.explode(nulls).alias(name_col), *df.columns)


def unique_violations(df: DataFrame, column: str, count_col: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` seen on more than one row, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def relationship_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field``."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def count_not_null_failures(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rule rows ``(table_name, column_name, rule, failures)`` for not-null tests.

    All columns of one table are counted in one aggregation pass.
    """
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failures"))
                for i, c in enumerate(columns)
            ]
        )
    ).alias("r")
    return counts.select(stacked).select(
        F.lit(table).alias("table_name"),
        F.col("r.column_name"),
        F.lit("not_null").alias("rule"),
        F.col("r.failures").cast("bigint").alias("failures"),
    )


def count_unique_failures(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rule row for a unique test: distinct non-NULL values seen twice or more."""
    return unique_violations(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("rule"),
        F.col("failures").cast("bigint"),
    )


def count_relationship_failures(
    child: DataFrame, table: str, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Rule row for a relationship test: child rows with no parent."""
    return relationship_rows(child.select(column), column, parent, field).agg(
        F.count(F.lit(1)).alias("failures")
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("relationships").alias("rule"),
        F.col("failures").cast("bigint"),
    )
