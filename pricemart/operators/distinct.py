"""Approximate distinct counts from one sketch per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's size: an error of about 1% for large
#: groups, and next to none while a group has fewer values than that size.
SKETCH_SIZE = 14


def distinct_counts(df: DataFrame, groups: Sequence[str], counts: dict[str, str]) -> DataFrame:
    """Per group of ``groups``, one double column per ``{output: column}`` in ``counts``.

    NULL values are not counted; NULL group keys form their own group.
    """
    sketches = [
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col).cast("string"), SKETCH_SIZE)).cast("double").alias(out)
        for out, col in counts.items()
    ]
    return df.groupBy(*groups).agg(*sketches)
