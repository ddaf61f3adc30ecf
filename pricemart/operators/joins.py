"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast on the strength of a row count alone.
DEFAULT_BROADCAST_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to hold at most ``max_rows``.

    The proof is a bounded count (``limit(max_rows + 1).count()``), which
    stops as soon as the bound is exceeded. A larger side is returned
    unhinted, and the join falls back to a shuffle join, which adaptive
    execution may still turn into a broadcast once it knows real sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
