"""Generic table operators used by the warehouse models."""

from pricemart.operators.checks import (
    count_not_null_failures,
    not_null_rows,
    relationship_rows,
    unique_violations,
)
from pricemart.operators.joins import checked_broadcast
from pricemart.operators.latest import latest_per_key
from pricemart.operators.publish import publish_table, publish_view

__all__ = [
    "checked_broadcast",
    "count_not_null_failures",
    "latest_per_key",
    "not_null_rows",
    "publish_table",
    "publish_view",
    "relationship_rows",
    "unique_violations",
]
