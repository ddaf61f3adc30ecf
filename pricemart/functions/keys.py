"""Surrogate keys and money conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL or empty key part before hashing; it must
# stay exactly this so keys match those of existing warehouses.
NULL_KEY_PART = "*dbt_surrogate_key_null*"

# Separator placed between key parts before hashing.
KEY_SEPARATOR = "-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-``.

    Each part is rendered as text (dates as ``yyyy-MM-dd``); NULL or empty
    parts become ``NULL_KEY_PART``. The key is deliberately not injective:
    NULL equals empty, and ``("a-b", "c")`` equals ``("a", "b-c")``.
    """
    parts = [
        F.coalesce(F.nullif(_col(c).cast("string"), F.lit("")), F.lit(NULL_KEY_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a decimal half away from zero (never banker's rounding)."""
    return F.round(_col(c), places)


def mean_half_up(c: Column | str, places: int) -> Column:
    """Mean of a decimal column, rounded half up once.

    ``avg`` rounds to a few digits of its own first, which can lift a mean
    just below a half over it. The exact sum over the count cannot.
    """
    exact = F.sum(_col(c)) / F.count(_col(c)).cast("decimal(20,0)")
    return F.round(exact, places).cast(f"decimal({10 + places},{places})")


def cents_to_dollars(c: Column | str, places: int = 3) -> Column:
    """Cents per litre to dollars per litre, rounded half up: decimal(12,3)."""
    return F.round(_col(c) / F.lit(100), places)


def surrogate_key_sql(*cols: str) -> str:
    """The same key as ``surrogate_key`` written as SQL text (for DuckDB checks)."""
    parts = ", ".join(
        f"coalesce(nullif(CAST({c} AS VARCHAR), ''), '{NULL_KEY_PART}')" for c in cols
    )
    return f"md5(concat_ws('{KEY_SEPARATOR}', {parts}))"
