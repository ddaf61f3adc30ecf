"""Text cleaning and parsing of feed values."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
# Exponents, NaN, infinity and any other text are rejected.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Day-first 24-hour observation time: d/M/yyyy H:m:s, one or two digits
# for every part but the four-digit year.
WALLCLOCK = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs are kept)."""
    return F.trim(_col(c))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Read text as ``decimal(precision, scale)``, rounding half up.

    Surrounding spaces are ignored. NULL when the text is NULL, empty, not
    a plain decimal number or too large for the type.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "Z")


def parse_wallclock(c: Column | str) -> Column:
    """Parse ``d/M/yyyy H:m:s`` text into a wall-clock timestamp.

    Surrounding spaces are ignored; any other shape, an impossible date or
    an impossible time gives NULL. The stored instant, read in a UTC
    session, shows the text as received, whatever zone the session had
    when the plan was built: in a UTC session the text is parsed directly
    (the fast path), otherwise the fields are assembled in UTC, which also
    keeps times that do not exist in the session's zone.
    """
    t = trim_spaces(c)
    shape = t.rlike(WALLCLOCK)
    if _session_is_utc():
        return F.when(shape, F.try_to_timestamp(t, F.lit("d/M/yyyy H:m:s")))
    parts = F.split(t, "[/ :]")

    def part(i: int) -> Column:
        return parts.getItem(i).cast("int")

    seconds = part(5)
    return F.when(
        shape & (seconds < 60),
        F.try_make_timestamp(part(2), part(1), part(0), part(3), part(4), seconds, F.lit("UTC")),
    )
