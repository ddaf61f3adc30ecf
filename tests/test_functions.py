"""Column functions: parsing of feed text, keys and geometry."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricemart.functions import parse_decimal, parse_wallclock


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_wallclock_accepts_day_first_24_hour_text_only(spark):
    got = one_col(
        spark,
        [
            "05/04/2026 02:30:00",
            "5/4/2026 2:30:0",
            " 05/04/2026 02:30:00 ",
            "2026-04-05T02:30:00",
            "05/04/2026 02:30:00 PM",
            "31/02/2026 12:00:00",
            "05/04/2026 24:00:00",
            "05/04/2026 12:30:60",
            "\t05/04/2026 02:30:00",
            "05/04/12026 02:30:00",
            "bad",
            "",
            None,
        ],
        parse_wallclock,
    )
    ts = dt.datetime(2026, 4, 5, 2, 30)
    assert got == [ts, ts, ts, None, None, None, None, None, None, None, None, None, None]


def test_wallclock_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        df = spark.createDataFrame([("04/10/2026 02:30:00",)], "s string")
        micros = df.select(F.unix_micros(parse_wallclock("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2026, 10, 4, 2, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_decimal_reads_plain_numbers_only(spark):
    got = one_col(
        spark,
        ["189.9", " 189.90", "189.905", "0", "-1.5", "1e3", "NaN", "n/a", "-", "", None, "99999999999"],
        lambda c: parse_decimal(c, 10, 2),
    )
    assert got == [
        Decimal("189.90"),
        Decimal("189.90"),
        Decimal("189.91"),
        Decimal("0.00"),
        Decimal("-1.50"),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]
