"""Forecasts on made-up markets with a known cycle, and on the test tables."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal

from pricemart import jobs

DAY = dt.date(2026, 3, 1)
DAILY = "station_code string, fuel_type string, price_date date, price_per_litre_aud decimal(12,3)"


def sawtooth(n: int) -> int:
    """Thousandths of a dollar above the bottom of a cycle of 20 days."""
    return 10 * (n % 20)


def series(code: str, fuel: str | None, margin: int, days) -> list[tuple]:
    return [(code, fuel, DAY + dt.timedelta(days=n), Decimal(1700 + margin + sawtooth(n)).scaleb(-3)) for n in days]


def test_errors_are_at_most_half_of_those_of_unchanged_prices(spark, table_root):
    daily = {tuple(r)[:3]: float(r[3]) for r in jobs.daily_prices(spark, table_root).select(*[c.split()[0] for c in DAILY.split(", ")]).collect()}
    last = max(day for _, _, day in daily)
    origin = last - dt.timedelta(days=7)
    panel = jobs.daily_price_panel(spark, table_root).where(f"price_date = DATE'{origin}'").collect()
    held = {(r.station_code, r.fuel_type): float(r.price_per_litre_aud) for r in panel}
    tested = [r for r in jobs.forecast_prices(spark, table_root).collect() if r.origin_date == origin]
    assert len(tested) == 7 * len(held)
    pairs = [(r.forecast_price, held[r.station_code, r.fuel_type], daily[key]) for r in tested if (key := (r.station_code, r.fuel_type, r.price_date)) in daily]
    error = statistics.median(abs(guess - real) for guess, _, real in pairs)
    assert error <= statistics.median(abs(old - real) for _, old, real in pairs) / 2
