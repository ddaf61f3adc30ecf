"""The change feed against full pulls, on made-up replies with every kind of disagreement."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricemart import schemas
from pricemart.plans.reconcile import reconcile_feed_with_pulls

FEED, PULL = "prices/new", "prices"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 8, 7, hour)


def entry(code, cents, hour, fuel="U91"):
    return [code, fuel, cents, f"07/08/2026 {hour:02d}:00:00"]


REPLIES = [
    (1, FEED, at(6), [entry("same", "180.0", 5), entry("behind", "170.0", 5), entry("differs", "150.0", 5), entry(None, "140", 5)]),
    (2, FEED, at(6), [entry("same", "180.0", 5)]),
    # A pull sees what was fetched at its own time; an invalid entry says nothing.
    (3, FEED, at(8), [entry("ahead", "165.0", 7), entry("gone", "160.0", 4), entry("new", "n/a", 7)]),
    (4, PULL, at(8), [entry(" same ", "180.00", 5), entry("behind", "171.0", 6), entry("differs", "151.0", 5)]),
    (5, PULL, at(8), [entry("ahead", "164.0", 6), entry("new", "155.0", 7), entry(None, "140.0", 5)]),
    # Fetched after the first pull, so only the second one meets it.
    (6, FEED, at(9), [entry("behind", "171.0", 6), entry("new", "155.0", 7)]),
    (7, PULL, at(10), [entry("same", "180.0", 5), entry("behind", "171.0", 6), entry("ahead", "165.0", 7), entry("new", "155.0", 7)]),
    (8, FEED, at(11), [entry("late", "1.0", 10)]),
]


def test_every_kind_of_disagreement(spark):
    found = reconcile_feed_with_pulls(spark.createDataFrame(REPLIES, schemas.PRICE_PAYLOADS)).collect()
    rows = {(r.fetched_at.hour, r.station_code): (r.status, r.pull_price, r.feed_price) for r in found}
    assert len(rows) == len(found)
    assert rows == {
        (8, "behind"): ("feed_behind", Decimal("171.00"), Decimal("170.00")),
        (8, "ahead"): ("feed_ahead", Decimal("164.00"), Decimal("165.00")),
        (8, "differs"): ("price_differs", Decimal("151.00"), Decimal("150.00")),
        (8, "new"): ("missing_in_feed", Decimal("155.00"), None),
        (8, "gone"): ("missing_in_pull", None, Decimal("160.00")),
        (10, "differs"): ("missing_in_pull", None, Decimal("150.00")),
        (10, "gone"): ("missing_in_pull", None, Decimal("160.00")),
        (10, None): ("missing_in_pull", None, Decimal("140.00")),
    }


def test_no_pull_no_rows(spark):
    feed_only = spark.createDataFrame([r for r in REPLIES if r[1] == FEED], schemas.PRICE_PAYLOADS)
    assert reconcile_feed_with_pulls(feed_only).collect() == []
    assert reconcile_feed_with_pulls(feed_only.limit(0)).collect() == []
