"""Change-feed streams: same result for any batching, duplicate files and restarts."""

from __future__ import annotations

import datetime as dt

from pricemart import schemas
from pricemart.plans import daily as daily_mod
from pricemart.plans import lookups
from pricemart.plans.staging import stage_stations
from pricemart.streaming import deltas
from tests import fixtures

# Made-up change-feed files: (file_id, fetched_at, entries). File 4 is a
# second delivery of file 2, file 5 arrives late with older observations.
FILES = [
    (1, dt.datetime(2026, 8, 7, 9, 0), [
        ("1001", "U91", "180.9", "07/08/2026 08:00:00"),
        (" 1002", "U91 ", "180.0", "07/08/2026 08:30:00"),
        ("1001", "U91", "n/a", "07/08/2026 08:45:00"),
    ]),
    (2, dt.datetime(2026, 8, 7, 19, 0), [
        ("1001", "U91", "179.9", "07/08/2026 18:00:00"),
        ("1001", "U91", "0", "07/08/2026 18:30:00"),
        ("1001", "U91", "179.9", "07/08/2026 18:00:00"),
        ("9999", "U91", "150.0", "07/08/2026 18:00:00"),
    ]),
    (3, dt.datetime(2026, 8, 9, 12, 0), [
        ("1005", "U91", "181.0", "09/08/2026 11:00:00"),
        ("1005", "U91", " 182.0", "09/08/2026 11:00:00"),
        ("1003", "E10", "NaN", "09/08/2026 11:00:00"),
        ("1003", "E10", "170.0", "31/02/2026 11:00:00"),
    ]),
    (4, dt.datetime(2026, 8, 9, 13, 0), [
        ("1001", "U91", "179.9", "07/08/2026 18:00:00"),
        ("1001", "U91", "0", "07/08/2026 18:30:00"),
        ("1001", "U91", "179.9", "07/08/2026 18:00:00"),
        ("9999", "U91", "150.0", "07/08/2026 18:00:00"),
    ]),
    (5, dt.datetime(2026, 8, 9, 14, 0), [
        ("1001", "U91", "178.0", "07/08/2026 12:00:00"),
        ("1002", "U91", "179.0", "07/08/2026 20:00:00"),
    ]),
]


def payload_rows(spark, files):
    data = [(fid, "prices/new", at, [list(e) for e in entries]) for fid, at, entries in files]
    return spark.createDataFrame(data, schemas.PRICE_PAYLOADS)


def land(spark, files, folder):
    # A reply holds only its prices; the rest is known from its folders.
    payload_rows(spark, files).write.mode("append").partitionBy("endpoint", "fetched_at", "file_id").json(str(folder))


def expected_daily(spark, stations):
    staged = deltas.staged_entries(payload_rows(spark, FILES))
    return daily_mod.daily_prices(staged, stations)


def as_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_equals_batch_for_any_batching_and_restart(spark, tmp_path):
    stations = stage_stations(fixtures.raw_stations(spark))
    cols = daily_mod.DAILY_COLUMNS
    want = as_set(expected_daily(spark, stations), cols)
    # One run over everything, two files per batch.
    land(spark, FILES, tmp_path / "a")
    got = deltas.ingest_price_deltas(
        spark, str(tmp_path / "a"), stations, str(tmp_path / "a_daily"), str(tmp_path / "a_ckpt"), files_per_batch=2
    )
    assert as_set(got, cols) == want
    # A stop after three files, then a restart that sees the rest.
    land(spark, FILES[:3], tmp_path / "b")
    deltas.ingest_price_deltas(
        spark, str(tmp_path / "b"), stations, str(tmp_path / "b_daily"), str(tmp_path / "b_ckpt"), files_per_batch=1
    )
    land(spark, FILES[3:], tmp_path / "b")
    got = deltas.ingest_price_deltas(
        spark, str(tmp_path / "b"), stations, str(tmp_path / "b_daily"), str(tmp_path / "b_ckpt"), files_per_batch=1
    )
    assert as_set(got, cols) == want
    # A late file with an older observation never replaces the newer price.
    prices = {(r.station_code, r.fuel_type): r.price for r in got.collect()}
    assert str(prices[("1001", "U91")]) == "179.90"
    assert str(prices[("1002", "U91")]) == "179.00"


def test_current_prices_changes_and_rejects(spark, tmp_path):
    stations = stage_stations(fixtures.raw_stations(spark))
    land(spark, FILES, tmp_path / "land")
    current = deltas.stream_current_prices(
        spark, str(tmp_path / "land"), str(tmp_path / "current"), str(tmp_path / "c1"), 2
    )
    staged = deltas.staged_entries(payload_rows(spark, FILES))
    want = as_set(lookups.current_prices(staged), lookups.CURRENT_COLUMNS)
    assert as_set(current, lookups.CURRENT_COLUMNS) == want

    changes = deltas.stream_price_changes(
        spark, str(tmp_path / "land"), str(tmp_path / "changes"), str(tmp_path / "c2"), 1
    )
    by_entry = {(r.stationcode, r.price, r.lastupdated): (r.first_file_id, r.files) for r in changes.collect()}
    assert by_entry[("1001", "179.9", "07/08/2026 18:00:00")] == (2, 2)
    assert by_entry[("1001", "180.9", "07/08/2026 08:00:00")] == (1, 1)
    assert changes.count() == len({e for _, _, es in FILES for e in es})

    rejects = deltas.stream_rejects(
        spark, str(tmp_path / "land"), stations, str(tmp_path / "rejects"), str(tmp_path / "c3"), 2
    )
    reasons = sorted((r.file_id, r.stationcode, r.price, r.reason) for r in rejects.collect())
    assert (1, "1001", "n/a", "bad_price") in reasons
    assert (2, "9999", "150.0", "unknown_station") in reasons
    assert (4, "9999", "150.0", "unknown_station") in reasons
    assert (3, "1003", "170.0", "bad_timestamp") in reasons
    assert sum(1 for r in reasons if r[3] == "bad_price") == 4


def test_entries_without_values_count_once_per_file(spark, tmp_path):
    # Made-up replies: one entry is missing, one has no field, one is odd text.
    odd = '{"stationcode": "1\\"\\\\\\u00e9", "fueltype": "{}", "price": " 1,0 ", "lastupdated": ""}'
    for file_id, prices in ((7, f"[null, {{}}, {odd}, {odd}]"), (3, f"[{odd}]")):
        folder = tmp_path / f"landing/endpoint=prices%2Fnew/fetched_at=2026-08-07 09%3A00%3A00/file_id={file_id}"
        folder.mkdir(parents=True)
        (folder / "reply.json").write_text(f'{{"prices": {prices}}}')
    changes = deltas.stream_price_changes(spark, str(tmp_path / "landing"), str(tmp_path / "t"), str(tmp_path / "c"))
    assert {tuple(r) for r in changes.collect()} == {
        (None, None, None, None, 7, 1),
        ('1"\\\u00e9', "{}", " 1,0 ", "", 3, 2),
    }


def test_empty_feed_gives_empty_tables(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, stream in (("current", deltas.stream_current_prices), ("changes", deltas.stream_price_changes)):
        found = stream(spark, str(tmp_path / "landing"), str(tmp_path / name), str(tmp_path / f"{name}_checkpoint"))
        assert found.columns and found.count() == 0


def test_state_and_listing_take_a_few_tasks_per_core(spark, tmp_path):
    settings = {name: spark.conf.get(name) for name in (deltas.SHUFFLE_PARTITIONS, deltas.LISTING_TASKS)}
    many = 4 * spark.sparkContext.defaultParallelism + 3
    land(spark, FILES, tmp_path / "land")
    spark.conf.set(deltas.SHUFFLE_PARTITIONS, many)
    try:
        deltas.stream_current_prices(spark, str(tmp_path / "land"), str(tmp_path / "t"), str(tmp_path / "c"))
        assert spark.conf.get(deltas.SHUFFLE_PARTITIONS) == str(many)
        assert spark.conf.get(deltas.LISTING_TASKS) == settings[deltas.LISTING_TASKS]
    finally:
        spark.conf.set(deltas.SHUFFLE_PARTITIONS, settings[deltas.SHUFFLE_PARTITIONS])
    parts = [p for p in (tmp_path / "c/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == many - 3
