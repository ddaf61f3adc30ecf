"""Known results on the hand-built feed."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest

from pricemart.plans import history, lookups, quality, reports
from pricemart.plans.warehouse import WarehouseModels
from tests import fixtures

D7, D9 = dt.date(2026, 8, 7), dt.date(2026, 8, 9)


def dec(x: str) -> Decimal:
    return Decimal(x)


@pytest.fixture(scope="module")
def models(spark):
    return WarehouseModels(
        raw_stations=fixtures.raw_stations(spark),
        raw_prices=fixtures.raw_prices(spark),
        fuel_codes=fixtures.fuel_codes(spark),
        brand_register=fixtures.brand_register(spark),
    )


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_daily_rows(models):
    got = rows(models.daily, "station_code", "fuel_type", "price_date", "price_per_litre_aud")
    assert got == sorted(
        [
            ("1001", "U91", D7, dec("1.799")),
            ("1002", "U91", D7, dec("1.800")),
            ("1003", "E10", D7, dec("1.700")),
            ("1001", "U91", D9, dec("1.759")),
            ("1002", "U91", D9, dec("1.759")),
            ("1003", "U91", D9, dec("1.859")),
            ("1005", "U91", D9, dec("1.820")),
            ("1005", "P98", D9, dec("2.059")),
            ("1004", "P98", D9, dec("1.999")),
            ("1001", "ZZZ", D9, dec("1.200")),
        ]
    )


def test_staged_coordinates_and_registry(models):
    bravo = models.staged_stations.where("station_code = '1002'").first()
    assert bravo.latitude == dec("-33.880001") and bravo.brand == "kite"
    delta = models.staged_stations.where("station_code = '1004'").first()
    assert delta.latitude is None
    enriched = {r.station_code: r for r in models.enriched.collect()}
    assert enriched["1002"].abr_match_confidence == "HIGH"
    assert enriched["1003"].abr_match_confidence == "UNMATCHED"
    assert enriched["1003"].abr_match_method == "NO_MATCH" and enriched["1003"].abn is None
    assert enriched["1004"].abr_match_confidence == "LOW" and enriched["1004"].abn == "00000000000"


def test_keys(models):
    from pricemart.functions import surrogate_key

    spark = models.raw_prices.sparkSession
    df = spark.createDataFrame([("1001", "U91", D9, None, "")], "c string, f string, d date, n string, e string")
    got = df.select(
        surrogate_key("c"), surrogate_key("f"), surrogate_key("c", "f", "d"), surrogate_key("n"), surrogate_key("e")
    ).first()
    assert got[0] == "b8c37e33defde51cf91e1e03e51657da"
    assert got[1] == "7940630468eb448067547c9ff53da88b"
    assert got[2] == "c1016f2b9da475aae87894b8863a9839"
    assert got[3] == got[4] == "a7ee79247249333f8f542cfdf8d64d5c"


def test_dim_date_has_gaps(models):
    got = rows(models.dim_date, "date_key", "month_name", "day_name", "is_weekend")
    assert got == [(20260807, "Aug", "Fri", False), (20260809, "Aug", "Sun", True)]


def test_daily_summary(models):
    got = rows(
        models.daily_summary(),
        "price_date", "fueltype_name", "brand", "station_count", "avg_price", "lowest_price", "highest_price",
    )
    assert got == sorted(
        [
            (D7, "Ethanol 10", "Indie", 1, dec("1.700"), dec("1.700"), dec("1.700")),
            (D7, "Unleaded 91", "Sandpiper", 1, dec("1.799"), dec("1.799"), dec("1.799")),
            (D7, "Unleaded 91", "kite", 1, dec("1.800"), dec("1.800"), dec("1.800")),
            (D9, "Premium 98", "Magpie Fuels", 1, dec("1.999"), dec("1.999"), dec("1.999")),
            (D9, "Premium 98", "Sandpiper", 1, dec("2.059"), dec("2.059"), dec("2.059")),
            (D9, "Unleaded 91", "Indie", 1, dec("1.859"), dec("1.859"), dec("1.859")),
            (D9, "Unleaded 91", "Sandpiper", 2, dec("1.790"), dec("1.759"), dec("1.820")),
            (D9, "Unleaded 91", "kite", 1, dec("1.759"), dec("1.759"), dec("1.759")),
        ]
    )


def test_price_movement(models):
    got = rows(
        models.price_movement(),
        "price_date", "fueltype_name", "avg_price", "prev_avg_price", "price_movement", "price_movement_pct",
    )
    assert got == sorted(
        [
            (D7, "Ethanol 10", dec("1.700"), None, None, None),
            (D7, "Unleaded 91", dec("1.800"), None, None, None),
            (D9, "Premium 98", dec("2.029"), None, None, None),
            (D9, "Unleaded 91", dec("1.799"), dec("1.800"), dec("-0.001"), dec("-0.06")),
        ]
    )


def test_brand_coverage(models):
    got = rows(models.brand_coverage(), "brand", "station_count", "fuel_types_offered", "avg_price")
    assert got == [
        ("Indie", 1, 1, dec("1.859")),
        ("Magpie Fuels", 1, 1, dec("1.999")),
        ("Sandpiper", 2, 2, dec("1.879")),
        ("kite", 1, 1, dec("1.759")),
    ]


def test_cheapest_stations_keep_ties(models):
    got = rows(models.cheapest_stations(), "fueltype_name", "station_name", "brand", "price_per_litre_aud")
    assert got == [
        ("Premium 98", "Delta", "Magpie Fuels", dec("1.999")),
        ("Unleaded 91", "Alpha", "Sandpiper", dec("1.759")),
        ("Unleaded 91", "Bravo", "kite", dec("1.759")),
    ]


def test_checks_find_the_planted_failures(models):
    tables = {
        "fuel_codes": models.fuel_codes,
        "brand_register": models.brand_register,
        "stage_stations": models.staged_stations,
        "stage_prices": models.staged_prices,
        "enrich_stations": models.enriched,
        "dim_station": models.dim_station,
        "dim_fuel_type": models.dim_fuel_type,
        "dim_date": models.dim_date,
        "fact_prices": models.fact,
        "daily_summary": models.daily_summary(),
        "price_movement": models.price_movement(),
        "brand_coverage": models.brand_coverage(),
        "cheapest_stations": models.cheapest_stations(),
    }
    result = quality.run_data_tests(tables).collect()
    assert len(result) == 39
    failing = sorted((r.table_name, r.column_name, r.rule, r.failures) for r in result if r.failures)
    assert failing == [
        ("fact_prices", "fueltype_key", "relationships", 1),
        ("stage_prices", "last_updated", "not_null", 1),
        ("stage_prices", "price", "not_null", 1),
    ]


def test_nearby_and_location(models):
    current = lookups.current_prices(models.staged_prices)
    near = lookups.nearby_prices(current, models.staged_stations, "U91", -33.8688, 151.2093, 5.0)
    assert [r.station_code for r in near.orderBy("position").collect()] == ["1001", "1002", "1005"]
    loc = lookups.location_prices(current, models.staged_stations, "U91", "2000")
    assert [r.station_code for r in loc.orderBy("position").collect()] == ["1001", "1002"]
    by_suburb = lookups.location_prices(current, models.staged_stations, "U91", "  glebe ")
    assert [r.station_code for r in by_suburb.collect()] == ["1005"]


def test_history_two_loads(spark, tmp_path):
    from pricemart.plans.staging import stage_stations

    first_time = dt.datetime(2026, 8, 9)
    second_time = dt.datetime(2026, 8, 12)
    changed = []
    for r in fixtures.STATIONS:
        if r[1].strip() == "1001":
            r = (r[0], r[1], "Wombat Express", *r[3:])
        if r[1] == "1004":
            r = (*r[:6], "-33.897", r[7])
        if r[1] == "1002":
            r = (r[0], r[1], r[2], "B99", *r[4:])
        if r[1] == "1006":
            continue
        changed.append(r)
    changed.append(("S7", "1007", "Avocet", "B6", "Golf", "7 Seventh St, BONDI NSW 2026", "-33.89", "151.27"))
    store = history.HistoryStore(spark, str(tmp_path / "history"))
    store.apply(stage_stations(fixtures.raw_stations(spark, loaded_at=first_time)), first_time)
    for _ in range(2):  # reapplying the second load changes nothing
        store.apply(stage_stations(fixtures.raw_stations(spark, changed, second_time)), second_time)
        h = store.read()
        assert h.count() == 9
        assert h.where("valid_to IS NULL").count() == 7
    bulk = history.apply_loads(
        None,
        stage_stations(
            fixtures.raw_stations(spark, loaded_at=first_time).unionByName(
                fixtures.raw_stations(spark, changed, second_time)
            )
        ),
    )
    assert rows(bulk, *history.HISTORY_COLUMNS) == rows(store.read(), *history.HISTORY_COLUMNS)
    as_of = history.history_as_of(store.read(), dt.datetime(2026, 8, 10))
    assert {r.station_code: r.brand for r in as_of.collect()}["1001"] == "Sandpiper"


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_reports_do_not_use_python_or_cartesian_products(models):
    for df in [models.daily_summary(), models.cheapest_stations(), models.brand_coverage(), models.price_movement()]:
        plan = plan_text(df)
        for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert bad not in plan
    assert "partial_max" in plan_text(models.daily)


def test_reports_module_exposes_all(models):
    assert reports.on_latest_date(models.fact).select("price_date").distinct().collect()[0][0] == D9
