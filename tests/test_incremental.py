"""Nightly runs: the one-pass replay equals night-by-night runs; history folds agree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pricemart.plans import history
from pricemart.plans.staging import stage_prices, stage_stations
from pricemart.sources.tables import read_table


def as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_history_one_load_at_a_time_equals_all_at_once(spark, data_dir, tmp_path):
    root = str(data_dir / "odd")
    loads = read_table(spark, root, "station_loads")
    bulk = history.station_history(loads)
    store = history.HistoryStore(spark, str(tmp_path / "history"))
    times = [r[0] for r in loads.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for t in times:
        store.apply(stage_stations(loads.where(F.col("loaded_at") == F.lit(t))), t)
    store.apply(stage_stations(loads.where(F.col("loaded_at") == F.lit(times[1]))), times[1])
    assert as_rows(bulk.select(*history.HISTORY_COLUMNS)) == as_rows(store.read())
    open_per_code = store.read().where("valid_to IS NULL").groupBy("station_code").count()
    assert open_per_code.where("count != 1").count() == 0
