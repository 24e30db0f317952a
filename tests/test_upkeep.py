"""The daily mart kept up to date load by load equals a full rebuild; the quotes are made up."""

import datetime as dt
from collections import Counter

import pytest

from fxrates.operators import marts
from fxrates.plans import jobs, runs, upkeep
from fxrates.schemas import RATES
from fxrates.sinks.tables import append_load
from fxrates.sinks.versions import latest


def _quotes(spark, target, first, days, step=1):
    rows = [(first + dt.timedelta(days=i * step), base, target, i + len(base) / 7) for i in range(days) for base in ("EUR", "USD")]
    return spark.createDataFrame(rows, RATES)


def _same(found, wh, spark):
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, marts.rates_moving_avg(wh.rates(spark)).collect()))


def test_updates_equal_a_rebuild_and_keep_untouched_months(spark, tmp_path):
    wh = jobs.Warehouse(str(tmp_path)).init(spark)
    path = f"{wh.marts}/exchange_rates_daily_by_month"
    old = _quotes(spark, "SEK", dt.date(2025, 1, 2), 40, 2).unionByName(_quotes(spark, "NOK", dt.date(2025, 1, 3), 30, 3))
    append_load(old, wh.append_root, "old")
    _same(upkeep.update_daily_mart(spark, wh), wh, spark)
    first = latest(spark, path)

    append_load(_quotes(spark, "SEK", dt.date(2025, 3, 5), 4).unionByName(_quotes(spark, "DKK", dt.date(2025, 3, 30), 3)), wh.append_root, "new")
    _same(upkeep.update_daily_mart(spark, wh), wh, spark)
    second = latest(spark, path)
    kept = set(first.folders) & set(second.folders)
    assert {f.rsplit("=", 1)[1] for f in kept} == {"2025-01-01", "2025-02-01"}

    assert upkeep.update_daily_mart(spark, wh).count() == wh.rates(spark).count() and latest(spark, path) == second
    append_load(_quotes(spark, "NOK", dt.date(2024, 12, 30), 1), wh.append_root, "earlier")
    append_load(old.limit(0), wh.append_root, "empty")
    _same(upkeep.update_daily_mart(spark, wh), wh, spark)


def test_an_update_that_breaks_off_is_made_up_for(spark, tmp_path, monkeypatch):
    wh = jobs.Warehouse(str(tmp_path)).init(spark)
    append_load(_quotes(spark, "SEK", dt.date(2025, 1, 2), 9), wh.append_root, "one")
    upkeep.update_daily_mart(spark, wh)
    append_load(_quotes(spark, "SEK", dt.date(2025, 1, 5), 2), wh.append_root, "two")

    def broken(*args):
        raise OSError("broken off")

    monkeypatch.setattr(upkeep, "add_to_table", broken)
    with pytest.raises(OSError, match="broken off"):
        upkeep.update_daily_mart(spark, wh)
    monkeypatch.undo()
    _same(upkeep.update_daily_mart(spark, wh), wh, spark)


def test_backfilled_mart_of_the_stored_tables(spark, data_dir):
    found = runs.incremental_moving_average(spark, data_dir)
    whole = marts.rates_moving_avg(runs.append_new_rates(spark, data_dir))
    assert found.columns == whole.columns and found.count() == whole.count()
    assert found.exceptAll(whole).isEmpty()
