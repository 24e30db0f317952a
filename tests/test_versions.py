"""Table versions: failed rebuilds, racing loads and compaction, on made-up rows."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from fxrates.operators.loading import anti_join_existing
from fxrates.plans import jobs
from fxrates.schemas import BACKFILL_REQUESTS, DAILY_RESPONSES, RANGE_RESPONSES, RATES
from fxrates.sinks import current_rates, versions
from fxrates.sinks.tables import append_unseen

DAY = dt.date(2025, 3, 3)


def _rates(spark, *rows):
    return spark.createDataFrame([(DAY, "EUR", target, float(rate)) for target, rate in rows], RATES)


def _failing(df):
    return df.withColumn("rate", F.when(F.col("rate") > 0, F.raise_error(F.lit("broken off")).cast("double")))


def test_a_failed_rebuild_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "mart")
    versions.replace_table(_rates(spark, ("SEK", 1)), path)
    with pytest.raises(Exception, match="broken off"):
        versions.replace_table(_failing(_rates(spark, ("SEK", 2))), path)
    assert [r["rate"] for r in versions.read_version(spark, path).collect()] == [1.0]
    reader = versions.read_version(spark, path)
    versions.replace_table(_rates(spark, ("SEK", 3)), path)
    assert [r["rate"] for r in reader.collect()] == [1.0]
    assert [r["rate"] for r in versions.read_version(spark, path).collect()] == [3.0]


def test_failed_jobs_leave_marts_and_fact_table(spark, tmp_path, monkeypatch):
    wh = jobs.Warehouse(str(tmp_path / "wh")).init(spark)
    append_unseen(spark, wh.append_root, "one", lambda: _rates(spark, ("SEK", 1), ("NOK", 2)))
    assert jobs.refresh_marts(spark, wh).count() == 2
    daily = spark.createDataFrame([(DAY, "EUR", 200, json.dumps({"base": "EUR", "rates": {"SEK": 5}}), None)], DAILY_RESPONSES)
    others = spark.createDataFrame([], RANGE_RESPONSES), spark.createDataFrame([], BACKFILL_REQUESTS)
    out = str(tmp_path / "rebuilt")
    assert jobs.rebuild_rates_from_archive(spark, daily, *others, out).count() == 1
    whole = jobs.marts.rates_moving_avg, jobs.keep_one_per_key
    monkeypatch.setattr(jobs.marts, "rates_moving_avg", lambda rates: _failing(whole[0](rates)))
    monkeypatch.setattr(jobs, "keep_one_per_key", lambda *args: _failing(whole[1](*args)))
    with pytest.raises(Exception, match="broken off"):
        jobs.refresh_marts(spark, wh)
    with pytest.raises(Exception, match="broken off"):
        jobs.rebuild_rates_from_archive(spark, daily, *others, out)
    assert versions.read_version(spark, f"{wh.marts}/exchange_rates_daily").count() == 2
    assert versions.read_version(spark, out).count() == 1


def test_of_two_loads_that_looked_at_once_the_later_looks_again(spark, tmp_path):
    wh = jobs.Warehouse(str(tmp_path)).init(spark)
    incoming, looks = _rates(spark, ("SEK", 1), ("NOK", 1)), []

    def unseen():
        found = anti_join_existing(incoming, wh.rates(spark))
        looks.append(found.count())
        if len(looks) == 1:  # another load overtakes this one
            append_unseen(spark, wh.append_root, "fast", lambda: _rates(spark, ("SEK", 2)))
        return found

    append_unseen(spark, wh.append_root, "slow", unseen)
    assert looks == [2, 1]
    assert sorted((r["target_currency"], r["rate"]) for r in wh.rates(spark).collect()) == [("NOK", 1.0), ("SEK", 2.0)]


def test_a_load_that_broke_off_after_its_claim_is_shown_by_the_next(spark, tmp_path, monkeypatch):
    wh = jobs.Warehouse(str(tmp_path)).init(spark)
    monkeypatch.setattr("fxrates.sinks.tables.move_folder", lambda *args: None)
    append_unseen(spark, wh.append_root, "broken", lambda: _rates(spark, ("SEK", 1)))
    assert wh.rates(spark).count() == 0
    monkeypatch.undo()
    append_unseen(spark, wh.append_root, "next", lambda: anti_join_existing(_rates(spark, ("SEK", 2)), wh.rates(spark)))
    assert [r["rate"] for r in wh.rates(spark).collect()] == [1.0]


def _objects(spark, *rows):
    body = json.dumps({"base": "EUR", "rates": {}})
    return spark.createDataFrame([(DAY, base, 200, f"{body} ", dt.datetime(2025, 3, 4, hour)) for base, hour in rows], DAILY_RESPONSES)


def test_only_folders_of_this_process_are_removed(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "mart")
    versions.replace_table(_rates(spark, ("SEK", 1)), path)
    monkeypatch.setattr(versions, "_written", set())
    versions.replace_table(_rates(spark, ("SEK", 2)), path)
    left = versions.remove_superseded(spark, path)
    assert len(left) == 1 and len(glob.glob(f"{path}/data=*")) == 2


def test_current_rates_read_the_same_after_compaction(spark, tmp_path):
    path = str(tmp_path / "current")
    for day, rate, hour in ((3, 1.0, 5), (4, 3.0, 1), (4, 2.0, 1), (4, 2.0, 1), (2, 9.0, 9)):
        row = ("EUR", "SEK", dt.date(2025, 3, day), rate, dt.datetime(2025, 3, 9, hour))
        versions.add_to_table(spark.createDataFrame([row], current_rates.CURRENT_RATES), path)
    before = current_rates.read_current_rates(spark, path).collect()
    assert [r["n_removed"] for r in current_rates.compact_current_rates(spark, path).collect()] == [3]
    assert current_rates.read_current_rates(spark, path).collect() == before
    assert [r["n_removed"] for r in current_rates.compact_current_rates(spark, path).collect()] == [0]
    late = spark.createDataFrame([("EUR", "SEK", dt.date(2025, 3, 5), 7.0, None)], current_rates.CURRENT_RATES)
    current_rates.upsert_current_rates(late, path)
    assert [r["rate"] for r in current_rates.read_current_rates(spark, path).collect()] == [7.0]
