"""Corrections and audits of the load log, against SQL and on small made-up logs."""

import datetime as dt

import pytest

from fxrates.operators import restatement
from fxrates.plans import corrections, jobs, runs
from fxrates.sinks.versions import read_version
from tests.oracle import assert_matches_sql
from tests.test_history_conversion import AT, DAY, ROWS, RUNS, tables

QUERIES = {
    "quality_history": restatement.QUALITY_HISTORY_SQL,
    "restated_averages": restatement.RESTATED_AVERAGES_SQL,
    "corrected_rates_job": restatement.CORRECTED_RATES_SQL,
    "withdraw_loads_job": restatement.WITHDRAWN_UPLOADS_SQL,
}


@pytest.mark.parametrize("name", QUERIES)
def test_results_equal_sql(spark, data_dir, name):
    assert_matches_sql(getattr(runs, name)(spark, data_dir), data_dir, QUERIES[name])


def test_loads_withdrawn_one_by_one_or_again(spark, tmp_path):
    loads, rows = tables(spark)
    every = {}
    for name, steps in (("once", [(3, 1)]), ("in turn", [(3,), (1,), (1, 3)])):
        wh = jobs.Warehouse(str(tmp_path / name))
        for ids in steps:
            withdrawn = spark.createDataFrame([(i,) for i in ids], "load_id long")
            last = corrections.withdraw_loads_job(spark, loads, rows, withdrawn, wh).collect()
        every[name] = sorted(map(tuple, read_version(spark, f"{wh.root}/logged_rates").collect()))
    assert every["once"] == every["in turn"] and last == []
    assert [r[:2] for r in every["once"]] == [(2, 1), (2, 2)]


def test_units_are_judged_by_the_median_and_faults_are_kept_aside(spark, tmp_path):
    loads = spark.createDataFrame([(1, "daily", AT), (2, "daily", AT)], RUNS)
    day = lambda n: DAY + dt.timedelta(n)
    given = [1.0, 1.2, 1100.0, 0.005, -1.0, float("nan"), float("inf"), None]
    rows = [(1, i + 1, day(i), "EUR", "USD", r) for i, r in enumerate(given)]
    rows += [(2, 1, DAY, "EUR", "USD", 1.1), (2, 2, None, "EUR", "USD", 1.0)]
    wh = jobs.Warehouse(str(tmp_path))
    found = corrections.corrected_rates_job(spark, loads, spark.createDataFrame(rows, ROWS), wh).collect()
    assert sorted(map(tuple, found)) == [(DAY, "EUR", "USD", 1.1, 2, 2, 2), (day(1), "EUR", "USD", 1.2, 1, 1, 1)]
    aside = spark.read.parquet(f"{wh.quarantine}/corrected_rates").collect()
    assert sorted((r["load_id"], r["row_no"], r["reason"]) for r in aside) == [
        (1, 3, "unit_error"), (1, 4, "unit_error"), (1, 5, "bad_rate"), (1, 6, "bad_rate"), (1, 7, "bad_rate"),
        (1, 8, "missing_value"), (2, 2, "missing_value")]
    assert read_version(spark, f"{wh.marts}/exchange_rates_daily").count() == 2
