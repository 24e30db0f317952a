"""Composed jobs: results, side effects and idempotent reruns."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fxrates.operators import marts
from fxrates.plans import jobs, runs
from fxrates.sinks import tables
from fxrates.sinks.versions import read_version
from fxrates.sources.tables import read_table, table_path
from tests import brute
from tests.oracle import assert_matches_sql, assert_same_rows


def _rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def _stored(data_dir):
    return [(r["date"], r["base_currency"], r["target_currency"], r["rate"]) for r in _rows(data_dir, "exchange_rates")]


def _warehouse(spark, data_dir):
    return jobs.Warehouse(tempfile.mkdtemp(prefix="fxrates-wh-"), base_tables=[table_path(data_dir, "exchange_rates")]).init(spark)


def test_daily_job_fails_on_rejects_without_quarantine(spark, data_dir):
    wh = _warehouse(spark, data_dir)
    with pytest.raises(ValueError):
        jobs.daily_rates_job(spark, read_table(spark, data_dir, "daily_responses"), wh, quarantine=False)
    assert wh.rates(spark).count() == len(_stored(data_dir))


def test_backfill_job_and_report(spark, data_dir):
    ranges, reqs, stored = _rows(data_dir, "range_responses"), _rows(data_dir, "backfill_requests"), _stored(data_dir)
    deduped = brute.dedupe_range(ranges, reqs)
    stored_keys = {(s[0], s[2]) for s in stored}
    expected = [r for r in deduped if (r[0], r[2]) not in stored_keys]
    wh = _warehouse(spark, data_dir)
    args = (read_table(spark, data_dir, "range_responses"), read_table(spark, data_dir, "backfill_requests"), wh)
    first = jobs.backfill_rates_job(spark, *args)
    assert_same_rows([tuple(r) for r in jobs.inserted_rows(spark, wh, first).collect()], expected, context="backfill")
    second = jobs.backfill_rates_job(spark, *args)
    assert jobs.inserted_rows(spark, wh, second).count() == 0
    report = spark.read.parquet(f"{wh.marts}/load_reports").where(F.col("load_id") == first).first()
    assert report["rows_inserted"] == len(expected)
    assert report["rows_built"] == len(brute.accepted_range(ranges, reqs))


def test_rebuild_from_archive(spark, data_dir):
    daily = [(r[0], r[1], r[2], r[3], r[0]) for r in brute.accepted_daily(_rows(data_dir, "daily_responses"))]
    ranged = [(r[0], r[1], r[2], r[3], r[4]) for r in
              brute.accepted_range(_rows(data_dir, "range_responses"), _rows(data_dir, "backfill_requests"))]
    best = brute.keep_min(daily + ranged, lambda r: (r[0], r[2]), lambda r: (r[4], r[3], r[1]))
    got = runs.rebuild_rates_from_archive(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], [r[:4] for r in best], context="rebuild")


def test_refresh_marts_and_view_sees_appends(spark, data_dir):
    wh = _warehouse(spark, data_dir)
    daily_mart = jobs.refresh_marts(spark, wh)
    assert_matches_sql(daily_mart, data_dir, marts.RATES_MOVING_AVG_SQL, context="refresh_marts")
    view = spark.table(jobs.STAGING_VIEW)
    before = view.count()
    extra = spark.createDataFrame([("2030-01-01", "EUR", "ZZZ", 1.5)], "date string, base_currency string, target_currency string, rate double")
    tables.append_load(extra.withColumn("date", F.to_date("date")), wh.append_root, "extra")
    assert spark.table(jobs.STAGING_VIEW).count() == before + 1


def test_layout_partition_cluster(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="fxrates-layout-"), "rates")
    tables.layout_partition_cluster(read_table(spark, data_dir, "exchange_rates"), out)
    back = tables.read_layout(spark, out)
    expected = [(*s, s[0].replace(day=1)) for s in _stored(data_dir)]
    assert_same_rows([tuple(r) for r in back.collect()], expected, context="layout")
    (folder,) = (name for name in os.listdir(out) if not name.startswith("_"))
    assert all(name.startswith("period=") for name in os.listdir(f"{out}/{folder}") if not name.startswith(("_", ".")))
    # inside each file rows run by currency, then date
    rows = back.withColumn("_f", F.input_file_name()).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["_f"], []).append((r["target_currency"], r["date"]))
    assert all(v == sorted(v) for v in by_file.values())
    plan = back.where(F.col("period") == F.lit(expected[0][4])).select("rate")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period" in plan


def test_response_checks_fail_or_quarantine(spark, data_dir):
    daily = read_table(spark, data_dir, "daily_responses")
    ranged = read_table(spark, data_dir, "range_responses")
    with pytest.raises(ValueError, match="daily response"):
        jobs.check_daily_responses(daily)
    root = tempfile.mkdtemp(prefix="fxrates-check-")
    jobs.check_daily_responses(daily, f"{root}/daily")
    jobs.check_range_responses(ranged, f"{root}/range")
    bad_daily = sum(brute.daily_reason(r["status"], r["body"]) is not None for r in _rows(data_dir, "daily_responses"))
    bad_range = sum(brute.range_reason(r["status"], r["body"]) is not None for r in _rows(data_dir, "range_responses"))
    assert spark.read.parquet(f"{root}/daily").count() == bad_daily
    if bad_range:
        assert spark.read.parquet(f"{root}/range").where("reason IS NOT NULL").count() == bad_range
    valid_only = daily.join(
        spark.read.parquet(f"{root}/daily").select("ds", "requested_base", "fetched_at"),
        ["ds", "requested_base", "fetched_at"], "left_anti")
    jobs.check_daily_responses(valid_only)
