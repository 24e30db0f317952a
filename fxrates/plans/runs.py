"""Runners: each applies one job or report to the tables of a data folder.

Every runner takes ``(spark, data_dir)``, reads the stored tables it needs
from ``data_dir`` and returns a lazy DataFrame.  Runners that write (loads,
archives, marts, streams) write into a fresh folder under the session's
checkpoint root and return what they read back, so the stored inputs are never
modified and repeated runs give the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates.operators import (
    clusters,
    graph,
    history,
    loading,
    marts,
    monitoring,
    payloads,
    quality,
    requests,
    restatement,
    series,
    sketches,
)
from fxrates.plans import corrections, jobs, upkeep
from fxrates.schemas import RATE_COLUMNS
from fxrates.session import new_work_dir, write_once
from fxrates.sinks import archive, tables
from fxrates.sinks.current_rates import CURRENT_RATES, compact_current_rates, read_current_rates, upsert_current_rates
from fxrates.sinks.tables import append_load, append_unseen, new_load_id, write_quarantine
from fxrates.sinks.versions import add_to_table, read_version, remove_superseded, replace_table
from fxrates.sources import csv_upload
from fxrates.sources.tables import read_rates, read_table, table_path
from fxrates.streaming import loads, monitors


# -- marts and dashboard tiles ------------------------------------------------

def stage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging projection, published as a view that re-lists the table on every read."""
    return marts.publish_staging_view(spark, jobs.STAGING_VIEW, table_path(data_dir, "exchange_rates"))


def rates_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rates_moving_avg(read_rates(spark, data_dir))


def rates_moving_avg_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rates_moving_avg(read_rates(spark, data_dir), series=marts.PAIR_SERIES)


def sort_by_date_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sort_by_date_desc(marts.rates_moving_avg(read_rates(spark, data_dir)))


def rates_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sort_by_avg_rate_desc(marts.rates_by_currency(read_rates(spark, data_dir)))


def sort_by_avg_rate_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sort_by_avg_rate_desc(marts.rates_by_currency(read_rates(spark, data_dir)))


def rates_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rates_by_series(read_rates(spark, data_dir))


def currency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.currency_distribution(read_rates(spark, data_dir))


def rate_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rate_evolution(read_rates(spark, data_dir))


def rate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rate_candles(read_rates(spark, data_dir))


# -- series analytics ---------------------------------------------------------

def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_returns(read_rates(spark, data_dir))


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rate_spikes(read_rates(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_volatility(read_rates(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.year_over_year_change(read_rates(spark, data_dir))


def current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rates merged into a current-rates table, and that table read back."""
    path = f"{new_work_dir(spark, 'current-rates')}/current_rates"
    latest = series.current_rates(read_rates(spark, data_dir))
    upsert_current_rates(latest.withColumn("fetched_at", F.lit(None).cast("timestamp")), path)
    return read_current_rates(spark, path).drop("fetched_at")


def rate_history_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rate_history_percentile(read_rates(spark, data_dir))


def fill_forward_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.fill_forward_calendar(read_rates(spark, data_dir))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.stale_series(read_rates(spark, data_dir))


def currency_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.currency_divergence(read_rates(spark, data_dir))


def rate_forecast_ar1(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rate_forecast_ar1(read_rates(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.forecast_backtest(read_rates(spark, data_dir))


def currency_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.currency_return_correlation(read_rates(spark, data_dir))


def missing_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.missing_weekdays(read_rates(spark, data_dir))


# -- quality reports ----------------------------------------------------------

def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_checks(read_rates(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows_report(read_rates(spark, data_dir))


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_quotes(read_rates(spark, data_dir))


def weekend_relabels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weekend_relabels(read_rates(spark, data_dir))


def base_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.base_mix_report(read_rates(spark, data_dir))


def backfill_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.backfill_gap_ranges(read_rates(spark, data_dir))


def inverse_quote_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.inverse_quote_mismatch(read_rates(spark, data_dir))


def base_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.base_coverage_by_month(read_rates(spark, data_dir))


# -- payloads -------------------------------------------------------------------

def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_responses")


def _range(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "range_responses")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backfill_requests")


def validate_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.validate_payload(_daily(spark, data_dir))


def validate_range_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.validate_range_payload(_range(spark, data_dir))


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_payload(_daily(spark, data_dir))


def parse_range_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_range_payload(_range(spark, data_dir))


def flatten_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.flatten_daily(_daily(spark, data_dir))


def flatten_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.flatten_range(_range(spark, data_dir))


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.enforce_schema(payloads.flatten_daily_raw(_daily(spark, data_dir)))


# -- backfill requests and load steps -----------------------------------------

def validate_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_date_range(_requests(spark, data_dir))


def backfill_chunk_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.backfill_chunk_plan(_requests(spark, data_dir))


def backfill_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.backfill_overlap(_requests(spark, data_dir), read_rates(spark, data_dir))


def _accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.accepted_range_rows(_range(spark, data_dir), _requests(spark, data_dir))


def dedupe_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.dedupe_incoming(_accepted_range(spark, data_dir))


def distinct_batch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.distinct_batch_dates(_accepted_range(spark, data_dir))


def distinct_existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = write_once(loading.distinct_batch_dates(_accepted_range(spark, data_dir)), "batch-dates")
    return loading.distinct_existing_keys(read_rates(spark, data_dir), dates)


def filter_dates_in(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = write_once(loading.distinct_batch_dates(_accepted_range(spark, data_dir)), "batch-dates")
    return loading.filter_dates_in(read_rates(spark, data_dir), dates)


def anti_join_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    incoming = write_once(loading.daily_incoming(_daily(spark, data_dir)), "incoming")
    return loading.anti_join_existing(incoming, read_rates(spark, data_dir))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_report(_range(spark, data_dir), _requests(spark, data_dir), read_rates(spark, data_dir))


def backfill_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.backfill_revisions(
        _range(spark, data_dir), _requests(spark, data_dir), read_rates(spark, data_dir)
    )


# -- fetch monitoring -----------------------------------------------------------

def fetch_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.fetch_health_by_day(_daily(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.late_arrivals(_daily(spark, data_dir))


def rerun_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.rerun_conflicts(_daily(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.quarantine_summary(_daily(spark, data_dir), _range(spark, data_dir))


def reconcile_archive_vs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.reconcile_archive_vs_table(_daily(spark, data_dir), read_rates(spark, data_dir))


# -- jobs and sinks (write under a fresh work folder, return what they read back)

def _warehouse(spark: SparkSession, data_dir: str, label: str) -> jobs.Warehouse:
    return jobs.Warehouse(new_work_dir(spark, label), base_tables=[table_path(data_dir, "exchange_rates")]).init(spark)


def daily_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "daily-rates-job")
    load_id = jobs.daily_rates_job(spark, _daily(spark, data_dir), wh)
    return jobs.inserted_rows(spark, wh, load_id)


def backfill_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "backfill-rates-job")
    load_id = jobs.backfill_rates_job(spark, _range(spark, data_dir), _requests(spark, data_dir), wh)
    return jobs.inserted_rows(spark, wh, load_id)


def append_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain append, run in quarantine mode because the archive holds rejected rates."""
    wh = _warehouse(spark, data_dir, "append-rates")
    jobs.append_rates_job(spark, _daily(spark, data_dir), wh, quarantine=True)
    return wh.rates(spark)


def append_new_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "append-new-rates")
    incoming = write_once(loading.dedupe_incoming(_accepted_range(spark, data_dir)), "incoming")
    unseen = lambda: loading.anti_join_existing(incoming, wh.rates(spark))
    append_unseen(spark, wh.append_root, new_load_id("backfill"), unseen)
    return wh.rates(spark)


def incremental_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart after a backfill, with only what the backfill changed computed again."""
    wh = _warehouse(spark, data_dir, "incremental-moving-average")
    upkeep.update_daily_mart(spark, wh)
    incoming = write_once(loading.dedupe_incoming(_accepted_range(spark, data_dir)), "incoming")
    unseen = lambda: loading.anti_join_existing(incoming, wh.rates(spark))
    append_unseen(spark, wh.append_root, new_load_id("backfill"), unseen)
    return upkeep.update_daily_mart(spark, wh)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "refresh-marts")
    return jobs.refresh_marts(spark, wh)


def tested_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marts and data tests in report mode: failing records are returned and do not fail the run."""
    return jobs.tested_marts_job(spark, _warehouse(spark, data_dir, "tested-marts"), fail=False)


def rebuild_rates_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{new_work_dir(spark, 'rebuild')}/exchange_rates"
    return jobs.rebuild_rates_from_archive(
        spark, _daily(spark, data_dir), _range(spark, data_dir), _requests(spark, data_dir), out
    )


def layout_partition_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{new_work_dir(spark, 'layout')}/exchange_rates"
    tables.layout_partition_cluster(read_rates(spark, data_dir), out)
    return tables.read_layout(spark, out)


def archive_raw_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "archive-daily")
    archive.archive_raw_daily(_daily(spark, data_dir), f"{root}/raw")
    return archive.read_daily_archive(spark, f"{root}/raw")


def archive_raw_range(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "archive-range")
    archive.archive_raw_range(_range(spark, data_dir), f"{root}/raw")
    return archive.read_range_archive(spark, f"{root}/raw")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """An archive to which every valid response was added, after its compaction."""
    path = f"{new_work_dir(spark, 'archive-compaction')}/raw"
    add_to_table(archive.valid_daily_objects(_daily(spark, data_dir)), path, ["ds"])
    kept = archive.compact_daily_archive(spark, path)
    remove_superseded(spark, path)
    return kept


def current_rates_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A current-rates table to which every accepted daily rate was added, after its compaction."""
    path = f"{new_work_dir(spark, 'current-rates-compaction')}/current"
    rates = loading.accepted_daily_rows(_daily(spark, data_dir)).withColumnRenamed("date", "last_date")
    add_to_table(rates.select(*CURRENT_RATES.names), path)
    kept = compact_current_rates(spark, path)
    remove_superseded(spark, path)
    return kept


# -- manual CSV uploads -------------------------------------------------------------

def csv_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted upload lines to a work copy of the fact table; quarantine the others."""
    lines = read_table(spark, data_dir, "upload_lines")
    wh = _warehouse(spark, data_dir, "csv-load")
    load_id = new_load_id("csv")
    parsed_path = f"{new_work_dir(spark, 'csv-parsed')}/lines"
    csv_upload.parse_upload_lines(lines).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    rejects = parsed.where("reason is not null").select("upload_id", "line_no", "line", "reason")
    write_quarantine(rejects, f"{wh.quarantine}/upload_lines/load_id={load_id}")
    accepted = parsed.where("reason is null").select("upload_id", "line_no", *RATE_COLUMNS)
    append_load(accepted, wh.append_root, load_id)
    return accepted


def csv_upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_upload.csv_upload_rejects(read_table(spark, data_dir, "upload_lines"))


# -- streams (each run starts a fresh checkpoint and processes what is available) --

def _daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.stored_table_stream(spark, data_dir, "daily_responses")


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "incremental-ingest")
    return loads.incremental_ingest(
        spark, _daily_stream(spark, data_dir), wh, f"{wh.root}/_checkpoint", finish=True
    )


def range_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "range-incremental-ingest")
    stream = loads.stored_table_stream(spark, data_dir, "range_responses")
    return loads.range_incremental_ingest(
        spark, stream, _requests(spark, data_dir), wh, f"{wh.root}/_checkpoint", finish=True
    )


def stream_archive_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-archive")
    return loads.stream_archive_daily(spark, _daily_stream(spark, data_dir), f"{root}/raw", f"{root}/_checkpoint")


def stream_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-current-rates")
    return loads.stream_current_rates(spark, _daily_stream(spark, data_dir), f"{root}/current", f"{root}/_checkpoint")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-fetch-health")
    return monitors.stream_fetch_health(spark, _daily_stream(spark, data_dir), f"{root}/health", f"{root}/_checkpoint")


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-quarantine")
    return monitors.stream_quarantine_counts(
        spark, _daily_stream(spark, data_dir), f"{root}/quarantine", f"{root}/counts", f"{root}/_checkpoint"
    )


def stream_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-late-alerts")
    return monitors.stream_late_alerts(spark, _daily_stream(spark, data_dir), f"{root}/alerts", f"{root}/_checkpoint")


# -- graph analytics, sketches and clustering --------------------------------------

def currency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.currency_components(read_rates(spark, data_dir))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.conversion_paths(read_rates(spark, data_dir))


def arbitrage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.arbitrage_days(read_rates(spark, data_dir))


def consistent_currency_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.consistent_currency_values(read_rates(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.cross_rates(read_rates(spark, data_dir))


def triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.triangular_arbitrage(read_rates(spark, data_dir))


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_series(read_rates(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_return_quantiles(read_rates(spark, data_dir))


def approx_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_targets(read_rates(spark, data_dir))


def currency_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.currency_behaviour_clusters(read_rates(spark, data_dir))


# -- table access and publication ---------------------------------------------------

def scan_rates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table's four columns read with the declared schema."""
    return read_rates(spark, data_dir)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging projection published as a named view that re-lists the table on every read."""
    return marts.publish_staging_view(spark, jobs.STAGING_VIEW, table_path(data_dir, "exchange_rates"))


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The currency summary mart written as a table (replacing it whole) and read back in display order."""
    out = f"{new_work_dir(spark, 'summary-mart')}/exchange_rates_by_currency"
    replace_table(marts.rates_by_currency(read_rates(spark, data_dir)), out)
    return marts.sort_by_avg_rate_desc(read_version(spark, out).select(*marts.SUMMARY_COLUMNS))


# -- load log -------------------------------------------------------------------------

def _log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{data_dir}/load_runs.parquet"), spark.read.parquet(f"{data_dir}/load_rows.parquet")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every load of the log offered and inserted."""
    return history.load_history(*_log(spark, data_dir))


def rate_corrections_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which conflicting rates of a series-day were stored."""
    return history.rate_corrections_timeline(*_log(spark, data_dir))


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the data test after every load."""
    return restatement.quality_history(*_log(spark, data_dir))


def restated_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages of the report of 31 December 2025 that later loads have changed."""
    return restatement.restated_averages(*_log(spark, data_dir))


def corrected_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One right rate per series and day, built from all that was ever loaded."""
    wh = jobs.Warehouse(new_work_dir(spark, "corrected-rates"))
    return corrections.corrected_rates_job(spark, *_log(spark, data_dir), wh)


def withdraw_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changes in the fact table when all uploads are taken back."""
    loads, rows = _log(spark, data_dir)
    wh = jobs.Warehouse(new_work_dir(spark, "withdrawn-loads"))
    return corrections.withdraw_loads_job(spark, loads, rows, corrections.loads_of_kind(loads, "upload"), wh)
