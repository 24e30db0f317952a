"""Composed jobs: the daily load, the backfill, the mart refresh and rebuilds.

A :class:`Warehouse` names the locations one deployment writes to.  The fact
table may span several read locations (for example a snapshot plus the
append root); every load lists them afresh, so a rerun sees what the previous
run appended and inserts nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates.operators import marts, quality
from fxrates.operators.loading import (
    LOAD_KEY,
    accepted_daily_rows,
    accepted_range_rows,
    anti_join_existing,
    dedupe_incoming,
    distinct_batch_dates,
    distinct_existing_keys,
    keep_one_per_key,
)
from fxrates.operators.payloads import (
    enforce_schema,
    flatten_daily_raw,
    flatten_range_raw,
    invalid_rows,
    with_daily_reason,
    with_range_reason,
)
from fxrates.operators.requests import AS_OF, validate_date_range
from fxrates.schemas import DAILY_RESPONSES, RANGE_RESPONSES, RATE_COLUMNS, RATES
from fxrates.session import write_once
from fxrates.sinks import archive
from fxrates.sinks.tables import (
    append_load,
    append_unseen,
    new_load_id,
    quarantine_or_fail,
    read_load,
)
from fxrates.sinks.versions import read_version, replace_table
from fxrates.sources.tables import scan_rates_table

STAGING_VIEW = "stg_exchange_rates"


@dataclass
class Warehouse:
    """Where a deployment keeps its tables."""

    root: str
    base_tables: Sequence[str] = field(default_factory=tuple)

    @property
    def append_root(self) -> str:
        return f"{self.root}/exchange_rates"

    @property
    def table_paths(self) -> list[str]:
        return [*self.base_tables, self.append_root]

    @property
    def daily_archive(self) -> str:
        return f"{self.root}/raw/exchange_rates"

    @property
    def range_archive(self) -> str:
        return f"{self.root}/raw/backfill"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def marts(self) -> str:
        return f"{self.root}/marts"

    def init(self, spark: SparkSession) -> "Warehouse":
        """Create the append location with an empty, schema-carrying load."""
        append_load(spark.createDataFrame([], RATES), self.append_root, "init")
        return self

    def rates(self, spark: SparkSession, exclude_load: str | None = None) -> DataFrame:
        """The fact table as it is now (listed afresh), optionally without one load.

        Leaving out a load lets a replayed stream batch recompute exactly what
        its first attempt wrote.
        """
        base = scan_rates_table(spark, *self.base_tables) if self.base_tables else None
        appended = spark.read.schema(RATES).parquet(self.append_root)
        if exclude_load is not None:
            appended = appended.where(F.col("load_id") != exclude_load)
        appended = appended.select(*RATE_COLUMNS)
        return appended if base is None else base.unionByName(appended)

    def loads(self, spark: SparkSession, prefix: str) -> DataFrame:
        """Rows of all loads whose id starts with ``prefix``."""
        appended = spark.read.schema(RATES).parquet(self.append_root)
        return appended.where(F.col("load_id").startswith(prefix)).select(*RATE_COLUMNS)


def check_daily_responses(daily_responses: DataFrame, quarantine_path: str | None = None) -> None:
    """Fail on the first invalid daily response, or (with a path) write invalid ones there with their reason."""
    bad = invalid_rows(with_daily_reason(daily_responses), [*DAILY_RESPONSES.names, "reason"])
    quarantine_or_fail(bad, quarantine_path or "", quarantine_path is not None, "daily response")


def check_range_responses(range_responses: DataFrame, quarantine_path: str | None = None) -> None:
    """Fail on the first invalid range response, or (with a path) write invalid ones there with their reason."""
    bad = invalid_rows(with_range_reason(range_responses), [*RANGE_RESPONSES.names, "reason"])
    quarantine_or_fail(bad, quarantine_path or "", quarantine_path is not None, "range response")


def write_marts(rates: DataFrame, wh: Warehouse) -> None:
    """Rebuild both marts from ``rates``; each stays as it was until its new version is complete."""
    replace_table(marts.rates_moving_avg(rates), f"{wh.marts}/exchange_rates_daily")
    replace_table(marts.rates_by_currency(rates), f"{wh.marts}/exchange_rates_by_currency")


def refresh_marts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Publish the staging view, then rebuild both marts from it in full.

    Returns the daily mart as written.
    """
    write_marts(marts.publish_staging_view(spark, STAGING_VIEW, *wh.table_paths), wh)
    return read_version(spark, f"{wh.marts}/exchange_rates_daily").select(*marts.MOVING_AVG_COLUMNS)


def run_quality_checks(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The daily test step: write and return the rule violation counts."""
    replace_table(quality.data_quality_checks(wh.rates(spark)), f"{wh.marts}/data_quality_checks")
    return read_version(spark, f"{wh.marts}/data_quality_checks")


def tested_marts_job(spark: SparkSession, wh: Warehouse, fail: bool = True) -> DataFrame:
    """Rebuild the marts, test the stored rates and keep the failing records.

    The records are written before the run fails; with ``fail=False`` they are
    only returned.
    """
    refresh_marts(spark, wh)
    path = f"{wh.marts}/failing_records"
    replace_table(quality.failing_records(wh.rates(spark)), path)
    found = read_version(spark, path)
    if fail:
        first = found.select("check_name").take(1)
        if first:
            raise ValueError(f"data test {first[0][0]} found failing records; see {path}")
    return found


def daily_rates_job(
    spark: SparkSession,
    daily_responses: DataFrame,
    wh: Warehouse,
    key: Sequence[str] = LOAD_KEY,
    quarantine: bool = True,
) -> str:
    """Catch-up daily load; returns the load id of the inserted rows.

    Validates every archived response (invalid ones quarantined with their
    reason), archives valid payloads by run date and base, flattens them by
    run date, rejects null or non-numeric rates, keeps one incoming row per
    load key (lowest rate, then base), drops keys already stored and appends
    the rest in one write; then refreshes the marts and runs the checks.
    """
    load_id = load_daily_responses(spark, daily_responses, wh, "daily", key, quarantine)
    refresh_marts(spark, wh)
    run_quality_checks(spark, wh)
    return load_id


def load_daily_responses(
    spark: SparkSession,
    daily_responses: DataFrame,
    wh: Warehouse,
    prefix: str,
    key: Sequence[str] = LOAD_KEY,
    quarantine: bool = True,
) -> str:
    """Check, archive and append daily responses, unseen keys only; returns the load id.

    The load report gets a row with the counts of this load.
    """
    # The bodies feed the checks, the archive and the rows; decode them once.
    checked = with_daily_reason(daily_responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_daily_responses(checked, f"{wh.quarantine}/daily_responses" if quarantine else None)
        archive.archive_raw_daily(checked, wh.daily_archive)
        typed = enforce_schema(flatten_daily_raw(checked))
        quarantine_or_fail(
            typed.where(F.col("reason").isNotNull()), f"{wh.quarantine}/daily_rates", quarantine, "daily rate"
        )
        accepted = typed.where(F.col("reason").isNull()).select(*RATE_COLUMNS)
        return _append_unseen(spark, accepted, ("rate", "base_currency"), wh, prefix, key)
    finally:
        checked.unpersist()


def _append_unseen(
    spark: SparkSession, accepted: DataFrame, prefer: Sequence[str], wh: Warehouse, prefix: str, key: Sequence[str]
) -> str:
    """Append one row per unseen key and report rows built, stored keys met and rows inserted."""
    accepted = write_once(accepted, "accepted")
    rows_built = accepted.count()
    existing_keys = distinct_existing_keys(wh.rates(spark), distinct_batch_dates(accepted), key).count()
    incoming = dedupe_incoming(accepted, prefer, key)
    load_id = new_load_id(prefix)
    append_unseen(spark, wh.append_root, load_id, lambda: anti_join_existing(incoming, wh.rates(spark), key))
    report = spark.createDataFrame(
        [(load_id, rows_built, existing_keys, inserted_rows(spark, wh, load_id).count())],
        "load_id string, rows_built bigint, existing_keys bigint, rows_inserted bigint",
    )
    report.write.mode("append").parquet(f"{wh.marts}/load_reports")
    return load_id


def append_rates_job(
    spark: SparkSession, daily_responses: DataFrame, wh: Warehouse, quarantine: bool = False
) -> str:
    """Plain daily append with no duplicate check; fails on any rejected row
    unless ``quarantine`` is on, in which case rejects are written aside."""
    typed = enforce_schema(flatten_daily_raw(daily_responses))
    quarantine_or_fail(typed.where(F.col("reason").isNotNull()), f"{wh.quarantine}/daily_rates", quarantine, "daily rate")
    load_id = new_load_id("append")
    append_load(typed.where(F.col("reason").isNull()), wh.append_root, load_id)
    return load_id


def backfill_rates_job(
    spark: SparkSession,
    range_responses: DataFrame,
    requests: DataFrame,
    wh: Warehouse,
    as_of: dt.date = AS_OF,
    key: Sequence[str] = LOAD_KEY,
    quarantine: bool = True,
) -> str:
    """Idempotent backfill from the range archive; returns the load id.

    Does not rebuild the marts.  Writes a one-row load report (rows built,
    stored keys found on the batch's dates, rows inserted); the insert count
    is observed during the write itself.
    """
    checked_requests = validate_date_range(requests, as_of)
    quarantine_or_fail(
        checked_requests.where(F.col("reason").isNotNull()), f"{wh.quarantine}/backfill_requests", quarantine,
        "backfill request",
    )
    ok = checked_requests.where(F.col("reason").isNull()).select("request_id")
    responses = range_responses.join(ok, "request_id", "left_semi")

    # The bodies feed the checks, the archive and the rows; decode them once.
    checked = with_range_reason(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_range_responses(checked, f"{wh.quarantine}/range_responses" if quarantine else None)
        archive.archive_raw_range(checked, wh.range_archive)
        raw = flatten_range_raw(checked)
        rejected = enforce_schema(raw).where(F.col("reason").isNotNull())
        quarantine_or_fail(rejected, f"{wh.quarantine}/range_rates", quarantine, "range rate")
        accepted = raw.where(F.col("rate").isNotNull()).drop("_raw")
        return _append_unseen(spark, accepted, ("start_date", "rate", "base_currency"), wh, "backfill", key)
    finally:
        checked.unpersist()


def rebuild_rates_from_archive(
    spark: SparkSession,
    daily_responses: DataFrame,
    range_responses: DataFrame,
    requests: DataFrame,
    out_path: str,
    as_of: dt.date = AS_OF,
    key: Sequence[str] = LOAD_KEY,
) -> DataFrame:
    """Rebuild a fact table from the raw archive alone and write it in place.

    Daily rows are dated by run date, range rows by their date key; one row
    per load key is kept: earliest payload date (run date, or the chunk's
    start date), then lowest rate, then lowest base.
    """
    daily = accepted_daily_rows(daily_responses).select(*RATE_COLUMNS, F.col("date").alias("payload_date"))
    ranged = accepted_range_rows(range_responses, requests, as_of).select(
        *RATE_COLUMNS, F.col("start_date").alias("payload_date")
    )
    best = keep_one_per_key(daily.unionByName(ranged), key, ("payload_date", "rate", "base_currency"))
    replace_table(best.select(*RATE_COLUMNS), out_path)
    return read_version(spark, out_path, RATES)


def inserted_rows(spark: SparkSession, wh: Warehouse, load_id: str) -> DataFrame:
    return read_load(spark, wh.append_root, load_id)
