"""Monitoring of the fetch archive: health, lateness, reruns, quarantine, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.functions.dates import hours_since_day_start
from fxrates.operators.loading import daily_incoming
from fxrates.operators.payloads import (
    invalid_rows,
    parse_payload,
    valid_rows,
    validate_payload,
    with_daily_reason,
    with_range_reason,
)

def _valid() -> F.Column:
    return F.col("reason").isNull()


def _http() -> F.Column:
    return F.col("reason") == "http_error"


def _bad_body() -> F.Column:
    return F.col("reason").isNotNull() & (F.col("reason") != "http_error")


def fetch_health_by_day(daily_responses: DataFrame) -> DataFrame:
    """Per run date: attempts, valid responses, HTTP errors, bad bodies and bases."""
    checked = validate_payload(daily_responses)
    return checked.groupBy("ds").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(_valid()).alias("n_valid"),
        F.count_if(_http()).alias("n_http_error"),
        F.count_if(_bad_body()).alias("n_bad_body"),
        F.count_distinct("requested_base").alias("n_bases"),
        F.count_distinct(F.when(_valid(), F.col("requested_base"))).alias("n_bases_valid"),
    )


def late_arrivals(daily_responses: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Fetches archived more than ``max_delay_hours`` after midnight UTC of their run date."""
    lateness = hours_since_day_start("fetched_at", "ds")
    return daily_responses.select(
        "ds", "requested_base", "fetched_at", "status", lateness.alias("lateness_hours")
    ).where(F.col("lateness_hours") > max_delay_hours)


def rerun_conflicts(daily_responses: DataFrame) -> DataFrame:
    """(run date, base) pairs fetched validly more than once with differing payloads.

    A payload is compared by meaning: its base and its decoded rate map with
    entries in key order, not its text.
    """
    parsed = parse_payload(daily_responses)
    payload = F.to_json(F.struct(F.col("base"), F.array_sort(F.map_entries("rates")).alias("rates")))
    return (
        parsed.groupBy("ds", "requested_base")
        .agg(F.count(F.lit(1)).alias("n_valid"), F.count_distinct(payload).alias("n_payloads"))
        .where((F.col("n_valid") >= 2) & (F.col("n_payloads") > 1))
    )


def quarantine_summary(daily_responses: DataFrame, range_responses: DataFrame) -> DataFrame:
    """Invalid responses counted by path (daily or range) and reason."""
    daily = invalid_rows(with_daily_reason(daily_responses), ["reason"]).select(F.lit("daily").alias("source"), "reason")
    ranged = invalid_rows(with_range_reason(range_responses), ["reason"]).select(F.lit("range").alias("source"), "reason")
    return daily.unionByName(ranged).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def reconcile_archive_vs_table(daily_responses: DataFrame, rates: DataFrame) -> DataFrame:
    """Keys (date, base, target) over the archive's run dates found on one side
    only, or on both sides without a shared rate.

    Both sides are reduced to distinct (key, rate) rows, tagged and unioned, so
    a single aggregation decides each key without a join.
    """
    key = ["date", "base_currency", "target_currency"]
    valid_ds = valid_rows(with_daily_reason(daily_responses), ["ds"])
    bounds = valid_ds.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).first()
    archive = daily_incoming(daily_responses)
    if bounds["lo"] is None:
        return archive.select(*key, F.lit("archive_only").alias("side")).limit(0)
    table = rates.where(F.col("date").between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    tagged = (
        archive.select(*key, "rate", F.lit(True).alias("_a"), F.lit(False).alias("_t"))
        .unionByName(table.select(*key, "rate", F.lit(False).alias("_a"), F.lit(True).alias("_t")))
        .groupBy(*key, "rate")
        .agg(F.max("_a").alias("_a"), F.max("_t").alias("_t"))
        .groupBy(*key)
        .agg(F.max("_a").alias("_a"), F.max("_t").alias("_t"), F.max(F.col("_a") & F.col("_t")).alias("_shared"))
    )
    side = (
        F.when(F.col("_a") & ~F.col("_t"), F.lit("archive_only"))
        .when(~F.col("_a") & F.col("_t"), F.lit("table_only"))
        .when(~F.col("_shared"), F.lit("rate_differs"))
    )
    return tagged.select(*key, side.alias("side")).where(F.col("side").isNotNull())
