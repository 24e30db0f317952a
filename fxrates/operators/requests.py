"""Backfill requests: validation, chunk planning and overlap with stored data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.functions.dates import is_weekday, parse_loose_ymd, weekdays_through
from fxrates.schemas import DEFAULT_BASE

AS_OF = dt.date(2025, 12, 31)


def validate_date_range(requests: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Parse typed backfill requests and give the first failing reason, or null.

    ``start_date`` and ``end_date`` are parsed as year-month-day with 1- or
    2-digit month and day; a missing end means ``as_of``.  Reasons:
    ``bad_start``, ``bad_end`` (a present but invalid end never falls back to
    ``as_of``), ``reversed``.  Dates that did not parse are null.
    """
    start = parse_loose_ymd("start_date")
    given_end = parse_loose_ymd("end_date")
    end = F.when(F.col("end_date").isNull(), F.lit(as_of)).otherwise(given_end)
    reason = (
        F.when(start.isNull(), F.lit("bad_start"))
        .when(F.col("end_date").isNotNull() & given_end.isNull(), F.lit("bad_end"))
        .when(start > end, F.lit("reversed"))
    )
    return requests.select(
        "request_id",
        start.alias("start_date"),
        end.alias("end_date"),
        reason.alias("reason"),
    )


def valid_requests(requests: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Requests that pass :func:`validate_date_range`, with parsed dates and base.

    ``base`` is the requested base or the provider default when absent.
    """
    checked = validate_date_range(requests, as_of).where(F.col("reason").isNull()).drop("reason")
    bases = requests.select("request_id", F.coalesce("base_currency", F.lit(DEFAULT_BASE)).alias("base"))
    return checked.join(bases, "request_id")


def backfill_chunk_plan(requests: DataFrame, n: int = 62, as_of: dt.date = AS_OF) -> DataFrame:
    """Cut each valid request into consecutive chunks of at most ``n`` days."""
    ok = validate_date_range(requests, as_of).where(F.col("reason").isNull())
    k = F.explode(F.sequence(F.lit(0), F.floor(F.datediff("end_date", "start_date") / n).cast("int")))
    chunk_start = F.date_add("start_date", F.col("chunk") * n)
    return (
        ok.select("request_id", "start_date", "end_date", k.alias("chunk"))
        .select(
            "request_id",
            F.col("chunk").cast("int").alias("chunk"),
            chunk_start.alias("_s"),
            F.least(F.date_add(chunk_start, n - 1), F.col("end_date")).alias("_e"),
        )
        .select("request_id", "chunk", F.col("_s").alias("start_date"), F.col("_e").alias("end_date"))
    )


def backfill_overlap(requests: DataFrame, rates: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """How much of each valid request's weekdays the fact table already holds.

    ``n_weekdays`` is closed-form; ``stored_days`` joins the request's weekdays
    with the distinct (base, date) pairs of the fact table.
    """
    req = valid_requests(requests, as_of)
    n_weekdays = weekdays_through("end_date") - weekdays_through(F.date_sub("start_date", 1))
    days = req.select(
        "request_id", "base", F.explode(F.sequence("start_date", "end_date")).alias("date")
    ).where(is_weekday("date"))
    stored = rates.select(F.col("base_currency").alias("base"), "date").distinct()
    hits = days.join(stored, ["base", "date"], "left_semi").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_hits")
    )
    return (
        req.withColumn("n_weekdays", n_weekdays)
        .join(hits, "request_id", "left")
        .select(
            "request_id",
            "base",
            F.col("n_weekdays").cast("long").alias("n_weekdays"),
            F.coalesce("_hits", F.lit(0)).cast("long").alias("stored_days"),
        )
        .withColumn(
            "coverage",
            F.when(F.col("n_weekdays") > 0, F.col("stored_days") / F.col("n_weekdays")),
        )
    )
