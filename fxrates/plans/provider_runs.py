"""Jobs that start at the rate provider and end in the fact table or the marts.

The provider is a function from calls to responses: for daily fetches from
(``ds``, ``requested_base``), for example
:func:`fxrates.sources.provider.fetch_daily_snapshots` with its base URL bound;
for ranges from (``request_id``, ``chunk``, ``start_date``, ``end_date``,
``base``), for example :func:`fxrates.sources.provider.fetch_date_ranges`.  What
it returns is written before use, so each call is made once however many steps
read the answer.  A provider that failed gets a pause before it is asked again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates.functions.dates import is_weekday
from fxrates.operators.loading import LOAD_KEY, anti_join_existing, keep_one_per_key
from fxrates.operators.payloads import (
    flatten_daily_raw,
    flatten_range_raw,
    rate_reason,
    with_daily_reason,
    with_range_reason,
)
from fxrates.operators.requests import AS_OF, validate_date_range
from fxrates.plans import jobs
from fxrates.plans.ledger import Ledger
from fxrates.schemas import RATE_COLUMNS
from fxrates.session import new_work_dir, write_once
from fxrates.sinks import archive
from fxrates.sinks.tables import append_load, append_unseen, new_load_id
from fxrates.sources.provider import plan_range_fetches

Provider = Callable[[DataFrame], DataFrame]
RUN = ["ds", "requested_base"]
CHUNK = ["request_id", "chunk"]
#: Seconds before failed calls are made again.
RETRY_PAUSE = 300
#: Steps of the daily run, in order.
STEPS = ("fetch", "archive", "append", "marts")


def _rest(failed: DataFrame, pause: float) -> None:
    """Wait if there is anything to ask for again."""
    if pause and not failed.isEmpty():
        sleep(pause)


def backfill_given_range(
    spark: SparkSession,
    bases: DataFrame,
    provider: Provider,
    wh: jobs.Warehouse,
    start: str,
    end: str | None = None,
    as_of: dt.date = AS_OF,
) -> str:
    """Fetch every weekday from ``start`` to ``end`` for each of ``bases`` and append unseen keys.

    ``bases`` has a column ``requested_base``.  Bad or reversed dates fail
    before anything is fetched.  Payloads are archived, the load report gets a
    row, and the marts stay as they are.  Returns the load id.
    """
    request = spark.createDataFrame([(0, start, end)], "request_id bigint, start_date string, end_date string")
    asked = validate_date_range(request, as_of).first()
    if asked["reason"] is not None:
        raise ValueError(f"backfill from {start!r} to {end!r}: {asked['reason']}")
    days = F.sequence(F.lit(asked["start_date"]), F.lit(asked["end_date"]))
    calls = bases.select("requested_base").distinct().select(F.explode(days).alias("ds"), "requested_base")
    responses = write_once(provider(calls.where(is_weekday("ds"))), "backfill-fetches")
    return jobs.load_daily_responses(spark, responses, wh, "range")


def daily_runs_from_provider(
    spark: SparkSession,
    calls: DataFrame,
    provider: Provider,
    wh: jobs.Warehouse,
    run_id: str | None = None,
    pause: float = RETRY_PAUSE,
    until: str = STEPS[-1],
) -> DataFrame:
    """Run the daily load from the provider to the marts for each (``ds``, ``requested_base``).

    A failed fetch is tried once more.  A run with a rejected rate appends
    nothing, any other run appends all of its rows; runs do not touch each
    other.  Marts and checks follow.  Returns one row per run with its
    ``attempts``, ``outcome`` (``loaded``, ``fetch_failed``, ``load_failed``),
    the ``reason`` of a failed fetch and the ``n_rows`` appended.

    A job that broke off goes on when it is started again with the same
    ``run_id`` and calls: finished steps, fetches included, are not repeated, and
    no row is stored twice.  ``until`` ends the job after one of ``STEPS``.
    """
    run_id = run_id or new_load_id("provider")
    ledger = Ledger(spark, f"{wh.root}/runs/{run_id}")

    def stored(step: str, rows: Callable[[], DataFrame]) -> DataFrame:
        def write() -> str:
            path = new_work_dir(spark, step)
            rows().write.parquet(path)
            return path

        return spark.read.parquet(ledger.once(step, write))

    first = stored("first-fetches", lambda: with_daily_reason(provider(calls)))

    def again() -> DataFrame:
        failed = first.where("reason is not null").select(*RUN)
        _rest(failed, pause)
        return with_daily_reason(provider(failed))

    second = stored("second-fetches", again)
    answers = first.where("reason is null").withColumn("attempts", F.lit(1)).unionByName(
        second.withColumn("attempts", F.lit(2))
    )

    def counted() -> DataFrame:
        rows = flatten_daily_raw(answers).withColumn("_rejected", rate_reason(F.col("_raw")).isNotNull())
        return rows.withColumnRenamed("date", "ds")

    def append() -> None:
        # Starting over writes the same folder anew.
        loaded = rows.join(counts.where("_bad > 0"), RUN, "left_anti").withColumnRenamed("ds", "date")
        append_load(loaded, wh.append_root, run_id)

    def rebuild() -> None:
        jobs.refresh_marts(spark, wh)
        jobs.run_quality_checks(spark, wh)

    last = STEPS.index(until)
    if last >= STEPS.index("archive"):
        ledger.once("archive", lambda: archive.archive_raw_daily(answers, wh.daily_archive))
    rows = stored("run-rates", counted)
    counts = rows.groupBy(*RUN).agg(F.count(F.lit(1)).alias("_n"), F.count_if("_rejected").alias("_bad"))
    if last >= STEPS.index("append"):
        ledger.once("append", append)
    if last >= STEPS.index("marts"):
        ledger.once("marts", rebuild)

    outcome = (
        F.when(F.col("reason").isNotNull(), "fetch_failed").when(F.col("_bad") > 0, "load_failed").otherwise("loaded")
    )
    n_rows = F.when(outcome == "loaded", F.coalesce("_n", F.lit(0))).otherwise(0).cast("long")
    ended = answers.join(counts, RUN, "left").select(
        *RUN, "attempts", outcome.alias("outcome"), "reason", n_rows.alias("n_rows")
    )
    return write_once(ended, "run-outcomes")


def backfill_requests_from_provider(
    spark: SparkSession,
    requests: DataFrame,
    provider: Provider,
    wh: jobs.Warehouse,
    as_of: dt.date = AS_OF,
    chunk_days: int = 62,
    pause: float = RETRY_PAUSE,
) -> DataFrame:
    """Fetch, archive and load what all backfill ``requests`` ask for, one provider call per range of ``chunk_days``.

    A failed call is made once more.  A request with a call that failed twice, or
    with a null or non-numeric rate, inserts nothing.  The others insert one row
    for each key that is not stored, as if they ran one after the other in the
    order in which they were filed.  Returns one row per request: ``outcome``
    (``rejected``, ``fetch_failed``, ``load_failed``, ``loaded``), the ``reason``
    of a rejection or of the first failed range, ``n_calls`` and ``n_inserted``.
    """
    checked = write_once(validate_date_range(requests, as_of), "checked-requests")
    calls = write_once(plan_range_fetches(requests, chunk_days, as_of), "range-calls")

    def answered(calls: DataFrame) -> DataFrame:
        given = write_once(with_range_reason(provider(calls)).withColumn("_given", F.lit(True)), "range-fetches")
        found = calls.select(*CHUNK).join(given, CHUNK, "left")
        reason = F.when(F.col("_given").isNull(), "no_answer").otherwise(F.col("reason"))
        return found.withColumn("reason", reason).drop("_given")

    first = answered(calls)
    failed = calls.join(first.where("reason is not null").select(*CHUNK), CHUNK, "left_semi")
    _rest(failed, pause)
    answers = first.where("reason is null").withColumn("_calls", F.lit(1)).unionByName(
        answered(failed).withColumn("_calls", F.lit(2))
    )
    archive.archive_raw_range(answers, wh.range_archive)

    rows = write_once(flatten_range_raw(answers).withColumn("_rejected", rate_reason(F.col("_raw")).isNotNull()), "range-rates")
    fetched = answers.groupBy("request_id").agg(
        F.sum("_calls").alias("n_calls"),
        F.min(F.when(F.col("reason").isNotNull(), F.struct("chunk", "reason"))).alias("_failed"),
    )
    bad = rows.where("_rejected").select("request_id").distinct().withColumn("_bad", F.lit(True))
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("_failed").isNotNull(), "fetch_failed")
        .when(F.col("_bad"), "load_failed")
        .otherwise("loaded")
    )
    ended = checked.join(fetched, "request_id", "left").join(bad, "request_id", "left").select(
        "request_id",
        outcome.alias("outcome"),
        F.coalesce("reason", "_failed.reason").alias("reason"),
        F.coalesce("n_calls", F.lit(0)).cast("long").alias("n_calls"),
    )
    ended = write_once(ended, "request-outcomes")

    filed = requests.join(ended.where("outcome = 'loaded'"), "request_id", "left_semi").select("request_id", "requested_at")
    order = ("requested_at", "request_id", "chunk", "rate", "base_currency")
    incoming = rows.join(filed, "request_id").select(*RATE_COLUMNS, "requested_at", "request_id", "chunk")
    incoming = write_once(keep_one_per_key(incoming, LOAD_KEY, order), "range-incoming")
    load_id = new_load_id("requests")
    append_unseen(spark, wh.append_root, load_id, lambda: anti_join_existing(incoming, wh.rates(spark)))
    inserted = jobs.inserted_rows(spark, wh, load_id).select(*LOAD_KEY)
    counts = incoming.join(inserted, list(LOAD_KEY), "left_semi").groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    return write_once(
        ended.join(counts, "request_id", "left").withColumn("n_inserted", F.coalesce("_n", F.lit(0))).drop("_n"), "request-report"
    )
