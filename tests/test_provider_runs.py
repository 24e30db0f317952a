"""Jobs from the provider to the fact table, on made-up answers."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fxrates.plans import jobs, provider_runs
from fxrates.sinks.versions import read_version
from fxrates.schemas import DAILY_RESPONSES

MONDAY = dt.date(2025, 3, 3)
FETCHED = dt.datetime(2025, 3, 4, 8)


def _body(base, **rates):
    return json.dumps({"base": base, "rates": rates})


def _answers(spark, rows):
    return spark.createDataFrame([(d, b, status, body, FETCHED) for d, b, status, body in rows], DAILY_RESPONSES)


def test_given_range_is_fetched_and_loaded_once(spark, tmp_path):
    days = [MONDAY + dt.timedelta(days=i) for i in range(7)]
    answers = _answers(spark, [(d, b, 200, _body(b, SEK=r, NOK=None)) for d in days for b, r in (("EUR", 11.0), ("USD", 10.0))])
    asked = []

    def provider(calls):
        asked.append(calls.count())
        return calls.join(answers, ["ds", "requested_base"])

    wh = jobs.Warehouse(str(tmp_path)).init(spark)
    bases = spark.createDataFrame([("EUR",), ("USD",), ("USD",)], "requested_base string")
    load = provider_runs.backfill_given_range(spark, bases, provider, wh, "2025-03-03", "2025-03-09")
    got = jobs.inserted_rows(spark, wh, load).orderBy("date").collect()
    assert asked == [10]
    assert [tuple(r) for r in got] == [(d, "USD", "SEK", 10.0) for d in days[:5]]
    again = provider_runs.backfill_given_range(spark, bases, provider, wh, "2025-03-03", "2025-03-09")
    assert jobs.inserted_rows(spark, wh, again).count() == 0
    report = spark.read.parquet(f"{wh.marts}/load_reports").orderBy(F.desc("rows_inserted")).collect()
    assert [(r.rows_built, r.existing_keys, r.rows_inserted) for r in report] == [(10, 0, 5), (10, 5, 0)]

    with pytest.raises(ValueError, match="reversed"):
        provider_runs.backfill_given_range(spark, bases, provider, wh, "2025-03-09", "2025-03-03")
    assert len(asked) == 2


def test_daily_runs_retry_once_and_leave_each_other_alone(spark, tmp_path):
    first = _answers(spark, [
        (MONDAY, "EUR", 200, _body("EUR", SEK=11.0, NOK="11.5")),
        (MONDAY, "USD", 503, None),
        (MONDAY, "GBP", 200, "{"),
        (MONDAY, "CHF", 200, _body("CHF", SEK=12.0, NOK="n/a")),
        (MONDAY, "JPY", 200, _body("JPY")),
    ])
    second = _answers(spark, [(MONDAY, "USD", 200, _body("USD", SEK=10.0)), (MONDAY, "GBP", 404, None)])
    turns = iter([first, second])
    wh = jobs.Warehouse(str(tmp_path)).init(spark)
    calls = first.select("ds", "requested_base")
    ended = provider_runs.daily_runs_from_provider(
        spark, calls, lambda c: c.join(next(turns), ["ds", "requested_base"]), wh, pause=0)
    assert {r.requested_base: (r.attempts, r.outcome, r.reason, r.n_rows) for r in ended.collect()} == {
        "EUR": (1, "loaded", None, 2),
        "USD": (2, "loaded", None, 1),
        "GBP": (2, "fetch_failed", "http_error", 0),
        "CHF": (1, "load_failed", None, 0),
        "JPY": (1, "loaded", None, 0),
    }
    assert {(r.base_currency, r.target_currency) for r in wh.rates(spark).collect()} == {
        ("EUR", "SEK"), ("EUR", "NOK"), ("USD", "SEK")}
    assert read_version(spark, f"{wh.marts}/exchange_rates_daily").count() == 3


def test_marts_job_fails_after_writing_failing_records(spark, tmp_path):
    rows = [(MONDAY, "EUR", "SEK", 11.0), (MONDAY, "EUR", "SEK", 11.0), (MONDAY, "USD", "SEK", -1.0), (None, "EUR", "NOK", None)]
    spark.createDataFrame(rows, "date date, base_currency string, target_currency string, rate double").write.parquet(
        str(tmp_path / "rates"))
    wh = jobs.Warehouse(str(tmp_path / "wh"), base_tables=[str(tmp_path / "rates")]).init(spark)
    with pytest.raises(ValueError, match="failing records"):
        jobs.tested_marts_job(spark, wh)
    kept = read_version(spark, f"{wh.marts}/failing_records").collect()
    assert {tuple(r) for r in kept} == {
        ("duplicate_key", MONDAY, "EUR", "SEK", 2),
        ("non_positive_rate", MONDAY, "USD", "SEK", 1),
        ("null_required", None, "EUR", "NOK", 1),
        ("mixed_base", None, None, "SEK", 3),
    }
    assert jobs.tested_marts_job(spark, wh, fail=False).count() == 4


def test_failed_calls_wait_before_they_are_made_again(spark, tmp_path, monkeypatch):
    waited = []
    monkeypatch.setattr(provider_runs, "sleep", waited.append)
    for status in (200, 503):
        answers = _answers(spark, [(MONDAY, "EUR", status, _body("EUR", SEK=11.0))])
        provider_runs.daily_runs_from_provider(
            spark, answers.select("ds", "requested_base"), lambda c: c.join(answers, ["ds", "requested_base"]),
            jobs.Warehouse(str(tmp_path / str(status))).init(spark), until="archive")
    assert waited == [300]
