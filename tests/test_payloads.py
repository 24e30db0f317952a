"""Payload validation, decoding and flattening against plain-Python rules."""

import os

import pyarrow.parquet as pq
import pytest

from fxrates.plans import runs
from tests import brute
from tests.oracle import assert_same_rows


def _rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def test_validate_payload(spark, data_dir):
    expected = [(r["ds"], r["requested_base"], r["fetched_at"], r["status"], brute.daily_reason(r["status"], r["body"]))
                for r in _rows(data_dir, "daily_responses")]
    got = runs.validate_payload(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected, context="validate_payload")


def test_validate_range_payload(spark, data_dir):
    expected = [(r["request_id"], r["chunk"], r["fetched_at"], r["status"], brute.range_reason(r["status"], r["body"]))
                for r in _rows(data_dir, "range_responses")]
    got = runs.validate_range_payload(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected, context="validate_range_payload")


def test_parse_payload(spark, data_dir):
    expected = []
    for r in _rows(data_dir, "daily_responses"):
        if brute.daily_reason(r["status"], r["body"]) is None:
            obj = brute.decode(r["body"])
            rates = {k: brute.leaf(v) for k, v in obj["rates"].items()}
            expected.append((r["ds"], r["requested_base"], r["fetched_at"], obj["base"], rates))
    got = runs.parse_payload(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected, context="parse_payload")


def test_parse_range_payload(spark, data_dir):
    expected = []
    for r in _rows(data_dir, "range_responses"):
        if brute.range_reason(r["status"], r["body"]) is None:
            obj = brute.decode(r["body"])
            rates = {d: {k: brute.leaf(v) for k, v in codes.items()} for d, codes in obj["rates"].items()}
            expected.append((r["request_id"], r["chunk"], r["fetched_at"], obj["base"], rates))
    got = runs.parse_range_payload(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected, context="parse_range_payload")


def test_flatten_daily_and_enforce_schema(spark, data_dir):
    flat = brute.flatten_daily_rows(_rows(data_dir, "daily_responses"))
    got = runs.flatten_daily(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], [f[:5] for f in flat], context="flatten_daily")
    got = runs.enforce_schema(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], [f[:4] + (f[5],) for f in flat], context="enforce_schema")


def test_flatten_range(spark, data_dir):
    flat = brute.flatten_range_rows(_rows(data_dir, "range_responses"))
    got = runs.flatten_range(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], [f[:6] for f in flat], context="flatten_range")


def test_validate_date_range(spark, data_dir):
    checks = brute.request_checks(_rows(data_dir, "backfill_requests"))
    expected = [(k, *v) for k, v in checks.items()]
    got = runs.validate_date_range(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected, context="validate_date_range")


def test_backfill_chunk_plan(spark, data_dir):
    import datetime as dt

    expected = []
    for rid, (start, end, reason) in brute.request_checks(_rows(data_dir, "backfill_requests")).items():
        if reason is None:
            k, s = 0, start
            while s <= end:
                expected.append((rid, k, s, min(s + dt.timedelta(days=61), end)))
                k, s = k + 1, s + dt.timedelta(days=62)
    got = runs.backfill_chunk_plan(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected, context="backfill_chunk_plan")


@pytest.mark.parametrize("body,reason", [
    ('{"base":"EUR","rates":{"USD":1}}', None),
    ('{"base":"EUR","rates":{}}', None),
    ('{oops', "not_an_object"),
    ('null', "not_an_object"),
    ('{"a":1} trailing', "not_an_object"),
    ('[1,2]', "not_an_object"),
    ('{}', "missing_rates"),
    ('{"message":"x"}', "missing_rates"),
    ('{"base":"EUR","rates":null}', "invalid_rates"),
    ('{"base":"EUR","rates":[1]}', "invalid_rates"),
    ('{"rates":{"USD":1.0}}', "missing_base"),
    ('{"base":null,"rates":{"USD":1.0}}', "missing_base"),
    ('{"base":7,"rates":{"USD":1.0}}', "missing_base"),
    ('{"\\u0062ase":"EUR","\\u0072ates":{}}', None),
])
def test_daily_reason_cases(spark, body, reason):
    from fxrates.operators.payloads import validate_payload
    import datetime as dt
    df = spark.createDataFrame([(dt.date(2024, 1, 6), "EUR", 200, body, dt.datetime(2024, 1, 6, 16))],
                               "ds date, requested_base string, status int, body string, fetched_at timestamp")
    assert validate_payload(df).first()["reason"] == reason
    assert brute.daily_reason(200, body) == reason


def test_backfill_request_rules_on_built_rows(spark):
    """Requests made up for this test, one per rule."""
    import datetime as dt

    from fxrates.operators.requests import validate_date_range

    rows = [
        (1, "EUR", "2024-01-01", "2024-01-31"),
        (2, None, "2024-1-5", None),
        (3, "EUR", "2024-02-30", "2024-03-01"),
        (4, "EUR", "2024-01-01", "05/01/2024"),
        (5, "EUR", "2024-02-01", "2024-01-01"),
        (6, "EUR", " 2024-01-01", "2024-01-02"),
        (7, "EUR", "2024-01-01T00:00", None),
        (8, "EUR", "", "2024-01-02"),
        (9, "EUR", "2024/01/01", "2024-13-01"),
    ]
    df = spark.createDataFrame(
        [(*r, dt.datetime(2024, 3, 1)) for r in rows],
        "request_id bigint, base_currency string, start_date string, end_date string, requested_at timestamp",
    )
    got = {r["request_id"]: tuple(r)[1:] for r in validate_date_range(df, as_of=dt.date(2024, 3, 1)).collect()}
    d = dt.date
    assert got == {
        1: (d(2024, 1, 1), d(2024, 1, 31), None),
        2: (d(2024, 1, 5), d(2024, 3, 1), None),
        3: (None, d(2024, 3, 1), "bad_start"),
        4: (d(2024, 1, 1), None, "bad_end"),
        5: (d(2024, 2, 1), d(2024, 1, 1), "reversed"),
        6: (None, d(2024, 1, 2), "bad_start"),
        7: (None, d(2024, 3, 1), "bad_start"),
        8: (None, d(2024, 1, 2), "bad_start"),
        9: (None, None, "bad_start"),
    }
