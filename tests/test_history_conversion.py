"""Load audits and conversion at the latest quote, on small built tables."""

import datetime as dt

from fxrates.operators.conversion import convert_totals
from fxrates.operators.history import LOAD_HISTORY_SQL, load_history, rate_corrections_timeline
from fxrates.plans import runs
from tests.oracle import assert_matches_sql

DAY = dt.date(2024, 1, 2)
AT = dt.datetime(2024, 1, 3)

RUNS = "load_id long, kind string, loaded_at timestamp"
ROWS = "load_id long, row_no int, date date, base_currency string, target_currency string, rate double"


def tables(spark):
    loads = [(1, "daily", AT), (2, "backfill", AT), (3, "stream", AT - dt.timedelta(1)), (4, "upload", AT + dt.timedelta(1))]
    rows = [
        (1, 1, DAY, "EUR", "USD", 1.1),
        (1, 2, DAY, "EUR", "USD", 1.1),
        (2, 1, DAY, "EUR", "USD", 1.2),
        (2, 2, DAY, "EUR", "GBP", 0.8),
        (2, 3, DAY, "EUR", "GBP", 0.9),
        (3, 1, DAY, "EUR", "USD", 1.0),
        (3, 2, None, "EUR", "USD", 1.0),
        (9, 1, DAY, "EUR", "JPY", 1.0),
    ]
    return spark.createDataFrame(loads, RUNS), spark.createDataFrame(rows, ROWS)


def test_load_history(spark):
    found = {r["load_id"]: tuple(r)[3:] for r in load_history(*tables(spark)).collect()}
    assert found == {1: (2, 0, 0, 2), 2: (3, 0, 2, 1), 3: (2, 1, 0, 1), 4: (0, 0, 0, 0)}


def test_load_history_equals_sql(spark, data_dir):
    assert_matches_sql(runs.load_history(spark, data_dir), data_dir, LOAD_HISTORY_SQL)


def test_corrections_timeline(spark):
    found = rate_corrections_timeline(*tables(spark)).orderBy("version").collect()
    assert [(r["version"], r["rate"], r["load_id"]) for r in found] == [(1, 1.0, 3), (2, 1.1, 1)]
    assert found[0]["replaced_at"] == AT and found[1]["replaced_at"] is None


def test_conversion_takes_the_latest_earlier_quote(spark):
    later = DAY + dt.timedelta(5)
    invoices = [(1, later, "USD", 11.0), (2, DAY - dt.timedelta(1), "USD", 1.0), (3, DAY, "EUR", 2.0), (4, None, "EUR", 2.0), (5, later, "USD", None)]
    rates = [(DAY, "EUR", "USD", 1.1), (DAY, "EUR", "USD", 1.3), (later, "EUR", "USD", -1.0), (later, "GBP", "USD", 9.0)]
    found = convert_totals(
        spark.createDataFrame(invoices, "id long, invoice_date date, currency string, total double"),
        spark.createDataFrame(rates, "date date, base_currency string, target_currency string, rate double"),
    )
    rows = {r["id"]: (r["rate_date"], r["amount"] and round(r["amount"], 9)) for r in found.collect()}
    assert rows == {1: (DAY, 10.0), 2: (None, None), 3: (DAY, 2.0), 4: (None, None), 5: (DAY, None)}
