"""Bodies and upload lines that are easily misread; all of them are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from fxrates.operators.payloads import enforce_schema, flatten_daily_raw, validate_payload, validate_range_payload
from fxrates.sources.csv_upload import parse_upload_lines, split_csv_line
from fxrates.sources.provider import http_get

DAY, AT = dt.date(2024, 1, 2), dt.datetime(2024, 1, 2)

BODIES = {
    '{"base":"EUR","rates":{"USD":1.1}}': None,
    ' {"base":"EUR","rates":{}} ': None,
    '{"base":"EUR","rates":{"USD":1.1}} {}': "not_an_object",
    '{"base":"EUR","rates":{"USD":1.1}} junk}': "not_an_object",
    "{'base':'EUR','rates':{'USD':1.1}}": "not_an_object",
    '{"base":"EUR","rates":"{\\"USD\\":1.1}"}': "invalid_rates",
    '{"base":"EUR","rates":null}': "invalid_rates",
    '{"base":"EUR"}': "missing_rates",
    '{"base":"1INC","rates":{"USD":1.1}}': None,
    '{"base":"true","rates":{"USD":1.1}}': None,
    '{"base":123,"rates":{"USD":1.1}}': "missing_base",
    '{"base":null,"rates":{"USD":1.1}}': "missing_base",
}


def test_daily_bodies(spark):
    rows = [(DAY, str(i), 200, b, AT) for i, b in enumerate(BODIES)]
    table = spark.createDataFrame(rows, "ds date, requested_base string, status int, body string, fetched_at timestamp")
    found = {int(r["requested_base"]): r["reason"] for r in validate_payload(table).collect()}
    assert [found[i] for i in range(len(BODIES))] == list(BODIES.values())


def test_range_bodies(spark):
    day = '{"base":"EUR","rates":{"2024-01-02":%s}}'
    bodies = {day % '{"USD":1.1}': None, day % "{}": None, day % "null": "invalid_rates", day % '"{}"': "invalid_rates", day % "1": "invalid_rates"}
    rows = [(i, 0, DAY, DAY, 200, b, AT) for i, b in enumerate(bodies)]
    schema = "request_id long, chunk int, start_date date, end_date date, status int, body string, fetched_at timestamp"
    found = {r["request_id"]: r["reason"] for r in validate_range_payload(spark.createDataFrame(rows, schema)).collect()}
    assert [found[i] for i in range(len(bodies))] == list(bodies.values())


def test_a_rate_with_a_line_break_is_no_number(spark):
    row = (DAY, "EUR", 200, '{"base":"EUR","rates":{"USD":"1.5\\n","GBP":"1.5"}}', AT)
    table = spark.createDataFrame([row], "ds date, requested_base string, status int, body string, fetched_at timestamp")
    found = {r["target_currency"]: r["reason"] for r in enforce_schema(flatten_daily_raw(table)).collect()}
    assert found == {"USD": "bad_rate", "GBP": None}


@pytest.mark.parametrize(
    "line, fields",
    [
        (",a,b", ["", "a", "b"]),
        ("a,,", ["a", "", ""]),
        ('"EUR"x,"1,5"', ["EURx", "1,5"]),
        ('"say ""hi""",1', ['say "hi"', "1"]),
        ('"' + "y" * 100_000 + '",1', ["y" * 100_000, "1"]),
        ("", [""]),
    ],
)
def test_fields_of_a_line(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_csv_line(F.col("line"))).first()[0] == fields


def test_upload_lines_with_an_empty_leading_column(spark):
    lines = ["note,date,base_currency,target_currency,rate", ",2024-01-02,EUR,USD,1.1", ",2024-01-02,EUR,USD,1.1\r"]
    table = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(lines)], "upload_id long, line_no int, line string")
    assert {r["line_no"]: r["reason"] for r in parse_upload_lines(table).collect()} == {2: None, 3: "bad_rate"}


def test_a_broken_connection_is_recorded(monkeypatch):
    import http.client
    import urllib.request

    def broken(*args, **kwargs):
        raise http.client.IncompleteRead(b"")

    monkeypatch.setattr(urllib.request, "urlopen", broken)
    assert http_get("http://rates.invalid/", 1) == (599, None)
