"""Generated payloads: Spark decoding agrees with the plain-Python rules.

All bodies here are made up by the test: random codes, rates and corruptions.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxrates.operators import payloads
from tests import brute
from tests.oracle import assert_same_rows

codes = st.sampled_from(["USD", "EUR", "JPY", "usd", " GBP", "AAA1", "\\u0042RL"])
leaf = st.one_of(
    st.floats(min_value=1e-6, max_value=1e6, allow_nan=False),
    st.integers(min_value=-5, max_value=10_000),
    st.none(),
    st.booleans(),
    st.sampled_from(['"1.5"', '"abc"', '"1,0921"', '""', '"-2e3"', '{"x":1}', "[1]", '" 1"']),
)


def _leaf_text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _object(pairs):
    return "{" + ",".join(f'"{k}":{v}' for k, v in pairs) + "}"


@st.composite
def daily_body(draw):
    pairs = [(k, _leaf_text(v)) for k, v in draw(st.lists(st.tuples(codes, leaf), max_size=6))]
    top = [("amount", "1.0")]
    base = draw(st.sampled_from(['"EUR"', "null", "7", None, '"AAB2"']))
    if base is not None:
        top.append(("base", base))
    rates = draw(st.sampled_from(["object", "null", "missing", "array"]))
    if rates == "object":
        top.append(("rates", _object(pairs)))
    elif rates == "null":
        top.append(("rates", "null"))
    elif rates == "array":
        top.append(("rates", "[1,2]"))
    if draw(st.booleans()):
        top = list(reversed(top))
    text = _object(top)
    cut = draw(st.sampled_from([None, None, None, 5, -3]))
    return text if cut is None else text[:cut]


@st.composite
def range_body(draw):
    days = []
    for _ in range(draw(st.integers(min_value=0, max_value=3))):
        key = draw(st.sampled_from(["2024-01-05", "2024-01-08", "2024-02-30", "2024-1-5"]))
        kind = draw(st.sampled_from(["object", "object", "null", "number"]))
        if kind == "object":
            pairs = [(k, _leaf_text(v)) for k, v in draw(st.lists(st.tuples(codes, leaf), max_size=4))]
            days.append((key, _object(pairs)))
        else:
            days.append((key, "null" if kind == "null" else "1.5"))
    base = draw(st.sampled_from(['"EUR"', None]))
    top = [("rates", _object(days))] + ([("base", base)] if base else [])
    return _object(top)


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(daily_body(), min_size=1, max_size=25))
def test_daily_payloads_match_python(spark, bodies):
    rows = [
        {"ds": dt.date(2024, 1, 6), "requested_base": "EUR", "status": 200, "body": b,
         "fetched_at": dt.datetime(2024, 1, 6, 16, 0, i)}
        for i, b in enumerate(bodies)
    ]
    df = spark.createDataFrame(rows, "ds date, requested_base string, status int, body string, fetched_at timestamp")
    expected = [(r["ds"], r["requested_base"], r["fetched_at"], r["status"], brute.daily_reason(200, r["body"])) for r in rows]
    assert_same_rows([tuple(r) for r in payloads.validate_payload(df).collect()], expected, context="reasons")
    flat = brute.flatten_daily_rows(rows)
    got = payloads.enforce_schema(payloads.flatten_daily_raw(df)).collect()
    assert_same_rows([tuple(r) for r in got], [f[:4] + (f[5],) for f in flat], context="typed rows")


@SETTINGS
@given(st.lists(range_body(), min_size=1, max_size=15))
def test_range_payloads_match_python(spark, bodies):
    rows = [
        {"request_id": 1, "chunk": i, "start_date": dt.date(2024, 1, 1), "end_date": dt.date(2024, 1, 31),
         "status": 200, "body": b, "fetched_at": dt.datetime(2024, 2, 1, 0, 0, i)}
        for i, b in enumerate(bodies)
    ]
    df = spark.createDataFrame(
        rows,
        "request_id bigint, chunk int, start_date date, end_date date, status int, body string, fetched_at timestamp",
    )
    expected = [(1, r["chunk"], r["fetched_at"], 200, brute.range_reason(200, r["body"])) for r in rows]
    assert_same_rows([tuple(r) for r in payloads.validate_range_payload(df).collect()], expected, context="reasons")
    flat = brute.flatten_range_rows(rows)
    assert_same_rows([tuple(r) for r in payloads.flatten_range(df).collect()], [f[:6] for f in flat], context="rows")
