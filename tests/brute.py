"""Plain-Python versions of the payload rules, used as the expected answer.

Python's ``json`` decoder keeps the last of two equal keys, which is the rule
the Spark code implements with column expressions.
"""

from __future__ import annotations

import datetime as dt
import json
import re

_DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


class _Obj(dict):
    pass


def _reject_constant(name):
    raise ValueError(name)


def decode(body):
    """JSON object as a dict subclass (last key wins), or None when not one complete object."""
    if body is None:
        return None
    try:
        obj = json.loads(body, object_pairs_hook=_Obj, parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, _Obj) else None


def leaf(v):
    """Decoded leaf -> float or None."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _DECIMAL.match(v):
        return float(v)
    return None


def leaf_reason(v):
    if v is None:
        return "null_rate"
    return None if leaf(v) is not None else "bad_rate"


def _iso_date(k):
    if not _ISO.match(k):
        return None
    try:
        return dt.date.fromisoformat(k)
    except ValueError:
        return None


def daily_reason(status, body):
    if not 200 <= status <= 299:
        return "http_error"
    obj = decode(body)
    if obj is None:
        return "not_an_object"
    if "rates" not in obj:
        return "missing_rates"
    if not isinstance(obj["rates"], _Obj):
        return "invalid_rates"
    if not isinstance(obj.get("base"), str):
        return "missing_base"
    return None


def range_reason(status, body):
    if not 200 <= status <= 299:
        return "http_error"
    obj = decode(body)
    if obj is None:
        return "not_an_object"
    if "rates" not in obj:
        return "missing_rates"
    rates = obj["rates"]
    if not isinstance(rates, _Obj):
        return "invalid_rates"
    for k, v in rates.items():
        if not isinstance(v, _Obj) or _iso_date(k) is None:
            return "invalid_rates"
    if not isinstance(obj.get("base"), str):
        return "missing_base"
    return None


def flatten_daily_rows(rows):
    """(date, base, target, rate, fetched_at, reason) per rate of valid daily responses."""
    out = []
    for r in rows:
        if daily_reason(r["status"], r["body"]) is not None:
            continue
        obj = decode(r["body"])
        for code, v in obj["rates"].items():
            out.append((r["ds"], obj["base"], code, leaf(v), r["fetched_at"], leaf_reason(v)))
    return out


def flatten_range_rows(rows):
    """(request_id, chunk, date, base, target, rate, start_date, raw_reason) of valid range responses."""
    out = []
    for r in rows:
        if range_reason(r["status"], r["body"]) is not None:
            continue
        obj = decode(r["body"])
        for day, codes in obj["rates"].items():
            for code, v in codes.items():
                out.append((r["request_id"], r["chunk"], _iso_date(day), obj["base"], code, leaf(v),
                            r["start_date"], r["fetched_at"], leaf_reason(v)))
    return out


def loose_date(text):
    if text is None or not re.match(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def request_checks(rows, as_of=dt.date(2025, 12, 31)):
    out = {}
    for r in rows:
        start = loose_date(r["start_date"])
        end = as_of if r["end_date"] is None else loose_date(r["end_date"])
        if start is None:
            reason = "bad_start"
        elif r["end_date"] is not None and end is None:
            reason = "bad_end"
        elif start > end:
            reason = "reversed"
        else:
            reason = None
        out[r["request_id"]] = (start, end, reason)
    return out


# -- loads ----------------------------------------------------------------------

def accepted_range(range_rows, request_rows):
    """(date, base, target, rate, start_date, fetched_at) of accepted range rows."""
    ok = {rid for rid, (_, _, reason) in request_checks(request_rows).items() if reason is None}
    out = []
    for f in flatten_range_rows([r for r in range_rows if r["request_id"] in ok]):
        request_id, chunk, date, base, target, rate, start_date, fetched_at, reason = f
        if rate is not None:
            out.append((date, base, target, rate, start_date, fetched_at))
    return out


def accepted_daily(daily_rows):
    """(date, base, target, rate, fetched_at) of accepted daily rows."""
    return [(d, b, t, r, f) for d, b, t, r, f, reason in flatten_daily_rows(daily_rows) if reason is None]


def keep_min(rows, key, pref):
    best = {}
    for row in rows:
        k = key(row)
        if k not in best or pref(row) < pref(best[k]):
            best[k] = row
    return list(best.values())


def dedupe_range(range_rows, request_rows):
    rows = accepted_range(range_rows, request_rows)
    return [r[:4] for r in keep_min(rows, lambda r: (r[0], r[2]), lambda r: (r[4], r[3], r[1]))]
