"""Load steps and fetch monitoring against plain-Python versions of their rules."""

import csv
import datetime as dt
import io
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from fxrates.plans import runs
from tests import brute
from tests.oracle import assert_same_rows


def _rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def _stored(data_dir):
    return [(r["date"], r["base_currency"], r["target_currency"], r["rate"]) for r in _rows(data_dir, "exchange_rates")]


def _check(df, expected, name):
    assert_same_rows([tuple(r) for r in df.collect()], expected, context=name)


def test_dedupe_and_batch_lookups(spark, data_dir):
    ranges, reqs, stored = _rows(data_dir, "range_responses"), _rows(data_dir, "backfill_requests"), _stored(data_dir)
    deduped = brute.dedupe_range(ranges, reqs)
    _check(runs.dedupe_incoming(spark, data_dir), deduped, "dedupe_incoming")
    accepted = brute.accepted_range(ranges, reqs)
    dates = {r[0] for r in accepted}
    _check(runs.distinct_batch_dates(spark, data_dir), [(d,) for d in dates], "distinct_batch_dates")
    _check(runs.filter_dates_in(spark, data_dir), [s for s in stored if s[0] in dates], "filter_dates_in")
    keys = {(s[0], s[2]) for s in stored if s[0] in dates}
    _check(runs.distinct_existing_keys(spark, data_dir), list(keys), "distinct_existing_keys")
    stored_keys = {(s[0], s[2]) for s in stored}
    inserted = [r for r in deduped if (r[0], r[2]) not in stored_keys]
    _check(runs.load_report(spark, data_dir), [(len(accepted), len(keys), len(inserted))], "load_report")
    _check(runs.append_new_rates(spark, data_dir), stored + inserted, "append_new_rates")


def test_anti_join_and_append(spark, data_dir):
    daily, stored = _rows(data_dir, "daily_responses"), _stored(data_dir)
    incoming = [r[:4] for r in brute.accepted_daily(daily)]
    stored_keys = {(s[0], s[2]) for s in stored}
    _check(runs.anti_join_existing(spark, data_dir), [r for r in incoming if (r[0], r[2]) not in stored_keys],
           "anti_join_existing")
    _check(runs.append_rates(spark, data_dir), stored + incoming, "append_rates")


def test_backfill_revisions(spark, data_dir):
    accepted = brute.accepted_range(_rows(data_dir, "range_responses"), _rows(data_dir, "backfill_requests"))
    archived, stored = defaultdict(list), defaultdict(list)
    for r in accepted:
        archived[r[:3]].append(r[3])
    for s in _stored(data_dir):
        stored[s[:3]].append(s[3])
    expected = []
    for k, vals in archived.items():
        if k in stored and min(vals) != min(stored[k]):
            a, s = min(vals), min(stored[k])
            expected.append((*k, a, s, a / s - 1 if s != 0 else None))
    _check(runs.backfill_revisions(spark, data_dir), expected, "backfill_revisions")


def test_backfill_overlap(spark, data_dir):
    checks = brute.request_checks(_rows(data_dir, "backfill_requests"))
    bases = {r["request_id"]: r["base_currency"] or "EUR" for r in _rows(data_dir, "backfill_requests")}
    have = {(s[1], s[0]) for s in _stored(data_dir)}
    expected = []
    for rid, (start, end, reason) in checks.items():
        if reason is not None:
            continue
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        weekdays = [d for d in days if d.weekday() < 5]
        stored = sum((bases[rid], d) in have for d in weekdays)
        expected.append((rid, bases[rid], len(weekdays), stored, stored / len(weekdays) if weekdays else None))
    _check(runs.backfill_overlap(spark, data_dir), expected, "backfill_overlap")


def test_fetch_monitoring(spark, data_dir):
    daily = _rows(data_dir, "daily_responses")
    per_day = defaultdict(list)
    for r in daily:
        per_day[r["ds"]].append((r["requested_base"], brute.daily_reason(r["status"], r["body"])))
    expected = []
    for ds, items in per_day.items():
        reasons = [x for _, x in items]
        expected.append((ds, len(items), reasons.count(None), reasons.count("http_error"),
                         sum(x not in (None, "http_error") for x in reasons),
                         len({b for b, _ in items}), len({b for b, x in items if x is None})))
    _check(runs.fetch_health_by_day(spark, data_dir), expected, "fetch_health_by_day")

    late = []
    for r in daily:
        midnight = dt.datetime.combine(r["ds"], dt.time(), tzinfo=dt.timezone.utc)
        hours = (r["fetched_at"] - midnight).total_seconds() / 3600
        if hours > 24:
            late.append((r["ds"], r["requested_base"], r["fetched_at"], r["status"], hours))
    _check(runs.late_arrivals(spark, data_dir), late, "late_arrivals")

    payloads = defaultdict(list)
    for r in daily:
        if brute.daily_reason(r["status"], r["body"]) is None:
            obj = brute.decode(r["body"])
            payloads[(r["ds"], r["requested_base"])].append(
                (obj["base"], tuple(sorted(((k, brute.leaf(v)) for k, v in obj["rates"].items()), key=lambda kv: kv[0]))))
    conflicts = [(*k, len(v), len(set(v))) for k, v in payloads.items() if len(v) >= 2 and len(set(v)) > 1]
    _check(runs.rerun_conflicts(spark, data_dir), conflicts, "rerun_conflicts")

    summary = Counter()
    for r in daily:
        reason = brute.daily_reason(r["status"], r["body"])
        if reason:
            summary[("daily", reason)] += 1
    for r in _rows(data_dir, "range_responses"):
        reason = brute.range_reason(r["status"], r["body"])
        if reason:
            summary[("range", reason)] += 1
    _check(runs.quarantine_summary(spark, data_dir), [(*k, v) for k, v in summary.items()], "quarantine_summary")


def test_reconcile_archive_vs_table(spark, data_dir):
    daily = _rows(data_dir, "daily_responses")
    valid_ds = [r["ds"] for r in daily if brute.daily_reason(r["status"], r["body"]) is None]
    lo, hi = min(valid_ds), max(valid_ds)
    archive, table = defaultdict(set), defaultdict(set)
    for d, b, t, r, _ in brute.accepted_daily(daily):
        archive[(d, b, t)].add(r)
    for d, b, t, r in _stored(data_dir):
        if lo <= d <= hi:
            table[(d, b, t)].add(r)
    expected = []
    for k in set(archive) | set(table):
        if k not in table:
            expected.append((*k, "archive_only"))
        elif k not in archive:
            expected.append((*k, "table_only"))
        elif not archive[k] & table[k]:
            expected.append((*k, "rate_differs"))
    _check(runs.reconcile_archive_vs_table(spark, data_dir), expected, "reconcile_archive_vs_table")


_DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _csv_brute(lines):
    files = defaultdict(list)
    for r in lines:
        files[r["upload_id"]].append(r)
    accepted, rejected = [], []
    for uid, rows in files.items():
        rows = sorted({(r["line_no"], r["line"]) for r in rows})
        header = next((line for no, line in rows if no == 1), None)
        names = None
        if header is not None:
            names = [n.lower() for n in next(csv.reader(io.StringIO(header.lstrip("﻿"))))]
        for no, line in rows:
            if no == 1 or line.strip() == "":
                continue
            fields = next(csv.reader(io.StringIO(line)), [""])
            need = ["date", "base_currency", "target_currency", "rate"]
            if names is None or any(n not in names for n in need):
                rejected.append((uid, no, line, "missing_column"))
                continue
            if len(fields) != len(names):
                rejected.append((uid, no, line, "bad_shape"))
                continue
            v = {n: fields[names.index(n)] for n in need}
            if any(v[n] == "" for n in need):
                rejected.append((uid, no, line, "missing_value"))
                continue
            try:
                date = dt.date.fromisoformat(v["date"]) if _ISO.match(v["date"]) else None
            except ValueError:
                date = None
            if date is None:
                rejected.append((uid, no, line, "bad_date"))
                continue
            if not _DECIMAL.match(v["rate"]):
                rejected.append((uid, no, line, "bad_rate"))
                continue
            accepted.append((uid, no, date, v["base_currency"], v["target_currency"], float(v["rate"])))
    return accepted, rejected


def test_csv_upload_parsing(spark, data_dir):
    accepted, rejected = _csv_brute(_rows(data_dir, "upload_lines"))
    _check(runs.csv_rates_load(spark, data_dir), accepted, "csv_rates_load")
    _check(runs.csv_upload_rejects(spark, data_dir), rejected, "csv_upload_rejects")


def test_missing_stored_table_counts_as_empty(spark, data_dir, tmp_path):
    from fxrates.operators import loading
    from fxrates.sources.tables import read_table, scan_rates_table

    missing = scan_rates_table(spark, str(tmp_path / "no-such-table"))
    assert missing.count() == 0
    incoming = loading.daily_incoming(read_table(spark, data_dir, "daily_responses"))
    kept = loading.anti_join_existing(incoming, missing)
    assert kept.count() == incoming.count() > 0
    assert loading.anti_join_existing(incoming.limit(0), read_table(spark, data_dir, "exchange_rates")).count() == 0
