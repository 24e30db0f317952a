"""Graph analytics and sketches against SQL, brute force and their error bounds."""

import math
import time
from collections import defaultdict

import numpy as np
from fxrates.plans import runs
from tests.oracle import assert_same_rows, duckdb_rows


def test_currency_components_union_find(spark, data_dir):
    _, edges = duckdb_rows(data_dir, "SELECT DISTINCT base_currency, target_currency FROM exchange_rates WHERE rate > 0")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = []
    for group in members.values():
        smallest = min(group)
        expected += [(n, smallest, len(group)) for n in group]
    got = runs.currency_components(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected, context="currency_components")


def _gainful_cycle_fw(edges, eps):
    """Floyd-Warshall on log factors minus log(1+eps): a positive closed walk means a gainful cycle."""
    codes = sorted({c for e in edges for c in e[:2]})
    idx = {c: i for i, c in enumerate(codes)}
    n = len(codes)
    best = np.full((n, n), -np.inf)
    penalty = math.log1p(eps)
    for b, t, r in edges:
        i, j = idx[b], idx[t]
        best[i, j] = max(best[i, j], math.log(r) - penalty)
        best[j, i] = max(best[j, i], -math.log(r) - penalty)
    for k in range(n):
        best = np.maximum(best, best[:, k, None] + best[None, k, :])
        if np.any(np.diag(best) > 1e-12):
            return True
    return bool(np.any(np.diag(best) > 1e-12))


def test_arbitrage_days_brute_force(spark, data_dir):
    _, daily = duckdb_rows(
        data_dir,
        "SELECT date, base_currency, target_currency, min(rate) FROM exchange_rates WHERE rate > 0 GROUP BY ALL",
    )
    by_day = defaultdict(list)
    for d, b, t, r in daily:
        by_day[d].append((b, t, r))
    expected = [
        (d, len({c for e in es for c in e[:2]}), 2 * len(es), _gainful_cycle_fw(es, 0.0005))
        for d, es in by_day.items()
    ]
    got = runs.arbitrage_days(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected, context="arbitrage_days")
    assert any(e[3] for e in expected), "the data set should contain at least one gainful day"


def test_approx_distinct_series_within_bound(spark, data_dir):
    _, exact = duckdb_rows(
        data_dir,
        "SELECT CAST(date_trunc('month', date) AS DATE), count(DISTINCT (base_currency, target_currency)) "
        "FROM exchange_rates GROUP BY 1",
    )
    got = {r["period"]: r["approx_series"] for r in runs.approx_distinct_series(spark, data_dir).collect()}
    assert set(got) == {p for p, _ in exact}
    for period, n in exact:
        assert abs(got[period] - n) <= 0.06 * n, (period, got[period], n)


def test_approx_return_quantiles_rank_error(spark, data_dir):
    _, rets = duckdb_rows(data_dir, "SELECT base_currency, target_currency, ret FROM (" + __import__(
        "fxrates.operators.series", fromlist=["x"]).DAILY_RETURNS_SQL + ")")
    by_series = defaultdict(list)
    for b, t, r in rets:
        by_series[(b, t)].append(r)
    got = runs.approx_return_quantiles(spark, data_dir).collect()
    assert len(got) == len(by_series)
    for row in got:
        values = sorted(by_series[(row["base_currency"], row["target_currency"])])
        n = len(values)
        assert row["n"] == n
        for q, v in ((0.01, row["p01"]), (0.5, row["p50"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1, (row, q)


def test_approx_top_targets_bounds(spark, data_dir):
    _, counts = duckdb_rows(data_dir, "SELECT target_currency, count(*) FROM exchange_rates GROUP BY 1")
    total = sum(c for _, c in counts)
    exact = dict(counts)
    got = {r["target_currency"]: r["est_count"] for r in runs.approx_top_targets(spark, data_dir).collect()}
    for code, c in exact.items():
        if c >= 0.05 * total:
            assert code in got
    for code, est in got.items():
        assert exact[code] >= (0.05 - 0.01) * total
        assert abs(est - exact[code]) <= 0.01 * total


def test_behaviour_clusters_cover_series(spark, data_dir):
    df = runs.currency_behaviour_clusters(spark, data_dir)
    rows = df.collect()
    keys = [(r["base_currency"], r["target_currency"]) for r in rows]
    assert len(keys) == len(set(keys)) > 0
    assert {r["cluster"] for r in rows} <= set(range(4))
    vol = defaultdict(list)
    for r in rows:
        vol[r["cluster"]].append(r["volatility"])
    means = [np.mean(vol[c]) for c in sorted(vol)]
    assert means == sorted(means)
