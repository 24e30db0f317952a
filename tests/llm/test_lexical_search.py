"""Ranked search against a full scan of all documents for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fxrates.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scanned(docs, queries, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        found, asked = [], set(terms(text))
        for doc_id, c in counted:
            length = 50 + 50 * sum(c.values()) * n // max(total, 1)
            score = 0
            for t in asked & set(c):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * length))
            if score > 0:
                found.append((-score, -1 if doc_id is None else doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_ranks_equal_a_full_scan(spark, k, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERM_BYTES", 5000)  # several rounds of terms
    rng = np.random.default_rng(k)
    words = np.array([f"w{i}" for i in range(300)] + ["ÄB", "x_y", "A1", "ß", "中文", "don't"])
    odds = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=odds / odds.sum()))
    docs = [(int(i), text(rng.integers(1, 60))) for i in rng.permutation(700)]
    docs += [(1000 + i, docs[0][1]) for i in range(100)]  # copies score alike
    docs += [(2000, None), (2001, ""), (2002, " .,- "), (2003, text(30_000)), (3, docs[5][1]), (None, docs[5][1])]
    queries = [(i, text(rng.integers(1, 40))) for i in range(70)] + [(99, None), (98, "..."), (5, "unknown"), (5, "w1 W1 w2")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, size int").repartition(5)
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, query int")
    rows = [(r[0], r[1], -1 if r[2] is None else r[2], r[3]) for r in lexical_search.search(table, asked, k).collect()]
    assert len(rows) == len(want := scanned(docs, queries, k))
    assert [x for x, y in zip(sorted(rows), want, strict=True) if x != y][:3] == []


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a")], none.schema)
    assert lexical_search.search(none, one).count() == lexical_search.search(one, none).count() == 0
