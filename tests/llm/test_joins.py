"""Joins and components on made-up rows in which one key is far more frequent than the others."""

from collections import Counter

from fxrates.llm import joins
from fxrates.llm.components import connected_components


def test_frequent_and_null_keys_join_like_others(spark, monkeypatch):
    monkeypatch.setattr(joins, "LEAST_ROWS", 5)
    keys = [7] * 40 + [None] * 20 + [8] * 10 + list(range(100, 120))
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    unique = spark.createDataFrame([(7, "hub"), (100, "one"), (None, "never")], "key long, name string")
    assert set(joins.frequent(rows, "key")) == {7, None, 8}
    found = joins.join_unique(rows, unique, "key")
    assert found.columns == ["key", "id", "name"]
    names = {7: "hub", 100: "one"}
    assert Counter(map(tuple, found.collect())) == Counter((k, i, names.get(k)) for i, k in enumerate(keys))
    assert joins.join_unique(rows.limit(0), unique, "key").count() == 0


def test_components_around_hubs(spark, monkeypatch):
    monkeypatch.setattr(joins, "LEAST_ROWS", 5)
    edges = [(i, 0) for i in range(1, 60)] + [(99, i) for i in range(60, 99)] + [(200, 201), (201, 202)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 60)} | {i: 60 for i in range(61, 100)} | {201: 200, 202: 200}
