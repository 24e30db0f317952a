"""Duplicate embeddings and nearest neighbours against full comparisons."""

import numpy as np
import pytest

from fxrates.llm import embedding_duplicates, nearest_neighbours
from fxrates.llm.navigable_graph import SmallWorldGraph, build

ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 16))
    copies = np.repeat(base[:3], [150, 20, 2], axis=0)
    x = np.concatenate((base, copies + rng.normal(size=copies.shape) * 0.25, base[5:7], 1e3 * base[7:8]))
    return x.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(10_000 + i, v, "x") for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")


def test_duplicates_equal_all_pairs(table, vectors):
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(x))
    for _ in x:
        label = np.minimum(label, np.where(linked, label, len(x)).min(axis=1))
    rows = {r["id"]: r for r in embedding_duplicates.embedding_duplicates(table, least=0.9).collect()}
    assert len(rows) == len(x) + len(ODD)
    assert [rows[i]["n_links"] for i in range(len(x))] == linked.sum(axis=1).tolist()
    assert [rows[i]["component_id"] for i in range(len(x))] == label.tolist()
    assert all(rows[10_000 + i][1:] == (0, 10_000 + i) for i in range(len(ODD)))


def test_rare_copies_are_found_in_a_large_graph():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(5000, 96))
    near = x[::25] + rng.normal(size=(200, 96)) * 0.45
    x, near = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, near))
    graph = build(x, attach=0.9)
    graph = SmallWorldGraph.loads(graph.dumps(), x.astype(np.float32))
    own = np.arange(len(graph.nodes))
    found = np.concatenate([graph.search(graph.vectors[graph.nodes[part]], 48)[0][:, 0] for part in np.array_split(own, 10)])
    assert found.tolist() == own.tolist()
    beam = embedding_duplicates.audited_beam(graph, 0.9)
    counts, _ = embedding_duplicates._count_links(graph, own, x, own[:200] + 10_000, near, 0.9, beam)
    assert counts.tolist() == (near @ x.T >= 0.9).sum(axis=1).tolist() and counts.sum() > 50


def test_one_search_counts_the_links_of_both_sides(vectors):
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    asked, own = x[::2], x[1::2]
    back = np.zeros(len(own), np.int64)
    counts, _ = embedding_duplicates._count_links(
        build(own, attach=0.9), np.arange(len(own)), own, np.arange(len(asked)) + 10_000, asked, 0.9, 32, back
    )
    linked = asked @ own.T >= 0.9
    assert counts.tolist() == linked.sum(axis=1).tolist() and back.tolist() == linked.sum(axis=0).tolist()


def test_neighbours_are_exactly_scored_and_mostly_found(table, vectors):
    x = vectors.astype(float)
    rows = nearest_neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    assert sorted(found) == list(range(0, len(x), 20))
    hits = 0
    for q, own in found.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        assert len(own) == 10 and [s for _, s in own] == sorted((s for _, s in own), reverse=True)
        assert np.allclose([scores[i] for i, _ in own], [s for _, s in own])
        hits += len({i for i, _ in own} & set(np.argsort(-scores, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_empty_and_tiny_tables(table):
    assert embedding_duplicates.embedding_duplicates(table.limit(0)).count() == 0
    assert nearest_neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
    few = table.where("vec_id < 3")
    assert nearest_neighbours.nearest(few, few, k=20).count() == 6


def test_vectors_without_any_link(spark):
    x = np.eye(12)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = embedding_duplicates.embedding_duplicates(rows).collect()
    assert sorted(map(tuple, found)) == [(i, 0, i) for i in range(12)]


@pytest.mark.parametrize("n", [2, 15, 21])
def test_queries_get_all_neighbours_of_small_tables(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 64))
    few = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = nearest_neighbours.nearest(few, few, k=20, recall=0.5).collect()
    found = {q: [r["id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == q] for q in range(n)}
    for q in range(n):
        assert found[q] == [int(i) for i in np.argsort(-(x @ x[q]), kind="stable") if i != q][:20]
