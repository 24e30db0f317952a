"""Near-duplicate embeddings: small-world graphs per shard, verified cosines, merged components.

Vectors are dealt into shards, and each shard builds a navigable graph of its
own.  Every two shards are then compared by searching all vectors of one in the
graph of the other, which finds the links of both.  A search must return all
graph nodes that could have a linked member, so its beam is widened until it
reaches past them.  Where it starts is decided by an audit of each new graph:
made-up vectors, as far from a node as a linked one can be, must all find it.
Cosines decide in double precision; only one link per graph node and vector
leaves a task, which connects the same vectors as all links would.

A shard is written once.  Search tasks, one for every two shards, read their
graph and their queries from the shared folder, so nothing is shuffled for them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.components import connected_components
from fxrates.llm.navigable_graph import SmallWorldGraph, build
from fxrates.llm.storage import materialize, read_in_task
from fxrates.llm.vectors import matrix, unit, vectors_of, widen
from fxrates.session import new_work_dir

SHARD_ROWS = 100_000
LEAST_SHARDS = 8
BLOCK_ROWS = 8_000
AUDITED = 1_000


def _reach(least: float) -> float:
    """Smallest cosine with a node at which one of its members can still be linked.

    Members are within the linking angle of their node, so twice that angle
    bounds how far a node with a linked member can be.
    """
    return math.cos(min(2 * math.acos(least), math.pi)) - 1e-5


def linked_nodes(graph: SmallWorldGraph, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) pairs close enough for a link, after widening the beam as far as needed."""
    reach, pairs = _reach(least), []
    pending = np.arange(len(queries))
    points = graph.vectors[graph.nodes]
    while len(pending):
        full = beam >= len(points)
        again = []
        for part in np.array_split(pending, -(-len(pending) // 512)):
            if full:
                close = queries[part] @ points.T >= reach
                who, node = np.nonzero(close)
                pairs.append((part[who], node))
                continue
            near, sims = graph.search(queries[part], beam)
            close = (sims >= reach) & (near >= 0)
            cut_off = close[:, -1]
            again.append(part[cut_off])
            who, at = np.nonzero(close & ~cut_off[:, None])
            pairs.append((part[who], near[who, at]))
        pending = np.concatenate(again) if again else pending[:0]
        beam *= 4
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def audited_beam(graph: SmallWorldGraph, least: float) -> int:
    """Smallest beam with which AUDITED nodes are all found from made-up vectors near them.

    A linked vector lies one linking angle from a member of the node, and the
    member up to another one from the node; the audit goes both in random directions.
    """
    rng = np.random.default_rng(11)
    nodes = np.unique(np.linspace(0, len(graph.nodes) - 1, AUDITED).astype(int))
    queries = graph.vectors[graph.nodes[nodes]].astype(np.float64)
    for _ in range(2 if queries.shape[1] > 1 else 0):
        aside = rng.normal(size=queries.shape)
        aside = unit(aside - (aside * queries).sum(axis=1, keepdims=True) * queries)
        queries = least * queries + math.sqrt(1 - least * least) * aside
    queries, beam = queries.astype(np.float32), 32
    while beam < len(graph.nodes):
        near = np.concatenate([graph.search(q, beam)[0] for q in np.array_split(queries, -(-len(queries) // 512))])
        missed = (near != nodes[:, None]).all(axis=1)
        if not missed.any():
            break
        nodes, queries, beam = nodes[missed], queries[missed], 2 * beam
    return beam


def _count_links(
    graph: SmallWorldGraph,
    members: np.ndarray,
    exact: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    least: float,
    beam: int,
    back: np.ndarray | None = None,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Number of vectors in the shard linked with each query, and one (query, id) link for each node.

    ``back`` counts the same links for the vectors of the shard; the numbers are added to it.
    """
    counts, links = np.zeros(len(queries), np.int64), []
    who, node = linked_nodes(graph, queries.astype(np.float32), least, beam)
    order = np.argsort(node, kind="stable")
    who, node = who[order], node[order]
    by_node = np.argsort(graph.leader, kind="stable")
    bounds = np.searchsorted(graph.leader[by_node], np.arange(len(graph.nodes) + 1))
    starts = np.searchsorted(node, np.unique(node))
    for a, b in zip(starts, [*starts, len(node)][1:], strict=True):
        own = by_node[bounds[node[a]] : bounds[node[a] + 1]]
        for q in np.array_split(who[a:b], -(-(b - a) // 1024)):
            first = np.full(len(q), np.iinfo(np.int64).max)
            for m in np.array_split(own, -(-len(own) // 4096)):
                linked = queries[q] @ exact[m].T >= least
                linked &= ids[q][:, None] != members[m][None, :]
                counts[q] += linked.sum(axis=1)
                if back is not None:
                    back[m] += linked.sum(axis=0)
                first = np.minimum(first, np.where(linked, members[m], np.iinfo(np.int64).max).min(axis=1))
            some = first < np.iinfo(np.int64).max
            links.extend(zip(ids[q][some].tolist(), first[some].tolist(), strict=True))
    return counts, links


def embedding_duplicates(
    table: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(id, n_links, component_id) for every row of ``table``.

    Two vectors are linked when their cosine is at least ``least`` (0.5 to 1);
    ``component_id`` is the smallest id reachable over links.  Vectors that are
    null, empty, zero or hold null or non-finite components link with nothing.
    Ids must be unique; other columns are not read; an empty table gives no rows.
    """
    rows = materialize(vectors_of(table, id_column, vector_column), "vectors")
    n = rows.count()
    shards = max(LEAST_SHARDS, -(-n // SHARD_ROWS))
    path = new_work_dir(table.sparkSession, "graphs")

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        exact = unit(matrix(rows["v"]))
        graph = build(exact, attach=least)
        row = {
            "shard": rows["shard"].iloc[0],
            "graph": graph.dumps(),
            "beam": audited_beam(graph, least),
            "ids": rows["id"].to_numpy(np.int64).tobytes(),
            "exact": exact.tobytes(),
        }
        return pd.DataFrame([row])

    def shard_of(number: int, *more: str) -> dict | None:
        """A shard's ids and unit vectors, and ``more`` of its columns; None if it got no vector."""
        found = read_in_task(f"{path}/shard={number}", ["ids", "exact", *more])
        if found is None:
            return None
        row = found.to_pylist()[0]
        ids = np.frombuffer(row["ids"], np.int64)
        return row | {"ids": ids, "exact": np.frombuffer(row["exact"]).reshape(len(ids), -1)}

    def searched(tasks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task in (int(t) for rows in tasks for t in rows["id"]):
            # Task numbers go once round the shards for each distance between two of them.
            first, second = task % shards, (task + task // shards) % shards
            own = shard_of(first, "graph", "beam")
            asked = own if first == second else shard_of(second)
            if own is None or asked is None:
                continue
            width = max(asked["exact"].shape[1], own["exact"].shape[1])
            exact, queries = widen(own["exact"], width), widen(asked["exact"], width)
            graph = SmallWorldGraph.loads(own["graph"], exact.astype(np.float32))
            # Vectors of one shard ask about each other; between two shards only one side asks.
            back = None if first == second else np.zeros(len(exact), np.int64)
            for start in range(0, len(queries), BLOCK_ROWS):
                part = slice(start, start + BLOCK_ROWS)
                ids = asked["ids"][part]
                counts, links = _count_links(graph, own["ids"], exact, ids, queries[part], least, own["beam"], back)
                yield found_links(ids, counts, links)
            if back is not None:
                yield found_links(own["ids"], back, [])

    def found_links(ids: np.ndarray, counts: np.ndarray, links: list[tuple[int, int]]) -> pd.DataFrame:
        some = counts > 0
        out = {
            "a": [*ids[some].tolist(), *(a for a, _ in links)],
            "b": [*[None] * int(some.sum()), *(b for _, b in links)],
            "n": [*counts[some].tolist(), *[0] * len(links)],
        }
        return pd.DataFrame({k: pd.array(v, "Int64") for k, v in out.items()})

    placed = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    graphs = placed.groupBy("shard").applyInPandas(built, "shard int, graph binary, beam int, ids binary, exact binary")
    graphs.write.partitionBy("shard").parquet(path)
    pairs = shards * (shards + 1) // 2
    found = materialize(
        table.sparkSession.range(0, pairs, 1, pairs).mapInPandas(searched, "a long, b long, n long"), "links"
    )
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    merged = connected_components(found.where("b is not null").select("a", "b"))
    return (
        table.select(F.col(id_column).alias("id"))
        .join(counts, "id", "left")
        .join(merged, "id", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
