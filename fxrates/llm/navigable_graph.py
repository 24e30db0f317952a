"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Vectors are inserted in batches and searched in batches: every step expands
the best unexpanded entries of all beams at once, so the work is array
operations rather than a Python loop per vector.

Near copies do not enter the graph one by one.  A vector whose cosine with a
graph node reaches ``attach`` becomes a member of that node.  A group of
thousands of near copies is then a handful of nodes with long member lists,
and the graph stays navigable.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, field

import numpy as np

LINKS = 24
EXPAND = 4


@dataclass
class SmallWorldGraph:
    """nodes: indices into ``vectors``; layers[0] links all of them, each higher layer about a 16th.

    ``strays`` are nodes that a search does not reach by their links.  Every search looks at them directly.
    """

    vectors: np.ndarray
    nodes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    layers: list[np.ndarray] = field(default_factory=list)
    leader: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    strays: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``nodes`` and cosines of up to ``beam`` near nodes per query, best first; -1 fills up."""
        n = len(self.nodes)
        if not n:
            return np.full((len(queries), 1), -1), np.full((len(queries), 1), -np.inf)
        points = self.vectors[self.nodes]
        entry = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:0:-1]:
            entry = _beam_search(points, layer, queries, entry, 4)[0][:, :1]
        near, sims = _beam_search(points, self.layers[0], queries, entry, min(beam, n))
        if not len(self.strays):
            return near, sims
        known = np.isin(near, self.strays)
        near = np.concatenate((np.where(known, -1, near), np.broadcast_to(self.strays, (len(near), len(self.strays)))), axis=1)
        sims = np.concatenate((np.where(known, -np.inf, sims), queries @ points[self.strays].T), axis=1)
        order = np.argsort(-sims, axis=1, kind="stable")[:, : min(beam, n)]
        return np.take_along_axis(near, order, axis=1), np.take_along_axis(sims, order, axis=1)

    def dumps(self) -> bytes:
        """The graph without its vectors."""
        out = io.BytesIO()
        layers = {f"l{i}": x.astype(np.int32) for i, x in enumerate(self.layers)}
        np.savez_compressed(out, nodes=self.nodes, leader=self.leader, strays=self.strays, **layers)
        return out.getvalue()

    @classmethod
    def loads(cls, data: bytes, vectors: np.ndarray) -> SmallWorldGraph:
        with np.load(io.BytesIO(data)) as x:
            layers = [x[f"l{i}"] for i in range(len(x.files) - 3)]
            return cls(vectors, x["nodes"], layers, x["leader"], x["strays"])


def _beam_search(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search from ``entry``, which keeps the ``beam`` nearest nodes seen."""
    q = len(queries)
    everyone = np.arange(q)[:, None]
    seen = np.zeros((q, len(points) + 1), bool)  # the last column takes the missing links
    seen[everyone, entry] = True
    ids = np.full((q, beam), -1)
    sims = np.full((q, beam), -np.inf, np.float32)
    done = np.ones((q, beam), bool)
    width = min(beam, entry.shape[1])
    ids[:, :width] = entry[:, :width]
    sims[:, :width] = np.einsum("qkd,qd->qk", points[entry[:, :width]], queries)
    done[:, :width] = False
    active = np.arange(q)
    while len(active):
        open_sims = np.where(done[active], -np.inf, sims[active])
        k = min(EXPAND, beam)
        pick = np.argpartition(-open_sims, k - 1, axis=1)[:, :k]
        rows = np.arange(len(active))[:, None]
        usable = np.isfinite(open_sims[rows, pick])
        done[active[:, None], pick] = True
        near = np.where(usable[:, :, None], links[ids[active[:, None], pick]], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near = np.where(seen[active[:, None], near], -1, near)
        seen[active[:, None], near] = True
        seen[active, -1] = False
        found = np.einsum("qkd,qd->qk", points[near], queries[active])
        found[near < 0] = -np.inf
        all_sims = np.concatenate((sims[active], found), axis=1)
        best = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
        ids[active] = np.concatenate((ids[active], near), axis=1)[rows, best]
        done[active] = np.concatenate((done[active], near < 0), axis=1)[rows, best]
        sims[active] = all_sims[rows, best]
        active = active[~done[active].all(axis=1)]
    order = np.argsort(-sims, axis=1, kind="stable")
    return ids[everyone, order], sims[everyone, order]


def _link(links: np.ndarray, points: np.ndarray, new: np.ndarray, near: np.ndarray, sims: np.ndarray) -> None:
    """Give new nodes their neighbours and offer the new nodes to these in turn."""
    order = np.argsort(-sims, axis=1, kind="stable")[:, : LINKS // 2]
    rows = np.arange(len(new))[:, None]
    near, sims = near[rows, order], sims[rows, order]
    links[new, : near.shape[1]] = np.where(np.isfinite(sims), near, -1)
    source = np.repeat(new, near.shape[1])[np.isfinite(sims).ravel()]
    target = near.ravel()[np.isfinite(sims).ravel()]
    if not len(target):
        return
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    starts = np.flatnonzero(np.concatenate(([True], target[1:] != target[:-1])))
    for a, b in zip(starts, [*starts[1:], len(target)], strict=True):
        node = target[a]
        offered = np.unique(np.concatenate((links[node][links[node] >= 0], source[a:b])))
        if len(offered) > LINKS:
            # The nearest half keeps the neighbourhood; the rest is spread for long-range steps.
            by_sim = offered[np.argsort(-(points[offered] @ points[node]), kind="stable")]
            far = by_sim[LINKS // 2 :]
            offered = np.concatenate((by_sim[: LINKS // 2], far[:: -(-len(far) // (LINKS // 2))]))
        links[node] = -1
        links[node, : len(offered)] = offered


def build(vectors: np.ndarray, attach: float, beam: int = 48, batch: int = 256, seed: int = 5) -> SmallWorldGraph:
    """Graph over ``vectors`` (unit rows); ``leader[i]`` is the position of i's node in ``nodes``."""
    n = len(vectors)
    vectors = vectors.astype(np.float32)
    graph = SmallWorldGraph(vectors, leader=np.full(n, -1))
    rng = np.random.default_rng(seed)
    # A node's height follows a geometric law; positions are drawn so that node 0 is on every layer.
    height = np.minimum(rng.geometric(15 / 16, n) - 1, 3)
    layers = [np.full((n, LINKS), -1) for _ in range(4)]
    height[:1] = 3
    for start in range(0, n, batch):
        block = np.arange(start, min(start + batch, n))
        graph.layers = layers
        near, sims = graph.search(vectors[block], beam)
        own = sims[:, 0] >= attach
        graph.leader[block[own]] = near[own, 0]
        fresh, among = block[~own], np.flatnonzero(~own)
        inner = vectors[fresh] @ vectors[fresh].T
        chosen: list[int] = []
        first = len(graph.nodes)
        for i in range(len(fresh)):
            close = inner[i, chosen]
            if len(chosen) and close.max() >= attach:
                graph.leader[fresh[i]] = first + int(close.argmax())
            else:
                graph.leader[fresh[i]] = first + len(chosen)
                chosen.append(i)
        if not chosen:
            continue
        new = np.arange(first, first + len(chosen))
        graph.nodes = np.concatenate((graph.nodes, fresh[chosen]))
        points = vectors[graph.nodes]
        inner = inner[np.ix_(chosen, chosen)].copy()
        np.fill_diagonal(inner, -np.inf)
        candidates = np.concatenate((near[among[chosen]], np.broadcast_to(new, (len(new), len(new)))), axis=1)
        _link(layers[0], points, new, candidates, np.concatenate((sims[among[chosen]], inner), axis=1))
        for level in range(1, 4):
            upper = np.flatnonzero(height[: len(graph.nodes)] >= level)
            fresh_upper = upper[upper >= first]
            if len(fresh_upper):
                cosines = points[fresh_upper] @ points[upper].T
                cosines[fresh_upper[:, None] == upper[None, :]] = -np.inf
                _link(layers[level], points, fresh_upper, np.broadcast_to(upper, cosines.shape), cosines)
    graph.layers = [x[: len(graph.nodes)] for x in layers]
    missed = [np.zeros(0, np.int64)]
    for start in range(0, len(graph.nodes), 512):
        own = np.arange(start, min(start + 512, len(graph.nodes)))
        near = graph.search(vectors[graph.nodes[own]], beam)[0]
        missed.append(own[(near != own[:, None]).all(axis=1)])
    graph.strays = np.concatenate(missed)
    return graph
