"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by a pseudo-random rotation (three rounds of sign flips and
a fast Hadamard transform) and hashed to the signed axis it is nearest to.
Several rotations give several tables.  A query probes the buckets of its
largest coordinates in each table, all candidates found there are ranked by
their exact inner product, and an audit against a full scan widens the probes
until the wanted recall is reached.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxrates.llm.storage import materialize
from fxrates.llm.vectors import matrix, vectors_of, widen

TABLES = 4
BUCKET_ROWS = 4_000
QUERY_ROWS = 4_000


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Rows of ``x`` (zero-padded to a power of two) after the table's pseudo-random rotation."""
    width = 1 << max(x.shape[1] - 1, 0).bit_length()
    x = widen(x, width)
    signs = np.random.default_rng(1000 + table).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        x = x * flip
        h = 1
        while h < width:
            pairs = x.reshape(len(x), width // (2 * h), 2, h)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
            x = x.reshape(len(x), width)
            h *= 2
        x = x / np.sqrt(width)
    return x


def ranked_axes(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each row, nearest first: 2 * axis, plus 1 if negative."""
    turned = rotate(x, table)
    both = np.stack((turned, -turned), axis=2).reshape(len(x), -1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def buckets(vector: Column, width: int, probes: int) -> Column:
    """array<int> of a vector column: for every table its ``probes`` nearest buckets."""

    @F.pandas_udf("array<int>")
    def hashed(values: pd.Series) -> pd.Series:
        x = widen(matrix(values), width)
        found = [ranked_axes(x, t, probes) + t * 4 * width for t in range(TABLES)]
        return pd.Series(list(np.concatenate(found, axis=1).astype(np.int32)))

    return hashed(vector)


def enough_probes(sample: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """Smallest number of probes that finds ``recall`` of the true neighbours within ``sample``."""
    scores = queries @ sample.T
    k = min(k, len(sample))
    true = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    best = np.full(true.shape, np.iinfo(np.int64).max)
    for t in range(TABLES):
        order = ranked_axes(queries, t, 4 * sample.shape[1])
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(order.shape[1])[None, :], axis=1)
        own = ranked_axes(sample, t, 1)[:, 0]
        best = np.minimum(best, np.take_along_axis(place, own[true], axis=1))
    return int(np.quantile(best, recall, method="higher")) + 1


def nearest(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` largest inner products of each query, other rows only.

    Equal scores are ordered by id.  Vectors that are null, empty, zero or hold
    null or non-finite components take no part.  Queries whose buckets hold
    fewer than ``k`` others are searched again in all buckets, so with fewer than
    ``k`` candidates all come back; an empty table gives no rows.
    The number of probes is set on up to 8000 candidates and 200 queries.
    """
    rows = materialize(vectors_of(candidates, id_column, vector_column), "candidates")
    asked = materialize(vectors_of(queries, id_column, vector_column), "queries")
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("width")).first()
    wide = asked.agg(F.max(F.size("v")).alias("width"), F.count(F.lit(1)).alias("n")).first()
    width = max(sizes["width"] or 1, wide["width"] or 1)

    def drawn(table: DataFrame, n: int, most: int) -> np.ndarray:
        draw = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1_000_000)) / 1e6
        found = table.where(draw < most / max(n, 1)).select("v").toPandas()
        return widen(matrix(found["v"]), width)

    sample, asking = drawn(rows, sizes["n"], 8000), drawn(asked, wide["n"], 200)
    axes = 2 * (1 << max(width - 1, 0).bit_length())
    probes = min(enough_probes(sample, asking, k + 1, recall), axes) if len(sample) and len(asking) else axes

    found = materialize(_scored(rows, asked, sizes["n"], wide["n"], width, probes, k), "neighbours")
    if probes < axes:
        enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, sizes["n"] - 1)).select("query_id")
        short = materialize(asked.join(enough, F.col("id") == F.col("query_id"), "left_anti"), "short-queries")
        n = short.count()
        if n:
            again = _scored(rows, short, sizes["n"], n, width, axes, k)
            found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(again)
    top = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))), 1, k)
    ranked = found.groupBy("query_id").agg(top.alias("top")).select("query_id", F.posexplode("top").alias("at", "x"))
    return ranked.select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias("id"), (-F.col("x.far")).alias("score")
    )


def _scored(rows: DataFrame, asked: DataFrame, n: int, n_asked: int, width: int, probes: int, k: int) -> DataFrame:
    """(query_id, id, score) of the best ``k`` and some more of the candidates that share a bucket with each query."""
    # Buckets and their queries are dealt into cells of bounded size.
    parts = max(1, -(-n // (BUCKET_ROWS * 8)))
    turns = max(1, -(-n_asked // QUERY_ROWS))

    def dealt(table: DataFrame, probes: int, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        found = table.withColumn("bucket", F.explode(buckets(F.col("v"), width, probes)))
        found = found.withColumn(own, F.pmod(F.xxhash64("id", F.lit(5)), F.lit(n_own)).cast("int"))
        return found.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    left = dealt(rows, 1, "part", parts, "turn", turns)
    right = dealt(asked, probes, "turn", turns, "part", parts)

    def best(cell: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(cell) or not len(asking):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        cell = cell.sort_values("id")
        ids, who = cell["id"].to_numpy(), asking["id"].to_numpy()
        x, q = widen(matrix(cell["v"]), width), widen(matrix(asking["v"]), width)
        out = []
        for start in range(0, len(q), 512):
            scores = q[start : start + 512] @ x.T
            scores[who[start : start + 512, None] == ids[None, :]] = -np.inf
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            value = np.take_along_axis(scores, top, axis=1)
            there = np.isfinite(value)
            asked_by = np.broadcast_to(who[start : start + 512, None], top.shape)
            out.append(pd.DataFrame({"query_id": asked_by[there], "id": ids[top][there], "score": value[there]}))
        return pd.concat(out)

    keys = ["bucket", "part", "turn"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(best, "query_id long, id long, score double")
    # The same neighbour may come from several tables; its score may then differ in the last bits.
    return found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
