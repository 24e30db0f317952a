"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least a threshold.  Candidates come from MinHash tables whose
keys combine one entry of a collection A with one entry of a collection B.
With ``m`` entries in each collection there are ``m * m`` tables, but only
``2 * m`` entries need to be hashed, so the minhash work grows with the square
root of the number of tables.

Documents that meet in any table form a candidate group.  Groups are compared
on the full shingle sets, in blocks that never outgrow a task.  A block gives
back only the links that join its documents together, never all pairs.  A group
of many blocks is dealt twice at random, which joins most of its near copies;
only the documents left outside meet all others, so no component is missed and
the work grows with the documents that are hard to place, not with all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fxrates.llm.components import connected_components
from fxrates.llm.joins import join_unique
from fxrates.llm.storage import materialize
from fxrates.llm.words import mix, shingles

ENTRIES = 7
HASHES_PER_ENTRY = 3
BLOCK = 256
SAMPLED = 4_000


def _seeds() -> np.ndarray:
    n = 2 * ENTRIES * HASHES_PER_ENTRY
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def minhash_entries(found: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The entries of both collections, A first: each mixes HASHES_PER_ENTRY minhashes."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):  # bounds memory for very long texts
        part = found[start : start + 4096, None] * seeds
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0), out=least)
    out = np.zeros(2 * ENTRIES, np.uint64)
    for column in least.reshape(2 * ENTRIES, HASHES_PER_ENTRY).T:
        out = mix(out ^ column)
    return out.view(np.int64)


def sketch(text: Column, width: int = 5) -> Column:
    """struct<n_shingles, set_hash, entries>; a text without words has 0 shingles and null hashes."""

    @F.pandas_udf("n_shingles long, set_hash binary, entries array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        seeds, rows = _seeds(), []
        for t in texts:
            found = shingles(t if isinstance(t, str) else None, width)
            if len(found):
                whole = np.array([found.sum(), mix(found).sum()], np.uint64).tobytes()
                rows.append((len(found), whole, minhash_entries(found, seeds)))
            else:
                rows.append((0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_hash", "entries"])

    return sketched(text)


def _first_of_frequent_keys(rows: DataFrame, documents: int) -> DataFrame:
    """(key, first): the smallest id of each table key that about a 200th of all documents share.

    Which keys are frequent is judged by SAMPLED to twice as many documents, so
    there are fewer than 20,000.  One that goes unnoticed is only grouped slower.
    """
    some = rows.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(max(1, documents // SAMPLED))) == 0)
    keys = some.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SAMPLED // 200).select("key")
    keys = materialize(keys, "frequent-keys")
    return materialize(rows.join(F.broadcast(keys), "key").groupBy("key").agg(F.min("id").alias("first")), "first-ids")


def candidate_groups(sketches: DataFrame) -> DataFrame:
    """(id, group_id) of documents that share a table key with another one, directly or through others.

    Documents with a frequent key are linked to its smallest id where they lie;
    the others are grouped by key.
    """
    a, b = F.slice("entries", 1, ENTRIES), F.slice("entries", ENTRIES + 1, ENTRIES)
    keys = F.flatten(
        F.transform(a, lambda x, i: F.transform(b, lambda y, j: F.xxhash64(x, y, i * ENTRIES + j)))
    )
    rows = sketches.select("id", F.explode(keys).alias("key"))
    first = F.broadcast(_first_of_frequent_keys(rows, sketches.count()))
    shared = rows.join(first, "key").select("id", "first")
    others = rows.join(first, "key", "left_anti").select("id", F.min("id").over(Window.partitionBy("key")).alias("first"))
    found = connected_components(shared.unionByName(others).select(F.col("id").alias("a"), F.col("first").alias("b")))
    roots = found.select(F.col("component").alias("id")).distinct().withColumn("group_id", F.col("id"))
    return found.select("id", F.col("component").alias("group_id")).unionByName(roots)


def links_within(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Boolean matrix of the pairs whose similarity reaches ``percent`` / 100."""
    n = len(sets)
    who = np.repeat(np.arange(n), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, who = flat[order], who[order]
    new = np.concatenate(([True], flat[1:] != flat[:-1]))
    column, times = np.cumsum(new) - 1, np.diff(np.append(np.flatnonzero(new), len(flat)))
    common = times[column] > 1
    column, who = np.unique(column[common], return_inverse=True)[1], who[common]
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        there = np.zeros((n, 4096), np.float32)
        there[who[part], column[part] - start] = 1
        shared += there @ there.T
    shared = shared.astype(np.int64)
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``linked`` connects, one fewer than the nodes of each component."""
    out, left = [], np.ones(len(ids), bool)
    for start in range(len(ids)):
        if left[start]:
            left[start], queue = False, [start]
            while queue:
                i = queue.pop()
                for j in np.flatnonzero(linked[i] & left):
                    left[j] = False
                    out.append((int(ids[i]), int(ids[j])))
                    queue.append(int(j))
    return out


def links_in_cells(dealt: DataFrame, percent: int, width: int) -> DataFrame:
    """(a, b) links that connect the documents of each cell (group_id, i, j) of ``dealt`` (id, text)."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted, so a cell of two blocks is complete when the next one starts."""

        def links(cell: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
            if len(cell) < 2:
                return pd.DataFrame({"a": [], "b": []}, dtype="int64")
            ids = np.array([i for i, _ in cell])
            sets = [s for _, s in cell]
            found = spanning_links(ids, links_within(sets, np.array([len(s) for s in sets]), percent))
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        at, cell, ready = None, [], []
        for rows in batches:
            for i, text, *key in zip(rows["id"], rows["text"], rows["group_id"], rows["i"], rows["j"], strict=True):
                if key != at:
                    ready.append(links(cell))
                    at, cell = key, []
                cell.append((i, shingles(text, width)))
            if ready:
                yield pd.concat(ready)
                ready = []
        yield links(cell)

    placed = dealt.repartition("group_id", "i", "j").sortWithinPartitions("group_id", "i", "j")
    return placed.select("id", "text", "group_id", "i", "j").mapInPandas(compared, "a long, b long")


def _block(blocks: Column, deal: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(deal)), blocks).cast("int")


def _blocks(size: str) -> Column:
    return F.ceil(F.col(size) / BLOCK).cast("int")


def verified_links(texts: DataFrame, groups: DataFrame, percent: int, width: int) -> DataFrame:
    """(a, b) links that connect the documents of each group as all links of at least ``percent`` would.

    ``texts`` has (id, text) and ``groups`` (id, group_id); ``groups`` must be stored.
    """
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    sized = materialize(join_unique(groups, sizes, "group_id").withColumn("blocks", _blocks("size")), "sized-groups")
    large = sized.where("blocks > 1")

    def dealt(members: DataFrame, deal: int) -> DataFrame:
        cells = members.select("id", "group_id", _block(F.col("blocks"), deal).alias("i"), F.lit(0).alias("j"))
        return materialize(links_in_cells(texts.join(cells, "id"), percent, width), "links")

    links = dealt(sized, 0)
    if large.isEmpty():
        return links
    links = links.unionByName(dealt(large, 1))
    return links.unionByName(links_in_cells(texts.join(outsiders(large, links), "id"), percent, width))


def outsiders(large: DataFrame, links: DataFrame) -> DataFrame:
    """(id, group_id, i, j) cells in which all documents meet that ``links`` does not connect yet.

    The largest component of a group needs no comparison within itself.  The
    rest of the group fills the first blocks and meets every block.
    """
    found = large.join(connected_components(links), "id", "left")
    labelled = materialize(found.select("id", "group_id", F.coalesce("component", "id").alias("component")), "labels")
    counts = labelled.groupBy("group_id", "component").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("group_id").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"))
    main = main.select("group_id", "main.*", (F.col("size") - F.col("main.n")).alias("n_rest")).where("n_rest > 0")
    main = main.select("group_id", F.col("component").alias("main"), _blocks("n").alias("m"), _blocks("n_rest").alias("r"))
    inside = F.col("component") == F.col("main")
    own = F.when(inside, F.col("r") + _block(F.col("m"), 2)).otherwise(_block(F.col("r"), 2))
    met = F.when(inside, F.col("r")).otherwise(F.col("r") + F.col("m"))
    cells = join_unique(labelled, main, "group_id").where("main is not null").select(
        "id", "group_id", own.alias("own"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other")
    )
    return cells.select("id", "group_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component_id) for every document of ``docs`` (``id_column``, text).

    ``component_id`` is the smallest id reachable over links of at least
    ``percent`` / 100 similarity, so the document whose id it is can stand for
    all.  Null, empty and blank texts have no shingle and stay alone; texts of
    fewer than ``width`` words are one shingle.  Equal texts always meet.  An
    empty table gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    sketches = materialize(
        texts.select("id", sketch(F.col("text"), width).alias("s")).select("id", "s.*"), "sketches"
    )
    # Equal sets share one representative, so copies cost nothing from here on.
    some = sketches.where("n_shingles > 0")
    first = materialize(some.groupBy("set_hash").agg(F.min("id").alias("first_id")), "distinct-texts")
    distinct = materialize(some.join(first.select(F.col("first_id").alias("id")), "id", "left_semi"), "distinct-sketches")
    groups = materialize(candidate_groups(distinct), "candidate-groups")
    links = verified_links(texts, groups, percent, width)
    merged = connected_components(links).select(F.col("id").alias("first_id"), "component")
    classes = materialize(first.join(merged, "first_id", "left"), "classes")
    return join_unique(sketches, classes, "set_hash").select(
        "id", "n_shingles", F.coalesce("component", "first_id", "id").alias("component_id")
    )
