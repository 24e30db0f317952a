"""Ranked lexical search over all documents, for a table of query texts.

Documents are indexed in slices.  The terms of the queries are dealt to owners,
the rarest terms to the first.  A query starts with its rarest terms: for every
slice a bundle with the scores that its documents have so far goes from owner to
owner, and each adds what its own terms contribute.  A bundle drops a document
once the owners still to come cannot lift it to the k-th best of its slice, so
bundles stay small while the result stays exact.  Scores are whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxrates.llm.storage import materialize

OWNERS = 4
#: Queries whose scores are in one task at a time.
BUNDLE = 64
#: Most bytes of query terms that are sent to all executors at once; more go in several rounds.
TERM_BYTES = 1 << 26
#: A term in a document contributes less than its weight times this.
MOST = 1_000_000

#: Letters, digits and everything beyond ASCII make terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)

POSTINGS = "slice long, term string, at array<int>, tf array<int>, size array<int>, doc_ids array<{}>, sizes array<int>"
SCORES = "slice long, bundle int, query int, at array<int>, scores array<long>"


def terms(text: str | None) -> list[str]:
    """All terms of a text, in order."""
    found = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()
    return [x.decode("utf-8", "surrogatepass") for x in found]


def query_terms(queries: DataFrame) -> DataFrame:
    """(query, bundle, term): each query's terms once, queries numbered from 0."""

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(set(terms(t))))

    found = queries.select("query", F.explode(split("text")).alias("term"))
    return found.withColumn("bundle", (F.col("query") / BUNDLE).cast("int"))


def index(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Postings of the ``wanted`` (term) terms, one row per slice and term, and a row per slice without a term.

    That row holds the slice's doc_ids in order and how many terms each document has.
    """
    rounds = 1 + (wanted.agg(F.sum(F.length("term") + 60)).first()[0] or 0) // TERM_BYTES
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = None
    for turn in range(rounds):
        own = wanted.where(F.pmod(F.xxhash64("term"), F.lit(rounds)) == turn).toPandas()["term"]
        shared = docs.sparkSession.sparkContext.broadcast({t.encode("utf-8", "surrogatepass"): t for t in own})

        def indexed(batches: Iterator[pd.DataFrame], shared=shared, first=turn == 0) -> Iterator[pd.DataFrame]:
            vocabulary = shared.value
            for rows in batches:
                rows = rows.sort_values("doc_id", na_position="first", kind="stable")
                lists, sizes = defaultdict(list), []
                for at, text in enumerate(rows["text"]):
                    words = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()
                    sizes.append(len(words))
                    for word, tf in Counter(filter(vocabulary.__contains__, words)).items():
                        lists[word].append((at, tf, len(words)))
                number = int(rows["_slice"].iloc[0])
                out = [(number, vocabulary[w], *map(list, zip(*found, strict=True)), None, None) for w, found in lists.items()]
                if first:
                    names = [None if pd.isna(x) else x for x in rows["doc_id"].astype(object)]
                    out.append((number, None, None, None, None, names, sizes))
                yield pd.DataFrame(out, columns=["slice", "term", "at", "tf", "size", "doc_ids", "sizes"])

        # The number of a batch's first row names its slice.
        numbered = docs.select("doc_id", "text").withColumn("_slice", F.monotonically_increasing_id())
        part = materialize(numbered.mapInPandas(indexed, POSTINGS.format(kind)), "postings")
        found = part if found is None else found.unionByName(part)
    return found


def weighted(postings: DataFrame, asked: DataFrame, n: int) -> DataFrame:
    """(term, weight, owner, bundle, queries, later) for every term that a document holds.

    ``later`` is the total weight of each query's terms with owners after this one.
    """
    df = postings.where("term is not null").groupBy("term").agg(F.sum(F.size("at")).alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2.0 * n) + 2) / (2 * F.col("df") + 1)))
    owner = F.least(F.lit(OWNERS - 1), F.floor(OWNERS * F.log("df") / F.log(F.lit(n + 1.0)))).cast("int")
    own = asked.join(df.select("term", weight.alias("weight"), owner.alias("owner")), "term")
    after = Window.partitionBy("query").orderBy(-F.col("owner")).rangeBetween(Window.unboundedPreceding, -1)
    later = F.coalesce(F.sum("weight").over(after), F.lit(0))
    each = own.withColumn("later", later).groupBy("term", "weight", "owner", "bundle")
    return each.agg(F.collect_list(F.struct("query", "later")).alias("q")).select(
        "term", "weight", "owner", "bundle", F.col("q.query").alias("queries"), F.col("q.later").alias("later")
    )


def _stage(n: int, total: int, k: int, last: bool):
    """What one owner does with the bundles of a slice and its own postings there."""

    def added(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        ends = [int(at.max()) for table in (bundles, postings) for at in table["at"] if len(at)]
        scores = np.zeros((BUNDLE, max(ends, default=-1) + 1), np.int64)
        later = np.full(BUNDLE, 0 if last else -1, np.int64)  # unknown where an owner has nothing to add
        for query, at, given in zip(bundles["query"], bundles["at"], bundles["scores"], strict=True):
            scores[query % BUNDLE, at] = given
        columns = (postings[c] for c in ("at", "tf", "size", "weight", "queries", "later"))
        for at, tf, size, weight, queries, rest in zip(*columns, strict=True):
            tf = tf.astype(np.int64)
            length = 50 + 50 * size.astype(np.int64) * n // total
            own = queries % BUNDLE
            scores[np.ix_(own, at)] += weight * (1_000_000_000 * tf // (1000 * tf + 20 * length))
            later[own] = rest
        slice_, bundle = (bundles if len(bundles) else postings)[["slice", "bundle"]].iloc[0]
        out = []
        for i in np.flatnonzero(scores.any(axis=1)):
            there = np.flatnonzero(scores[i])
            own = scores[i, there]
            if len(own) > k and later[i] >= 0:
                least = np.partition(own, len(own) - k)[len(own) - k]
                there, own = (x[own + later[i] * MOST >= least] for x in (there, own))
                if later[i] == 0:  # equal scores go by doc_id, and so by place
                    order = np.argsort(-own, kind="stable")[:k]
                    there, own = there[order], own[order]
            out.append((slice_, bundle, bundle * BUNDLE + i, there, own))
        return pd.DataFrame(out, columns=["slice", "bundle", "query", "at", "scores"])

    return added


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "item_id") -> DataFrame:
    """(``id_column``, rank, doc_id, score): the ``k`` best rows of ``docs`` for every row of ``queries``.

    Both tables have a ``text``.  Only scores above 0 count; equal scores are
    ordered by doc_id, nulls first.  Null texts and texts without a term match
    nothing.  Repeated rows are searched and found each on its own.  An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    numbered = queries.select(F.col(id_column).alias("item"), "text").withColumn("_row", F.monotonically_increasing_id())
    numbered = materialize(numbered, "queries")
    # Queries are few beside documents; their numbers have no gaps, so that bundles are full.
    numbered = materialize(numbered.withColumn("query", F.row_number().over(Window.orderBy("_row")) - 1), "numbered-queries")
    asked = materialize(query_terms(numbered), "query-terms")
    postings = index(docs, asked.select("term").distinct())
    slices = postings.where("term is null").select("slice", "doc_ids", "sizes")
    size = slices.select(F.explode("sizes").alias("n")).where("n > 0").agg(F.count(F.lit(1)).alias("n"), F.sum("n").alias("total"))
    n, total = size.first()
    owned = materialize(weighted(postings, asked, n), "term-owners")
    work = postings.where("term is not null").select("slice", "term", "at", "tf", "size").join(owned, "term")
    work = materialize(work, "owned-postings")

    bundles = spark.createDataFrame([], SCORES)
    for owner in range(OWNERS):
        own = work.where(F.col("owner") == owner).select("slice", "bundle", "at", "tf", "size", "weight", "queries", "later")
        pair = bundles.groupBy("slice", "bundle").cogroup(own.groupBy("slice", "bundle"))
        bundles = pair.applyInPandas(_stage(n, total or 1, k, owner == OWNERS - 1), SCORES)

    found = bundles.select("slice", "query", F.explode(F.arrays_zip("at", "scores")).alias("x"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    named = found.join(slices, "slice").select(
        "query", F.element_at("doc_ids", F.col("x.at") + 1).alias("doc_id"), F.col("x.scores").alias("score")
    )
    ranked = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(numbered, "query").select(F.col("item").alias(id_column), "rank", "doc_id", "score")
