"""Toxicity scores from a small convolutional text classifier trained in numpy.

Words are hashed into an embedding table, filters of several widths slide over
the embedded text, and the strongest response of each filter anywhere in the
text (max pooling) feeds a logistic layer.  A filter's response to a run of
words is a sum of one table entry per word, so whole texts of any length are
scored by table look-ups.  Training passes over all labelled texts: tasks improve
copies of the model on their shares, which are averaged after each pass.  The
decision threshold is calibrated for each language, and scores are shifted so
that 0.5 is the threshold in all of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxrates.llm.language_id import LanguageModel
from fxrates.llm.storage import materialize
from fxrates.llm.words import word_hashes

HASH_BITS = 22
WIDTHS = (1, 2, 3)
FILTERS = 8
EMBEDDING = 12
FOLDS = 3

#: A telling word is at least twice as likely in texts of label 1; among many texts, far weaker signs are sure too.
LEAST_LIFT = math.log(2)

#: Texts that a task trains on, until there are so many tasks; their models meet on Spark's driver.
SHARD_TEXTS, MOST_SHARDS = 8000, 32

_OTHER = re.compile(r"[\W\d_]")


class _Letters(dict):
    """Table for ``str.translate`` that blanks whatever is no letter; each character is looked at once."""

    def __missing__(self, code: int) -> int:
        self[code] = ord(" ") if _OTHER.match(chr(code)) else code
        return self[code]


_LETTERS = _Letters()


def hashed_words(text: str | None) -> np.ndarray:
    """Bucket of each word; only letters count, so "word," and "Word" fall together."""
    letters = text.translate(_LETTERS).lower() if text else text
    return (word_hashes(letters) >> np.uint64(64 - HASH_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """known: sorted word buckets with an embedding of their own; all others share row 0."""

    known: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: (width, EMBEDDING, FILTERS)
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.0})  # logit by language; "" for any other

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.out, self.out_bias]

    def tables(self) -> list[np.ndarray]:
        """Response of each filter to each embedding row at each place of its window."""
        return [np.einsum("ve,wef->wvf", self.embedding, f) for f in self.filters]

    def logits(self, texts: list[np.ndarray], tables: list[np.ndarray]) -> np.ndarray:
        """Logit of each text, given as embedding rows."""
        best = np.concatenate([p.best for p in pooled(texts, tables)], axis=1)
        return np.maximum(best + self.bias, 0) @ self.out + self.out_bias[0]


def rows_of(buckets: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Embedding rows of the known words of a text and of those around them.

    Windows without a known word all respond alike, so the rest is left out.
    """
    if not len(known):
        return np.zeros(0, np.int32)
    at = np.minimum(np.searchsorted(known, buckets), len(known) - 1)
    rows = np.where(known[at] == buckets, at + 1, 0).astype(np.int32)
    near = rows > 0
    for i in range(1, max(WIDTHS)):
        near[i:] |= rows[:-i] > 0
        near[:-i] |= rows[i:] > 0
    return rows[near]


@dataclass
class Pooled:
    """best: largest response of each filter over each text; rows and starts tell the windows it may lie in."""

    best: np.ndarray
    response: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray

    def windows(self) -> np.ndarray:
        """Where the first window with the largest response starts, for each text and filter."""
        spans = np.diff(self.bounds, append=len(self.response))
        top = np.repeat(self.best, spans[::2] + spans[1::2], axis=0)
        places = np.where(self.response == top, np.arange(len(top))[:, None], len(top))
        return np.minimum.reduceat(places, self.bounds)[::2]


def pooled(texts: list[np.ndarray], tables: list[np.ndarray]) -> list[Pooled]:
    """The filters of each width over texts; every text ends with one window of unknown words."""
    gap = np.zeros(max(WIDTHS), np.int32)
    rows = np.concatenate([part for text in texts for part in (text, gap)] + [gap])
    lengths = np.array([len(text) for text in texts])
    starts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    bounds = np.stack((starts, starts + lengths + 1), axis=1).ravel()
    found = []
    for table in tables:
        n = len(rows) - len(table) + 1
        response = table[0][rows[:n]]
        for i in range(1, len(table)):
            response += table[i][rows[i : i + n]]
        found.append(Pooled(np.maximum.reduceat(response, bounds)[::2], response, rows, bounds))
    return found


def untrained(known: np.ndarray, lift: np.ndarray, seed: int = 11) -> ToxicityModel:
    """A model that begins with how strongly each known word goes with label 1; 0 leaves a word out."""
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.05, (len(known) + 1, EMBEDDING))
    embedding[1:, 0] = lift
    embedding[0] = 0
    embedding[1:][lift == 0] = 0
    filters = [rng.normal(0, 0.1, (w, EMBEDDING, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[:, 0, :] = np.abs(f[:, 0, :]) + 1.0 / len(f)
    n = FILTERS * len(WIDTHS)
    return ToxicityModel(known, embedding, filters, np.full(n, -0.5), np.full(n, 0.1), np.full(1, -2.0))


class Trainer:
    """Improves a copy of a model with Adam, batch after batch."""

    def __init__(self, model: ToxicityModel, rate: float):
        parts = [p.copy() for p in model.parameters()]
        self.model = ToxicityModel(model.known, parts[0], parts[1:-3], *parts[-3:])
        self.rate, self.step, self.seen = rate, 0, 0
        self.first, self.second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        self.unused = ~model.embedding.any(axis=1)

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, size: int = 64) -> None:
        for at in range(0, len(texts), size):
            self._update(self._gradients(texts[at : at + size], labels[at : at + size]))
        self.seen += len(texts)

    def _gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        model = self.model
        found = pooled(texts, model.tables())
        hidden = np.maximum(np.concatenate([p.best for p in found], axis=1) + model.bias, 0)
        p = 1 / (1 + np.exp(-np.clip(hidden @ model.out + model.out_bias[0], -30, 30)))
        error = (p - labels) / len(texts)
        back = np.where(hidden > 0, error[:, None] * model.out, 0.0)
        embedding, filters = np.zeros_like(model.embedding), [np.zeros_like(f) for f in model.filters]
        for k, f in enumerate(model.filters):
            text, j = np.nonzero(back[:, k * FILTERS : (k + 1) * FILTERS])
            share = back[text, k * FILTERS + j][:, None]
            start = found[k].windows()[text, j]
            for i in range(len(f)):
                words = found[k].rows[start + i]
                np.add.at(filters[k][i].T, j, model.embedding[words] * share)
                np.add.at(embedding, words, f[i].T[j] * share)
        embedding[self.unused] = 0
        return [embedding, *filters, back.sum(axis=0), error @ hidden, error.sum(keepdims=True)]

    def _update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        fix = np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for p, g, a, b in zip(self.model.parameters(), gradients, self.first, self.second, strict=True):
            if p is not self.model.out_bias:
                g += 1e-4 * p
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            p -= self.rate * fix * a / (np.sqrt(b) + 1e-8)


def best_threshold(logits: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> float:
    """The logit with the best F1, halfway between the neighbouring ones.

    ``texts`` and ``toxic`` count the texts at each logit and those of label 1.
    """
    order = np.argsort(-logits, kind="stable")
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + toxic.sum())
    k = int(f1.argmax())
    below = logits[order[k + 1]] if k + 1 < len(order) else logits[order[k]] - 1
    return float((logits[order[k]] + below) / 2)


def packed(buckets: np.ndarray) -> bytes:
    """Sorted buckets as the gaps between them, all low bytes first: half the size once Spark compresses it."""
    return np.diff(buckets, prepend=0).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
    return np.cumsum(gaps, dtype=np.int32)


def _fold(words: str) -> Column:
    """Fold of a text by its words, so that copies share one."""
    return F.pmod(F.xxhash64(words), F.lit(FOLDS)).cast("int").alias("fold")


def with_labels(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``rows`` whose label is 0 or 1; it is their own column if ``labels`` is None."""
    known = rows if labels is None else rows.join(labels.select("doc_id", "toxic"), "doc_id")
    return known.withColumn("toxic", F.col("toxic").cast("int")).where("toxic in (0, 1)")


def word_sets(texts: DataFrame) -> DataFrame:
    """``texts`` with the fold, the distinct words and a digest of all words in place of ``text``."""

    @F.pandas_udf("words binary, distinct binary")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        words = [hashed_words(t if isinstance(t, str) else None) for t in texts]
        return pd.DataFrame({"words": [w.tobytes() for w in words], "distinct": [packed(np.unique(w)) for w in words]})

    found = texts.withColumn("_found", hashed("text")).drop("text")
    digest = F.unhex(F.md5("_found.words")).alias("digest")
    return materialize(found.select("*", _fold("_found.words"), digest, "_found.distinct").drop("_found"), "toxicity-words")


def telling_words(texts: DataFrame, labels: DataFrame | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that go with label 1 more surely than chance over so many words would, and how strongly.

    The strengths have one row for the texts outside each fold and a last one
    for all texts; 0 means that the word does not tell there.  Copies of a
    text count once, or else any word of a text often copied would tell.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            # The number of texts itself is counted as word -1.
            sets = [np.append(unpacked(w), -1) for w in rows["distinct"]]
            for (fold, toxic), at in rows.groupby(["fold", "toxic"]).indices.items():
                words, n = np.unique(np.concatenate([sets[i] for i in at]), return_counts=True)
                yield pd.DataFrame({"word": words, "fold": fold, "texts": n, "toxic": n * toxic})

    sets = word_sets(texts)
    toxic = with_labels(sets.drop("fold", "distinct"), labels).groupBy("digest").agg(F.max("toxic").alias("toxic"))
    once = sets.select("digest", "fold", "distinct").dropDuplicates(["digest"]).join(toxic, "digest")
    counts = once.mapInPandas(counted, "word int, fold int, texts long, toxic long").groupBy("word")
    outside = [F.col("fold") != k for k in range(FOLDS)] + [F.lit(True)]
    sums = [F.sum(F.when(o, F.col(c)).otherwise(0)).alias(f"{c}{k}") for k, o in enumerate(outside) for c in ("texts", "toxic")]
    stats = materialize(counts.agg(*sums), "toxicity-counts")
    total = stats.where("word = -1").first()
    if total is None:
        return np.zeros(0, np.int32), np.zeros((FOLDS + 1, 0))
    chance, lifts = math.log(stats.count()), []
    for k in range(FOLDS + 1):
        expected = F.col(f"texts{k}") * (max(total[f"toxic{k}"], 1) / max(total[f"texts{k}"], 1))
        lift = F.when(F.col(f"toxic{k}") > 0, F.log(F.col(f"toxic{k}") / expected))
        told = (F.col(f"toxic{k}") * lift >= chance) & (lift >= LEAST_LIFT)
        lifts.append(F.when(told, lift).otherwise(0.0).alias(f"lift{k}"))
    rows = stats.where("word >= 0").select("word", *lifts).where(" + ".join(f"lift{k}" for k in range(FOLDS + 1)) + " > 0")
    found = np.array(sorted(rows.collect()), dtype=float).reshape(-1, FOLDS + 2)
    return found[:, 0].astype(np.int32), found[:, 1:].T


def train(examples: DataFrame, models: list[ToxicityModel], shards: int, rate: float) -> list[ToxicityModel]:
    """One pass over all examples: every shard improves the models on its own, then they are averaged.

    Model k does not see fold k; the last model sees all.
    """

    def improved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainers = [Trainer(m, rate) for m in models]
        for rows in batches:
            texts, labels = [np.frombuffer(r, np.int32) for r in rows["rows"]], rows["toxic"].to_numpy(float)
            for k, trainer in enumerate(trainers):
                at = np.flatnonzero(rows["fold"] != k)
                trainer.learn([texts[i] for i in at], labels[at])
        for k, trainer in enumerate(trainers):
            if trainer.seen:
                flat = np.concatenate([p.ravel() for p in trainer.model.parameters()]).astype(np.float32)
                yield pd.DataFrame({"model": [k], "seen": [trainer.seen], "flat": [flat.tobytes()]})

    dealt = examples.repartition(shards, "place").sortWithinPartitions("place", "rows", "toxic")
    parts = sorted(dealt.mapInPandas(improved, "model int, seen long, flat binary").collect())
    out = []
    for k, model in enumerate(models):
        own = [r for r in parts if r["model"] == k]
        if own:
            seen = sum(r["seen"] for r in own)
            flat = sum(np.frombuffer(r["flat"], np.float32) * (r["seen"] / seen) for r in own)
            shapes = [p.shape for p in model.parameters()]
            cuts = np.cumsum([math.prod(s) for s in shapes])[:-1]
            p = [x.reshape(s).astype(float) for x, s in zip(np.split(flat, cuts), shapes, strict=True)]
            model = ToxicityModel(model.known, p[0], p[1:-3], *p[-3:])
        out.append(model)
    return out


def thresholds(examples: DataFrame, models: list[ToxicityModel], least: int) -> dict[str, float]:
    """Best thresholds of each language and of all texts, each text scored by the model that did not see it."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = [m.tables() for m in models]
        for rows in batches:
            for k, part in rows.groupby("fold"):
                logits = _in_blocks(models[k], [np.frombuffer(r, np.int32) for r in part["rows"]], tables[k])
                yield pd.DataFrame({"lang": part["lang"], "at": np.rint(logits * 1000), "toxic": part["toxic"]})

    # To a thousandth, so that there are few different logits however many texts.
    at = examples.mapInPandas(scored, "lang string, at long, toxic int").groupBy("lang", "at")
    counts = at.agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic")).toPandas()
    if not 0 < counts["toxic"].sum() < counts["texts"].sum():
        return {"": 0.0}
    everything = counts.groupby("at", as_index=False)[["texts", "toxic"]].sum()
    found = {"": everything} | {str(name): own.sort_values("at") for name, own in counts.groupby("lang") if own["toxic"].sum() >= least}
    return {n: best_threshold(*(c[x].to_numpy(float) for x in ("at", "texts", "toxic"))) / 1000 for n, c in found.items()}


def _in_blocks(model: ToxicityModel, texts: list[np.ndarray], tables: list[np.ndarray], size: int = 64) -> np.ndarray:
    return np.concatenate([np.zeros(0)] + [model.logits(texts[i : i + size], tables) for i in range(0, len(texts), size)])


def fit(
    texts: DataFrame, languages: LanguageModel, rounds: int = 4, least: int = 40, labels: DataFrame | None = None
) -> ToxicityModel:
    """Learn from every row of ``texts`` (doc_id, text, toxic) whose label is 0 or 1.

    If the labels lie in a table of their own (doc_id, toxic), pass it as
    ``labels`` instead of joining it: texts then stay where they are, and only
    what is learned from them moves to their labels.

    Thresholds are set on all of these rows too, each scored by a model that
    did not see its fold.  A language with fewer than ``least`` rows of label 1
    uses the common threshold.  Only counts and models reach Spark's driver.
    """
    texts = with_labels(texts.select("doc_id", "text", "toxic"), None) if labels is None else texts.select("doc_id", "text")
    known, lifts = telling_words(texts, labels)

    @F.pandas_udf("lang string, words binary, rows binary")
    def looked_up(texts: pd.Series) -> pd.DataFrame:
        texts = [t if isinstance(t, str) else None for t in texts]
        words = [hashed_words(t) for t in texts]
        rows = [rows_of(w, known).tobytes() for w in words]
        return pd.DataFrame({"lang": languages.predict(texts)[0], "words": [w.tobytes() for w in words], "rows": rows})

    found = texts.withColumn("place", F.xxhash64("doc_id", "text")).withColumn("_found", looked_up("text")).drop("text")
    found = found.select("*", "_found.lang", _fold("_found.words"), "_found.rows").drop("_found")
    examples = materialize(with_labels(found, labels).drop("doc_id"), "toxicity-examples")
    shards = min(MOST_SHARDS, 1 + examples.count() // SHARD_TEXTS)
    models = [untrained(known, lift) for lift in lifts]
    for i in range(rounds):
        models = train(examples, models, shards, rate=0.02 / (1 + i))
    models[-1].thresholds = thresholds(examples, models[:-1], least)
    return models[-1]


def score(text: Column, model: ToxicityModel, languages: LanguageModel) -> Column:
    """Score from 0 to 1 of a text column; 0.5 is the threshold of the text's own language.

    Null, empty and letterless texts hold no word and all get one low score.
    Repeated rows get equal scores; other columns are not read.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        texts = [t if isinstance(t, str) else None for t in texts]
        common = model.thresholds[""]
        limits = [model.thresholds.get(name, common) for name in languages.predict(texts)[0]]
        logits = _in_blocks(model, [rows_of(hashed_words(t), model.known) for t in texts], model.tables())
        return pd.Series(1 / (1 + np.exp(-np.clip(logits - limits, -30, 30))), dtype="float64")

    return scored(text)
