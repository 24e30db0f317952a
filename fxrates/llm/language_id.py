"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte trigrams, weighted by TF-IDF and scaled
to length one.  Each language is described by a few centroids (spherical
k-means over its texts), so that prose, tables and headlines of one language
need not share a mean.  A text takes the language of the centroid with the largest cosine; if even that cosine is below the
language's floor, the text is marked as rejected: it is like nothing learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
UNKNOWN = "und"

#: ASCII bytes other than letters count as a blank; bytes of other scripts stay.
_FOLD = np.array([c if c > 127 or chr(c).isalpha() else 32 for c in range(256)], dtype=np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """Damped counts of the hashed byte trigrams of a text."""
    codes = _FOLD[np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "surrogatepass"), np.uint8)]
    h = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    counts = np.bincount(h >> np.uint32(20), minlength=DIMENSIONS)
    counts[(32 * (0x9E3779B1 + 0x85EBCA77 + 0xC2B2AE3D) % 2**32) >> 20] = 0
    return np.log1p(counts).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """languages[i] owns the centroids whose ``owner`` is i and accepts cosines from ``floors[i]`` on."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    floors: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether it is rejected, for each text."""
        names, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        for i, text in enumerate(texts):
            if len(self.languages) and has_letter(text):
                v = trigram_counts(text) * self.idf
                cosines = self.centroids @ v / max(float(np.sqrt(v @ v)), 1e-9)
                best = int(cosines.argmax())
                k = self.owner[best]
                names[i], scores[i] = self.languages[k], min(max(float(cosines[best]), 0.0), 1.0)
                rejected[i] = scores[i] < self.floors[k]
        return names, scores, rejected


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _cluster(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means."""
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[near == j].sum(axis=0) for j in range(len(centres))])
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _unit(sums), centres)
    return centres


def bounded_sample(rows: DataFrame, key: str, group: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each value of ``group``, chosen by a hash of ``key``."""
    counts = {r[group]: r["n"] for r in rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()}
    keep = F.lit(False)
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) / 1e6
    for value, n in counts.items():
        keep = keep | ((F.col(group) == F.lit(value)) & (draw < per_group / n))
    return rows.where(keep)


def _summed(parts: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Total of ``n`` and of the vectors ``v`` for each ``k``, added up by Spark."""

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        v = sum(np.frombuffer(x, np.float64) for x in rows["v"])
        return pd.DataFrame({"k": rows["k"][:1], "n": [rows["n"].sum()], "v": [v.tobytes()]})

    rows = parts.groupBy("k").applyInPandas(total, "k int, n long, v binary").collect()
    return {r["k"]: (r["n"], np.frombuffer(r["v"], np.float64)) for r in rows}


def _inverse_frequencies(known: DataFrame) -> np.ndarray:
    """IDF of every hashed trigram over all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, found = 0, np.zeros(DIMENSIONS)
        for rows in batches:
            for text in filter(has_letter, rows["text"]):
                n += 1
                found += trigram_counts(text) > 0
        if n:
            yield pd.DataFrame({"k": [0], "n": [n], "v": [found.tobytes()]})

    n, found = _summed(known.select("text").mapInPandas(counted, "k int, n long, v binary")).get(0, (0, np.zeros(DIMENSIONS)))
    return np.log((1 + n) / (1 + found)).astype(np.float32) + np.float32(0.1)


def _nearest(model: LanguageModel, lang: str, text: str) -> tuple[int, float, np.ndarray]:
    """The centroid of the text's own language that is nearest to it, the cosine, and the text's unit vector."""
    v = trigram_counts(text) * model.idf
    v /= max(float(np.sqrt(v @ v)), 1e-9)
    own = np.flatnonzero(model.owner == model.languages.index(lang))
    cosines = model.centroids[own] @ v
    return int(own[cosines.argmax()]), float(cosines.max()), v


def _moved(known: DataFrame, model: LanguageModel) -> np.ndarray:
    """Centroids after one round of k-means over all texts."""

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums = np.zeros(len(model.owner), int), np.zeros((len(model.owner), DIMENSIONS))
        for rows in batches:
            for lang, text in zip(rows["lang"], rows["text"], strict=True):
                if has_letter(text):
                    k, _, v = _nearest(model, lang, text)
                    n[k] += 1
                    sums[k] += v
        at = np.flatnonzero(n)
        if len(at):
            yield pd.DataFrame({"k": at, "n": n[at], "v": [x.tobytes() for x in sums[at]]})

    centroids = model.centroids.copy()
    for k, (_, v) in _summed(known.select("lang", "text").mapInPandas(assigned, "k int, n long, v binary")).items():
        centroids[k] = v / max(float(np.linalg.norm(v)), 1e-9)
    return centroids


def _floors(known: DataFrame, model: LanguageModel) -> np.ndarray:
    """Half of what the least typical thousandth of a language's texts reaches: far from all that was learned."""

    def reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows[[has_letter(t) for t in rows["text"]]]
            near = [_nearest(model, lang, text)[1] for lang, text in zip(rows["lang"], rows["text"], strict=True)]
            yield pd.DataFrame({"lang": rows["lang"], "near": np.round(near, 4)})

    found = known.select("lang", "text").mapInPandas(reached, "lang string, near double")
    least = dict(found.groupBy("lang").agg(F.percentile("near", F.lit(0.001))).collect())
    return np.array([0.5 * least[name] for name in model.languages])


def fit(labelled: DataFrame, per_language: int = 1000, centroids: int = 6, seed: int = 7, rounds: int = 2) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without a language or letters teach nothing.

    Weights, centroids and floors come from all texts.  Only the places where
    the centroids start are found on about ``per_language`` texts of each
    language; ``rounds`` of k-means over all texts then move them.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows[[has_letter(t) for t in rows["text"]]]
            yield pd.DataFrame(
                {"lang": rows["lang"], "v": [trigram_counts(t).astype(np.float16).tobytes() for t in rows["text"]]}
            )

    known = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sample = bounded_sample(known, "doc_id", "lang", per_language).select("text", "lang")
    rows = sorted(sample.mapInPandas(counted, "lang string, v binary").collect())
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        empty = np.zeros((0, DIMENSIONS), np.float32)
        return LanguageModel([], np.ones(DIMENSIONS, np.float32), empty, np.zeros(0, int), np.zeros(0))
    known = known.where(F.col("lang").isin(languages))
    idf = _inverse_frequencies(known)
    x = _unit(np.stack([np.frombuffer(r["v"], np.float16) for r in rows]).astype(np.float32) * idf)
    who = np.array([languages.index(r["lang"]) for r in rows])
    rng = np.random.default_rng(seed)
    found = [_cluster(x[who == k], centroids, rng) for k in range(len(languages))]
    owner = np.repeat(np.arange(len(languages)), [len(c) for c in found])
    model = LanguageModel(languages, idf, np.concatenate(found), owner, np.zeros(len(languages)))
    for _ in range(rounds):
        model.centroids = _moved(known, model)
    model.floors = _floors(known, model)
    return model


def identify(text: Column, model: LanguageModel) -> Column:
    """struct<lang, score, rejected> of a text column.

    A null, empty or letterless text is ``und`` with score 0, and rejected.
    Equal cosines go to the first language by name.  Repeated rows get equal
    results; other columns are not read.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores, rejected = model.predict([t if isinstance(t, str) else None for t in texts])
        return pd.DataFrame({"lang": names, "score": scores, "rejected": rejected})

    return predicted(text)
