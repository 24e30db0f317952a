"""Alignment of two tokenizers over a corpus: which tokens end together, and how often.

Tokens that end together make a pair.  How often a pair occurs in the corpus is
counted outside memory: every task sorts its pair-document records by the second
tokenizer's id, deals them to partitions by the low bits of that id, and stores
each part as a compressed run.  A merge of the runs through a heap adds up each
pair.  Its order brings all pairs of one id together, which gives the highest
count of that id, and every run gets the totals of its own pairs back.  Only one
entry for each pair of a run travels to the merge, however many documents hold it.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.packing import encoder
from fxrates.llm.storage import materialize

RADIX = 64
#: Characters that are encoded and aligned at once.
CHUNK = 1 << 20
#: A run is closed once it holds so many pairs.
RUN_PAIRS = 1 << 20


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as one compressed block; the first should be sorted."""
    import zstandard

    first = np.diff(columns[0], prepend=0)
    data = [np.asarray(c).astype("<i8" if i == 0 else "<u4") for i, c in enumerate((first, *columns[1:]))]
    planes = [x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in data]
    return zstandard.compress(len(first).to_bytes(8, "little") + b"".join(planes), 3)


def _unpacked(block: bytes, n_columns: int) -> list[np.ndarray]:
    import zstandard

    data = zstandard.decompress(block)
    n, at, out = int.from_bytes(data[:8], "little"), 8, []
    for i in range(n_columns):
        width = 8 if i == 0 else 4
        plane = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n).T
        out.append(np.ascontiguousarray(plane).view("<i8" if i == 0 else "<u4").ravel().astype(np.int64))
        at += n * width
    out[0] = np.cumsum(out[0])
    return out


class Aligner:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        import sentencepiece

        self.bytes = encoder(byte_vocabulary)
        special = {t["id"] for t in json.loads(byte_vocabulary)["added_tokens"]}
        self.size_a = np.zeros(self.bytes.size, np.int64)
        for token, i in json.loads(byte_vocabulary)["model"]["vocab"].items():
            self.size_a[i] = 0 if i in special else len(token)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [
            bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(names)
        ]
        self.size_b = np.array([len(p) for p in self.piece_bytes])
        self.n_ids = max(len(self.size_a), len(names))
        self.written = np.array([f"{i}{sign}" for sign in ",|;" for i in range(self.n_ids)], object)

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """(n_a, n_b, n_groups, groups digest) of each text; then every pair and the number of its text."""
        two = self.pieces.encode(texts, num_threads=1)
        whole = [bool(t) and b"".join([self.piece_bytes[i] for i in ids]) == f" {t}".encode() for t, ids in zip(texts, two, strict=True)]
        two = [ids if ok else [] for ids, ok in zip(two, whole, strict=True)]
        one = [self.bytes.ids(f" {t}", special=False) if ok else [] for t, ok in zip(texts, whole, strict=True)]
        n_a, n_b = (np.array([len(ids) for ids in side]) for side in (one, two))
        a, b = (np.concatenate([*side, []]).astype(np.int64) for side in (one, two))

        # Both sides give the same bytes, so their ends can be compared over all texts at once.
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        there = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
        there[0, ends_a] = there[1, ends_b] = True
        last_a, last_b = there[1, ends_a], there[0, ends_b]
        left, right = np.flatnonzero(last_a), np.flatnonzero(last_b)

        # In a group the ids of the first side stand before those of the second.
        before = np.concatenate(([0], right + 1))[np.cumsum(last_a) - last_a]
        behind = (left + 1)[np.cumsum(last_b) - last_b]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before] = a + self.n_ids * last_a
        order[np.arange(len(b)) + behind] = b + 2 * self.n_ids * last_b
        text = np.repeat(np.arange(len(texts)), n_a)[left]
        n_groups = np.bincount(text, minlength=len(texts))
        ends, digests = np.cumsum(n_a + n_b), []
        for n, end in zip(n_a + n_b, ends, strict=True):
            groups = "".join(self.written[order[end - n : end]])[:-1]
            digests.append(hashlib.sha256(groups.encode()).hexdigest() if n else "")
        rows = list(zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), digests, strict=True))
        return rows, b[right] << 32 | a[left], text


def chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``CHUNK`` characters, with the number of the first."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK or i + 1 == len(texts):
            yield start, texts[start : i + 1]
            start, size = i + 1, 0


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def run_parts(pairs: np.ndarray, text: np.ndarray) -> pd.DataFrame:
    """The pair-document records of one run by the low bits of the second id, in side-major order."""
    order = np.lexsort((text, pairs, (pairs >> 32) % RADIX))
    pairs, text = pairs[order], text[order]
    new = np.flatnonzero(np.concatenate(([True], (pairs[1:] != pairs[:-1]) | (text[1:] != text[:-1])))[: len(pairs)])
    times, pairs, text = np.diff(np.append(new, len(pairs))), pairs[new], text[new]
    cuts = np.searchsorted((pairs >> 32) % RADIX, np.arange(RADIX + 1))
    out = []
    for radix, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            keys, start = np.unique(pairs[a:b], return_index=True)
            totals = np.add.reduceat(times[a:b], start)
            which = np.repeat(np.arange(len(keys)), np.diff(np.append(start, b - a)))
            out.append((radix, _packed(keys, totals), _packed(which, text[a:b], times[a:b])))
    return pd.DataFrame(out, columns=["radix", "pairs", "records"])


RUNS = "run long, at int, doc_id {}, n_a long, n_b long, n_groups long, groups_sha256 string, radix int, pairs binary, records binary"


def write_runs(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """Rows for documents (radix is null) and for the parts of each run of pair-document records."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, run = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        for rows in batches:
            names, done, waiting = rows["doc_id"].to_numpy(), 0, []
            for first, some in chunks([t if isinstance(t, str) else "" for t in rows["text"]]):
                found, pairs, text = own.align(some)
                waiting.append((found, pairs, text + first - done))
                end = first + len(some)
                if end == len(rows) or sum(len(x[1]) for x in waiting) >= RUN_PAIRS:
                    table = pd.DataFrame([x for w in waiting for x in w[0]], columns=["n_a", "n_b", "n_groups", "groups_sha256"])
                    yield table.assign(
                        run=run, at=np.arange(end - done), doc_id=names[done:end], radix=None, pairs=None, records=None
                    )
                    parts = run_parts(*(np.concatenate([w[i] for w in waiting]) for i in (1, 2)))
                    yield parts.assign(run=run, at=None, doc_id=None, n_a=None, n_b=None, n_groups=None, groups_sha256=None)
                    run, done, waiting = run + 1, end, []

    return materialize(docs.select("doc_id", "text").mapInPandas(runs, RUNS.format(kind)), "alignment-runs")


def _merged(runs: pd.DataFrame) -> pd.DataFrame:
    """Total of each pair, and whether it is the highest of its second id, for every run that has the pair."""

    def entries(number: int, block: bytes) -> Iterator[tuple[int, int, int]]:
        pairs, counts = _unpacked(block, 2)
        return zip(pairs.tolist(), [number] * len(pairs), counts.tolist(), strict=True)

    back: list[list[int]] = [[] for _ in range(len(runs))]
    merged = heapq.merge(*(entries(i, block) for i, block in enumerate(runs["pairs"])))
    for _, own in groupby(merged, key=lambda x: x[0] >> 32):
        totals = []
        for _, same in groupby(own, key=lambda x: x[0]):
            same = list(same)
            totals.append((sum(n for _, _, n in same), [number for _, number, _ in same]))
        most = max(n for n, _ in totals)
        for n, numbers in totals:
            for number in numbers:
                back[number].append(2 * n + (n == most))
    found = [np.array(x, "<i8").tobytes() for x in back]
    return pd.DataFrame({"run": runs["run"], "radix": runs["radix"], "totals": found})


def _contributions(parts: pd.DataFrame) -> pd.DataFrame:
    """Sums over the pairs of each document of one run."""
    sums = np.zeros((3, 0), np.int64)
    for block, totals in zip(parts["records"], parts["totals"], strict=True):
        which, text, times = _unpacked(block, 3)
        total = np.frombuffer(totals, "<i8")[which]
        size = max(sums.shape[1], int(text.max()) + 1)
        grown = np.zeros((3, size), np.int64)
        grown[:, : sums.shape[1]] = sums
        for row, value in zip(grown, (times, times * (total & 1), times * (total >> 1)), strict=True):
            np.add.at(row, text, value)
        sums = grown
    at = np.arange(sums.shape[1])
    return pd.DataFrame({"run": parts["run"].iloc[0], "at": at, "n_links": sums[0], "n_best": sums[1], "count_sum": sums[2]})


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """How the tokens of every row of ``docs`` (doc_id, text) line up under two tokenizers.

    ``byte_vocabulary`` is the content of a byte-level BPE file and
    ``piece_model`` that of a sentencepiece model; both encode the text with a
    blank before it.  Returns doc_id, the tokens of each side (n_a, n_b), the
    groups between common ends (n_groups, groups_sha256), the pairs that end
    together (n_links), how many of them are their second id's most frequent
    pair (n_best) and the sum of the pairs' counts in the corpus (count_sum).
    Null and empty texts, and texts that a tokenizer does not give back exactly,
    have no tokens.  Repeated rows and null ids count like all others.
    """
    found = write_runs(docs, byte_vocabulary, piece_model)
    runs = found.where("radix is not null")
    totals = runs.select("run", "radix", "pairs").groupBy("radix").applyInPandas(_merged, "run long, radix int, totals binary")
    joined = runs.select("run", "radix", "records").join(materialize(totals, "pair-totals"), ["run", "radix"])
    sums = joined.groupBy("run").applyInPandas(_contributions, "run long, at int, n_links long, n_best long, count_sum long")
    each = found.where("radix is null").select("run", "at", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    numbers = ["n_links", "n_best", "count_sum"]
    return each.join(sums, ["run", "at"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], "groups_sha256"
    )
