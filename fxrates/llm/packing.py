"""Packing of tokenized documents into fixed-length training sequences.

Lengths are whole numbers up to the sequence length, so a corpus of any size
is described by how many pieces have each length.  The plan is made on that
short histogram in two steps:

* dominance: a piece and a partner that fill a sequence exactly can replace
  whatever any other packing puts beside that piece, so such pairs are fixed;
  so are pieces beside which nothing fits, or at most one other piece, with the
  largest partner that fits;
* best fit: the pieces that are left go, longest first, to the open sequences
  with the least room that still takes them.

The plan says where the first, second, ... piece of each length goes.  Spark
numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import bisect
import json
import re
import zlib
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fxrates.llm.storage import materialize

#: Blanks as the splitter knows them.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = re.compile(f"[{BLANKS}]++")
#: A longer run of them before other text may be more than the splitter can take.
LONGEST_RUN = 50_000

#: How byte-level BPE splits a text before merging.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_of_symbol() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteEncoder:
    """Token ids of a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: str):
        import tiktoken

        spec = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = byte_of_symbol()
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.size = max(*ranks.values(), *special.values()) + 1
        self.special = tuple(special)

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of a text; without ``special`` the names of special tokens in it are ordinary text."""
        allowed = {"allowed_special": "all"} if special else {"disallowed_special": ()}
        # The last blank of a run belongs to the text that follows, so the text may be cut before it.
        runs = _RUNS.finditer(text) if len(text) > LONGEST_RUN else ()
        ends = [m.end() for m in runs if m.end() - m.start() > LONGEST_RUN and m.end() < len(text)]
        cuts = [end - 1 for end in ends if not (special and text.startswith(self.special, end))]
        if not cuts:
            return self.encoding.encode_to_numpy(text, **allowed)
        parts = zip([0, *cuts], [*cuts, None], strict=True)
        return np.concatenate([self.encoding.encode_to_numpy(text[a:b], **allowed) for a, b in parts])

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers."""
        return self.ids(text).astype("<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> ByteEncoder:
    """One for each worker process: building it takes as long as encoding a megabyte."""
    return ByteEncoder(vocabulary)


def pieces(text: Column, vocabulary: str, capacity: int, end_id: int = 0, keep_ids: bool = False) -> Column:
    """array<struct<piece, start, length, ids_crc32, ids>> of a text column.

    A document is its ids and ``end_id``.  If it is longer than ``capacity`` it
    is cut so that all pieces but the first are full.  ``ids`` is null unless
    ``keep_ids``.  Null and empty texts are the end id alone.
    """
    shared = text_broadcast(vocabulary)
    end = int(end_id).to_bytes(4, "little")

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>")
    def cut(texts: pd.Series) -> pd.Series:
        own, out = encoder(shared.value), []
        for t in texts:
            ids = own.encode(t if isinstance(t, str) else "") + end
            n = len(ids) // 4
            bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
            out.append(
                [
                    {
                        "piece": k,
                        "start": a,
                        "length": b - a,
                        "ids_crc32": zlib.crc32(ids[4 * a : 4 * b]),
                        "ids": ids[4 * a : 4 * b] if keep_ids else None,
                    }
                    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))
                ]
            )
        return pd.Series(out)

    return cut(text)


def text_broadcast(text: str):
    """A vocabulary file's content for all executors; its size does not depend on the data."""
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(text)


@dataclass
class Plan:
    """For each length: from which rank on (``ranks``) pieces go to which sequence and offset."""

    ranks: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))
    places: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    used: dict[int, int] = field(default_factory=lambda: defaultdict(int))
    sequences: int = 0

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        """The next ``count`` pieces of a length, one in each sequence from ``sequence`` on."""
        self.ranks[length].append(self.used[length])
        self.places[length].append((sequence, offset))
        self.used[length] += count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def fix_dominating(left: dict[int, int], capacity: int, plan: Plan) -> None:
    """Place the pieces whose best partner is certain, and take them out of ``left``."""
    for length in sorted(left, reverse=True):
        other = capacity - length
        if length == capacity:
            count = left[length]
        elif length == other:
            count = left[length] // 2
        elif length > other:
            count = min(left[length], left.get(other, 0))
        else:
            break
        if count:
            sequence = plan.open(count)
            plan.put(length, count, sequence, 0)
            left[length] -= count
            if other:
                plan.put(other, count, sequence, length)
                left[other] -= count
    while sizes := sorted(k for k, n in left.items() if n):
        length = sizes[-1]
        room = capacity - length
        smallest = sizes[0]
        second = smallest if left[smallest] > 1 else (sizes[1] if len(sizes) > 1 else capacity)
        if smallest + second <= room:
            return  # several pieces may share the room: nothing is certain
        partners = [k for k in sizes if k <= room and (k != length or left[k] > 1)]
        partner = partners[-1] if partners else None
        if partner is None:
            count = left[length]
        elif partner == length:
            count = left[length] // 2
        else:
            count = min(left[length], left[partner])
        sequence = plan.open(count)
        plan.put(length, count, sequence, 0)
        left[length] -= count
        if partner is not None:
            plan.put(partner, count, sequence, length)
            left[partner] -= count


def best_fit(left: dict[int, int], capacity: int, plan: Plan) -> None:
    """Longest first, into the fullest sequences that take them; equal sequences are handled as one."""
    rooms: list[int] = []  # sorted rooms of open sequences
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, count)

    def add(room: int, sequence: int, count: int) -> None:
        if room and count:
            if not groups[room]:
                bisect.insort(rooms, room)
            groups[room].append((sequence, count))

    for length in sorted((k for k, n in left.items() if n), reverse=True):
        count = left[length]
        while count:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fresh = -(-count // (capacity // length))
                add(capacity, plan.open(fresh), fresh)
                continue
            room = rooms[at]
            sequence, there = groups[room].pop()
            if not groups[room]:
                rooms.pop(at)
            each = min(room // length, count)
            taken = min(there, count // each)
            for k in range(each):
                plan.put(length, taken, sequence, capacity - room + k * length)
            add(room - each * length, sequence, taken)
            add(room, sequence + taken, there - taken)
            count -= taken * each
        left[length] = 0


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Where the pieces of each length go, given how many there are."""
    plan, left = Plan(), dict(counts)
    fix_dominating(left, capacity, plan)
    best_fit(left, capacity, plan)
    return plan


def place(found: DataFrame, capacity: int, per_group: int = 2000) -> DataFrame:
    """Add sequence_id and offset to ``found`` (doc_id, piece, length, ...).

    ``found`` must be stored: it is read several times.
    """
    counts = {r["length"]: r["n"] for r in found.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_packing(counts, capacity)
    # Pieces of one length are numbered in groups of bounded size, so that a
    # length that many documents share is spread over tasks.
    groups = max(1, sum(counts.values()) // per_group)
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    dealt = found.withColumn("_part", part)
    sizes = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    starts = materialize(sizes.select("length", "_part", before.alias("_before")), "length-ranks")
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("_rank", within).join(starts, ["length", "_part"])
    ranks = {k: np.array(v) for k, v in plan.ranks.items()}
    places = {k: np.array(v) for k, v in plan.places.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def looked_up(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        lengths, numbers = length.to_numpy(), rank.to_numpy()
        for value in np.unique(lengths):
            own = lengths == value
            at = np.searchsorted(ranks[value], numbers[own], side="right") - 1
            out[own] = places[value][at]
            out[own, 0] += numbers[own] - ranks[value][at]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    put = looked_up(F.col("length"), F.col("_rank") + F.col("_before"))
    return ranked.withColumn("_place", put).select(*found.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """One row per piece of every document of ``docs`` (doc_id, text), with its place.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset, and
    ids with ``keep_ids``.  ``vocabulary`` is the content of a byte-level BPE
    file.  Null and empty texts are packed as their end id.  Repeated rows are
    packed once each if their doc_id differs; an empty table gives no rows.
    """
    cut = pieces(F.col("text"), vocabulary, capacity, keep_ids=keep_ids)
    found = docs.select("doc_id", F.explode(cut).alias("p")).select("doc_id", "p.*")
    return place(materialize(found if keep_ids else found.drop("ids"), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids) of what ``pack_documents(keep_ids=True)`` placed.

    A sequence holds at most its capacity of ids, which bounds each group.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda done, x: F.concat(done, x["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
