"""Tokenized documents in compressed, checksummed files, in the order of their ids.

The table at ``path`` has one row per block: the documents in it, their lengths
and their token ids under :mod:`fxrates.llm.range_coder`.  Documents are never
split, so each block can be read on its own.  Spark commits the files, which
makes a repeated or lost task harmless and lets them lie in any store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxrates.llm.packing import encoder, text_broadcast
from fxrates.llm.range_coder import decode_block, encode_block

#: A block ends with the document that fills it.
BLOCK_IDS = 1 << 20


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every row of ``docs`` (doc_id, text) to ``path``, ``end_id`` after each document.

    ``vocabulary`` is the content of a byte-level BPE file.  Null and empty texts
    are the end id alone.  Files hold ascending doc_ids, nulls first; rows that
    share a doc_id are all written, one after the other.
    """
    shared = text_broadcast(vocabulary)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, part, before = encoder(shared.value), TaskContext.get().partitionId(), 0
        names: list = []
        found: list[np.ndarray] = []
        waiting = 0

        def block() -> pd.DataFrame:
            lengths = [len(ids) for ids in found]
            coded = encode_block(np.concatenate(found), own.size)
            row = {"part": part, "before": before, "n_ids": waiting, "doc_ids": names, "lengths": lengths, "ids": coded}
            return pd.DataFrame([row])

        for rows in batches:
            for name, text in zip(rows["doc_id"].astype(object), rows["text"], strict=True):
                names.append(None if pd.isna(name) else name)
                found.append(np.append(own.ids(text if isinstance(text, str) else ""), np.uint32(end_id)))
                waiting += len(found[-1])
                if waiting >= block_ids:
                    yield block()
                    before, waiting, names, found = before + waiting, 0, [], []
        if found:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"part int, before long, n_ids long, doc_ids array<{kind}>, lengths array<long>, ids binary"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, columns).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of all documents in the files at ``path``.

    ``start`` counts the ids of all documents before, and ``ids`` holds
    little-endian 32-bit numbers.  Fails if a block is damaged.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    first = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start, names, lengths, coded in zip(rows["start"], rows["doc_ids"], rows["lengths"], rows["ids"], strict=True):
                ids = decode_block(coded).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                cuts = [ids[4 * (b - n) : 4 * b] for n, b in zip(lengths, ends, strict=True)]
                yield pd.DataFrame({"doc_id": names, "start": start + ends - lengths, "ids": cuts})

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    placed = files.join(first, "part").select((F.col("first") + F.col("before")).alias("start"), "doc_ids", "lengths", "ids")
    return placed.mapInPandas(documents, f"doc_id {kind}, start long, ids binary")


def crc32_of(ids: F.Column) -> F.Column:
    """Unsigned checksum of a document's ids as they are stored."""

    @F.pandas_udf("long")
    def checked(values: pd.Series) -> pd.Series:
        return values.map(zlib.crc32).astype("int64")

    return checked(ids)
