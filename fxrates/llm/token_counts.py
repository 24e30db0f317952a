"""Token counts of documents, read off flat token files.

Documents are written as plain token ids, one after the other, each closed by
the vocabulary's end-of-document id.  The files are then cut into blocks of
fixed size, whatever documents a block begins or ends in, and every block is
searched for the end id on its own.  Running totals over the blocks of a file
say how many documents ended before a block and where the last of them did,
which numbers the documents and joins those that cross a border.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxrates.llm.packing import encoder, text_broadcast
from fxrates.llm.storage import materialize
from fxrates.session import new_work_dir

END = "<|endoftext|>"
BLOCK_IDS = 1 << 21


def end_and_type(vocabulary: str) -> tuple[int, str]:
    """The end-of-document id, and the smallest number type that holds all ids."""
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return special[END], "<u2" if max(*spec["model"]["vocab"].values(), *special.values()) < 1 << 16 else "<u4"


def mounted(uri: str) -> str:
    """The path of a folder that all executors have mounted."""
    path = uri.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"token files need a mounted folder, not {uri}")
    return path


def write_token_files(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """(doc_id, file, position): in which token file each row of ``docs`` is, and how many stand before it.

    The end id's name in a text is ordinary text, so that the id stands only
    between documents.  A repeated task writes a file of its own, and only the
    files named in the result count.
    """
    shared = text_broadcast(vocabulary)
    end, kind = end_and_type(vocabulary)

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, file, position = encoder(shared.value), uuid.uuid4().int >> 65, 0
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{file}.tokens"), "xb") as out:
            for rows in batches:
                for text in rows["text"]:
                    ids = own.ids(text if isinstance(text, str) else "", special=False)
                    out.write(np.append(ids, end).astype(kind).tobytes())
                places = np.arange(position, position + len(rows))
                position += len(rows)
                yield pd.DataFrame({"doc_id": rows["doc_id"], "file": file, "position": places})

    kept = docs.select("doc_id", "text")
    columns = f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, file long, position long"
    return materialize(kept.mapInPandas(written, columns), "token-files")


def count_between_ends(files: DataFrame, folder: str, end: int, kind: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """(file, position, n_tokens) of every document in the token files that ``files`` (file) names."""
    width = np.dtype(kind).itemsize

    @F.pandas_udf("long")
    def blocks_of(names: pd.Series) -> pd.Series:
        sizes = [os.path.getsize(os.path.join(folder, f"{file}.tokens")) for file in names]
        return pd.Series([-(-size // (width * block_ids)) for size in sizes], dtype="int64")

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for file, block in zip(rows["file"], rows["block"], strict=True):
                start = int(block) * block_ids
                path = os.path.join(folder, f"{file}.tokens")
                ends = start + np.flatnonzero(np.fromfile(path, kind, block_ids, offset=start * width) == end)
                # The first document may have begun in an earlier block; until that is known it counts from the file's start.
                counts = np.diff(ends, prepend=-1) - 1
                last = int(ends[-1]) if len(ends) else -1
                yield pd.DataFrame({"file": [file], "block": [block], "last": [last], "counts": [counts]})

    sized = files.distinct().withColumn("blocks", blocks_of("file")).where("blocks > 0")
    blocks = materialize(sized.select("file", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")), "blocks")
    # Rows are tiny but stand for much reading, so their number sets the number of tasks.
    spread = blocks.repartition(max(1, blocks.count()), "file", "block")
    found = materialize(spread.mapInPandas(scanned, "file long, block long, last long, counts array<long>"), "ends")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.select(
        "file",
        "counts",
        F.coalesce(F.sum(F.size("counts")).over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("closed"),
    )
    each = totals.select("file", "before", "closed", F.posexplode("counts").alias("at", "n"))
    own = F.when(F.col("at") == 0, F.col("n") - F.col("closed") - 1).otherwise(F.col("n"))
    return each.select("file", (F.col("before") + F.col("at")).alias("position"), own.alias("n_tokens"))


def token_counts(docs: DataFrame, vocabulary: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """(doc_id, n_tokens) of every row of ``docs`` (doc_id, text), without the end id.

    ``vocabulary`` is the content of a byte-level BPE file.  Null and empty texts
    have no tokens; repeated rows and null ids are counted like all others.  The
    token files go to the checkpoint folder, which must be a mounted path.
    """
    folder = mounted(new_work_dir(docs.sparkSession, "tokens"))
    places = write_token_files(docs, vocabulary, folder)
    counts = count_between_ends(places.select("file"), folder, *end_and_type(vocabulary), block_ids)
    return places.join(counts, ["file", "position"], "left").select("doc_id", "n_tokens")
