"""From raw documents to packed training sequences.

``run`` applies the stages to a folder's ``documents`` table.  Each stage is
written as Parquet and read again by the next, so a failed run loses no
finished stage's work to a lost executor.  All stages but the last return the
columns of ``documents``.  Every row is a document of its own, also if its
``doc_id`` is null or repeats another one's.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates.llm import language_id, near_duplicates, packing, personal_data, toxicity
from fxrates.llm.storage import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row in ``_row``, stored so that it stays the same."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are like no language learned from ``lang``, or have no letter."""
    model = language_id.fit(docs)
    found = docs.withColumn("_found", language_id.identify(F.col("text"), model))
    return found.where(~F.col("_found.rejected")).select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic; learned from the labels of those that are left."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    languages = language_id.fit(docs)
    model = toxicity.fit(docs, languages, labels=labels)
    scored = docs.withColumn("_score", toxicity.score(F.col("text"), model, languages))
    return scored.where("_score < 0.5").select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Null ids come last; of equal ids one row is kept.  Rows that are alike in
    nothing but their id all stay.
    """
    docs = numbered(docs)
    found = near_duplicates.near_duplicates(docs, percent=80, width=5, id_column="_row")
    named = found.select(F.col("id").alias("_row"), "component_id").join(docs.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = named.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return docs.join(kept, "_row", "left_semi").select(COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; texts without any stay as they are."""
    docs = numbered(docs)
    found = personal_data.personal_data(docs.select(F.col("_row").alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias("_row"), F.concat("fixed", "learned").alias("_spans"))
    touched = materialize(found.where(F.size("_spans") > 0), "redactions")
    joined = docs.join(touched, "_row", "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(
        personal_data.redact(F.col("text"), F.col("_spans"))
    )
    size = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return joined.withColumn("text", text).withColumn("n_chars", size).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    vocabulary = packing.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(docs, vocabulary, capacity=2048)


STAGES = [
    ("known languages", keep_known_languages),
    ("not toxic", drop_toxic),
    ("one of each", keep_one_of_each),
    ("no personal data", redact_personal_data),
    ("packed", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
