"""Runs of the language-model data operators over a folder of tables.

Each function takes ``(spark, data_dir)`` and returns the operator's result
for every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates.llm import (
    embedding_duplicates,
    language_id,
    lexical_search,
    near_duplicates,
    nearest_neighbours,
    packing,
    personal_data,
    token_alignment,
    token_counts,
    token_files,
    tokenization,
    toxicity,
)
from fxrates.session import new_work_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _held_out() -> Column:
    """A fifth of the documents, never learned from, to measure accuracy on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the others' ``lang``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), language_id.identify(F.col("text"), model).alias("r"))
    return found.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.rejected")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    learned = docs.where(~_held_out())
    languages = language_id.fit(learned)
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic is not null")
    model = toxicity.fit(learned, languages, labels=labels)
    score = toxicity.score(F.col("text"), model, languages)
    scored = docs.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _vocabulary(name: str) -> str:
    return packing.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, read off flat token files."""
    return token_counts.token_counts(read(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum, read back from compressed token files."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), token_files.crc32_of(F.col("ids")).alias("ids_crc32")
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every document line up under a byte-level and a sentencepiece tokenizer."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return token_alignment.align_tokenizers(read(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), pieces)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into pieces of at most 2048 tokens and packed into sequences of that length."""
    docs = read(spark, data_dir, "documents")
    return packing.pack_documents(docs, _vocabulary("byte_bpe_50k.json"), capacity=2048)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.85, and which one stays."""
    found = near_duplicates.near_duplicates(read(spark, data_dir, "documents"), percent=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    found = tokenization.fingerprints(F.col("text"), _vocabulary("word_bpe_49k.json"))
    return read(spark, data_dir, "documents").select("doc_id", found.alias("r")).select("doc_id", "r.*")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9, and which one stays."""
    found = embedding_duplicates.embedding_duplicates(read(spark, data_dir, "embeddings"), least=0.9)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    rows = read(spark, data_dir, "embeddings")
    found = nearest_neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for every benchmark text."""
    return lexical_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=50)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = personal_data.personal_data(read(spark, data_dir, "documents"))
    kinds = F.transform("fixed", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.joined(F.col("fixed")), 256).alias("base_sha256"),
        personal_data.joined(F.concat("fixed", "learned")).alias("spans"),
    )
