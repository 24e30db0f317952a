"""Compressed token files: exact round trips, damage, and places in the corpus."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxrates.llm import packing, range_coder, token_files

VOCABULARY = 50257


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.read_vocabulary(path), Tokenizer.from_file(path)


@pytest.mark.parametrize("n", [0, 1, 511, 5000, 300_000])
def test_blocks_decode_to_their_ids(n):
    rng = np.random.default_rng(n)
    for ids in (
        rng.integers(0, VOCABULARY, n),
        np.minimum(rng.zipf(1.2, n), VOCABULARY - 1),
        np.full(n, VOCABULARY - 1),
        np.tile(rng.integers(0, VOCABULARY, 700), n // 700 + 1)[:n],
    ):
        block = range_coder.encode_block(ids, VOCABULARY)
        assert np.array_equal(range_coder.decode_block(block), ids)


def test_predictable_ids_take_little_room():
    ids = np.tile(np.random.default_rng(1).integers(0, VOCABULARY, 700), 1000)
    assert len(range_coder.encode_block(ids, VOCABULARY)) < len(ids) // 8


def test_damaged_blocks_are_refused():
    block = bytearray(range_coder.encode_block(np.arange(1000), VOCABULARY))
    for at in (0, 5, 9, 13, 17, 40, len(block) - 1):
        bad = bytearray(block)
        bad[at] ^= 1
        with pytest.raises(ValueError):
            range_coder.decode_block(bytes(bad))
    for short in (block[:-4], block[:3], b""):
        with pytest.raises(ValueError):
            range_coder.decode_block(bytes(short))


# Invented texts; row 7 stands twice and one row has no id.
TEXTS = [(7, "the same"), (7, "the same"), (3, None), (1, ""), (None, "no id"), (9, "<|endoftext|> ΣΑΣ\n 中文"), (8, "a b " * 9000)]


@pytest.mark.parametrize("block_ids", [1, 50, 1 << 21])
def test_documents_are_read_back_in_order(spark, vocabulary, tmp_path, block_ids):
    content, library = vocabulary
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, part int").repartition(3)
    path = f"file://{tmp_path}/ids"
    token_files.write_token_files(docs, content, path, block_ids=block_ids)
    found = token_files.read_token_files(spark, path)
    rows = found.withColumn("crc", token_files.crc32_of(F.col("ids"))).orderBy("start").collect()
    at = 0
    for row, (name, text) in zip(rows, sorted(TEXTS, key=lambda x: x[0] or -1), strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"]) == (name, at)
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        at += len(want)


def test_an_empty_table_gives_empty_files(spark, vocabulary, tmp_path):
    path = f"file://{tmp_path}/ids"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), vocabulary[0], path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_very_long_runs_of_blanks_are_encoded_like_the_library_does(vocabulary):
    content, library = vocabulary
    own = packing.ByteEncoder(content)
    run = " " * 60_000
    for text in (20 * run + "word", "\n" + run + "\n\tword " + run + "x", run, "a" + run + "<|endoftext|>b", run + "中"):
        same = own.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert same, text.strip()
