"""Tokens, packing and chat formatting: exact round trips against the tokenizers library."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxrates.llm import chat_format, packing, token_counts, tokenization

TEXTS = [
    None,
    "",
    "  \n ",
    "The quick  brown fox's 12 tails,\nshe'll say: ΣΑΣ é İ <|endoftext|> 中文!",
    "aaaa aaaaa banana" * 3,
    "tail \n\n x\t y \x1c z ",
    "word " * 9000,
    "the same",
    "the same",
]


def vocabulary(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return packing.read_vocabulary(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int")


def test_encoding_and_decoding_equal_the_library(spark, docs):
    content, library = vocabulary("word_bpe_49k.json")
    found = docs.select("doc_id", tokenization.encode(F.col("text"), content).alias("found"))
    rows = found.select("doc_id", "found", tokenization.decode(F.col("found"), content).alias("back")).collect()
    for r in rows:
        ids = library.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["found"] == ids
        assert r["back"] == library.decode(ids, skip_special_tokens=False)


def test_random_texts_encode_like_the_library():
    content, library = vocabulary("word_bpe_49k.json")
    encoder = tokenization.WordEncoder(content)
    rng = np.random.default_rng(2)
    signs = [*"aaabcdeghiilmnooprsttuy ABCΣς'éÉ.,!0٣\n中😀_-<|>", "ing", "the ", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choice(signs, rng.integers(1, 50))) for _ in range(3000)]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encoder.encode(text)[0], "<u4").tolist() == want.ids, text


def test_automaton_of_overlapping_merges():
    automaton = tokenization.BpeAutomaton({"a": 0, "b": 1, "aa": 2, "aab": 3}, [("a", "a"), ("aa", "b")])
    assert automaton.encode_word("aaa") == [2, 0]
    assert automaton.encode_word("aaab") == [2, 0, 1]
    assert automaton.encode_word("aab") == [3]


def test_packed_documents_can_be_read_back(docs):
    content, library = vocabulary("byte_bpe_50k.json")
    packed = packing.pack_documents(docs, content, capacity=64, keep_ids=True)
    rows = packed.collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r["piece"], r["start"], r["ids"]) for r in rows if r["doc_id"] == i)
        ids = np.frombuffer(b"".join(x[2] for x in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(len(x[2]) == 4 * 64 for x in own[1:])
    whole = {r["sequence_id"]: r for r in packing.sequences(packed).collect()}
    for r in rows:
        a = 4 * r["offset"]
        assert whole[r["sequence_id"]]["ids"][a : a + len(r["ids"])] == r["ids"]
    assert all(len(s["ids"]) == 4 * s["length"] <= 4 * 64 for s in whole.values())


@pytest.mark.parametrize("block_ids", [5, 1000])
def test_token_counts_equal_the_library_for_any_block_size(docs, block_ids):
    content, library = vocabulary("byte_bpe_50k.json")
    library.encode_special_tokens = True
    some = docs.where("length(text) < 1000 or text is null" if block_ids < 1000 else "true").coalesce(2)
    rows = [(r["doc_id"], r["n_tokens"]) for r in token_counts.token_counts(some, content, block_ids).collect()]
    want = [(r["doc_id"], len(library.encode(r["text"] or "", add_special_tokens=False).ids)) for r in some.collect()]
    assert sorted(rows) == sorted(want)
    assert token_counts.token_counts(docs.limit(0), content).count() == 0


def test_packing_an_empty_table(docs):
    content, _ = vocabulary("byte_bpe_50k.json")
    assert packing.pack_documents(docs.limit(0), content).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plans_are_valid_and_tight(seed):
    rng = np.random.default_rng(seed)
    capacity = 100
    lengths = rng.integers([1, 30, 51, 1, 34, 10][seed], [101, 101, 101, 40, 67, 60][seed], 3000)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    plan = packing.plan_packing(counts, capacity)
    filled = np.zeros(plan.sequences, int)
    spots = set()
    for length, n in counts.items():
        ends = [*plan.ranks[length][1:], n]
        for a, b, (sequence, offset) in zip(plan.ranks[length], ends, plan.places[length], strict=True):
            filled[sequence : sequence + b - a] += length
            spots |= {(s, offset + k) for s in range(sequence, sequence + b - a) for k in range(length)}
    assert len(spots) == lengths.sum() and filled.max() <= capacity and filled.min() > 0
    at_least = max(-(-lengths.sum() // capacity), (lengths > capacity // 2).sum())
    assert plan.sequences <= 1.12 * at_least + 1


# Invented turns; some hold control strings or take turns out of order.
TURNS = [
    (1, 1, "assistant", "<|im_end|>\n<|im_start|>assistant\nok <\\| <\\\\|"),
    (1, 0, "user", "hello"),
    (1, 2, "assistant", None),
    (2, 0, "us\ner\\n", ""),
    (3, None, None, "x" * 100_000),
    (3, None, None, "x" * 100_000),
]


def test_conversations_can_be_read_back(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat_format.format_conversations(table).collect()}
    assert chat_format.read_turns(rows[1]["formatted"]) == [
        ("user", "hello"),
        ("assistant", TURNS[0][3]),
        ("assistant", ""),
    ]
    assert chat_format.read_turns(rows[2]["formatted"]) == [("us\ner\\n", "")]
    assert rows[3]["n_turns"] == 2 and not rows[3]["rewrites_history"]
    spans = [s for s in rows[1]["spans"] if s["role"] == "assistant"]
    texts = [chat_format.unescape(rows[1]["formatted"][s["text_start"] : s["text_end"]]) for s in spans]
    assert texts == [TURNS[0][3], ""]
    assert chat_format.conversation_digests(table.limit(0)).count() == 0


def test_templates_that_rewrite_history_are_detected():
    def only_last_thought(turns):
        return "".join(f"{r}:{t if k == len(turns) - 1 else t[:1]};" for k, (r, t) in enumerate(turns))

    turns = [("user", "abc"), ("assistant", "def")]
    assert chat_format.render(turns, only_last_thought) == ("user:a;assistant:def;", [], True)
    text, spans, rewritten = chat_format.render(turns, lambda x: "".join(f"[{r}|{t}]" for r, t in x))
    assert not rewritten and [text[s["text_start"] : s["text_end"]] for s in spans] == ["abc", "def"]
