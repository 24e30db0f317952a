"""Token alignment against whole texts encoded by both libraries and counted in one place."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from fxrates.llm import packing, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = (os.path.join(FOLDER, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def read_pieces():
    with open(PIECES, "rb") as file:
        return file.read()


def aligned(text, a, b, symbols):
    """Groups of ids between common ends, or none if a side does not give the text back."""
    if not text:
        return []
    one = a.encode(" " + text, add_special_tokens=False).ids
    two = b.encode(text)
    left = [bytes(symbols[c] for c in a.id_to_token(i)) for i in one]
    names = [(i, b.id_to_piece(i)) for i in two]
    right = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in names]
    if not b"".join(left) == b"".join(right) == f" {text}".encode():
        return []
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in (left, right)]
    out, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
        out.append((one[i:k], two[j:m]))
        i, j = k, m
    return out


def expected(texts):
    a, b = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    found = [aligned(t, a, b, packing.byte_of_symbol()) for t in texts]
    counts = Counter((x[-1], y[-1]) for groups in found for x, y in groups)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    rows = []
    for groups in found:
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows.append((
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


def test_alignment_equals_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK", 2000)
    monkeypatch.setattr(token_alignment, "RUN_PAIRS", 3000)
    rng = np.random.default_rng(4)
    signs = [*"aabcdeiost AB.,'!0123\n\t\r  　\x1c\x85", "é", "中", "😀", "▁", "\r\n", "  ", " the", "ing", "</s>", "<|endoftext|>", "<0x0A>"]
    odds = np.array([0.02 if s == "▁" else 1 for s in signs])
    texts = ["".join(rng.choice(signs, rng.integers(1, 60), p=odds / odds.sum())) for _ in range(1500)]
    texts += [None, "", " ", "   ", "a", "\n", "the same words", "the same words", "x" * 5000, "word " * 5000, " " * 70_000 + "a"]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run int").repartition(3)
    found = token_alignment.align_tokenizers(docs, packing.read_vocabulary(BYTES), read_pieces()).collect()
    assert len(found) == len(texts)
    wrong = [(texts[r[0]], tuple(r)[1:], want) for r, want in zip(sorted(found), expected(texts), strict=True) if tuple(r)[1:] != want]
    assert not wrong, (len(wrong), [(repr(t)[:200], got, want) for t, got, want in wrong[:3]])


def test_empty_tables_and_missing_ids(spark):
    kinds = "doc_id long, text string"
    content, pieces = packing.read_vocabulary(BYTES), read_pieces()
    assert token_alignment.align_tokenizers(spark.createDataFrame([], kinds), content, pieces).count() == 0
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (1, None)], kinds)
    rows = token_alignment.align_tokenizers(docs, content, pieces).select("doc_id", "n_groups", "count_sum").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 0, 0), (None, 2, 4), (None, 2, 4)]
