"""BPE encoding and decoding with an automaton compiled from the merge list.

The automaton reads tokens and accepts exactly the token sequences that BPE
produces.  It starts as one state with a loop for every symbol.  The gadget of
a merge (u, v) -> uv gives every state with an arc u an arc uv, which leads
where u and then v led, and leads u to a copy of its state that has no arc v.
All arcs of a token lead to the same state, so a state is the list of tokens
that may not follow, and each gadget adds one entry to one list.

A word has exactly one accepted sequence, and so has every prefix of it.
Encoding follows the arcs through the word and steps back from dead ends.
Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from fxrates.llm.packing import text_broadcast

#: What the vocabulary's splitter takes as one word; blanks never belong to one.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Python's str.split also splits at these, the vocabulary's splitter does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _symbol_of_byte() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    out, extra = [], 256
    for b in range(256):
        out.append(chr(b if b in plain else extra))
        extra += b not in plain
    return out


#: In place of the last token when a word begins.
START = 2**31 - 1


class BpeAutomaton:
    """Tokens are numbered by their vocabulary ids."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end_of_word: str = ""):
        self.ids, self.end = vocab, end_of_word
        self.label = {i: t for t, i in vocab.items()}
        #: Length of the longest token that begins with three given symbols.
        self.reach: dict[str, int] = {}
        for token in vocab:
            spelled = token.removesuffix(end_of_word)
            self.reach[spelled[:3]] = max(self.reach.get(spelled[:3], 0), len(spelled))
        # state: (token that may not follow, time of that gadget, state it was copied from)
        self.state: dict[int, tuple | None] = {}
        self.made: dict[int, tuple[int, int, int, tuple | None]] = {}
        #: Transitions met so far: last token and next token in one number.
        self.table: dict[int, bool] = {}
        self.barred: dict[int, dict[int, int]] = {}
        self.usable: dict[int, bool] = {}
        state, made = self.state, self.made
        for time, (left, right) in enumerate(merges, 1):
            u, v, uv = vocab[left], vocab[right], vocab[left + right]
            before, after = state.get(u), state.get(v)
            if uv in made:
                raise ValueError(f"two merges make the token {left + right!r}")
            made[uv] = (time, u, v, before)
            state[uv] = after
            state[u] = (v, time, before)

    def _has_arc(self, state: tuple | None, token: int, until: int) -> bool:
        """Whether ``state`` has an arc for ``token``, as built by the gadgets before time ``until``."""
        while True:
            made = self.made.get(token)
            born = made[0] if made else 0
            if born >= until:
                return False
            while state is not None and state[1] > born:
                if state[0] == token:
                    return False
                state = state[2]
            if made is None:
                return True
            # The gadget that made the token gave it an arc where its left part had one.
            if state is not None and state[1] == born and state[0] == made[2]:
                # This state is the copy made by the same gadget.
                state = state[2]
                return self._has_arc(state, made[1], born) and made[1] != made[2]
            token = made[1]
            until = born

    def _barred(self, last: int) -> dict[int, int]:
        """Tokens without an arc from the state after ``last``, and the time each lost it."""
        found = self.barred.get(last)
        if found is None:
            found, state = {}, self.state.get(last)
            while state is not None:
                found[state[0]] = state[1]
                state = state[2]
            self.barred[last] = found
        return found

    def follows(self, last: int, token: int) -> bool:
        """Whether ``token`` may come right after ``last`` (START: at the beginning of a word)."""
        usable = self.usable.get(token)
        if usable is None:
            usable = self.usable[token] = self._reachable(token)
        if not usable:
            return False
        barred, until = self._barred(last), 1 << 60
        while True:
            if barred.get(token, until) < until:
                return False
            made = self.made.get(token)
            if made is None:
                return True
            # The gadget that made the token gave it an arc where its left part had one,
            # but for a doubled token not in the copy that the same gadget made.
            until, left, right, _ = made
            if left == right and barred.get(right) == until:
                return False
            token = left

    def _reachable(self, token: int) -> bool:
        """Whether any gadget arc bears the token: its right part could follow its left one."""
        made = self.made.get(token)
        return made is None or self._has_arc(made[3], made[2], made[0])

    def encode_word(self, symbols: str) -> list[int]:
        """Ids of one word, given as the symbols of its bytes.

        Takes the longest arc at each position.  A position without a way on is
        left for good: only one sequence leads to it, so no other could help.
        """
        n, find, reach, table = len(symbols), self.ids.get, self.reach, self.table
        if len(table) > 1_000_000:
            table.clear()
        at, most, path, begin, dead = 0, n, [START], [], set()
        while at < n:
            last = path[-1]
            for k in range(min(reach.get(symbols[at : at + 3], 2), most, n - at), 0, -1):
                to = at + k
                token = find(symbols[at:to] if to < n else symbols[at:] + self.end)
                if token is not None and to not in dead:
                    arc = last << 32 | token
                    there = table.get(arc)
                    if there is None:
                        there = table[arc] = self.follows(last, token)
                    if there:
                        path.append(token)
                        begin.append(at)
                        at, most = to, n
                        break
            else:
                if not begin:
                    raise ValueError(f"no token sequence spells {symbols!r}")
                dead.add(at)
                path.pop()
                most = at - begin[-1] - 1
                at = begin.pop()
        return path[1:]


class WordEncoder:
    """Encodes and decodes whole texts; parts between blanks are remembered."""

    def __init__(self, vocabulary: str, remembered: int = 150_000):
        spec = json.loads(vocabulary)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = BpeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.label = self.automaton.label | {i: t for t, i in self.special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.symbols = {b: s for b, s in enumerate(_symbol_of_byte()) if s != chr(b)}
        self.remembered = remembered
        self.known: dict[str, tuple[bytes, str]] = {}
        self.words: dict[str, tuple[bytes, str]] = {}

    def _emitted(self, ids: list[int]) -> tuple[bytes, str]:
        return struct.pack(f"<{len(ids)}I", *ids), " ".join([self.label[i] for i in ids])

    def _words(self, part: str) -> list[tuple[bytes, str]]:
        if not part.isascii():
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # no final form when lower-cased
        out = []
        for word in WORD.findall(part.lower()):
            found = self.words.get(word)
            if found is None:
                if len(self.words) >= self.remembered:
                    self.words.clear()
                symbols = word if word.isascii() else word.encode("utf-8", "replace").decode("latin-1")
                found = self._emitted(self.automaton.encode_word(symbols.translate(self.symbols)))
                self.words[word] = found
            out.append(found)
        return out

    def _fresh(self, part: str) -> tuple[bytes, str]:
        found = []
        for piece in self.at_special.split(part) if self.at_special and "<|" in part else [part]:
            found += [self._emitted([self.special[piece]])] if piece in self.special else self._words(piece)
        if len(found) == 1:
            return found[0]
        return b"".join([ids for ids, _ in found]), " ".join([labels for _, labels in found])

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit numbers, and the labels they decode to, with blanks between."""
        if _SEPARATORS.search(text):
            return self._fresh(text)
        known, ids, labels = self.known, [], []
        for part in text.split():
            found = known.get(part)
            if found is None:
                if len(known) >= self.remembered:
                    known.clear()
                found = self._fresh(part)
                if len(part) < 64:
                    known[part] = found
            if found[0]:
                ids.append(found[0])
                labels.append(found[1])
        return b"".join(ids), " ".join(labels)

    def decode(self, ids: np.ndarray) -> str:
        return " ".join([self.label[int(i)] for i in ids])


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordEncoder:
    """One for each worker process, so that a word met in one batch is known in the next."""
    return WordEncoder(vocabulary)


def encode(text: Column, vocabulary: str) -> Column:
    """array<int> of token ids of a text column; null and empty texts have none."""
    shared = text_broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        encoder = _encoder(shared.value)
        return pd.Series([np.frombuffer(encoder.encode(t if isinstance(t, str) else "")[0], "<i4") for t in texts])

    return encoded(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """Text of an ``array<int>`` column of token ids; null gives an empty text."""
    shared = text_broadcast(vocabulary)

    @F.pandas_udf("string")
    def decoded(values: pd.Series) -> pd.Series:
        encoder = _encoder(shared.value)
        return pd.Series(["" if v is None else encoder.decode(v) for v in values], dtype="object")

    return decoded(ids)


def fingerprints(text: Column, vocabulary: str) -> Column:
    """struct<n_tokens, ids_sha256, decoded_sha256>: digests of a text's ids and of what they decode to."""
    shared = text_broadcast(vocabulary)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digested(texts: pd.Series) -> pd.DataFrame:
        encoder, rows = _encoder(shared.value), []
        for t in texts:
            ids, labels = encoder.encode(t if isinstance(t, str) else "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(labels.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digested(text)
