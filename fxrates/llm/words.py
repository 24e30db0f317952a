"""Words and word shingles of a text as 64-bit hashes, computed with numpy over its bytes."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_BLANKS = b" \t\n\v\f\r"

#: Byte to its lower-case value plus one; blanks are 0 and so add nothing to a hash.
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)
_LOWER[list(_BLANKS)] = 0

_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    up = _powers(_MULTIPLIER, 1 << 14)
    down = _powers(_INVERSE, 1 << 14)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = 1 << n.bit_length()
            cls.up, cls.down = _powers(_MULTIPLIER, size), _powers(_INVERSE, size)
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order; words are runs of non-blank characters, A-Z lower-cased."""
    if not text:
        return np.empty(0, np.uint64)
    codes = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    inside = codes != 0
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _Powers.of(len(codes))
    return mix(np.add.reduceat(codes * up[: len(codes)], starts) * down[starts])


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of every run of ``width`` words; a shorter text is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = (total ^ words[i : i + n]) * np.uint64(_MULTIPLIER)
        total ^= total >> np.uint64(32)
    return np.unique(mix(total))
