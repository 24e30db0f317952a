"""Compression of token ids with an adaptive context-mixing range coder.

A block of ids is cut into equally long lanes that are coded side by side, one
id of every lane in each step, so that numpy does the arithmetic.  All lanes
share one model, which starts empty in every block and learns from each step:

* order 0 counts how often each id occurred;
* order 1 and order 2 predict the id that followed the last one or two ids.

The predictions are mixed into the counts: a predicted id is counted as much
more often as predictions of that standing have been right so far.  A block can
be decoded without any other and carries a checksum.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x31534449
LANES, STEPS = 4096, 256
#: Total of the order-0 counts, and how many times that total a prediction may weigh.
COUNTED, MOST = 1 << 20, 60
CONTEXTS = 1 << 18
TRUST = 7
HEADER = np.dtype([("magic", "<u4"), ("check", "<u4"), ("n", "<u4"), ("lanes", "<u4"), ("vocabulary", "<u4")])

_HALF = np.uint64(32)
_FULL = np.uint64(1 << 32)


class _Model:
    """What encoder and decoder know of a block after the same steps."""

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.zeros(vocabulary, np.int64)
        self.recent: list[np.ndarray] = []
        self.seen = self.refresh_at = 0
        self.one, self.two = np.zeros(vocabulary, np.int64), np.zeros(CONTEXTS, np.int64)
        self.last, self.place = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        # Per standing of the predictions: how often neither, order 1 and order 2 were right.
        self.right = np.ones((3, 2 * (TRUST + 1) ** 2))
        self.refresh()

    def refresh(self) -> None:
        """Turn the counts into shares of the code space; every id keeps a small one."""
        for ids in self.recent:
            self.counts += np.bincount(ids, minlength=len(self.counts))
        self.recent.clear()
        spare = COUNTED - len(self.counts)
        self.size = (1 + self.counts * spare // max(self.seen, 1)).astype(np.int32)
        self.total = int(self.size.sum())
        self.start = np.cumsum(self.size, dtype=np.int32) - self.size
        self.id_at = None
        self.refresh_at = 2 * self.seen

    def predict(self) -> None:
        one, two = self.one[self.last], self.two[self.place]
        self.first, self.second = one >> 3, two >> 3
        self.standing = ((two & TRUST) << 4) + ((one & TRUST) << 1) + (self.first == self.second)
        weights = (np.minimum(self.right[1:] / self.right[0], MOST) * self.total).astype(np.int32)
        self.by_one, self.by_two = weights[0][self.standing], weights[1][self.standing]
        self.whole = self.by_one + self.by_two + np.int32(self.total)

    def share(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, size) of each lane's id in its code space of ``whole``."""
        start = self.start[ids] + self.by_one * (self.first < ids) + self.by_two * (self.second < ids)
        return start, self.size[ids] + self.by_one * (self.first == ids) + self.by_two * (self.second == ids)

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose shares hold the places ``at``."""
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(len(self.size), dtype=np.int32), self.size)
        same = self.first == self.second
        ahead_one = at - self.start[self.first] - self.by_two * (self.second < self.first)
        ahead_two = at - self.start[self.second] - self.by_one * (self.first < self.second)
        past_one = ahead_one >= self.size[self.first] + self.by_one + self.by_two * same
        past_two = ahead_two >= self.size[self.second] + self.by_two + self.by_one * same
        counted = at - self.by_one * past_one - self.by_two * past_two
        ids = self.id_at[np.minimum(counted, self.total - 1)]
        ids = np.where((ahead_one >= 0) > past_one, self.first, ids)
        return np.where((ahead_two >= 0) > past_two, self.second, ids)

    def learn(self, ids: np.ndarray) -> None:
        hit_one, hit_two = self.first == ids, self.second == ids
        n = self.right.shape[1]
        which = self.standing + np.where(hit_two, 2 * n, n * hit_one)
        self.right += np.bincount(which, minlength=3 * n).reshape(3, n)
        fresh = ids << 3
        for table, at, hit in ((self.one, self.last, hit_one), (self.two, self.place, hit_two)):
            old = table[at]
            trust = old & TRUST
            table[at] = np.where(hit, old + (trust < TRUST), np.where(trust > 0, old - 1, fresh))
        self.recent.append(ids)
        self.seen += len(ids)
        self.place = (self.last * 0x9E3779B1 + ids * 0x85EBCA6B >> 15) & (CONTEXTS - 1)
        self.last = ids
        if self.seen >= self.refresh_at:
            self.refresh()


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Ids below ``vocabulary`` (at most half a million) as one block of bytes."""
    lanes = min(max(len(ids) // STEPS, 1), LANES)
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)

    model = _Model(vocabulary, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    digits, used = np.zeros((steps + 3, lanes), np.int64), np.zeros(lanes, np.int64)
    read = [(np.tile(np.arange(lanes), 2), np.repeat([0, 1], lanes))]  # the order in which a decoder wants them
    for row in table:
        model.predict()
        start, size = model.share(row)
        width //= model.whole.astype(np.uint64)
        up = width * start.astype(np.uint64)
        low += up
        width *= size.astype(np.uint64)
        over = np.flatnonzero(low < up)
        digits[used[over] - 1, over] += 1
        short = np.flatnonzero(width < _FULL)
        digits[used[short], short] = low[short] >> _HALF
        read.append((short, used[short] + 2))
        used[short] += 1
        low[short] <<= _HALF
        width[short] <<= _HALF
        model.learn(row)
    last = (low >> _HALF).astype(np.int64) + ((low & (_FULL - np.uint64(1))) > 0)
    digits[used, np.arange(lanes)] += last
    for i in range(len(digits) - 1, 0, -1):
        digits[i - 1] += digits[i] >> 32
    lane, at = (np.concatenate(x) for x in zip(*read, strict=True))
    body = (digits & 0xFFFFFFFF)[at, lane].astype("<u4").tobytes()
    head = np.array([(MAGIC, 0, len(ids), lanes, vocabulary)], HEADER)
    head["check"] = zlib.crc32(body, zlib.crc32(head.tobytes()))
    return head.tobytes() + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if it is not as it was written."""
    head = np.frombuffer(block, HEADER, 1).copy() if len(block) >= HEADER.itemsize else np.zeros(1, HEADER)
    check, head["check"] = int(head["check"][0]), 0
    body = block[HEADER.itemsize :]
    if head["magic"][0] != MAGIC or zlib.crc32(body, zlib.crc32(head.tobytes())) != check:
        raise ValueError("damaged block of token ids")
    n, lanes, vocabulary = (int(head[x][0]) for x in ("n", "lanes", "vocabulary"))

    digits = np.frombuffer(body, "<u4").astype(np.uint64)
    code, at = digits[:lanes] << _HALF | digits[lanes : 2 * lanes], 2 * lanes
    model, width = _Model(vocabulary, lanes), np.full(lanes, 2**64 - 1, np.uint64)
    table = np.zeros((-(-n // lanes), lanes), np.int64)
    for row in table:
        model.predict()
        width //= model.whole.astype(np.uint64)
        row[:] = model.find(np.minimum(code // width, model.whole - 1).astype(np.int32))
        start, size = model.share(row)
        code -= width * start.astype(np.uint64)
        width *= size.astype(np.uint64)
        short = np.flatnonzero(width < _FULL)
        code[short] = code[short] << _HALF | digits[at : at + len(short)]
        width[short] <<= _HALF
        at += len(short)
        model.learn(row)
    return table.T.reshape(-1)[:n]
