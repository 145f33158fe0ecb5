"""Adaptive arithmetic coding of token ids, many blocks at a time.

Every block starts anew.  Before each id, the two ids before it and the one before
it each predict an id, the one that followed them last, and a third prediction
knows only how large ids tend to be.  The three are mixed by how often each was
right lately, and the id is coded by its share of the mixture.  Blocks are
independent, so one numpy operation takes the same step in all of them.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np

BLOCK = 4096
_BASE = 2**22  # total of the order-0 prediction; the others have up to twice as much each
_LOW = np.uint64(2**48 - 1)
_SMALL = np.uint64(2**32)
_SLOTS = 4096
_REFRESH = 32
_CLASS = np.array([int(i).bit_length() for i in range(2**16)], np.int64)
_FIRST = np.array([0, *(1 << i for i in range(16))], np.int64)  # smallest id of each bit length
_SHIFT = np.array([0, *range(16)], np.int64)  # binary logarithm of how many ids have it


@dataclass
class _Model:
    """Predictions of many blocks; ``n`` blocks are still going on."""

    lanes: int
    n: int = 0
    before: list = field(default_factory=list)

    def __post_init__(self) -> None:
        self.follow = [np.zeros((self.lanes, _SLOTS), np.uint16) for _ in range(2)]
        self.rate = [np.full(self.lanes, 2**12, np.int64) for _ in range(2)]
        self.before = [np.zeros(self.lanes, np.int64) for _ in range(2)]
        self.sizes = np.ones((self.lanes, 17), np.int64)
        self.lane = np.arange(self.lanes)

    def predict(self, step: int) -> None:
        n, (last, earlier) = self.n, self.before
        one = last[:n] * 40503
        self.slot = [(one >> 4) & (_SLOTS - 1), ((one ^ earlier[:n] * 30011) >> 3) & (_SLOTS - 1)]
        self.guess = [f[self.lane[:n], s].astype(np.int64) for f, s in zip(self.follow, self.slot, strict=True)]
        self.mass = [r[:n] * 120 for r in self.rate]
        self.total = _BASE + self.mass[0] + self.mass[1]
        if step % _REFRESH == 0:
            # What every id of a bit length has, one at least, and where the ids of that length begin.
            seen = self.sizes[:n]
            self.share = 1 + ((_BASE - 2**16) * seen // seen.sum(axis=1, keepdims=True) >> _SHIFT)
            span = self.share << _SHIFT
            self.start = np.cumsum(span, axis=1) - span

    def base(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and share of ids in the order-0 prediction."""
        kind = _CLASS[ids]
        share = self.share[self.lane[: self.n], kind]
        return self.start[self.lane[: self.n], kind] + (ids - _FIRST[kind]) * share, share

    def place(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and share of ids in the mixture."""
        start, share = self.base(ids)
        for guess, mass in zip(self.guess, self.mass, strict=True):
            start = start + mass * (guess < ids)
            share = share + mass * (guess == ids)
        return start.astype(np.uint64), share.astype(np.uint64)

    def learn(self, ids: np.ndarray) -> None:
        n = self.n
        for follow, slot, guess, rate in zip(self.follow, self.slot, self.guess, self.rate, strict=True):
            follow[self.lane[:n], slot] = ids
            rate[:n] += (((guess == ids) << 16) - rate[:n]) >> 5
        self.sizes[self.lane[:n], _CLASS[ids]] += 1
        self.before[1][:n] = self.before[0][:n]
        self.before[0][:n] = ids


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Code blocks of up to ``BLOCK`` ids below 65,536; each result stands alone."""
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    sizes = np.array([len(blocks[i]) for i in order])
    ids = np.zeros((int(sizes.max(initial=0)), len(blocks)), np.int64)
    for lane, i in enumerate(order):
        ids[: sizes[lane], lane] = blocks[i]
    model = _Model(len(blocks))
    low, width = np.zeros(len(blocks), np.uint64), np.full(len(blocks), 2**48 - 1, np.uint64)
    words, at = np.zeros((len(blocks), 2 * len(ids) + 4), np.uint32), np.zeros(len(blocks), np.int64)
    lane = np.arange(len(blocks))
    for step, row in enumerate(ids):
        model.n = n = int(np.searchsorted(-sizes, -step))
        now = row[:n]
        model.predict(step)
        start, share = model.place(now)
        unit = width[:n] // model.total.astype(np.uint64)
        low[:n] += unit * start
        width[:n] = unit * share
        # A carry goes to the word written last and is settled at the end.
        over = np.flatnonzero(low[:n] > _LOW)
        words[over, at[over]] += 1
        low[:n] &= _LOW
        while (narrow := np.flatnonzero(width[:n] < _SMALL)).size:
            at[narrow] += 1
            words[narrow, at[narrow]] = low[narrow] >> np.uint64(32)
            low[narrow] = low[narrow] << np.uint64(16) & _LOW
            width[narrow] <<= np.uint64(16)
        model.learn(now)
    for shift in (32, 16, 0):
        at += 1
        words[lane, at] = low >> np.uint64(shift) & np.uint64(0xFFFF)
    for column in range(int(at.max(initial=0)), 0, -1):
        words[:, column - 1] += words[:, column] >> 16
        words[:, column] &= 0xFFFF
    out: list[bytes] = [b""] * len(blocks)
    for lane, i in enumerate(order):
        out[i] = words[lane, 1 : at[lane] + 1].astype("<u2").tobytes()
    return out


def decode(coded: list[bytes], counts: list[int]) -> list[np.ndarray]:
    """The ids of blocks, given how many each holds."""
    order = sorted(range(len(coded)), key=lambda i: -counts[i])
    sizes = np.array([counts[i] for i in order])
    words = np.zeros((len(coded), max(map(len, coded), default=0) // 2 + 4), np.uint64)
    for lane, i in enumerate(order):
        words[lane, : len(coded[i]) // 2] = np.frombuffer(coded[i], "<u2")
    ids = np.zeros((int(sizes.max(initial=0)), len(coded)), np.int64)
    model = _Model(len(coded))
    code = words[:, 0] << np.uint64(32) | words[:, 1] << np.uint64(16) | words[:, 2]
    width, at = np.full(len(coded), 2**48 - 1, np.uint64), np.full(len(coded), 3)
    for step in range(len(ids)):
        model.n = n = int(np.searchsorted(-sizes, -step))
        model.predict(step)
        unit = width[:n] // model.total.astype(np.uint64)
        value = (code[:n] // unit).astype(np.int64)
        # Take away the masses of predicted ids below the one looked for, the smaller id first.
        swap = model.guess[0] > model.guess[1]
        small, large = np.where(swap, model.guess[::-1], model.guess)
        mass_small, mass_large = np.where(swap, model.mass[::-1], model.mass)
        found, left = np.full(n, -1), value
        for guess, mass in ((small, mass_small), (large, mass_large)):
            begin, share = model.base(guess)
            found = np.where((left >= begin) & (left < begin + share + mass) & (found < 0), guess, found)
            left = np.where(left >= begin + share + mass, left - mass, left)
        now, plain = found, np.flatnonzero(found < 0)
        if plain.size:
            rest, start = left[plain], model.start[plain]
            kind = (start <= rest[:, None]).sum(axis=1) - 1
            now[plain] = _FIRST[kind] + (rest - start[np.arange(len(plain)), kind]) // model.share[plain, kind]
        # Only a damaged block leads beyond the ids; its checksum tells later.
        np.clip(now, 0, 2**16 - 1, out=now)
        start, share = model.place(now)
        code[:n] -= unit * start
        width[:n] = unit * share
        while (narrow := np.flatnonzero(width[:n] < _SMALL)).size:
            code[narrow] = code[narrow] << np.uint64(16) | words[narrow, np.minimum(at[narrow], words.shape[1] - 1)]
            width[narrow] <<= np.uint64(16)
            at[narrow] += 1
        ids[step, :n] = now
        model.learn(now)
    out = [np.zeros(0, np.uint32)] * len(coded)
    for lane, i in enumerate(order):
        out[i] = ids[: sizes[lane], lane].astype(np.uint32)
    return out


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
