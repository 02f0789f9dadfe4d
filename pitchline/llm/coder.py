"""Adaptive arithmetic coding of token ids, many blocks side by side.

Every block is coded on its own, from the same starting state, so blocks can be read in any
order.  Within a block an id is predicted three ways: as the id that last followed the two
ids before it, as the one that last followed the id before it, and by how often ids occurred
so far.  The first two get the share of probability that such predictions have earned at
their present confidence; the frequencies get the rest.  The mixture drives a range coder.

NumPy steps through one id of all blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

IDS = 1 << 16  # ids are below this
SINGLE, WIDE, KINDS = 512, 127, 1024  # frequencies are kept for each id below SINGLE, then for every WIDE ids
TOTAL = 28  # bits of the whole probability range
COUNTED = 14  # bits of the frequencies' total
SURE = 3840  # highest share, of 4096, that a prediction can earn
CONTEXTS = 1 << 11  # slots that remember what followed a context
LEVELS = np.array([400, 1200, 2000, 2600, 3000, 3300, 3500, 3600], np.int32)  # shares at first, by past successes
U = np.uint64
LOW_END, HIGH_END, WORD = U(1 << 32), U(1 << 48), U(16)

_ids = np.arange(IDS)
KIND = np.where(_ids < SINGLE, _ids, SINGLE + (_ids - SINGLE) // WIDE)
PLACE = np.where(_ids < SINGLE, 0, (_ids - SINGLE) % WIDE).astype(np.int32)
SIZE = np.bincount(KIND).astype(np.int32)
FIRST = np.flatnonzero(PLACE == 0).astype(np.int32)


class Mixture:
    """The adaptive model of some blocks.  Blocks are sorted by length, the longest first, so
    that those still running are always the first ones.  Tables are flat, block after block, and
    hold 32-bit numbers; what indexes them has 64 bits, which NumPy looks up fastest."""

    def __init__(self, blocks: int):
        self.rows = np.arange(blocks)
        self.bases, self.levels, self.cells = self.rows * CONTEXTS, self.rows * len(LEVELS), self.rows * KINDS
        prior = SIZE * 3000 // (FIRST + 300) + 1  # small ids are frequent ones
        self.counts = np.tile(prior.astype(np.int32), (blocks, 1))
        self.seen = np.zeros((2, blocks * CONTEXTS), np.int32)  # the id that came last, and past successes above it
        self.earned = np.tile(LEVELS, (2, blocks))
        self.before = np.zeros((2, blocks), np.int64)
        self.step = 0
        self.refresh(blocks)

    def refresh(self, running: int) -> None:
        """Turn the counts so far into cumulative frequencies; large counts are halved."""
        counts = self.counts[:running]
        total = counts.sum(1, dtype=np.int32, keepdims=True)
        self.ends = np.cumsum(counts * ((1 << COUNTED) - KINDS) // total + 1, 1, dtype=np.int32)
        self.shares = np.diff(self.ends, axis=1, prepend=np.int32(0)).ravel()
        counts[total[:, 0] > 1 << 17] >>= 1

    def predict(self, running: int) -> None:
        """Predicted ids and the boundaries of their probability, for the first blocks."""
        one, base = self.before[0, :running] * 31, self.bases[:running]
        self.slots = (base + (one + self.before[1, :running] * 1009 & CONTEXTS - 1), base + (one & CONTEXTS - 1))
        seen = [self.seen[i][slot] for i, slot in enumerate(self.slots)]
        self.guess, self.level = [x & IDS - 1 for x in seen], [x >> 16 for x in seen]
        self.at = [self.levels[:running] + level for level in self.level]
        self.share = [self.earned[i][at] for i, at in enumerate(self.at)]
        self.first = self.share[0] << TOTAL - 12
        second = ((1 << TOTAL) - self.first >> 12) * self.share[1]
        self.second = self.first + second * (self.guess[0] != self.guess[1])
        self.unit = (1 << TOTAL) - self.second >> COUNTED

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the probability interval of each id."""
        self.kind = KIND[ids]
        self.cell = self.cells[:len(ids)] + self.kind
        share = self.shares[self.cell]
        width = self.unit * share // SIZE[self.kind]
        start = self.second + self.unit * (self.ends.ravel()[self.cell] - share) + width * PLACE[ids]
        self.hit = [ids == guess for guess in self.guess]
        start = np.where(self.hit[0], 0, np.where(self.hit[1], self.first, start))
        return start, np.where(self.hit[0], self.first, np.where(self.hit[1], self.second - self.first, width))

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds each value."""
        rest, ends, first = value - self.second, self.ends.ravel(), self.cells[:len(value)]
        count, cell, jump = rest // self.unit, first - 1, KINDS // 2
        while jump:  # halve the kinds that may hold the value
            cell = cell + jump * (ends[cell + jump] <= count)
            jump //= 2
        cell += 1
        kind = cell - first
        share, size = self.shares[cell], SIZE[kind]
        width = np.maximum(self.unit * share // size, 1)
        place = np.minimum((rest - self.unit * (ends[cell] - share)) // width, size - 1)
        return np.where(value < self.first, self.guess[0], np.where(value < self.second, self.guess[1], FIRST[kind] + place))

    def learn(self, ids: np.ndarray) -> None:
        """Remember the ids that came and what the predictions were worth."""
        for i, (slot, hit) in enumerate(zip(self.slots, self.hit)):
            change = np.where(hit, SURE, 16) - self.share[i] >> 4
            self.earned[i][self.at[i]] += change if i == 0 else change * ~self.hit[0]
            self.seen[i][slot] = ids | (np.minimum(self.level[i] + 1, len(LEVELS) - 1) * hit << 16)
        self.counts.ravel()[self.cell] += 32
        running = len(ids)
        self.before[1, :running], self.before[0, :running] = self.before[0, :running], ids
        self.step += 1
        if self.step % 512 == 0 or self.step in (64, 128, 256):
            self.refresh(running)


def _settled(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Blocks whose next 16 bits are known.  Where an interval has become small around a
    boundary, it is cut at the boundary."""
    ready = (low ^ (low + size)) < HIGH_END
    small = size < LOW_END
    if small.any():
        small &= ~ready
        size[small] = (~low[small] + U(1)) & (LOW_END - U(1))
        ready |= small
    return np.flatnonzero(ready)


def _shifted(low: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """Move each block's interval on by 16 bits as long as they are known; yields the blocks
    that move, before they do."""
    ready = _settled(low, size)
    while len(ready):
        yield ready
        low[ready], size[ready] = lows, sizes = low[ready] << WORD, size[ready] << WORD
        again = _settled(lows, sizes)
        size[ready] = sizes
        ready = ready[again]


def _running(lengths: np.ndarray) -> np.ndarray:
    """For each step, how many blocks still have ids."""
    return len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), side="right")


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of ids."""
    lengths = np.fromiter(map(len, blocks), np.int64, len(blocks))
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    ids = np.zeros((len(blocks), int(lengths.max(initial=0))), np.int64)
    for row, block in enumerate(order):
        if blocks[block].max(initial=0) >= IDS:
            raise ValueError(f"token ids must be below {IDS}")
        ids[row, :lengths[row]] = blocks[block]
    ids = np.ascontiguousarray(ids.T)
    model, low, size = Mixture(len(blocks)), np.zeros(len(blocks), U), np.full(len(blocks), 2**64 - 1, U)
    out, at = np.zeros((len(blocks), 2 * len(ids) + 8), "<u2"), np.zeros(len(blocks), np.int64)
    for now, running in zip(ids, _running(lengths)):
        now = now[:running]
        model.predict(running)
        start, width = model.interval(now)
        unit = size[:running] >> U(TOTAL)
        low[:running] += unit * start.astype(U)
        size[:running] = unit * width.astype(U)
        for ready in _shifted(low[:running], size[:running]):
            out[ready, at[ready]] = low[ready] >> U(48)
            at[ready] += 1
        model.learn(now)
    for shift in (48, 32, 16, 0):
        out[np.arange(len(blocks)), at] = low >> U(shift) & U(0xFFFF)
        at += 1
    coded = [b""] * len(blocks)
    for row, block in enumerate(order):
        coded[block] = out[row, :at[row]].tobytes()
    return coded


def decode(coded: list[bytes], counts: list[int]) -> list[np.ndarray]:
    """The ids of each block, ``counts`` of them."""
    lengths = np.array(counts, np.int64)
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    words = np.zeros((len(coded), max([8, *(len(c) // 2 + 4 for c in coded)])), "<u2")
    for row, block in enumerate(order):
        words[row, :len(coded[block]) // 2] = np.frombuffer(coded[block], "<u2")
    model, low, size = Mixture(len(coded)), np.zeros(len(coded), U), np.full(len(coded), 2**64 - 1, U)
    code, at = np.zeros(len(coded), U), np.full(len(coded), 4)
    for column in range(4):
        code = code << WORD | words[:, column].astype(U)
    ids = np.zeros((int(lengths.max(initial=0)), len(coded)), np.uint32)
    for now, running in zip(ids, _running(lengths)):
        model.predict(running)
        unit = size[:running] >> U(TOTAL)
        value = np.minimum((code[:running] - low[:running]) // unit, U((1 << TOTAL) - 1)).astype(np.int32)
        found = model.find(value)
        start, width = model.interval(found)
        low[:running] += unit * start.astype(U)
        size[:running] = unit * width.astype(U)
        for ready in _shifted(low[:running], size[:running]):
            code[ready] = code[ready] << WORD | words[ready, at[ready]]
            at[ready] += 1
        model.learn(found)
        now[:running] = found
    decoded = [np.zeros(0, np.uint32)] * len(coded)
    for row, block in enumerate(order):
        decoded[block] = ids[:lengths[row], row].copy()
    return decoded
