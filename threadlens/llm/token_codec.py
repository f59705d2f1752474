"""A context-mixing range coder for blocks of token ids.

An id is predicted three ways: the id that last followed the two ids before it, the id that
last followed the one before it, and the share of each id in the block. How often the first
two have been right for equally tried contexts is counted as coding goes on; these counts
mix the predictions into the probabilities that drive the arithmetic coder.

A block is cut into lanes that are coded side by side, one id of each lane at a time, so
that every step is a few array operations. The lanes share what the block has learned.
Blocks start afresh and carry a checksum: each can be read, or found damaged, by itself.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAX_LANES = 4_096
#: Ids in a lane of a large block; small blocks have fewer and shorter lanes.
LANE_IDS = 512
_SLOTS = 1 << 17  # of two-id contexts
_TOP = np.uint64(1 << 32)
_16, _32 = np.uint64(16), np.uint64(32)
_HEAD = struct.Struct("<4sIIII")
_MAGIC = b"CMT1"


class _Model:
    """Predictions of all lanes, updated alike by the coder and the decoder."""

    def __init__(self) -> None:
        # Each entry is an id, with how far to trust it (0 to 3) above its 16 bits.
        self.follows = np.zeros(_SLOTS, np.int32), np.zeros(1 << 16, np.int32)
        # Outcomes by state: two-id context right, one-id context right, neither.
        self.counts = np.full((32, 3), 1.0) + [0, 0, 1]

    def predict(self, last: np.ndarray, before: np.ndarray) -> None:
        self.slots = (last * 40_503 + before * 2_654_435_761 >> 7) & (_SLOTS - 1), last
        self.held = [table.take(slot) for table, slot in zip(self.follows, self.slots)]
        self.ids = [held & 0xFFFF for held in self.held]
        first, second = self.held
        self.state = (first >> 16 << 2) + (second >> 16) + ((self.ids[0] == self.ids[1]) << 4)
        share = np.floor(self.counts / self.counts.sum(1, keepdims=True) * 4_090).astype(np.uint64) + np.uint64(1)
        share[:, 2] = 4_096 - share[:, 0] - share[:, 1]
        self.widths = share.ravel()
        self.starts = (np.cumsum(share, 1, dtype=np.uint64) - share).ravel()

    def learn(self, ids: np.ndarray, event: np.ndarray) -> None:
        self.counts = np.maximum(self.counts * 0.998 + np.bincount(event, minlength=96).reshape(32, 3), 0.05)
        for table, slot, held, guess in zip(self.follows, self.slots, self.held, self.ids):
            right = guess == ids
            sure = held >> 16
            trust = np.where(right, np.minimum(sure + 1, 3), sure >> 1)
            table[slot] = np.where(right | (sure > 1), guess, ids) | trust << 16


def _shares(counts: np.ndarray) -> np.ndarray:
    """Scale the counts of ids to a sum of 65,536 with at least 1 for each id that occurs."""
    present = counts > 0
    shares = np.where(present, 1 + np.floor(counts * ((65_536 - present.sum()) / counts.sum())), 0).astype(np.int64)
    shares[np.argmax(shares)] += 65_536 - shares.sum()
    return shares


def _shape(n: int) -> tuple[int, int]:
    lanes = min(MAX_LANES, max(1, n // LANE_IDS))
    return -(-n // lanes), lanes


def encode(ids: np.ndarray) -> bytes:
    """One block of ids from 0 to 65,534; an empty block is fine."""
    ids = np.asarray(ids, np.int64)
    if len(ids) and not 0 <= ids.min() <= ids.max() < 65_535:
        raise ValueError("ids must lie between 0 and 65534")
    check = zlib.crc32(ids.astype("<u2").tobytes())
    if not len(ids):
        return _HEAD.pack(_MAGIC, 0, check, 0, 0)
    steps, lanes = _shape(len(ids))
    grid = np.full(steps * lanes, ids[-1])
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    shares = _shares(np.bincount(ids, minlength=65_536))
    widths, starts = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)

    model, last, before = _Model(), np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 1 << 48, np.uint64)
    words, used = np.zeros((lanes, 2 * steps + 3), np.uint32), np.zeros(lanes, np.int64)

    def flush(which: np.ndarray) -> None:
        """Write 16 bits of each lane in ``which``; a carry stays on top of them for now."""
        words[which, used[which]] = low[which] >> _32
        used[which] += 1
        low[which] = (low[which] & (_TOP - np.uint64(1))) << _16
        span[which] <<= _16

    for now in grid:
        model.predict(last, before)
        outcome = np.where(now == model.ids[0], 0, np.where(now == model.ids[1], 1, 2))
        event = model.state * 3 + outcome
        unit = span >> np.uint64(12)
        low += unit * model.starts.take(event)
        span = unit * model.widths.take(event)
        flush(np.flatnonzero(span < _TOP))
        missed = np.flatnonzero(outcome == 2)
        unit = span[missed] >> _16
        low[missed] += unit * starts[now[missed]]
        span[missed] = unit * widths[now[missed]]
        flush(missed[span[missed] < _TOP])
        model.learn(now, event)
        last, before = now, last
    for _ in range(3):
        flush(np.arange(lanes))
    for i in range(words.shape[1] - 1, 0, -1):  # carries move to the word before
        words[:, i - 1] += words[:, i] >> 16
    kept = np.arange(words.shape[1]) < used[:, None]
    present = np.flatnonzero(shares)
    table = zlib.compress(np.r_[np.diff(present, prepend=0), shares[present] - 1].astype("<u2").tobytes())
    body = used.astype("<u2" if steps < 30_000 else "<u4").tobytes() + (words[kept] & 0xFFFF).astype("<u2").tobytes()
    return _HEAD.pack(_MAGIC, len(ids), check, len(table), zlib.crc32(table + body)) + table + body


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged block raises ``ValueError``."""
    if len(block) < _HEAD.size:
        raise ValueError("not a block of token ids")
    magic, n, check, table_size, outer = _HEAD.unpack_from(block)
    rest = block[_HEAD.size :]
    if magic != _MAGIC or (n and zlib.crc32(rest) != outer):
        raise ValueError("the block is damaged")
    if not n:
        return np.zeros(0, np.int64)
    steps, lanes = _shape(n)
    present, shares = np.frombuffer(zlib.decompress(rest[:table_size]), "<u2").astype(np.int64).reshape(2, -1)
    present, shares = np.cumsum(present), shares + 1
    widths, starts = np.zeros(65_536, np.uint64), np.zeros(65_536, np.uint64)
    widths[present], starts[present] = shares, np.cumsum(shares) - shares
    owner = np.repeat(present, shares)  # of each of the 65,536 parts
    counted = np.dtype("<u2" if steps < 30_000 else "<u4")
    used = np.frombuffer(rest, counted, lanes, table_size).astype(np.int64)
    words = np.r_[np.frombuffer(rest, "<u2", -1, table_size + lanes * counted.itemsize), [0]].astype(np.uint64)
    at = np.cumsum(used) - used

    code, span = np.zeros(lanes, np.uint64), np.full(lanes, 1 << 48, np.uint64)
    for _ in range(3):
        code = code << _16 | words[at]
        at += 1
    model, last, before = _Model(), np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def refill(which: np.ndarray) -> None:
        code[which] = code[which] << _16 | words[at[which]]
        at[which] += 1
        span[which] <<= _16

    grid = np.empty((steps, lanes), np.int64)
    for step in range(steps):
        model.predict(last, before)
        unit = span >> np.uint64(12)
        part = code // unit
        event = model.state * 3
        outcome = (part >= model.starts.take(event + 1)).astype(np.int64) + (part >= model.starts.take(event + 2))
        event += outcome.astype(event.dtype)
        code -= unit * model.starts.take(event)
        span = unit * model.widths.take(event)
        refill(np.flatnonzero(span < _TOP))
        now = np.where(outcome == 0, model.ids[0], model.ids[1]).astype(np.int64)
        missed = np.flatnonzero(outcome == 2)
        unit = span[missed] >> _16
        found = owner[np.minimum(code[missed] // unit, np.uint64(65_535)).astype(np.int64)]
        code[missed] -= unit * starts[found]
        span[missed] = unit * widths[found]
        refill(missed[span[missed] < _TOP])
        now[missed] = found
        model.learn(now, event)
        grid[step], last, before = now, now, last
    ids = grid.T.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u2").tobytes()) != check:
        raise ValueError("the block is damaged")
    return ids
