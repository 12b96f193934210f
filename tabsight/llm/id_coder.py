"""Adaptive context-mixing range coder for blocks of token ids.

A block starts from an empty model and can be decoded alone. Its ids lie in lanes (contiguous
runs) that are coded side by side with one shared model, so each step is a few numpy
operations over all lanes. The probability of the next id mixes three predictions:

* order 0: how often each id occurred in the block so far,
* order 1: the id last seen after the previous id,
* order 2: the id last seen after the previous two ids.

The weights of the mix are learnt from how often predictions of the same confidence came true.
A 48-bit range coder per lane writes 16-bit digits. Encoder and decoder update the same model
with the same integers, so the round trip is exact.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_HEADER = "<4sBIIIII"  # magic, order-0 bits, ids, lanes, distinct ids, body bytes, crc32 of the body
_MAGIC = b"CMID"
_TOTAL_BITS = 24
_TOP = np.uint64(1 << 32)
_STEPS = 256  # ids per lane in a full block
_MAX_LANES = 4096
_PAIR_BITS = 18
_MOST = 7  # highest confidence of a prediction
#: Ids of a full block.
BLOCK_IDS = _STEPS * _MAX_LANES


class _Model:
    """Predictions shared by the lanes of one block; symbols are ranks of the block's distinct ids."""

    def __init__(self, symbols: int, order0_bits: int, lanes: int):
        self.symbols, self.bits = symbols, order0_bits
        self.units = 1 << (_TOTAL_BITS - order0_bits)
        self.counts, self.uncounted = np.zeros(symbols, dtype=np.int64), []
        self.next_refresh, self.step = 1, 0
        self.cumulative = (np.arange(symbols + 1, dtype=np.int64) * (1 << order0_bits) // symbols).astype(np.int32)
        self.symbol_at = None  # the order-0 symbol of every unit of mass, made when a decoder asks for it
        # The symbol an order names times 8, plus its confidence: one look-up gives both.
        self.tables = [np.zeros(size, dtype=np.int32) for size in (symbols + 1, 1 << _PAIR_BITS)]
        self.outcomes = np.tile(np.array([1, 1, 4], dtype=np.int64), (2 * (_MOST + 1) ** 2, 1))
        self.before = np.full(lanes, symbols, dtype=np.intp)
        self.before2 = self.before

    def predict(self) -> None:
        """Candidates of orders 1 and 2 for every lane and the mass each order gets, of 2**24."""
        mixed = self.before.astype(np.uint32) * np.uint32(0x9E3779B1) + self.before2.astype(np.uint32) * np.uint32(0x85EBCA6B)
        self.slots = (self.before, (mixed >> np.uint32(32 - _PAIR_BITS)).astype(np.intp))
        self.entries = [table.take(slot) for table, slot in zip(self.tables, self.slots, strict=True)]
        self.one, self.two = (entry >> 3 for entry in self.entries)
        self.sure = [entry & _MOST for entry in self.entries]
        self.bin = ((self.sure[1] << 4) + (self.sure[0] << 1) + (self.one == self.two)).astype(np.intp)  # 3 bits, 3 bits, 1 bit
        share = (self.units - 1) * self.outcomes[:, :2] // self.outcomes.sum(axis=1)[:, None]
        share[1::2, 1] = 0  # both orders name the same id
        self.mass2 = (share[:, 0] << self.bits).astype(np.int32).take(self.bin)
        self.mass1 = (share[:, 1] << self.bits).astype(np.int32).take(self.bin)
        self.weight0 = (self.units - share[:, 0] - share[:, 1]).astype(np.int32).take(self.bin)

    def interval(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each lane's symbol ``x`` in the mixed distribution."""
        low, high = self.cumulative.take(x), self.cumulative.take(x + 1)
        start = self.weight0 * low + self.mass2 * (self.two < x) + self.mass1 * (self.one < x)
        return start, self.weight0 * (high - low) + self.mass2 * (self.two == x) + self.mass1 * (self.one == x)

    def find(self, value: np.ndarray) -> np.ndarray:
        """The symbol of each lane whose interval holds ``value``."""
        start1, size1 = self.interval(self.one)
        start2, size2 = self.interval(self.two)
        rest = value - self.mass2 * (value >= start2) - self.mass1 * (value >= start1)
        if self.symbol_at is None:
            self.symbol_at = np.repeat(np.arange(self.symbols, dtype=np.int32), np.diff(self.cumulative))
        x = self.symbol_at.take(rest // self.weight0, mode="clip")  # what lies outside is an order-1 or order-2 hit
        x = np.where((value >= start1) & (value < start1 + size1), self.one, x)
        return np.where((value >= start2) & (value < start2 + size2), self.two, x)

    def learn(self, x: np.ndarray) -> None:
        x32 = x.astype(np.int32)
        right = (self.one == x32, self.two == x32)
        outcome = (2 - right[0].view(np.int8)) * ~right[1]  # 0: order 2 was right, 1: only order 1, 2: neither
        self.outcomes += np.bincount(self.bin * 3 + outcome, minlength=self.outcomes.size).reshape(-1, 3)
        for table, slot, entry, was, hit in zip(self.tables, self.slots, self.entries, self.sure, right, strict=True):
            # A miss halves the confidence; at the lowest, the order names the new symbol.
            missed = np.where(was > 1, entry - ((was + 1) >> 1), (x32 << 3) + 1)
            table[slot] = np.where(hit, entry + (was < _MOST), missed)
        self.uncounted.append(x)
        self.step += 1
        if self.step == self.next_refresh:  # after 1, 2, 4, 8, 16, 24, 32 ... steps
            self.next_refresh += min(self.step, 8)
            self.counts += np.bincount(np.concatenate(self.uncounted), minlength=self.symbols)
            self.uncounted, self.symbol_at = [], None
            seen = np.concatenate([[0], np.cumsum(self.counts)])
            spread = (1 << self.bits) - self.symbols  # every symbol keeps one unit
            self.cumulative = (np.arange(self.symbols + 1) + seen * spread // seen[-1]).astype(np.int32)
        self.before, self.before2 = x, self.before


def encode_ids(ids: np.ndarray) -> bytes:
    """One coded block of at most ``BLOCK_IDS`` ids (unsigned 32-bit)."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if len(ids) > BLOCK_IDS:
        raise ValueError(f"a block holds at most {BLOCK_IDS} ids, not {len(ids)}")
    alphabet, ranks = _ranked(ids)
    bits = max(18, len(alphabet).bit_length() + 1)
    lanes = -(-len(ids) // _STEPS)
    body = zlib.compress(np.diff(alphabet, prepend=np.uint32(0)).astype("<u4").tobytes(), 6)
    body = struct.pack("<I", len(body)) + body + (_encode_lanes(ranks, len(alphabet), bits, lanes) if lanes else b"")
    return struct.pack(_HEADER, _MAGIC, bits, len(ids), lanes, len(alphabet), len(body), zlib.crc32(body)) + body


def decode_ids(block: bytes | memoryview, at: int = 0) -> tuple[np.ndarray, int]:
    """(ids, position after the block); raises ValueError when the block is damaged."""
    if len(block) - at < struct.calcsize(_HEADER):
        raise ValueError("truncated block")
    magic, bits, n, lanes, symbols, size, crc = struct.unpack_from(_HEADER, block, at)
    at += struct.calcsize(_HEADER)
    body = memoryview(block)[at:at + size]
    if magic != _MAGIC or len(body) != size or zlib.crc32(body) != crc:
        raise ValueError("damaged block")
    head = struct.unpack_from("<I", body)[0]
    alphabet = np.cumsum(np.frombuffer(zlib.decompress(body[4:4 + head]), dtype="<u4"), dtype=np.uint32)
    ranks = _decode_lanes(body[4 + head:], symbols, bits, lanes, n) if lanes else np.zeros(0, dtype=np.int64)
    return alphabet[ranks].astype(np.uint32), at + size


def _ranked(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order, and each id's place among them."""
    top = int(ids.max()) + 1 if len(ids) else 0
    if top > 4 * BLOCK_IDS:
        return np.unique(ids, return_inverse=True)
    present = np.zeros(top, dtype=bool)
    present[ids] = True
    return np.flatnonzero(present).astype(np.uint32), (np.cumsum(present, dtype=np.int32) - 1)[ids]


def _steps(n: int, lanes: int) -> int:
    return -(-n // lanes)


def _encode_lanes(ranks: np.ndarray, symbols: int, bits: int, lanes: int) -> bytes:
    steps = _steps(len(ranks), lanes)
    grid = np.zeros(steps * lanes, dtype=np.int32)
    grid[:len(ranks)] = ranks
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(symbols, bits, lanes)
    low, width = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 1 << 48, dtype=np.uint64)
    digits, filled = np.zeros((2 * steps + 1, lanes), dtype=np.uint32), np.zeros(lanes, dtype=np.int64)
    for x in grid:
        x = x.astype(np.intp)
        model.predict()
        start, size = model.interval(x)
        unit = width >> np.uint64(_TOTAL_BITS)
        low += unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        for _ in range(2):
            short = np.flatnonzero(width < _TOP)
            if not len(short):
                break
            cut = low[short]
            digits[filled[short], short] = cut >> np.uint64(32)  # may hold a carry in bit 16
            filled[short] += 1
            low[short] = (cut & (_TOP - np.uint64(1))) << np.uint64(16)
            width[short] <<= np.uint64(16)
        model.learn(x)
    digits[filled, np.arange(lanes)] = (low + _TOP - np.uint64(1)) >> np.uint64(32)
    filled += 1
    digits = digits[:filled.max()]
    for k in range(len(digits) - 1, 0, -1):
        digits[k - 1] += digits[k] >> 16
    used = np.arange(len(digits)) < filled[:, None]
    return filled.astype("<u2").tobytes() + digits.T[used].astype("<u2").tobytes()


def _decode_lanes(body: memoryview, symbols: int, bits: int, lanes: int, n: int) -> np.ndarray:
    steps = _steps(n, lanes)
    filled = np.frombuffer(body, dtype="<u2", count=lanes).astype(np.int64)
    digits = np.concatenate([np.frombuffer(body, dtype="<u2", offset=2 * lanes), np.zeros(4, dtype="<u2")])
    ends = np.cumsum(filled)
    at = ends - filled

    def following(lane: np.ndarray) -> np.ndarray:
        """The next digit of each lane; zeros follow its last one."""
        here = at[lane]
        at[lane] += 1
        return np.where(here < ends[lane], digits[np.minimum(here, len(digits) - 1)], 0).astype(np.uint64)

    every = np.arange(lanes)
    code = np.zeros(lanes, dtype=np.uint64)
    for _ in range(3):
        code = (code << np.uint64(16)) | following(every)
    model, width = _Model(symbols, bits, lanes), np.full(lanes, 1 << 48, dtype=np.uint64)
    grid = np.empty((steps, lanes), dtype=np.int32)
    for k in range(steps):
        model.predict()
        unit = width >> np.uint64(_TOTAL_BITS)
        value = np.minimum(code // unit, np.uint64((1 << _TOTAL_BITS) - 1)).astype(np.int32)
        x = model.find(value).astype(np.intp)
        grid[k] = x
        start, size = model.interval(x)
        code -= unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        for _ in range(2):
            short = np.flatnonzero(width < _TOP)
            if not len(short):
                break
            code[short] = (code[short] << np.uint64(16)) | following(short)
            width[short] <<= np.uint64(16)
        model.learn(x)
    return grid.T.reshape(-1)[:n]
