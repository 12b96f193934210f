"""A compact trigram trie that is searched where it lies: in bytes that can be memory-mapped.

Every sequence of the trie is monotone and kept as an Elias-Fano code: the low bits of each value
in packed form, the high bits as a bit string with one bit per value. Probabilities are one byte
each, on a logarithmic scale, rounded down.

The words b of a shard come first. Below b stand the words c that followed it, and the words a
that came before it; below (a, b) stand the words that followed both. Those are kept relative to
their context: as places in the list of all words that followed b.
"""

from __future__ import annotations

import struct

import numpy as np

#: Share of a count that goes to unseen successors.
DISCOUNT = 0.75

_MAGIC = b"NTRI"
_HEADER = "<4sIQQQ"  # magic, shard, body bytes, tokens, distinct words
_STEP = 10.2 / 255  # of the logarithmic scale: low enough for a pair seen once after a word of a billion tokens


def quantise(p: np.ndarray) -> np.ndarray:
    """Codes of probabilities: 0 for less than 10**-10.16, else the next lower of 255 values up to 1."""
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(np.log10(p) / _STEP + 1e-9) + 255, 0, 255).astype(np.uint8)


#: Probability of each code.
LEVELS = np.concatenate([[0.0], 10 ** ((np.arange(1, 256) - 255) * _STEP)])
#: The code of probability 1.
ALL = 255


class Monotone:
    """A non-decreasing sequence of unsigned integers as an Elias-Fano code."""

    def __init__(self, n: int, shift: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.n, self.shift, self.low, self.high, self.ones, self.zeros = n, shift, low, high, ones, zeros

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        shift = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = np.zeros(n * shift // 64 + 2, dtype=np.uint64)
        if shift:
            rest = values & np.uint64((1 << shift) - 1)
            word, bit = np.divmod(np.arange(n, dtype=np.uint64) * np.uint64(shift), np.uint64(64))
            np.add.at(low, word, rest << bit)
            over = bit + np.uint64(shift) > 64
            np.add.at(low, word[over] + np.uint64(1), rest[over] >> (np.uint64(64) - bit[over]))
        places = (values >> np.uint64(shift)) + np.arange(n, dtype=np.uint64)
        size = (int(places[-1]) if n else 0) // 64 + 2
        high = np.zeros(size, dtype=np.uint64)
        np.add.at(high, places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63)))
        ones = np.cumsum(np.bitwise_count(high), dtype=np.uint32) - np.bitwise_count(high)
        zeros = np.arange(size, dtype=np.uint32) * np.uint32(64) - ones
        return struct.pack("<QQQQ", n, shift, len(low), size) + b"".join(
            x.tobytes() for x in (low, high, ones.astype("<u4"), zeros.astype("<u4")))

    @staticmethod
    def view(data: np.ndarray, at: int) -> tuple[Monotone, int]:
        """The sequence that begins at byte ``at`` of ``data``, and the byte after it."""
        n, shift, lows, size = struct.unpack_from("<QQQQ", data, at)
        parts, at = [], at + 32
        for length, kind in ((lows, "<u8"), (size, "<u8"), (size, "<u4"), (size, "<u4")):
            end = at + length * int(kind[-1])
            parts.append(data[at:end].view(kind))
            at = end
        return Monotone(n, shift, *parts), at

    def _lows(self, i: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(i.astype(np.uint64) * np.uint64(self.shift), np.uint64(64))
        upper = np.where(bit == 0, np.uint64(0), self.low[word + np.uint64(1)] << ((np.uint64(64) - bit) & np.uint64(63)))
        return ((self.low[word] >> bit) | upper) & np.uint64((1 << self.shift) - 1)

    def _place(self, counts: np.ndarray, k: np.ndarray, flip: int) -> np.ndarray:
        """Where the bit string has its k-th one (flip 0) or zero (flip all ones)."""
        word = np.searchsorted(counts, k, side="right") - 1
        bits, left = self.high[word] ^ np.uint64(flip), (k - counts[word]).astype(np.int64)
        place = word * 64
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            on = left >= below
            left -= np.where(on, below, 0)
            bits >>= np.where(on, np.uint64(step), np.uint64(0))
            place += np.where(on, step, 0)
        return place

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at places ``i``."""
        high = self._place(self.ones, i.astype(np.uint32), 0) - i
        return (high.astype(np.uint64) << np.uint64(self.shift)) | self._lows(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The first place whose value is not below each of ``values``, or -1 where that value is not equal."""
        out = np.full(len(values), -1, dtype=np.int64)
        if not self.n:
            return out
        high = values >> np.uint64(self.shift)
        there = np.flatnonzero(high < np.uint64(len(self.high) * 64 - self.n - 1))
        high = high[there].astype(np.int64)
        first = np.where(high == 0, 0, self._place(self.zeros, np.maximum(high - 1, 0).astype(np.uint32), 2**64 - 1) + 1 - high)
        last = self._place(self.zeros, high.astype(np.uint32), 2**64 - 1) - high
        sought = values[there] & np.uint64((1 << self.shift) - 1)
        while True:  # halve each bucket of equal high bits
            open_ = np.flatnonzero(first < last)
            if not len(open_):
                break
            middle = (first[open_] + last[open_]) // 2
            below = self._lows(middle) < sought[open_]
            first[open_] = np.where(below, middle + 1, first[open_])
            last[open_] = np.where(below, last[open_], middle)
        end = self._place(self.zeros, high.astype(np.uint32), 2**64 - 1) - high
        near = np.minimum(first, max(self.n - 1, 0))
        right = (first < end) & (self._lows(near) == sought)
        out[there[right]] = first[right]
        return out


def build_shard(shard: int, b: np.ndarray, a: np.ndarray, c: np.ndarray, n: np.ndarray) -> bytes:
    """The trie of counted triples (a, b, c); b are 64-bit hashes, a and c 32-bit ones. Triples may repeat."""
    order = np.lexsort((c, a, b))
    b, a, c, n = b[order], a[order].astype(np.uint64), c[order].astype(np.uint64), n[order].astype(np.int64)
    words, b = np.unique(b, return_inverse=True)
    total = np.bincount(b, n, minlength=len(words)).astype(np.int64)
    ba, bc = (b.astype(np.uint64) << np.uint64(32)) | a, (b.astype(np.uint64) << np.uint64(32)) | c
    starts = np.flatnonzero(np.concatenate([[True], (ba[1:] != ba[:-1]) | (c[1:] != c[:-1])])) if len(b) else np.zeros(0, int)
    triple = np.add.reduceat(n, starts) if len(starts) else n
    ba, bc, b = ba[starts], bc[starts], b[starts]
    pairs, pair = np.unique(bc, return_inverse=True)
    seen = np.bincount(pair, triple, minlength=len(pairs)).astype(np.int64)
    owner = (pairs >> np.uint64(32)).astype(np.int64)
    p2 = quantise((seen - DISCOUNT) / total[owner])
    rest2 = np.maximum(quantise(1 - np.bincount(owner, LEVELS[p2], minlength=len(words))), 1)
    first = np.searchsorted(owner, np.arange(len(words) + 1))  # monotone pointers from words to their successors
    contexts, context = np.unique(ba, return_inverse=True)
    of_context = np.bincount(context, triple, minlength=len(contexts))
    p3 = quantise((triple - DISCOUNT) / of_context[context])
    rest3 = np.maximum(quantise(1 - np.bincount(context, LEVELS[p3], minlength=len(contexts))), 1)
    middle = (contexts >> np.uint64(32)).astype(np.int64)
    room = np.cumsum(np.concatenate([[0], (first[middle + 1] - first[middle])]))  # pointers from contexts
    keys = room[context] + pair - first[b]
    order = np.argsort(keys, kind="stable")
    body = b"".join([*map(Monotone.encode, (words, pairs, first, contexts, room, keys[order]))])
    body += b"".join(x.tobytes() for x in (total.astype("<u8"), rest2, p2, rest3, p3[order]))
    return struct.pack(_HEADER, _MAGIC, shard, len(body), int(total.sum()), len(words)) + body


class Shard:
    """A shard of the trie, viewed in ``data`` from byte ``at`` on."""

    def __init__(self, data: np.ndarray, at: int):
        magic, self.number, size, self.tokens, self.distinct = struct.unpack_from(_HEADER, data, at)
        if magic != _MAGIC:
            raise ValueError("not a trie")
        at += struct.calcsize(_HEADER)
        self.end = at + size
        sequences = []
        for _ in range(6):
            sequence, at = Monotone.view(data, at)
            sequences.append(sequence)
        self.words, self.pairs, self.first, self.contexts, self.room, self.triples = sequences
        self.total = data[at:at + 8 * self.words.n].view("<u8")
        at += 8 * self.words.n
        self.codes_by_level = []
        for n in (self.words.n, self.pairs.n, self.contexts.n, self.triples.n):
            self.codes_by_level.append(data[at:at + n])
            at += n

    def codes(self, b: np.ndarray, a: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of P(c | b), of the share that (a, b) leaves to shorter contexts, and of P(c | a, b).

        ``b`` are places in ``words`` or -1. An unseen context leaves everything to the shorter one.
        """
        _, p2, rest3, p3 = self.codes_by_level
        two, rest, three = np.zeros(len(b), np.uint8), np.full(len(b), ALL, np.uint8), np.zeros(len(b), np.uint8)
        known = np.flatnonzero(b >= 0)
        above = b[known].astype(np.uint64) << np.uint64(32)
        pair, context = self.pairs.find(above | c[known]), self.contexts.find(above | a[known])
        there = np.flatnonzero(pair >= 0)
        two[known[there]] = p2[pair[there]]
        there = np.flatnonzero(context >= 0)
        rest[known[there]] = rest3[context[there]]
        there = there[pair[there] >= 0]
        if len(there):
            relative = pair[there].astype(np.uint64) - self.first.get(b[known[there]])
            triple = self.triples.find(self.room.get(context[there]) + relative)
            there, triple = there[triple >= 0], triple[triple >= 0]
            three[known[there]] = p3[triple]
        return two, rest, three


def probability(single: np.ndarray, rest2: np.ndarray, p2: np.ndarray, rest3: np.ndarray, p3: np.ndarray) -> np.ndarray:
    """P(c | a, b) from P(c) and the codes of the two longer levels."""
    return LEVELS[p3] + LEVELS[rest3] * (LEVELS[p2] + LEVELS[rest2] * single)
