"""Elias-Fano coding of non-decreasing integers, with random access and successor search."""

from __future__ import annotations

import numpy as np

_HEADER = 5  # count, low bits, length of each array


_EACH_BYTE = np.uint64(0x0101010101010101)
_TOP_BITS = _EACH_BYTE << np.uint64(7)
# Positions of the set bits of every byte, lowest first, then those of the clear ones.
_SET_BITS = np.argsort(1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable").astype(np.uint8).ravel()


def _select_in_word(words: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of the k-th set bit (from 0) of each 64-bit word."""
    k = k.astype(np.uint64)
    # Byte i of ``upto`` is the number of set bits in bytes 0 to i.
    upto = np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _EACH_BYTE
    beyond = ((upto | _TOP_BITS) - (k + np.uint64(1)) * _EACH_BYTE) & _TOP_BITS
    shift = (np.uint8(8) - np.bitwise_count(beyond)).astype(np.uint64) << np.uint64(3)
    k -= (upto << np.uint64(8)) >> shift & np.uint64(255)
    return shift.astype(np.int64) + _SET_BITS[(words >> shift & np.uint64(255)) << np.uint64(3) | k]


class EliasFano:
    """n values below u in about 2 + log2(u / n) bits each, plus 1 bit for select and 2 for successors.

    A value's low bits are packed; its high bits set bit ``high + index`` of a bit vector.  ``ones`` counts
    the set bits before each word of it and ``hints`` the values below each multiple of ``16 << low`` .
    """

    def __init__(self, n: int, low: int, lows: np.ndarray, words: np.ndarray, ones: np.ndarray, hints: np.ndarray):
        self.n, self.low, self.lows, self.words, self.ones, self.hints = n, low, lows, words, ones, hints

    def __len__(self) -> int:
        return self.n

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        low = max(0, (top // max(n, 1)).bit_length() - 1)
        high = (values >> np.uint64(low)).astype(np.int64)
        place = high + np.arange(n)
        words = np.zeros((int(place[-1]) if n else 0) // 64 + 1, np.uint64)
        np.bitwise_or.at(words, place >> 6, np.uint64(1) << (place & 63).astype(np.uint64))
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64))).astype(np.uint32 if n < 1 << 32 else np.uint64)
        # A value's low bits may straddle two words; one spare word ends the array.
        lows = np.zeros(n * low // 64 + 2, np.uint64)
        if low:
            rest, at = values & np.uint64((1 << low) - 1), np.arange(n) * low
            inside = (at & 63).astype(np.uint64)
            np.bitwise_or.at(lows, at >> 6, rest << inside)
            over = (at & 63) + low > 64
            np.bitwise_or.at(lows, (at[over] >> 6) + 1, rest[over] >> (np.uint64(64) - inside[over]))
        hints = np.searchsorted(high, np.arange(0, (int(high[-1]) if n else 0) + 17, 16))
        return cls(n, low, lows, words, ones, hints.astype(ones.dtype))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at these indices, as unsigned 64-bit integers."""
        index = np.asarray(index, np.int64)
        word = np.searchsorted(self.ones, index.astype(self.ones.dtype), side="right") - 1
        place = (word << 6) + _select_in_word(self.words[word], index - self.ones[word].astype(np.int64))
        high = (place - index).astype(np.uint64)
        if not self.low:
            return high
        at = index * self.low
        inside, word = (at & 63).astype(np.uint64), at >> 6
        # Shifting by 63 and then 1 clears what a shift by 64 would leave undefined.
        low = (self.lows[word] >> inside) | ((self.lows[word + 1] << (np.uint64(63) - inside)) << np.uint64(1))
        return (high << np.uint64(self.low)) | (low & np.uint64((1 << self.low) - 1))

    def successor(self, targets: np.ndarray, start: np.ndarray | int = 0, stop: np.ndarray | int | None = None) -> np.ndarray:
        """Index of the first value that is at least the target, within [start, stop); stop if there is none."""
        targets = np.asarray(targets, np.uint64)
        bucket = np.minimum(targets >> np.uint64(self.low + 4), np.uint64(len(self.hints) - 1)).astype(np.int64)
        a = np.maximum(self.hints[bucket].astype(np.int64), start)
        b = np.minimum(self.hints[np.minimum(bucket + 1, len(self.hints) - 1)].astype(np.int64), self.n if stop is None else stop)
        b = np.where(bucket + 1 >= len(self.hints), self.n if stop is None else stop, b)
        a = np.minimum(a, self.n if stop is None else stop)
        b = np.maximum(a, b)
        open_ = np.flatnonzero(a < b)
        low, high, wanted = a[open_], b[open_], targets[open_]
        while open_.size:
            middle = (low + high) >> 1
            less = self.select(middle) < wanted
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            a[open_] = low
            more = low < high
            open_, low, high, wanted = open_[more], low[more], high[more], wanted[more]
        return a

    def to_bytes(self) -> bytes:
        """A block of whole 8-byte words that ``from_buffer`` reads in place."""
        narrow = self.ones.dtype == np.uint32
        parts = [np.array([self.n, self.low | narrow << 8, len(self.lows), len(self.words), len(self.hints)], "<u8").tobytes()]
        for x in (self.lows, self.words, self.ones, self.hints):
            parts.append(x.tobytes())
            parts.append(bytes(-len(parts[-1]) % 8))
        return b"".join(parts)

    @classmethod
    def from_buffer(cls, buffer: memoryview, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence that begins at a byte of the buffer, without copying it, and the byte after it."""
        n, flags, *lengths = np.frombuffer(buffer, "<u8", _HEADER, at).tolist()
        at += 8 * _HEADER
        small = "<u4" if flags >> 8 else "<u8"
        arrays = []
        for kind, length in zip(("<u8", "<u8", small, small), (lengths[0], lengths[1], lengths[1] + 1, lengths[2])):
            arrays.append(np.frombuffer(buffer, kind, length, at))
            at += -(-arrays[-1].nbytes // 8) * 8
        return cls(n, flags & 255, *arrays), at
