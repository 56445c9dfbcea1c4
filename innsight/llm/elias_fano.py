"""Elias-Fano code of rising numbers: near-minimal space, direct access."""

from __future__ import annotations

import numpy as np

#: Bits of the upper part between two entries of the directory.
BLOCK = 512


class EliasFano:
    """A sorted array of numbers from 0 on, readable without unpacking it.

    Each number's low bits are stored as they are. The high bits are a bit string
    with one set bit for each number; ``ones`` counts the set bits before each
    block of it, so that any entry is found by one search and one block.
    """

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.count, self.width, self.low, self.high, self.ones = count, width, low, high, ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(count, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(width)) & 1
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        high = np.zeros((count + (top >> width)) // BLOCK * BLOCK + BLOCK, np.uint8)
        high[(values >> width) + np.arange(count)] = 1
        ones = np.cumsum(high.reshape(-1, BLOCK).sum(1, dtype=np.int64))
        return cls(count, width, low, np.packbits(high, bitorder="little"), np.r_[0, ones[:-1]].astype("<u4"))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        index = np.asarray(index, np.int64)
        result = np.zeros(len(index), np.int64)
        block = np.searchsorted(self.ones, index, "right") - 1
        for part in np.unique(block):
            here = block == part
            bits = np.unpackbits(self.high[part * BLOCK // 8 : (part + 1) * BLOCK // 8], bitorder="little")
            result[here] = (np.flatnonzero(bits)[index[here] - self.ones[part]] + part * BLOCK - index[here]) << self.width
        if self.width:
            places = index[:, None] * self.width + np.arange(self.width)
            bits = self.low[places >> 3] >> (places & 7).astype(np.uint8) & 1
            result |= (bits.astype(np.int64) << np.arange(self.width)).sum(1)
        return result

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.width, len(self.low), len(self.high)], "<i8")
        return b"".join(part.tobytes() for part in (head, self.low, self.high, self.ones))

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The code at the start of ``data`` and its size in bytes."""
        count, width, low, high = np.frombuffer(data, "<i8", 4).tolist()
        blocks = high * 8 // BLOCK
        parts = (np.frombuffer(data, np.uint8, low, 32), np.frombuffer(data, np.uint8, high, 32 + low), np.frombuffer(data, "<u4", blocks, 32 + low + high))
        return cls(count, width, *parts), 32 + low + high + 4 * blocks
