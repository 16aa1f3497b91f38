"""Elias-Fano lists: sorted numbers in little room, each readable by itself.

The lower bits of every number are stored as they are. The upper bits are written in
unary: number ``i`` with upper part ``u`` sets bit ``u + i`` of a bit string. For ``n``
numbers up to ``m`` this takes about ``2 + log2(m / n)`` bits a number. To read number
``i``, *select* finds the ``i``-th bit that is set: a directory says how many are set
before each block of 512 bits, so one block is searched.

Stored, a list is a header of three 64-bit integers (how many numbers, the lower bits of
each, the bytes of the bit string), the lower bits, the bit string and the directory of
32-bit counts; each part is filled up to a multiple of eight bytes, all little-endian.
"""

from __future__ import annotations

import numpy as np

BLOCK_BITS = 512


def _filled(part: np.ndarray) -> bytes:
    data = part.tobytes()
    return data + bytes(-len(data) % 8)


def encode(values: np.ndarray) -> bytes:
    """The stored form of unsigned 64-bit numbers in ascending order."""
    values = values.astype(np.uint64)
    count = len(values)
    width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    low = np.zeros((count, width), np.uint8)
    for bit in range(width):
        low[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    bits = np.zeros(-(-(int(places[-1]) + 1 if count else 0) // BLOCK_BITS) * BLOCK_BITS, np.uint8)
    bits[places] = 1
    set_in_block = bits.reshape(-1, BLOCK_BITS).sum(1, dtype=np.int64)
    high = np.packbits(bits, bitorder="little")
    return b"".join([np.array([count, width, len(high)], "<i8").tobytes(),
                     _filled(np.packbits(low.ravel(), bitorder="little")), high.tobytes(),
                     _filled((np.cumsum(set_in_block) - set_in_block).astype("<u4"))])


class EliasFano:
    """A stored list, read in place from ``data`` (bytes or a memory-mapped file)."""

    def __init__(self, data: np.ndarray, start: int = 0):
        self.count, self.width, high_bytes = np.frombuffer(data, "<i8", 3, start).tolist()
        low_bytes = -(-self.count * self.width // 64) * 8
        self.low = np.frombuffer(data, np.uint8, low_bytes, start + 24)
        self.high = np.frombuffer(data, np.uint8, high_bytes, start + 24 + low_bytes).reshape(-1, BLOCK_BITS // 8)
        directory = start + 24 + low_bytes + high_bytes
        self.before = np.frombuffer(data, "<u4", len(self.high), directory)
        self.end = directory + -(-len(self.high) // 2) * 8

    def select(self, index: np.ndarray) -> np.ndarray:
        """Where the set bits with these numbers are."""
        block = np.searchsorted(self.before, index, "right") - 1
        seen = np.cumsum(np.unpackbits(self.high[block], axis=1, bitorder="little"), axis=1, dtype=np.int32)
        return block * BLOCK_BITS + (seen > (index - self.before[block])[:, None]).argmax(axis=1)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The numbers at these indexes."""
        index = np.asarray(index, np.int64)
        if not len(index):
            return np.zeros(0, np.uint64)
        values = (self.select(index) - index).astype(np.uint64) << np.uint64(self.width)
        for bit in range(self.width):
            place = index * self.width + bit
            values |= ((self.low[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(np.uint64) << np.uint64(bit)
        return values
