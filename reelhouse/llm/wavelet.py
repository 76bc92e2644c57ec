"""Wavelet matrix: a sequence of small numbers as bit planes with rank and select.

Plane k holds bit k (from the highest) of every number; before the next plane
the numbers are dealt into those with a 0 and those with a 1, each in order.
Counts of ones before every block of bits make rank a short look-up, so any
token can be read, counted and located without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512
_HEAD = "<4sQI"
_MAGIC = b"WVM1"


class WaveletMatrix:
    """Read access to one matrix: token at a place, occurrences before a place, place of an occurrence."""

    def __init__(self, size: int, planes: np.ndarray) -> None:
        self.size, self.planes = size, planes
        ones = np.bitwise_count(planes.view(np.uint64)).reshape(len(planes), -1, BLOCK // 64).sum(2)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), ones.cumsum(1)], 1)
        self.zeros = size - self.before[:, -1]

    @classmethod
    def of(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        """The matrix of ``tokens``, all below ``2 ** bits``."""
        planes = np.zeros((bits, -(-len(tokens) // BLOCK) * BLOCK // 8), np.uint8)
        for k in range(bits):
            one = (tokens & tokens.dtype.type(1 << bits - 1 - k)) != 0
            packed = np.packbits(one, bitorder="little")
            planes[k, : len(packed)] = packed
            tokens = np.concatenate([tokens[~one], tokens[one]])
        return cls(len(tokens), planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, size, bits = struct.unpack_from(_HEAD, data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        return cls(size, np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEAD)).reshape(bits, -(-size // BLOCK) * BLOCK // 8))

    def to_bytes(self) -> bytes:
        return struct.pack(_HEAD, _MAGIC, self.size, len(self.planes)) + self.planes.tobytes()

    def tokens(self) -> np.ndarray:
        """All tokens in order, put back plane by plane from the last one."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.size, kind)
        for k in reversed(range(len(self.planes))):
            one = np.unpackbits(self.planes[k], count=self.size, bitorder="little").view(bool)
            zeros, dealt = int(self.zeros[k]), out
            out = np.empty_like(dealt)
            out[~one] = dealt[:zeros]
            out[one] = dealt[zeros:] | kind(1 << len(self.planes) - 1 - k)
        return out

    def _ones(self, plane: int, end: int) -> int:
        block, rest = divmod(end, BLOCK)
        tail = self.planes[plane, block * BLOCK // 8 : (end + 7) // 8]
        return int(self.before[plane, block] + np.unpackbits(tail, count=rest, bitorder="little").sum())

    def _bit(self, plane: int, at: int) -> int:
        return int(self.planes[plane, at // 8] >> at % 8 & 1)

    def access(self, at: int) -> int:
        """The token at place ``at``."""
        token = 0
        for k in range(len(self.planes)):
            bit, ones = self._bit(k, at), self._ones(k, at)
            at = int(self.zeros[k]) + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` stands before place ``end``."""
        low = 0
        for k in range(len(self.planes)):
            bit = token >> len(self.planes) - 1 - k & 1
            low, end = (int(self.zeros[k]) * bit + (o if bit else x - o)
                        for x, o in ((low, self._ones(k, low)), (end, self._ones(k, end))))
        return end - low

    def select(self, token: int, n: int) -> int:
        """Place of occurrence ``n`` of ``token``, counted from 0, by bisection on rank."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle + 1) > n else (middle + 1, high)
        if low == self.size:
            raise IndexError("no such occurrence")
        return low
