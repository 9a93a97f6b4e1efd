"""Token ids of documents as wavelet matrices: compressed shards that can be searched as they are.

A wavelet matrix holds a sequence of integers as one plane of bits for each binary digit. Within
each plane the values are in the order that sorting by the digits before it gives, zeros first, so
counting ones up to a place (rank) or finding the n-th one (select) follows a value from plane to
plane. Any token can be read, counted or located without unpacking the shard.
"""

from __future__ import annotations

import numpy as np

#: A running count of ones is stored for every so many bits.
BLOCK = 4096


class WaveletMatrix:
    """A sequence of non-negative integers below 2 ** levels."""

    def __init__(self, length: int, planes: np.ndarray, ranks: np.ndarray):
        self.length, self.planes, self.ranks = length, planes, ranks
        self.levels = len(planes)
        self.zeros = [length - int(r[-1]) for r in ranks]

    @classmethod
    def build(cls, tokens: np.ndarray, levels: int) -> WaveletMatrix:
        tokens = np.asarray(tokens, np.uint16 if levels <= 16 else np.uint32)
        planes = []
        for level in reversed(range(levels)):
            ones = (tokens & tokens.dtype.type(1 << level)).astype(bool)
            planes.append(np.packbits(ones))
            tokens = np.concatenate((tokens[~ones], tokens[ones]))
        planes = np.stack(planes) if planes else np.zeros((0, 0), np.uint8)
        return cls(len(tokens), planes, cls._count(planes))

    @staticmethod
    def _count(planes: np.ndarray) -> np.ndarray:
        """Ones before each block of every plane, and in the whole plane."""
        each = np.bitwise_count(planes)
        each = np.pad(each, ((0, 0), (0, -each.shape[1] % (BLOCK // 8))))
        sums = each.reshape(len(planes), -1, BLOCK // 8).sum(axis=2, dtype=np.uint32)
        return np.concatenate((np.zeros((len(planes), 1), np.uint32), np.cumsum(sums, axis=1, dtype=np.uint32)), axis=1)

    def to_bytes(self) -> bytes:
        return np.array([self.length, self.levels], "<u4").tobytes() + self.ranks.astype("<u4").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, levels = (int(x) for x in np.frombuffer(data, "<u4", 2))
        blocks = -(-length // BLOCK) + 1
        ranks = np.frombuffer(data, "<u4", levels * blocks, 8).reshape(levels, blocks)
        planes = np.frombuffer(data, np.uint8, offset=8 + ranks.nbytes).reshape(levels, -(-length // 8))
        return cls(length, planes, ranks)

    def _ones(self, level: int, end: int) -> int:
        """Ones before a place of a plane."""
        block = end // BLOCK
        part = np.unpackbits(self.planes[level, block * BLOCK // 8 : -(-end // 8)], count=end - block * BLOCK) if end % BLOCK else ()
        return int(self.ranks[level, block]) + int(np.sum(part))

    def _select(self, level: int, bit: int, n: int) -> int:
        """Place of the n-th zero or one of a plane, from 0."""
        ones = self.ranks[level].astype(np.int64)
        before = ones if bit else np.minimum(np.arange(len(ones)) * BLOCK, self.length) - ones
        block = int(np.searchsorted(before, n, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[n - int(before[block])])

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, place: int) -> int:
        """The token at a place."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        token = 0
        for level in range(self.levels):
            ones = self._ones(level, place)
            bit = self.planes[level, place // 8] >> (7 - place % 8) & 1
            place = self.zeros[level] + ones if bit else place - ones
            token = token << 1 | int(bit)
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before a place end up below the last plane."""
        start = 0
        for level in range(self.levels):
            low, high = self._ones(level, start), self._ones(level, end)
            if token >> (self.levels - 1 - level) & 1:
                start, end = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs, in all or before a place."""
        if not 0 <= token < 1 << self.levels:
            return 0
        start, end = self._range(token, self.length if end is None else end)
        return end - start

    def locate(self, token: int, n: int) -> int:
        """Place of the n-th occurrence of a token, from 0."""
        if not 0 <= n < self.count(token):
            raise IndexError(n)
        place = self._range(token, self.length)[0] + n
        for level in reversed(range(self.levels)):
            bit = token >> (self.levels - 1 - level) & 1
            place = self._select(level, bit, place - self.zeros[level] if bit else place)
        return place

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if self.levels <= 16 else np.uint32
        found = np.zeros(self.length, kind)
        for level in reversed(range(self.levels)):
            ones = np.unpackbits(self.planes[level], count=self.length).view(bool)
            above = np.empty_like(found)
            above[~ones], above[ones] = found[: self.zeros[level]], found[self.zeros[level] :] | kind(1 << (self.levels - 1 - level))
            found = above
        return found
