"""The wavelet matrix (Claude, Navarro and Ordóñez, 2015) that stores one shard's token ids."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Permute values in blocks of this size so that their indices stay in the CPU cache.
_BLOCK_SIZE = 2**15


@dataclass(frozen=True)
class WaveletMatrix:
    """An integer sequence stored as bit planes, most significant bit first.

    After each plane the values are stably partitioned by that bit, zeros first. Rank queries map a
    position to the next plane and select queries map it back, so only ``decode`` has to unpack the
    sequence.
    """

    planes: np.ndarray
    size: int

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a matrix with one plane per bit of the maximum value."""
        size = len(values)
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        buffer = np.empty_like(values)
        planes = np.zeros((max_value.bit_length(), size // 64 + 1), "<u8")
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            ones = (values & (1 << shift)) != 0
            plane.view(np.uint8)[: (size + 7) // 8] = np.packbits(
                ones, bitorder="little"
            )
            for block, indices, target in _iter_plane_permutation(ones):
                values[block].take(indices, out=buffer[target], mode="wrap")
            values, buffer = buffer, values
        return cls(planes, size)

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> "WaveletMatrix":
        """Deserialise a matrix of ``size`` values from the output of ``to_bytes``."""
        return cls(np.frombuffer(data, "<u8").reshape(-1, size // 64 + 1), size)

    def to_bytes(self) -> bytes:
        """Serialise the planes as little-endian uint64 words, without the derived rank directory."""
        return self.planes.tobytes()

    def decode(self) -> np.ndarray:
        """Decode the full sequence."""
        values = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        buffer = np.empty_like(values)
        for shift, plane in enumerate(self.planes[::-1]):
            ones = np.unpackbits(plane.view(np.uint8), bitorder="little").view(bool)[
                : self.size
            ]
            values[self.size - np.count_nonzero(ones) :] |= 1 << shift
            for block, indices, target in _iter_plane_permutation(ones):
                buffer[block][indices] = values[target]
            values, buffer = buffer, values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (plane[positions >> 6].view(np.int64) >> (positions & 63)) & 1
            values = values << 1 | bits
            positions = self._descend(level, positions, bits)
        return values

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``value`` before each position in ``ends``."""
        positions = self._follow(value, np.concatenate([[0], ends]))
        return positions[1:] - positions[0]

    def select(self, value: int) -> np.ndarray:
        """Return the positions of all occurrences of ``value`` in ascending order."""
        positions = np.arange(*self._follow(value, np.array([0, self.size])))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = value >> shift & 1
            positions = self._select_bit(
                level, bit, positions - bit * self._zeros(level)
            )
        return positions

    @cached_property
    def _ones_before(self) -> np.ndarray:
        """The rank directory: each plane's cumulative popcount before each word, then its total."""
        counts = np.zeros((len(self.planes), self.planes.shape[1] + 1), np.int64)
        np.cumsum(np.bitwise_count(self.planes), axis=1, out=counts[:, 1:])
        return counts

    def _zeros(self, level: int) -> int:
        return self.size - self._ones_before[level, -1]

    def _follow(self, value: int, positions: np.ndarray) -> np.ndarray:
        if value >> len(self.planes):
            return np.zeros_like(positions)
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            positions = self._descend(level, positions, value >> shift & 1)
        return positions

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        word = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        ones = self._ones_before[level, word] + np.bitwise_count(
            self.planes[level, word] & mask
        )
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _select_bit(self, level: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        ranks = self._ones_before[level]
        plane = self.planes[level]
        if not bit:
            ranks = 64 * np.arange(len(ranks)) - ranks
            plane = ~plane
        word = np.searchsorted(ranks, ordinals, side="right") - 1
        bits = plane[word]
        bit_rank = ordinals - ranks[word]
        offset = np.zeros(len(word), np.uint64)
        for step in (32, 16, 8, 4, 2, 1):
            popcount = np.bitwise_count(bits & ((np.uint64(1) << (offset + step)) - 1))
            offset[popcount <= bit_rank] += step
        return 64 * word + offset.astype(np.int64)


def _iter_plane_permutation(
    ones: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a plane's permutation as (source block, indices within the block, target slice)."""
    cursors = [0, len(ones) - np.count_nonzero(ones)]
    for start in range(0, len(ones), _BLOCK_SIZE):
        block = slice(start, start + _BLOCK_SIZE)
        for bit, (indices,) in enumerate(
            ((~ones[block]).nonzero(), ones[block].nonzero())
        ):
            cursors[bit] += len(indices)
            yield block, indices, slice(cursors[bit] - len(indices), cursors[bit])
