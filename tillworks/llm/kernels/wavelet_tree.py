"""A frequency-shaped wavelet tree for vectorised rank queries."""

from typing import NamedTuple

import numpy as np

from tillworks.llm.kernels import runs


class BitVector:
    """A packed bit vector with a cumulative popcount for each 32-bit block."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(32 - len(bits) % 32, dtype=bool)])
        blocks = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
        self.blocks = runs.run_offsets(np.bitwise_count(blocks))[:-1] << 32 | blocks

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position (rank1)."""
        blocks = self.blocks[positions >> 5]
        return (blocks >> 32) + np.bitwise_count(blocks & (1 << (positions & 31)) - 1)


class _Level(NamedTuple):
    """The concatenated nodes at one depth. Symbols below ``first_symbol`` end at earlier levels."""

    first_symbol: int
    first_place: int
    bits: BitVector
    first_child: int
    child_shifts: np.ndarray


class WaveletTree:
    """A wavelet tree over two or more distinct symbols, numbered from 0 by descending frequency.

    Each symbol's path is its Shannon code, so the tree stores less than one bit per element above
    the sequence's entropy, and frequent symbols have the shortest paths.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        code_lengths = np.ceil(np.log2(len(sequence) / counts)).astype(np.int64)
        self._depth = int(code_lengths[-1])
        self._codes = runs.run_offsets(1 << self._depth - code_lengths)[:-1]
        self.levels: list[_Level] = []
        symbol_offsets = runs.run_offsets(counts)
        codes = self._codes[sequence]
        for depth in range(self._depth):
            first_symbol = int(np.searchsorted(code_lengths, depth, side="right"))
            level_offset = int(symbol_offsets[first_symbol])
            codes = codes[level_offset - len(sequence) :]
            children = codes >> self._depth - depth - 1
            first_child = int(children.min())
            is_right = (children & 1).astype(bool)
            child_shifts = _child_shifts(
                np.bincount(children - first_child), first_child
            )
            self.levels.append(
                _Level(
                    first_symbol,
                    level_offset,
                    BitVector(is_right),
                    first_child,
                    child_shifts,
                )
            )
            ones = np.cumsum(is_right)
            ranks = np.where(is_right, ones - 1, np.arange(len(codes)) - ones)
            next_codes = np.empty_like(codes)
            next_codes[ranks + child_shifts[children - first_child]] = codes
            codes = next_codes

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's occurrences before a position, plus the count of all smaller symbols.

        ``symbols`` must be sorted ascending, and ``positions`` must have one column per symbol.
        """
        positions = positions.copy()
        codes = self._codes[symbols]
        for depth, level in enumerate(self.levels):
            active = slice(np.searchsorted(symbols, level.first_symbol), None)
            children = codes[active] >> self._depth - depth - 1
            level_positions = positions[:, active] - level.first_place
            ones = level.bits.ones_before(level_positions)
            shifts = (
                level.child_shifts[children - level.first_child] + level.first_place
            )
            positions[:, active] = (
                np.where(children & 1, ones, level_positions - ones) + shifts
            )
        return positions


def _child_shifts(sizes: np.ndarray, first_child: int) -> np.ndarray:
    """For each child, count the elements in preceding children on the opposite branch."""
    is_right = np.arange(first_child, first_child + len(sizes)) & 1
    left_counts = np.cumsum(sizes * (1 - is_right))
    right_counts = np.cumsum(sizes * is_right)
    return np.where(is_right, left_counts, right_counts).astype(np.int32)
