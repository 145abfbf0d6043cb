"""An FM-index over one shard of passages, with matching statistics computed by backward search.

The search follows Ohlebusch, Gog and Kügel 2010, "Computing matching statistics and maximal exact
matches on compressed full-text indexes". Here a match counts only if it occurs in an older passage.
"""

import numpy as np

from tillworks.llm.kernels import runs
from tillworks.llm.kernels.wavelet_tree import WaveletTree

# Query passages are split into lanes of this many words, which are searched in lockstep.
LANE_WORDS = 160


class FmIndex:
    """Indexes non-empty passages of word ids below ``alphabet``, ranked by ``ages`` (0 is oldest).

    Stores neither the text nor its suffix array: only the Burrows-Wheeler transform in a wavelet
    tree, the longest common prefix (LCP) intervals, and the ages in suffix array order.
    """

    def __init__(
        self, words: np.ndarray, counts: np.ndarray, ages: np.ndarray, alphabet: int
    ):
        text = np.insert(words, np.cumsum(counts), alphabet)
        frequencies = np.bincount(text)
        by_frequency = np.argsort(-frequencies)[: np.count_nonzero(frequencies)]
        self._symbols = np.full(alphabet + 1, -1)
        self._symbols[by_frequency] = np.arange(len(by_frequency))
        self._size, symbols = len(text), self._symbols[text]
        # Unique terminators stop common prefixes from crossing passage boundaries.
        suffix_array, lcp = _build_suffix_array(
            symbols * len(text) + (text == alphabet) * _places(text)
        )
        self.transform = WaveletTree(symbols[suffix_array - 1])
        self._oldest = _SparseTable(np.repeat(ages, counts + 1)[suffix_array])
        self._shared = np.concatenate([[-1], lcp, [-1]]).astype(np.int32)
        self._range_start = _previous_smaller(self._shared)
        self._range_end = self._size - _previous_smaller(self._shared[::-1])[::-1]

    def matching_statistics(
        self, words: np.ndarray, counts: np.ndarray, ages: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the longest match length in an older passage from each word, up to ``limit``."""
        symbols = self._symbols[words]
        bounds = runs.run_offsets(counts)
        lane_counts = -(-counts // LANE_WORDS)
        passage = runs.owners(lane_counts)
        start = bounds[passage] + runs.concat_ranges(0, lane_counts) * LANE_WORDS
        position = np.minimum(start + LANE_WORDS + limit - 1, bounds[passage + 1]) - 1
        age = ages[passage]
        length = np.zeros(len(passage), dtype=np.int64)
        intervals = np.repeat([[0], [self._size]], len(passage), axis=1)
        statistics = np.zeros(len(words), dtype=np.int64)
        while len(lanes := np.flatnonzero(position >= start)):
            lanes = lanes[np.argsort(symbols[position[lanes]])]
            start = start[lanes]
            position = position[lanes]
            age = age[lanes]
            length = length[lanes]
            intervals = intervals[:, lanes]
            symbol = symbols[position]
            extended = self.transform.sorted_places(np.maximum(symbol, 0), intervals)
            is_match = (symbol >= 0) & (extended[0] < extended[1])
            is_match[is_match] = (
                self._oldest.between(*extended[:, is_match]) < age[is_match]
            )
            # If a match cannot be extended, retry from its parent interval until it is empty.
            is_resolved = is_match | (length == 0)
            parents, parent_lcp = self._enclosing(intervals)
            intervals = np.where(is_match, extended, parents)
            length = np.where(is_match, length + 1, parent_lcp)
            should_record = is_resolved & (position < start + LANE_WORDS)
            statistics[position[should_record]] = length[should_record]
            position -= is_resolved
        return np.minimum(statistics, limit)

    def _enclosing(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and their common prefix lengths."""
        start, end = intervals
        boundary = np.where(self._shared[start] >= self._shared[end], start, end)
        length = np.maximum(self._shared[boundary], 0)
        parents = np.stack([self._range_start[boundary], self._range_end[boundary]])
        return np.where(length > 0, parents, [[0], [self._size]]), length


class _SparseTable:
    """Answers range minimum queries from precomputed minima of power-of-two-length ranges."""

    def __init__(self, values: np.ndarray):
        downcast = values.astype(np.min_scalar_type(values.max()))
        self._table = np.tile(downcast, (len(values).bit_length(), 1))
        for level in range(1, len(self._table)):
            half = 1 << level - 1
            prev_level = self._table[level - 1]
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self._table[level, :-half]
            )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, ends - (1 << levels)]
        )


def _places(values: np.ndarray) -> np.ndarray:
    return np.arange(len(values), dtype=np.int32)


def _build_suffix_array(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its LCP array."""
    ranks_by_level = []
    while True:
        suffix_array = np.argsort(keys)
        differs = np.diff(keys[suffix_array]) > 0
        if differs.all():
            break
        ranks = np.empty(len(keys), dtype=np.int32)
        ranks[suffix_array] = runs.run_offsets(differs)
        keys = ranks.astype(np.int64) * len(keys) + np.roll(
            ranks, -(1 << len(ranks_by_level))
        )
        ranks_by_level.append(ranks)
    lcp = np.zeros(len(keys) - 1, dtype=np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value. Both ends must be below all other values."""
    previous = _places(values) - 1
    pending = _places(values)[1:-1]
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
