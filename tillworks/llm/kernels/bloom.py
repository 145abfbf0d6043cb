"""Log-frequency Bloom filter: a key whose count quantises to level ``q`` is inserted ``q`` times.

See Talbot and Osborne 2007, "Smoothed Bloom filter language models". The filter is sharded by the
high bits of the key, and each shard is sized for its own number of entries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from tillworks.llm.kernels.words import HASH_BASE, mix64


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard index. Keys are range-partitioned, so sort order is preserved."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


@dataclass(frozen=True)
class CountEncoding:
    """Quantises counts into levels growing by a factor ``base``. An entry sets ``probes`` bits."""

    base: float = 1.5
    bits_per_entry: int = 8
    probes: int = 4

    def __post_init__(self):
        if self.base <= 1 or not 0 < self.probes <= self.bits_per_entry:
            raise ValueError(
                "base must exceed 1, and probes lie between 1 and bits_per_entry"
            )

    def level_starts(self) -> np.ndarray:
        """Return the minimum count of levels 1, 2, ..., covering the full range of a long."""
        return np.unique(np.ceil(self.base ** np.arange(64 / np.log2(self.base))))

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build the packed bit array for one shard."""
        levels = np.searchsorted(self.level_starts(), counts, side="right")
        bits = np.zeros(
            (int(levels.sum()) * self.bits_per_entry // 64 + 1) * 64, dtype=bool
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for positions in self._places(keys, level, np.uint64(len(bits))):
                bits[positions] = True
        return np.packbits(bits, bitorder="little")

    def counts(
        self, data: np.ndarray, shard_bounds: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Estimate counts by probing levels until a miss and taking the last hit level's midpoint.

        A level is never underestimated, and is overestimated only at the false positive rate.
        """
        shards = assign_shards(keys, len(shard_bounds) - 1)
        starts = self.level_starts()
        num_bits = np.diff(shard_bounds).astype(np.uint64) * 8
        estimates = np.zeros(len(keys))
        active = np.arange(len(keys))
        for level, mid_count in zip(count(1), np.sqrt(starts[:-1] * (starts[1:] - 1))):
            is_hit = np.ones(len(active), dtype=np.uint8)
            active_shards = shards[active]
            byte_offsets = shard_bounds[active_shards]
            for positions in self._places(keys[active], level, num_bits[active_shards]):
                is_hit &= data[byte_offsets + (positions >> 3)] >> (
                    positions & 7
                ).astype(np.uint8)
            active = active[is_hit.view(bool)]
            if not len(active):
                break
            estimates[active] = mid_count
        return estimates

    def _places(
        self, keys: np.ndarray, level: int, num_bits: np.ndarray
    ) -> Iterator[np.ndarray]:
        hashes = mix64(keys + np.uint64(level * int(HASH_BASE) % 2**64))
        probe_hash = hashes.astype(np.uint32)
        step = (hashes >> 32).astype(np.uint32)
        for _ in range(self.probes):
            yield (probe_hash * num_bits >> 32).view(np.int64)
            probe_hash = probe_hash + step
