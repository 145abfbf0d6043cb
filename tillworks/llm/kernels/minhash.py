"""MinHash LSH banding of word shingles, and exact Jaccard verification within a tile."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillworks.kernels.arrays import flatten_lists, to_lists
from tillworks.llm.kernels import runs
from tillworks.llm.kernels.words import HASH_BASE, Words, ngram_hashes, mix64

_SHINGLES_PER_MATMUL = 4096


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts and the shingle count per text.

    A non-empty text with fewer than ``length`` words produces a single shingle.
    """
    words = Words.of(texts)
    lengths = np.minimum(words.counts, length)
    counts = words.counts - lengths + (lengths > 0)
    starts = runs.concat_ranges(words.firsts[:-1], counts)
    return ngram_hashes(words.hashes(), starts, np.repeat(lengths, counts)), counts


def sign(length: int, bands: int, rows: int, texts: pa.Array) -> pa.StructArray:
    """Return each text's shingle count and one hash of ``rows`` MinHash values per band."""
    hashes, counts = hash_shingles(texts, length)
    starts = runs.run_offsets(counts)[:-1][counts > 0]
    hashes32 = hashes.astype(np.uint32) | 1
    seeds = mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows)
    signatures = np.zeros((len(counts), bands), dtype=np.uint64)
    for band, band_seeds in enumerate(seeds):
        signature = np.full(len(starts), band_seeds[0])
        for multiplier in band_seeds.astype(np.uint32) | 1:
            signature = signature * HASH_BASE + np.minimum.reduceat(
                hashes32 * multiplier, starts
            )
        signatures[counts > 0, band] = mix64(signature)
    columns = [counts, to_lists(signatures.view(np.int64))]
    return pa.StructArray.from_arrays(columns, ["size", "bands"])


@dataclass(frozen=True)
class CliqueCores:
    """Cluster cores in which every pair of texts meets the Jaccard threshold."""

    length: int
    threshold: Fraction

    def centres(self, samples: pa.Array) -> pa.Array:
        """Return a representative shingle set for each list of texts, serialised as bytes."""
        centres = (
            self._centre(_shingle_sets(texts.values, self.length)) for texts in samples
        )
        return pa.array([centre.tobytes() for centre in centres], pa.binary())

    def admit(self, texts: pa.Array, centres: pa.Array) -> pa.Array:
        """Return whether each text is close enough to its centre to belong to the core."""
        is_member = []
        for shingles, packed in zip(
            _shingle_sets(texts, self.length), centres.to_pylist()
        ):
            centre = np.frombuffer(packed, np.uint64)
            shared = len(np.intersect1d(shingles, centre, assume_unique=True))
            is_member.append(
                self._is_near(len(centre), len(centre) - shared, len(shingles) - shared)
            )
        return pa.array(is_member, pa.bool_())

    def _centre(self, sets: list[np.ndarray]) -> np.ndarray:
        distinct, counts = np.unique(np.concatenate(sets), return_counts=True)
        return distinct[2 * counts > len(sets)]

    def _is_near(self, size: int, n_missing: int, n_extra: int) -> bool:
        """Check that a set differs from the centre by at most half the tolerance for a pair.

        The intersection of two sets is at least the centre minus the shingles missing from
        either, and their union is at most the centre plus the extra shingles in either.
        """
        return 2 * (n_missing + self.threshold * n_extra) <= (1 - self.threshold) * size


class StarCores(CliqueCores):
    """Cluster cores in which every text matches one central text, at twice the clique radius."""

    def _centre(self, sets: list[np.ndarray]) -> np.ndarray:
        majority = super()._centre(sets)
        return min(
            sets, key=lambda s: len(np.setxor1d(s, majority, assume_unique=True))
        )

    def _is_near(self, size: int, n_missing: int, n_extra: int) -> bool:
        return size - n_missing >= self.threshold * (size + n_extra)


def verify_tile(length: int, threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs by exact Jaccard similarity.

    Return each matched ``node`` with its degree weighted by neighbours' copies (``links``) and
    the minimum node id in its connected component within the tile (``least``).
    """
    nodes = np.asarray(tile["node"])
    copies = np.asarray(tile["copies"])
    left, right = (
        np.flatnonzero(np.asarray(tile["block"]) == tile[side][0].as_py())
        for side in ("left", "right")
    )
    is_edge = _tile_candidates(tile, left, right)
    if is_edge.any():
        shingle_ids, text = _shingle_text_pairs(*hash_shingles(tile["text"], length))
        intersection = _intersection_sizes(text, shingle_ids, left, right)
        sizes = np.bincount(text)
        union = sizes[left, None] + sizes[right] - intersection
        is_edge &= intersection * threshold.denominator >= union * threshold.numerator
    rows, columns = np.nonzero(is_edge)
    src = np.append(left[rows], right[columns])
    dst = np.append(right[columns], left[rows])
    degrees = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = _component_roots(nodes, src, dst)
    return pa.table({"node": nodes, "links": degrees, "least": roots}).filter(
        degrees > 0
    )


def _tile_candidates(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the candidate pairs from different cores to verify in this tile.

    A pair's first matching band must be in ``home_bands``, so each pair is verified only once.
    """
    bands = flatten_lists(tile["bands"]).reshape(len(tile), -1)
    home_bands = np.asarray(tile["home_bands"])
    cores = np.asarray(tile["core"])
    matches = bands[left, None] == bands[right]
    is_candidate = matches.any(axis=2) & (
        home_bands[left, None] >> matches.argmax(axis=2) & 1 == 1
    )
    is_candidate &= cores[left, None] != cores[right]
    return (
        np.triu(is_candidate, 1)
        if tile["left"][0] == tile["right"][0]
        else is_candidate
    )


def _shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    hashes, counts = hash_shingles(texts, length)
    return [
        np.unique(shingles) for shingles in np.split(hashes, np.cumsum(counts)[:-1])
    ]


def _shingle_text_pairs(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle id, text index) pairs as two arrays."""
    pairs = np.sort(
        np.unique(hashes, return_inverse=True)[1] * len(counts) + runs.owners(counts)
    )
    return np.divmod(pairs[runs.find_runs(pairs)[0]], len(counts))


def _intersection_sizes(
    text: np.ndarray, shingle: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared shingles."""
    n_texts = text.max() + 1
    is_shared = np.bincount(shingle) > 1
    text = text[is_shared[shingle]]
    column = runs.run_offsets(is_shared)[shingle[is_shared[shingle]]]
    intersection = np.zeros((len(left), len(right)), dtype=np.int64)
    for first, last in zip(*runs.find_runs(column // _SHINGLES_PER_MATMUL)):
        incidence = np.zeros(
            (n_texts, column[last] - column[first] + 1), dtype=np.float32
        )
        incidence[text[first : last + 1], column[first : last + 1] - column[first]] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection


def _component_roots(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    while (roots[dst] < roots[src]).any():
        np.minimum.at(roots, src, roots[dst])
    return roots
