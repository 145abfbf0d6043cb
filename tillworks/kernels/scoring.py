"""Kernels for tiled top-k vector search and for assigning vectors to centroid cells."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.kernels.arrays import take_top_k, to_blobs, to_matrix, normalise_rows

# Round cosine similarities to this precision so that parallel vectors tie at any magnitude.
COSINE_DECIMALS = 9

# Compute scores in chunks small enough to fit in the CPU cache.
_SCORES_PER_CHUNK = 200_000
_LANES_PER_MATCH = 8
_SCORE_TOLERANCE = 1e-8


class SearchSettings(NamedTuple):
    """Search options: results per query, similarity metric and whether to exclude self-matches."""

    k: int
    cosine: bool
    skip_self: bool


def make_tile_scorer(
    settings: SearchSettings,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a cogroup function that finds each query's top ``k`` items within a tile."""

    def score_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item_id")
        rows = ranks = columns = np.empty(0, dtype=np.int64)
        scores = np.empty(0)
        if len(queries) and len(items):
            query_vectors = to_matrix(queries["vector"])
            item_vectors = to_matrix(items["vector"])
            if settings.cosine:
                query_vectors = normalise_rows(query_vectors)
                item_vectors = normalise_rows(item_vectors)
            excluded = _excluded_pairs(queries, items, settings.skip_self)
            rows, ranks, columns = _top_k_pairs(
                query_vectors, item_vectors, settings.k, settings.cosine, excluded
            )
            scores = (query_vectors[rows] * item_vectors[columns]).sum(axis=1)
        return pa.table(
            {
                "query_id": queries["query_id"].take(rows),
                "position": (ranks + 1).astype(np.int32),
                "item_id": items["item_id"].take(columns),
                "score": scores,
            }
        )

    return score_tile


def _excluded_pairs(
    queries: pa.Table, items: pa.Table, skip_self: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of excluded query-item pairs, sorted by row."""
    rows = [np.empty(0, dtype=np.int64)]
    excluded_ids = [items["item_id"][:0].combine_chunks()]
    if skip_self:
        rows.append(np.arange(len(queries)))
        excluded_ids.append(queries["query_id"].combine_chunks())
    if "excluded" in queries.column_names:
        exclusion_lists = queries["excluded"].combine_chunks()
        rows.append(np.asarray(pc.list_parent_indices(exclusion_lists)))
        excluded_ids.append(pc.list_flatten(exclusion_lists))
    columns = pc.index_in(pa.concat_arrays(excluded_ids), value_set=items["item_id"])
    pairs = (
        pa.table({"row": np.concatenate(rows), "column": columns})
        .drop_null()
        .sort_by("row")
    )
    return np.asarray(pairs["row"]), np.asarray(pairs["column"])


def _top_k_pairs(
    query_vectors: np.ndarray,
    item_vectors: np.ndarray,
    k: int,
    cosine: bool,
    excluded: tuple[np.ndarray, np.ndarray],
) -> list[np.ndarray]:
    excluded_rows, excluded_columns = excluded
    item_blobs = to_blobs(item_vectors)
    first_indices = np.asarray(pc.index_in(item_blobs, value_set=item_blobs))
    duplicate_indices = np.flatnonzero(first_indices != np.arange(len(item_vectors)))
    chunk_results = []
    for start, scores in _score_chunks(query_vectors, item_vectors):
        # Matmul summation order can vary by column; copy scores so that identical vectors tie.
        scores[:, duplicate_indices] = scores[:, first_indices[duplicate_indices]]
        exclusion_slice = slice(
            *np.searchsorted(excluded_rows, [start, start + len(scores)])
        )
        scores[
            excluded_rows[exclusion_slice] - start, excluded_columns[exclusion_slice]
        ] = -np.inf
        candidates = _candidate_columns(scores, k)
        scores = scores.take(candidates, axis=1)
        rows, ranks, columns = take_top_k(
            scores.round(COSINE_DECIMALS) if cosine else scores, k
        )
        chunk_results.append((rows + start, ranks, candidates[columns]))
    return [np.concatenate(arrays) for arrays in zip(*chunk_results)]


def _score_chunks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    chunk_size = max(8, _SCORES_PER_CHUNK // len(right))
    right_transposed = np.ascontiguousarray(right.T)
    for start in range(0, len(left), chunk_size):
        yield start, left[start : start + chunk_size] @ right_transposed


def _candidate_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of columns that could be in any row's top ``k``.

    Columns are assigned round-robin to lanes. At least k scores in a row reach its k-th highest
    lane maximum, so anything below that lower bound can be pruned.
    """
    num_lanes = k * _LANES_PER_MATCH
    lane_size = scores.shape[1] // num_lanes
    if lane_size < 2:
        return np.arange(scores.shape[1])
    lane_maxima = (
        scores[:, : lane_size * num_lanes]
        .reshape(len(scores), lane_size, num_lanes)
        .max(axis=1)
    )
    lower_bound = np.sort(lane_maxima, axis=1)[:, -k, None]
    return np.flatnonzero((scores >= lower_bound - _SCORE_TOLERANCE).any(axis=0))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest unit-length centroid by cosine similarity."""
    return np.concatenate(
        [scores.argmax(axis=1) for _, scores in _score_chunks(vectors, centroids)]
    )


def make_cell_assigner(centroids: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """Return a column function that assigns each query vector to its nearest centroid's cell."""

    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(nearest_centroids(to_matrix(vectors), centroids), pa.int32())

    return assign_cell


def make_centroid_scorer(
    centroids: np.ndarray, cosine: bool
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Return a column function that scores each item vector against the given cell's centroid."""

    def score(cells: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix = normalise_rows(to_matrix(vectors)) if cosine else to_matrix(vectors)
        return pa.array((centroids[np.asarray(cells)] * matrix).sum(axis=1))

    return score


def make_cell_shortlister(
    centroids: np.ndarray, thresholds: np.ndarray, cosine: bool
) -> Callable[[pa.Array], pa.Array]:
    """Return a column function that lists the cells whose score threshold each item vector meets."""

    def shortlist_cells(vectors: pa.Array) -> pa.Array:
        matrix = normalise_rows(to_matrix(vectors)) if cosine else to_matrix(vectors)
        lengths, cells = [[0]], []
        for _, scores in _score_chunks(matrix, centroids):
            meets_threshold = scores >= thresholds - _SCORE_TOLERANCE * (
                1 + np.abs(thresholds)
            )
            lengths.append(meets_threshold.sum(axis=1))
            cells.append(np.nonzero(meets_threshold)[1])
        offsets = np.concatenate(lengths).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(cells).astype(np.int32))

    return shortlist_cells
