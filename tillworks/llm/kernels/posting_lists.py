"""Placing vectors in posting lists, sending queries to them, and scanning them."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.kernels.arrays import ArrowColumn, flatten_lists, normalise_rows
from tillworks.llm.kernels import runs
from tillworks.llm.kernels.centroids import CentroidGraph

_SCORES_PER_CHUNK = 1 << 20
_QUERIES_PER_CHUNK = 256


class MipsTransform(NamedTuple):
    """Turns the largest inner product into the least distance on a sphere, by one more axis.

    See Bachrach et al. 2014, "Speeding up the Xbox recommender system using a Euclidean
    transformation for inner-product spaces".
    """

    dimension: int
    largest_norm: float

    def of_vectors(self, vectors: ArrowColumn) -> np.ndarray:
        """Indexed vectors, scaled alike and lifted onto the sphere."""
        scaled = to_dense_matrix(vectors, self.dimension) / self.largest_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))]
        )

    def of_queries(self, vectors: ArrowColumn) -> np.ndarray:
        """Queries, on the sphere's equator."""
        return np.pad(
            normalise_rows(to_dense_matrix(vectors, self.dimension)), [(0, 0), (0, 1)]
        )


class ShardLayout(NamedTuple):
    """Each list fills ``pages`` shards from its ``first_shard`` on; small lists share a shard."""

    first_shard: np.ndarray
    pages: np.ndarray


def to_dense_matrix(vectors: ArrowColumn, dimension: int) -> np.ndarray:
    """The vectors as a matrix of doubles, padded with zeros or cut to ``dimension``."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), max(dimension, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flatten_lists(vectors)
    return matrix[:, :dimension]


def assign_lists(
    graph: CentroidGraph,
    space: MipsTransform,
    ratio: float,
    replicas: int,
    vectors: pa.Array,
) -> pa.Array:
    """The lists of each vector, its nearest first."""
    lists = graph.assign(space.of_vectors(vectors), ratio, replicas)
    bounds = runs.run_offsets(np.sum(lists >= 0, axis=1))
    return pa.ListArray.from_arrays(bounds, lists[lists >= 0].astype(np.int32))


def route_queries(
    graph: CentroidGraph,
    space: MipsTransform,
    layout: ShardLayout,
    ratio: float,
    at_least: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Each query once for every ``shard`` that it must visit, with its ``lists`` there."""
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_CHUNK):
            queries = batch[start : start + _QUERIES_PER_CHUNK]
            points = space.of_queries(queries["vector"])
            rows, lists, _ = graph.lists_within(points, ratio, at_least)
            shards = runs.concat_ranges(layout.first_shard[lists], layout.pages[lists])
            rows, lists = np.repeat([rows, lists], layout.pages[lists], axis=1)
            order = np.lexsort([shards, rows])
            firsts, _ = runs.find_runs(rows[order], shards[order])
            own = pa.ListArray.from_arrays(np.append(firsts, len(order)), lists[order])
            sent = queries.take(rows[order[firsts]])
            yield sent.append_column("shard", shards[order[firsts]]).append_column(
                "lists", own
            )


def scan_posting_lists(
    dimension: int, k: int, queries: pa.Table, postings: pa.Table
) -> pa.Table:
    """Each query's ``k`` best hits among the postings of its own ``lists``."""
    asking = runs.owners(np.asarray(pc.list_value_length(queries["lists"])))
    askers = _group_by_list(flatten_lists(queries["lists"]))
    members = _group_by_list(np.asarray(postings["list"]))
    visits = (
        (asking[askers[each]], members[each]) for each in askers.keys() & members.keys()
    )
    return _top_k_hits(dimension, k, queries, postings, visits)


def scan_all(
    dimension: int, k: int, queries: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """By brute force, each query's ``k`` best hits in every batch of vectors."""
    for batch in batches:
        everything = [(np.arange(len(queries)), np.arange(len(batch)))]
        yield from _top_k_hits(
            dimension, k, queries, pa.table(batch), everything
        ).to_batches()


def _group_by_list(lists: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(lists)
    return {
        lists[order[i]]: order[i : j + 1] for i, j in zip(*runs.find_runs(lists[order]))
    }


def _top_k_hits(
    dimension: int, k: int, queries: pa.Table, postings: pa.Table, visits
) -> pa.Table:
    """``visits`` pairs rows of ``queries`` with rows of ``postings`` that hold distinct vectors."""
    left = to_dense_matrix(queries["vector"], dimension)
    right = to_dense_matrix(postings["vector"], dimension)
    first_ids = np.asarray(postings["first_id"])
    contents = np.asarray(postings["content"])

    def leaders(pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Unlike a matrix product, this gives a pair the same score wherever it is met."""
        pairs = np.hstack(pairs)
        blocks = np.array_split(
            pairs, pairs.shape[1] * dimension // _SCORES_PER_CHUNK + 1, axis=1
        )
        costs = -np.concatenate(
            [(left[rows] * right[hits]).sum(axis=1) for rows, hits in blocks]
        )
        order = np.lexsort([contents[pairs[1]], first_ids[pairs[1]], costs, pairs[0]])
        order = order[runs.find_runs(pairs[0, order], contents[pairs[1, order]])[0]]
        order = order[runs.concat_ranges(0, np.bincount(pairs[0, order])) < k]
        return pairs[:, order], costs[order]

    floors, pairs, held = (
        np.full(len(left), -np.inf),
        [np.empty((2, 0), dtype=np.int64)],
        0,
    )
    for askers, members in visits:
        for rows in np.array_split(
            askers, len(askers) * len(members) // _SCORES_PER_CHUNK + 1
        ):
            scores = left[rows] @ right[members].T
            if len(members) >= k:
                floors[rows] = np.maximum(
                    floors[rows], np.partition(scores, -k, axis=1)[:, -k]
                )
            row, column = np.nonzero(scores >= floors[rows, None])
            pairs.append(np.stack([rows[row], members[column]]))
            if (held := held + len(row)) > _SCORES_PER_CHUNK:
                pairs, held = [leaders(pairs)[0]], 0
    (rows, hits), costs = leaders(pairs)
    fields = {"cost": costs, "first_id": first_ids[hits], "content": contents[hits]}
    return pa.table({"query_id": queries["query_id"].take(rows), **fields})
