"""Regularised non-negative least squares for a block of customers or products.

The *owner* is the customer or product being solved for; its *partners* are on the fixed side.
An owner's *moments* are the sufficient statistics of its ratings: the sum of ``z z'``, where ``z``
is the partner's factor vector with the rating appended. Moments are additive across blocks, so no
task needs all of an owner's ratings. Only the upper triangle of the matrix is serialised.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.kernels.arrays import (
    ArrowColumn,
    from_blobs,
    to_blobs,
    to_lists,
    to_matrix,
)

_MOMENT_COLUMNS = ("block", "ratings", "moments")
_OWNERS_PER_CHUNK = 500
_MAX_BLOCK_EXCHANGES = 3
_MAX_PIVOTS = 1_000
_ROUNDOFF_TOLERANCE = 1e-11

BlockFunction = Callable[[pa.Table, pa.Table], pa.Table]


class _OwnerMoments(NamedTuple):
    """Per-owner aggregates: the blocks containing its ratings, rating count and summed moments."""

    owners: pa.Array
    blocks: list[np.ndarray]
    counts: np.ndarray
    moments: np.ndarray


def make_moment_builder(owner_col: str, partner_col: str) -> BlockFunction:
    """Return a cogroup function that maps a block's ratings and partner vectors to owner moments."""

    def build_moments(ratings: pa.Table, partners: pa.Table) -> pa.Table:
        if not len(ratings):
            return _empty_moment_table(ratings, owner_col)
        augmented = _augment_with_ratings(
            ratings, _lookup_partner_vectors(ratings, partners, partner_col)
        )
        return _build_moment_table(ratings, owner_col, augmented)

    return build_moments


def make_fused_solver(
    owner_col: str, partner_col: str, regularisation: float
) -> BlockFunction:
    """Return a cogroup function that fuses ``make_moment_builder`` with the solve step.

    Each block must contain all ratings of its owners. The function solves for the owner vectors
    locally and returns the partner moments computed from those new vectors.
    """

    def solve_and_build_moments(ratings: pa.Table, partners: pa.Table) -> pa.Table:
        if not len(ratings):
            return _empty_moment_table(ratings, partner_col)
        _, owner_indices = _dictionary_encode(ratings[owner_col])
        augmented = _augment_with_ratings(
            ratings, _lookup_partner_vectors(ratings, partners, partner_col)
        )
        vectors, _ = _fit(*_moments(owner_indices, augmented), regularisation)
        augmented[:, :-1] = vectors[owner_indices]
        return _build_moment_table(ratings, partner_col, augmented)

    return solve_and_build_moments


def make_solver(
    owner_col: str, regularisation: float
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Return a partition function that computes each owner's vector and losses from its moments.

    The input must be sorted by owner.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for totals in _sum_by_owner(batches, owner_col):
            vectors, losses = _fit(totals.counts, totals.moments, regularisation)
            factor_columns = {
                owner_col: totals.owners,
                "blocks": pa.array(totals.blocks, pa.list_(pa.int32())),
                "ratings": totals.counts,
                "features": to_lists(vectors),
            }
            loss_names = ("squared_error", "own_penalty", "partner_penalty")
            yield pa.record_batch(factor_columns | dict(zip(loss_names, losses.T)))

    return solve


def _dictionary_encode(ids: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    unique_ids = pc.unique(ids)
    return unique_ids, np.asarray(pc.index_in(ids, value_set=unique_ids))


def _lookup_partner_vectors(
    ratings: pa.Table, partners: pa.Table, partner_col: str
) -> np.ndarray:
    partner_indices = pc.index_in(ratings[partner_col], value_set=partners[partner_col])
    return to_matrix(partners["features"])[np.asarray(partner_indices)]


def _augment_with_ratings(ratings: pa.Table, vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, np.asarray(ratings["rating"])])


def _build_moment_table(
    ratings: pa.Table, owner_col: str, augmented: np.ndarray
) -> pa.Table:
    owners, owner_indices = _dictionary_encode(ratings[owner_col])
    counts, moments = _moments(owner_indices, augmented)
    block_ids = pa.repeat(ratings["block"][0], len(owners))
    return pa.table(
        [owners, block_ids, counts, to_blobs(moments)], [owner_col, *_MOMENT_COLUMNS]
    )


def _empty_moment_table(ratings: pa.Table, owner_col: str) -> pa.Table:
    empty_columns = [
        pa.array([], dtype) for dtype in (pa.int32(), pa.int64(), pa.binary())
    ]
    return pa.table([ratings[owner_col], *empty_columns], [owner_col, *_MOMENT_COLUMNS])


def _moments(
    owner_indices: np.ndarray, augmented: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(owner_indices)
    group_ends = counts.cumsum().tolist()
    sorted_rows = augmented[np.argsort(owner_indices)]
    triu_indices = np.flatnonzero(np.tri(augmented.shape[1]).T)
    groups = (
        sorted_rows[start:end] for start, end in zip([0, *group_ends], group_ends)
    )
    return counts, np.array([(group.T @ group).take(triu_indices) for group in groups])


def _sum_by_owner(
    batches: Iterator[pa.RecordBatch], owner_col: str
) -> Iterator[_OwnerMoments]:
    """Aggregate consecutive rows by owner, including owners that span batch boundaries."""
    pending = None
    for batch in batches:
        owners, owner_indices = _dictionary_encode(batch[owner_col])
        group_starts = np.flatnonzero(np.diff(owner_indices, prepend=-1))
        totals = _OwnerMoments(
            owners,
            np.split(np.asarray(batch["block"]), group_starts[1:]),
            np.add.reduceat(np.asarray(batch["ratings"]), group_starts),
            np.add.reduceat(from_blobs(batch["moments"]), group_starts),
        )
        if pending and pending.owners[-1] == owners[0]:
            totals.blocks[0] = np.append(pending.blocks[-1], totals.blocks[0])
            totals.counts[0] += pending.counts[-1]
            totals.moments[0] += pending.moments[-1]
            pending = _OwnerMoments(*(field[:-1] for field in pending))
        if pending and len(pending.owners):
            yield pending
        pending = totals
    if pending:
        yield pending


def _fit(
    counts: np.ndarray, moments: np.ndarray, regularisation: float
) -> list[np.ndarray]:
    """Return each owner's fitted vector and losses.

    The losses are its squared error, its own L2 penalty and its share of its partners' penalties.
    """
    chunks = (
        slice(i, i + _OWNERS_PER_CHUNK)
        for i in range(0, len(counts), _OWNERS_PER_CHUNK)
    )
    chunk_results = [
        _fit_chunk(counts[chunk], moments[chunk], regularisation) for chunk in chunks
    ]
    return [np.concatenate(arrays) for arrays in zip(*chunk_results)]


def _fit_chunk(
    counts: np.ndarray, moments: np.ndarray, regularisation: float
) -> tuple[np.ndarray, np.ndarray]:
    dim = int(np.sqrt(2 * moments.shape[1]))
    packed_indices = np.zeros((dim, dim), dtype=np.int64)
    packed_indices[np.triu_indices(dim)] = np.arange(moments.shape[1])
    unpacked = moments.take(np.maximum(packed_indices, packed_indices.T), axis=1)
    gram = unpacked[:, :-1, :-1]
    target = unpacked[:, :-1, -1]
    sum_squares = unpacked[:, -1, -1]
    penalty_weight = regularisation * counts
    ridge = penalty_weight[:, None, None] * np.eye(dim - 1)
    vectors = solve_non_negative(gram + ridge, target)
    squared_error = sum_squares + (
        vectors * (_batch_matvec(gram, vectors) - 2 * target)
    ).sum(axis=1)
    own_penalty = penalty_weight * (vectors**2).sum(axis=1)
    partner_penalty = regularisation * np.trace(gram, axis1=1, axis2=2)
    return vectors, np.column_stack(
        [np.maximum(squared_error, 0), own_penalty, partner_penalty]
    )


def solve_non_negative(systems: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise ``x'Ax - 2b'x`` over ``x >= 0`` exactly, for a batch of positive definite ``A``.

    Uses block principal pivoting (Kim and Park, 2011): choose a set of free variables, solve, and
    exchange those that violate the KKT conditions. When exchanging all of them stops reducing the
    number of violations, fall back to exchanging only the last one, which prevents cycling.
    """
    num_systems, dim = targets.shape
    solutions = np.zeros_like(targets)
    is_free = targets > 0
    min_violations = np.full(num_systems, dim + 1)
    exchanges_left = np.full(num_systems, _MAX_BLOCK_EXCHANGES)
    unconverged = np.arange(num_systems)
    for _ in range(_MAX_PIVOTS):
        system = systems[unconverged]
        target = targets[unconverged]
        mask = is_free[unconverged]
        reduced_system = np.where(
            mask[:, :, None] & mask[:, None, :], system, np.eye(dim)
        )
        solutions[unconverged] = x = np.linalg.solve(
            reduced_system, (target * mask)[..., None]
        )[..., 0]
        tolerance = _ROUNDOFF_TOLERANCE * np.abs(target).max(axis=1, keepdims=True)
        violations = np.where(
            mask, x < 0, _batch_matvec(system, x) - target < -tolerance
        )
        num_violations = violations.sum(axis=1)
        exchanges_left[unconverged] = np.where(
            num_violations < min_violations[unconverged],
            _MAX_BLOCK_EXCHANGES,
            exchanges_left[unconverged] - 1,
        )
        min_violations[unconverged] = np.minimum(
            num_violations, min_violations[unconverged]
        )
        is_last = violations.cumsum(axis=1) == num_violations[:, None]
        is_free[unconverged] ^= violations & (
            is_last | (exchanges_left[unconverged] >= 0)[:, None]
        )
        unconverged = unconverged[num_violations > 0]
        if not len(unconverged):
            return np.abs(solutions)
    raise ArithmeticError("non-negative least squares did not settle")


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.einsum("nij,nj->ni", matrices, vectors)
