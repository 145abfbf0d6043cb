"""Arrow/NumPy conversions, with helpers for normalisation, deduplication and top-k selection."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def to_matrix(lists: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return flatten_lists(lists).astype(np.float64).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_blobs(matrix: np.ndarray) -> pa.Array:
    """Serialise each float64 matrix row as binary, which Spark transfers far faster than lists."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def from_blobs(blobs: ArrowColumn) -> np.ndarray:
    """Deserialise a non-empty column produced by ``to_blobs`` into a matrix."""
    return np.frombuffer(b"".join(blobs.to_pylist())).reshape(len(blobs), -1)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def without_close_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch and, on a best-effort basis, across consecutive batches.

    Once a row is duplicated within a batch, it is also dropped from subsequent batches until one
    does not contain it. The state never holds more than one batch's worth of rows.
    """
    duplicate_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*duplicate_batches, batch])
        indexed = table.append_column("_place", pa.array(np.arange(len(table))))
        index_ranges = indexed.group_by(
            table.column_names, use_threads=False
        ).aggregate([("_place", "min"), ("_place", "max")])
        first_indices = np.asarray(index_ranges["_place_min"])
        last_indices = np.asarray(index_ranges["_place_max"])
        yield from table.take(
            first_indices[first_indices >= len(table) - len(batch)]
        ).to_batches()
        duplicate_batches = table.take(
            first_indices[first_indices < last_indices]
        ).to_batches()


def take_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, zero-based ranks and column indices of each row's top ``k`` scores.

    Ties go to the lower column index and ``-inf`` is never selected. Modifies ``scores`` in place.
    """
    row_indices = np.arange(len(scores))
    columns = np.empty((len(scores), min(k, scores.shape[1])), dtype=np.int64)
    is_valid = np.empty(columns.shape, dtype=bool)
    for rank in range(columns.shape[1]):
        columns[:, rank] = best_columns = scores.argmax(axis=1)
        is_valid[:, rank] = scores[row_indices, best_columns] > -np.inf
        scores[row_indices, best_columns] = -np.inf
    rows, ranks = np.nonzero(is_valid)
    return rows, ranks, columns[rows, ranks]
