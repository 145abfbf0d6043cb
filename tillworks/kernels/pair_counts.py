"""One tile of the product-by-product matrix of common baskets: counting it and reading it off."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.kernels.arrays import flatten_lists, take_top_k
from tillworks.kernels.scoring import COSINE_DECIMALS

# Given counts and the basket totals of their rows and columns, the rows and columns to report.
Selector = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_INCREMENTS_PER_CHUNK = 500_000
_COUNT_DTYPE = np.uint32


def make_tile_counter(
    width: int, band_rows: int
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """A group function that streams a tile's baskets into a ``width`` x ``width`` array of counts.

    It returns the array in compressed bands of rows. Only tiles on and above the diagonal are
    counted, so it also returns the mirror image.
    """

    def count_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row_block = key[0].as_py()
        column_block = key[1].as_py()
        counts = np.zeros((width, width), dtype=_COUNT_DTYPE)
        for batch in batches:
            _accumulate_pair_counts(counts, batch["row_slots"], batch["column_slots"])
        if row_block == column_block:
            np.fill_diagonal(counts, 0)
        else:
            yield _compress_bands(
                np.ascontiguousarray(counts.T), column_block, row_block, band_rows
            )
        yield _compress_bands(counts, row_block, column_block, band_rows)

    return count_tile


def _accumulate_pair_counts(
    counts: np.ndarray, row_lists: pa.Array, column_lists: pa.Array
) -> None:
    """Add 1 wherever a basket's rows meet its columns, in steps of bounded memory."""
    rows = flatten_lists(row_lists).astype(np.int64)
    columns = flatten_lists(column_lists)
    basket = np.asarray(pc.list_parent_indices(row_lists))
    sizes = np.asarray(pc.list_value_length(column_lists)).astype(np.int64)
    runs = sizes[basket]
    first_columns = (sizes.cumsum() - sizes)[basket]
    run_starts = runs.cumsum() - runs
    cuts = np.flatnonzero(np.diff(run_starts // _INCREMENTS_PER_CHUNK)) + 1
    for step in map(slice, [0, *cuts], [*cuts, len(rows)]):
        shifts = first_columns[step] - run_starts[step] + run_starts[step.start]
        picks = np.repeat(shifts, runs[step]) + np.arange(runs[step].sum())
        cells = np.repeat(rows[step] * len(counts), runs[step]) + columns[picks]
        np.add.at(counts.reshape(-1), cells, _COUNT_DTYPE(1))


def _compress_bands(
    counts: np.ndarray, row_block: int, column_block: int, band_rows: int
) -> pa.RecordBatch:
    starts = range(0, len(counts), band_rows)
    firsts = [row for row in starts if counts[row : row + band_rows].any()]
    packed = [
        pa.compress(counts[row : row + band_rows].tobytes(), asbytes=True)
        for row in firsts
    ]
    return pa.record_batch(
        {
            "row_block": pa.array([row_block] * len(firsts), pa.int32()),
            "column_block": pa.array([column_block] * len(firsts), pa.int32()),
            "first_row": pa.array(firsts, pa.int32()),
            "counts": pa.array(packed, pa.binary()),
        }
    )


def make_band_reducer(
    width: int, band_rows: int, select: Selector
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """A group function that sums the partial counts of one band and reports the selected cells.

    ``select`` sees the columns in the order of their stock codes.
    """

    def read_band(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row_block, column_block, first_row = (part.as_py() for part in key)
        counts = np.zeros((band_rows, width), dtype=np.int64)
        for batch in batches:
            for packed in batch["counts"]:
                band = pa.decompress(
                    packed.as_buffer(), counts.size * _COUNT_DTYPE().itemsize
                )
                counts += np.frombuffer(band, dtype=_COUNT_DTYPE).reshape(counts.shape)
        own = batch["row_products"][0].values[first_row : first_row + band_rows]
        others = batch["column_products"][0].values.sort(by="stock_code")
        counts = counts[: len(own)].take(np.asarray(others.field("slot")), axis=1)
        totals = (np.asarray(side.field("baskets")) for side in (own, others))
        rows, columns = select(counts, *totals)
        yield pa.record_batch(
            {
                "stock_code": own.field("stock_code").take(rows),
                "baskets": own.field("baskets").take(rows),
                "other_code": others.field("stock_code").take(columns),
                "other_baskets": others.field("baskets").take(columns),
                "together": counts[rows, columns],
            }
        )

    return read_band


def top_k_selector(k: int, cosine: bool) -> Selector:
    """Select each row's ``k`` highest positive counts, or cosines; ties go to the lower column."""

    def select(counts: np.ndarray, row_totals: np.ndarray, column_totals: np.ndarray):
        strength = counts
        if cosine:
            scale = np.sqrt(np.outer(row_totals.astype(np.float64), column_totals))
            strength = (counts / scale).round(COSINE_DECIMALS)
        rows, _, columns = take_top_k(np.where(counts > 0, strength, -np.inf), k)
        return rows, columns

    return select


def min_count_selector(minimum: int) -> Selector:
    """Select every count that reaches ``minimum``."""
    return lambda counts, *_: np.nonzero(counts >= minimum)
