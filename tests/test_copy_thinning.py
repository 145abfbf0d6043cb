"""Tests that per-task deduplication keeps every distinct row and emits a hot row only once."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tillworks.kernels.arrays import without_close_copies

SCHEMA = pa.schema(
    [pa.field("key", pa.int64(), nullable=False), pa.field("note", pa.string())]
)
ROWS = st.tuples(st.integers(0, 3), st.sampled_from([None, "", "a"]))


def deduplicate_rows(batches: list[list[tuple]]) -> list[tuple]:
    dict_batches = ([dict(zip(SCHEMA.names, row)) for row in rows] for rows in batches)
    deduped = without_close_copies(
        pa.RecordBatch.from_pylist(rows, SCHEMA) for rows in dict_batches
    )
    return [tuple(row.values()) for batch in deduped for row in batch.to_pylist()]


def test_row_duplicated_in_every_batch_is_emitted_once():
    actual = deduplicate_rows(
        [[(-1, None), (key, "rare"), (-1, None)] for key in range(50)]
    )
    assert sorted(actual) == [(-1, None), *((key, "rare") for key in range(50))]


@given(st.lists(st.lists(ROWS)))
def test_every_distinct_row_is_kept_and_emitted_at_most_once_per_batch(batches):
    actual = deduplicate_rows(batches)
    assert set(actual) == {row for rows in batches for row in rows}
    assert all(
        actual.count(row) <= sum(row in rows for rows in batches) for row in actual
    )
