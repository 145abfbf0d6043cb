"""Tests for best-fit sequence packing and for recovering documents from the packed matrices."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tillworks.llm import packing, queries
from tillworks.llm.kernels.best_fit import Packer, best_fit_decreasing
from tillworks.llm.vocabularies import read_vocabulary


@pytest.fixture(scope="module")
def packer():
    return Packer(read_vocabulary(packing.TOKENIZER), 1, 1)


def extract_segments(sequences: pa.Table, end_id: int) -> list[tuple]:
    """Validate position IDs and padding, and return (doc_id, offset, token IDs) per segment."""
    segments = []
    matrices = (
        packing.as_matrix(sequences, name) for name in ("input_ids", "position_ids")
    )
    for row, ids, positions in zip(sequences.to_pylist(), *matrices):
        bounds = list(pairwise(row["cu_seqlens"]))
        n_tokens = row["n_tokens"]
        assert (
            len(ids) == row["length"]
            and bounds[0][0] == 0
            and bounds[-1][1] == n_tokens
        )
        assert (ids[n_tokens:] == end_id).all() and not positions[n_tokens:].any()
        segment_metadata = zip(row["doc_ids"], row["doc_offsets"], bounds, strict=True)
        for doc_id, offset, (start, end) in segment_metadata:
            assert positions[start:end].tolist() == list(range(end - start))
            segments.append((doc_id, offset, tuple(ids[start:end].tolist())))
    return segments


def unpack_sequences(sequences: pa.Table, packer: Packer) -> dict[int, list[int]]:
    tokens_by_doc = defaultdict(list)
    for doc_id, offset, ids in sorted(extract_segments(sequences, packer.end_id)):
        assert (
            offset == len(tokens_by_doc[doc_id])
            and offset % sequences["length"][0].as_py() == 0
        )
        tokens_by_doc[doc_id] += ids
    assert all(ids.pop() == packer.end_id for ids in tokens_by_doc.values())
    return tokens_by_doc


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    length, sizes, capacities = *case, []
    for size in sorted(sizes, reverse=True):
        capacity = min(
            (capacity for capacity in capacities if capacity >= size), default=length
        )
        if capacity < length:
            capacities.remove(capacity)
        capacities.append(capacity - size)
    bin_ids, _ = best_fit_decreasing(np.array(sizes, dtype=int), length)
    assert sorted(length - np.bincount(bin_ids, sizes)) == sorted(capacities)


def test_edge_case_and_oversized_documents_round_trip(spark, packer):
    texts = [
        random_text(1, 30_000).replace("7 ", "7 \n  "),
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " " * 120_000,
    ]
    docs = add_conflicting_columns(
        documents(spark, enumerate(texts)), "shard", "input_ids"
    )
    unpacked = unpack_sequences(
        packing.pack_sequences(docs, 64, shard_tokens=200).toArrow(), packer
    )
    encoding = packer.encoding()
    assert [encoding.decode(unpacked[n]) for n in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert unpacked[0] == encoding.encode_ordinary(texts[0])


def test_packs_duplicate_and_null_id_rows_into_long_sequences(spark, packer):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None)])
    segments = extract_segments(
        packing.pack_sequences(docs, 70_000).toArrow(), packer.end_id
    )
    assert Counter(segments) == {
        (1, 0, (64, packer.end_id)): 2,
        (None, 0, (packer.end_id,)): 1,
    }


def test_job_writes_all_documents_with_little_padding(
    spark, small_shop, tmp_path, packer
):
    result_df = queries.packed_sequences(spark, small_shop, str(tmp_path / "packed"))
    written = pq.read_table(tmp_path / "packed")
    encoding = packer.encoding()
    texts = {
        doc_id: encoding.decode(ids)
        for doc_id, ids in unpack_sequences(written, packer).items()
    }
    assert texts == dict(read_table_rows(small_shop, "documents", "doc_id", "text"))
    assert result_df.count() == len(written)
    assert np.mean(written["n_tokens"]) > 0.97 * packing.SEQUENCE_LENGTH
