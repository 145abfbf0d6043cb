"""Tests for the FM-index and substring deduplication against brute-force references."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from tillworks.llm import queries
from tillworks.llm.kernels import passages
from tillworks.llm.kernels.fm_index import FmIndex
from tillworks.llm.kernels.wavelet_tree import WaveletTree
from tillworks.llm.substring_dedup import remove_duplicate_passages

AGED_PASSAGES = st.lists(
    st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=30), st.integers(0, 3)),
    min_size=1,
)


def brute_force_dedup(rows, window_size: int) -> list[tuple]:
    def enumerate_ngrams(text):
        words = split_words(text)
        return enumerate(
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        )

    min_doc_ids, results = {}, []
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(text if doc_id is not None else ""):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate_ngrams(text)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        remaining_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        results.append(
            (doc_id, len(split_words(text)), len(removed), " ".join(remaining_words))
        )
    return results


def assert_equals_brute_force(spark, rows, window_size: int, **options) -> None:
    actual = remove_duplicate_passages(
        documents(spark, rows), window_size, **options
    ).toArrow()
    normalized_texts = pa.array(
        " ".join(split_words(text)) for text in actual["text"].to_pylist()
    )
    actual = actual.select(["doc_id", "n_words", "n_removed"]).append_column(
        "left", normalized_texts
    )
    assert_same_rows(actual, brute_force_dedup(rows, window_size))


def test_wavelet_tree_has_exact_ranks_and_size_near_entropy():
    counts = 3000 // np.arange(1, 200)
    sequence = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    tree = WaveletTree(sequence)
    positions = np.array([0, 1, 31, 32, 5000, len(sequence)])
    actual = tree.sorted_places(
        np.arange(len(counts)), np.tile(positions[:, None], len(counts))
    )
    for position, row in zip(positions, actual):
        prefix_counts = np.bincount(sequence[:position], minlength=len(counts))
        assert np.array_equal(row, np.cumsum(counts) - counts + prefix_counts)
    entropy_bits = np.sum(counts * np.log2(len(sequence) / counts))
    assert sum(
        32 * len(level.bits.blocks) for level in tree.levels
    ) < entropy_bits + len(sequence)


@settings(deadline=None)
@given(AGED_PASSAGES, AGED_PASSAGES, st.integers(1, 12))
def test_matching_statistics_count_only_older_passages(indexed, streamed, limit):
    def flatten(aged_passages):
        texts, ages = zip(*aged_passages)
        return (
            np.concatenate(texts),
            np.array([len(text) for text in texts]),
            np.array(ages),
        )

    def longest_match_length(query, age):
        older = [bytes(text) for text, indexed_age in indexed if indexed_age < age]
        return sum(
            any(bytes(query[: n + 1]) in text for text in older)
            for n in range(len(query))
        )

    expected = [
        longest_match_length(text[i : i + limit], age)
        for text, age in streamed
        for i in range(len(text))
    ]
    assert (
        FmIndex(*flatten(indexed), 4)
        .matching_statistics(*flatten(streamed), limit)
        .tolist()
        == expected
    )


def test_bucket_spanning_multiple_shards_retains_indexed_passages():
    def make_batch(doc_id, text, indexed):
        values = {
            "doc_id": doc_id,
            "fingerprint": 0,
            "offset": 10,
            "text": text,
            "home": 7,
        }
        return pa.RecordBatch.from_pylist([values | {"indexed": indexed}])

    batches = [
        make_batch(1, "a b c", True),
        make_batch(2, "x b c", False),
        make_batch(3, "a b x b", False),
    ]
    actual = pa.Table.from_batches(passages.match_passages(2, iter(batches)))
    assert_same_rows(actual, [(2, 0, 11, 13), (3, 0, 10, 12)])


@pytest.mark.parametrize("crowd", [2, 128])
def test_dedup_matches_brute_force_on_duplicates_edits_and_shared_passages(
    spark, crowd
):
    page = random_text(1, 300)
    boilerplate = random_text(2, 70)
    long_text = random_text(3, 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 40),
        "again " * 3000,
    ]
    texts += [replace_random_words(page, seed, seed % 4) for seed in range(40)]
    texts += [
        f"{random_text(seed, 60)}\n{boilerplate}\t {random_text(-seed - 99, 9)}"
        for seed in range(10, 40)
    ]
    texts += [
        f"start{n} {random_text(4 + n // 2, 49 + n // 2)} end{n}" for n in range(4)
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, page),
        *[(900, random_text(7, 60))] * 2,
        (900, page),
    ]
    assert_equals_brute_force(spark, rows, 50, crowd=crowd)


def test_dedup_matches_brute_force_on_tiny_vocabulary(spark):
    assert_equals_brute_force(
        spark, [(n, random_text(n, n * 9, 3)) for n in range(60)], 8, crowd=900
    )


def test_dedup_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc\n\ny z\n"), (3, "a b c")]
    docs = add_conflicting_columns(
        documents(spark, rows), "spans", "fingerprint", "offset", "N_Removed"
    )
    deduped_df = remove_duplicate_passages(docs, 3).select(
        "doc_id", "text", "n_removed", "spans"
    )
    expected = [(1, "a b c", 0), (2, " x\ty z\n", 3), (3, "", 3)]
    assert_same_rows(deduped_df, [(*row, "mine") for row in expected])


def test_job_matches_reference_sql(spark, small_shop):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_shop}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.SUBSTRING_DEDUP_SQL).to_arrow_table()
    assert_same_rows(queries.substring_dedup(spark, small_shop), expected)
