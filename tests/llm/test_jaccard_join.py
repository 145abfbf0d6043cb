"""Test the Jaccard join and connected components against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_dataframe
from tillworks.llm import queries
from tillworks.llm.components import connected_components
from tillworks.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillworks.llm.kernels import minhash


def brute_force_clusters(rows) -> list[tuple]:
    def get_shingles(text):
        words = split_words(text)
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    shingles = {
        row: get_shingles(row[1])
        for row in rows
        if row[0] is not None and split_words(row[1])
    }
    degrees, clusters = dict.fromkeys(rows, 0), {row: {row} for row in rows}
    for left, right in combinations(shingles, 2):
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (row[0], min(doc_id for doc_id, _ in clusters[row]), degrees[row])
        for row in rows
    ]


def test_banding_meets_theoretical_and_empirical_recall_at_threshold():
    assert JoinSettings().banding() == (47, 5)
    n_bands, rows_per_band = JoinSettings(recall=0.9).banding()
    short_texts, long_texts = (
        [random_text(seed, length) for seed in range(3000)] for length in (44, 54)
    )
    left, right = (
        np.array(
            minhash.sign(5, n_bands, rows_per_band, pa.array(texts))
            .field("bands")
            .to_pylist()
        )
        for texts in (short_texts, long_texts)
    )
    expected_recall = 1 - (1 - 0.8**rows_per_band) ** n_bands
    assert expected_recall >= 0.9
    assert (left == right).any(axis=1).mean() == pytest.approx(
        expected_recall, abs=0.02
    )
    with pytest.raises(ValueError, match="cannot reach"):
        JoinSettings(threshold=0.05).banding()


@pytest.mark.parametrize("block_texts", [6, 256])
def test_degrees_and_clusters_match_brute_force(spark, block_texts):
    base_text = random_text(1, 200)
    chain_words = random_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(3, 44),
        random_text(3, 54),
        random_text(4, 44),
        random_text(4, 55),
    ]
    texts += [replace_random_words(base_text, seed, seed % 5) for seed in range(80)] + [
        base_text.replace(" ", "\n")
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 15)]
    texts += [replace_random_words(random_text(5, 9000), seed, 60) for seed in range(3)]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -3),
        (None, base_text),
        (500, base_text),
        (500, base_text),
        (500, random_text(6, 20)),
    ]
    docs = documents(spark, rows)
    settings = JoinSettings(block_texts=block_texts)
    assert_same_rows(
        cluster_near_duplicates(docs, settings), brute_force_clusters(rows)
    )
    canonical_ids = [
        (doc_id,)
        for doc_id, cluster_id, _ in brute_force_clusters(rows)
        if doc_id == cluster_id
    ]
    assert_same_rows(
        drop_near_duplicates(docs, settings).select("doc_id"), canonical_ids
    )


def test_large_near_duplicate_clusters_skip_tile_verification(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was verified")

    monkeypatch.setattr(minhash, "verify_tile", fail_if_called)
    rows = [
        (seed, replace_random_words(random_text(1, 200), seed, 1))
        for seed in range(600)
    ]
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)),
        [(n, 0, 599) for n in range(600)],
    )
    less_similar_rows = [
        (seed, replace_random_words(random_text(1, 200), seed, 1 + seed % 3))
        for seed in range(600)
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, less_similar_rows)).select("doc_id"),
        [(0,)],
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base_text = random_text(1, 200)
    rows = [
        (5, base_text),
        *[(2, replace_random_words(base_text, 1, 1))] * 2,
        (7, None),
        (8, ""),
        (None, base_text),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "digest", "row", "position", "class_id", "size"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "digest"), [(n, "mine") for n in (2, 7, 8, None)]
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 520)), (700, 700)]
    expected = [
        *((n, 0) for n in range(1, 300)),
        *((n, 500) for n in (*range(501, 520), 999)),
    ]
    assert_same_rows(
        connected_components(make_dataframe(spark, "a long, b long", edges)), expected
    )


def test_job_matches_brute_force(spark, small_shop):
    rows = read_table_rows(small_shop, "documents", "doc_id", "text")
    assert_same_rows(
        queries.jaccard_classes(spark, small_shop), brute_force_clusters(rows)
    )
