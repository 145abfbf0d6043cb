"""Test the posting-list vector index against brute force: recall, scores, ties and edge cases."""

import math

import numpy as np
import pytest

from tests.llm.corpus import read_table_rows, add_conflicting_columns
from tests.support import assert_same_rows, make_dataframe
from tillworks.kernels.arrays import normalise_rows
from tillworks.llm import queries
from tillworks.llm.kernels.centroids import CentroidGraph, fit_balanced_centroids
from tillworks.llm.neighbours import IndexSettings, VectorIndex

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(rows, k: int, query_stride: int = 1) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    expected = []
    matrix = np.array([row[1] for row in rows], dtype=np.float32).astype(float)
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        scores = (matrix * matrix[query_idx]).sum(axis=1)
        top_k = [idx for idx in np.lexsort([ids, -scores]) if idx != query_idx][:k]
        expected += [
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    return expected


def recall(result_df, expected) -> float:
    scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in result_df.collect()
    }
    assert len(scores) == len(expected)
    hits = [
        (scores[row[0], row[2]], row[3])
        for row in expected
        if (row[0], row[2]) in scores
    ]
    assert all(math.isclose(*pair, rel_tol=1e-12) for pair in hits)
    return len(hits) / len(expected)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    cluster_ids = np.minimum(rng.zipf(1.3, count), 40)
    return rng.normal(size=(41, 12))[cluster_ids] + 0.3 * rng.normal(size=(count, 12))


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroids():
    points = normalise_rows(make_clustered_vectors(12_000))
    graph = CentroidGraph(fit_balanced_centroids(points, 400))
    assignments = graph.assign(points, 1.15, 4)
    assert (
        np.mean(assignments[:, 0] == np.argmax(points @ graph.centroids.T, axis=1))
        > 0.99
    )
    assert np.bincount(assignments[:, 0]).max() < 3 * len(points) / 400
    replica_counts = np.sum(assignments >= 0, axis=1)
    assert (replica_counts.min(), replica_counts.max()) == (1, 4)
    assert len(graph.lists_within(points, 1.3)[0]) < 0.05 * 400 * len(points)


def test_meets_target_recall_with_varying_norms_and_many_duplicates(spark):
    matrix = make_clustered_vectors(4000) * np.random.default_rng(1).lognormal(
        0, 0.4, (4000, 1)
    )
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, rows)
    settings = IndexSettings(
        sample_size=800, trial_queries=100, shard_postings=90, shard_queries=50
    )
    index = VectorIndex(vectors_df, settings)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    tuning = index.tune(queries_df)
    assert tuning.recall >= settings.target_recall
    assert (
        recall(
            index.search(queries_df, ratio=tuning.ratio),
            brute_force_neighbours(rows, 20, 10),
        )
        >= 0.9
    )


def test_search_breaks_ties_by_lowest_id_and_ignores_invalid_rows(spark):
    valid_rows = [(1, [1, 0]), (2, [1, 0]), (3, [0, 1]), (4, [-1, -1]), (5, [2, 0])]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        *valid_rows[:4],
        (5, [2]),
        (1, [1, 0]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = add_conflicting_columns(
        make_dataframe(spark, VECTOR_SCHEMA, rows),
        "vector",
        "content",
        "query_id",
        "rank",
    )
    index = VectorIndex(vectors_df, IndexSettings(shard_postings=1, shard_queries=1))
    assert_same_rows(index.search(vectors_df), brute_force_neighbours(valid_rows, 20))
    assert_same_rows(
        index.search(vectors_df, k=1), brute_force_neighbours(valid_rows, 1)
    )
    assert index.search(vectors_df.limit(0)).collect() == []
    assert VectorIndex(vectors_df.limit(0)).search(vectors_df).collect() == []


@pytest.mark.parametrize(
    "shape",
    [
        lambda rng: rng.normal(size=(900, 1)),
        lambda rng: np.ones((900, 4)),
        lambda rng: rng.integers(1, 3, (900, 9)),
        lambda rng: rng.normal(size=(900, 8)) * 10.0 ** rng.integers(-30, 30, (900, 1)),
        lambda rng: 1 + 1e-6 * rng.normal(size=(900, 8)),
    ],
    ids=["one axis", "all equal", "many ties", "extreme lengths", "nearly equal"],
)
def test_meets_target_recall_on_degenerate_inputs(spark, shape):
    rows = list(enumerate(shape(np.random.default_rng(2)).astype(float).tolist()))
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, rows)
    result_df = VectorIndex(vectors_df).search(vectors_df.filter("vec_id % 20 = 0"))
    assert recall(result_df, brute_force_neighbours(rows, 20, 20)) >= 0.9


def test_search_deduplicates_neighbours_across_shards(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(600, 24)).tolist()))
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, rows)
    index = VectorIndex(
        vectors_df, IndexSettings(list_size=10, boundary_ratio=2, shard_postings=8)
    )
    assert index.list_sizes.sum() > 1.5 * len(rows)
    exhaustive_df = index.search(vectors_df.filter("vec_id % 20 = 0"), ratio=1e6)
    assert_same_rows(exhaustive_df, brute_force_neighbours(rows, 20, 20))


def test_job_returns_no_rows_without_valid_vectors(spark, tmp_path):
    for name, rows in (("empty", []), ("unusable", [(0, None), (20, [0.0])])):
        make_dataframe(spark, VECTOR_SCHEMA, rows).write.parquet(
            str(tmp_path / name / "embeddings.parquet")
        )
        assert queries.nearest_neighbours(spark, str(tmp_path / name)).collect() == []


def test_job_meets_target_recall(spark, medium_shop):
    result_df = queries.nearest_neighbours(spark, medium_shop)
    expected_fields = "query_id:bigint,rank:int,vec_id:bigint,score:double"
    assert result_df.schema.simpleString() == f"struct<{expected_fields}>"
    rows = read_table_rows(medium_shop, "embeddings", "vec_id", "embedding")
    assert recall(result_df, brute_force_neighbours(rows, 20, 20)) >= 0.9
