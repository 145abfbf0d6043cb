"""Tests for exact and approximate vector search against a brute-force score matrix."""

import numpy as np
import pytest

from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows
from tillworks.operators import vector_search
from tillworks.operators.factor_model import FactorModel, lookalike_customers
from tillworks.operators.vector_search import Tiling, approximate_search, exact_search
from tillworks.plans import recommending
from tillworks.sources.inputs import read_table

SMALL_TILES = Tiling(queries=40, items=90)


def make_vector_df(spark, id_prefix: str, matrix: np.ndarray):
    return make_dataframe(
        spark, f"{id_prefix}_id bigint, vector array<float>", enumerate(matrix.tolist())
    )


def random_vectors(count: int, seed: int, clustered: bool = True) -> np.ndarray:
    """Generate random vectors, of which about a third are identical and some are all zeros."""
    rng = np.random.default_rng(seed)
    matrix = rng.random((count, 20))
    if clustered:
        matrix += (
            3
            * np.random.default_rng(0).random((12, 20))[rng.integers(12, size=count)]
            ** 3
        )
    matrix[::3], matrix[1::50] = matrix[0], 0
    return matrix.astype(np.float32).astype(np.float64)


def cosine_similarities(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30
    )
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(matrix))


def validate_and_compute_recall(
    matches: list[tuple], scores: np.ndarray, query_ids
) -> float:
    """Assert that results are complete, sorted and correctly scored, then return recall@10."""
    assert [row[:2] for row in matches] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    query, _, item, score = (np.array(column) for column in zip(*matches))
    assert len(set(zip(query, item))) == len(matches)
    assert np.allclose(score, scores[query, item], rtol=1e-9)
    assert (np.diff(score.reshape(-1, 10)) <= 1e-9).all()
    return (score >= np.sort(scores, axis=1)[query, -10] - 1e-9).mean()


@pytest.mark.parametrize("tiling", [Tiling(), SMALL_TILES])
def test_exact_search_handles_ties_and_exclusions(spark, tiling):
    queries = random_vectors(120, 1)
    items = random_vectors(400, 2)
    is_excluded = np.random.default_rng(3).random((120, 400)) < 0.2
    is_excluded[5], is_excluded[6, 3:] = True, True
    excluded_pairs = [*np.argwhere(is_excluded).tolist(), (0, 9999), (9999, 0)]
    expected = []
    for query, vector in enumerate(queries):
        scores = (items * vector).sum(axis=1)
        ranked = [
            item
            for item in np.argsort(-scores, kind="stable")
            if not is_excluded[query, item]
        ]
        expected += [
            (query, rank, item, scores[item])
            for rank, item in enumerate(ranked[:10], 1)
        ]
    actual = exact_search(
        make_vector_df(spark, "query", queries),
        make_vector_df(spark, "item", items),
        10,
        exclude=make_dataframe(
            spark, "query_id bigint, item_id bigint", excluded_pairs
        ),
        tiling=tiling,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("clustered", [True, False])
def test_approximate_search_expands_candidates_to_reach_target_recall(spark, clustered):
    queries = random_vectors(1500, 4, clustered)
    items = random_vectors(900, 5, clustered)
    input_dfs = make_vector_df(spark, "query", queries), make_vector_df(
        spark, "item", items
    )
    actual = approximate_search(*input_dfs, 10, 0.98, tiling=SMALL_TILES)
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(actual), queries @ items.T, range(1500)
        )
        > 0.93
    )


@pytest.mark.parametrize("clustered", [True, False])
def test_lookalike_customers_meets_recall_threshold(spark, clustered):
    matrix = random_vectors(2500, 6, clustered)
    customers = make_vector_df(spark, "customer", matrix).toDF(
        "customer_id", "features"
    )
    actual = lookalike_customers(customers)
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(actual),
            cosine_similarities(matrix),
            np.flatnonzero(matrix.any(axis=1)),
        )
        > 0.88
    )


def test_identical_customers_get_every_product_in_small_catalogue(spark):
    customers = make_dataframe(
        spark, "customer_factors", [(n, [1.0, 2.0]) for n in range(400)]
    )
    products = make_dataframe(
        spark, "product_factors", [("b", [1.0, 1.0]), ("a", [0.0, 0.0])]
    )
    expected = [row for n in range(400) for row in [(n, 1, "b", 3.0), (n, 2, "a", 0.0)]]
    actual = FactorModel(customers, products).recommend_approximately()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_approximate_jobs_meet_recall_thresholds(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    customers, customer_factors = zip(
        *collect_sorted_rows(read_table(spark, data_dir, "customer_factors"))
    )
    products, product_factors = zip(
        *collect_sorted_rows(read_table(spark, data_dir, "product_factors"))
    )
    customer_factors = np.array(customer_factors)
    product_factors = np.array(product_factors)

    def map_ids_to_indices(matches, items: tuple) -> list[tuple]:
        rows = collect_sorted_rows(matches)
        return [
            (customers.index(q), rank, items.index(i), score)
            for q, rank, i, score in rows
        ]

    recs = recommending.approx_top_recommendations(spark, data_dir)
    assert (
        validate_and_compute_recall(
            map_ids_to_indices(recs, products),
            customer_factors @ product_factors.T,
            range(len(customer_factors)),
        )
        >= 0.9
    )
    nonzero_indices = np.flatnonzero(customer_factors.any(axis=1))
    similar_customers = recommending.approx_similar_customers(spark, data_dir)
    assert (
        validate_and_compute_recall(
            map_ids_to_indices(similar_customers, customers),
            cosine_similarities(customer_factors),
            nonzero_indices,
        )
        >= 0.8
    )


@pytest.mark.parametrize("given", [[], [[0, 0]], [[1, 2]], [[1, 2], [2, 1], [0, 0]]])
def test_empty_and_small_models_return_complete_results(spark, given):
    customers = make_dataframe(spark, "customer_factors", enumerate(given))
    products = make_dataframe(spark, "product_factors", [("a", [1, 0]), ("b", [0, 1])])
    assert FactorModel(
        customers, products
    ).recommend_approximately().count() == 2 * len(given)
    assert lookalike_customers(customers).count() == (2 if len(given) == 3 else 0)


def test_scored_pairs_scale_subquadratically_with_customer_count(spark, monkeypatch):
    def spy_score_cells(queries, items, *args):
        sizes = [dict(df.groupBy("cell").count().collect()) for df in (queries, items)]
        pair_counts.append(
            sum(count * sizes[1][cell] for cell, count in sizes[0].items())
        )
        return score_cells(queries, items, *args)

    pair_counts = []
    score_cells = vector_search._best_within_cells
    rng = np.random.default_rng(0)
    monkeypatch.setattr(vector_search, "_best_within_cells", spy_score_cells)
    # Generate twelve customer clusters, each spanned by its own four basis vectors.
    cluster_bases = rng.random((12, 4, 20)) ** 3
    for count in (8_000, 32_000):
        customer_bases = cluster_bases[rng.integers(12, size=count)]
        matrix = np.einsum("ni,nid->nd", rng.random((count, 4)), customer_bases)
        lookalike_customers(
            make_vector_df(spark, "customer", matrix).toDF("customer_id", "features")
        )
    assert pair_counts[1] < 8.5 * pair_counts[0]
