"""Compare fitted ALS factors with a reference solver that fits one vector at a time."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS

from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    list_scratch_tables,
)
from tillworks.kernels.least_squares import solve_non_negative
from tillworks.operators import refitting, training
from tillworks.operators.als_settings import AlsSettings
from tillworks.operators.ratings import compute_ratings
from tillworks.plans import modelling
from tillworks.plans.steps import read_clean_lines
from tillworks.session import session_settings
from tillworks.sources.models import ModelStore, read_saved_model

REGULARISATION = 0.01
TINY_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


def solve_reference_vector(
    fixed_factors: np.ndarray, ratings: np.ndarray
) -> np.ndarray:
    gram = fixed_factors.T @ fixed_factors + REGULARISATION * len(ratings) * np.eye(
        fixed_factors.shape[1]
    )
    return solve_active_set(gram, fixed_factors.T @ ratings)


def solve_active_set(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Run the Lawson-Hanson active set method (NNLS) on the regularised normal equations."""
    x = np.zeros(len(rhs))
    free = np.zeros(len(rhs), dtype=bool)
    while (neg_gradient := np.where(free, 0, rhs - gram @ x)).max() > 1e-11:
        free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(rhs))
            candidate[free] = np.linalg.solve(gram[np.ix_(free, free)], rhs[free])
            infeasible = free & (candidate <= 0)
            if not infeasible.any():
                break
            x += (x[infeasible] / (x[infeasible] - candidate[infeasible])).min() * (
                candidate - x
            )
            free &= x > 1e-14
        x = candidate
    return x


def refit(
    ratings: pd.DataFrame, target_col: str, fixed_col: str, fixed_factors: dict
) -> dict:
    return {
        key: solve_reference_vector(
            np.stack(group[fixed_col].map(fixed_factors)), group.rating.to_numpy(float)
        )
        for key, group in ratings.groupby(target_col)
    }


def load_known_ratings(spark, data_dir: str) -> tuple[pd.DataFrame, dict]:
    products = dict(collect_sorted_rows(read_saved_model(spark, data_dir).products))
    ratings = run_sql(data_dir, "purchase_ratings").to_pandas()
    return ratings[ratings.stock_code.isin(products)], products


def expected_history(spark, data_dir: str, iterations: int) -> list[tuple]:
    ratings, products = load_known_ratings(spark, data_dir)
    history = []
    for iteration in range(1, iterations + 1):
        customers = refit(ratings, "customer_id", "stock_code", products)
        products = refit(ratings, "stock_code", "customer_id", customers)
        customer_matrix = np.stack(ratings.customer_id.map(customers))
        product_matrix = np.stack(ratings.stock_code.map(products))
        squared_errors = (
            ratings.rating - (customer_matrix * product_matrix).sum(axis=1)
        ) ** 2
        objective = squared_errors.sum() + REGULARISATION * (
            (customer_matrix**2).sum() + (product_matrix**2).sum()
        )
        history.append(
            (iteration, len(ratings), squared_errors.mean() ** 0.5, objective)
        )
    return history


def test_solver_matches_brute_force_over_active_sets():
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(300, 4, 6))
    grams = factors.transpose(0, 2, 1) @ factors + 0.001 * np.eye(6)
    rhs = rng.normal(size=(300, 6)) * (rng.random((300, 6)) < 0.8)
    minima = np.zeros(300)
    for mask in map(np.array, itertools.product([False, True], repeat=6)):
        reduced = np.where(np.outer(mask, mask), grams, np.eye(6))
        x = np.linalg.solve(reduced, (rhs * mask)[..., None])[..., 0]
        minima = np.where(
            (x >= 0).all(axis=1), np.minimum(minima, -(x * rhs).sum(axis=1)), minima
        )
    solutions = solve_non_negative(grams, rhs)
    objectives = np.einsum("ni,nij,nj->n", solutions, grams, solutions) - 2 * (
        solutions * rhs
    ).sum(axis=1)
    assert solutions.min() >= 0 and np.allclose(objectives, minima)


def test_warm_start_matches_reference_als_and_saves_final_model(
    spark, small_shop, tmp_path
):
    expected = expected_history(spark, small_shop, 10)
    assert_same_rows(
        modelling.als_warm_start(spark, small_shop, str(tmp_path)), expected
    )
    saved_model = ModelStore(spark, str(tmp_path)).load()
    result = saved_model.evaluate(
        compute_ratings(read_clean_lines(spark, small_shop))
    ).first()
    assert (result.scored, result.rmse) == pytest.approx(expected[-1][1:3], rel=1e-4)


def test_warm_start_handles_customers_split_across_blocks(spark, odd_shop):
    ratings = compute_ratings(read_clean_lines(spark, odd_shop))
    products = read_saved_model(spark, odd_shop).products
    settings = AlsSettings(iterations=2)
    with session_settings(spark, TINY_ARROW_BATCH_CONF):
        _, history = refitting.warm_start(ratings, products, settings, block_size=12)
    assert_same_rows(history, expected_history(spark, odd_shop, 2))


def test_warm_start_without_ratings_reports_null_rmse(spark, empty_shop):
    ratings = compute_ratings(read_clean_lines(spark, empty_shop))
    products = read_saved_model(spark, empty_shop).products
    model, history = refitting.warm_start(ratings, products, AlsSettings(iterations=1))
    assert (
        collect_sorted_rows(history) == [(1, 0, None, 0.0)]
        and collect_sorted_rows(model.customers) == []
    )


@pytest.mark.parametrize(
    ("shop", "block_size"), [("medium_shop", 10**6), ("odd_shop", 4)]
)
def test_fold_in_minimises_loss(spark, request, shop, block_size):
    data_dir = request.getfixturevalue(shop)
    model = read_saved_model(spark, data_dir)
    ratings, products = load_known_ratings(spark, data_dir)
    ratings = ratings[
        ~ratings.customer_id.isin(dict(collect_sorted_rows(model.customers)))
    ]
    expected = refit(ratings, "customer_id", "stock_code", products)
    all_ratings = compute_ratings(read_clean_lines(spark, data_dir))
    actual = collect_sorted_rows(
        refitting.fold_in(all_ratings, model, block_size=block_size)
    )
    assert [row[0] for row in actual] == list(expected) != []
    for customer_id, count, loss, features in actual:
        customer_ratings = ratings[ratings.customer_id == customer_id]
        vector = expected[customer_id]
        residuals = (
            customer_ratings.rating
            - np.stack(customer_ratings.stock_code.map(products)) @ vector
        )
        assert count == len(customer_ratings) and np.allclose(
            features, vector, atol=1e-6
        )
        assert loss == pytest.approx(
            (residuals**2).sum() + REGULARISATION * count * (vector**2).sum()
        )


def assert_converged(ratings: pd.DataFrame, customers: dict, products: dict) -> None:
    """Assert the model beats the mean baseline and refitting customers cuts loss by under 1%."""

    def compute_losses(customer_vectors: dict) -> tuple[float, float]:
        customer_matrix = np.stack(ratings.customer_id.map(customer_vectors))
        product_matrix = np.stack(ratings.stock_code.map(products))
        assert min(customer_matrix.min(), product_matrix.min()) >= 0
        squared_errors = (
            ratings.rating - (customer_matrix * product_matrix).sum(axis=1)
        ) ** 2
        return squared_errors.mean(), squared_errors.sum() + REGULARISATION * (
            (customer_matrix**2).sum() + (product_matrix**2).sum()
        )

    mse, objective = compute_losses(customers)
    assert mse < ratings.rating.var(ddof=0)
    assert (
        compute_losses(refit(ratings, "customer_id", "stock_code", products))[1]
        > 0.99 * objective
    )


def test_saved_factors_have_converged(spark, small_shop):
    vectors = (
        modelling.als_factors(spark, small_shop)
        .toPandas()
        .set_index(["kind", "entity_id"])
    )
    customers, products = (
        vectors.features[kind].to_dict() for kind in ("customer", "product")
    )
    ratings = (
        run_sql(small_shop, "purchase_ratings").to_pandas().astype({"customer_id": str})
    )
    assert_converged(ratings, customers, products)


def test_training_converges_on_skewed_ratings_with_configured_block_count(
    spark, monkeypatch
):
    def als_spy(**parameters):
        block_counts.append((parameters["numUserBlocks"], parameters["numItemBlocks"]))
        return ALS(**parameters)

    block_counts, rng = [], np.random.default_rng(0)
    monkeypatch.setattr(training, "ALS", als_spy)
    pairs = [
        (n, code) for n in range(600) for code in ("hot", f"a{n % 41}", f"b{n % 53}")
    ]
    rows = [(*pair, int(rng.integers(1, 5))) for pair in pairs]
    ratings = make_dataframe(
        spark, "customer_id bigint, stock_code string, rating bigint", rows
    )
    model = training.train(ratings, AlsSettings(blocks=3))
    vectors = (
        dict(collect_sorted_rows(factors_df))
        for factors_df in (model.customers, model.products)
    )
    assert_converged(ratings.toPandas(), *vectors)
    assert block_counts == [(3, 3)]


@pytest.mark.parametrize(
    ("job", "tables"),
    [(modelling.train_and_store_recommendations, 1), (modelling.als_warm_start, 0)],
)
def test_training_cleans_up_intermediate_scratch_tables(
    spark, odd_shop, tmp_path, job, tables
):
    tables_before = list_scratch_tables(spark)
    assert job(spark, odd_shop, str(tmp_path)).count() > 0
    assert len(list_scratch_tables(spark) - tables_before) == tables
