"""Tests for recommender training, based on invariants that any valid model must satisfy."""

import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS

from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows, run_sql
from tillworks.operators import ratings as rating_operators
from tillworks.operators import training
from tillworks.operators.als_settings import AlsSettings
from tillworks.plans import modelling, streams
from tillworks.plans.steps import read_clean_lines
from tillworks.schemas import RECOMMENDATION
from tillworks.sources.models import ModelStore
from tillworks.sources.tables import BatchTable

RATING_KEYS = ["customer_id", "stock_code"]


def reference_ratings(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, "purchase_ratings").to_pandas()[[*RATING_KEYS, "rating"]]


def rmse(rows: pd.DataFrame) -> float:
    return math.sqrt(((rows.rating - rows.prediction) ** 2).mean())


def test_ratings_count_distinct_quantities_unless_count_lines_is_set(spark):
    lines = [(1, "a", 6), (1, "a", 6), (1, "a", 12), (1, "A", 6)]
    cleaned = make_dataframe(
        spark, "customer_id bigint, stock_code string, quantity int", lines
    )
    assert collect_sorted_rows(rating_operators.compute_ratings(cleaned)) == [
        (1, "A", 1),
        (1, "a", 2),
    ]
    line_count_ratings = rating_operators.compute_ratings(cleaned, count_lines=True)
    assert collect_sorted_rows(line_count_ratings) == [(1, "A", 1), (1, "a", 3)]


def test_split_keeps_ratio_per_group_and_is_independent_of_partitioning(
    spark, medium_shop
):
    split = modelling.train_test_split(spark, medium_shop)
    rows = split.toPandas().assign(everything=0)
    assert len(rows) == len(reference_ratings(medium_shop))
    for column in ("everything", "customer_id", "stock_code", "rating"):
        groups = (rows.side == "train").groupby(rows[column]).agg(["sum", "size"])
        groups = groups.query("size >= 100")
        assert (
            (groups["sum"] - 0.8 * groups["size"]).abs() <= 2.5 * groups["size"] ** 0.5
        ).all()
    repartitioned = read_clean_lines(spark, medium_shop).repartition(13)
    assert_same_rows(
        rating_operators.with_train_test_split(
            rating_operators.compute_ratings(repartitioned)
        ),
        split,
    )


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_stored_lists_are_complete_and_correlate_with_ratings(
    spark, request, tmp_path, caplog, shop
):
    data_dir = request.getfixturevalue(shop)
    with caplog.at_level(logging.INFO, "tillworks"):
        result = modelling.train_and_store_recommendations(
            spark, data_dir, str(tmp_path)
        )
    assert "held-out RMSE" in caplog.text
    stored = BatchTable(spark, str(tmp_path), RECOMMENDATION).read()
    assert_same_rows(stored.drop("stored_at"), result.drop("position"))
    assert stored.select("stored_at").distinct().count() == 1

    recs = result.toPandas().sort_values(["customer_id", "position"])
    ratings = reference_ratings(data_dir)
    counts = ratings.groupby("customer_id").size()
    assert (
        set(counts[counts >= 20].index) - {0}
        <= set(recs.customer_id)
        <= set(counts.index) - {0}
    )
    assert set(recs.stock_code) <= set(ratings.stock_code) - {""}
    assert not recs.duplicated(RATING_KEYS).any() and (recs.predicted_rating >= 0).all()
    assert recs.groupby("customer_id").size().between(9, 10).all()
    assert recs.groupby("customer_id").predicted_rating.is_monotonic_decreasing.all()
    rated = recs.merge(ratings)
    assert rated.rating.corr(rated.predicted_rating) > 0.3
    assert rated.rating.mean() > ratings.rating.mean()


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_holdout_predictions_are_null_only_for_cold_starts(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    rows = modelling.als_holdout_evaluation(spark, data_dir).toPandas()
    assert len(rows) == len(rows.merge(reference_ratings(data_dir), how="outer"))
    train = rows[rows.side == "train"]
    test = rows[rows.side == "test"].dropna()
    seen_in_train = rows.customer_id.isin(train.customer_id) & rows.stock_code.isin(
        train.stock_code
    )
    assert (rows.prediction.notna() == seen_in_train).all()
    assert rmse(train) < train.rating.std()
    assert rows.test_rmse.unique() == pytest.approx([rmse(test)])
    assert len(test) < 1000 or rmse(test) < rmse(test.assign(prediction=0))


def test_saved_factors_reload_and_fit_ratings(spark, odd_shop, tmp_path):
    factors = modelling.als_factors(spark, odd_shop, str(tmp_path)).toPandas()
    ratings = reference_ratings(odd_shop)
    for kind, key in zip(("customer", "product"), RATING_KEYS):
        counts = factors[factors.kind == kind].set_index("entity_id").ratings
        assert counts.to_dict() == ratings[key].astype(str).value_counts().to_dict()
    assert (
        np.stack(factors.features).shape[1] == 20
        and np.stack(factors.features).min() >= 0
    )
    model = ModelStore(spark, str(tmp_path)).load()
    result = model.evaluate(modelling.purchase_ratings(spark, odd_shop)).first()
    assert result.scored == len(ratings) and result.rmse < ratings.rating.std() / 2


def test_grid_search_uses_one_split_and_flags_lowest_test_rmse(spark, small_shop):
    rows = (
        modelling.als_parameter_search(spark, small_shop)
        .toPandas()
        .sort_values("setting")
    )
    assert list(rows.model_rank) == [10] * 3 + [20] * 3
    assert list(rows.regularisation) == [0.01, 0.1, 1.0] * 2
    assert len(rows[["ratings", "train_ratings", "scored"]].drop_duplicates()) == 1
    assert rows.groupby("model_rank").train_rmse.is_monotonic_increasing.all()
    assert list(rows.best) == list(rows.index == rows.test_rmse.idxmin())


def test_rmse_is_independent_of_product_block_count(spark, small_shop, monkeypatch):
    def spy_als(**params):
        block_counts.append((params["numUserBlocks"], params["numItemBlocks"]))
        return ALS(**params)

    block_counts = []
    monkeypatch.setattr(training, "ALS", spy_als)
    monkeypatch.setattr(training, "task_count", lambda *_: 8)
    ratings = rating_operators.compute_ratings(read_clean_lines(spark, small_shop))
    grid = [AlsSettings(iterations=3), AlsSettings(iterations=3, blocks=8)]
    few_blocks_result, many_blocks_result = training.grid_search(
        ratings, grid, parallel_fits=1
    ).collect()
    assert block_counts == [(8, 3), (8, 8)]
    assert few_blocks_result.train_rmse == pytest.approx(many_blocks_result.train_rmse)
    assert few_blocks_result.test_rmse == pytest.approx(many_blocks_result.test_rmse)


def test_product_block_count_grows_only_to_respect_size_limit():
    assert training.product_blocks(1_000, customer_blocks=1) == 1
    assert training.product_blocks(50_000_000, customer_blocks=400) == 3
    assert training.product_blocks(3_000_000_000, customer_blocks=800) == 100


def test_backtest_has_no_leakage_and_beats_popularity_baseline(spark, medium_shop):
    recs = modelling.als_implicit_backtest(spark, medium_shop).toPandas()
    lines = run_sql(medium_shop, "clean_sales").to_pandas().dropna()
    is_train = lines.invoice_date < lines.invoice_date.max() - pd.Timedelta(days=90)
    train, test = (
        lines[mask][RATING_KEYS].drop_duplicates() for mask in (is_train, ~is_train)
    )
    assert recs.groupby("customer_id").size().to_dict() == dict.fromkeys(
        train.customer_id, 10
    )
    assert recs.stock_code.isin(train.stock_code).all()
    joined = recs.merge(test, how="left", indicator=True)
    assert (joined.hit == (joined["_merge"] == "both")).all()
    popular = train.stock_code.value_counts().index[:10]
    baseline_hits = test.customer_id.isin(train.customer_id) & test.stock_code.isin(
        popular
    )
    assert recs.hit.sum() > baseline_hits.sum()


@pytest.mark.parametrize(
    "job",
    [
        modelling.train_and_store_recommendations,
        modelling.als_factors,
        modelling.als_holdout_evaluation,
        modelling.als_implicit_backtest,
        modelling.fold_in_new_customers,
        streams.stream_recommender_refresh,
    ],
)
def test_jobs_return_no_rows_without_ratings(spark, empty_shop, job):
    assert collect_sorted_rows(job(spark, empty_shop)) == []
