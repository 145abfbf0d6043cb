"""Fold-in and warm starts from existing product factors, which MLlib's ALS does not support."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_amounts, sum_counts
from tillworks.operators.als_settings import DEFAULT_ALS_SETTINGS, AlsSettings
from tillworks.operators.factor_model import FactorModel
from tillworks.operators.rating_blocks import (
    CUSTOMER,
    PRODUCT,
    RATINGS_PER_BLOCK,
    RatingBlocks,
)
from tillworks.schemas import BIGINT, DOUBLE, INT, VECTOR, build_schema
from tillworks.workspace import Materializer, materialize_with_metrics, scratch_scope

FIT_HISTORY = build_schema(iteration=INT, ratings=BIGINT, rmse=DOUBLE, objective=DOUBLE)


def fold_in(
    ratings: DataFrame,
    model: FactorModel,
    settings: AlsSettings = DEFAULT_ALS_SETTINGS,
    block_size: int = RATINGS_PER_BLOCK,
) -> DataFrame:
    """Return the optimal non-negative factors and ``loss`` for each customer not in the model."""
    _require_explicit(settings)
    new_customer_ratings = ratings.join(model.customers, CUSTOMER, "left_anti")
    usable_ratings = new_customer_ratings.join(model.products, PRODUCT, "left_semi")
    loss = (F.col("squared_error") + F.col("own_penalty")).alias("loss")
    with scratch_scope(ratings.sparkSession) as materialize_result:
        blocks = RatingBlocks(usable_ratings, settings, block_size)
        factors = blocks.solve_customers(
            blocks.rated_products().join(model.products, PRODUCT)
        )
        return materialize_result(
            factors.select(CUSTOMER, "ratings", loss, F.col("features").cast(VECTOR))
        )


def warm_start(
    ratings: DataFrame,
    product_factors: DataFrame,
    settings: AlsSettings = DEFAULT_ALS_SETTINGS,
    block_size: int = RATINGS_PER_BLOCK,
) -> tuple[FactorModel, DataFrame]:
    """Retrain from the given product factors and return the model and per-iteration metrics.

    Ratings of products without initial factors are excluded.
    """
    _require_explicit(settings)
    usable_ratings = ratings.join(product_factors, PRODUCT, "left_semi")
    with (
        scratch_scope(ratings.sparkSession) as materialize_result,
        RatingBlocks(usable_ratings, settings, block_size).cached() as blocks,
    ):
        return _run_als_iterations(
            blocks,
            blocks.rated_products().join(product_factors, PRODUCT),
            materialize_result,
        )


def _run_als_iterations(
    blocks: RatingBlocks, product_factors: DataFrame, materialize_result: Materializer
) -> tuple[FactorModel, DataFrame]:
    """Run ALS, materializing each iteration's factors so executor loss costs at most one of them."""
    # Each rating belongs to exactly one product, so per-product losses sum to the full objective.
    losses = F.col("squared_error") + F.col("own_penalty") + F.col("partner_penalty")
    metric_exprs = {
        "ratings": sum_counts(F.col("ratings")),
        "rmse": F.sqrt(F.sum("squared_error") / F.sum("ratings")),
        "objective": sum_amounts(losses),
    }
    history = []
    for iteration in range(1, blocks.settings.iterations + 1):
        previous_factors = product_factors
        product_factors, metrics = materialize_with_metrics(
            blocks.iterate(product_factors), **metric_exprs
        )
        history.append({"iteration": iteration, **metrics.asDict()})
    features = F.col("features").cast(VECTOR)
    customer_factors = materialize_result(
        blocks.solve_customers(previous_factors).select(CUSTOMER, features)
    )
    model = FactorModel(
        customer_factors, materialize_result(product_factors.select(PRODUCT, features))
    )
    return model, product_factors.sparkSession.createDataFrame(
        pa.Table.from_pylist(history), FIT_HISTORY
    )


def _require_explicit(settings: AlsSettings) -> None:
    if settings.implicit:
        raise ValueError("only a model of explicit ratings can be refitted")
