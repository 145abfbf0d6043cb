"""Jobs that build ratings and train and evaluate the recommender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import ratings, refitting, training
from tillworks.operators.als_settings import DEFAULT_ALS_SETTINGS, AlsSettings
from tillworks.operators.ranking import LIST_LENGTH
from tillworks.plans import steps
from tillworks.schemas import RECOMMENDATION
from tillworks.sources.inputs import read_table
from tillworks.sources.models import ModelStore, union_entities, read_saved_model
from tillworks.sources.tables import BatchTable
from tillworks.workspace import materialize, new_scratch_path, scratch_scope


def purchase_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (customer, product, quantity) interactions used to compute ratings."""
    return ratings.interactions(steps.read_clean_lines(spark, data_dir))


def customer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a dense index in descending order of activity.

    Activity is the number of distinct (product, quantity) pairs purchased. Ties are broken by
    customer ID in lexicographic order.
    """
    return ratings.dense_index(_ratings(spark, data_dir), "customer_id", "user_idx")


def product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product a dense index in descending order of popularity.

    Popularity is the number of distinct (customer, quantity) pairs. Ties are broken by stock code.
    """
    return ratings.dense_index(_ratings(spark, data_dir), "stock_code", "item_idx")


def purchase_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse rating matrix with both dense indexes and original IDs.

    Returns one row per customer and product. The rating is the count of distinct quantities bought.
    """
    return ratings.RatingMatrix.of(materialize(_ratings(spark, data_dir))).indexed


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings 80/20 deterministically, regardless of row order or partitioning.

    Each customer-product pair stays in the same split as new ratings arrive, so error metrics are
    comparable across runs.
    """
    return ratings.with_train_test_split(_ratings(spark, data_dir))


def rating_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline errors for the global, per-customer and per-product mean predictors.

    Each rating is predicted with a leave-one-out mean. A model that does not beat these baselines
    is not worth serving.
    """
    return ratings.baseline_errors(_ratings(spark, data_dir))


def train_and_store_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = DEFAULT_ALS_SETTINGS,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Train on 80% of the ratings, report the holdout error and store top-N recommendations.

    Previously purchased products are included because customers reorder. The placeholder account
    is excluded.
    """
    store = BatchTable(
        spark, output_dir or new_scratch_path(spark, "recommendations"), RECOMMENDATION
    )
    with scratch_scope(spark) as retain:
        ratings_df = materialize(_ratings(spark, data_dir))
        recommendations = steps.train_and_recommend(
            ratings_df, settings, list_length, retain
        ).lists
    steps.store_lists(recommendations, store)
    return recommendations


def als_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = DEFAULT_ALS_SETTINGS,
) -> DataFrame:
    """Train ALS on all ratings, save the latent factors and return them with rating counts.

    Returns one row per customer and one per product, keyed by original ID. Use ``ModelStore`` to
    reload the saved model.
    """
    model_store = ModelStore(spark, output_dir or new_scratch_path(spark, "model"))
    with scratch_scope(spark) as retain:
        ratings_df = materialize(_ratings(spark, data_dir))
        count_expr = F.count("*").alias("ratings")
        factors = model_store.save(training.train(ratings_df, settings))
        counts = (
            ratings_df.groupBy(key).agg(count_expr)
            for key in ("customer_id", "stock_code")
        )
        return retain(union_entities(*counts).join(factors, ["kind", "entity_id"]))


def als_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the ratings and return all predictions with the holdout error.

    Cold-start pairs, whose customer or product is missing from the training set, have no prediction
    and are excluded from the error.
    """
    return training.holdout_predictions(_ratings(spark, data_dir))


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two ranks and three regularisation values on one split and flag the best.

    Returns one row per parameter combination with its training and holdout errors. A large gap
    between them indicates overfitting.
    """
    return training.grid_search(_ratings(spark, data_dir))


def als_implicit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train implicit-feedback ALS on earlier purchases and backtest it on the last 90 days.

    Each customer in the training period gets 10 recommendations, flagged as hits if the customer
    later bought them.
    """
    return training.backtest(steps.read_clean_lines(spark, data_dir))


def als_warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warm-start ALS from the saved product factors, save the new model and report convergence.

    Returns one row per iteration with the error and the regularised objective. The objective never
    increases.
    """
    initial_factors = read_table(spark, data_dir, "product_factors")
    model_store = ModelStore(spark, output_dir or new_scratch_path(spark, "model"))
    with scratch_scope(spark):
        model, history = refitting.warm_start(
            _ratings(spark, data_dir), initial_factors
        )
        model_store.save(model)
    return history


def fold_in_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latent factors for customers missing from the saved model, without retraining.

    Product factors stay fixed, so existing recommendations are unaffected. Each factor vector is
    returned with its loss.
    """
    return refitting.fold_in(
        _ratings(spark, data_dir), read_saved_model(spark, data_dir)
    )


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model's coverage and RMSE on the current ratings.

    Returns one row. Retrain if many customers or products are unknown, or if the error is rising.
    """
    return read_saved_model(spark, data_dir).evaluate(_ratings(spark, data_dir))


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.compute_ratings(steps.read_clean_lines(spark, data_dir))
