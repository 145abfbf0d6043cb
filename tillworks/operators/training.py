"""ALS recommender training and evaluation on held-out ratings and purchases."""

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import MICROS_PER_DAY
from tillworks.operators.als_settings import (
    IMPLICIT_ALS_SETTINGS,
    SEARCH_GRID,
    DEFAULT_ALS_SETTINGS,
    AlsSettings,
)
from tillworks.operators.factor_model import FactorModel, rmse
from tillworks.operators.ranking import LIST_LENGTH
from tillworks.operators.ratings import (
    RatingMatrix,
    is_training,
    compute_ratings,
    with_train_test_split,
)
from tillworks.parallelism import run_concurrently, num_shuffle_partitions, task_count
from tillworks.schemas import (
    BIGINT,
    BOOLEAN,
    CUSTOMER_FACTORS,
    DOUBLE,
    INT,
    PRODUCT_FACTORS,
    build_schema,
)
from tillworks.sources.tables import empty_table
from tillworks.workspace import (
    Materializer,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

MIN_RATINGS_PER_BLOCK = 40_000
MAX_RATINGS_PER_BLOCK = 5_000_000
MIN_PRODUCT_BLOCKS = 3
MAX_RATINGS_PER_PRODUCT_BLOCK = 30_000_000
CHECKPOINT_INTERVAL = 6
BACKTEST_DAYS = 90

SEARCH_RESULT = build_schema(
    setting=INT,
    model_rank=INT,
    regularisation=DOUBLE,
    ratings=BIGINT,
    train_ratings=BIGINT,
    scored=BIGINT,
    train_rmse=DOUBLE,
    test_rmse=DOUBLE,
    best=BOOLEAN,
)


def product_blocks(ratings: int, customer_blocks: int) -> int:
    """Choose a small number of ALS item blocks, adding more only to fit each in task memory.

    Every iteration sends a customer's factors to each block containing one of their products, and
    this replication dominates shuffle volume. Solving for the many customers dominates compute,
    so the number of user blocks is set separately.
    """
    required_blocks = math.ceil(ratings / MAX_RATINGS_PER_PRODUCT_BLOCK)
    return min(customer_blocks, max(MIN_PRODUCT_BLOCKS, required_blocks))


class AlsTrainer:
    """Indexes ``(customer_id, stock_code, rating)`` rows once for reuse across MLlib ALS fits.

    The ratings are scanned several times, so pass a materialized table or a filtered view of one.
    """

    def __init__(self, ratings: DataFrame) -> None:
        self.spark = ratings.sparkSession
        self.size, self._matrix = run_concurrently(
            self.spark, ratings.count, lambda: RatingMatrix.of(ratings)
        )
        self._indexed = materialize(
            self._matrix.indexed.select("user_idx", "item_idx", "rating")
        )

    def fit(
        self,
        settings: AlsSettings = DEFAULT_ALS_SETTINGS,
        materialize_result: Materializer = materialize,
    ) -> FactorModel:
        """Fit on all ratings and materialize the factors. Empty input gives an empty model."""
        if self.size == 0:
            return FactorModel(
                empty_table(self.spark, CUSTOMER_FACTORS),
                empty_table(self.spark, PRODUCT_FACTORS),
            )
        num_user_blocks = settings.blocks or task_count(
            self.spark, self.size, MIN_RATINGS_PER_BLOCK, MAX_RATINGS_PER_BLOCK
        )
        model = ALS(
            userCol="user_idx",
            itemCol="item_idx",
            rank=settings.rank,
            maxIter=settings.iterations,
            regParam=settings.regularisation,
            implicitPrefs=settings.implicit,
            alpha=settings.confidence,
            seed=settings.seed,
            nonnegative=True,
            numUserBlocks=num_user_blocks,
            numItemBlocks=settings.blocks or product_blocks(self.size, num_user_blocks),
            checkpointInterval=CHECKPOINT_INTERVAL,
        ).fit(self._indexed)

        def restore_ids(factors: DataFrame, id_mapping: DataFrame) -> DataFrame:
            id_col, index_col = id_mapping.columns
            factors_with_ids = id_mapping.join(
                factors.toDF(index_col, "features"), index_col
            )
            return materialize_result(factors_with_ids.select(id_col, "features"))

        restore_customer_ids = partial(
            restore_ids, model.userFactors, self._matrix.customers
        )
        restore_product_ids = partial(
            restore_ids, model.itemFactors, self._matrix.products
        )
        return FactorModel(
            *run_concurrently(self.spark, restore_customer_ids, restore_product_ids)
        )


def train(
    ratings: DataFrame, settings: AlsSettings = DEFAULT_ALS_SETTINGS
) -> FactorModel:
    """Fit a single ALS model, retaining only its two factor tables in scratch space."""
    with scratch_scope(ratings.sparkSession) as materialize_result:
        return AlsTrainer(ratings).fit(settings, materialize_result)


def holdout_predictions(
    ratings: DataFrame, settings: AlsSettings = DEFAULT_ALS_SETTINGS
) -> DataFrame:
    """Fit on the training split, predict both splits, and add ``test_rmse`` to every row."""
    with scratch_scope(ratings.sparkSession) as materialize_result:
        ratings = materialize(ratings)
        predictions = materialize_result(
            train(ratings.filter(is_training()), settings).predict(
                with_train_test_split(ratings)
            )
        )
    test_rmse = predictions.agg(rmse(F.col("side") == "test")).first()[0]
    return predictions.withColumn("test_rmse", F.lit(test_rmse).cast(DOUBLE))


def grid_search(
    ratings: DataFrame,
    grid: Sequence[AlsSettings] = SEARCH_GRID,
    parallel_fits: int = 3,
) -> DataFrame:
    """Evaluate each configuration on the same split and flag the one with the lowest test RMSE."""
    metrics = (
        F.count("*").alias("ratings"),
        F.count_if(is_training()).alias("train_ratings"),
        F.count(F.when(~is_training(), F.col("prediction"))).alias("scored"),
        rmse(is_training()).alias("train_rmse"),
        rmse(~is_training()).alias("test_rmse"),
    )

    def evaluate(trial_number: int, settings: AlsSettings) -> dict:
        return {
            "setting": trial_number,
            "model_rank": settings.rank,
            "regularisation": settings.regularisation,
            **trainer.fit(settings).predict(partitioned).agg(*metrics).first().asDict(),
        }

    trials = (partial(evaluate, *trial_args) for trial_args in enumerate(grid, 1))
    with scratch_scope(ratings.sparkSession):
        ratings = materialize(ratings)
        trainer = AlsTrainer(ratings.filter(is_training()))
        # Partition and sort once, so each join with customer factors shuffles only the factors.
        partitioned = ratings.repartition(
            num_shuffle_partitions(trainer.spark), "customer_id"
        )
        partitioned = partitioned.sortWithinPartitions("customer_id").persist()
        try:
            results = run_concurrently(trainer.spark, *trials, at_once=parallel_fits)
        finally:
            partitioned.unpersist()
    scored_results = (result for result in results if result["test_rmse"] is not None)
    best = min(scored_results, key=lambda result: result["test_rmse"], default=None)
    results_table = pa.Table.from_pylist(
        [result | {"best": result is best} for result in results]
    )
    return trainer.spark.createDataFrame(results_table, SEARCH_RESULT)


def backtest(
    cleaned: DataFrame,
    settings: AlsSettings = IMPLICIT_ALS_SETTINGS,
    days: int = BACKTEST_DAYS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Train with the last ``days`` held out and flag recommendations purchased in that period."""
    with scratch_scope(cleaned.sparkSession) as materialize_result:
        purchases, metrics = materialize_with_metrics(
            cleaned.withColumn("micros", F.unix_micros("invoice_date"))
            .groupBy("customer_id", "stock_code", "quantity")
            .agg(
                F.min("micros").alias("first_time"), F.max("micros").alias("last_time")
            ),
            latest=F.max("last_time"),
        )
        cutoff = F.lit(metrics.latest).cast(BIGINT) - days * MICROS_PER_DAY
        train_ratings = compute_ratings(
            purchases.filter(F.col("first_time") < cutoff), count_lines=True
        )
        holdout = purchases.filter(F.col("last_time") >= cutoff)
        hits = holdout.select(
            "customer_id", "stock_code", F.lit(True).alias("hit")
        ).distinct()
        return materialize_result(
            train(materialize(train_ratings), settings)
            .recommend(k)
            .join(hits, ["customer_id", "stock_code"], "left")
            .select(
                "customer_id",
                "position",
                "stock_code",
                F.col("predicted_rating").alias("score"),
                F.col("hit").isNotNull().alias("hit"),
            )
        )
