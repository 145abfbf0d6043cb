"""The customer-by-product rating matrix.

The source data has no ratings. A pair's rating is the number of distinct quantities in which the
customer bought the product, so duplicate lines and overlapping exports do not inflate it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import hash_uniform
from tillworks.functions.numbers import sum_counts
from tillworks.operators.joins import join_summary
from tillworks.operators.ranking import with_row_index
from tillworks.parallelism import run_concurrently
from tillworks.workspace import materialize

TRAIN_FRACTION = 0.8
SPLIT_SEED = 42


def interactions(cleaned_lines: DataFrame) -> DataFrame:
    """Return the distinct combinations of customer, product and quantity."""
    return cleaned_lines.select("customer_id", "stock_code", "quantity").distinct()


def compute_ratings(cleaned_lines: DataFrame, count_lines: bool = False) -> DataFrame:
    """Compute one ``rating`` per customer and product. With ``count_lines``, use the line count."""
    purchases = cleaned_lines if count_lines else interactions(cleaned_lines)
    return purchases.groupBy("customer_id", "stock_code").agg(
        F.count("*").alias("rating")
    )


def dense_index(ratings: DataFrame, key: str, index_col: str) -> DataFrame:
    """Index ``key`` values from 0 by descending interaction count, breaking ties in string order.

    The index stays distributed, so its size is limited only by the 32-bit integer range.
    """
    counts = ratings.groupBy(key).agg(F.sum("rating").alias("interactions"))
    indexed = with_row_index(
        counts, [F.desc("interactions"), F.col(key).cast("string")]
    )
    index = F.coalesce(
        F.col("row_index").try_cast("int"),
        F.raise_error(f"too many values of {key} to index"),
    )
    return indexed.select(key, "interactions", index.alias(index_col))


@dataclass(frozen=True)
class RatingMatrix:
    """Ratings, with lookup tables between customer and product ids and their dense indexes."""

    ratings: DataFrame
    customers: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> "RatingMatrix":
        """Index ``(customer_id, stock_code, rating)`` rows. The input should be cheap to reread."""
        customers, products = run_concurrently(
            ratings.sparkSession,
            lambda: dense_index(ratings, "customer_id", "user_idx"),
            lambda: dense_index(ratings, "stock_code", "item_idx"),
        )
        return cls(
            ratings, customers.drop("interactions"), products.drop("interactions")
        )

    @property
    def indexed(self) -> DataFrame:
        """The ratings with their ``user_idx`` and ``item_idx``."""
        return (
            self.ratings.join(self.products, "stock_code")
            .join(self.customers, "customer_id")
            .select("customer_id", "stock_code", "user_idx", "item_idx", "rating")
        )


def is_training(fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED) -> Column:
    """Return whether a customer-product pair is in the training set, using a deterministic hash."""
    return hash_uniform(seed, "customer_id", "stock_code") < fraction


def with_train_test_split(
    ratings: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``side`` column that assigns each pair to ``train`` or ``test``."""
    return ratings.withColumn(
        "side", F.when(is_training(fraction, seed), "train").otherwise("test")
    )


def baseline_errors(ratings: DataFrame) -> DataFrame:
    """Compute the leave-one-out RMSE and MAE of the mean-rating baselines.

    The baselines are the overall, per-customer and per-product means. Equal ratings in a group
    have equal errors, so the metrics are computed from counts of rating values.
    """
    ratings = materialize(ratings)
    overall = _leave_one_out_errors(ratings, "overall_mean")
    by_customer = _leave_one_out_errors(ratings, "customer_mean", "customer_id")
    by_product = _leave_one_out_errors(ratings, "product_mean", "stock_code")
    return overall.unionByName(by_customer).unionByName(by_product)


def _leave_one_out_errors(
    ratings: DataFrame, predictor: str, *group_cols: str
) -> DataFrame:
    rating = F.col("rating")
    num_pairs = F.col("pairs")
    rating_counts = ratings.groupBy(*group_cols, "rating").agg(
        F.count("*").alias("pairs")
    )
    totals = rating_counts.groupBy(*group_cols).agg(
        F.sum(num_pairs).alias("size"), F.sum(rating * num_pairs).alias("total")
    )
    error = rating - F.try_divide(F.col("total") - rating, F.col("size") - 1)
    num_scored = sum_counts(F.when(error.isNotNull(), num_pairs))
    return join_summary(rating_counts, totals, group_cols).agg(
        F.lit(predictor).alias("predictor"),
        num_scored.alias("scored"),
        (sum_counts(num_pairs) - num_scored).alias("dropped"),
        F.sqrt(F.try_divide(F.sum(num_pairs * error * error), num_scored)).alias(
            "rmse"
        ),
        F.try_divide(F.sum(num_pairs * F.abs(error)), num_scored).alias("mae"),
    )
