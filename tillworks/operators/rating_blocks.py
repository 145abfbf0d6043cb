"""Least squares steps on ratings that are partitioned into blocks by customer.

Ratings are partitioned once. In each step, a block receives the factor vectors it needs and returns
fixed-size partial sums (see ``kernels.least_squares``). Even a product rated by a third of all
customers costs one row per block, so a hot product or customer key never overloads a single task.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import hash_bucket
from tillworks.kernels import least_squares
from tillworks.operators.als_settings import AlsSettings
from tillworks.parallelism import num_shuffle_partitions, task_count
from tillworks.workspace import materialize_and_count

CUSTOMER, PRODUCT = "customer_id", "stock_code"

RATINGS_PER_BLOCK = 1_000_000
MIN_RATINGS_PER_BLOCK = 40_000

_KEY_FIELDS = {CUSTOMER: "customer_id bigint", PRODUCT: "stock_code string"}
_MOMENT_FIELDS = "block int, ratings bigint, moments binary"
_SOLVED_FIELDS = (
    "blocks array<int>, ratings bigint, features array<double>, "
    "squared_error double, own_penalty double, partner_penalty double"
)


class RatingBlocks:
    """Solves for customer or product factors while holding the other side fixed.

    Input and output factors are rows with a key, ``features`` and the ``blocks`` that contain the
    key's ratings. Output rows also include their ``ratings`` count and their objective terms.
    """

    def __init__(
        self,
        ratings: DataFrame,
        settings: AlsSettings,
        block_size: int = RATINGS_PER_BLOCK,
    ) -> None:
        spark = ratings.sparkSession
        ratings, num_ratings = materialize_and_count(ratings)
        num_blocks = settings.blocks or task_count(
            spark, num_ratings, MIN_RATINGS_PER_BLOCK, block_size
        )
        self.settings = settings
        self._tasks = min(num_blocks, num_shuffle_partitions(spark))
        # To limit skew, customers that would fill more than half a block are salted by product.
        skewed_customers, self._large_customers = materialize_and_count(
            ratings.groupBy(CUSTOMER)
            .agg(F.ceil(2 * F.count("*") / block_size).alias("parts"))
            .filter(F.col("parts") > 1)
        )
        block_id = hash_bucket(
            num_blocks, CUSTOMER, hash_bucket(F.col("parts"), PRODUCT)
        )
        with_block = ratings.join(skewed_customers, CUSTOMER, "left").withColumn(
            "block", block_id
        )
        self._ratings = self._by_block(with_block)

    @contextmanager
    def cached(self) -> Iterator["RatingBlocks"]:
        """Cache the blocks across steps. Lost blocks are recomputed from materialized tables."""
        self._ratings.persist()
        try:
            yield self
        finally:
            self._ratings.unpersist()

    def rated_products(self) -> DataFrame:
        """Return each rated product with its ``blocks``, ready to be joined to ``features``."""
        pairs = self._ratings.select("block", PRODUCT).distinct()
        return pairs.groupBy(PRODUCT).agg(F.collect_list("block").alias("blocks"))

    def solve_customers(self, product_factors: DataFrame) -> DataFrame:
        """Solve for the customer factors with the product factors held fixed."""
        return self._solve(
            self._moments(self._ratings, CUSTOMER, product_factors), CUSTOMER
        )

    def iterate(self, product_factors: DataFrame) -> DataFrame:
        """Run one ALS iteration: solve for customers, then return the updated product factors."""
        # Customers contained in one block are solved within the task, which avoids a shuffle.
        solver = least_squares.make_fused_solver(
            CUSTOMER, PRODUCT, self.settings.regularisation
        )
        is_salted = F.col("parts").isNotNull()
        moments = self._per_block(
            solver, self._ratings.filter(~is_salted), product_factors, PRODUCT
        )
        if self._large_customers:
            salted = self._ratings.filter(is_salted)
            customer_factors = self._solve(
                self._moments(salted, CUSTOMER, product_factors), CUSTOMER
            )
            moments = moments.unionByName(
                self._moments(salted, PRODUCT, customer_factors)
            )
        return self._solve(moments, PRODUCT)

    def _moments(
        self, ratings: DataFrame, target_key: str, fixed_factors: DataFrame
    ) -> DataFrame:
        fixed_key = PRODUCT if target_key == CUSTOMER else CUSTOMER
        build_moments = least_squares.make_moment_builder(target_key, fixed_key)
        return self._per_block(build_moments, ratings, fixed_factors, target_key)

    def _per_block(
        self,
        func: least_squares.BlockFunction,
        ratings: DataFrame,
        factors: DataFrame,
        target_key: str,
    ) -> DataFrame:
        key = PRODUCT if PRODUCT in factors.columns else CUSTOMER
        block_factors = self._by_block(
            factors.select(key, "features", F.explode("blocks").alias("block"))
        )
        # Both sides may derive from the ratings; re-alias their columns to avoid ambiguity.
        left, right = (
            df.toDF(*df.columns) for df in (ratings.drop("parts"), block_factors)
        )
        cogrouped = left.groupBy("block").cogroup(right.groupBy("block"))
        return cogrouped.applyInArrow(
            func, f"{_KEY_FIELDS[target_key]}, {_MOMENT_FIELDS}"
        )

    def _solve(self, moments: DataFrame, target_key: str) -> DataFrame:
        solver = least_squares.make_solver(target_key, self.settings.regularisation)
        return (
            moments.repartition(self._tasks, target_key)
            .sortWithinPartitions(target_key)
            .mapInArrow(solver, f"{_KEY_FIELDS[target_key]}, {_SOLVED_FIELDS}")
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._tasks, "block").sortWithinPartitions("block")
