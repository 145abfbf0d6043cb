"""A trained recommender: latent factor vectors for customers and products, keyed by original id."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import dot_product
from tillworks.operators import vector_search
from tillworks.operators.ranking import LIST_LENGTH, top_k
from tillworks.operators.vector_search import DEFAULT_TILING, Tiling
from tillworks.workspace import materialize

# Target recall for the approximate nearest neighbour searches.
RECOMMENDATION_RECALL = 0.98
LOOKALIKE_RECALL = 0.95

_LIST_COLUMNS = ("customer_id", "position", "stock_code", "predicted_rating")


def rmse(condition: Column | None = None) -> Column:
    """Return an RMSE aggregate over the matching rows with a prediction; null if there are none."""
    squared_error = (F.col("rating") - F.col("prediction")) ** 2
    return F.sqrt(
        F.avg(squared_error if condition is None else F.when(condition, squared_error))
    )


@dataclass(frozen=True)
class FactorModel:
    """Factors ``(customer_id, features)`` and ``(stock_code, features)``, scored by dot product."""

    customers: DataFrame
    products: DataFrame

    @cached_property
    def rank(self) -> int:
        """The number of latent factors, or 1 for an empty model."""
        first_row = self.products.select(F.size("features")).first()
        return first_row[0] if first_row else 1

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's ``prediction``, which is null if its customer or product is unknown."""
        return self._with_vectors(pairs).select(*pairs.columns, "prediction")

    def evaluate(self, ratings: DataFrame) -> DataFrame:
        """Return one row with counts of scored and cold-start ratings, and the RMSE of those scored."""
        known_customer = F.col("customer_vector").isNotNull()
        return self._with_vectors(ratings).agg(
            F.count("*").alias("ratings"),
            F.count_if(~known_customer).alias("unknown_customer"),
            F.count_if(known_customer & F.col("product_vector").isNull()).alias(
                "unknown_product"
            ),
            F.count("prediction").alias("scored"),
            rmse().alias("rmse"),
        )

    def for_customers(self, df: DataFrame) -> "FactorModel":
        """Return the model restricted to the customers in ``df``."""
        customer_ids = df.select("customer_id").distinct()
        customers = self.customers.join(customer_ids, "customer_id", "left_semi")
        return FactorModel(materialize(customers), self.products)

    def recommend(
        self, k: int = LIST_LENGTH, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return each customer's top-k products, omitting excluded ``(customer_id, stock_code)`` pairs."""
        if exclude is not None:
            exclude = exclude.select("customer_id", "stock_code").toDF(
                "query_id", "item_id"
            )
        queries = _as_queries(self.customers)
        items = _as_items(self.products)
        return vector_search.exact_search(queries, items, k, exclude=exclude).toDF(
            *_LIST_COLUMNS
        )

    def recommend_approximately(
        self,
        k: int = LIST_LENGTH,
        recall: float = RECOMMENDATION_RECALL,
        tiling: Tiling = DEFAULT_TILING,
    ) -> DataFrame:
        """Approximate ``recommend`` by scoring each customer against only a candidate set."""
        queries = _as_queries(self.customers)
        items = _as_items(self.products)
        matches = vector_search.approximate_search(
            queries, items, k, recall, tiling=tiling
        )
        return matches.toDF(*_LIST_COLUMNS)

    def _with_vectors(self, pairs: DataFrame) -> DataFrame:
        prediction = dot_product("customer_vector", "product_vector", self.rank)
        return (
            pairs.join(
                self.customers.toDF("customer_id", "customer_vector"),
                "customer_id",
                "left",
            )
            .join(
                self.products.toDF("stock_code", "product_vector"), "stock_code", "left"
            )
            .withColumn("prediction", prediction)
        )


def nearest_products(products: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Find each product's nearest neighbours by cosine similarity, excluding zero vectors."""
    nonzero = products.filter(vector_search.is_nonzero("features"))
    neighbours = vector_search.exact_search(
        _as_queries(nonzero), _as_items(nonzero), k, cosine=True, skip_self=True
    )
    return neighbours.toDF("stock_code", "position", "similar_code", "similarity")


def lookalike_customers(
    customers: DataFrame,
    k: int = LIST_LENGTH,
    recall: float = LOOKALIKE_RECALL,
    tiling: Tiling = DEFAULT_TILING,
) -> DataFrame:
    """Find each customer's approximate nearest neighbours by cosine, excluding zero vectors."""
    nonzero = customers.filter(vector_search.is_nonzero("features"))
    # Ties are broken by smallest id, so only the first k + 1 of any identical vectors can be chosen.
    hashed = _as_items(nonzero).withColumn("hash", F.xxhash64("vector"))
    candidates = materialize(
        top_k(hashed, k + 1, ["item_id"], ["hash"]).select("item_id", "vector")
    )
    neighbours = vector_search.approximate_search(
        _as_queries(nonzero),
        candidates,
        k,
        recall,
        cosine=True,
        skip_self=True,
        tiling=tiling,
    )
    return neighbours.toDF(
        "customer_id", "position", "similar_customer_id", "similarity"
    )


def _as_queries(vectors: DataFrame) -> DataFrame:
    return vectors.toDF("query_id", "vector")


def _as_items(vectors: DataFrame) -> DataFrame:
    return vectors.toDF("item_id", "vector")
