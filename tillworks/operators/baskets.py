"""Market basket analysis: product co-occurrence by invoice or by customer."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.kernels import pair_counts
from tillworks.kernels.scoring import COSINE_DECIMALS
from tillworks.operators.cooccurrence import (
    DEFAULT_BLOCKING,
    Blocking,
    basket_counts,
    count_cooccurrences,
)
from tillworks.operators.ranking import LIST_LENGTH, top_k
from tillworks.parallelism import run_concurrently, task_count
from tillworks.workspace import materialize

MIN_SUPPORT = 0.002
NUM_NEIGHBOURS = 20

_VOTES_PER_TASK = (200_000, 5_000_000)


def companion_products(
    cleaned: DataFrame, k: int = LIST_LENGTH, blocking: Blocking = DEFAULT_BLOCKING
) -> DataFrame:
    """Return the ``k`` products most often invoiced with each product, with confidence and lift."""
    basket_items = _distinct_basket_items(cleaned, "invoice_no")
    selector = pair_counts.top_k_selector(k, cosine=False)
    pairs, num_baskets = run_concurrently(
        cleaned.sparkSession,
        lambda: count_cooccurrences(
            basket_items, basket_counts(basket_items), selector, blocking
        ),
        lambda: _count_baskets(basket_items),
    )
    confidence = F.col("together") / F.col("baskets")
    return top_k(
        pairs, k, [F.desc("together"), "other_code"], within=["stock_code"]
    ).select(
        "stock_code",
        "position",
        "other_code",
        "together",
        confidence.alias("confidence"),
        (confidence * num_baskets / F.col("other_baskets")).alias("lift"),
    )


def frequent_pairs(
    cleaned: DataFrame,
    min_support: float = MIN_SUPPORT,
    blocking: Blocking = DEFAULT_BLOCKING,
) -> DataFrame:
    """Return product pairs that co-occur in at least a ``min_support`` fraction of invoices.

    A pair is never more frequent than its rarer product (the Apriori property), so infrequent
    products are pruned before counting. The resulting counts are exact.
    """
    basket_items = _distinct_basket_items(cleaned, "invoice_no")
    num_baskets = _count_baskets(basket_items)
    min_count = max(1, math.ceil(round(min_support * num_baskets, 6)))
    frequent_items = basket_counts(basket_items).filter(F.col("baskets") >= min_count)
    return (
        count_cooccurrences(
            basket_items,
            frequent_items,
            pair_counts.min_count_selector(min_count),
            blocking,
        )
        .filter(F.col("stock_code") < F.col("other_code"))
        .select(
            F.col("stock_code").alias("code_a"),
            F.col("other_code").alias("code_b"),
            "together",
            F.lit(num_baskets).cast("bigint").alias("baskets"),
        )
    )


def neighbour_recommendations(
    cleaned: DataFrame,
    k: int = LIST_LENGTH,
    neighbours: int = NUM_NEIGHBOURS,
    blocking: Blocking = DEFAULT_BLOCKING,
) -> DataFrame:
    """Recommend products a customer has not bought, using item-based collaborative filtering.

    Products are compared by the cosine similarity of their buyer sets. Each purchased product adds
    that similarity to the scores of its nearest ``neighbours``.
    """
    purchases = _distinct_basket_items(cleaned, "customer_id")
    products = basket_counts(purchases)
    selector = pair_counts.top_k_selector(neighbours, cosine=True)
    pairs = count_cooccurrences(purchases, products, selector, blocking)
    norm_product = F.sqrt(F.col("baskets").cast("double") * F.col("other_baskets"))
    similarity = F.col("together") / norm_product
    nearest = top_k(
        pairs,
        neighbours,
        [_desc_with_tolerance(similarity), "other_code"],
        within=["stock_code"],
    )
    # Give each product a self-weight of -inf to exclude products the customer already bought
    # without an extra anti-join.
    weights = nearest.select(
        "stock_code", "other_code", similarity.alias("vote")
    ).union(products.select("stock_code", "stock_code", F.lit(-math.inf)))
    # Repartition by customer before the join fans out, to avoid shuffling the larger result.
    num_partitions = task_count(
        cleaned.sparkSession, purchases.count() * neighbours, *_VOTES_PER_TASK
    )
    scores = (
        purchases.repartition(num_partitions, "basket")
        .join(materialize(weights), "stock_code")
        .groupBy("basket", "other_code")
        .agg(F.sum("vote").alias("score"))
        .filter(F.col("score") > 0)
        .toDF("customer_id", "stock_code", "score")
    )
    ranked = top_k(
        scores,
        k,
        [_desc_with_tolerance(F.col("score")), "stock_code"],
        within=["customer_id"],
    )
    return ranked.select("customer_id", "position", "stock_code", "score")


def _distinct_basket_items(cleaned: DataFrame, basket_column: str) -> DataFrame:
    return materialize(
        cleaned.select(F.col(basket_column).alias("basket"), "stock_code").distinct()
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def _desc_with_tolerance(value: Column) -> Column:
    """Return a descending sort key, rounded so that floating-point noise does not break ties."""
    return F.rint(value * 10**COSINE_DECIMALS).desc()
