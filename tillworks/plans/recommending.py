"""Jobs that generate recommendations from the saved model or directly from purchase history."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import baskets, factor_model, lists
from tillworks.operators.ranking import LIST_LENGTH
from tillworks.plans import steps
from tillworks.schemas import RECOMMENDATION
from tillworks.sources.inputs import read_table
from tillworks.sources.models import read_saved_model
from tillworks.sources.tables import BatchTable
from tillworks.workspace import materialize, new_scratch_path


def saved_model_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Store the saved model's top-N recommendations for each customer with a purchase.

    This refreshes recommendations without retraining. The placeholder account and customers missing
    from the model are excluded.
    """
    model = read_saved_model(spark, data_dir).for_customers(
        steps.read_clean_lines(spark, data_dir)
    )
    store = BatchTable(
        spark, output_dir or new_scratch_path(spark, "recommendations"), RECOMMENDATION
    )
    recommendations = materialize(
        lists.filter_deliverable(model.recommend(list_length))
    )
    steps.store_lists(recommendations, store)
    return recommendations


def unbought_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 products that each customer has not yet purchased.

    Purchases are filtered out before the top-N limit is applied, so even frequent buyers get a full
    list as long as enough candidates remain.
    """
    purchases = steps.read_clean_lines(spark, data_dir)
    return read_saved_model(spark, data_dir).recommend(exclude=purchases)


def approx_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each customer's top 10 products when scoring all pairs is too expensive.

    Similar customers share a candidate set with about 98% recall of their exact top products.
    """
    return read_saved_model(spark, data_dir).recommend_approximately()


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most popular unpurchased products to customers not in the saved model.

    Popularity is the distinct buyer count, so a single wholesale account cannot skew it.
    """
    known_customers = read_table(spark, data_dir, "customer_factors")
    return lists.recommend_popular_products(
        steps.read_clean_lines(spark, data_dir), known_customers
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's 10 nearest neighbours in the saved model to show as alternatives.

    Uses cosine similarity between factor vectors, which ignores product popularity.
    """
    return factor_model.nearest_products(read_table(spark, data_dir, "product_factors"))


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours per customer to build lookalike audiences.

    Uses the saved model's customer factors. Cosine similarities are exact, and recall against the
    exact top 10 is about 95%.
    """
    return factor_model.lookalike_customers(
        read_table(spark, data_dir, "customer_factors")
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 products that most often appear on the same invoice as each product.

    Confidence is the fraction of a product's invoices that also contain the other product. Lift
    compares that with the rate expected by chance.
    """
    return baskets.companion_products(steps.read_clean_lines(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least 0.2% invoice support, without counting infrequent pairs.

    These are candidates for bundles. Each pair appears once, with its exact count.
    """
    return baskets.frequent_pairs(steps.read_clean_lines(spark, data_dir))


def item_neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products using item-based collaborative filtering, without a trained model.

    Each purchased product adds to the scores of its 20 nearest neighbours, based on shared buyers.
    The 10 highest-scoring unpurchased products are returned for each customer.
    """
    return baskets.neighbour_recommendations(steps.read_clean_lines(spark, data_dir))
