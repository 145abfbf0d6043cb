"""Serve stored recommendations: product details, per-customer lists and lookup form responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import parse_integer, plain_decimal_text
from tillworks.operators.joins import fan_out_join
from tillworks.operators.lists import current_lists
from tillworks.workspace import materialize

NOT_AVAILABLE = "N/A"
RATING_DECIMALS = 2

_DETAIL_COLUMNS = ("description", "unit_price", "country")


def with_product_details(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product description, price and country as strings; ``N/A`` for an unknown product."""
    product_lookup = products.withColumn(
        "unit_price", plain_decimal_text(F.col("unit_price"))
    ).select("stock_code", *_DETAIL_COLUMNS, F.lit(True).alias("_known"))
    details = {
        name: F.when(F.col("_known"), F.col(name)).otherwise(NOT_AVAILABLE)
        for name in _DETAIL_COLUMNS
    }
    return (
        df.join(materialize(product_lookup), "stock_code", "left")
        .withColumns(details)
        .drop("_known")
    )


def format_for_display(documents: DataFrame, products: DataFrame) -> DataFrame:
    """Return each recommendation with its product details and a rounded rating (0 if null)."""
    return with_product_details(_with_rounded_rating(documents), products).select(
        "recommendation_id",
        "customer_id",
        "stock_code",
        *_DETAIL_COLUMNS,
        "predicted_rating"
    )


def filter_by_customer(
    documents: DataFrame, customer_id: int | None = None
) -> DataFrame:
    """Return one customer's documents from all runs, defaulting to the first customer stored."""
    if customer_id is None:
        with_customer = documents.dropna(subset=["customer_id"])
        customer_id = with_customer.agg(
            F.min_by("customer_id", "recommendation_id")
        ).first()[0]
    return documents.filter(F.col("customer_id") == F.lit(customer_id))


def with_customer_id(requests: DataFrame) -> DataFrame:
    """Add the ``customer_id`` parsed from the form input, or null if it is not a valid id."""
    return requests.withColumn("customer_id", parse_integer(F.trim("customer_text")))


def answer_requests(
    requests: DataFrame, documents: DataFrame, products: DataFrame
) -> DataFrame:
    """Answer each request with an ``ok`` row per document, or one ``none`` or ``invalid`` row."""
    parsed_requests = with_customer_id(requests).select("request_id", "customer_id")
    formatted = format_for_display(documents, products)
    responses = fan_out_join(
        parsed_requests, formatted, "customer_id", ("request_id", "recommendation_id")
    )
    is_found = F.col("recommendation_id").isNotNull()
    status = (
        F.when(is_found, "ok")
        .when(F.col("customer_id").isNull(), "invalid")
        .otherwise("none")
    )
    return responses.select(
        "request_id",
        "recommendation_id",
        status.alias("status"),
        *formatted.columns[1:]
    )


def campaign_list(
    customers: DataFrame, documents: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the current lists for the ``(customer_id, rfm_score)`` rows, with product names."""
    audience = materialize(customers.select("customer_id", "rfm_score"))
    lists = current_lists(documents.join(audience, "customer_id", "left_semi"))
    return with_product_details(lists.join(audience, "customer_id"), products).select(
        "customer_id",
        "position",
        "rfm_score",
        "stock_code",
        "description",
        "predicted_rating",
    )


def _with_rounded_rating(documents: DataFrame) -> DataFrame:
    rating = F.bround(F.coalesce("predicted_rating", F.lit(0.0)), RATING_DECIMALS)
    return documents.withColumn("predicted_rating", rating)
