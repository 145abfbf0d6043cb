"""Product details, derived from the sales store because there is no product dimension table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import nan_to_null
from tillworks.workspace import materialize


def product_details(documents: DataFrame) -> DataFrame:
    """Return the description, price and country of each product's first stored sale, even if null.

    The first document id is computed from two narrow columns and joined back. Selecting whole
    rows in the aggregation would require sorting all the descriptions.
    """
    first_ids = (
        documents.dropna(subset=["stock_code"])
        .groupBy("stock_code")
        .agg(F.min("document_id").alias("document_id"))
        .select("document_id")
    )
    return documents.join(materialize(first_ids), "document_id", "left_semi").select(
        "stock_code", "document_id", "description", "unit_price", "country"
    )


def detail_conflicts(documents: DataFrame) -> DataFrame:
    """Return products whose displayed description or price differs from the most frequent one."""
    product_sales = documents.dropna(subset=["stock_code"]).withColumn(
        "unit_price", nan_to_null(F.col("unit_price"))
    )
    variants = materialize(
        product_sales.groupBy("stock_code", "description", "unit_price").agg(
            F.count("*").alias("lines"), F.min("document_id").alias("document_id")
        )
    )
    displayed = variants.groupBy("stock_code").agg(
        F.min_by("description", "document_id").alias("shown_description"),
        F.min_by("unit_price", "document_id").alias("shown_price"),
    )
    matches_mode = F.equal_null(
        "shown_description", "usual_description"
    ) & F.equal_null("shown_price", "usual_price")
    return (
        displayed.join(
            _most_frequent_value(variants, "description", "description"), "stock_code"
        )
        .join(_most_frequent_value(variants, "unit_price", "price"), "stock_code")
        .filter(~matches_mode)
        .select(
            "stock_code",
            "shown_description",
            "usual_description",
            "shown_price",
            "usual_price",
            "descriptions",
            "prices",
        )
    )


def _most_frequent_value(variants: DataFrame, column: str, label: str) -> DataFrame:
    """Return the column's mode (the smallest value on a tie) and distinct count per product."""
    candidate = F.when(F.col(column).isNotNull(), F.struct(-F.col("lines"), column))
    return (
        variants.groupBy("stock_code", column)
        .agg(F.sum("lines").alias("lines"))
        .groupBy("stock_code")
        .agg(
            F.min(candidate)[column].alias(f"usual_{label}"),
            F.count(column).alias(f"{label}s"),
        )
    )
