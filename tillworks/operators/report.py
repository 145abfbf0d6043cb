"""Build the data for the five standard charts as a single table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators import lookup, rfm, sales
from tillworks.operators.ranking import with_row_index
from tillworks.parallelism import run_concurrently


def analysis_report(
    documents: DataFrame, recommendations: DataFrame, customer_id: int | None = None
) -> DataFrame:
    """Build ``section, position, label, value`` rows from the sale and recommendation documents."""
    scores, customer_recs = run_concurrently(
        documents.sparkSession,
        lambda: rfm.score_customers(rfm.customer_measures(documents)),
        lambda: with_row_index(
            lookup.filter_by_customer(recommendations, customer_id),
            ["recommendation_id"],
        ),
    )
    best_sellers = sales.most_sold_products(documents)
    months = sales.monthly_revenue(documents)
    position = F.col("position")
    row_number = F.col("row_index") + 1
    sections = {
        "rfm_histogram": (
            rfm.score_histogram(scores),
            F.col("bin") + 1,
            "bin",
            "customers",
        ),
        "top_products": (best_sellers, position, "stock_code", "line_count"),
        "customer_recommendations": (
            customer_recs,
            row_number,
            "stock_code",
            "predicted_rating",
        ),
        "vip_customers": (
            rfm.best_customers(scores),
            position,
            "customer_id",
            "rfm_score",
        ),
        "monthly_sales": (
            months,
            F.row_number().over(Window.orderBy("month")),
            "month",
            "revenue",
        ),
    }
    return reduce(
        DataFrame.union, (_section(name, *spec) for name, spec in sections.items())
    )


def _section(
    name: str, df: DataFrame, position: Column, label_col: str, value_col: str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        position.cast("int").alias("position"),
        F.col(label_col).cast("string").alias("label"),
        F.col(value_col).cast("double").alias("value"),
    )
