"""Best sellers and revenue trends from the sales store. Documents are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import evaluate_once
from tillworks.functions.numbers import sum_amounts
from tillworks.functions.times import message_time, format_month, month_range, utc_month
from tillworks.operators.joins import join_summary
from tillworks.operators.ranking import LIST_LENGTH, top_k
from tillworks.workspace import materialize

# HyperLogLog sketches with 2 ** 14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14


def dated_sales(documents: DataFrame) -> DataFrame:
    """Add the ``sold_at`` timestamp and UTC ``month``, dropping documents without a valid date."""
    return (
        documents.withColumn(
            "sold_at", evaluate_once(message_time(F.col("invoice_date")))
        )
        .filter(F.col("sold_at").isNotNull())
        .withColumn("month", utc_month(F.col("sold_at")))
    )


def most_sold_products(documents: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` products by line count, regardless of quantity."""
    line_counts = (
        documents.dropna(subset=["stock_code"])
        .groupBy("stock_code")
        .agg(F.count("*").alias("line_count"))
    )
    top_products = top_k(line_counts, k, [F.desc("line_count"), "stock_code"])
    return top_products.select("position", "stock_code", "line_count")


def best_sellers_by_units(documents: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` products by units sold, regardless of line count."""
    return _top_k_by_units(documents, k).select(
        "position", "stock_code", "units", "line_count"
    )


def monthly_revenue(documents: DataFrame) -> DataFrame:
    """Aggregate line count and revenue per UTC month with sales. Also supports streaming input."""
    return (
        dated_sales(documents)
        .groupBy("month")
        .agg(
            F.count("*").alias("line_count"),
            sum_amounts(F.col("total_amount")).alias("revenue"),
        )
        .withColumn("month", format_month(F.col("month")))
    )


def cohort_retention(documents: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue per first-purchase-month cohort.

    Sales are pre-aggregated by customer and month, so even the largest account has only a few rows.
    """
    revenue = sum_amounts(F.col("total_amount"))
    active_count = F.zeroifnull("active_customers")
    activity = materialize(
        dated_sales(documents.dropna(subset=["customer_id"]))
        .groupBy("customer_id", "month")
        .agg(revenue.alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cohort_sizes = activity.filter(F.col("month") == F.col("cohort")).select(
        "cohort", F.col("active_customers").alias("cohort_customers")
    )
    calendar_end = activity.agg(F.add_months(F.max("month"), 1).alias("calendar_end"))
    months = F.posexplode(month_range(F.col("cohort"), F.col("calendar_end")))
    return (
        join_summary(cohort_sizes, calendar_end)
        .select(*cohort_sizes.columns, months.alias("months_since", "month"))
        .join(activity, ["cohort", "month"], "left")
        .select(
            format_month(F.col("cohort")).alias("cohort_month"),
            "months_since",
            "cohort_customers",
            active_count.alias("active_customers"),
            (active_count / F.col("cohort_customers")).alias("retention"),
            F.zeroifnull("revenue").alias("revenue"),
        )
    )


def country_trend(documents: DataFrame) -> DataFrame:
    """Compute each country's monthly revenue since its first sale, with MoM and YoY ratios."""
    country_revenue = materialize(
        dated_sales(documents.dropna(subset=["country"]))
        .groupBy("country", "month")
        .agg(sum_amounts(F.col("total_amount")).alias("revenue"))
    )
    country_window = Window.partitionBy("country").orderBy("month")
    calendar_end = country_revenue.agg(
        F.add_months(F.max("month"), 1).alias("calendar_end")
    )
    range_end = F.coalesce(F.lead("month").over(country_window), "calendar_end")
    # Fill gaps: each month with sales also emits zero-revenue rows for the empty months after it.
    filled_revenue = (
        join_summary(country_revenue, calendar_end)
        .select(
            "country", "revenue", month_range(F.col("month"), range_end).alias("months")
        )
        .select("country", "revenue", F.posexplode("months").alias("later", "month"))
        .select(
            "country",
            "month",
            F.when(F.col("later") == 0, F.col("revenue"))
            .otherwise(0.0)
            .alias("revenue"),
        )
    )

    def revenue_ratio(lag_months: int) -> Column:
        return F.try_divide(
            "revenue", F.lag("revenue", lag_months).over(country_window)
        )

    return filled_revenue.withColumns(
        {
            "revenue_to_date": F.sum("revenue").over(country_window),
            "month_ratio": revenue_ratio(1),
            "year_ratio": revenue_ratio(12),
        }
    ).withColumn("month", format_month(F.col("month")))


def best_sellers_by_country_month(
    documents: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` products by units sold for each country and month."""
    return (
        _top_k_by_units(
            dated_sales(documents.dropna(subset=["country"])), k, "country", "month"
        )
        .withColumn("month", format_month(F.col("month")))
        .select("country", "month", "position", "stock_code", "units", "line_count")
    )


def estimated_reach(documents: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate distinct customers, invoices and cumulative customers per country and month.

    The cumulative count is a union of the monthly HLL sketches, so raw IDs are never shuffled.
    """

    def build_sketch(col_name: str) -> Column:
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_agg(hashed, sketch_bits)

    running_sketch = F.hll_union_agg("customer_sketch").over(
        Window.partitionBy("country").orderBy("month")
    )
    return (
        dated_sales(documents.dropna(subset=["country"]))
        .groupBy("country", "month")
        .agg(
            F.count("*").alias("line_count"),
            build_sketch("customer_id").alias("customer_sketch"),
            F.hll_sketch_estimate(build_sketch("invoice_no")).alias("invoices"),
        )
        .select(
            "country",
            "month",
            "line_count",
            F.hll_sketch_estimate("customer_sketch").alias("customers"),
            "invoices",
            F.hll_sketch_estimate(running_sketch).alias("customers_to_date"),
        )
        .withColumn("month", format_month(F.col("month")))
    )


def _top_k_by_units(documents: DataFrame, k: int, *group_cols: str) -> DataFrame:
    units_sold = (
        documents.dropna(subset=["stock_code", "quantity"])
        .groupBy(*group_cols, "stock_code")
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("line_count"))
    )
    return top_k(units_sold, k, [F.desc("units"), "stock_code"], group_cols)
