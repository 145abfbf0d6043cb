"""Customer, product and revenue analytics jobs on the sales store."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import products, rfm, rfm_history, sales
from tillworks.operators.messages import decode_messages
from tillworks.operators.report import analysis_report
from tillworks.operators.rfm_clusters import cluster_customers
from tillworks.sources.inputs import read_table
from tillworks.workspace import new_scratch_path


def customer_analysis_report(
    spark: SparkSession, data_dir: str, customer_id: int | None = None
) -> DataFrame:
    """Return the data for the five standard charts as ``section, position, label, value``.

    The sections are the score histogram, top products, one customer's recommendations, top
    customers and monthly revenue.
    """
    recommendations = read_table(spark, data_dir, "recommendation_documents")
    return analysis_report(
        _read_sale_documents(spark, data_dir), recommendations, customer_id
    )


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer.

    Recency is in whole days before the latest sale in the store, frequency is the distinct invoice
    count, and monetary value is the total amount spent.
    """
    return rfm.customer_measures(_read_sale_documents(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 4 on each RFM metric and assign a segment.

    Scores are quartiles, with 4 for the most recent, most frequent or highest-spending customers.
    The segment concatenates the three scores and the total score is their sum.
    """
    return rfm.score_customers(rfm_base(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores using approximate quartile boundaries to avoid a global sort.

    Boundaries come from sketches and counts, while the metrics themselves are exact. Only customers
    very close to a boundary may get an adjacent score.
    """
    return rfm.score_customers_approximately(rfm_base(spark, data_dir)).drop(
        "rfm_segment"
    )


def rfm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of total RFM scores with 12 equal-width bins.

    The bins span the minimum to the maximum total score. Empty bins are included.
    """
    return rfm.score_histogram(rfm_scores(spark, data_dir))


def vip_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by total RFM score.

    Many customers share the top score, so ties are broken by ascending customer ID to keep the
    result deterministic.
    """
    return rfm.best_customers(rfm_scores(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer count, revenue and typical behaviour for each RFM segment.

    Use this to choose segments for a campaign. Customers without a dated purchase are assigned to
    the 'unknown' segment.
    """
    return rfm.segment_summary(rfm_scores(spark, data_dir))


def rfm_score_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products bought by customers with each total RFM score.

    Products are ranked by invoice line count. The buyer count shows whether a single large account
    drives a product's rank.
    """
    return rfm.favourite_products_by_score(
        _read_sale_documents(spark, data_dir), rfm_scores(spark, data_dir)
    )


def rfm_monthly_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute RFM scores at each month end and count transitions between total scores.

    Scores are point-in-time and ignore later sales, which reveals the decline of inactive
    customers. New customers transition from a score of 0.
    """
    return rfm_history.score_migration(_read_sale_documents(spark, data_dir))


def rfm_incremental_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save customer totals from the sales store, then update them incrementally from the topic.

    The metrics match a full recomputation over both sources. A status column marks each customer as
    new, updated or unchanged by the messages.
    """
    totals = rfm_history.IncrementalCustomerTotals(
        spark, output_dir or new_scratch_path(spark, "ledger")
    )
    totals.add(_read_sale_documents(spark, data_dir), batch_id=0)
    required_columns = ["customer_id", "invoice_no", "invoice_date", "total_amount"]
    messages = read_table(spark, data_dir, "topic_messages", spread=True)
    totals.add(decode_messages(messages, required_columns), batch_id=1)
    return totals.measures()


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four clusters by running k-means on their RFM metrics.

    Unlike quartiles, k-means follows natural groupings in the data. Clusters are numbered by
    ascending spend, and the distance to the centroid shows how typical a customer is.
    """
    return cluster_customers(rfm_base(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for customer cohorts defined by first purchase month.

    Returns one row per cohort and month offset, with no gaps, up to the last month in the store.
    """
    return sales.cohort_retention(_read_sale_documents(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by invoice line count.

    Line count measures purchase frequency, so a single bulk order cannot dominate the ranking.
    """
    return sales.most_sold_products(_read_sale_documents(spark, data_dir))


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold, for restocking decisions."""
    return sales.best_sellers_by_units(_read_sale_documents(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per UTC month in chronological order.

    Documents without a parseable date and months without sales are excluded.
    """
    return (
        sales.monthly_revenue(_read_sale_documents(spark, data_dir))
        .drop("line_count")
        .orderBy("month")
    )


def country_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per country with month-over-month and year-over-year ratios.

    Months without sales are zero-filled so the ratios always use the correct calendar month.
    """
    return sales.country_trend(_read_sale_documents(spark, data_dir))


def country_month_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold for each country and month.

    Use this for regional and seasonal inventory planning.
    """
    return sales.best_sellers_by_country_month(_read_sale_documents(spark, data_dir))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, invoices and cumulative customers per country and month.

    Line counts are exact. The distinct counts come from sketches and are typically within 1%.
    """
    return sales.estimated_reach(_read_sale_documents(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's display details from its first stored sale.

    There is no product dimension table. Using the first sale keeps the details stable as new
    documents arrive.
    """
    return products.product_details(_read_sale_documents(spark, data_dir))


def product_detail_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose displayed name or price differs from their most common value.

    A first sale may contain a staff note or a special price. This lists the ``product_catalog``
    entries that need correcting.
    """
    return products.detail_conflicts(_read_sale_documents(spark, data_dir))


def _read_sale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_documents")
