"""Jobs that serve, refresh and evaluate stored recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import utc_day
from tillworks.operators import list_quality, lists, lookup
from tillworks.operators.ranking import LIST_LENGTH
from tillworks.parallelism import run_concurrently
from tillworks.plans import analysis
from tillworks.sources.inputs import read_table
from tillworks.sources.models import read_saved_model
from tillworks.workspace import new_scratch_path


def recommendation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's recommendations and product details for each lookup request.

    Non-numeric IDs get status 'invalid' and customers without recommendations get 'none', so one
    bad request does not block the others.
    """
    requests = read_table(spark, data_dir, "lookup_requests")
    products = analysis.product_catalog(spark, data_dir)
    return lookup.answer_requests(
        requests, _read_recommendation_documents(spark, data_dir), products
    )


def recommendations_enriched(
    spark: SparkSession, data_dir: str, customer_id: int | None = None
) -> DataFrame:
    """Enrich stored recommendations for display, optionally filtered to one customer.

    Ratings are formatted to two decimal places, and products with no sales show 'N/A'.
    """
    documents = _read_recommendation_documents(spark, data_dir)
    if customer_id is not None:
        documents = lookup.filter_by_customer(documents, customer_id)
    return lookup.format_for_display(
        documents, analysis.product_catalog(spark, data_dir)
    )


def customer_recommendations(
    spark: SparkSession, data_dir: str, customer_id: int | None = None
) -> DataFrame:
    """Fetch one customer's stored recommendations, defaulting to the first stored customer.

    Documents from all runs are returned unmodified.
    """
    return lookup.filter_by_customer(
        _read_recommendation_documents(spark, data_dir), customer_id
    )


def vip_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a campaign list of the top 10 customers' current recommendations with product names.

    Customers with no stored recommendations are excluded.
    """
    top_customers, products = run_concurrently(
        spark,
        lambda: analysis.vip_customers(spark, data_dir),
        lambda: analysis.product_catalog(spark, data_dir),
    )
    return lookup.campaign_list(
        top_customers, _read_recommendation_documents(spark, data_dir), products
    )


def upsert_current_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert recommendation runs into a table with one current list per customer.

    The source store is append-only. Earlier runs are upserted in one batch, followed by the latest.
    A later run day replaces a customer's entire list; customers absent from it keep their old list.
    """
    documents = _read_recommendation_documents(spark, data_dir)
    run_day = utc_day(F.col("stored_at"))
    latest_run_day = F.lit(documents.agg(F.max(run_day)).first()[0])
    table = lists.current_lists_table(
        spark, output_dir or new_scratch_path(spark, "current")
    )
    lists.upsert_runs(table, documents.filter(run_day < latest_run_day))
    lists.upsert_runs(table, documents.filter(run_day == latest_run_day))
    return lists.read_current_lists(table).drop("run_day")


def recommendation_refresh_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Update only the lists that differ from the saved model's output and report the changes.

    Returns one row per updated list, labelled 'new', 'reordered' or 'changed'. A new current-lists
    table is first initialised from the store. Rerunning on the same table is a no-op.
    """
    table = lists.current_lists_table(
        spark, output_dir or new_scratch_path(spark, "current")
    )
    if table.last_batch_id() is None:
        lists.upsert_runs(table, _read_recommendation_documents(spark, data_dir))
    return lists.refresh_lists(table, read_saved_model(spark, data_dir), list_length)


def recommendation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day purchase conversion metrics for each recommendation run.

    Returns one row per run day with total and converted offers and customers, plus revenue.
    """
    return list_quality.conversion_metrics(
        _read_recommendation_documents(spark, data_dir),
        _read_sale_documents(spark, data_dir),
    )


def recommendation_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate current lists against later purchases using precision@10, recall@10 and NDCG@10.

    Returns one row per customer with a purchase after their list's run day.
    """
    return list_quality.ranking_metrics(
        _read_recommendation_documents(spark, data_dir),
        _read_sale_documents(spark, data_dir),
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalogue coverage and recommendation concentration for each run.

    A Gini index near 1 means that everyone is offered the same few products.
    """
    return list_quality.coverage(
        _read_recommendation_documents(spark, data_dir),
        _read_sale_documents(spark, data_dir),
    )


def recommendation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each customer's recommendations between consecutive runs.

    Returns one row per list that has a previous version, with the products retained, added and
    removed. High drift suggests an unstable model.
    """
    return list_quality.list_drift(_read_recommendation_documents(spark, data_dir))


def _read_recommendation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recommendation_documents")


def _read_sale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_documents")
