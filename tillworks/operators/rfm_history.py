"""RFM history: month-end score snapshots and incrementally updated customer totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_amounts
from tillworks.functions.times import format_month
from tillworks.operators import rfm
from tillworks.operators.joins import join_summary
from tillworks.operators.quartiles import MEASURES
from tillworks.operators.sales import dated_sales
from tillworks.parallelism import num_shuffle_partitions
from tillworks.schemas import BIGINT, CUSTOMER_TOTALS, STRING, build_schema
from tillworks.sources.tables import BatchTable, UpsertTable
from tillworks.workspace import materialize


def month_end_scores(documents: DataFrame) -> DataFrame:
    """Compute each customer's RFM scores as of the end of every month with sales."""
    measures = rfm.measures_as_of(_month_end_totals(documents), F.col("latest_sale"))
    return rfm.score_customers(
        measures.select("month", "customer_id", *MEASURES), ["month"]
    )


def score_migration(documents: DataFrame) -> DataFrame:
    """Count customers per month and RFM score transition. New customers start from score 0."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    prev_score = F.lag("rfm_score", default=0).over(customer_window)
    return (
        month_end_scores(documents)
        .select(
            "month",
            prev_score.alias("from_score"),
            F.col("rfm_score").alias("to_score"),
        )
        .groupBy("month", "from_score", "to_score")
        .agg(F.count("*").alias("customers"))
        .withColumn("month", format_month(F.col("month")))
    )


def _month_end_totals(documents: DataFrame) -> DataFrame:
    """Compute running totals in one scan and forward-fill each customer's inactive months.

    Only months with at least one sale are filled, so an outlier date in a distant year adds one
    row per customer rather than thousands.
    """
    running_totals = materialize(_active_month_running_totals(documents))
    calendar = (
        running_totals.groupBy("month")
        .agg(F.max("last_purchase").alias("latest_sale"))
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "latest_sale"))).alias(
                "calendar"
            )
        )
    )
    start_pos = F.array_position("calendar.month", F.col("month"))
    next_active_pos = F.array_position("calendar.month", F.col("next_active_month"))
    length = F.coalesce(next_active_pos, F.size("calendar") + 1) - start_pos
    fill_months = F.slice("calendar", start_pos.cast("int"), length.cast("int"))
    return join_summary(running_totals, materialize(calendar)).select(
        *CUSTOMER_TOTALS.names, F.inline(fill_months)
    )


def _active_month_running_totals(documents: DataFrame) -> DataFrame:
    # In both windows, each partition has at most one row per month.
    invoice_window = Window.partitionBy("customer_id", "invoice_no")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    is_first_month = F.col("month") == F.min("month").over(invoice_window)
    return (
        dated_sales(documents)
        .groupBy("customer_id", "invoice_no", "month")
        .agg(
            F.max("sold_at").alias("sold_at"),
            sum_amounts(F.col("total_amount")).alias("amount"),
        )
        .withColumn("opens_invoice", F.col("invoice_no").isNotNull() & is_first_month)
        .groupBy("customer_id", "month")
        .agg(
            F.max("sold_at").alias("sold_at"),
            F.count_if("opens_invoice").alias("invoices"),
            F.sum("amount").alias("amount"),
        )
        .repartition(num_shuffle_partitions(documents.sparkSession), "customer_id")
        .select(
            "customer_id",
            "month",
            F.lead("month").over(customer_window).alias("next_active_month"),
            F.max("sold_at").over(customer_window).alias("last_purchase"),
            F.sum("invoices").over(customer_window).alias("frequency"),
            F.sum("amount").over(customer_window).alias("monetary"),
        )
    )


class IncrementalCustomerTotals:
    """Persisted customer totals, updated incrementally without rescanning earlier sales.

    Distinct counts are not additive, so the invoices already counted are stored with the totals.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        totals_schema = build_schema(
            CUSTOMER_TOTALS, first_batch=BIGINT, last_batch=BIGINT
        )
        invoices_schema = build_schema(customer_id=BIGINT, invoice_no=STRING)
        self._totals = UpsertTable(
            spark, f"{path}/totals", totals_schema, keys=["customer_id"]
        )
        self._invoices = BatchTable(spark, f"{path}/invoices", invoices_schema)

    def add(self, sales: DataFrame, batch_id: int) -> None:
        """Merge a batch of sales into the totals. Batch IDs must increase; replays are ignored."""
        if self._totals.has_batch(batch_id):
            return
        invoices = materialize(rfm.invoice_totals(sales))
        join_keys = self._invoices.schema.names
        seen_invoices = self._invoices.read(as_of=batch_id - 1)
        new_invoices = invoices.dropna(subset=join_keys).join(
            seen_invoices, join_keys, "left_anti"
        )
        self._invoices.append(new_invoices, batch_id)
        increments = (
            self._invoices.read_batch(batch_id)
            .withColumn("frequency", F.lit(1))
            .unionByName(invoices, allowMissingColumns=True)
            .withColumns(dict.fromkeys(["first_batch", "last_batch"], F.lit(batch_id)))
        )
        batch_customers = invoices.select("customer_id").distinct()
        existing_totals = self._totals.read_matching(
            batch_customers, as_of=batch_id - 1
        )
        merged_totals = rfm.combine_totals(
            existing_totals.unionByName(increments, allowMissingColumns=True),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        self._totals.upsert(merged_totals, batch_id)

    def measures(self) -> DataFrame:
        """Return each customer's RFM measures and their change ``status`` in the latest batch."""
        last_batch = F.lit(self._totals.last_batch_id())
        status = (
            F.when(F.col("first_batch") == last_batch, "new")
            .when(F.col("last_batch") == last_batch, "updated")
            .otherwise("unchanged")
        )
        return rfm.measures_from_totals(self._totals.read()).select(
            "customer_id", "recency", "frequency", "monetary", status.alias("status")
        )
