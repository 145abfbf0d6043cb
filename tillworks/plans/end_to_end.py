"""End-to-end pipeline from CSV exports to the recommendation and sales stores."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillworks.functions.numbers import sum_amounts
from tillworks.operators import lookup
from tillworks.operators.als_settings import DEFAULT_ALS_SETTINGS, AlsSettings
from tillworks.operators.cleaning import clean_lines
from tillworks.operators.lists import current_lists
from tillworks.operators.products import product_details
from tillworks.operators.ranking import LIST_LENGTH, with_row_index
from tillworks.operators.ratings import compute_ratings
from tillworks.operators.report import analysis_report
from tillworks.parallelism import run_concurrently
from tillworks.plans import steps
from tillworks.schemas import (
    BIGINT,
    DOUBLE,
    INPUT_TABLES,
    LOG_POSITION,
    STORED_MESSAGE,
    build_schema,
)
from tillworks.sources.csv_exports import restore_exports
from tillworks.sources.inputs import read_table, stream_table, write_table
from tillworks.sources.models import ModelStore
from tillworks.sources.tables import (
    HISTORY_BATCH_ID,
    BatchTable,
    Table,
    conform_to_schema,
    single_row,
)
from tillworks.sources.topics import DEFAULT_BATCH_SIZE, FileTopic, Topic
from tillworks.streaming.store import BatchLog, StoreLoader
from tillworks.workspace import (
    materialize,
    materialize_and_count,
    new_scratch_path,
    scratch_scope,
)

log = logging.getLogger(__name__)

# Sentinel partition for imported sales that bypassed the topic. Document IDs serve as offsets.
HISTORY_PARTITION = -1
SHORT_LIST_LENGTH = 5

# recommendation_id is only populated for imported documents.
STORED_RECOMMENDATION = INPUT_TABLES["recommendation_documents"]
PUBLISH_SUMMARY = build_schema(messages=BIGINT)
TRAINING_SUMMARY = build_schema(
    customers=BIGINT,
    products=BIGINT,
    ratings=BIGINT,
    rmse=DOUBLE,
    recommended_customers=BIGINT,
    recommendations=BIGINT,
)
RUN_SUMMARY = build_schema(
    build_schema(loaded=BIGINT, cleaned=BIGINT),
    TRAINING_SUMMARY,
    build_schema(published=BIGINT, stored=BIGINT, stored_amount=DOUBLE),
)


@dataclass(frozen=True)
class Deployment:
    """Pipeline sinks. Create with ``on_files`` and override fields with ``dataclasses.replace``.

    ``trainings`` and ``publications`` track which deliveries have had their recommendations stored
    and their lines published, so reruns skip those stages regardless of the store or topic backend.
    """

    spark: SparkSession
    topic: Topic
    sales: Table
    recommendations: Table
    models: ModelStore
    trainings: BatchTable
    publications: BatchTable
    batch_log: BatchLog
    checkpoint: str

    @classmethod
    def on_files(
        cls, spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE
    ) -> "Deployment":
        """Create a file-backed deployment with all data, including the topic, under ``folder``."""
        loader = StoreLoader.in_folder(spark, folder)
        return cls(
            spark,
            topic=FileTopic(f"{folder}/topic", batch_size),
            sales=loader.table,
            recommendations=BatchTable(
                spark, f"{folder}/recommendations", STORED_RECOMMENDATION
            ),
            models=ModelStore(spark, f"{folder}/model"),
            trainings=BatchTable(spark, f"{folder}/trainings", TRAINING_SUMMARY),
            publications=BatchTable(spark, f"{folder}/publications", PUBLISH_SUMMARY),
            batch_log=loader.batch_log,
            checkpoint=loader.checkpoint,
        )

    def import_history(self, sales: DataFrame, recommendations: DataFrame) -> None:
        """Backfill new stores with historical documents. Idempotent for file-backed stores."""
        position = {
            "partition_id": F.lit(HISTORY_PARTITION),
            "msg_offset": F.col("document_id"),
        }
        historical_sales = conform_to_schema(
            sales.withColumns(position), STORED_MESSAGE
        )
        run_concurrently(
            self.spark,
            lambda: self.sales.append(historical_sales, HISTORY_BATCH_ID),
            lambda: self.recommendations.append(recommendations, HISTORY_BATCH_ID),
        )

    def run(
        self,
        exports: Mapping[str, str],
        delivery: int = 0,
        settings: AlsSettings = DEFAULT_ALS_SETTINGS,
        list_length: int = LIST_LENGTH,
    ) -> DataFrame:
        """Run all stages on ``exports``, a name-to-path mapping, and return a one-row summary.

        Each new ``delivery`` number must be higher than the last. After an interruption, rerun the
        same delivery: completed stages are skipped and the stream resumes. Duplicates can only
        occur if the run was interrupted while publishing or writing through a connector.
        """
        with scratch_scope(self.spark):
            lines, counts = steps.load(self.spark, exports)
            cleaned = clean_lines(lines)
            publish_summary = self.publications.read_batch(delivery).first()
            if publish_summary and publish_summary.messages != counts.final_rows:
                raise ValueError(
                    f"delivery {delivery} held other lines; give these a new number"
                )
            # Limit partitions: with a file topic, each task's last file needs its own micro-batch.
            num_partitions = max(1, math.ceil(counts.final_rows / DEFAULT_BATCH_SIZE))
            training_stats, store_stats = run_concurrently(
                self.spark,
                lambda: self._recommend(cleaned, delivery, settings, list_length),
                lambda: self._carry_to_store(
                    cleaned.coalesce(num_partitions), delivery
                ),
            )
        load_stats = {"loaded": counts.initial_rows, "cleaned": counts.final_rows}
        return single_row(
            self.spark, RUN_SUMMARY, **load_stats, **training_stats, **store_stats
        )

    def publish(self, cleaned: DataFrame, delivery: int) -> int:
        """Publish a delivery's cleaned lines unless already published; return the message count."""
        if publish_summary := self.publications.read_batch(delivery).first():
            log.info("delivery %d is already published", delivery)
            return publish_summary.messages
        num_messages = steps.publish(cleaned, self.topic)
        self.publications.append(
            single_row(self.spark, PUBLISH_SUMMARY, messages=num_messages), delivery
        )
        return num_messages

    def consume(
        self, continuous: bool = False, messages: DataFrame | None = None
    ) -> StreamingQuery:
        """Start or resume streaming the topic, or ``messages`` if given, into the sales store."""
        loader = StoreLoader(self.sales, self.batch_log, self.checkpoint)
        return loader.start(messages or self.topic.subscribe(self.spark), continuous)

    def sale_documents(self) -> DataFrame:
        """Read the sales store, adding a ``document_id`` struct that sorts in insertion order."""
        sort_key = F.struct("batch_id", *LOG_POSITION.names)
        return _read_documents(self.sales, STORED_MESSAGE).withColumn(
            "document_id", sort_key
        )

    def recommendation_documents(self) -> DataFrame:
        """Read the recommendation store, with ``recommendation_id`` as an insertion-order sort key.

        The key is a struct whose ``run`` field is shared by all recommendations from one delivery.
        """
        run_ts = F.when(F.col("recommendation_id").isNull(), F.col("stored_at")).alias(
            "stamp"
        )
        rank_cols = (
            "customer_id",
            (-F.col("predicted_rating")).alias("cost"),
            "stock_code",
        )
        sort_key = F.struct(
            F.struct("batch_id", run_ts).alias("run"), "recommendation_id", *rank_cols
        )
        documents = _read_documents(self.recommendations, STORED_RECOMMENDATION)
        return documents.withColumn("recommendation_id", sort_key)

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Serve lookup requests with each customer's latest recommendations in the live stores."""
        customer_ids = materialize(
            lookup.with_customer_id(requests).select("customer_id").distinct()
        )
        latest_run_window = Window.partitionBy("customer_id").orderBy(
            F.desc("recommendation_id.run")
        )
        latest_lists = current_lists(
            self.recommendation_documents()
            .join(customer_ids, "customer_id", "left_semi")
            .withColumn("age", F.rank().over(latest_run_window))
            .filter(F.col("age") == 1)
        )
        recommendations = materialize(
            latest_lists.withColumn("recommendation_id", F.col("position"))
        )
        stock_codes = materialize(recommendations.select("stock_code").distinct())
        products = product_details(
            self.sale_documents().join(stock_codes, "stock_code", "left_semi")
        )
        responses = lookup.answer_requests(requests, recommendations, products)
        return responses.withColumnRenamed("recommendation_id", "position")

    def report(self, customer_id: int | None = None) -> DataFrame:
        """Run the five standard analyses on the live stores. Safe while the stream is running."""
        return analysis_report(
            self.sale_documents(), self.recommendation_documents(), customer_id
        )

    def snapshot(self, data_dir: str) -> None:
        """Export the stores, topic and model as job input tables.

        Document IDs are assigned in batch order, so documents stored earlier have smaller IDs.
        """

        def assign_sequential_ids(documents: DataFrame, id_col: str) -> DataFrame:
            return with_row_index(documents, [id_col]).withColumn(
                id_col, F.col("row_index")
            )

        model = self.models.load()
        recommendations = self.recommendation_documents()
        tables = {
            "sale_documents": assign_sequential_ids(
                self.sale_documents(), "document_id"
            ),
            "recommendation_documents": assign_sequential_ids(
                recommendations, "recommendation_id"
            ),
            "topic_messages": self.topic.read(self.spark),
            "customer_factors": model.customers,
            "product_factors": model.products,
        }
        for name, df in tables.items():
            write_table(df, data_dir, name)

    def _recommend(
        self, cleaned: DataFrame, delivery: int, settings: AlsSettings, list_length: int
    ) -> dict:
        if training_summary := self.trainings.read_batch(delivery).first():
            log.info("the lists of delivery %d are already stored", delivery)
            return training_summary.asDict()
        ratings, num_ratings = materialize_and_count(compute_ratings(cleaned))
        training_result, num_customers, num_products = run_concurrently(
            self.spark,
            lambda: steps.train_and_recommend(ratings, settings, list_length),
            ratings.select("customer_id").distinct().count,
            ratings.select("stock_code").distinct().count,
        )
        num_lists, _ = run_concurrently(
            self.spark,
            training_result.lists.select("customer_id").distinct().count,
            lambda: self.models.save(training_result.model),
        )
        num_stored = steps.store_lists(
            training_result.lists, self.recommendations, delivery
        )
        values = (
            num_customers,
            num_products,
            num_ratings,
            training_result.rmse,
            num_lists,
            num_stored,
        )
        stats = dict(zip(TRAINING_SUMMARY.names, values))
        self.trainings.append(
            single_row(self.spark, TRAINING_SUMMARY, **stats), delivery
        )
        return stats

    def _carry_to_store(self, cleaned: DataFrame, delivery: int) -> dict:
        num_published = self.publish(cleaned, delivery)
        self.consume().awaitTermination()
        totals = (
            self.sales.read()
            .agg(F.count("*"), sum_amounts(F.col("total_amount")))
            .first()
        )
        return {
            "published": num_published,
            "stored": totals[0],
            "stored_amount": totals[1],
        }


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: int = 0,
    batch_size: int = DEFAULT_BATCH_SIZE,
    list_length: int = LIST_LENGTH,
    blocks: int | None = None,
) -> DataFrame:
    """Run the full pipeline on the archived delivery and return a one-row summary.

    Operators can reconcile the counts to check for data loss: in a new deployment, the cleaned,
    published and stored row counts are equal.
    """
    deployment = Deployment.on_files(
        spark, output_dir or new_scratch_path(spark, "run"), batch_size
    )
    lines = read_table(spark, data_dir, "export_lines")
    with scratch_scope(spark):
        exports = restore_exports(lines, new_scratch_path(spark, "csv"))
        return deployment.run(
            exports, delivery, AlsSettings(blocks=blocks), list_length
        )


def live_store_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: int = 0,
    batch_size: int = DEFAULT_BATCH_SIZE,
    list_length: int = SHORT_LIST_LENGTH,
    blocks: int | None = None,
) -> DataFrame:
    """Run the pipeline on the archived delivery and serve all lookups from the resulting stores.

    Uses short recommendation lists by default. Returns one row per request and recommended product,
    or a single row for a request with status 'invalid' or 'none'.
    """
    folder = output_dir or new_scratch_path(spark, "run")
    end_to_end_run(spark, data_dir, folder, delivery, batch_size, list_length, blocks)
    requests = read_table(spark, data_dir, "lookup_requests")
    return Deployment.on_files(spark, folder).look_up(requests)


def live_store_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer_id: int | None = None,
) -> DataFrame:
    """Backfill the stores, stream in the archived topic and run the analysis report on the result.

    The report has the same sections as ``customer_analysis_report`` and covers both historical and
    new sales.
    """
    deployment = Deployment.on_files(
        spark, output_dir or new_scratch_path(spark, "run")
    )
    history_tables = ("sale_documents", "recommendation_documents")
    deployment.import_history(
        *(read_table(spark, data_dir, name) for name in history_tables)
    )
    messages = stream_table(spark, data_dir, "topic_messages", spread=True)
    deployment.consume(messages=messages).awaitTermination()
    return deployment.report(customer_id)


def _read_documents(store: Table, schema: StructType) -> DataFrame:
    return conform_to_schema(
        store.read_with_batch_ids(), build_schema(schema, batch_id=BIGINT)
    )
