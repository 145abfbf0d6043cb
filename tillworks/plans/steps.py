"""Pipeline steps shared by the end-to-end run and the standalone jobs. Each logs its results."""

import logging
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import cleaning, lists
from tillworks.operators.als_settings import AlsSettings
from tillworks.operators.factor_model import FactorModel
from tillworks.operators.messages import encode_messages
from tillworks.operators.ratings import is_training
from tillworks.operators.training import train
from tillworks.parallelism import run_concurrently
from tillworks.sources.csv_exports import read_exports
from tillworks.sources.inputs import read_table
from tillworks.sources.tables import Table
from tillworks.sources.topics import Topic
from tillworks.workspace import Materializer, materialize, materialize_with_metrics

log = logging.getLogger(__name__)


class Recommender(NamedTuple):
    """A trained model, its RMSE on the held-out ratings, and the top products per customer."""

    model: FactorModel
    rmse: float | None
    lists: DataFrame


def report_loading(lines: DataFrame, exports: Iterable[str]) -> None:
    """Log the number of rows loaded per export and in total."""
    counts = dict(lines.groupBy("export_name").count().collect())
    _log_loading({name: counts.get(name, 0) for name in exports})


def load(spark: SparkSession, exports: Mapping[str, str]) -> tuple[DataFrame, Row]:
    """Materialize the exports, logging and returning row counts collected in the same pass."""
    stage_counts = cleaning.stage_counts()
    export_counts = F.array(
        *(F.count_if(F.col("export_name") == name) for name in exports)
    )
    lines, counts = materialize_with_metrics(
        read_exports(spark, exports),
        **stage_counts,
        sizes=export_counts.cast("array<bigint>")
    )
    _log_loading(dict(zip(exports, counts.sizes)))
    _log_cleaning(counts)
    return lines, counts


def read_clean_lines(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read and clean the invoice lines of the combined exports."""
    return cleaning.clean_lines(read_table(spark, data_dir, "invoice_lines", spread))


def report_cleaning(lines: DataFrame) -> None:
    """Log the row counts before cleaning, after dropping nulls and after cleaning."""
    counts = lines.agg(
        *(count.alias(name) for name, count in cleaning.stage_counts().items())
    )
    _log_cleaning(counts.first())


def train_and_recommend(
    ratings: DataFrame,
    settings: AlsSettings,
    top_n: int,
    materializer: Materializer = materialize,
) -> Recommender:
    """Fit on the training split, evaluate on the test split and materialize recommendations."""
    model = train(ratings.filter(is_training()), settings)
    metrics, recommendations = run_concurrently(
        ratings.sparkSession,
        lambda: model.evaluate(ratings.filter(~is_training())).first(),
        lambda: materializer(lists.filter_deliverable(model.recommend(top_n))),
    )
    log.info(
        "held-out RMSE: %s over %d of %d ratings",
        metrics.rmse,
        metrics.scored,
        metrics.ratings,
    )
    return Recommender(model, metrics.rmse, recommendations)


def store_lists(
    recommendations: DataFrame, store: Table, batch_id: int | None = None
) -> int:
    """Append recommendations to the store, then log and return the number of documents written."""
    stored_count = store.append(lists.as_documents(recommendations), batch_id)
    log.info("stored %d recommendations", stored_count)
    return stored_count


def publish(cleaned_lines: DataFrame, topic: Topic) -> int:
    """Publish one message per cleaned line, then log and return the message count."""
    published_count = topic.publish(encode_messages(cleaned_lines))
    log.info("published %d messages", published_count)
    return published_count


def _log_loading(counts: Mapping[str, int]) -> None:
    for name, row_count in counts.items():
        log.info("export %s: %d rows", name, row_count)
    log.info("all exports: %d rows", sum(counts.values()))


def _log_cleaning(counts: Row) -> None:
    stage_counts = (counts.initial_rows, counts.after_nulls, counts.final_rows)
    log.info("cleaning: %d rows, %d without nulls, %d kept", *stage_counts)
