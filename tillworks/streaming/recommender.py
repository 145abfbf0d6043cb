"""Incremental rating updates from the sales topic, with automatic model refitting."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.als_settings import DEFAULT_ALS_SETTINGS, AlsSettings
from tillworks.operators.cleaning import is_clean
from tillworks.operators.messages import decode_messages
from tillworks.operators.ratings import compute_ratings
from tillworks.operators.training import AlsTrainer
from tillworks.schemas import BIGINT, STRING, build_schema
from tillworks.sources.models import ModelStore
from tillworks.sources.tables import UpsertTable
from tillworks.streaming.consumer import UpdatingConsumer, drop_local_duplicates
from tillworks.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

REFIT_FRACTION = 0.25


class RecommenderRefresher(UpdatingConsumer):
    """Upserts changed ratings and refits when they exceed ``refit_share`` of the last training set.

    Refits become less frequent as the ratings grow, so the total training cost stays within a small
    multiple of the cost of the latest fit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: AlsSettings = DEFAULT_ALS_SETTINGS,
        refit_share: float = REFIT_FRACTION,
    ) -> None:
        schema = build_schema(customer_id=BIGINT, stock_code=STRING, rating=BIGINT)
        table = UpsertTable(
            spark, f"{folder}/ratings", schema, keys=["customer_id", "stock_code"]
        )
        super().__init__(table, f"{folder}/checkpoint")
        self.models = ModelStore(spark, f"{folder}/model")
        self.settings = settings
        self.refit_share = refit_share
        self._fitted_ratings = 0
        self._changed_ratings = 0

    def transform(self, stream: DataFrame) -> DataFrame:
        """Compute ratings from clean line items, using the same logic as the batch job."""
        sales = decode_messages(stream).filter(
            is_clean() & F.col("total_amount").isNotNull()
        )
        return compute_ratings(
            drop_local_duplicates(sales.select("customer_id", "stock_code", "quantity"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed ratings and refit if the change threshold is exceeded."""
        self._changed_ratings += self.table.upsert(batch_df, batch_id)
        if self._changed_ratings > self.refit_share * self._fitted_ratings:
            self.refit()

    def refit(self) -> None:
        """Refit and save the model, unless it was already trained on the latest ratings."""
        version = self.table.last_batch_id()
        if version == self.models.table.last_batch_id():
            return
        with scratch_scope(self.table.spark):
            trainer = AlsTrainer(materialize(self.table.read(as_of=version)))
            self.models.save(trainer.fit(self.settings), version)
        self._fitted_ratings, self._changed_ratings = trainer.size, 0
        log.info("refitted on %d ratings after batch %d", self._fitted_ratings, version)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, refit the model if it is stale, and return the result."""
        self.start(stream).awaitTermination()
        self.refit()
        return self.read()

    def read(self) -> DataFrame:
        """Return every rating with the stored model's prediction."""
        return self.models.load().predict(self.table.read())
