"""Check that results are correct when every task fails partway through its first attempt."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillworks.operators.ranking import with_row_index
from tillworks.sources.tables import BatchTable
from tillworks.sources.topics import FileTopic
from tillworks.workspace import materialize_and_count

NUM_ROWS = 60_000


@pytest.fixture
def flaky(spark):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield batch

    return spark.range(NUM_ROWS, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_rows_from_failed_attempts_are_not_stored_or_counted(spark, flaky, tmp_path):
    materialized_df, row_count = materialize_and_count(flaky)
    assert row_count == materialized_df.count() == NUM_ROWS
    table = BatchTable(spark, str(tmp_path), flaky.schema)
    assert table.append(flaky) == table.read().count() == NUM_ROWS


def test_file_topic_publishes_each_message_exactly_once(spark, flaky, tmp_path):
    topic = FileTopic(str(tmp_path), batch_size=32_000)
    id_string = F.col("id").cast("string")
    assert (
        topic.publish(
            flaky.select(id_string.alias("msg_key"), id_string.alias("msg_value"))
        )
        == NUM_ROWS
    )
    assert topic.read(spark).agg(F.count("*"), F.count_distinct("msg_key")).first() == (
        NUM_ROWS,
        NUM_ROWS,
    )


def test_row_index_is_contiguous_after_task_retries(flaky):
    assert collect_sorted_rows(with_row_index(flaky, ["id"])) == [
        (n, n) for n in range(NUM_ROWS)
    ]
