"""Check the physical plan properties that keep jobs fast on large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrame

from tillworks.operators.messages import decode_messages, drop_empty_lines
from tillworks.plans.catalog import JOBS
from tillworks.session import session_settings
from tillworks.sources.inputs import read_table


@pytest.fixture
def plan_of(spark, small_shop, capsys):
    """Return a helper that explains a DataFrame or job with automatic broadcast joins disabled."""

    def explain(df_or_job: DataFrame | str, **parameters) -> str:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df = (
                JOBS[df_or_job](spark, small_shop, **parameters)
                if isinstance(df_or_job, str)
                else df_or_job
            )
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(customer_id,7001)" in plan_of(
        "customer_recommendations", customer_id=7001
    )
    assert "GreaterThan(quantity,0)" in plan_of("clean_sales")
    assert "ReadSchema: struct<stock_code:string>" in plan_of("top_products")
    assert "ReadSchema: struct<invoice_date:string,total_amount:double>" in plan_of(
        "monthly_sales"
    )


def test_payload_is_parsed_once_when_filtered(spark, small_shop, plan_of):
    decoded = decode_messages(read_table(spark, small_shop, "topic_messages"))
    assert plan_of(drop_empty_lines(decoded)).count("from_json") == 1


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of("country_month_top_products")
    )


@pytest.mark.parametrize(
    "job",
    [
        "bought_together",
        "cold_start_recommendations",
        "purchase_ratings",
        "recommendation_conversion",
        "recommendation_lookup",
        "rfm_scores",
        "unbought_recommendations",
    ],
)
def test_plan_avoids_broadcasts_cartesian_products_and_unpartitioned_windows(
    plan_of, job
):
    plan = plan_of(job)
    assert "Broadcast" not in plan and "CartesianProduct" not in plan
    assert not re.search(r"windowspecdefinition\(\S+ (ASC|DESC)", plan)


def test_table_is_repartitioned_only_when_scan_has_too_few_partitions(
    spark, small_shop, plan_of
):
    def is_shuffled() -> bool:
        return "Exchange" in plan_of(
            read_table(spark, small_shop, "topic_messages", spread=True)
        )

    assert is_shuffled() == (spark.sparkContext.defaultParallelism > 1)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20"}):
        assert not is_shuffled()
