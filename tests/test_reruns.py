"""Tests that jobs writing to a table are idempotent and independent of input order."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    utc,
)
from tillworks.functions.times import utc_day
from tillworks.operators import lists, overlap
from tillworks.operators.factor_model import FactorModel
from tillworks.operators.rfm_history import IncrementalCustomerTotals
from tillworks.plans.catalog import JOBS
from tillworks.sources.csv_exports import export_names
from tillworks.sources.inputs import read_table


@pytest.mark.parametrize(
    "name",
    [
        "compact_sales_store",
        "load_store_through_topic",
        "merge_messages_into_store",
        "rejected_sales",
        "rfm_incremental_update",
    ],
)
def test_rerun_is_idempotent(spark, odd_shop, tmp_path, name):
    JOBS[name](spark, odd_shop, str(tmp_path))
    assert_same_rows(
        JOBS[name](spark, odd_shop, str(tmp_path)), run_sql(odd_shop, name)
    )


def test_merge_export_is_idempotent_and_order_independent(spark, odd_shop, tmp_path):
    lines = read_table(spark, odd_shop, "invoice_lines")
    table = overlap.merged_lines_table(spark, str(tmp_path))
    for name in [*reversed(export_names(lines)), "one"]:
        overlap.merge_export(table, lines.filter(F.col("export_name") == name))
    expected = run_sql(odd_shop, "merge_overlapping_exports")
    assert_same_rows(table.read(), expected)
    assert table.read_batch(table.last_batch_id()).count() == 0
    assert spark.read.parquet(*table.compact().inputFiles()).count() == len(expected)


def test_refresh_rewrites_only_changed_lists_and_is_idempotent(spark, tmp_path):
    vectors = {0: [2, 1], 1: [2, 1], 2: [1, 2], 3: [2, 1], 4: [2, 1]}
    stored_lists = {0: "z", 1: "ab", 2: "ab", 3: "azy", 9: "q"}
    entries = [
        (customer, code) for customer, codes in stored_lists.items() for code in codes
    ]
    # Simulate clock skew: the stored lists have timestamps far in the future.
    documents = [
        (n, *entry, -float(n), utc("2999-01-01")) for n, entry in enumerate(entries)
    ]
    model = FactorModel(
        make_dataframe(spark, "customer_factors", vectors.items()),
        make_dataframe(
            spark, "product_factors", [("a", [1, 0]), ("b", [0, 1]), ("", [5, 5])]
        ),
    )
    table = lists.current_lists_table(spark, str(tmp_path))
    lists.upsert_runs(
        table, make_dataframe(spark, "recommendation_documents", documents)
    )
    unchanged_rows = collect_sorted_rows(
        table.read().filter("customer_id IN (0, 1, 9)")
    )
    assert collect_sorted_rows(lists.refresh_lists(table, model)) == [
        (2, "reordered", 0, 0, ["b", "a"]),
        (3, "changed", 1, 2, ["a", "b"]),
        (4, "new", 2, 0, ["a", "b"]),
    ]
    assert (
        collect_sorted_rows(table.read().filter("recommendation_id IS NOT NULL"))
        == unchanged_rows
    )
    assert collect_sorted_rows(lists.refresh_lists(table, model)) == []

    no_products_model = FactorModel(
        model.customers.filter("customer_id = 1"), model.products.limit(0)
    )
    assert collect_sorted_rows(lists.refresh_lists(table, no_products_model)) == [
        (1, "changed", 0, 2, [])
    ]
    assert collect_sorted_rows(lists.refresh_lists(table, no_products_model)) == []


def test_upsert_runs_is_idempotent_and_order_independent(spark, odd_shop, tmp_path):
    documents = read_table(spark, odd_shop, "recommendation_documents")
    days = sorted(lists.with_run_day(documents).select("run_day").distinct().collect())
    table = lists.current_lists_table(spark, str(tmp_path))
    for (day,) in [*reversed(days), days[1]]:
        lists.upsert_runs(table, documents.filter(utc_day(F.col("stored_at")) == day))
    expected = run_sql(odd_shop, "upsert_current_recommendations")
    assert_same_rows(table.read().drop("run_day"), expected)


def test_invoice_split_across_batches_is_counted_once(spark, odd_shop, tmp_path):
    documents = read_table(spark, odd_shop, "sale_documents")
    for batch_id in range(3):
        batch = documents.filter(F.pmod("document_id", F.lit(3)) == batch_id)
        IncrementalCustomerTotals(spark, str(tmp_path)).add(batch, batch_id)
    measures = IncrementalCustomerTotals(spark, str(tmp_path)).measures()
    assert_same_rows(measures.drop("status"), run_sql(odd_shop, "rfm_base"))


def test_compacted_store_is_partitioned_by_month(spark, odd_shop, tmp_path):
    compacted = JOBS["compact_sales_store"](spark, odd_shop, str(tmp_path))
    (june_partition,) = tmp_path.rglob("month=2023-06")
    assert_same_rows(
        spark.read.parquet(str(june_partition)),
        compacted.filter("month = '2023-06'").drop("month"),
    )
