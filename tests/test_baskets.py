"""Tests that co-occurrence counts are independent of tile and task partitioning."""

import pytest

from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows, run_sql
from tillworks.operators import baskets
from tillworks.operators.cooccurrence import Blocking
from tillworks.plans.steps import read_clean_lines

TINY_BLOCKS = Blocking(width=6, bands=2, min_task_work=500, max_task_work=500)


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("bought_together", baskets.companion_products),
        ("approx_frequent_pairs", baskets.frequent_pairs),
        ("item_neighbour_recommendations", baskets.neighbour_recommendations),
    ],
)
def test_matches_reference_sql_with_many_tiles_and_tasks(
    spark, odd_shop, name, operator
):
    result_df = operator(read_clean_lines(spark, odd_shop), blocking=TINY_BLOCKS)
    assert_same_rows(result_df, run_sql(odd_shop, name))


def test_invoice_containing_every_product_is_fully_counted(spark):
    codes = [f"{number:04}" for number in range(5000)]
    lines = [("huge", code) for code in codes] + [("small", "4998"), ("small", "4999")]
    lines_df = make_dataframe(spark, "invoice_no string, stock_code string", lines)
    result_df = baskets.companion_products(lines_df, 2)
    expected = {code: [("0000", 1), ("0001", 1)] for code in codes} | {
        "0000": [("0001", 1), ("0002", 1)],
        "0001": [("0000", 1), ("0002", 1)],
        "4998": [("4999", 2), ("0000", 1)],
        "4999": [("4998", 2), ("0000", 1)],
    }
    assert [row[2:4] for row in collect_sorted_rows(result_df)] == [
        row for c in codes for row in expected[c]
    ]


def test_frequent_pairs_min_support_is_inclusive(spark):
    invoices = ["ab"] * 7 + ["cd"] * 6 + ["c", "d"] + ["e"] * 85
    lines = [
        (str(number), code)
        for number, codes in enumerate(invoices)
        for code in codes * 2
    ]
    lines_df = make_dataframe(spark, "invoice_no string, stock_code string", lines)
    assert collect_sorted_rows(baskets.frequent_pairs(lines_df, min_support=0.07)) == [
        ("a", "b", 7, 100)
    ]
