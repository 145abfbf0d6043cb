"""End-to-end job tests on small synthetic inputs with hand-computed expected results."""

import math

import pytest

from tests.support import assert_same_rows, utc, write_tables
from tillworks.plans.catalog import JOBS

MAY, JUNE, JULY = (utc(f"2023-0{month}-01T23:30") for month in (5, 6, 7))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def line(
    customer=1, code="a", quantity=1, price=2.0, date="1/5/2023 8:07", export="one"
) -> tuple:
    return "100", code, "MUG", quantity, date, price, customer, "X", export


def sales(*rows: tuple) -> list[dict]:
    columns = ("document_id", "stock_code", "customer_id", "invoice_date")
    return [
        dict(zip(columns, (document_id, *row))) for document_id, row in enumerate(rows)
    ]


def make_recommendations(*lists: tuple) -> list[tuple]:
    """Build documents from (customer, codes, time) tuples, rating earlier codes higher."""
    entries = [
        (customer, code, time) for customer, codes, time in lists for code in codes
    ]
    return [
        (n, customer, code, -float(n), time)
        for n, (customer, code, time) in enumerate(entries)
    ]


def test_cleaning_report(run):
    incomplete = [
        line(customer=None),
        line(price=math.nan),
        line(date=None, quantity=-1),
    ]
    non_positive = [line(quantity=0), line(price=-1.0, date="never")]
    retained = [line(), line(), line(code=" "), line(date="2/30/2023 8:07")]
    actual = run(
        "cleaning_report", invoice_lines=[*incomplete, *non_positive, *retained]
    )
    assert_same_rows(actual, [(9, 3, 6, 2, 4, 1)])


def test_customer_index(run):
    lines = [
        line(9400),
        line(9400),
        line(10002),
        line(0),
        line(0, quantity=2),
        line(5, price=0.0),
    ]
    actual = run("customer_index", invoice_lines=lines)
    assert_same_rows(actual, [(0, 2, 0), (10002, 1, 1), (9400, 1, 2)])


def test_product_catalog(run):
    documents = [
        {
            "document_id": 7,
            "stock_code": "a",
            "description": "LATER",
            "unit_price": 1.0,
        },
        {"document_id": 3, "stock_code": "a", "unit_price": 2.0, "country": "X"},
        {"document_id": 9, "stock_code": "a ", "description": "SPACED"},
        {"document_id": 1, "description": "NO CODE"},
    ]
    actual = run("product_catalog", sale_documents=documents)
    assert_same_rows(
        actual, [("a", 3, None, 2.0, "X"), ("a ", 9, "SPACED", None, None)]
    )


def test_rating_baselines(run):
    # Customer 1 has ratings a=3 and b=1; customer 2 has rating a=2.
    ratings = {(1, "a"): 3, (1, "b"): 1, (2, "a"): 2}
    lines = [
        line(*pair, quantity=n + 1)
        for pair, rating in ratings.items()
        for n in range(rating)
    ]
    expected = [
        ("overall_mean", 3, 0, math.sqrt((1.5**2 + 1.5**2 + 0) / 3), 1.0),
        ("customer_mean", 2, 1, 2.0, 2.0),
        ("product_mean", 2, 1, 1.0, 1.0),
    ]
    assert_same_rows(run("rating_baselines", invoice_lines=lines), expected)


def test_export_overlap_audit(run):
    lines = [line(quantity=5, export=name) for name in "aaabb"]
    lines += [line(customer=None, export=name) for name in "ab"] + [line(export="c")]
    expected = [
        ("a", "b", 4, 3, 2, 3, 20.0),
        ("a", "c", 4, 1, 0, 0, 0),
        ("b", "c", 3, 1, 0, 0, 0),
    ]
    assert_same_rows(run("export_overlap_audit", invoice_lines=lines), expected)


def test_recommendation_coverage(run):
    actual = run(
        "recommendation_coverage",
        sale_documents=sales("a", "a", "b", "c", "d", (None,)),
        recommendation_documents=make_recommendations(
            (1, "aab", MAY), (2, "az", MAY), (1, "z", JUNE)
        ),
    )
    # In May, the four products are recommended to 0, 0, 1 and 2 customers.
    gini = (1 * 1 + 3 * 2) / (4 * 3)
    assert_same_rows(
        actual, [(MAY.date(), 4, 1, 2, 0.5, gini), (JUNE.date(), 1, 1, 0, 0.0, None)]
    )


def test_recommendation_ranking_metrics(run):
    next_day = "2023-06-01T20:00:00.000-05:00"
    same_day = "2023-06-02T02:45:00.000+03:00"
    purchases = [
        *((code, 1, next_day) for code in "bbxy"),
        ("a", 1, same_day),
        ("a", 2, same_day),
    ]
    actual = run(
        "recommendation_ranking_metrics",
        sale_documents=sales(*purchases),
        recommendation_documents=make_recommendations(
            (1, "x", MAY), (1, "abc", JUNE), (2, "a", JUNE)
        ),
    )
    rank2_discount = 1 / math.log2(3)
    assert_same_rows(
        actual, [(1, 3, 1, 0.1, 1 / 3, rank2_discount / (1 + rank2_discount + 1 / 2))]
    )


def test_recommendation_drift(run):
    documents = make_recommendations(
        (1, "abc", MAY), (1, "bbd", JULY), (2, "a", JUNE), (2, "a", JULY), (3, "a", MAY)
    )
    may = MAY.date()
    june = JUNE.date()
    july = JULY.date()
    expected = [(1, july, may, 1, 1, 2, 0.25), (2, july, june, 1, 0, 0, 1.0)]
    assert_same_rows(
        run("recommendation_drift", recommendation_documents=documents), expected
    )
