"""Tests for LIFO matching of returns to sales, using synthetic invoice lines."""

import random
from collections import defaultdict

from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    utc,
)
from tillworks.operators.returns import net_sales
from tillworks.plans.loading import net_sales_after_returns


def line(
    invoice: str, quantity: int, date: str, price: float = 2.0, customer: int = 1
) -> tuple:
    return invoice, "P", "MUG", quantity, date, price, customer, "X", "one"


def test_return_is_matched_to_most_recent_prior_sales(spark):
    lines = [
        line("C0", -9, "1/1/2023 7:00"),
        line("1", 4, "1/1/2023 8:00"),
        line("1", 1, "1/1/2023 8:00", price=12.0),
        line("2", 3, "1/1/2023 8:00"),
        line("C1", -4, "2/1/2023 8:00"),
        line("3", 2, "3/1/2023 8:00"),
        line("4", 6, "never"),
        line("C2", -1, "never"),
        line("C3", -1, "4/1/2023 8:00", price=0.0),
    ]
    actual = net_sales(make_dataframe(spark, "invoice_lines", lines))
    expected = [
        ("1", 5, 1, 16.0),
        ("2", 3, 3, 0.0),
        ("3", 2, 0, 4.0),
        ("4", 6, 0, 12.0),
    ]
    assert_same_rows(actual.drop("customer_id", "stock_code", "sold_at"), expected)


def test_net_sales_matches_lifo_reference_on_random_data(spark):
    rng = random.Random(0)
    lines = []
    events = defaultdict(int)
    for _ in range(1500):
        customer = rng.randrange(20)
        day = rng.randint(1, 6)
        hour = rng.randrange(3)
        invoice = str(rng.randrange(3))
        quantity = rng.choice([1, 2, 5, -1, -2, -6])
        lines.append(
            line(invoice, quantity, f"1/{day}/2023 {hour}:00", customer=customer)
        )
        events[
            customer, utc(f"2023-01-0{day}T0{hour}:00"), quantity < 0, invoice
        ] += abs(quantity)
    stacks = defaultdict(list)
    returned = defaultdict(int)
    for event, units in sorted(events.items()):
        customer, _, is_return, _ = event
        for _ in range(units):
            if not is_return:
                stacks[customer].append(event)
            elif stacks[customer]:
                returned[stacks[customer].pop()] += 1
    expected = [
        (
            event[0],
            "P",
            event[3],
            event[1],
            units,
            returned[event],
            2.0 * (units - returned[event]),
        )
        for event, units in events.items()
        if not event[2]
    ]
    assert_same_rows(net_sales(make_dataframe(spark, "invoice_lines", lines)), expected)


def test_sold_units_reconcile_with_clean_sales(spark, odd_shop, empty_shop):
    sold_units = (
        net_sales_after_returns(spark, odd_shop).groupBy().sum("sold_units").first()[0]
    )
    assert sold_units == sum(run_sql(odd_shop, "clean_sales")["quantity"].to_pylist())
    assert collect_sorted_rows(net_sales_after_returns(spark, empty_shop)) == []
