"""Allocate returns to earlier sales in last-in, first-out (LIFO) order.

Returns are never joined to individual sales. Instead, sales increase and returns decrease a running
unit balance per customer and product. A sale's returned units equal the maximum later drawdown from
the balance just after that sale, capped at the units sold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.times import MICROS_PER_DAY, export_time, time_bucket
from tillworks.operators.cleaning import is_complete, line_amount
from tillworks.workspace import materialize

_MATCH_KEYS = ["customer_id", "stock_code"]
_SALE_KEYS = [*_MATCH_KEYS, "invoice_no", "sold_at"]


def net_sales(lines: DataFrame) -> DataFrame:
    """Compute each sale's ``sold_units``, ``returned_units`` and ``net_amount`` after returns.

    A return applies to sales at or before its timestamp, with ties going to the highest invoice
    number. Excess returned units are ignored, and lines without a parseable date are not matched.
    """
    is_return = (F.col("quantity") < 0).alias("is_return")
    events = materialize(
        lines.filter(
            is_complete() & (F.col("unit_price") > 0) & (F.col("quantity") != 0)
        )
        .withColumn("sold_at", export_time(F.col("invoice_date")))
        .groupBy(*_SALE_KEYS, is_return)
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("amount"))
    )
    dated = events.dropna(subset=["sold_at"])
    with_returns = dated.join(
        dated.filter("is_return").select(*_MATCH_KEYS).distinct(), _MATCH_KEYS
    )
    returned_units = F.least("units", F.zeroifnull("drop"))
    return (
        events.filter(~F.col("is_return"))
        .join(_max_balance_drawdowns(with_returns), _SALE_KEYS, "left")
        .select(
            *_SALE_KEYS,
            F.col("units").alias("sold_units"),
            returned_units.alias("returned_units"),
            (
                F.col("amount") * ((F.col("units") - returned_units) / F.col("units"))
            ).alias("net_amount"),
        )
    )


def _max_balance_drawdowns(events: DataFrame) -> DataFrame:
    """Find the sales followed by a balance drawdown, with the maximum drawdown as ``drop``.

    Running balances are computed within each day and then across daily aggregates, so no task has
    to sort the full history of a skewed customer-product key.
    """
    day_keys = [*_MATCH_KEYS, "day"]
    order_by = ["sold_at", "is_return", "invoice_no"]
    day_window = Window.partitionBy(*day_keys)
    pair_window = Window.partitionBy(*_MATCH_KEYS)
    balances = materialize(
        events.withColumn("day", time_bucket(F.col("sold_at"), MICROS_PER_DAY))
        .withColumn("balance", F.sum("units").over(day_window.orderBy(*order_by)))
        .withColumn(
            "low", F.min("balance").over(day_window.orderBy(*map(F.desc, order_by)))
        )
    )
    later_days = pair_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    min_later_balance = F.min(F.col("opening") + F.col("low")).over(later_days) - F.col(
        "opening"
    )
    daily_summary = (
        balances.groupBy(*day_keys)
        .agg(F.sum("units").alias("units"), F.min("low").alias("low"))
        .withColumn(
            "opening", F.sum("units").over(pair_window.orderBy("day")) - F.col("units")
        )
        .select(*day_keys, min_later_balance.alias("later_low"))
    )
    return (
        balances.filter(~F.col("is_return"))
        .join(daily_summary, day_keys)
        .select(
            *_SALE_KEYS, (F.col("balance") - F.least("low", "later_low")).alias("drop")
        )
        .filter(F.col("drop") > 0)
    )
