"""Clean the combined exports and report on the rows that cleaning removes.

A line is clean if none of its values is missing (null or NaN) and both its quantity and its price
are positive. Lines with an unparseable date are kept by default because they are still valid sales.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import all_of
from tillworks.functions.numbers import sum_amounts
from tillworks.functions.times import export_time, format_month, utc_month
from tillworks.schemas import DOUBLE, EXPORTED_LINE


def is_present(name: str) -> Column:
    """Return whether the named column is neither null nor NaN."""
    not_null = F.col(name).isNotNull()
    return (
        not_null & ~F.isnan(name)
        if EXPORTED_LINE[name].dataType == DOUBLE
        else not_null
    )


def is_complete() -> Column:
    """Return whether a line has a value in every column."""
    return all_of(is_present(name) for name in EXPORTED_LINE.names)


def is_clean() -> Column:
    """Return whether a line is complete and has a positive quantity and price."""
    return is_complete() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def line_amount() -> Column:
    """Return quantity times unit price, unrounded."""
    return F.col("quantity") * F.col("unit_price")


def clean_lines(lines: DataFrame, drop_unreadable_dates: bool = False) -> DataFrame:
    """Filter to clean lines, parse the timestamp and add ``total_amount``. Duplicates are kept."""
    cleaned = (
        lines.filter(is_clean())
        .select(*EXPORTED_LINE.names, line_amount().alias("total_amount"))
        .withColumn("invoice_date", export_time(F.col("invoice_date")))
    )
    return cleaned.dropna(subset=["invoice_date"]) if drop_unreadable_dates else cleaned


def stage_counts() -> dict[str, Column]:
    """Return named aggregate expressions for the row count at each cleaning stage."""
    return {
        "initial_rows": F.count("*"),
        "after_nulls": F.count_if(is_complete()),
        "final_rows": F.count_if(is_clean()),
    }


def cleaning_counts(lines: DataFrame) -> DataFrame:
    """Return a one-row summary of how many lines each step removes, computed in a single pass."""
    initial_count, complete_count, final_count = stage_counts().values()
    invalid_date_count = F.count_if(
        is_clean() & export_time(F.col("invoice_date")).isNull()
    )
    return lines.agg(
        initial_count.alias("initial_rows"),
        (initial_count - complete_count).alias("removed_nulls"),
        complete_count.alias("after_nulls"),
        (complete_count - final_count).alias("removed_not_positive"),
        final_count.alias("final_rows"),
        invalid_date_count.alias("unreadable_dates"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cleaning drops, unchanged, with the first ``reason`` that applies."""
    reason = (
        F.when(~is_complete(), "missing_value")
        .when(F.col("quantity") <= 0, "quantity_not_positive")
        .otherwise("price_not_positive")
    )
    missing = F.concat_ws(
        ",", *(F.when(~is_present(name), name) for name in EXPORTED_LINE.names)
    )
    return lines.filter(~is_clean()).withColumns(
        {"reason": reason, "missing_columns": missing}
    )


def monthly_impact(lines: DataFrame) -> DataFrame:
    """Return the revenue that cleaning retains and the amounts it excludes, per month."""
    category = (
        F.when(F.col("quantity") <= 0, "returned")
        .when(F.col("customer_id").isNull(), "guest")
        .when(~is_complete(), "incomplete")
        .otherwise("kept")
    )
    amounts = [
        sum_amounts(F.when(category == name, line_amount())).alias(f"{name}_amount")
        for name in ("kept", "guest", "incomplete", "returned")
    ]
    return (
        lines.filter(
            is_present("quantity")
            & is_present("unit_price")
            & (F.col("unit_price") > 0)
        )
        .groupBy(utc_month(export_time(F.col("invoice_date"))).alias("month"))
        .agg(*amounts, sum_amounts(line_amount()).alias("net_amount"))
        .withColumn("month", F.coalesce(format_month(F.col("month")), F.lit("unknown")))
    )
