"""Compare sketch-based approximate reports with exact values."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillworks.operators.sales import estimated_reach
from tillworks.plans import analysis, store
from tillworks.sources.inputs import read_table


def parse_timestamps(values: pd.Series) -> pd.Series:
    return pd.to_datetime(
        values, format="%Y-%m-%dT%H:%M:%S.%f%z", utc=True, errors="coerce"
    )


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_reach_is_within_five_percent(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    sales = read_table(spark, data_dir, "sale_documents").toPandas()
    sales["month"] = parse_timestamps(sales.invoice_date).dt.strftime("%Y-%m")
    sales = sales.dropna(subset=["country", "month"])
    rows = collect_sorted_rows(analysis.approx_monthly_reach(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == sales.groupby(
        ["country", "month"]
    ).size().to_dict()
    for country, month, _, *estimates in rows:
        cumulative = sales[(sales.country == country) & (sales.month <= month)]
        monthly = cumulative[cumulative.month == month]
        exact = [
            monthly.customer_id.nunique(),
            monthly.invoice_no.nunique(),
            cumulative.customer_id.nunique(),
        ]
        assert estimates == pytest.approx(exact, rel=0.05)


def test_reach_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    sales = spark.range(600_000).select(
        F.lit("Norvalia").alias("country"),
        F.format_string("2023-0%d-01T00:00:00.000Z", F.col("id") % 2 + 1).alias(
            "invoice_date"
        ),
        F.col("id").alias("customer_id"),
        F.lit(None).cast("string").alias("invoice_no"),
    )
    january, february = (row[3:] for row in collect_sorted_rows(estimated_reach(sales)))
    assert january == pytest.approx((300_000, 0, 300_000), rel=0.03)
    assert february == pytest.approx((300_000, 0, 600_000), rel=0.03)


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_delay_quantile_rank_error_is_within_one_percent(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    raw_messages = read_table(spark, data_dir, "topic_messages").toArrow().to_pandas()
    messages = raw_messages.merge(
        store.decode_topic_messages(spark, data_dir).toPandas()
    )
    messages["delay"] = (
        messages.logged_at - parse_timestamps(messages.invoice_date)
    ).dt.total_seconds()
    delays_by_day = messages.groupby(
        messages.logged_at.dt.tz_convert("UTC").dt.date
    ).delay
    rows = collect_sorted_rows(store.approx_message_delay(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (day, len(delays), delays.count()) for day, delays in delays_by_day
    ]
    for (_, _, delay_count, max_delay, *quantiles), (_, delays) in zip(
        rows, delays_by_day
    ):
        if not delay_count:
            assert [max_delay, *quantiles] == [None] * 3
            continue
        sorted_delays = sorted(delays.dropna())
        assert max_delay == pytest.approx(sorted_delays[-1])
        for probability, value in zip((0.5, 0.95), quantiles):
            lower_bound = sorted_delays[
                max(math.floor((probability - 0.01) * delay_count), 1) - 1
            ]
            upper_bound = sorted_delays[
                min(math.ceil((probability + 0.01) * delay_count) + 1, delay_count) - 1
            ]
            assert lower_bound - 1e-6 <= value <= upper_bound + 1e-6
