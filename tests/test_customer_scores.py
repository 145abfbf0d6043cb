"""Tests for exact RFM scores against pandas, and error bounds for approximation and clustering."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows, run_sql
from tillworks.operators import rfm
from tillworks.operators.rfm_clusters import cluster_customers
from tillworks.operators.rfm_history import score_migration
from tillworks.plans import analysis

RFM_SCHEMA = "customer_id bigint, recency bigint, frequency bigint, monetary double"
RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]


def customers(count: int) -> list[tuple]:
    """Generate RFM rows with distinct recency and monetary values, mostly one-time buyers."""
    rng = np.random.default_rng(count)
    columns = (
        rng.permutation(count) + 2**60,
        rng.permutation(count),
        rng.choice([1, 1, 1, 1, 2, 9], count),
        rng.lognormal(size=count),
    )
    return list(zip(*(column.tolist() for column in columns)))


def assert_quartiles_within_tolerance(scored: pd.DataFrame) -> None:
    scored = scored.sort_values(["frequency", "customer_id"]).assign(
        place=range(len(scored))
    )
    quartiles = {
        "recency": 5 - scored.r_score,
        "place": scored.f_score,
        "monetary": scored.m_score,
    }
    for name, quartile in quartiles.items():
        values = scored[name].dropna()
        tolerance = 0.01 + 1 / len(values)
        for bucket, quantile in enumerate([0.25, 0.5, 0.75], 1):
            low, high = values.quantile(
                [max(quantile - tolerance, 0), min(quantile + tolerance, 1)]
            )
            below = values[quartile <= bucket]
            above = values[quartile > bucket]
            assert (below <= high).all() and (above > max([low, *below])).all()


def test_scores_match_pandas_for_all_group_sizes_modulo_four(spark):
    sizes = [5, 6, 7, 8, 9, 10, 11, 1501]
    rows = [(*row, size) for size in sizes for row in customers(size)]
    scored = rfm.score_customers(
        make_dataframe(spark, f"{RFM_SCHEMA}, shop int", rows), ["shop"]
    ).toPandas()
    assert len(scored) == len(rows)
    for _, group in scored.sort_values("customer_id").groupby("shop"):
        ranks = group.frequency.rank(method="first")
        assert list(group.r_score) == list(4 - pd.qcut(group.recency, 4, labels=False))
        assert list(group.f_score) == list(1 + pd.qcut(ranks, 4, labels=False))
        assert list(group.m_score) == list(1 + pd.qcut(group.monetary, 4, labels=False))


def test_handles_duplicate_bin_edges_and_null_recency(spark):
    tied_df = make_dataframe(spark, RFM_SCHEMA, [(1, None, 1, 5.0), (2, None, 1, 5.0)])
    scores = [row[4:] for row in collect_sorted_rows(rfm.score_customers(tied_df))]
    assert scores == [(None, 1, 1, None, 2), (None, 4, 1, None, 5)]


def test_outlier_date_adds_only_one_month_to_history(spark):
    sales = [
        {
            "document_id": n,
            "customer_id": n,
            "invoice_date": f"{month}-01T00:00:00.000Z",
        }
        for n, month in enumerate(["0001-01", "2023-05", "9999-12"])
    ]
    migration_df = (
        score_migration(make_dataframe(spark, "sale_documents", sales))
        .groupBy("month")
        .sum("customers")
    )
    assert collect_sorted_rows(migration_df) == [
        ("0001-01", 1),
        ("2023-05", 2),
        ("9999-12", 3),
    ]


@pytest.mark.parametrize(
    "totals", [[7], [3, 6, 6, 9, 12], [2, 7, 12], [4, 5, 6, 7, 8, 9, 10]]
)
def test_histogram_matches_numpy(spark, totals):
    counts, edges = np.histogram(totals, bins=12)
    histogram_df = rfm.score_histogram(
        make_dataframe(spark, "rfm_score int", [(total,) for total in totals])
    )
    assert_same_rows(histogram_df, list(zip(range(12), edges, edges[1:], counts)))


@pytest.mark.parametrize("count", [1, 2, 3, 7, 30_000, 400_000])
def test_approximate_quartiles_are_within_one_percent(spark, count):
    rfm_df = make_dataframe(spark, RFM_SCHEMA, customers(count))
    assert_quartiles_within_tolerance(
        rfm.score_customers_approximately(rfm_df).toPandas()
    )


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_approximate_job_returns_exact_rfm_metrics(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    scored_df = analysis.approx_rfm_scores(spark, data_dir)
    assert_same_rows(scored_df.select(*RFM_COLUMNS), run_sql(data_dir, "rfm_base"))
    assert_quartiles_within_tolerance(scored_df.toPandas())


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_clusters_converge_and_are_ordered_by_spend(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    clustered = analysis.rfm_clusters(spark, data_dir).toPandas()
    assert len(clustered) == len(run_sql(data_dir, "rfm_base").drop_null())
    log_features = np.log1p(clustered[RFM_COLUMNS[1:]].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(clustered.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert clustered.groupby("cluster").monetary.mean().is_monotonic_increasing
    assert np.allclose(
        clustered.distance, distances[clustered.index, clustered.cluster]
    )
    assert (distances.argmin(axis=1) == clustered.cluster).mean() >= 0.98
    assert (clustered.distance**2).sum() <= (points**2).to_numpy().sum() / 2


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct):
    spends = [*range(distinct), *[0] * (200 if distinct else 0)]
    rows = [
        (customer_id, 3, 1, float(spend)) for customer_id, spend in enumerate(spends)
    ]
    clustered = collect_sorted_rows(
        cluster_customers(make_dataframe(spark, RFM_SCHEMA, rows))
    )
    assert len(clustered) == len(rows)
    assert {row[4] for row in clustered} == set(range(min(distinct, 4)))


def test_non_finite_amounts_produce_finite_distances(spark):
    non_finite_rows = [
        (n, 1, 1, amount) for n, amount in enumerate([np.inf, -np.inf, np.nan])
    ]
    clustered = collect_sorted_rows(
        cluster_customers(
            make_dataframe(spark, RFM_SCHEMA, customers(30) + non_finite_rows)
        )
    )
    assert len(clustered) == 33 and np.isfinite([row[5] for row in clustered]).all()
