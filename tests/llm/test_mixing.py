"""Test source mixing: target rates, Poisson counts, deterministic order and no Python UDFs."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import assert_same_rows, make_dataframe
from tillworks.llm.mixing import mix_sources, compute_sampling_rates, poisson_resample
from tillworks.session import session_settings


@pytest.fixture
def docs(spark):
    source = F.when(F.col("id") < 16_000, "web").when(F.col("id") < 20_000, "books")
    columns = {"doc_id": F.col("id"), "text": F.lit("four"), "source": source}
    return spark.range(21_000).withColumns(columns).drop("id")


def test_sampling_rates_follow_temperature_or_explicit_weights(docs):
    expected_by_size = [("web", 80_000, 4 / 7, 0.75), ("books", 20_000, 2 / 7, 1.5)]
    assert_same_rows(
        compute_sampling_rates(docs), [*expected_by_size, (None, 5000, 1 / 7, 3.0)]
    )
    weighted_df = compute_sampling_rates(
        docs, {"books": 3, None: 1, "absent": 5}, epochs=2
    )
    expected_by_weight = [("web", 0.0), ("books", 7.875), (None, 10.5)]
    assert_same_rows(weighted_df.select("source", "rate"), expected_by_weight)
    assert mix_sources(docs, {}).count() == 0
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs, {"web": -1})


def test_replica_counts_are_poisson_at_low_and_high_rates(spark, docs):
    rates_df = make_dataframe(
        spark, "source string, rate double", [("web", 1.5), (None, 900.0)]
    )
    mixed_df = poisson_resample(docs.filter("doc_id < 20300"), rates_df)
    counts = dict(mixed_df.groupBy("doc_id").agg(F.count_distinct("replica")).collect())
    low_rate_histogram = Counter(counts.get(doc_id, 0) for doc_id in range(16_000))
    for count in range(6):
        expected_prob = math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert low_rate_histogram[count] / 16_000 == pytest.approx(
            expected_prob, abs=0.012
        )
    high_rate_counts = [counts[doc_id] for doc_id in range(20_000, 20_300)]
    assert np.mean(high_rate_counts) == pytest.approx(900, abs=6)
    assert np.var(high_rate_counts) == pytest.approx(900, rel=0.3)


def test_output_order_is_random_and_depends_only_on_seed(docs):
    def collect_mixed_ids(df, seed):
        return np.asarray(
            mix_sources(df, seed=seed).select("doc_id").toArrow()["doc_id"]
        )

    doc_ids = collect_mixed_ids(docs, 1)
    assert np.array_equal(doc_ids, collect_mixed_ids(docs.repartition(5), 1))
    assert not np.array_equal(doc_ids[:100], collect_mixed_ids(docs, 2)[:100])
    for chunk in np.array_split(doc_ids, 5):
        assert np.mean(chunk < 16_000) == pytest.approx(4 / 7, abs=0.03)
    assert np.mean(np.diff(doc_ids) == 0) < 0.001


def test_mixes_edge_cases_and_conflicting_columns_without_python_udfs(spark, capsys):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (50, "twice"), (50, "twice")]
    docs = add_conflicting_columns(
        documents(spark, rows), "rate", "part", "pos", "row", "size", "Replica"
    )
    mixed_df = mix_sources(docs, epochs=30)
    counts = Counter(
        (row.doc_id, row.text) for row in mixed_df.collect() if row.rate == "mine"
    )
    assert counts.keys() == set(rows) and counts[50, "twice"] % 2 == 0
    mixed_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "InArrow" not in plan


def test_skewed_source_is_salted_without_broadcast_and_matches_unsalted_result(
    spark, capsys
):
    source = F.when(F.col("id") % 3 > 0, F.col("id").cast("string"))
    columns = {"doc_id": F.col("id"), "text": F.lit("four"), "source": source}
    docs = spark.range(900).withColumns(columns)
    rates_df = compute_sampling_rates(docs, temperature=1.1)
    unsalted_rows = poisson_resample(docs, rates_df.drop("size")).collect()
    assert sum(row.source is None for row in unsalted_rows) > 100
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = poisson_resample(docs, rates_df)
        mixed_df.explain()
        assert re.search(r"Exchange hashpartitioning\(.*salt", capsys.readouterr().out)
        assert mixed_df.collect() == unsalted_rows
