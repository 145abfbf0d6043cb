"""End-to-end pipeline and CLI tests, from CSV ingestion through storage to analysis."""

import logging
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows, run_sql
from tillworks import cli
from tillworks.operators.als_settings import AlsSettings
from tillworks.plans import analysis, serving
from tillworks.plans.catalog import JOBS
from tillworks.plans.end_to_end import (
    Deployment,
    end_to_end_run,
    live_store_analysis,
    live_store_lookup,
)
from tillworks.sources.inputs import read_table
from tillworks.sources.tables import ConnectorTable
from tillworks.streaming.store import BatchLog

HEADER = "No,Code,Name,Qty,Date,Price,Customer,Country"


def export(path, description: str = "MUG", lines: int = 36) -> str:
    """Write a synthetic CSV export with valid lines worth 5.0 each, plus one product return."""
    sales = [
        f"{n // 3},P{n % 4},{description},2,1/5/2023 8:07,2.5,{n % 3 + 1}.0,X"
        for n in range(lines)
    ]
    path.write_text("\n".join([HEADER, *sales, "C1,P0,MUG,-1,1/5/2023 8:07,2.5,1,X"]))
    return str(path)


class FailingLog(BatchLog):
    """Fails the stream after the second micro-batch is written but before it is checkpointed."""

    def add(self, batch_id: int, record_count: int) -> int:
        if batch_id == 1:
            raise OSError("made-up outage")
        return super().add(batch_id, record_count)


def test_stage_counts_match_input(spark, medium_shop, caplog):
    with caplog.at_level(logging.INFO, "tillworks"):
        run = end_to_end_run(spark, medium_shop).first()
    loaded = run_sql(medium_shop, "csv_ingest_union").to_pandas()
    clean = loaded.dropna().query("quantity > 0 and unit_price > 0")
    rating_counts = clean.groupby("customer_id").stock_code.nunique()
    assert run[:5] == (
        len(loaded),
        len(clean),
        len(rating_counts),
        clean.stock_code.nunique(),
        rating_counts.sum(),
    )
    assert run.published == run.stored == len(clean)
    assert run.stored_amount == pytest.approx((clean.quantity * clean.unit_price).sum())
    assert (
        (rating_counts >= 20).sum() <= run.recommended_customers <= len(rating_counts)
    )
    assert run.recommendations == 10 * run.recommended_customers and run.rmse > 0
    for name, row_count in loaded.export_name.value_counts().items():
        assert f"export {name}: {row_count} rows" in caplog.text
    assert f"{len(loaded.dropna())} without nulls, {len(clean)} kept" in caplog.text


def test_pipeline_handles_empty_input(spark, empty_shop):
    assert collect_sorted_rows(end_to_end_run(spark, empty_shop)) == [
        (0, 0, 0, 0, 0, None, 0, 0, 0, 0, 0.0)
    ]


def test_failed_run_resumes_and_analysis_includes_later_deliveries(spark, tmp_path):
    deployment = Deployment.on_files(spark, str(tmp_path / "shop"), batch_size=16)
    first_delivery = {"year": export(tmp_path / "first.csv")}
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        replace(
            deployment, batch_log=FailingLog(spark, deployment.batch_log.table.path)
        ).run(first_delivery)
    assert 0 < deployment.sales.read().count() < 36

    resumed = deployment.run(first_delivery).first()
    assert (resumed.published, resumed.stored, resumed.stored_amount) == (36, 36, 180.0)
    assert deployment.recommendations.read().count() == resumed.recommendations
    assert deployment.batch_log.summary().first().running_total == 36

    second_delivery = {"year": export(tmp_path / "second.csv", "A NEW NAME", lines=8)}
    with pytest.raises(ValueError, match="new number"):
        deployment.run(second_delivery)
    assert deployment.run(second_delivery, delivery=1).first().stored == 44

    snapshot_dir = str(tmp_path / "tables")
    deployment.snapshot(snapshot_dir)
    assert collect_sorted_rows(analysis.monthly_sales(spark, snapshot_dir)) == [
        ("2023-01", 220.0)
    ]
    enriched_df = serving.recommendations_enriched(spark, snapshot_dir, customer_id=2)
    assert collect_sorted_rows(
        enriched_df.select("customer_id", "description").distinct()
    ) == [(2, "MUG")]
    assert read_table(spark, snapshot_dir, "topic_messages").count() == 44
    assert read_table(spark, snapshot_dir, "customer_factors").dropna().count() == 3


@pytest.mark.parametrize("source", [None, "orc", "json"])
def test_lookups_and_reports_read_directly_from_stores(spark, tmp_path, source):
    deployment = Deployment.on_files(spark, str(tmp_path / "shop"))
    if source:
        store = ConnectorTable(spark, source, {"path": str(tmp_path / "lists")})
        deployment = replace(deployment, recommendations=store)
    first_delivery = {"year": export(tmp_path / "first.csv")}
    fast_settings = AlsSettings(iterations=2)
    runs = [
        deployment.run(first_delivery, settings=fast_settings, list_length=3).first()
        for _ in range(2)
    ]
    assert runs[0] == runs[1]
    assert runs[1].recommendations == deployment.recommendations.read().count() == 9

    deployment.run(
        {"year": export(tmp_path / "second.csv", "RENAMED")},
        1,
        fast_settings,
        list_length=2,
    )
    requests = make_dataframe(
        spark, "lookup_requests", [(1, None, " 2"), (2, None, "x"), (3, None, "77")]
    )
    assert collect_sorted_rows(
        deployment.look_up(requests).drop("stock_code", "predicted_rating")
    ) == [
        (1, 1, "ok", 2, "MUG", "2.5", "X"),
        (1, 2, "ok", 2, "MUG", "2.5", "X"),
        (2, None, "invalid", None, None, None, None),
        (3, None, "none", 77, None, None, None),
    ]
    report = collect_sorted_rows(deployment.report(customer_id=2))
    assert ("monthly_sales", 1, "2023-01", 360.0) in report
    assert sum(row[0] == "customer_recommendations" for row in report) == 3 + 2


def test_live_lookup_returns_top_five_products_with_details_from_single_line(
    spark, medium_shop
):
    responses = (
        live_store_lookup(spark, medium_shop)
        .toArrow()
        .to_pandas(integer_object_nulls=True)
    )
    clean = run_sql(medium_shop, "csv_ingest_union").drop_null().to_pandas()
    clean = clean.query("quantity > 0 and unit_price > 0").astype({"unit_price": str})
    assert (
        responses.request_id.nunique()
        == read_table(spark, medium_shop, "lookup_requests").count()
    )
    ok_responses = responses.query("status == 'ok'").sort_values(
        ["request_id", "position"]
    )
    assert (
        ok_responses.position.tolist()
        == [1, 2, 3, 4, 5] * ok_responses.request_id.nunique()
    )
    assert ok_responses.groupby(
        "request_id"
    ).predicted_rating.is_monotonic_decreasing.all()
    detail_cols = ["stock_code", "description", "unit_price", "country"]
    product_details = ok_responses[detail_cols].drop_duplicates()
    assert product_details.stock_code.is_unique
    assert len(product_details.merge(clean[detail_cols].drop_duplicates())) == len(
        product_details
    )
    rating_counts = (
        clean.query("customer_id != 0").groupby("customer_id").stock_code.nunique()
    )
    frequent_customers = set(rating_counts[rating_counts >= 20].index) & set(
        responses.customer_id
    )
    assert frequent_customers and frequent_customers <= set(
        ok_responses.customer_id
    ) <= set(rating_counts.index)


def test_live_lookup_and_analysis_handle_empty_stores(spark, empty_shop):
    assert collect_sorted_rows(live_store_lookup(spark, empty_shop)) == []
    expected = run_sql(empty_shop, "customer_analysis_report")
    assert_same_rows(live_store_analysis(spark, empty_shop), expected)


def test_cli_configures_sources_sinks_and_checkpoint(spark, tmp_path):
    deployment_args = [
        *(str(tmp_path / "shop"), "--checkpoint", str(tmp_path / "progress")),
        *("--sales-format", "json", "--sales-option", f"path={tmp_path / 'documents'}"),
    ]
    export_args = [
        f"--export={name}={export(tmp_path / name)}" for name in ("one", "two", "three")
    ]
    cli.main(
        ["load", *deployment_args, *export_args, "--save", str(tmp_path / "counts")]
    )
    cli.main(["consume", *deployment_args])
    assert spark.read.parquet(str(tmp_path / "counts")).first()[:2] == (111, 108)
    assert spark.read.json(str(tmp_path / "documents")).count() == 108
    assert (tmp_path / "progress" / "commits" / "0").exists()

    cli.main(
        [
            "consume",
            *deployment_args,
            "--view=monthly_sales",
            "--save",
            str(tmp_path / "months"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "months"))) == [
        ("2023-01", 108, 540.0)
    ]
    cli.main(
        ["lookup", *deployment_args, "2", "nobody", "--save", str(tmp_path / "answers")]
    )
    statuses = spark.read.parquet(str(tmp_path / "answers")).select(
        "request_id", "status"
    )
    assert collect_sorted_rows(statuses.distinct()) == [(0, "ok"), (1, "invalid")]
    cli.main(["report", *deployment_args, "--save", str(tmp_path / "report")])
    report = collect_sorted_rows(spark.read.parquet(str(tmp_path / "report")))
    assert ("monthly_sales", 1, "2023-01", 540.0) in report
    cli.main(["snapshot", *deployment_args, str(tmp_path / "tables")])
    assert collect_sorted_rows(
        analysis.monthly_sales(spark, str(tmp_path / "tables"))
    ) == [("2023-01", 540.0)]
    sorted_by_id = collect_sorted_rows(
        serving.customer_recommendations(spark, str(tmp_path / "tables"))
    )
    assert len(sorted_by_id) > 1 and sorted_by_id == sorted(
        sorted_by_id, key=lambda document: -document[3]
    )


def test_cli_accepts_only_job_specific_parameters(spark, odd_shop, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "job",
            "customer_recommendations",
            odd_shop,
            "--customer-id=-3",
            "--save",
            output_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path).select("customer_id").distinct()
    ) == [(-3,)]
    with pytest.raises(SystemExit):
        cli.main(["job", "top_products", odd_shop, "--customer-id=1"])


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(JOBS)
    assert all(description.endswith(".") for _, description in entries)
