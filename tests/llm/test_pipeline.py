"""Integration tests for the corpus pipeline, including empty inputs and task failures."""

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    add_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    list_scratch_tables,
)
from tillworks.llm import queries
from tillworks.llm.scratch import prefer_small_batches
from tillworks.parallelism import run_concurrently
from tillworks.workspace import materialize

JOBS = [
    queries.license_scan,
    queries.packed_sequences,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.substring_dedup,
    queries.jaccard_classes,
    queries.quality_rules,
    queries.language_model_scores,
    corpus_pipeline.run,
]
PAGE = random_text(1, 200)
OTHER = random_text(2, 200)
ROWS = [
    (1, PAGE),
    (2, PAGE),
    (3, replace_random_words(PAGE, 3, 1)),
    (4, OTHER),
    (4, OTHER),
    (5, f"{random_text(5, 100)} {random_text(2, 60)}"),
    (6, random_text(1, 70)),
    (None, random_text(7, 30)),
    *enumerate(EDGE_CASE_TEXTS, 10),
]


def stored(data_dir, rows) -> str:
    pq.write_table(
        make_arrow_table(StructType.fromDDL(DOCUMENT_SCHEMA), rows),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark):
    conflicting_columns = (
        "row",
        "kept",
        "n_words",
        "n_removed",
        "replica",
        "shuffle_key",
        "token_ids",
    )
    tables = [
        materialize(
            add_conflicting_columns(documents(spark, ROWS), *conflicting_columns)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], "")))
    docs, filtered_df, deduped_df, trimmed_df, mixed_df, encoded_df = tables
    assert all(table.dtypes == docs.dtypes for table in tables[:-1])
    assert_same_rows(
        filtered_df.select("doc_id"), [(n,) for n in (1, 2, 3, 4, 4, 5, 6, None)]
    )
    assert_same_rows(deduped_df.select("doc_id"), [(n,) for n in (1, 4, 5, 6, None)])
    expected = [
        (1, PAGE),
        (4, OTHER),
        (5, random_text(5, 100) + " "),
        (None, random_text(7, 30)),
    ]
    assert_same_rows(
        trimmed_df.select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected],
    )
    assert {*mixed_df.select("doc_id", "text").collect()} <= {
        *expected
    } and mixed_df.count() > 0
    assert_same_rows(encoded_df.select("doc_id"), mixed_df.select("doc_id"))


def test_run_leaves_only_final_result_in_workspace(spark, tmp_path):
    initial_tables = list_scratch_tables(spark)
    result_df = corpus_pipeline.run(spark, stored(tmp_path, ROWS))
    assert set() < {row.doc_id for row in result_df.collect()} <= {1, 4, 5, None}
    assert len(list_scratch_tables(spark) - initial_tables) == 1


def test_intermediate_tables_are_cleaned_up_between_stages(
    spark, tmp_path, monkeypatch
):
    def record_table_count(spark, docs, sf_dir):
        table_counts.append(len(list_scratch_tables(spark) - initial_tables))
        return docs

    initial_tables = list_scratch_tables(spark)
    table_counts = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, record_table_count) for name in "abcd"]
    )
    assert corpus_pipeline.run(spark, stored(tmp_path, ROWS)).count() == len(ROWS)
    assert table_counts == [0, 1, 1, 1]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def fail_on_write(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("made-up stop").cast("string"))

    def run_with_failing_stages(*failing: str):
        patched_stages = [
            (name, fail_on_write if name in failing else stage)
            for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        return corpus_pipeline.run(spark, data_dir, output_dir)

    stages = corpus_pipeline.STAGES
    data_dir = stored(tmp_path, ROWS)
    output_dir = f"{tmp_path}/stages"
    expected_df = corpus_pipeline.run(spark, data_dir)
    with pytest.raises(Exception, match="made-up stop"):
        run_with_failing_stages("substring_dedup")
    assert_same_rows(
        run_with_failing_stages("quality_rules", "near_duplicates"), expected_df
    )
    assert_same_rows(run_with_failing_stages(*dict(stages)), expected_df)
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run(spark, f"{data_dir}/other", output_dir)


def test_jobs_handle_empty_input_and_restore_spark_conf(spark, tmp_path):
    prefer_small_batches(spark)
    data_dir = stored(tmp_path, [])
    original_conf = spark.conf.getAll
    steps = (lambda job=job: job(spark, data_dir).collect() for job in JOBS)
    assert run_concurrently(spark, *steps) == [[]] * len(JOBS)
    assert spark.conf.getAll == original_conf


def test_jobs_handle_nulls_extreme_ids_and_invalid_utf8(spark, tmp_path):
    # The invalid UTF-8 bytes are synthetic.
    invalid_utf8 = b"\xe2 \xff\x80" + PAGE.encode() + b" \xc2"
    rows = [
        (-(2**63), invalid_utf8, None),
        (2**63 - 1, invalid_utf8, ""),
        *[(None, None, None)] * 2,
    ]
    rows += [(n, random_text(n, 20).encode() + b"\xfe", None) for n in range(5, 15)]
    docs = make_dataframe(spark, "doc_id long, text binary, source string", rows)
    docs.withColumn("text", docs.text.cast("string")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    steps = (lambda job=job: materialize(job(spark, str(tmp_path))) for job in JOBS)
    results = dict(zip(JOBS, run_concurrently(spark, *steps)))
    assert all(result.count() > 0 for result in results.values())
    max_id_filter = f"doc_id = {2**63 - 1}"
    assert (
        results[queries.substring_dedup].filter(max_id_filter).first().n_removed == 202
    )
    assert results[queries.jaccard_classes].filter(max_id_filter).first().class_id == -(
        2**63
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.near_duplicates, corpus_pipeline.substring_dedup]
)
def test_results_are_complete_after_input_task_retries(spark, stage):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    docs = documents(spark, [(1, PAGE), (2, PAGE), (3, OTHER)]).mapInArrow(
        fail_first_attempt, DOCUMENT_SCHEMA
    )
    assert_same_rows(
        stage(spark, docs, "").select("doc_id", "text"), [(1, PAGE), (3, OTHER)]
    )
