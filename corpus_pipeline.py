"""Five-stage pipeline that turns raw documents into a mixed, shuffled and tokenized corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.columns import other_columns
from tillworks.llm.jaccard_join import drop_near_duplicates
from tillworks.llm.mixing import mix_sources
from tillworks.llm.quality import drop_low_quality
from tillworks.llm.queries import read_documents, token_digests
from tillworks.llm.scratch import prefer_small_batches, working_tables, load_or_compute
from tillworks.llm.substring_dedup import remove_duplicate_passages


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    prefer_small_batches(spark)
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, recompute ``n_chars`` and drop documents that lose every word.

    Documents with nothing removed pass through unchanged.
    """
    prefer_small_batches(spark)
    is_modified = F.col("n_removed") > 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(n_chars_type)
        )
    return (
        remove_duplicate_passages(_pack_row(docs, "doc_id", "text"))
        .filter(~is_modified | (F.col("n_removed") < F.col("n_words")))
        .select(F.when(is_modified, updated_row).otherwise(F.col("row")).alias("row"))
        .select("row.*")
    )


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights. Replicas keep the original id."""
    return mix_sources(_pack_row(docs, "doc_id", "text", "source")).select("row.*")


def bpe_round_trip(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and add digests of the token ids and of the decoded text."""
    prefer_small_batches(spark)
    return token_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("source_mix", source_mix),
    ("bpe_round_trip", bpe_round_trip),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet for the next stage to read.

    In scratch space, a stage's table is deleted as soon as the next one is written. With
    ``output_dir``, all tables are retained and a rerun resumes after the last completed stage,
    even if the input documents have changed since.
    """
    return _get_stage_table(len(STAGES), spark, sf_dir, output_dir)


def _get_stage_table(
    count: int, spark: SparkSession, sf_dir: str, output_dir: str | None
) -> DataFrame:
    def compute() -> DataFrame:
        return stage_fn(
            spark, _get_stage_table(count - 1, spark, sf_dir, output_dir), sf_dir
        )

    if count == 0:
        return read_documents(spark, sf_dir)
    stage_name, stage_fn = STAGES[count - 1]
    with working_tables(spark) as materialize:
        if output_dir is None:
            return materialize(compute())
        return load_or_compute(
            spark, f"{output_dir}/{stage_name}", sf_dir.rstrip("/"), compute
        )


def _pack_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns, plus a ``row`` struct that protects all columns from overwrites."""
    return docs.select(*required_cols, F.struct(*other_columns(docs)).alias("row"))
