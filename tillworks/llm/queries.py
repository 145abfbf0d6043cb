"""Jobs that run each corpus operator with default settings on a full input table.

When an operator's output is as large as the corpus, the job returns counts and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import bpe, chat, packing
from tillworks.llm.jaccard_join import cluster_near_duplicates
from tillworks.llm.language_model import LanguageModel
from tillworks.llm.licenses import scan_licenses
from tillworks.llm.mixing import mix_sources
from tillworks.llm.neighbours import VectorIndex
from tillworks.llm.quality import evaluate_quality
from tillworks.llm.reply_trees import turns_to_messages
from tillworks.llm.scratch import compact_partitions, prefer_small_batches
from tillworks.llm.substring_dedup import remove_duplicate_passages
from tillworks.sources.inputs import table_path
from tillworks.workspace import new_scratch_path

FOLDS, HELD_OUT_FOLD = 5, 1
QUERY_SAMPLE_INTERVAL = 20

# Reference implementation of ``substring_dedup`` in DuckDB SQL.
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 50, md5(string_agg(word, ' ') OVER ahead), NULL) AS run
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``prefer_small_batches`` to the session and read the ``documents`` table."""
    prefer_small_batches(spark)
    return spark.read.parquet(table_path(sf_dir, "documents"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's licences, with the location and coverage of every notice."""
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id", "licenses", "matches"
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed training sequences and return the written table."""
    sequences = packing.pack_sequences(read_documents(spark, sf_dir))
    return packing.write_sequences(
        sequences, output_dir or new_scratch_path(spark, "sequences")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format turns as conversations, parse them back, and compute digests of each conversation."""

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    return chat.parse_conversations(
        chat.format_reply_trees(turns_to_messages(turns))
    ).select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss_spans",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, sf_dir))


def token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its ids and of the decoded text."""
    return compact_partitions(
        token_digests(read_documents(spark, sf_dir)).drop("token_ids")
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words that deduplication removes from each document and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digests = remove_duplicate_passages(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
    return compact_partitions(digests)


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_documents(spark, sf_dir))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate document quality. ``base_failed`` flags too few words or too many repeated words."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = F.arrays_overlap("failed", F.lit(["n_words", "n_repeat_words"]))
    return evaluate_quality(read_documents(spark, sf_dir)).select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept", "failed"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on four of five folds and score all documents. Null ids go to the training set."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    docs = read_documents(spark, sf_dir)
    held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    model = LanguageModel.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours for each id divisible by 20."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return VectorIndex(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )
