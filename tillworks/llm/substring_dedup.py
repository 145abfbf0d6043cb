"""Substring deduplication: remove long passages that also occur in a document with a smaller id.

Matches are found by backward search in a per-shard FM-index. Streaming every document through
every shard would be quadratic, so the data is partitioned by content:

1. Each window of words has an anchor, the minimum hash of its n-grams (a minimizer). Identical
   windows have identical anchors, so a window whose anchor is in no other document is unique.
2. An anchor's partition key, ``home``, is its block in the first document that contains it. All
   its windows are routed there, and adjacent windows with the same key are merged into one passage.
3. Windows whose anchor is a hot key are re-anchored on all of their words. These only need to be
   compared with their first occurrence, so only that one is indexed, and it is replicated across
   enough salted shards to mitigate the skew.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import hash_bucket
from tillworks.llm.columns import chunked_udf, null_to_empty, other_columns
from tillworks.llm.kernels import passages
from tillworks.llm.kernels.passages import BLOCK_WINDOWS, DOCUMENT_KEYS, PASSAGE_KEYS
from tillworks.llm.scratch import working_tables
from tillworks.parallelism import num_shuffle_partitions
from tillworks.workspace import materialize

WINDOW_WORDS = 50
HOT_KEY_THRESHOLD = 128

_DOCUMENT_SCHEMA = "doc_id long, fingerprint long"


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return the sorted word ``spans``, as ``[start, end)``, that duplicate an earlier document.

    Spans may overlap. Together they cover exactly the windows of ``window`` words that also occur
    in a document with a smaller id. Each document with duplicates gets one row, keyed by ``doc_id``
    and ``fingerprint`` (the ``xxhash64`` of its text). Anchors with more than ``crowd`` occurrences
    are treated as hot keys and spread across shards, which does not affect the result.
    """
    if min(window, crowd) < 1:
        raise ValueError("window and crowd must be positive")
    spark = docs.sparkSession
    texts = docs.dropna(subset=["doc_id", "text"]).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("fingerprint"),
        F.lit(0).cast("long").alias("offset"),
        null_to_empty("text").alias("text"),
    )
    # Round salt counts up to a power of 4 so that adjacent windows tend to share a route.
    salt_exponent = F.ceil(
        F.log(4.0, F.greatest(F.col("occurrences") / crowd, F.lit(1)))
    )
    num_salts = F.least(
        F.pow(4, salt_exponent), F.lit(num_shuffle_partitions(spark))
    ).cast("int")
    # Passages with zero salts are not sent to a shard until they have been rerouted.
    ngram_route = F.when(
        F.col("occurrences") > crowd, _route_struct(0, 0, False)
    ).otherwise(_route_struct(F.col("home"), 1, True))
    window_route = _route_struct(
        F.col("home"), num_salts, F.xxhash64(_block_key()) == F.col("home")
    )
    with working_tables(spark) as persist:
        routed = _find_candidate_passages(
            texts, window, max(1, window // 4), ngram_route
        )
        hot_passages = (
            routed.filter(F.col("salts") == 0).select(*texts.columns).distinct()
        )
        rerouted = _find_candidate_passages(hot_passages, window, window, window_route)
        spans = _match_passages(
            routed.filter(F.col("salts") > 0).unionByName(rerouted), window
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        return persist(spans.groupBy(*DOCUMENT_KEYS).agg(sorted_spans.alias("spans")))


def remove_duplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove ``find_duplicate_spans`` matches from ``text`` and add ``n_words`` and ``n_removed``.

    Windows are matched against the original input. Words are removed with their trailing
    whitespace, and the rest of the text is unchanged. No rows are dropped, even if their text ends
    up empty; null text becomes empty. Rows with the same id are not deduplicated against each
    other. Rows with a null id neither lose words nor cause removals from other rows.
    """
    spans = find_duplicate_spans(docs, window, crowd)
    fingerprint = F.xxhash64(docs["text"])
    join_condition = (docs["doc_id"] == spans["doc_id"]) & (
        fingerprint == spans["fingerprint"]
    )
    remove_udf = chunked_udf(
        passages.remove_spans, "text string, n_words long, n_removed long"
    )
    return docs.join(_prevent_broadcast(spans), join_condition, "left").select(
        *other_columns(docs, "text", "n_words", "n_removed"),
        F.inline(F.array(remove_udf(null_to_empty(docs["text"]), spans["spans"]))),
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join. Position arrays compress well, so file size understates memory."""
    return df.hint("merge")


def _route_struct(
    partition_key: Column | int, num_salts: Column | int, indexed: Column | bool
) -> Column:
    values = (F.lit(partition_key).cast("long"), F.lit(num_salts), F.lit(indexed))
    return F.struct(
        *(value.alias(name) for value, name in zip(values, passages.ROUTING_COLUMNS))
    )


def _block_key() -> Column:
    return F.struct(*DOCUMENT_KEYS, F.floor(F.col("start") / BLOCK_WINDOWS))


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_words: int, route: Column
) -> DataFrame:
    """Return passages whose windows share an anchor with another document, with their routes."""
    anchor_spans = materialize(
        texts.mapInArrow(
            partial(passages.anchor_windows, window, anchor_words),
            f"{_DOCUMENT_SCHEMA}, offset long, anchor long, start long, end long",
        )
    )
    shared_anchors = materialize(
        anchor_spans.groupBy("anchor")
        .agg(
            F.xxhash64(F.min(_block_key())).alias("home"),
            F.count("*").alias("occurrences"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    candidate_spans = materialize(
        anchor_spans.join(shared_anchors, "anchor")
        .withColumn("route", route)
        .groupBy(*PASSAGE_KEYS)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "route.*"))).alias(
                "stretches"
            )
        )
    )
    return materialize(
        texts.join(_prevent_broadcast(candidate_spans), PASSAGE_KEYS).mapInArrow(
            partial(passages.cut_passages, window),
            f"{_DOCUMENT_SCHEMA}, offset long, text string, home long, salts int, indexed boolean",
        )
    )


def _match_passages(routed: DataFrame, window: int) -> DataFrame:
    all_salts = F.sequence(F.lit(0), F.col("salts") - 1)
    doc_salt = F.array(hash_bucket(F.col("salts"), *DOCUMENT_KEYS))
    salt = F.explode(F.when(F.col("indexed"), all_salts).otherwise(doc_salt))
    return (
        routed.withColumn("salt", salt)
        .select(
            *PASSAGE_KEYS, "text", "indexed", F.xxhash64("home", "salt").alias("home")
        )
        .repartition(num_shuffle_partitions(routed.sparkSession), "home")
        .sortWithinPartitions("home", "doc_id")
        .mapInArrow(
            partial(passages.match_passages, window),
            f"{_DOCUMENT_SCHEMA}, start long, end long",
        )
    )
