"""An n-gram language model that stores quantised counts in a log-frequency Bloom filter.

Tokens are ASCII-lowercased words, plus one end marker per text. Every n-gram in the training data
is counted without pruning, so the filter grows with the corpus. Tokens and n-grams are identified
by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import hash_bucket
from tillworks.llm.columns import null_to_empty
from tillworks.llm.kernels import ngrams
from tillworks.llm.kernels.bloom import CountEncoding
from tillworks.llm.kernels.ngrams import PSEUDO_COUNT, Smoothing
from tillworks.llm.kernels.words import CHUNK_BYTES, chunk_slices
from tillworks.llm.scratch import compact_partitions, working_tables
from tillworks.workspace import materialize, materialize_with_metrics

TEXT_BYTES_PER_SHARD = 4 << 20
BROADCAST_BYTES = 256 << 20
FREQUENT_TOKENS = 1 << 20

_SCORED_SCHEMA = "doc_id long, n_tokens long, score double, n_known long, gain double, rare array<long>"


@dataclass(frozen=True)
class LanguageModel:
    """A model stored per ``shard`` as Bloom filter ``bits`` and ``tokens`` with exact ``counts``."""

    table: DataFrame
    smoothing: Smoothing
    coding: CountEncoding
    shards: int
    filter_bytes: int
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        encoding: CountEncoding = CountEncoding(),
        text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    ) -> "LanguageModel":
        """Train on all rows, including duplicates. Counts are pre-aggregated before the shuffle."""

        def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return ngrams.build_shard(encoding, batches)

        texts = docs.select(null_to_empty("text").alias("text"))
        max_shard = (
            texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // text_bytes_per_shard
        partial_counts = texts.mapInArrow(
            partial(ngrams.count_grams, smoothing.order, max_shard + 1),
            "shard long, keys binary, counts binary, are_tokens boolean",
        )
        with working_tables(docs.sparkSession) as persist:
            schema = "shard long, bits binary, tokens array<long>, counts array<long>"
            table = persist(
                partial_counts.groupBy("shard").applyInArrow(build_shard, schema)
            )
        token_count = F.aggregate(
            "counts", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        metrics = (F.octet_length("bits"), token_count, F.size("counts"))
        totals = table.agg(*(F.zeroifnull(F.sum(metric)) for metric in metrics)).first()
        return cls(table, smoothing, encoding, max_shard + 1, *totals)

    def score(
        self,
        docs: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
        frequent_tokens: int = FREQUENT_TOKENS,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the text's smoothed log10 probability, based on Bloom filter lookups.
        ``base_score`` is a unigram baseline using exact counts with add-0.5 smoothing. ``n_known``
        counts the tokens seen in training. A null or empty text contains only the end marker.

        A filter of up to ``broadcast_bytes`` is broadcast; for a larger one, lookups are shuffled
        to its shards. Likewise, exact counts are broadcast for up to ``frequent_tokens`` tokens,
        and rarer tokens are looked up with a join. Neither threshold affects the result.
        """
        spark = docs.sparkSession
        texts = docs.select(F.col("doc_id").cast("long"), null_to_empty("text")).toDF(
            "doc_id", "text"
        )
        can_broadcast = self.filter_bytes <= broadcast_bytes
        score_fn = self._score_by_broadcast if can_broadcast else self._score_by_shuffle
        with working_tables(spark) as persist:
            top_tokens = spark.sparkContext.broadcast(
                self._frequent_tokens(frequent_tokens)
            )
            scored = score_fn(texts, top_tokens)
            top_tokens.destroy()
            return persist(self._with_base_scores(scored))

    @property
    def _token_mass(self) -> float:
        return self.train_tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)

    def _vocabulary(self) -> DataFrame:
        return self.table.select(F.inline(F.arrays_zip("tokens", "counts"))).toDF(
            "token", "seen"
        )

    def _frequent_tokens(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted keys and counts for up to ``limit`` of the most frequent tokens.

        A sentinel key 0 with a count of zero is prepended.
        """
        magnitude = F.floor(F.log2("seen")).alias("magnitude")
        min_magnitude = 64
        for bucket, size in sorted(
            self._vocabulary().groupBy(magnitude).count().collect()
        )[::-1]:
            if (limit := limit - size) >= 0:
                min_magnitude = bucket
        top_tokens = self._vocabulary().filter(magnitude >= min_magnitude).toArrow()
        keys = np.append(0, top_tokens["token"]).astype(np.int64).view(np.uint64)
        order = np.argsort(keys, kind="stable")
        return keys[order], np.append(0, top_tokens["seen"])[order]

    def _whole_filter(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect the concatenated shard bytes and their offsets, one partition at a time."""
        sizes = np.ones(self.shards, dtype=np.int64)
        for shard, size in self.table.select("shard", F.octet_length("bits")).collect():
            sizes[shard] = size
        offsets = np.append(0, np.cumsum(sizes))
        data = np.zeros(offsets[-1], dtype=np.uint8)
        for shard, bits in self.table.select("shard", "bits").toLocalIterator():
            data[offsets[shard] : offsets[shard + 1]] = np.frombuffer(bits, np.uint8)
        return data, offsets

    def _score_by_broadcast(self, texts: DataFrame, top_tokens: Broadcast) -> DataFrame:
        bloom_filter = texts.sparkSession.sparkContext.broadcast(self._whole_filter())
        score_fn = partial(ngrams.score_texts, self.smoothing, self._token_mass)
        encoding = self.coding

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup_counts = partial(encoding.counts, *bloom_filter.value)
            for batch in batches:
                for chunk in chunk_slices(batch["text"]):
                    yield from score_fn(
                        lookup_counts, top_tokens.value, batch[chunk]
                    ).to_batches()

        scored = _with_row_id(texts.mapInArrow(score_batches, _SCORED_SCHEMA))
        bloom_filter.destroy()
        return scored

    def _score_by_shuffle(self, texts: DataFrame, top_tokens: Broadcast) -> DataFrame:
        score_fn = partial(ngrams.score_texts, self.smoothing, self._token_mass)
        build_requests = partial(ngrams.ask_shards, self.smoothing.order, self.shards)
        indexed_texts, metrics = materialize_with_metrics(
            texts.withColumn("row", F.monotonically_increasing_id()),
            size=F.zeroifnull(F.sum(F.octet_length("text") + 16)),
        )
        bucket = hash_bucket(metrics.size // CHUNK_BYTES + 1, "row")
        grouped_texts = indexed_texts.withColumn("bundle", bucket).groupBy("bundle")
        responses = materialize(
            grouped_texts.applyInArrow(
                lambda rows: build_requests(rows), "bundle int, shard long, keys binary"
            )
            .unionByName(self.table.select("shard", "bits"), allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", F.col("bits").isNull())
            .mapInArrow(
                partial(ngrams.answer_requests, self.coding),
                "bundle int, keys binary, counts binary",
            )
        )
        return _with_row_id(
            grouped_texts.cogroup(responses.groupBy("bundle")).applyInArrow(
                lambda rows, counts: score_fn(
                    ngrams.make_count_lookup(counts), top_tokens.value, rows
                ),
                _SCORED_SCHEMA,
            )
        )

    def _with_base_scores(self, scored: DataFrame) -> DataFrame:
        """Add unigram baseline scores. Gain is a token's log probability ratio to an unseen token."""
        rare_token_stats = (
            scored.select("row", F.explode("rare").alias("token"))
            .join(self._vocabulary().hint("merge"), "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("seen") / PSEUDO_COUNT + 1)).alias("rare_gain"),
            )
        )
        all_unseen_score = F.col("n_tokens") * math.log10(
            PSEUDO_COUNT / self._token_mass
        )
        return scored.join(rare_token_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
            (all_unseen_score + F.col("gain") + F.zeroifnull("rare_gain")).alias(
                "base_score"
            ),
            "score",
        )


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique row id, since document ids may repeat, and materialise to keep it stable."""
    return materialize(
        compact_partitions(df).withColumn("row", F.monotonically_increasing_id())
    )
