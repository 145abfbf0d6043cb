"""Approximate nearest neighbour search by inner product, using balanced posting lists.

Based on Chen et al. 2021, "SPANN: highly-efficient billion-scale approximate nearest neighbor
search". Only the centroids and their graph are held in memory; posting lists are stored in a table.

Input tables have ``vec_id`` and ``embedding`` columns. Rows are ignored if the id is null, or the
vector is null, all zeros, or contains a null or non-finite value. Shorter vectors are treated as
zero-padded. An id with multiple rows is returned once, with its best score.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import explode_buckets, hash_bucket, hash_uniform
from tillworks.llm.columns import chunked_udf
from tillworks.llm.kernels import posting_lists
from tillworks.llm.kernels.centroids import (
    MIN_DISTANCE,
    CentroidGraph,
    fit_balanced_centroids,
)
from tillworks.llm.kernels.posting_lists import ShardLayout, MipsTransform
from tillworks.llm.scratch import working_tables
from tillworks.operators.ranking import top_k
from tillworks.parallelism import num_shuffle_partitions
from tillworks.workspace import materialize, materialize_with_metrics

NUM_NEIGHBOURS = 20

_SAMPLES_PER_LIST = 8
_BISECTION_STEPS = 12
_HIT_SORT_KEYS = ("cost", "first_id", "content")
_HIT_SCHEMA = "query_id long, cost double, first_id long, content long"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Each posting list is the primary (nearest) list of about ``list_size`` distinct vectors.
    Centroids are fitted on at most ``sample_size`` vectors, with at least eight per list, so larger
    tables get longer lists. A vector is assigned to up to ``replicas`` lists whose centroids are
    within ``boundary_ratio`` times the distance to its nearest centroid. Search is tuned to
    ``target_recall`` on at most ``trial_queries`` queries. Each task scans about ``shard_postings``
    postings for about ``shard_queries`` queries.
    """

    list_size: int = 64
    sample_size: int = 32_768
    replicas: int = 4
    boundary_ratio: float = 1.15
    target_recall: float = 0.96
    trial_queries: int = 256
    shard_postings: int = 16_384
    shard_queries: int = 8_192

    def __post_init__(self):
        if (
            min(vars(self).values()) <= 0
            or self.boundary_ratio < 1
            or self.target_recall > 1
        ):
            raise ValueError(
                "settings must be positive, the ratio from 1 and the recall up to 1"
            )


class TuningResult(NamedTuple):
    """A distance ratio and its recall on the sampled queries, measured against brute force."""

    ratio: float
    recall: float


class VectorIndex:
    """An inverted index over a table's valid vectors. Identical vectors share one posting."""

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        self.settings = settings
        self._spark = vectors.sparkSession
        valid = _filter_valid_vectors(vectors, "vec_id")
        content_hash = F.xxhash64("vector").alias("content")
        with working_tables(self._spark) as persist:
            self._ids = persist(valid.select(content_hash, "vec_id").distinct())
            distinct_vectors, metrics = materialize_with_metrics(
                valid.groupBy("vector").agg(
                    F.min("vec_id").alias("first_id"), content_hash
                ),
                size=F.count("*"),
                dimension=F.max(F.size("vector")),
                norm=F.max(
                    F.aggregate("vector", F.lit(0.0), lambda norm, x: F.hypot(norm, x))
                ),
            )
            self._space = MipsTransform(metrics.dimension or 1, metrics.norm or 1.0)
            self._graph = self._fit_graph(distinct_vectors, metrics.size)
            assign_args = (
                self._graph,
                self._space,
                settings.boundary_ratio,
                settings.replicas,
            )
            assign_udf = chunked_udf(
                partial(posting_lists.assign_lists, *assign_args), "array<int>"
            )
            self._vectors = persist(
                distinct_vectors.withColumn("lists", assign_udf("vector"))
            )
        self.list_sizes, self._nearest_of = self._count_lists()
        offsets = np.cumsum(self.list_sizes) - self.list_sizes
        shard_size = settings.shard_postings
        self._layout = ShardLayout(
            offsets // shard_size, np.maximum(-(-self.list_sizes // shard_size), 1)
        )

    def search(
        self, queries: DataFrame, k: int = NUM_NEIGHBOURS, ratio: float | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

        A query probes the lists whose centroids are within ``ratio`` times the distance to its
        nearest centroid, and always enough lists to return ``k`` results. ``ratio`` defaults to the
        result of ``tune``. A query never matches its own id. Scores are double-precision inner
        products of the original vectors; ties are broken by ascending id.
        """
        ratio = ratio or self.tune(queries, k).ratio
        valid_queries = _filter_valid_vectors(queries, "query_id")
        dimension = self._space.dimension
        route_args = (
            self._graph,
            self._space,
            self._layout,
            ratio,
            self._lists_to_fill(k),
        )
        route = partial(posting_lists.route_queries, *route_args)
        schema = f"{valid_queries.schema.toDDL()}, shard long, lists array<long>"
        with working_tables(self._spark) as persist:
            routed = materialize(valid_queries.mapInArrow(route, schema))
            blocks_needed = F.ceil(F.count("*") / self.settings.shard_queries).alias(
                "blocks"
            )
            shard_blocks = materialize(routed.groupBy("shard").agg(blocks_needed))
            num_blocks = F.col("blocks")
            query_groups = _group_by_task(
                routed.join(shard_blocks, "shard"), hash_bucket(num_blocks, "query_id")
            )
            posting_groups = _group_by_task(
                self.postings().join(shard_blocks, "shard"), explode_buckets(num_blocks)
            )
            hits = query_groups.cogroup(posting_groups).applyInArrow(
                lambda left, right: posting_lists.scan_posting_lists(
                    dimension, k + 1, left, right
                ),
                _HIT_SCHEMA,
            )
            return persist(self._ranked(hits, k).drop("content"))

    def tune(self, queries: DataFrame, k: int = NUM_NEIGHBOURS) -> TuningResult:
        """Find the smallest ratio at which sampled queries reach the target recall."""
        valid_queries = _filter_valid_vectors(queries, "query_id")
        sample = _sample_by_hash(
            valid_queries,
            valid_queries.count(),
            self.settings.trial_queries,
            "query_id",
        )
        scan = partial(posting_lists.scan_all, self._space.dimension, k + 1, sample)
        exact = self._ranked(
            self._vectors.drop("lists").mapInArrow(scan, _HIT_SCHEMA), k
        )
        ground_truth = (
            exact.join(self._vectors, "content").select("query_id", "lists").collect()
        )
        if not ground_truth:
            return TuningResult(1.0, 1.0)
        points = self._space.of_queries(sample["vector"])
        ids = sample["query_id"].to_pylist()
        row_by_id = {query_id: row for row, query_id in enumerate(ids)}

        def evaluate(epsilon: float) -> TuningResult:
            rows, lists, _ = self._graph.lists_within(
                points, 1 + epsilon, self._lists_to_fill(k)
            )
            probed = np.zeros((len(points), len(self.list_sizes)), dtype=bool)
            probed[rows, lists] = True
            num_found = sum(
                probed[row_by_id[query_id], list_ids].any()
                for query_id, list_ids in ground_truth
            )
            return TuningResult(1 + epsilon, num_found / len(ground_truth))

        low, high = MIN_DISTANCE**2, 2 / MIN_DISTANCE
        for _ in range(_BISECTION_STEPS):
            middle = math.sqrt(low * high)
            meets_target = evaluate(middle).recall >= self.settings.target_recall
            low, high = (low, middle) if meets_target else (middle, high)
        return evaluate(high)

    def postings(self) -> DataFrame:
        """Return one row per distinct vector and assigned ``list``, with its ``shard``."""
        first_shard, num_shards = (
            F.get(F.lit(values), "list") for values in self._layout
        )
        postings = self._vectors.withColumn("list", F.explode("lists")).drop("lists")
        return postings.withColumn(
            "shard", first_shard + hash_bucket(num_shards, "content")
        )

    def _fit_graph(
        self, distinct_vectors: DataFrame, num_vectors: int
    ) -> CentroidGraph:
        sample = _sample_by_hash(
            distinct_vectors, num_vectors, self.settings.sample_size, "content"
        )["vector"]
        points = self._space.of_vectors(sample if len(sample) else pa.array([[0.0]]))
        num_lists = min(
            math.ceil(num_vectors / self.settings.list_size),
            len(points) // _SAMPLES_PER_LIST,
        )
        return CentroidGraph(fit_balanced_centroids(points, max(num_lists, 1)))

    def _count_lists(self) -> np.ndarray:
        """Count each list's total vectors and the vectors for which it is the primary list."""
        assignments = self._vectors.select(F.posexplode("lists").alias("place", "list"))
        list_counts = assignments.groupBy("list").agg(
            F.count("*"), F.count_if(F.col("place") == 0)
        )
        sizes = np.zeros((2, len(self._graph.centroids)), dtype=np.int64)
        for list_id, *counts in list_counts.collect():
            sizes[:, list_id] = counts
        return sizes

    def _lists_to_fill(self, k: int) -> int:
        """Return how many lists must be probed to guarantee more than ``k`` distinct vectors."""
        return int(np.searchsorted(np.cumsum(np.sort(self._nearest_of)), k + 1)) + 1

    def _ranked(self, hits: DataFrame, k: int) -> DataFrame:
        """Merge per-shard hits and resolve their ids, keeping one extra hit for the self-match.

        A query probes more shards as the table grows, so its hits are truncated in each task rather
        than collected into an array. A vector found by multiple shards is ranked only once.
        """
        hit_rank = F.dense_rank().over(
            Window.partitionBy("query_id").orderBy(*_HIT_SORT_KEYS)
        )
        ids = top_k(self._ids, k + 1, ["vec_id"], within=["content"])
        scored = (
            hits.withColumn("place", hit_rank)
            .filter(F.col("place") <= k + 1)
            .join(ids, "content")
            .filter(F.col("vec_id") != F.col("query_id"))
            .repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(
                (0.0 - F.min("cost")).alias("score"),
                F.min_by("content", "cost").alias("content"),
            )
        )
        return top_k(
            scored, k, [F.desc("score"), "vec_id"], within=["query_id"]
        ).select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score", "content"
        )


def _filter_valid_vectors(vectors: DataFrame, id_alias: str) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long").alias(id_alias), F.col("embedding").alias("vector")
    )


def _group_by_task(df: DataFrame, block: Column) -> GroupedData:
    task_key = F.struct("shard", "block").alias("task")
    keyed = (
        df.withColumn("block", block)
        .select("*", task_key)
        .drop("shard", "block", "blocks")
    )
    return keyed.repartition(num_shuffle_partitions(df.sparkSession), "task").groupBy(
        "task"
    )


def _sample_by_hash(df: DataFrame, num_rows: int, max_rows: int, key: str) -> pa.Table:
    """Deterministically sample up to ``max_rows`` of ``num_rows`` rows, ordered by key hash."""
    key_hash = hash_uniform(0, key)
    return (
        df.filter(key_hash * num_rows < max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
        .toArrow()
    )
