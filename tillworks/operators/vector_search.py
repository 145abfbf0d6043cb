"""Top-k vector search by dot product or cosine similarity.

Queries are ``(query_id, vector)`` rows and items ``(item_id, vector)`` rows. Results have the
columns ``query_id, position, item_id, score``, with ties broken by ascending ``item_id``.

Both inputs are hashed into blocks of bounded size. A task multiplies one query block by one item
block (a tile) and returns only the top ``k`` per query, so the cross join is never materialized
and neither input has to fit on one machine.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import explode_buckets, hash_bucket, hash_uniform
from tillworks.kernels import scoring
from tillworks.kernels.arrays import to_lists, normalise_rows
from tillworks.operators.ranking import top_k
from tillworks.parallelism import run_concurrently, num_shuffle_partitions, task_count
from tillworks.workspace import materialize, materialize_with_metrics

CALIBRATION_QUERIES_PER_CELL = 12
MIN_QUERIES_PER_TILE = 500
ITEM_COPIES_PER_TASK = 1_000_000

_RESULT_COLUMNS = ("query_id", "position", "item_id", "score")


@dataclass(frozen=True)
class Tiling:
    """Upper bounds on the average number of queries and items per tile."""

    queries: int = 16_000
    items: int = 32_000


DEFAULT_TILING = Tiling()


def is_nonzero(vector: Column | str) -> Column:
    """Return whether the vector has at least one nonzero element."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def exact_search(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    cosine: bool = False,
    skip_self: bool = False,
    exclude: DataFrame | None = None,
    tiling: Tiling = DEFAULT_TILING,
) -> DataFrame:
    """Return the exact top ``k`` items for each query.

    The ``(query_id, item_id)`` pairs in ``exclude`` are skipped, as is the item with the query's
    own ID if ``skip_self`` is set. Queries and items are counted first, so pass tables that are
    cheap to scan.
    """
    if k < 1:
        raise ValueError("a list must have at least one place")
    spark = queries.sparkSession
    search = scoring.SearchSettings(k, cosine, skip_self)
    query_count, item_count = run_concurrently(spark, queries.count, items.count)
    num_item_blocks = max(1, math.ceil(item_count / tiling.items))
    num_query_blocks = task_count(
        spark, query_count, MIN_QUERIES_PER_TILE, tiling.queries
    )
    item_block = hash_bucket(num_item_blocks, "item_id").alias("item_block")
    num_tasks = min(num_query_blocks * num_item_blocks, num_shuffle_partitions(spark))
    # A small catalogue is read by one task; repartition so it does not do all the replication.
    needs_repartition = item_count * num_query_blocks > ITEM_COPIES_PER_TASK
    tiled_items = (
        items.repartition(num_tasks, "item_id") if needs_repartition else items
    ).select("*", item_block, explode_buckets(num_query_blocks).alias("query_block"))
    tiled_queries = queries.select(
        "*",
        hash_bucket(num_query_blocks, "query_id").alias("query_block"),
        explode_buckets(num_item_blocks).alias("item_block"),
    )
    if exclude is not None:
        valid_exclusions = exclude.join(items.select("item_id"), "item_id", "left_semi")
        exclusion_lists = valid_exclusions.groupBy("query_id", item_block).agg(
            F.collect_set("item_id").alias("excluded")
        )
        tiled_queries = tiled_queries.join(
            exclusion_lists, ["query_id", "item_block"], "left"
        )
    tile_id = F.col("query_block") * num_item_blocks + F.col("item_block")
    tile_results = _score_tiles(tiled_queries, tiled_items, tile_id, num_tasks, search)
    return tile_results if num_item_blocks == 1 else _merge_tiles(tile_results, search)


def approximate_search(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    recall: float,
    cosine: bool = False,
    skip_self: bool = False,
    tiling: Tiling = DEFAULT_TILING,
    seed: int = 42,
) -> DataFrame:
    """Return the approximate top ``k`` items for each query, targeting the given ``recall``.

    Queries with similar directions have similar top items, so the n queries are clustered into
    about sqrt(n) cells. Each cell is scored against a shortlist: the items whose score against its
    centroid is within a margin of the centroid's own top ``k``. The margin is calibrated by running
    an exact search on a few sampled queries per cell.
    """
    nonzero_queries = queries.filter(is_nonzero("vector"))
    if not (nonzero_count := nonzero_queries.count()):
        # Every score is zero, so there is nothing to cluster and tie-breaking sets the ranking.
        return exact_search(queries, items, k, cosine, skip_self, tiling=tiling)
    num_cells = math.isqrt(nonzero_count) + 1
    centroids = _fit_centroids(nonzero_queries, num_cells, seed)
    assign_cell = F.arrow_udf(scoring.make_cell_assigner(centroids), "int")
    is_sampled = (
        hash_uniform(seed, "query_id")
        < CALIBRATION_QUERIES_PER_CELL * num_cells / nonzero_count
    )
    sample = nonzero_queries.filter(is_sampled).select(
        assign_cell("vector").alias("cell"), "vector"
    )
    thresholds = _shortlist_thresholds(
        centroids, sample, items, k + 1 if skip_self else k, recall, cosine
    )
    find_cells = F.arrow_udf(
        scoring.make_cell_shortlister(centroids, thresholds, cosine), "array<int>"
    )
    assigned_queries, shortlists = run_concurrently(
        queries.sparkSession,
        lambda: materialize(queries.withColumn("cell", assign_cell("vector"))),
        lambda: materialize(items.withColumn("cell", F.explode(find_cells("vector")))),
    )
    search = scoring.SearchSettings(k, cosine, skip_self)
    return _best_within_cells(assigned_queries, shortlists, search, tiling)


def _score_tiles(
    queries: DataFrame,
    items: DataFrame,
    tile_id: Column,
    num_tasks: int,
    search: scoring.SearchSettings,
) -> DataFrame:
    def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
        present_cols = [name for name in columns if name in df.columns]
        tiled = df.select(tile_id.cast("int").alias("tile"), *present_cols)
        return tiled.repartitionById(num_tasks, "tile").groupBy("tile")

    query_type = queries.schema["query_id"].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    return (
        group_by_tile(queries, "query_id", "vector", "excluded")
        .cogroup(group_by_tile(items, "item_id", "vector"))
        .applyInArrow(
            scoring.make_tile_scorer(search),
            f"query_id {query_type}, position int, item_id {item_type}, score double",
        )
    )


def _merge_tiles(best: DataFrame, search: scoring.SearchSettings) -> DataFrame:
    score = F.col("score")
    sort_key = F.rint(score * 10**scoring.COSINE_DECIMALS) if search.cosine else score
    merged = top_k(best, search.k, [sort_key.desc(), "item_id"], within=["query_id"])
    return merged.select(*_RESULT_COLUMNS)


def _best_within_cells(
    queries: DataFrame, items: DataFrame, search: scoring.SearchSettings, tiling: Tiling
) -> DataFrame:
    """Search each cell independently, splitting large cells into multiple tiles."""

    def count_blocks(df: DataFrame, block_size: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_size).alias(output_col)
        )

    num_tiles = F.col("query_blocks") * F.col("item_blocks")
    # The unpartitioned window runs in one task, but n queries produce only about sqrt(n) cells.
    layout, metrics = materialize_with_metrics(
        count_blocks(queries, tiling.queries, "query_blocks")
        .join(count_blocks(items, tiling.items, "item_blocks"), "cell")
        .withColumn(
            "first_tile", F.sum(num_tiles).over(Window.orderBy("cell")) - num_tiles
        ),
        item_blocks=F.max("item_blocks"),
    )

    def assign_blocks(df: DataFrame, prefix: str, other_prefix: str) -> DataFrame:
        return df.join(layout, "cell").select(
            "*",
            hash_bucket(F.col(f"{prefix}_blocks"), f"{prefix}_id").alias(
                f"{prefix}_block"
            ),
            explode_buckets(F.col(f"{other_prefix}_blocks")).alias(
                f"{other_prefix}_block"
            ),
        )

    tile_id = (
        F.col("first_tile")
        + F.col("query_block") * F.col("item_blocks")
        + F.col("item_block")
    )
    inputs = assign_blocks(queries, "query", "item"), assign_blocks(
        items, "item", "query"
    )
    tile_results = _score_tiles(
        *inputs, tile_id, num_shuffle_partitions(queries.sparkSession), search
    )
    return (
        tile_results if metrics.item_blocks == 1 else _merge_tiles(tile_results, search)
    )


def _fit_centroids(queries: DataFrame, num_cells: int, seed: int) -> np.ndarray:
    kmeans = KMeans(
        k=num_cells, distanceMeasure="cosine", initMode="random", maxIter=5, seed=seed
    )
    points = materialize(queries.select("vector").distinct())
    model = kmeans.fit(points.withColumn("features", array_to_vector(F.col("vector"))))
    return normalise_rows(np.array(model.clusterCenters()))


def _shortlist_thresholds(
    centroids: np.ndarray,
    sample: DataFrame,
    items: DataFrame,
    k: int,
    recall: float,
    cosine: bool,
) -> np.ndarray:
    """Compute the minimum centroid score an item needs to enter each cell's shortlist.

    The threshold is the centroid's k-th highest score minus the margin needed to reach the target
    ``recall`` on the sampled queries' exact matches.
    """
    centroid_table = pa.table(
        {"cell": np.arange(len(centroids)), "vector": to_lists(centroids)}
    )
    calibration_queries = materialize(
        items.sparkSession.createDataFrame(centroid_table)
        .withColumn("is_centre", F.lit(True))
        .union(sample.withColumn("is_centre", F.lit(False)))
        .withColumn("query_id", F.monotonically_increasing_id())
    )
    centroid_score = F.arrow_udf(
        scoring.make_centroid_scorer(centroids, cosine), "double"
    )("cell", "vector")
    matches = materialize(
        exact_search(calibration_queries.select("query_id", "vector"), items, k, cosine)
        .join(calibration_queries.drop("vector"), "query_id")
        .join(items, "item_id")
        .select("cell", "is_centre", centroid_score.alias("suitability"))
    )
    kth_scores = (
        matches.filter("is_centre")
        .groupBy("cell")
        .agg(F.min("suitability").alias("bar"))
    )
    margin_expr = F.percentile_approx(F.col("bar") - F.col("suitability"), recall)
    margin = (
        matches.filter(~F.col("is_centre"))
        .join(kth_scores, "cell")
        .agg(margin_expr)
        .first()[0]
    )
    thresholds = np.zeros(len(centroids))
    for cell, kth_score in kth_scores.collect():
        thresholds[cell] = kth_score - max(margin or 0, 0)
    return thresholds
