"""Exact product co-occurrence counts across baskets, without generating a row for every pair.

The counts are the matrix product of the basket-by-product matrix with itself, computed in tiles:

1. Products are assigned to blocks by descending popularity, so that most baskets span few blocks.
2. Each basket is split into one slot array per block. A tile needs only two, whatever the basket size.
3. A tile's baskets are distributed across tasks by estimated cost, so hot tiles get many tasks.
   Each task accumulates its baskets into one fixed-size array.
4. The partial arrays are summed in bands of rows, and only the selected cells are emitted.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import hash_bucket
from tillworks.kernels import pair_counts
from tillworks.operators.ranking import with_row_index
from tillworks.parallelism import task_count
from tillworks.workspace import materialize

# Approximate overhead of sending one basket to a task, measured in counter increments.
_INCREMENTS_PER_BASKET = 100
_TILE = ("row_block", "column_block")


@dataclass(frozen=True)
class Blocking:
    """Block matrix settings: products per block, bands per tile and increments per task."""

    width: int = 2_048
    bands: int = 8
    min_task_work: int = 10_000_000
    max_task_work: int = 2_000_000_000

    def __post_init__(self) -> None:
        if self.width % self.bands:
            raise ValueError("the width must be a multiple of the number of bands")

    @property
    def band_rows(self) -> int:
        """The number of rows per band."""
        return self.width // self.bands


DEFAULT_BLOCKING = Blocking()


def basket_counts(basket_items: DataFrame) -> DataFrame:
    """Count ``baskets`` per product, given distinct ``(basket, stock_code)`` rows."""
    return basket_items.groupBy("stock_code").agg(F.count("*").alias("baskets"))


def count_cooccurrences(
    basket_items: DataFrame,
    products: DataFrame,
    selector: pair_counts.Selector,
    blocking: Blocking = DEFAULT_BLOCKING,
) -> DataFrame:
    """Return the pairs of distinct products that ``selector`` picks in each tile, in both orders.

    ``basket_items`` holds distinct ``(basket, stock_code)`` rows, and ``products`` holds their
    ``basket_counts`` for the products to include. The result has the columns ``stock_code, baskets,
    other_code, other_baskets, together``.
    """
    catalogue = with_row_index(products, [F.desc("baskets"), "stock_code"]).withColumns(
        {
            "block": F.floor(F.col("row_index") / blocking.width).cast("int"),
            "slot": (F.col("row_index") % blocking.width).cast("int"),
        }
    )
    segments = materialize(
        basket_items.join(catalogue, "stock_code")
        .repartition("basket", "block")
        .groupBy("basket", "block")
        .agg(F.collect_list("slot").alias("slots"), F.count("*").alias("size"))
    )
    num_tasks, task_id = _assign_tasks(segments, blocking)
    row_segments = segments.drop("size").toDF("basket", "row_block", "row_slots")
    column_segments = segments.drop("size").toDF(
        "basket", "column_block", "column_slots"
    )
    partial_bands = (
        row_segments.join(column_segments, "basket")
        .filter(F.col("row_block") <= F.col("column_block"))
        .select(task_id.alias("task"), *_TILE, "row_slots", "column_slots")
        .repartitionById(num_tasks, "task")
        .groupBy(*_TILE, "task")
        .applyInArrow(
            pair_counts.make_tile_counter(blocking.width, blocking.band_rows),
            "row_block int, column_block int, first_row int, counts binary",
        )
    )
    block_products = catalogue.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("slot", "stock_code", "baskets")))
    )
    num_reducers = max(
        num_tasks, basket_items.sparkSession.sparkContext.defaultParallelism
    )
    return (
        partial_bands.join(
            block_products.toDF("row_block", "row_products"), "row_block"
        )
        .join(block_products.toDF("column_block", "column_products"), "column_block")
        .repartition(num_reducers, *_TILE, "first_row")
        .groupBy(*_TILE, "first_row")
        .applyInArrow(
            pair_counts.make_band_reducer(blocking.width, blocking.band_rows, selector),
            "stock_code string, baskets bigint, other_code string, other_baskets bigint, "
            "together bigint",
        )
    )


def _assign_tasks(segments: DataFrame, blocking: Blocking) -> tuple[int, Column]:
    """Return the number of counting tasks and the task id expression for a basket in a tile.

    A tile's cost is at most the geometric mean of the costs of the two diagonal tiles in its row
    and column, so one estimate per block is enough to size every tile.
    """
    block_cost = F.sum(F.col("size") * F.col("size") + _INCREMENTS_PER_BASKET)
    costs = dict(segments.groupBy("block").agg(block_cost).collect())
    sqrt_costs = np.sqrt(
        [costs.get(block, 0) for block in range(max(costs, default=0) + 1)]
    )
    total_cost = max(1.0, float(sqrt_costs.sum() ** 2 + (sqrt_costs**2).sum()) / 2)
    num_tasks = task_count(
        segments.sparkSession,
        total_cost,
        blocking.min_task_work,
        blocking.max_task_work,
    )
    weights = F.lit(sqrt_costs)
    tasks_per_tile = F.ceil(
        F.get(weights, "row_block")
        * F.get(weights, "column_block")
        * num_tasks
        / total_cost
    )
    return (
        num_tasks,
        (hash_bucket(num_tasks, *_TILE) + hash_bucket(tasks_per_tile, "basket"))
        % num_tasks,
    )
