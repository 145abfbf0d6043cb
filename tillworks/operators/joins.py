"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import explode_buckets, hash_bucket
from tillworks.functions.times import MICROS_PER_MINUTE, time_bucket
from tillworks.parallelism import num_shuffle_partitions
from tillworks.workspace import materialize

OUTPUT_ROWS_PER_CELL = 250_000
RIGHT_ROWS_PER_CELL = 500
EVENT_SLOT_MICROS = 60 * MICROS_PER_MINUTE


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join a summary that has one row per key, or a single row if no keys are given."""
    if keys:
        return df.join(summary, list(keys))
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    row_ids: tuple[str, str],
    cell_rows: int = OUTPUT_ROWS_PER_CELL,
    right_rows_per_cell: int = RIGHT_ROWS_PER_CELL,
) -> DataFrame:
    """Run a salted many-to-many left join; ``row_ids`` names each side's unique id column.

    Adaptive query execution detects skew by input size, so it misses keys with few input rows but
    a large output. Here every key with more than ``cell_rows`` input or output rows is salted into
    a grid of cells of about that size. Each pair of rows is joined in exactly one cell.
    """
    keyed_rows = left.dropna(subset=[key])
    null_key_rows = left.filter(F.col(key).isNull())
    right = right.dropna(subset=[key])
    grids = materialize(
        _hot_key_grids(keyed_rows, right, key, cell_rows, right_rows_per_cell)
    )

    def add_salt(
        df: DataFrame, row_id: str, hash_col: str, explode_col: str
    ) -> DataFrame:
        salt = hash_bucket(F.coalesce(hash_col, F.lit(1)), row_id)
        replica_salts = explode_buckets(F.coalesce(explode_col, F.lit(1)))
        return (
            df.join(grids, key, "left")
            .select(
                *df.columns,
                "_matched",
                salt.alias(hash_col),
                replica_salts.alias(explode_col),
            )
            .repartition(
                num_shuffle_partitions(df.sparkSession), key, "_rows", "_columns"
            )
        )

    salted_left = add_salt(keyed_rows, row_ids[0], "_rows", "_columns")
    salted_right = add_salt(right, row_ids[1], "_columns", "_rows").drop("_matched")
    # A cell may have no right-side rows even though its key has matches in other cells.
    is_spurious = F.col(row_ids[1]).isNull() & F.col("_matched").eqNullSafe(True)
    return (
        salted_left.join(salted_right.hint("merge"), [key, "_rows", "_columns"], "left")
        .filter(~is_spurious)
        .drop("_rows", "_columns", "_matched")
        .unionByName(null_key_rows, allowMissingColumns=True)
    )


def _hot_key_grids(
    left: DataFrame,
    right: DataFrame,
    key: str,
    cell_rows: int,
    right_rows_per_cell: int,
) -> DataFrame:
    """Return each hot key with its salt grid dimensions, ``_rows`` and ``_columns``."""
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    join_size = F.greatest(left_count, F.lit(1)).cast("double") * F.greatest(
        right_count, F.lit(1)
    )
    num_columns = F.ceil(F.greatest(right_count, F.lit(1)) / right_rows_per_cell)
    return (
        tagged_keys.groupBy(key)
        .agg(
            join_size.alias("size"),
            F.ceil(join_size / num_columns / cell_rows).alias("_rows"),
            num_columns.alias("_columns"),
            (right_count > 0).alias("_matched"),
        )
        .filter(F.col("size") > cell_rows)
        .drop("size")
    )


def with_next_event(
    probes: DataFrame, events: DataFrame, key: str, probe_time: str, event_time: str
) -> DataFrame:
    """Add ``event_time``: the time of the first later event with the probe's key, or null.

    This is a forward as-of join that avoids pairing probes with events. The distinct timestamps of
    both are merged into one timeline, bucketed by key and hour. The next event is either in the
    probe's own bucket or is the first event of a later bucket.
    """
    timeline = (
        probes.select(key, probe_time)
        .unionByName(events.select(key, event_time), allowMissingColumns=True)
        .distinct()
    )
    timestamp = F.coalesce(probe_time, event_time)
    timeline = timeline.withColumn("_slot", time_bucket(timestamp, EVENT_SLOT_MICROS))

    # Both windows sort by descending time, so the next event is a running minimum.
    preceding_rows = (Window.unboundedPreceding, -1)
    later_buckets_window = (
        Window.partitionBy(key).orderBy(F.desc("_slot")).rowsBetween(*preceding_rows)
    )
    same_bucket_window = (
        Window.partitionBy(key, "_slot")
        .orderBy(timestamp.desc(), F.asc_nulls_first(event_time))
        .rowsBetween(*preceding_rows)
    )
    next_bucket_events = (
        timeline.groupBy(key, "_slot")
        .agg(F.min(event_time).alias("_first"))
        .select(
            key,
            "_slot",
            F.min("_first").over(later_buckets_window).alias("_beyond_slot"),
        )
    )
    next_events = (
        timeline.withColumn("_in_slot", F.min(event_time).over(same_bucket_window))
        .filter(F.col(probe_time).isNotNull())
        .join(next_bucket_events, [key, "_slot"])
        .select(
            key, probe_time, F.coalesce("_in_slot", "_beyond_slot").alias(event_time)
        )
    )
    return probes.join(next_events, [key, probe_time], "left").select(
        *probes.columns, event_time
    )
