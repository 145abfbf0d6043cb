"""Find the top-scoring root-to-leaf paths in reply trees using pointer jumping.

A message has a ``tree_id``, a ``message_id`` within that tree, a ``parent_id``, a ``role``, a
``text`` and a ``score``. Each self-join doubles the distance covered by the ancestor pointers, so
the number of joins is logarithmic in the tree depth. Text is only included in the final join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.columns import null_to_empty
from tillworks.llm.scratch import working_tables
from tillworks.operators.ranking import top_k
from tillworks.workspace import materialize, materialize_with_metrics

BRANCH_COLUMNS = ["tree_id", "leaf_id", "branch_rank", "branch_score"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert a flat log of ``conv_id``, ``turn``, ``role`` and ``text`` to messages with score 0.

    Each row's parent is the previous row. No rows are dropped: ties on turn are broken by role and
    text, and null turns sort last.
    """
    sort_keys = (
        F.asc_nulls_last("turn"),
        F.asc_nulls_last("role"),
        null_to_empty("text"),
    )
    row_number = F.row_number().over(Window.partitionBy("tree_id").orderBy(*sort_keys))
    tree_turns = turns.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text")
    messages = tree_turns.select(
        "tree_id", row_number.alias("message_id"), "role", "text"
    )
    parent = F.nullif(F.col("message_id") - 1, F.lit(0))
    return messages.withColumns({"parent_id": parent, "score": F.lit(0.0)})


def select_top_branches(messages: DataFrame, num_branches: int = 1) -> DataFrame:
    """Return the messages on each tree's top-scoring paths.

    The output has ``BRANCH_COLUMNS``, a 0-based ``turn``, ``role`` and ``text``.

    Paths are ranked by mean message score, with ties broken by ascending leaf id. Null and NaN
    scores are treated as 0. A message with a missing parent is a root, and messages with a null
    tree id form one tree. Messages are deduplicated by id, keeping the minimum by parent, score,
    role and text. Messages with a null id or a cycle among their ancestors are excluded.
    """
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    parent = F.when(F.col("parent_id").isNotNull(), _node_key("parent_id"))
    content = F.struct(parent.alias("above"), score.alias("total"), "role", "text")
    with working_tables(messages.sparkSession) as persist:
        nodes, metrics = materialize_with_metrics(
            messages.filter(F.col("message_id").isNotNull())
            .groupBy("tree_id", "message_id")
            .agg(F.min(content).alias("content"))
            .select(_node_key("message_id").alias("node"), "content.*"),
            size=F.count("above"),
        )
        paths, jump_tables = _compute_ancestor_jumps(nodes, metrics.size)
        parents = nodes.select(F.col("above").alias("node")).distinct()
        leaves = paths.join(parents, "node", "left_anti").select(
            "node",
            F.col("node.tree").alias("tree_id"),
            F.col("node.id").alias("leaf_id"),
            (F.col("total") / F.col("length")).alias("branch_score"),
            (F.col("length") - 1).alias("turn"),
        )
        top_leaves = top_k(
            leaves,
            num_branches,
            [F.desc("branch_score"), "leaf_id"],
            within=["tree_id"],
        )
        path_nodes = _with_ancestors(
            top_leaves.withColumnRenamed("position", "branch_rank"), jump_tables
        )
        return persist(
            materialize(path_nodes)
            .join(nodes, "node")
            .select(*BRANCH_COLUMNS, "turn", "role", "text")
        )


def _node_key(id_column: str) -> Column:
    """Build a message's join key. Using a struct keeps joins null-safe on the tree id."""
    return F.struct(F.col("tree_id").alias("tree"), F.col(id_column).alias("id"))


def _compute_ancestor_jumps(
    nodes: DataFrame, num_pending: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's path ``length`` and ``total``, plus jump tables for 1, 2, 4, ... levels.

    Each row aggregates the path from its node up to, but excluding, the ancestor ``above``, which
    is null once the path includes the root.
    """
    segments = nodes.select(
        "node", "above", "total", F.lit(1).cast("long").alias("length")
    )
    resolved = [segments.filter(F.col("above").isNull())]
    jump_tables = []
    prev_num_pending = None
    # Each iteration resolves at least one more node to its root, unless only cycles remain.
    while 0 < num_pending != prev_num_pending:
        pending = segments.filter(F.col("above").isNotNull())
        ancestors = reduce(DataFrame.union, resolved, pending).toDF(
            "above", "next", "more", "longer"
        )
        segments, metrics = materialize_with_metrics(
            pending.join(ancestors, "above", "left").select(
                "node",
                F.col("next").alias("above"),
                (F.col("total") + F.zeroifnull("more")).alias("total"),
                (F.col("length") + F.zeroifnull("longer")).alias("length"),
            ),
            size=F.count("above"),
        )
        jump_tables.append(pending.select("node", "above"))
        resolved.append(segments.filter(F.col("above").isNull()))
        prev_num_pending = num_pending
        num_pending = metrics.size
    return reduce(DataFrame.union, resolved), jump_tables


def _with_ancestors(path_nodes: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path, longest jumps first to keep intermediate data small."""
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            F.col("above").alias("node"), (F.col("turn") - 2**level).alias("turn")
        )
        path_nodes = (
            path_nodes.join(jump_table, "node", "left")
            .select(
                *BRANCH_COLUMNS, F.inline(F.array(F.struct("node", "turn"), ancestor))
            )
            .filter(F.col("turn") >= 0)
        )
    return path_nodes
