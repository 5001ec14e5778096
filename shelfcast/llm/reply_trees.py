"""Select the best root-to-leaf paths in reply trees using native Spark self-joins.

Each round of joins doubles the distance covered towards the root (pointer jumping). A tree of
depth d therefore takes log2(d) rounds, and no row ever stores more than one step of a path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    inline,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
)

from shelfcast.llm.texts import sanitize_text
from shelfcast.operators.keyed import top_per_key, union_by_name
from shelfcast.operators.ordered import with_running_totals
from shelfcast.operators.skew import SkewedKeys, salted_join
from shelfcast.storage import materialize


def transcripts_to_trees(turns: DataFrame) -> DataFrame:
    """Convert flat transcripts (``conv_id``, ``turn``, ``role``, ``text``) to linear reply trees.

    Each row becomes a message whose parent is the previous row. Rows with a null turn sort last,
    and ties are broken by role and text.
    """
    window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    row_number = F.row_number().over(window)
    return turns.select(
        "conv_id",
        row_number.alias("message_id"),
        when(row_number > 1, row_number - 1).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def select_best_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's best paths, or on all paths if the limit is None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. A path's score is the mean of its message scores, ignoring null and
    NaN. Unscored paths rank last, and ties are broken by longest path, then lowest leaf id.

    The result has ``conv_id``, ``branch`` (1-based rank), ``leaf_id``, ``path_score``,
    ``position`` (0 at the root), ``role`` and ``text``.

    A message with a null or missing parent is a root. Messages whose ancestors form a cycle have
    no root and are dropped. Rows are deduplicated on their ids, keeping the minimum by parent,
    score, role and text. Null ids are valid keys, and a null role or text becomes an empty string.
    """
    nodes = materialize(_deduplicate_messages(messages))
    levels = _build_ancestor_levels(nodes)
    resolved = union_by_name(level.filter("above IS NULL") for level in levels)
    parents = levels[0].select(col("above").alias("node")).distinct()
    paths = resolved.join(parents, "node", "left_anti").select(
        col("node.conv_id"),
        col("node.id").alias("leaf_id"),
        try_divide("total", "scored").alias("path_score"),
        (col("length") - 1).alias("position"),
        "node",
    )
    order_by = [desc_nulls_last("path_score"), desc("position"), "leaf_id"]
    if paths_per_tree is None:
        numbered = with_running_totals(paths, ["conv_id"], order_by, {"paths": lit(1)})
        selected = numbered.selectExpr(
            *paths.columns, "CAST(paths_before + 1 AS int) AS branch"
        )
    else:
        selected = top_per_key(paths, ["conv_id"], order_by, paths_per_tree, "branch")
    steps = _with_ancestors(selected, levels[:-1]).join(nodes, "node")
    return steps.select(
        "conv_id", "branch", "leaf_id", "path_score", "position", "role", "text"
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    id_type = messages.schema["message_id"].dataType

    def build_node_key(id_col: str) -> Column:
        return struct("conv_id", col(id_col).cast(id_type).alias("id"))

    content = struct(
        when(col("parent_id").isNotNull(), build_node_key("parent_id")).alias("parent"),
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        F.min(content).alias("content")
    )
    return deduplicated.select(build_node_key("message_id").alias("node"), "content.*")


def _build_ancestor_levels(nodes: DataFrame) -> list[DataFrame]:
    """Accumulate path lengths and scores from each message to its root by pointer jumping.

    In level k, ``above`` is the ancestor 2**k steps up, and the totals cover the path up to but
    excluding it. Once the root is included, ``above`` is null and later levels omit the message.
    """
    base_level = nodes.select(
        "node",
        col("parent").alias("above"),
        lit(1).cast("long").alias("length"),
        coalesce("score", lit(0.0)).alias("total"),
        col("score").isNotNull().cast("long").alias("scored"),
    )
    levels, prev_pending_count = [base_level], None
    while True:
        pending = levels[-1].filter("above IS NOT NULL")
        pending_count = pending.count()
        # If a round resolves no nodes, all remaining nodes have a cycle among their ancestors.
        if pending_count in (0, prev_pending_count):
            return levels
        resolved = (level.filter("above IS NULL") for level in levels[:-1])
        all_nodes = union_by_name([*resolved, levels[-1]])
        ancestors = all_nodes.select("node", struct(*base_level.columns[1:])).toDF(
            "above", "up"
        )
        joined = salted_join(
            pending, ancestors, SkewedKeys.find(pending, ["above"]), "node"
        )
        totals = [
            (col(name) + coalesce(col("up")[name], lit(0))).alias(name)
            for name in ("length", "total", "scored")
        ]
        levels.append(materialize(joined.select("node", "up.above", *totals)))
        prev_pending_count = pending_count


def _with_ancestors(steps: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Add a row for each ancestor of each row's node by binary lifting, longest jumps first."""
    for power, level in reversed(list(enumerate(levels))):
        node = struct("node", "position")
        ancestor = expr(f"struct(above AS node, position - {2**power} AS position)")
        expanded = when(col("above").isNull(), array(node)).otherwise(
            array(node, ancestor)
        )
        jumps = level.filter("above IS NOT NULL").select("node", "above")
        path_cols = [name for name in steps.columns if name not in ("node", "position")]
        steps = steps.join(jumps, "node", "left").select(*path_cols, inline(expanded))
    return steps
