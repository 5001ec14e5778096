"""Ordered window calculations over partitions that are too large for one task.

Spark processes each window partition in a single task. These operators range-partition the rows
into consecutive blocks of similar size, evaluate the window per block, and carry over only the
state each block needs from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    avg,
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from shelfcast.functions.numbers import or_zero
from shelfcast.operators.keyed import top_per_key
from shelfcast.operators.skew import SkewedKeys
from shelfcast.session import get_shuffle_partitions
from shelfcast.storage import materialize

_BLOCK = "_block"

# Spark pads part file numbers to five digits. Beyond that, file names no longer sort in order.
MAX_SORTED_PARTITIONS = 100_000


def ascending(*names: str) -> list[Column]:
    """Return ascending sort expressions for ``names``, with nulls last."""
    return [asc_nulls_last(name) for name in names]


def repartition_for_export(
    df: DataFrame, order: Sequence[Column], partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``order``, capping the partition count so output files sort by name.

    ``partitions`` is the requested partition count. If omitted, Spark chooses.
    """
    if (partitions or get_shuffle_partitions(df.sparkSession)) > MAX_SORTED_PARTITIONS:
        partitions = MAX_SORTED_PARTITIONS
    return (
        df.repartitionByRange(partitions, *order)
        if partitions
        else df.repartitionByRange(*order)
    )


def preview(df: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``, without a global sort."""
    position = row_number().over(Window.orderBy(*ascending(*order)))
    return (
        df.orderBy(*ascending(*order))
        .limit(limit)
        .select(position.alias("position"), "*")
    )


def _assign_range_blocks(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Assign block IDs by range partition, materialized because Spark samples the boundaries."""
    return materialize(
        df.repartitionByRange(*order).withColumn(_BLOCK, spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each of ``amounts``, within each key.

    The first is the sum over the preceding rows in ``order``, which must be unique within a key.
    The second is the sum over all of the key's rows. If ``keys`` is empty, the whole DataFrame is
    treated as one group.
    """
    preceding = (Window.unboundedPreceding, -1)
    by_block = Window.partitionBy(*keys).orderBy(_BLOCK)
    prior_blocks = by_block.rowsBetween(*preceding)
    all_blocks = by_block.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_in_block = Window.partitionBy("_part").orderBy(*order).rowsBetween(*preceding)

    block_aggs, total_cols = [], []
    for name, amount in amounts.items():
        block_aggs.append(
            F.sum(F.sum(amount)).over(prior_blocks).alias(f"_{name}_carried")
        )
        block_aggs.append(F.sum(F.sum(amount)).over(all_blocks).alias(f"{name}_total"))
        prior_sum = or_zero(col(f"_{name}_carried")) + or_zero(
            F.sum(amount).over(prior_in_block)
        )
        total_cols += [prior_sum.alias(f"{name}_before"), f"{name}_total"]

    blocks = _assign_range_blocks(df, [*keys, *order])
    # Wrapping the keys in a struct makes the join null-safe.
    join_key = struct(_BLOCK, *keys).alias("_part")
    offsets = (
        blocks.groupBy(_BLOCK, *keys).agg(join_key, *block_aggs).drop(_BLOCK, *keys)
    )
    return (
        blocks.select("*", join_key)
        .join(offsets, "_part")
        .select(*df.columns, *total_cols)
    )


def with_trailing_mean(
    df: DataFrame,
    skew: SkewedKeys,
    order: Sequence[str],
    value: str,
    rows: int,
    mean: str,
) -> DataFrame:
    """Add ``mean``: the rolling mean of ``value`` over the current and ``rows - 1`` preceding rows.

    Windows are partitioned by key, and ``order`` must be unique within a key. Nulls count toward
    the frame size but are excluded from the mean. Only skewed keys incur the cost of block splits.
    """
    if rows < 1:
        raise ValueError("rows must be at least 1")
    keys = list(skew.keys)

    def rolling_mean(*partition_cols: str) -> Column:
        return avg(value).over(
            Window.partitionBy(*partition_cols).orderBy(*order).rowsBetween(1 - rows, 0)
        )

    if not skew:
        return df.withColumn(mean, rolling_mean(*keys))
    skewed = df.filter(skew.is_heavy)
    unskewed = df.filter(~skew.is_heavy)
    blocks = _assign_range_blocks(skewed, [*keys, *order])
    overlap = _replicate_preceding_rows(blocks, keys, order, rows - 1)
    padded = blocks.withColumn("_own", lit(True)).unionByName(
        overlap, allowMissingColumns=True
    )
    smoothed = padded.withColumn(mean, rolling_mean(_BLOCK, *keys)).filter("_own")
    return unskewed.withColumn(mean, rolling_mean(*keys)).unionByName(
        smoothed.drop(_BLOCK, "_own")
    )


def _replicate_preceding_rows(
    blocks: DataFrame, keys: Sequence[str], order: Sequence[str], rows: int
) -> DataFrame:
    """Return copies of the ``rows`` rows per key that precede each block, tagged with its ID."""
    tails = top_per_key(
        blocks, [_BLOCK, *keys], [desc(name) for name in order], rows + 1, "_nth"
    )
    # A block may be shorter than the window frame, so several later blocks can need the same row.
    following = Window.partitionBy(*keys).orderBy(*order).rowsBetween(0, rows)
    target_blocks = array_remove(collect_set(_BLOCK).over(following), col(_BLOCK))
    replicas = tails.withColumn("_reached", target_blocks).withColumn(
        _BLOCK, explode("_reached")
    )
    return replicas.select(*blocks.columns)
