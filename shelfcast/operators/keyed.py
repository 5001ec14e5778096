"""Deduplication and top-N selection by key. Both reduce each input partition before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import max_by, min_by, row_number

from shelfcast.columns import column, other_columns


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Column,
    agg_func: Callable[[Column, str | Column], Column],
) -> DataFrame:
    # Aggregating per column, rather than over a struct, lets Spark prune unused columns and use
    # hash aggregation for numeric ones. All aggregates share an ordering and select the same row.
    agg_exprs = [
        agg_func(column(name), order).alias(name) for name in other_columns(df, *keys)
    ]
    if not agg_exprs:
        return df.distinct()
    return (
        df.groupBy(*map(column, keys)).agg(*agg_exprs).select(*map(column, df.columns))
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order``, which must not be null."""
    return _deduplicate_by_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order``, which must not be null."""
    return _deduplicate_by_key(df, keys, order, max_by)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows per key by ``order``, with a 1-based rank in ``rank_col``.

    Spark applies the limit within each input partition first (subject to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed key is not shuffled in full.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(column(rank_col) <= limit)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
