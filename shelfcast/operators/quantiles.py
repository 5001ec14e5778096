"""Exact quantiles for columns of any size.

Spark's ``median`` and ``percentile`` collect every distinct value of a group in one task. This
module locates quantiles from counts instead. All quantiles are linearly interpolated: with ``n``
sorted values, quantile ``p`` lies at the zero-based position ``(n - 1) * p``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    floor,
    isnan,
    lit,
    log2,
    posexplode,
    rint,
    signum,
    when,
)

from shelfcast.columns import column
from shelfcast.functions.numbers import any_of, or_zero
from shelfcast.operators.ordered import with_running_totals

_BUCKETS_PER_DOUBLING = 256
_BUCKETS_PER_RANGE = 65_536

# Offsets the base-2 logarithm so it is positive even for the smallest double (2**-1074).
_EXPONENT_OFFSET = 1100


@dataclass(frozen=True)
class _SearchRange:
    """An interval from ``low`` to ``high``, with a quantile at ``position`` among its values."""

    low: float
    high: float
    position: float = 0.0

    @property
    def is_settled(self) -> bool:
        return not self.low < self.high


def exact_quantiles(
    df: DataFrame, exprs: Mapping[str, Column], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each named expression's quantiles, ignoring null and NaN; None if it has no values.

    The first pass builds a histogram with logarithmic buckets. Each later pass splits the bucket
    containing a quantile into 65,536 equal-width buckets, until the adjacent values are known. This
    usually takes one or two passes and never more than four. Only counts are shuffled, and at most
    two buckets per quantile are collected to the driver.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("probabilities must lie between 0 and 1")
    if not exprs:
        return {}
    exprs = {name: expr.cast("double") for name, expr in exprs.items()}
    ranges = _initial_ranges(df, exprs, probabilities)
    while unresolved := {
        key: bounds for key, bounds in ranges.items() if not bounds.is_settled
    }:
        ranges |= _refine_ranges(df, exprs, unresolved)
    return {
        name: [
            ranges[name, p].low if (name, p) in ranges else None for p in probabilities
        ]
        for name in exprs
    }


def _initial_ranges(
    df: DataFrame, exprs: Mapping[str, Column], probabilities: Sequence[float]
) -> dict[tuple[str, float], _SearchRange]:
    value = col("value")
    magnitude = rint((log2(F.abs(value)) + _EXPONENT_OFFSET) * _BUCKETS_PER_DOUBLING)
    positions = [(col("total") - 1) * probability for probability in probabilities]
    buckets = _collect_buckets_at(
        df, list(exprs.values()), or_zero(signum(value) * magnitude), positions
    )
    return {
        (name, probability): _narrow_range(
            buckets[i], (buckets[i][0].total - 1) * probability
        )
        for i, name in enumerate(exprs)
        for probability in probabilities
        if buckets[i]
    }


def _refine_ranges(
    df: DataFrame,
    exprs: Mapping[str, Column],
    ranges: Mapping[tuple[str, float], _SearchRange],
) -> dict[tuple[str, float], _SearchRange]:
    in_range_exprs = [
        when(exprs[name].between(bounds.low, bounds.high), exprs[name])
        for (name, _), bounds in ranges.items()
    ]
    low, high, position = (
        lit([float(getattr(bounds, field)) for bounds in ranges.values()])[
            col("search")
        ]
        for field in ("low", "high", "position")
    )
    bucket_id = rint((col("value") - low) / (high - low) * _BUCKETS_PER_RANGE)
    buckets = _collect_buckets_at(df, in_range_exprs, bucket_id, [position])
    return {
        key: _narrow_range(buckets[i], bounds.position)
        for i, (key, bounds) in enumerate(ranges.items())
    }


def _collect_buckets_at(
    df: DataFrame,
    exprs: Sequence[Column],
    bucket_id: Column,
    positions: Sequence[Column],
) -> dict[int, list[Row]]:
    """Build a histogram for each expression and collect the buckets containing ``positions``."""
    value = col("value")
    count = col("rows")
    offset = col("below")
    window = Window.partitionBy("search").orderBy("bucket")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        df.select(posexplode(array(*exprs)).alias("search", "value"))
        .filter(value.isNotNull() & ~isnan(value))
        .groupBy("search", bucket_id.alias("bucket"))
        .agg(
            F.count("*").alias("rows"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumns(
            {
                "below": F.sum(count).over(window) - count,
                "total": F.sum(count).over(full_window),
            }
        )
    )
    matches = any_of(
        (offset <= ceil(pos)) & (offset + count > floor(pos)) for pos in positions
    )
    buckets = defaultdict(list)
    for row in histogram.filter(matches).collect():
        buckets[row.search].append(row)
    return buckets


def _narrow_range(buckets: Sequence[Row], position: float) -> _SearchRange:
    """Narrow the search range for ``position`` to one bucket, or to the interpolated value."""
    lower, upper = (
        next(bucket for bucket in buckets if 0 <= rank - bucket.below < bucket.rows)
        for rank in (math.floor(position), math.ceil(position))
    )
    if lower is upper:
        return _SearchRange(lower.low, lower.high, position - lower.below)
    left = lower.high
    right = upper.low
    fraction = position % 1
    value = (
        left / 2 + right / 2 if fraction == 0.5 else left + (right - left) * fraction
    )
    return _SearchRange(value, value)


def medians_by_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the exact median of each of ``columns`` per key, for any number and size of groups.

    Rows are first aggregated into value counts, which are then ranked in range-partitioned blocks.
    Groups with only missing values are omitted.
    """
    numeric_df = df.select(
        *keys, *(column(name).cast("double").alias(name) for name in columns)
    )
    counts = (
        numeric_df.unpivot(list(keys), None, "_column", "_value")
        .dropna(subset=["_value"])
        .groupBy(*keys, "_column", "_value")
        .agg(F.count("*").alias("_rows"))
    )
    ranked = with_running_totals(
        counts, [*keys, "_column"], ["_value"], {"rows": col("_rows")}
    )
    offset = col("rows_before")
    mid = (col("rows_total") - 1) / 2
    median_rows = ranked.filter(
        (offset <= ceil(mid)) & (offset + col("_rows") > floor(mid))
    )
    return median_rows.groupBy(*keys).agg(
        *(
            avg(when(col("_column") == name, col("_value"))).alias(name)
            for name in columns
        )
    )
