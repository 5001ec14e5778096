"""Monthly time series: tables with one row per key and calendar month.

The length of a series is bounded by its date range, regardless of how many raw rows its key had.
Operators built on this module can therefore safely use windows partitioned by series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lead,
    lit,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfcast.columns import column, nan_to_null, other_columns
from shelfcast.functions.dates import month_index, month_start
from shelfcast.functions.numbers import or_zero
from shelfcast.operators.keyed import first_per_key, top_per_key
from shelfcast.operators.ordered import ascending, repartition_for_export
from shelfcast.operators.skew import SkewedKeys
from shelfcast.session import in_tasks


@dataclass(frozen=True)
class SeriesSpec:
    """The key, date and forecast target column names of a time series."""

    keys: Sequence[str] = ("productid",)
    date: str = "date"
    target: str = "sales_units"

    def __post_init__(self) -> None:
        keys = (self.keys,) if isinstance(self.keys, str) else tuple(self.keys)
        object.__setattr__(self, "keys", keys)

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.date]

    @property
    def in_order(self) -> WindowSpec:
        """Per-series window ordered by date. All frames share its partitioning and one shuffle."""
        return Window.partitionBy(*self.keys).orderBy(asc_nulls_last(self.date))

    @property
    def so_far(self) -> WindowSpec:
        """Expanding window over the current row and all preceding rows."""
        return self.in_order.rowsBetween(Window.unboundedPreceding, 0)

    def last_rows(self, num_rows: int) -> WindowSpec:
        """Return a window of the current and ``num_rows - 1`` prior rows, ignoring date gaps."""
        return self.in_order.rowsBetween(1 - num_rows, 0)

    def months(self, first: int, last: int) -> WindowSpec:
        """Return a window over month offsets ``first`` to ``last``; -1 is the previous month."""
        by_month = Window.partitionBy(*self.keys).orderBy(month_index(col(self.date)))
        return by_month.rangeBetween(first, last)

    def by_date(self, value: Column) -> Column:
        """Aggregate a series' values into an array sorted by date, with one element per month."""
        dated_value = struct(col(self.date), value.alias("value"))
        return sort_array(collect_list(dated_value))["value"]


PRODUCT_SALES = SeriesSpec()


def normalize_series_rows(df: DataFrame, spec: SeriesSpec = PRODUCT_SALES) -> DataFrame:
    """Drop rows with a null key or date, and truncate dates to the start of the month."""
    return df.dropna(subset=spec.row_key).withColumn(
        spec.date, month_start(column(spec.date))
    )


def build_monthly_series(
    df: DataFrame,
    position: str,
    spec: SeriesSpec = PRODUCT_SALES,
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate raw rows into monthly series, keeping the lowest ``position`` per key and month.

    Duplicates are rare, so map-side deduplication would buffer nearly all of a task's input. With
    ``tasks``, rows are first repartitioned by key into that many partitions, which the result
    retains. Only skewed keys too large for one task are deduplicated map-side.
    """
    rows = normalize_series_rows(nan_to_null(df), spec)
    if not tasks:
        return first_per_key(rows, spec.row_key, position).drop(position)
    if skewed_keys := SkewedKeys.find(rows, spec.keys):
        deduplicated = first_per_key(
            rows.filter(skewed_keys.is_heavy), spec.row_key, position
        )
        rows = rows.filter(~skewed_keys.is_heavy).unionByName(deduplicated)
    repartitioned = in_tasks(rows, tasks, *spec.keys)
    return top_per_key(
        repartitioned, spec.row_key, ascending(position), 1, "_rank"
    ).drop(position, "_rank")


def repeated_months(df: DataFrame, spec: SeriesSpec = PRODUCT_SALES) -> DataFrame:
    """Return each key and month that has duplicate raw rows, with their count in ``rows``."""
    counts = (
        normalize_series_rows(df, spec)
        .groupBy(*spec.row_key)
        .agg(count("*").alias("rows"))
    )
    return counts.filter(col("rows") > 1)


def group_by_series(series: DataFrame, spec: SeriesSpec = PRODUCT_SALES) -> GroupedData:
    """Repartition and group by series, for aggregates with large buffers.

    On a large cluster each month of a series is in a different partition, so map-side aggregation
    would not reduce the data. Shuffling the rows is cheaper than shuffling partial aggregates.
    """
    return series.repartition(*spec.keys).groupBy(*spec.keys)


def transform_and_sort_series(
    series: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    spec: SeriesSpec = PRODUCT_SALES,
    tasks: int | None = None,
) -> DataFrame:
    """Return ``transform(series)`` sorted by key and date.

    The narrow input is range-partitioned by key first. That one shuffle serves both the windows in
    ``transform`` and the sort, so the wide result is never shuffled. ``tasks`` is the number of
    partitions, which Spark would otherwise choose from the size of the narrow input.
    """
    range_partitioned = repartition_for_export(series, ascending(*spec.keys), tasks)
    return transform(range_partitioned).orderBy(*ascending(*spec.row_key))


def densify(series: DataFrame, spec: SeriesSpec = PRODUCT_SALES) -> DataFrame:
    """Insert the missing months within each series, so that row offsets equal month offsets.

    New rows hold only key and date, and have ``inserted`` set. Each row is exploded to fill the gap
    before the next one, so no join is needed. A duplicate month fails the job.
    """
    gap = col("_next") - month_index(col(spec.date)) - 1
    offset = col("_step")
    error_message = concat_ws(" ", lit("a month comes twice:"), *spec.row_key)
    num_missing = when(gap < 0, raise_error(error_message)).otherwise(or_zero(gap))
    value_cols = other_columns(series, *spec.row_key, "inserted")
    return (
        series.withColumn(
            "_next", lead(month_index(col(spec.date))).over(spec.in_order)
        )
        .withColumn("_step", explode(sequence(lit(0), num_missing)))
        .withColumns(
            {
                spec.date: add_months(spec.date, offset),
                **{name: when(offset == 0, column(name)) for name in value_cols},
                "inserted": offset > 0,
            }
        )
        .drop("_next", "_step")
    )


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` if the forecast horizon is less than 1."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
