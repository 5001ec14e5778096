"""Profile a table before cleaning: shape, data types, missing values and duplicate rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfcast.columns import column, nan_to_null, other_columns
from shelfcast.functions.numbers import or_zero

# A HyperLogLog (HLL) sketch with 2**14 buckets has a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row of aggregates for each of ``columns``, computed in a single pass."""
    structs = [
        struct(
            lit(name).alias("column_name"),
            *(expr.alias(alias) for alias, expr in build_aggs(name).items()),
        )
        for name in columns
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, plus the table's shape."""
    dtypes = dict(df.dtypes)
    return aggregate_per_column(
        nan_to_null(df),
        df.columns,
        lambda name: {
            "position": lit(df.columns.index(name) + 1),
            "data_type": lit(dtypes[name].removesuffix("_ntz")),
            "row_count": count("*"),
            "column_count": lit(len(dtypes)),
            "non_null": count(column(name)),
        },
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count."""

    def build_aggs(name: str) -> dict[str, Column]:
        # HLL sketches accept only integers and strings, so hash first to support every type.
        hashed = when(column(name).isNotNull(), xxhash64(column(name)))
        return {
            "non_null": count(column(name)),
            "approx_distinct": hll_sketch_estimate(
                hll_sketch_agg(hashed, _SKETCH_BITS)
            ),
        }

    return aggregate_per_column(nan_to_null(df), df.columns, build_aggs)


def count_duplicates(df: DataFrame, ignore_cols: Sequence[str] = ()) -> DataFrame:
    """Count total, distinct and duplicate rows, excluding ``ignore_cols`` from the comparison."""
    compare_cols = map(column, other_columns(df, *ignore_cols))
    counts = nan_to_null(df).groupBy(*compare_cols).agg(count("*").alias("_copies"))
    row_count = or_zero(F.sum("_copies"))
    distinct_count = count("*")
    return counts.agg(
        row_count.alias("row_count"),
        distinct_count.alias("distinct_rows"),
        (row_count - distinct_count).alias("duplicate_rows"),
    )
