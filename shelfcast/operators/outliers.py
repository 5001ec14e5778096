"""Detect outliers: values more than ``factor`` interquartile ranges (IQR) outside the quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    when,
)

from shelfcast.columns import column, nan_to_null, numeric_columns
from shelfcast.functions.numbers import clip, or_zero
from shelfcast.operators.profiling import aggregate_per_column
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.skew import SkewedKeys, salted_join
from shelfcast.storage import materialize

FENCE_FACTOR = 1.5
QUARTILES = (0.25, 0.75)

# Approximate quartiles have a rank error of at most 1/1,000 of the group size.
_QUARTILE_ACCURACY = 1_000


def iqr_fences(
    q1: Column | float | None, q3: Column | float | None, factor: float
) -> list[Column]:
    """Return the lower and upper IQR fences for the given quartiles."""
    q1 = lit(q1).cast("double")
    q3 = lit(q3).cast("double")
    return [q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)]


def inside_fences(
    df: DataFrame, columns: Sequence[str] | None = None, factor: float = FENCE_FACTOR
) -> Column:
    """Return a predicate for rows within the IQR fences of ``columns`` (default: all numeric).

    Columns are processed sequentially: each column's quartiles are computed on the rows that
    passed the preceding filters. Rows with missing values do not pass.
    """
    predicate = lit(True)
    for name in numeric_columns(df) if columns is None else columns:
        quartiles = exact_quantiles(
            df.filter(predicate), {name: column(name)}, QUARTILES
        )[name]
        predicate &= column(name).between(*iqr_fences(*quartiles, factor))
    return predicate


def drop_outliers(
    df: DataFrame, columns: Sequence[str] | None = None, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Keep the rows that satisfy the ``inside_fences`` predicate."""
    return df.filter(inside_fences(df, columns, factor))


def cap_outliers(
    df: DataFrame, columns: Sequence[str] | None = None, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Clip outliers to the nearest fence and flag them in a new ``<name>_capped`` column."""
    values = {
        name: column(name)
        for name in (numeric_columns(df) if columns is None else columns)
    }
    capped, flags = {}, {}
    for name, quartiles in exact_quantiles(df, values, QUARTILES).items():
        lower, upper = iqr_fences(*quartiles, factor)
        capped[name] = clip(values[name].cast("double"), lower, upper)
        flags[f"{name}_capped"] = coalesce(
            ~values[name].between(lower, upper), lit(False)
        )
    return nan_to_null(df).withColumns(capped | flags)


def count_capped(capped: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values clipped by ``cap_outliers``, per column."""
    return aggregate_per_column(
        capped,
        columns,
        lambda name: {"values_capped": count_if(column(f"{name}_capped"))},
    )


def estimate_fences(
    df: DataFrame, skew: SkewedKeys, value_col: str, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Estimate each group's quartiles and fences, and count its ``rows`` and ``outliers`` exactly.

    The values are materialized because they are read twice. The estimates are materialized because
    they depend on sketch merge order, and a retried task must count against the same fences.
    """
    keys = list(skew.keys)
    values = materialize(nan_to_null(df.select(*keys, value_col)).dropna())
    quartiles = percentile_approx(
        column(value_col).cast("double"), QUARTILES, _QUARTILE_ACCURACY
    )
    lower, upper = iqr_fences(col("q1"), col("q3"), factor)
    estimates = (
        values.groupBy(*keys)
        .agg(quartiles[0].alias("q1"), quartiles[1].alias("q3"))
        .withColumns({"lower_fence": lower, "upper_fence": upper})
    )
    counts = values.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    is_outlier = ~column(value_col).between(col("lower_fence"), col("upper_fence"))
    return (
        salted_join(
            counts, materialize(estimates), on=skew, spread_by=value_col, how="inner"
        )
        .groupBy(*estimates.columns)
        .agg(
            F.sum("_rows").alias("rows"),
            or_zero(F.sum(when(is_outlier, col("_rows")))).alias("outliers"),
        )
    )
