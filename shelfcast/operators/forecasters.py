"""The interface for custom forecasters, with an example implementation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    try_divide,
    when,
)

from shelfcast.functions.dates import month_diff
from shelfcast.functions.numbers import or_zero
from shelfcast.operators.series import SeriesSpec, validate_horizon

# Called as ``forecaster(train, spec, horizon, **options)``. Must return the series keys, the date,
# ``horizon`` and ``predicted_sales``, with one row per series and forecast month.
Forecaster = Callable[..., DataFrame]


def future_calendar(origins: DataFrame, spec: SeriesSpec, horizon: int) -> DataFrame:
    """Explode each row into the ``horizon`` months after its date, numbered from 1."""
    validate_horizon(horizon)
    steps = origins.withColumn("horizon", explode(sequence(lit(1), lit(horizon))))
    return steps.withColumn(spec.date, add_months(spec.date, col("horizon")))


def drift_forecast(
    train: DataFrame, spec: SeriesSpec, horizon: int, weight: float = 1.0
) -> DataFrame:
    """Extrapolate from a series' first and last observations, scaling the slope by ``weight``."""
    observed_at = when(col(spec.target).isNotNull(), col(spec.date))
    first = min_by(spec.target, observed_at)
    last = max_by(spec.target, observed_at)
    slope = or_zero(
        try_divide(last - first, month_diff(F.max(observed_at), F.min(observed_at)))
    )
    trend_lines = train.groupBy(*spec.keys).agg(
        F.max(spec.date).alias(spec.date), last.alias("level"), slope.alias("slope")
    )
    predicted = col("level") + weight * col("slope") * col("horizon")
    return future_calendar(trend_lines, spec, horizon).select(
        *spec.row_key, "horizon", predicted.alias("predicted_sales")
    )
