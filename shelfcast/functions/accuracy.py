"""Row-level and aggregate forecast error metrics.

The aggregates are built from sums and counts, so Spark can partially aggregate them before the
shuffle. Rows with a null actual are never scored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_if,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from shelfcast.functions.numbers import two_places

# Lower bound on the MAPE denominator, to avoid dividing by a zero actual.
MIN_ACTUAL = 1e-8

# Error bands as (label, exclusive lower bound on the absolute error).
ERROR_BANDS = (("low", 0), ("medium", 10), ("high", 50))


def absolute_error(actual: Column, predicted: Column) -> Column:
    """Absolute difference between actual and prediction, in units."""
    return F.abs(actual - predicted)


def percentage_error(actual: Column, predicted: Column) -> Column:
    """Absolute error as a percentage of the actual; null if the actual is zero."""
    return try_divide(100 * absolute_error(actual, predicted), F.abs(actual))


def relative_error(actual: Column, predicted: Column, smallest_actual: float) -> Column:
    """Absolute error divided by ``max(abs(actual), smallest_actual)``."""
    if smallest_actual <= 0:
        raise ValueError("smallest_actual must be above zero")
    return absolute_error(actual, predicted) / greatest(
        F.abs(actual), lit(smallest_actual)
    )


def error_pct_of_forecast(actual: Column, predicted: Column) -> Column:
    """Actual minus forecast as a percentage of the forecast, rounded to two decimal places."""
    return two_places(try_divide(actual - predicted, predicted) * 100)


def error_category(error: Column) -> Column:
    """Return the band label for an absolute error; null if the error is exactly zero."""
    return coalesce(
        *(when(error > lower, band) for band, lower in reversed(ERROR_BANDS))
    )


def missing_predictions(actual: Column, predicted: Column) -> Column:
    """Aggregate: the number of actuals that have no prediction."""
    return count_if(actual.isNotNull() & predicted.isNull())


def mape(
    actual: Column, predicted: Column, smallest_actual: float = MIN_ACTUAL
) -> Column:
    """Aggregate: strict mean absolute percentage error.

    The result is null if any actual lacks a prediction, and a single error on a zero actual can
    dominate it. Interpret it alongside ``usable_mape`` or ``wape``.
    """
    ratio = relative_error(actual, predicted, smallest_actual)
    return when(missing_predictions(actual, predicted) == 0, 100 * avg(ratio))


def usable_mape(actual: Column, predicted: Column) -> Column:
    """Aggregate: MAPE excluding zero actuals and missing predictions."""
    return mape(when((actual != 0) & predicted.isNotNull(), actual), predicted)


def mae(actual: Column, predicted: Column) -> Column:
    """Aggregate: mean absolute error."""
    return avg(absolute_error(actual, predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate: root mean squared error."""
    error = predicted - actual
    return sqrt(avg(error * error))


def _percent_of_volume(error: Column, actual: Column) -> Column:
    return try_divide(100 * F.sum(error), F.sum(when(error.isNotNull(), F.abs(actual))))


def wape(actual: Column, predicted: Column) -> Column:
    """Aggregate: total absolute error as a percentage of total volume; null for zero volume."""
    return _percent_of_volume(absolute_error(actual, predicted), actual)


def bias_pct(actual: Column, predicted: Column) -> Column:
    """Aggregate: net over-forecast as a percentage of total volume; null for zero volume."""
    return _percent_of_volume(predicted - actual, actual)
