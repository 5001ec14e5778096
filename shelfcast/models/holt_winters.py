"""Holt-Winters smoothing of level, damped trend and additive season, tuned per series.

Spark gathers each series into an array. NumPy then runs the recursion for a whole Arrow batch of
series and all candidate weights at once, which array expressions could only do one by one.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pandas_udf

from shelfcast.functions.dates import MONTHS_PER_YEAR
from shelfcast.functions.numbers import finite, not_negative
from shelfcast.operators.forecasters import future_calendar
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec, densify

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smoothing parameter grid, in ascending order so ties resolve to the least reactive combination.
LEVEL_WEIGHTS = (0.05, 0.1, 0.2, 0.35, 0.5)
TREND_WEIGHTS = (0.0, 0.05, 0.15)
SEASON_WEIGHTS = (0.0, 0.2, 0.4, 0.6, 0.8)

# The fraction of the trend that carries over from one month to the next.
DAMPING = 0.85

# Clip errors to this many mean absolute deviations to limit the impact of data entry mistakes.
ERROR_LIMIT = 3.0

_FIT_SCHEMA = """
    alpha double, beta double, gamma double, level double, trend double, season array<double>"""


def fit_equal_length_series(
    sales: np.ndarray, error_limit: float = ERROR_LIMIT
) -> pd.DataFrame:
    """Fit each row of ``sales``, a (series, month) matrix with NaN for missing values.

    The first year initializes the level and seasonality. A grid search then minimizes the absolute
    one-step-ahead error over the remaining months. ``season`` starts at the first forecast month.
    """
    alpha, beta, gamma = np.array(
        list(itertools.product(LEVEL_WEIGHTS, TREND_WEIGHTS, SEASON_WEIGHTS))
    ).T
    median = np.nanmedian(sales, axis=1, keepdims=True)
    max_error = error_limit * np.nanmean(np.abs(sales - median), axis=1, keepdims=True)

    def clip_errors(errors: np.ndarray) -> np.ndarray:
        return np.nan_to_num(np.clip(errors, -max_error, max_error))

    first_year = np.clip(
        sales[:, :MONTHS_PER_YEAR], median - max_error, median + max_error
    )
    initial_level = np.nanmean(first_year, axis=1, keepdims=True)
    level = np.repeat(initial_level, len(alpha), axis=1)
    trend = np.zeros_like(level)
    loss = np.zeros_like(level)
    season = np.zeros((MONTHS_PER_YEAR, *level.shape))
    season[: first_year.shape[1]] = (
        clip_errors(first_year - initial_level).T[:, :, None] * gamma
    )

    for month in range(MONTHS_PER_YEAR, sales.shape[1]):
        trend *= DAMPING
        error = clip_errors(
            sales[:, [month]] - level - trend - season[month % MONTHS_PER_YEAR]
        )
        loss += np.abs(error)
        level += trend + alpha * error
        trend += alpha * beta * error
        season[month % MONTHS_PER_YEAR] += gamma * (1 - alpha) * error

    series_idx = np.arange(len(sales))
    best_idx = loss.argmin(axis=1)
    return pd.DataFrame(
        {
            "alpha": alpha[best_idx],
            "beta": beta[best_idx],
            "gamma": gamma[best_idx],
            "level": level[series_idx, best_idx],
            "trend": trend[series_idx, best_idx],
            "season": list(
                np.roll(season[:, series_idx, best_idx].T, -sales.shape[1], axis=1)
            ),
        }
    )


def fit(
    train: DataFrame, spec: SeriesSpec = PRODUCT_SALES, error_limit: float = ERROR_LIMIT
) -> DataFrame:
    """Return the smoothing parameters and final state of each series with a finite observation.

    Errors are clipped to ``error_limit`` times the series' mean absolute deviation from its median.
    """

    def fit_batch(histories: pd.Series) -> pd.DataFrame:
        fits = [
            fit_equal_length_series(np.stack(group.to_numpy()), error_limit).set_index(
                group.index
            )
            for _, group in histories.groupby(histories.map(len))
        ]
        return pd.concat(fits).sort_index()

    sales = col(spec.target)
    sales_df = train.select(
        *spec.row_key, finite(sales.cast("double")).alias(spec.target)
    )
    trimmed_df = sales_df.withColumn(
        "started", count(sales).over(spec.so_far) > 0
    ).where("started")
    history_df = (
        densify(trimmed_df, spec)
        .groupBy(*spec.keys)
        .agg(
            F.max(spec.date).alias(spec.date),
            spec.by_date(coalesce(sales, lit(float("nan")))).alias("history"),
        )
    )
    fitted_df = history_df.withColumn(
        "fit", pandas_udf(fit_batch, _FIT_SCHEMA)("history")
    )
    return fitted_df.select(*spec.row_key, "fit.*")


def forecast_from_states(
    states_df: DataFrame, spec: SeriesSpec, horizon: int
) -> DataFrame:
    """Forecast ``horizon`` months from the fitted states, clipping negative values to zero."""
    step = col("horizon")
    cumulative_trend = (
        col("trend") * DAMPING * (1 - F.pow(DAMPING, step)) / (1 - DAMPING)
    )
    forecast = (
        col("level") + cumulative_trend + col("season")[(step - 1) % MONTHS_PER_YEAR]
    )
    return future_calendar(states_df, spec, horizon).select(
        *spec.row_key, step, not_negative(forecast).alias("predicted_sales")
    )


def holt_winters_forecast(
    train: DataFrame, spec: SeriesSpec, horizon: int, error_limit: float = ERROR_LIMIT
) -> DataFrame:
    """Fit a Holt-Winters model to each series and forecast ``horizon`` months."""
    return forecast_from_states(fit(train, spec, error_limit), spec, horizon)
