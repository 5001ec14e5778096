"""Forecast uncertainty estimation and safety stock sizing."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from shelfcast.functions import accuracy
from shelfcast.functions.dates import MONTHS_PER_YEAR
from shelfcast.functions.numbers import not_negative, whole_units
from shelfcast.operators.metrics import STORAGE_COST
from shelfcast.operators.planning import DEMAND_MONTHS
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec, group_by_series

# Cut-offs from Syntetos, Boylan and Croston, "On the categorization of demand patterns" (2005).
INTERVAL_CUTOFF, VARIATION_CUTOFF = 1.32, 0.49

# Minimum number of one-month-ahead errors needed to estimate a product's uncertainty.
MIN_ERRORS = 6

# Safety stock within this relative tolerance of the required level needs no adjustment.
BUFFER_TOLERANCE = 0.25


def classify_demand_variability(
    series: DataFrame, spec: SeriesSpec = PRODUCT_SALES
) -> DataFrame:
    """Classify each series by its average demand interval and squared coefficient of variation.

    ``demand_class`` is smooth, erratic, intermittent or lumpy; null if under two months had sales.
    """
    demand_size = when(col(spec.target) > 0, col(spec.target))
    stats = group_by_series(series, spec).agg(
        count(spec.target).alias("observed_months"),
        count(demand_size).alias("demand_months"),
        try_divide(count(spec.target), count(demand_size)).alias("demand_interval"),
        try_divide(var_samp(demand_size), avg(demand_size) * avg(demand_size)).alias(
            "squared_variation"
        ),
    )
    is_intermittent = col("demand_interval") > INTERVAL_CUTOFF
    has_high_cv = F.round("squared_variation", 9) > VARIATION_CUTOFF
    low_cv_class = when(is_intermittent, "intermittent").otherwise("smooth")
    high_cv_class = when(is_intermittent, "lumpy").otherwise("erratic")
    return stats.withColumn(
        "demand_class",
        when(has_high_cv, high_cv_class).when(~has_high_cv, low_cv_class),
    )


def with_prediction_intervals(
    forecast: DataFrame,
    calibration: DataFrame,
    level: float,
    horizon: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Add the interval bounds ``lower_sales`` and ``upper_sales``, with target coverage ``level``.

    Uses split conformal prediction. ``calibration`` is a backtest of the same model on earlier
    months. Its errors, scaled by the forecast, give one pair of quantiles per horizon.
    """
    if not 0 < level < 1:
        raise ValueError("level must lie between 0 and 1")
    predicted = col("predicted_sales")
    step = col("horizon")
    scale = F.abs(predicted) + 1
    scaled_error = (col("actual_sales") - predicted) / scale
    errors_by_horizon = {
        str(h): when(step == h, scaled_error) for h in range(1, horizon + 1)
    }
    quantiles = exact_quantiles(
        calibration, errors_by_horizon, [(1 - level) / 2, (1 + level) / 2]
    )
    by_bound = zip(("lower_sales", "upper_sales"), zip(*quantiles.values()))
    offsets = {
        name: lit(list(values)).cast("array<double>")[step - 1]
        for name, values in by_bound
    }
    return forecast.withColumns(
        {
            name: not_negative(predicted + scale * offset)
            for name, offset in offsets.items()
        }
    )


def estimate_demand_and_rmse(
    series: DataFrame, spec: SeriesSpec = PRODUCT_SALES
) -> DataFrame:
    """Return each series' latest moving-average ``demand`` and its one-month-ahead ``rmse``."""
    date = col(spec.date)
    sales = col(spec.target)
    predicted = col("predicted")
    is_consecutive = lag(date).over(spec.in_order) == add_months(date, -1)
    return (
        series.withColumn("recent", avg(sales).over(spec.last_rows(DEMAND_MONTHS)))
        .withColumn(
            "predicted", when(is_consecutive, lag("recent").over(spec.in_order))
        )
        .groupBy(*spec.keys)
        .agg(
            not_negative(whole_units(max_by("recent", date))).alias("demand"),
            count(sales - predicted).alias("errors"),
            accuracy.rmse(sales, predicted).alias("rmse"),
        )
    )


def review_safety_stock(
    products: DataFrame, service_level: float, min_errors: int = MIN_ERRORS
) -> DataFrame:
    """Compare each product's safety stock with the level required by its forecast errors.

    ``products`` holds the output of ``estimate_demand_and_rmse`` and the product parameters. The
    required buffer avoids a stockout over the lead time plus one month with probability
    ``service_level``, assuming independent, normal errors. A buffer that cannot be computed is
    null. The ``verdict`` is then unknown, and ``reason`` names the first failed check.
    """
    lead_time = col("lead_time_months")
    safety_months = col("safety_stock_months")
    has_history = col("errors") >= min_errors
    error_stddev = when(
        has_history & (lead_time >= 0), col("rmse") * sqrt(lead_time + 1)
    )
    buffers = {
        "current_buffer": when(
            safety_months >= 0, whole_units(col("demand") * safety_months)
        ),
        "needed_buffer": not_negative(
            whole_units(NormalDist().inv_cdf(service_level) * error_stddev)
        ),
    }
    current, required = map(col, buffers)
    reason = (
        when(
            ~coalesce((lead_time >= 0) & (safety_months >= 0), lit(False)),
            "no_sound_parameters",
        )
        .when(col("demand").isNull(), "no_recent_sales")
        .when(~has_history | col("rmse").isNull(), "short_history")
    )
    recommendation = (
        when(reason.isNotNull(), "unknown")
        .when(current < required * (1 - BUFFER_TOLERANCE), "raise")
        .when(current > required * (1 + BUFFER_TOLERANCE), "lower")
        .otherwise("keep")
    )
    cost_change = (required - current) * col(STORAGE_COST)
    return products.withColumns(buffers).withColumns(
        {
            "monthly_cost_change": cost_change,
            "verdict": recommendation,
            "reason": reason,
        }
    )
