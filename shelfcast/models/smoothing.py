"""Simple exponential smoothing for steady demand and Croston's method for intermittent demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    lag,
    lit,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from shelfcast.functions.dates import month_diff
from shelfcast.operators.scoring import first_of_the_best
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec, group_by_series

ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))
MIN_OBSERVATIONS = 3
CROSTON_WEIGHT = 0.1


def _smooth_values(values: Column, alpha: Column) -> Column:
    """Smooth ``values`` and return alpha, the final level and the one-step-ahead SSE."""

    def build_state(level: Column, sse: Column) -> Column:
        return struct(alpha.alias("alpha"), level.alias("level"), sse.alias("sse"))

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return build_state(state["level"] + alpha * error, state["sse"] + error * error)

    return aggregate(values, build_state(get(values, 0), lit(0.0)), update_state)


def simple_smoothing(
    series_df: DataFrame,
    alphas: Sequence[float] = ALPHAS,
    spec: SeriesSpec = PRODUCT_SALES,
) -> DataFrame:
    """Smooth each series with the alpha that minimizes its squared one-step-ahead error.

    Ties resolve to the first of ``alphas``. Missing values are skipped, and series with fewer than
    three observations are dropped. The recursion runs per series as a Spark array expression.
    """
    history_df = (
        group_by_series(series_df.dropna(subset=[spec.target]), spec)
        .agg(spec.by_date(col(spec.target).cast("double")).alias("values"))
        .withColumn("observations", size("values").cast("long"))
        .filter(col("observations") >= MIN_OBSERVATIONS)
    )
    alpha_grid = lit([float(alpha) for alpha in alphas])
    fits = transform(alpha_grid, lambda alpha: _smooth_values(col("values"), alpha))
    best_fit_df = history_df.withColumn("fits", fits).select(
        "*", first_of_the_best("fits", "sse")
    )
    return best_fit_df.select(
        *spec.keys,
        "observations",
        "alpha",
        sqrt(col("sse") / (col("observations") - 1)).alias("rmse"),
        col("level").alias("predicted_sales"),
    )


def croston(
    series_df: DataFrame,
    weight: float = CROSTON_WEIGHT,
    spec: SeriesSpec = PRODUCT_SALES,
) -> DataFrame:
    """Estimate the monthly demand rate of intermittent series using Croston's method.

    Demand size and inter-demand interval are smoothed separately over months with positive sales.
    Series with fewer than two such months are dropped. Exponential smoothing is a weighted sum
    with geometrically decaying weights, so it is computed as a regular aggregation.
    """
    if not 0 < weight <= 1:
        raise ValueError("weight must be above 0 and at most 1")
    series_window = spec.in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    demand_df = series_df.filter(col(spec.target) > 0).withColumns(
        {
            "number": row_number().over(spec.in_order),
            "total": count("*").over(series_window),
            "gap": month_diff(col(spec.date), lag(spec.date).over(spec.in_order)),
        }
    )

    def smooth_column(name: str, start_row: int) -> Column:
        factor = when(col("number") == start_row, 1.0).otherwise(weight)
        return F.sum(
            col(name) * factor * F.pow(1.0 - weight, col("total") - col("number"))
        )

    return (
        demand_df.filter(col("total") >= 2)
        .groupBy(*spec.keys)
        .agg(
            count("*").alias("demand_months"),
            smooth_column(spec.target, start_row=1).alias("demand_size"),
            smooth_column("gap", start_row=2).alias("demand_interval"),
        )
        .withColumn("predicted_sales", col("demand_size") / col("demand_interval"))
    )
