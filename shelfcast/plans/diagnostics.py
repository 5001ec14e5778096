"""Jobs that diagnose forecast and plan errors, and size prediction intervals and safety stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from shelfcast.operators import comparison, uncertainty
from shelfcast.operators.backtesting import HOLDOUT, Run, Split, validation_run
from shelfcast.operators.baselines import MovingAverage
from shelfcast.plans.analysis import read_plan_attainment
from shelfcast.plans.forecasting import backtest_ledger
from shelfcast.session import cached
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.tables import read_parameters, read_series, read_table

__all__ = [
    "demand_variability_classes",
    "forecast_intervals",
    "safety_stock_review",
    "forecast_revision_value",
    "revenue_variance_bridge",
]


def demand_variability_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's demand as suited to smoothing or an intermittent-demand method."""
    return uncertainty.classify_demand_variability(read_series(spark, data_dir))


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    level: float = 0.8,
    split: Split = HOLDOUT,
) -> DataFrame:
    """Add prediction intervals to moving-average forecasts, calibrated on prior-year errors.

    Writes the ``intervals``, and their ``coverage`` of the actual sales by horizon.
    """
    output = OutputFolder.for_job(spark, "forecast_intervals", output_dir)
    run = Run("Moving Average", MovingAverage(), split)
    is_test = col("model") == run.model
    with cached(
        backtest_ledger(spark, data_dir, [run, validation_run(run)])
    ) as results:
        forecasts = uncertainty.with_prediction_intervals(
            results.filter(is_test), results.filter(~is_test), level
        )
        intervals = output.write_parquet("intervals", forecasts.drop("model"))
    is_covered = col("actual_sales").between(col("lower_sales"), col("upper_sales"))
    coverage = intervals.groupBy("horizon").agg(
        avg(is_covered.cast("int")).alias("coverage")
    )
    output.write_csv("coverage", coverage)
    return intervals


def safety_stock_review(
    spark: SparkSession,
    data_dir: str,
    *,
    service_level: float = 0.95,
    min_errors: int = uncertainty.MIN_ERRORS,
) -> DataFrame:
    """Recommend raising, lowering or keeping each product's safety stock based on forecast error.

    Returns one row per ledger product. When ``verdict`` is unknown, ``reason`` gives the cause.
    """
    demand_stats = uncertainty.estimate_demand_and_rmse(read_series(spark, data_dir))
    products = demand_stats.join(read_parameters(spark, data_dir), "productid", "left")
    return uncertainty.review_safety_stock(products, service_level, min_errors).select(
        "productid",
        "demand",
        "rmse",
        "current_buffer",
        "needed_buffer",
        "monthly_cost_change",
        "verdict",
        "reason",
    )


def forecast_revision_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each planner's revisions reduce manual forecast error."""
    forecasts = read_table(spark, data_dir, "manual_forecasts")
    return comparison.revision_effects(forecasts, read_series(spark, data_dir))


def revenue_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's plan-to-actual revenue variance into volume and price effects."""
    return comparison.variance_bridge(read_plan_attainment(spark, data_dir))
