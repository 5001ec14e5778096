"""Jobs that analyze demand and compare the financial plan and manual forecasts with actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import comparison, exploration
from shelfcast.operators.backtesting import HOLDOUT, Run, Split, backtest
from shelfcast.operators.baselines import MovingAverage
from shelfcast.operators.metrics import with_forecast_errors
from shelfcast.operators.validation import get_plan_years
from shelfcast.sources.tables import (
    read_panel,
    read_product_table,
    read_series,
    read_table,
    make_year_range,
)

__all__ = [
    "seasonality_index",
    "demand_and_stock_trends",
    "abc_xyz_classes",
    "portfolio_rollup",
    "manual_forecast_errors",
    "manual_vs_baseline",
    "plan_vs_actual",
    "plan_vs_forecast_accuracy",
]

REVIEW_YEAR = HOLDOUT.test_start.year


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean sales per calendar month relative to its overall mean."""
    return exploration.seasonal_indexes(read_series(spark, data_dir))


def demand_and_stock_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and stock trends per product, and flag rising stock with falling demand."""
    return exploration.trends(read_series(spark, data_dir))


def abc_xyz_classes(
    spark: SparkSession, data_dir: str, *, year: int = REVIEW_YEAR
) -> DataFrame:
    """Classify products by revenue share (ABC) and demand variability (XYZ) for one year."""
    return exploration.abc_xyz(
        read_series(spark, data_dir, make_year_range(year, year))
    )


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate portfolio sales, revenue, carrying cost and stockouts at four time grains."""
    return exploration.period_totals(read_panel(spark, data_dir))


def manual_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage error, absolute error and error category of each manual forecast."""
    forecasts = read_table(spark, data_dir, "manual_forecasts")
    with_actuals = comparison.with_actual_values(
        forecasts, read_series(spark, data_dir)
    )
    return with_forecast_errors(
        with_actuals.select(
            "forecast_id", "productid", "date", "forecast_value", "actual_value"
        )
    )


def manual_vs_baseline(
    spark: SparkSession, data_dir: str, *, split: Split = HOLDOUT
) -> DataFrame:
    """Compare each planner's forecasts, as of the start of the month, with a moving average."""
    series = read_series(spark, data_dir, split.span)
    baseline = backtest(series, [Run("Moving Average", MovingAverage(), split)])
    forecasts = comparison.get_effective_forecasts(
        read_table(spark, data_dir, "manual_forecasts")
    )
    return comparison.compare_planners_to_model(forecasts, baseline)


def read_plan_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute financial plan attainment, reading the ledger only for the plan's year range."""
    plan = read_product_table(spark, data_dir, "financial_plan")
    years = get_plan_years(plan)
    series = read_series(spark, data_dir, make_year_range(min(years), max(years)))
    return comparison.plan_attainment(series, plan)


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly sales and revenue with the financial plan."""
    return read_plan_attainment(spark, data_dir).drop("months_priced")


def plan_vs_forecast_accuracy(
    spark: SparkSession, data_dir: str, *, year: int = REVIEW_YEAR
) -> DataFrame:
    """Compare how accurately the baselines and the plan predict each product's yearly volume."""
    series = read_series(spark, data_dir, make_year_range(year - 1, year))
    plan = read_product_table(spark, data_dir, "financial_plan")
    return comparison.yearly_volume_accuracy(series, plan, year)
