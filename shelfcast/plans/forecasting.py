"""Jobs that generate baseline forecasts and evaluate their accuracy."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count, try_divide

from shelfcast.functions import accuracy
from shelfcast.functions.dates import MONTHS_PER_YEAR
from shelfcast.operators import backtesting, scoring
from shelfcast.operators.backtesting import HOLDOUT, Run, Split, backtest
from shelfcast.operators.baselines import (
    MovingAverage,
    Naive,
    SeasonalNaive,
    named_baselines,
)
from shelfcast.operators.deliveries import (
    HOSPITAL_SALES,
    filter_by_month_range,
    hospital_series,
)
from shelfcast.operators.forecasters import drift_forecast
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec
from shelfcast.session import run_concurrently
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.tables import read_series, read_table
from shelfcast.storage import materialize

__all__ = [
    "forecast_naive",
    "forecast_seasonal",
    "forecast_moving_average",
    "baseline_backtests",
    "backtest_predictions",
    "mape_by_horizon",
    "mape_by_product",
    "weighted_accuracy",
    "approx_error_quantiles",
    "prior_year_validation",
    "best_model_per_product",
    "rolling_origin_backtest",
    "custom_forecaster_backtest",
    "hospital_series_backtest",
]

BACKTEST_TABLES = ("predictions", "mape_by_product", "mape_by_horizon", "summary")
DAMPED_DRIFT = Run("Damped Drift", drift_forecast, options={"weight": 0.5})

_MAPE_COLUMNS = ("matched_rows", "mape", "usable_mape")


class PublishedBacktest(NamedTuple):
    """DataFrames that read a backtest's matched predictions and summary from storage."""

    matches: DataFrame
    summary: DataFrame


def publish_backtest(
    matches: DataFrame,
    output: OutputFolder,
    spec: SeriesSpec = PRODUCT_SALES,
    smallest_actual: float = accuracy.MIN_ACTUAL,
) -> PublishedBacktest:
    """Write the ``BACKTEST_TABLES`` as CSV, partitioning all but the summary by model.

    ``matches`` is materialized first, so an expensive or nondeterministic forecaster runs only
    once. The summary is aggregated from the per-series totals.
    """
    matches = materialize(matches)
    error_totals_by = partial(
        scoring.error_totals, matches, smallest_actual=smallest_actual
    )

    def write_mape_table(name: str, totals: DataFrame, *group_cols: str) -> None:
        output.write_csv(name, scoring.mape_of_totals(totals, *group_cols), ["model"])

    def write_summary_tables() -> DataFrame:
        series_totals = error_totals_by(*spec.keys).persist()
        try:
            write_mape_table("mape_by_product", series_totals, *spec.keys)
            return output.export_csv("summary", scoring.model_summary(series_totals))
        finally:
            series_totals.unpersist()

    summary, *_ = run_concurrently(
        matches.sparkSession,
        write_summary_tables,
        lambda: output.write_csv("predictions", matches, ["model"]),
        lambda: write_mape_table(
            "mape_by_horizon", error_totals_by("horizon"), "horizon"
        ),
    )
    return PublishedBacktest(matches, summary)


def backtest_ledger(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run],
    horizon: int = MONTHS_PER_YEAR,
    spec: SeriesSpec = PRODUCT_SALES,
) -> DataFrame:
    """Backtest ``runs`` on the ledger, reading only the date range that their splits cover."""
    start_dates, end_dates = zip(*(run.split.span for run in runs))
    series = read_series(spark, data_dir, (min(start_dates), max(end_dates)), spec)
    return backtest(series, runs, horizon, spec)


def forecast_naive(
    spark: SparkSession, data_dir: str, *, horizon: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Forecast each product's future months by repeating its last known sales."""
    return Naive()(read_series(spark, data_dir), horizon=horizon)


def forecast_seasonal(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = MONTHS_PER_YEAR,
    period: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Forecast each product's future months from its sales one seasonal ``period`` earlier."""
    return SeasonalNaive(period)(read_series(spark, data_dir), horizon=horizon)


def forecast_moving_average(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = MONTHS_PER_YEAR,
    window: int = 3,
) -> DataFrame:
    """Forecast each product's future months as the mean of its last ``window`` months."""
    return MovingAverage(window)(read_series(spark, data_dir), horizon=horizon)


def baseline_backtests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: Split = HOLDOUT,
    spec: SeriesSpec = PRODUCT_SALES,
    horizon: int = MONTHS_PER_YEAR,
    period: int = MONTHS_PER_YEAR,
    window: int = 3,
    smallest_actual: float = accuracy.MIN_ACTUAL,
) -> DataFrame:
    """Evaluate the three baselines on the test year, and the naive model on the prior year too.

    ``split`` defines the date bounds and ``spec`` the key and target columns. ``period`` is the
    seasonal period and ``window`` the moving average window size. ``smallest_actual`` is the lower
    bound on the MAPE denominator. Writes each model's ``predictions``, ``mape_by_product`` and
    ``mape_by_horizon``, and the ``summary``.
    """
    output = OutputFolder.for_job(spark, "baseline_backtests", output_dir)
    runs = backtesting.standard_runs(split, named_baselines(period, window))
    matches = backtest_ledger(spark, data_dir, runs, horizon, spec)
    return publish_backtest(matches, output, spec, smallest_actual).summary.drop(
        "products"
    )


def backtest_predictions(
    spark: SparkSession, data_dir: str, *, split: Split = HOLDOUT
) -> DataFrame:
    """Return the baseline predictions joined to the actual sales they are evaluated against."""
    return backtest_ledger(spark, data_dir, backtesting.standard_runs(split))


def mape_by_horizon(
    spark: SparkSession, data_dir: str, *, split: Split = HOLDOUT
) -> DataFrame:
    """Compute each baseline's MAPE by forecast horizon, from one to twelve months ahead."""
    matches = backtest_predictions(spark, data_dir, split=split)
    return scoring.mape_table(matches, "horizon").select(
        "model", "horizon", *_MAPE_COLUMNS
    )


def mape_by_product(
    spark: SparkSession, data_dir: str, *, split: Split = HOLDOUT
) -> DataFrame:
    """Compute each baseline's MAPE by product."""
    matches = backtest_predictions(spark, data_dir, split=split)
    return scoring.mape_table(matches, "productid").select(
        "model", "productid", *_MAPE_COLUMNS
    )


def weighted_accuracy(
    spark: SparkSession, data_dir: str, *, split: Split = HOLDOUT
) -> DataFrame:
    """Compute each baseline's MAE, RMSE, WAPE and bias, which are robust to zero actuals."""
    return scoring.error_table(backtest_predictions(spark, data_dir, split=split))


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, *, split: Split = HOLDOUT
) -> DataFrame:
    """Estimate each baseline's percentage error quantiles to show typical and tail errors."""
    matches = backtest_predictions(spark, data_dir, split=split)
    return scoring.error_percentiles(matches, "horizon")


def prior_year_validation(
    spark: SparkSession, data_dir: str, *, split: Split = HOLDOUT
) -> DataFrame:
    """Compare each product's naive forecast MAPE between the test year and the prior year."""
    test_run = Run("Naive", Naive(), split)
    runs = [backtesting.validation_run(test_run), test_run]
    mape_exprs = {
        f"mape_{run.split.test_start.year}": scoring.mape_of(run.model) for run in runs
    }
    return (
        backtest_ledger(spark, data_dir, runs)
        .groupBy("productid")
        .agg(*(mape.alias(name) for name, mape in mape_exprs.items()))
        .withColumn("mape_ratio", try_divide(*reversed(mape_exprs)))
    )


def best_model_per_product(
    spark: SparkSession, data_dir: str, *, split: Split = HOLDOUT
) -> DataFrame:
    """Select each product's best baseline on the prior year and evaluate it on the test year."""
    series = read_series(spark, data_dir, split.span)
    return backtesting.select_model_per_series(series, backtesting.baseline_runs(split))


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    first_origin: datetime.date | str = "2023-12-01",
    horizon: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Evaluate the baselines by horizon from every monthly origin, instead of one fixed split."""
    series = read_series(spark, data_dir)
    return backtesting.rolling_origin_errors(series, first_origin, horizon=horizon)


def custom_forecaster_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run: Run = DAMPED_DRIFT,
    horizon: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Backtest a custom forecaster (damped drift by default) and return its predictions.

    ``run`` specifies the forecaster, its options and the split. Writes the same tables as
    ``baseline_backtests``.
    """
    output = OutputFolder.for_job(spark, "custom_forecaster_backtest", output_dir)
    matches = backtest_ledger(spark, data_dir, [run], horizon)
    return publish_backtest(matches, output).matches.drop("model")


def hospital_series_backtest(
    spark: SparkSession, data_dir: str, *, split: Split = HOLDOUT
) -> DataFrame:
    """Backtest the moving average on the sparse series of each product-hospital pair."""
    series = hospital_series(
        filter_by_month_range(read_table(spark, data_dir, "deliveries"), *split.span)
    )
    matches = backtest(
        series, [Run("Moving Average", MovingAverage(), split)], spec=HOSPITAL_SALES
    )
    origin = add_months("date", -col("horizon")).alias("origin")
    return matches.groupBy(*HOSPITAL_SALES.keys, origin, "predicted_sales").agg(
        count("*").alias("matched_rows"),
        accuracy.mape(col("actual_sales"), col("predicted_sales")).alias("mape"),
    )
