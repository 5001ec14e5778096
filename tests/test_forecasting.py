"""Tests for the baseline forecasters and the backtest harness."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql.functions import col, unix_date, when

from shelfcast.columns import SchemaError
from shelfcast.operators import backtesting
from shelfcast.operators.backtesting import HOLDOUT, Run, Split, backtest
from shelfcast.operators.baselines import MovingAverage, Naive, SeasonalNaive
from shelfcast.operators.forecasters import future_calendar
from shelfcast.sources.tables import read_series
from tests.support import assert_same_rows, month, make_series, collect_column


def test_naive_repeats_last_non_null_value_after_last_row(spark):
    forecast = Naive()(make_series(spark, a=[5, 7, None]), horizon=2).orderBy("horizon")
    assert forecast.collect() == [("a", month(3), 1, 7), ("a", month(4), 2, 7)]


def test_seasonal_naive_is_null_beyond_one_period(spark):
    forecast = SeasonalNaive()(make_series(spark, a=range(1, 13)), horizon=13)
    assert collect_column(forecast, "predicted_sales", "horizon") == [
        *range(1, 13),
        None,
    ]


def test_moving_average_window_includes_null_rows(spark):
    series = make_series(spark, a=[100, 10, None, 20])
    assert collect_column(MovingAverage()(series, horizon=2), "predicted_sales") == [
        15,
        15,
    ]
    assert_same_rows(MovingAverage()(series, window=1), Naive()(series))


def test_invalid_settings_are_rejected(spark):
    series = make_series(spark)
    run = Run("Naive", Naive())
    for invalid_call in (
        lambda: Naive()(series, horizon=0),
        lambda: SeasonalNaive(0),
        lambda: MovingAverage(0),
        lambda: backtest(series, []),
        lambda: backtest(series, [run, run]),
    ):
        with pytest.raises(ValueError):
            invalid_call()


@pytest.mark.parametrize(
    "split",
    [
        HOLDOUT,
        pytest.param(
            Split("2024-05-01", "2024-06-30", "2024-09-01", "2025-12-31"), id="gap"
        ),
        pytest.param(
            Split("2023-03-01", "2024-10-31", "2024-06-01", "2025-03-31"), id="overlap"
        ),
    ],
)
def test_single_pass_backtest_matches_forecast_and_join(spark, odd_dir, split):
    def wrap_forecaster(run):
        def forecaster(train, spec, horizon, **options):
            return run.forecaster(train, spec, horizon, **options)

        return Run(run.model, forecaster, run.split, run.options)

    series = read_series(spark, odd_dir)
    runs = [
        *backtesting.standard_runs(split),
        Run("Half", SeasonalNaive(), split, {"period": 6}),
    ]
    single_pass_df = backtest(series, runs, horizon=14)
    assert not single_pass_df.isEmpty()
    assert_same_rows(
        single_pass_df, backtest(series, [*map(wrap_forecaster, runs)], horizon=14)
    )


def test_holdout_data_does_not_leak_into_predictions(spark, odd_dir):
    series = read_series(spark, odd_dir)
    runs = backtesting.baseline_runs()
    perturbed_sales = when(HOLDOUT.in_test(), 1e6).otherwise(col("sales_units"))
    assert_same_rows(
        backtest(series.withColumn("sales_units", perturbed_sales), runs).drop(
            "actual_sales"
        ),
        backtest(series, runs).drop("actual_sales"),
    )


def test_pandas_forecaster_receives_options_and_only_training_rows(spark):
    def forecast_peak(train, spec, horizon, margin):
        def compute_peak(pdf: pd.DataFrame) -> pd.DataFrame:
            return pdf.nlargest(1, "month").assign(
                sales_units=pdf.sales_units.max() + margin
            )

        indexed_df = train.withColumn("month", unix_date("date"))
        origins = indexed_df.groupBy(*spec.keys).applyInPandas(
            compute_peak, indexed_df.schema
        )
        return future_calendar(origins, spec, horizon).withColumnRenamed(
            spec.target, "predicted_sales"
        )

    series = make_series(spark, a=[*range(24), 999])
    predictions = backtest(
        series, [Run("Peak", forecast_peak, options={"margin": 0.5})]
    )
    assert predictions.collect() == [("Peak", "a", month(24), 1, 23.5, 999)]


def test_forecast_with_missing_columns_is_rejected(spark):
    with pytest.raises(SchemaError, match="horizon.*predicted_sales"):
        backtest(make_series(spark), [Run("Lazy", lambda train, spec, horizon: train)])


def test_validation_split_handles_leap_day():
    validation_split = Split(
        "2022-01-01", "2024-02-29", "2024-03-01", "2024-12-31"
    ).a_year_earlier()
    assert (validation_split.origin, validation_split.test_start) == (
        month(1),
        month(2),
    )
