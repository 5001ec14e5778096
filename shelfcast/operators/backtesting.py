"""Backtesting: forecast from historical origins and compare the forecasts with actuals."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stack,
    struct,
    when,
)

from shelfcast.columns import column, nan_to_null, require_columns
from shelfcast.functions import accuracy
from shelfcast.functions.dates import MONTHS_PER_YEAR
from shelfcast.functions.numbers import any_of
from shelfcast.operators.baselines import (
    BASELINES,
    Baseline,
    Cutoff,
    predict_from_cutoffs,
    predict_from_every_origin,
)
from shelfcast.operators.forecasters import Forecaster
from shelfcast.operators.keyed import union_by_name
from shelfcast.operators.scoring import first_of_the_best, mape_of
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec, validate_horizon


@dataclass(frozen=True)
class Split:
    """Inclusive train and test date ranges. ISO strings are parsed as dates."""

    train_start: datetime.date | str = "2023-01-01"
    train_end: datetime.date | str = "2024-12-31"
    test_start: datetime.date | str = "2025-01-01"
    test_end: datetime.date | str = "2025-12-31"

    def __post_init__(self) -> None:
        for name, bound in vars(self).items():
            object.__setattr__(self, name, datetime.date.fromisoformat(str(bound)[:10]))

    @property
    def span(self) -> tuple[datetime.date, datetime.date]:
        """The earliest and latest dates covered by the split."""
        return min(self.train_start, self.test_start), max(
            self.train_end, self.test_end
        )

    @property
    def origin(self) -> datetime.date:
        """The forecast origin, i.e. the last training month."""
        return self.train_end.replace(day=1)

    def a_year_earlier(self) -> Split:
        """Return a split with every bound except ``train_start`` shifted back one year."""
        bounds = (self.train_end, self.test_start, self.test_end)
        # Cap the day at 28 to handle leap days. This is safe because series only hold month starts.
        return Split(
            self.train_start,
            *(day.replace(day.year - 1, day=min(day.day, 28)) for day in bounds),
        )

    def in_training(self, spec: SeriesSpec = PRODUCT_SALES) -> Column:
        """Return a predicate matching rows in the training period."""
        return col(spec.date).between(self.train_start, self.train_end)

    def in_test(self, spec: SeriesSpec = PRODUCT_SALES) -> Column:
        """Return a predicate matching rows in the test period."""
        return col(spec.date).between(self.test_start, self.test_end)


HOLDOUT = Split()


@dataclass(frozen=True)
class Run:
    """A backtest of one forecaster on one split. ``options`` are passed to the forecaster."""

    model: str
    forecaster: Forecaster
    split: Split = HOLDOUT
    options: Mapping[str, Any] = field(default_factory=dict)


def baseline_runs(
    split: Split = HOLDOUT, baselines: Mapping[str, Baseline] = BASELINES
) -> list[Run]:
    """Return one run per baseline."""
    return [Run(model, baseline, split) for model, baseline in baselines.items()]


def validation_run(run: Run) -> Run:
    """Return the run shifted back one year, to check that its accuracy is stable."""
    split = run.split.a_year_earlier()
    model = f"{run.model} ({split.test_start.year} Validation)"
    return Run(model, run.forecaster, split, run.options)


def standard_runs(
    split: Split = HOLDOUT, baselines: Mapping[str, Baseline] = BASELINES
) -> list[Run]:
    """Return the baseline runs plus a prior-year validation of the first (Naive by default)."""
    runs = baseline_runs(split, baselines)
    return [*runs, validation_run(runs[0])]


def backtest(
    series: DataFrame,
    runs: Sequence[Run],
    horizon: int = MONTHS_PER_YEAR,
    spec: SeriesSpec = PRODUCT_SALES,
) -> DataFrame:
    """Return each run's forecasts that match a test row, with that row's ``actual_sales``.

    Each series is forecast from its own last training row. Matched rows are kept even if the
    prediction or actual is null. All baselines are computed in a single pass; other forecasters
    are called on the training rows and their output is joined to the test rows.
    """
    validate_horizon(horizon)
    if not runs or len({run.model for run in runs}) < len(runs):
        raise ValueError("give at least one run, and each a model name of its own")
    baselines = [run for run in runs if isinstance(run.forecaster, Baseline)]
    results = [
        _backtest_forecaster(series, run, horizon, spec)
        for run in runs
        if run not in baselines
    ]
    if baselines:
        results.append(_backtest_baselines(series, baselines, horizon, spec))
    columns = ["model", *spec.row_key, "horizon", "predicted_sales", "actual_sales"]
    return union_by_name(result.select(*columns) for result in results)


def _actual(spec: SeriesSpec) -> Column:
    return col(spec.target).cast("double").alias("actual_sales")


def _backtest_forecaster(
    series: DataFrame, run: Run, horizon: int, spec: SeriesSpec
) -> DataFrame:
    train = series.filter(run.split.in_training(spec))
    forecast = run.forecaster(train, spec, horizon, **run.options)
    columns = [*spec.row_key, "horizon", "predicted_sales"]
    require_columns(forecast, columns, f"the forecast of {run.model}")
    actuals = series.filter(run.split.in_test(spec)).select(
        *spec.row_key, _actual(spec)
    )
    matched = nan_to_null(forecast.select(*columns)).join(actuals, spec.row_key)
    return matched.withColumn("model", lit(run.model))


def _backtest_baselines(
    series: DataFrame, runs: Sequence[Run], horizon: int, spec: SeriesSpec
) -> DataFrame:
    """Predict all runs in wide format, with a horizon column per split, then unpivot by run."""
    runs_by_column = {f"prediction_{i}": run for i, run in enumerate(runs)}
    horizon_columns = {run.split: f"horizon_{i}" for i, run in enumerate(runs)}

    def build_cutoff(split: Split) -> Cutoff:
        baselines = {
            name: run.forecaster.configured(**run.options)
            for name, run in runs_by_column.items()
            if run.split == split
        }
        return Cutoff(split.in_training(spec), baselines)

    stack_args = []
    for name, run in runs_by_column.items():
        months_ahead = when(run.split.in_test(spec), col(horizon_columns[run.split]))
        stack_args += [lit(run.model), months_ahead, col(name)]
    stacked = stack(lit(len(runs)), *stack_args).alias(
        "model", "horizon", "predicted_sales"
    )

    cutoffs = {name: build_cutoff(split) for split, name in horizon_columns.items()}
    return (
        predict_from_cutoffs(series, cutoffs, spec)
        .filter(any_of(split.in_test(spec) for split in horizon_columns))
        .select(*spec.row_key, stacked, _actual(spec))
        .filter(col("horizon").between(1, horizon))
    )


def rolling_origin_errors(
    series: DataFrame,
    first_origin: datetime.date | str,
    baselines: Mapping[str, Baseline] = BASELINES,
    horizon: int = MONTHS_PER_YEAR,
    spec: SeriesSpec = PRODUCT_SALES,
) -> DataFrame:
    """Return MAE and MAPE per model and horizon, over all origins on or after ``first_origin``.

    Only non-null forecasts with non-null, non-zero actuals are scored. Models stay in wide format
    until the errors are aggregated.
    """
    is_origin = col(spec.date) >= lit(first_origin).cast("date")
    actual = col(spec.target)
    model_metrics = [
        struct(
            lit(model).alias("model"),
            "horizon",
            count(column(model)).alias("scored_rows"),
            accuracy.mae(actual, column(model)).alias("mae"),
            avg(accuracy.percentage_error(actual, column(model))).alias("mape"),
        )
        for model in baselines
    ]
    return (
        predict_from_every_origin(series, baselines, is_origin, horizon, spec)
        .filter(actual != 0)
        .groupBy("horizon")
        .agg(array(*model_metrics).alias("models"))
        .select(inline("models"))
        .filter(col("scored_rows") > 0)
    )


def select_model_per_series(
    series: DataFrame,
    runs: Sequence[Run],
    horizon: int = MONTHS_PER_YEAR,
    spec: SeriesSpec = PRODUCT_SALES,
) -> DataFrame:
    """Select each series' best model by prior-year validation MAPE, and report its test MAPE.

    Ties are broken by run order. Series without any validation MAPE are omitted.
    """
    validations = [validation_run(run) for run in runs]
    candidates = [
        struct(
            lit(run.model).alias("model"),
            mape_of(validation.model).alias("validation_mape"),
            mape_of(run.model).alias("test_mape"),
        )
        for run, validation in zip(runs, validations)
    ]
    results = backtest(series, [*runs, *validations], horizon, spec)
    scored = results.groupBy(*spec.keys).agg(array(*candidates).alias("candidates"))
    return scored.select(*spec.keys, first_of_the_best("candidates", "validation_mape"))
