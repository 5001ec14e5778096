"""Baseline forecasters: naive, seasonal naive and moving average.

Each is defined once, as a window expression shared by plain forecasts, fixed splits and rolling
origins. Any number of baselines therefore needs only one shuffle of the series and no join.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    explode,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    posexplode_outer,
    sequence,
    when,
)

from shelfcast.columns import column
from shelfcast.functions.dates import MONTHS_PER_YEAR, month_index
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec, validate_horizon

_MONTH = "_month"


class Baseline(ABC):
    """A forecaster defined by a window expression, callable like any other forecaster."""

    @abstractmethod
    def signal(self, sales: Column, month_window: WindowSpec) -> Column:
        """Return the model's input signal, computed from the current and preceding rows.

        ``month_window`` orders each series by month index, so range frames are in calendar months.
        """

    def predict(
        self, origin_signal: Column, target_signal: Column, horizon: Column
    ) -> Column:
        """Return the prediction, given the signals at the origin and at the target month."""
        return origin_signal

    def configured(self, **options: Any) -> Baseline:
        """Return a copy with ``options`` applied, or this instance if there are none."""
        return replace(self, **options) if options else self

    def __call__(
        self,
        train: DataFrame,
        spec: SeriesSpec = PRODUCT_SALES,
        horizon: int = MONTHS_PER_YEAR,
        **options: Any,
    ) -> DataFrame:
        """Forecast the ``horizon`` months after each series' own last row."""
        baselines = {"predicted_sales": self.configured(**options)}
        return forecast_side_by_side(train, baselines, horizon, spec)


@dataclass(frozen=True)
class Naive(Baseline):
    """Predicts the last non-null sales value."""

    def signal(self, sales: Column, month_window: WindowSpec) -> Column:
        expanding_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
        return last(sales, ignorenulls=True).over(expanding_window)


@dataclass(frozen=True)
class SeasonalNaive(Baseline):
    """Predicts the sales from exactly ``period`` months earlier, or null if they are missing."""

    period: int = MONTHS_PER_YEAR

    def __post_init__(self) -> None:
        if self.period < 1:
            raise ValueError("period must be at least 1")

    def signal(self, sales: Column, month_window: WindowSpec) -> Column:
        return first(sales).over(month_window.rangeBetween(-self.period, -self.period))

    def predict(
        self, origin_signal: Column, target_signal: Column, horizon: Column
    ) -> Column:
        return when(horizon <= self.period, target_signal)


@dataclass(frozen=True)
class MovingAverage(Baseline):
    """Predicts the mean of the last ``window`` rows, skipping nulls without widening the frame."""

    window: int = 3

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("window must be at least 1")

    def signal(self, sales: Column, month_window: WindowSpec) -> Column:
        return avg(sales).over(month_window.rowsBetween(1 - self.window, 0))


def named_baselines(
    period: int = MONTHS_PER_YEAR, window: int = 3
) -> Mapping[str, Baseline]:
    """Return the three baselines by name, using the given seasonal period and averaging window."""
    return {
        "Naive": Naive(),
        "Seasonal Naive": SeasonalNaive(period),
        "Moving Average": MovingAverage(window),
    }


BASELINES = named_baselines()


def _prepare_series_window(
    series: DataFrame, spec: SeriesSpec, *extra_columns: str
) -> tuple[DataFrame, Column, WindowSpec]:
    """Return the month-indexed series, its target column and a month-ordered series window."""
    month = month_index(col(spec.date)).alias(_MONTH)
    df = series.select(
        *spec.row_key, month, col(spec.target).cast("double"), *extra_columns
    )
    return df, col(spec.target), Window.partitionBy(*spec.keys).orderBy(_MONTH)


def forecast_side_by_side(
    train: DataFrame,
    baselines: Mapping[str, Baseline],
    horizon: int = MONTHS_PER_YEAR,
    spec: SeriesSpec = PRODUCT_SALES,
    carry: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Return one row per series and future month, with one column per baseline.

    Columns in ``carry`` are copied from the series' last row. ``position`` names an optional month
    index column. Each series is already sorted by it, so windows ordered by it need no extra sort.
    """
    validate_horizon(horizon)
    df, sales, month_window = _prepare_series_window(train, spec, *carry)
    step = col("horizon")
    months_ahead = when(lead(_MONTH).over(month_window).isNull(), horizon).otherwise(0)
    signals = {
        name: baseline.signal(sales, month_window)
        for name, baseline in baselines.items()
    }
    # Explode the last row into one row per future month to carry its signals forward.
    extended = (
        df.withColumns({**signals, "horizon": months_ahead})
        .withColumn("horizon", explode(sequence(lit(0), step)))
        .withColumn(_MONTH, col(_MONTH) + step)
    )
    known_sales = when(step == 0, sales)
    predictions = (
        baseline.predict(
            column(name), baseline.signal(known_sales, month_window), step
        ).alias(name)
        for name, baseline in baselines.items()
    )
    future = extended.select(*spec.row_key, step, *predictions, *carry, _MONTH).filter(
        step > 0
    )
    future = (
        future.withColumnRenamed(_MONTH, position) if position else future.drop(_MONTH)
    )
    return future.withColumn(spec.date, add_months(spec.date, step))


class Cutoff(NamedTuple):
    """Baselines, keyed by output column, that train only on rows matching ``known``."""

    known: Column
    baselines: Mapping[str, Baseline]


def predict_from_cutoffs(
    series: DataFrame, cutoffs: Mapping[str, Cutoff], spec: SeriesSpec = PRODUCT_SALES
) -> DataFrame:
    """For each cutoff, predict every row from the latest training row at or before it.

    Each key of ``cutoffs`` names a column of months since that origin, null if there is no origin.
    """
    df, sales, month_window = _prepare_series_window(series, spec)
    month = col(_MONTH)
    expanding_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    signals, at_origin, predictions = {}, {}, {}
    for horizon, (is_train, baselines) in cutoffs.items():
        at_origin[horizon] = month - F.max(when(is_train, month)).over(expanding_window)
        for name, baseline in baselines.items():
            signals[name] = baseline.signal(when(is_train, sales), month_window)
            at_origin[f"_{name}"] = max_by(column(name), when(is_train, month)).over(
                expanding_window
            )
            predictions[name] = baseline.predict(
                column(f"_{name}"), column(name), column(horizon)
            )
    predicted = df.withColumns(signals).withColumns(at_origin).withColumns(predictions)
    return predicted.select(
        *spec.row_key, sales, *map(column, [*cutoffs, *predictions])
    )


def predict_from_every_origin(
    series: DataFrame,
    baselines: Mapping[str, Baseline],
    is_origin: Column,
    horizon: int = MONTHS_PER_YEAR,
    spec: SeriesSpec = PRODUCT_SALES,
) -> DataFrame:
    """Return one row per series row and origin within ``horizon``, with one column per baseline.

    Only the preceding ``horizon`` rows are candidate origins, so cost is linear in series length.
    """
    validate_horizon(horizon)
    df, sales, month_window = _prepare_series_window(series, spec)

    def build_lag_array(name: str) -> Column:
        return array(
            *(lag(column(name), n).over(month_window) for n in range(1, horizon + 1))
        )

    signals = {
        name: baseline.signal(sales, month_window)
        for name, baseline in baselines.items()
    }
    step = col("horizon")
    predictions = (
        baseline.predict(column(f"_{name}")[col("_back")], column(name), step).alias(
            name
        )
        for name, baseline in baselines.items()
    )
    return (
        df.withColumns({**signals, "origin": when(is_origin, col(_MONTH))})
        .withColumns(
            {f"_{name}": build_lag_array(name) for name in ("origin", *baselines)}
        )
        .select("*", posexplode_outer("_origin").alias("_back", "_origin_month"))
        .withColumn("horizon", col(_MONTH) - col("_origin_month"))
        .filter(step <= horizon)
        .select(*spec.row_key, sales, step, *predictions)
    )
