"""Test fitted models against NumPy references or by their accuracy on holdout months."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pytest

from shelfcast.models import holt_winters
from shelfcast.operators.series import PRODUCT_SALES
from shelfcast.plans import diagnostics
from shelfcast.plans.shared_sql import SERIES
from tests import odd_tables
from tests.support import month, run_sql, make_series

KEY = ["productid", "date"]


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_series_as_pandas(data_dir) -> pd.DataFrame:
    """Read the monthly product series, adding ``step`` as months since January 2023."""
    query = f"""
        WITH {SERIES} SELECT *, date_diff('month', DATE '2023-01-01', date) AS step
        FROM series ORDER BY productid, date"""
    return run_sql(query, data_dir).to_pandas()


def in_order(df) -> pd.DataFrame:
    return (
        df.orderBy(*(name for name in KEY if name in df.columns)).toArrow().to_pandas()
    )


def make_seasonal_design_matrix(steps) -> np.ndarray:
    angles = 2 * np.pi * (np.asarray(steps) + 1) / 12
    return np.column_stack([np.ones(len(angles)), np.sin(angles), np.cos(angles)])


def earlier(series: pd.DataFrame, column: str, lag_months: int) -> np.ndarray:
    lagged_index = pd.MultiIndex.from_arrays(
        [series.productid, series.step - lag_months]
    )
    return (
        series.set_index(["productid", "step"])[column].reindex(lagged_index).to_numpy()
    )


def write_perturbed_tables(first_month, tmp_path) -> str:
    """Write the edge-case tables with sales and inventory perturbed from ``first_month`` on."""
    tables = odd_tables.generate_tables(seed=1)
    tables["product_months"] = [
        (
            (*row[:3], 1234.0, row[4] and 2 * row[4], 5.0)
            if row[2] and row[2] >= first_month
            else row
        )
        for row in tables["product_months"]
    ]
    return odd_tables.write_tables(tmp_path, **tables)


def test_holt_winters_forecasts_basic_patterns(spark):
    season = [10, 10, 10, 10, 40, 40, 40, 40, 20, 20, 20, 20]
    series_df = make_series(
        spark,
        flat=[None, 7, 7, None, *[7] * 20],
        short=[4, 6],
        silent=[None, None],
        seasonal=season * 4 + season[:5],
        rising=range(100, 400, 10),
    )
    forecast_df = holt_winters.holt_winters_forecast(series_df, PRODUCT_SALES, 12)
    predicted = in_order(forecast_df).groupby("productid").predicted_sales.agg(list)
    assert "silent" not in predicted
    assert predicted["flat"] == [7] * 12
    assert predicted["short"] == [5] * 12
    assert predicted["seasonal"] == pytest.approx(season[5:] + season[:5], abs=1)
    assert predicted["rising"][-1] > predicted["rising"][0] > 350


def test_prediction_intervals_achieve_nominal_coverage_on_holdout(spark, medium_dir):
    result = in_order(
        diagnostics.forecast_intervals(spark, medium_dir, level=0.8)
    ).dropna()
    covered = result.actual_sales.between(result.lower_sales, result.upper_sales)
    assert covered.mean() == pytest.approx(0.8, abs=0.03)
