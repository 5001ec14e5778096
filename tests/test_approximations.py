"""Tests that approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans import forecasting, forecasting_sql, profiling
from tests.support import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, probability, rank_error):
    values = np.asarray(values, float)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql("FROM deliveries", data_dir).to_pandas()
    rows = profiling.approx_profile(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(exact)
    for name, non_null, estimate in rows:
        assert non_null == exact[name].count()
        assert estimate == pytest.approx(exact[name].nunique(), rel=0.05, abs=2)


def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        f"""SELECT model, horizon, 100 * abs(actual_sales - predicted_sales) / abs(actual_sales) ape
        FROM ({forecasting_sql.BACKTEST_PREDICTIONS}) WHERE actual_sales <> 0""",
        data_dir,
    )
    errors = dict(list(exact.to_pandas().dropna().groupby(["model", "horizon"]).ape))
    rows = forecasting.approx_error_quantiles(spark, data_dir).collect()
    assert len(rows) == len(errors)
    for model, horizon, count, *estimates in rows:
        assert count == len(errors[model, horizon])
        for estimate, probability in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(estimate, errors[model, horizon], probability, 0.005)
