"""Tests for series, inventory metrics and features against hand-computed values."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit
from shelfcast.operators.metrics import with_inventory_metrics
from shelfcast.operators.series import densify
from tests.support import make_series, collect_column


def test_densify_fails_on_duplicate_month(spark):
    series = make_series(spark, a=[1, 2])
    with pytest.raises(SparkRuntimeException, match="a month comes twice"):
        densify(series.union(series)).collect()


def test_annual_metrics_require_twelve_values(spark):
    metrics = with_inventory_metrics(make_series(spark, a=[*range(1, 13), None]))
    assert collect_column(metrics, "annual_sales", "date") == [*[None] * 11, 78, None]
    assert collect_column(metrics, "average_monthly_demand", "date")[11] == 6


def test_missing_input_skips_metric_and_its_dependents(spark):
    series = make_series(spark, a=[1]).withColumn("safety_stock_months", lit(1.0))
    added_cols = with_inventory_metrics(series).drop(*series.columns).columns
    assert added_cols == [
        "year",
        "year_month_numeric",
        "annual_sales",
        "average_monthly_demand",
    ]


@pytest.mark.parametrize(("add_safety_stock", "expected"), [(False, 15), (True, 50)])
def test_reorder_point_with_and_without_safety_stock(spark, add_safety_stock, expected):
    parameters = {"lead_time_months": lit(3), "safety_stock_months": lit(2.0)}
    panel = make_series(spark, a=[10] * 12).withColumns(parameters)
    metrics = with_inventory_metrics(panel, add_safety_stock=add_safety_stock)
    assert collect_column(metrics, "reorder_point", "date")[-1] == expected
