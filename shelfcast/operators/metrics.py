"""Inventory metrics for every row of a monthly series."""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring, try_divide, when

from shelfcast.functions import accuracy
from shelfcast.functions.dates import MONTHS_PER_YEAR, month_label
from shelfcast.functions.inventory import reorder_level, reorder_point
from shelfcast.functions.numbers import two_places, whole_units
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec

STOCK = "inventory_level"
PRICE = "price_pln_per_unit"
STORAGE_COST = "storage_cost_pln_per_unit_month"


class Metric(NamedTuple):
    """A derived column that ``formula`` computes from the columns named in ``inputs``."""

    name: str
    inputs: tuple[str, ...]
    formula: Callable[..., Column]


def with_metrics(df: DataFrame, metrics: list[Metric]) -> DataFrame:
    """Add metrics in order, skipping those with missing input columns and their dependents."""
    available_cols = set(df.columns)
    for name, inputs, formula in metrics:
        if available_cols.issuperset(inputs):
            df = df.withColumn(name, formula(*map(col, inputs)))
            available_cols.add(name)
    return df


def with_inventory_metrics(
    series: DataFrame, spec: SeriesSpec = PRODUCT_SALES, add_safety_stock: bool = False
) -> DataFrame:
    """Add revenue, carrying cost, rolling annual metrics, reorder point and expiration risk.

    Rolling metrics cover the last twelve rows, including the current one, and are null unless all
    twelve are non-null. Like revenue and excess stock, they include the current month's sales, so
    using them to predict that month would leak the target.

    With ``add_safety_stock``, the reorder point adds the safety stock instead of dividing by it.
    """

    def rolling_annual_sum(value: Column) -> Column:
        window = spec.last_rows(MONTHS_PER_YEAR)
        return when(
            count(value).over(window) == MONTHS_PER_YEAR, F.sum(value).over(window)
        )

    def to_monthly(annual_total: Column) -> Column:
        return whole_units(annual_total / MONTHS_PER_YEAR)

    def compute_amount(units: Column, rate: Column) -> Column:
        return two_places(units * rate)

    sales_col = spec.target
    reorder = Metric(
        "reorder_point", ("lead_time_demand", "safety_stock_months"), reorder_point
    )
    if add_safety_stock:
        inputs = ("average_monthly_demand", "lead_time_months", "safety_stock_months")
        reorder = Metric("reorder_point", inputs, reorder_level)
    metrics = [
        Metric("year", (spec.date,), lambda date: substring(month_label(date), 1, 4)),
        Metric(
            "year_month_numeric",
            (spec.date,),
            lambda date: month_label(date).cast("int"),
        ),
        Metric("monthly_revenue", (sales_col, PRICE), compute_amount),
        Metric("inventory_carrying_cost", (STOCK, STORAGE_COST), compute_amount),
        Metric(
            "annual_sales",
            (sales_col,),
            lambda units: whole_units(rolling_annual_sum(units)),
        ),
        Metric(
            "average_inventory",
            (STOCK,),
            lambda units: to_monthly(rolling_annual_sum(units)),
        ),
        Metric("average_monthly_demand", ("annual_sales",), to_monthly),
        Metric("excess_inventory", (STOCK, sales_col), operator.sub),
        Metric("inventory_turnover", ("annual_sales", "average_inventory"), try_divide),
        Metric(
            "lead_time_demand",
            ("average_monthly_demand", "lead_time_months"),
            operator.mul,
        ),
        reorder,
        Metric("expiration_risk", ("excess_inventory", PRICE), operator.mul),
    ]
    return with_metrics(series, metrics)


def with_forecast_errors(
    df: DataFrame,
    actual_col: str = "actual_value",
    forecast_col: str = "forecast_value",
) -> DataFrame:
    """Add each row's percentage error, absolute error and error category."""
    metrics = [
        Metric(
            "forecast_error_pct",
            (actual_col, forecast_col),
            accuracy.error_pct_of_forecast,
        ),
        Metric("absolute_error", (actual_col, forecast_col), accuracy.absolute_error),
        Metric("error_category", ("absolute_error",), accuracy.error_category),
    ]
    return with_metrics(df, metrics)
