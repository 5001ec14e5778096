"""Backtest inventory planning policies over one year and compare their costs.

Every policy starts from the recorded stock, faces the same demand and uses the same order-up-to
rule: cover the forecast for the lead time, the current month and the safety stock. Policies differ
only in that forecast, which uses no data from the month being planned or later.

Spark prepares each product's monthly inputs and aggregates the outcomes. The twelve simulation
steps are sequential, so they run in NumPy, vectorized over each Arrow batch of products.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    count,
    count_if,
    greatest,
    lag,
    last,
    lit,
    pandas_udf,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.dates import MONTHS_PER_YEAR
from shelfcast.functions.inventory import is_stockout
from shelfcast.functions.numbers import (
    all_of,
    finite,
    row_mean,
    sum_money,
    not_negative,
    or_zero,
    whole_units,
)
from shelfcast.operators.metrics import PRICE, STOCK, STORAGE_COST
from shelfcast.operators.series import PRODUCT_SALES, densify, group_by_series

# Pickle this module by value so executors can run the replay UDF without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXISTING = "Existing planning"
PLAN_ONLY = "Financial plan only"
FORECAST_DRIVEN = "Forecast-driven"
POLICIES = (EXISTING, PLAN_ONLY, FORECAST_DRIVEN)

# Policy labels for the ledger actuals of replayed and skipped products.
RECORDED = "Recorded"
NOT_REPLAYED = "Recorded, not replayed"

_PARAMETERS = (
    "lead_time_months",
    "safety_stock_months",
    "shelf_life_months",
    STORAGE_COST,
)
_MONTHLY = ("demand", "price", "received")
_OUTCOMES_SCHEMA = """
    demand_units double, lost_units double, expired_units double, shortage_months bigint,
    stockout_months bigint, carrying_cost double, expired_value double, lost_revenue double"""


def _with_demand(series: DataFrame) -> DataFrame:
    """Add opening stock, price, demand and recorded receipts for every calendar month."""
    spec = PRODUCT_SALES
    sold = F.col(spec.target)
    closing = F.col(STOCK)
    baseline = F.col("usual")
    past_year = spec.in_order.rowsBetween(-MONTHS_PER_YEAR, -1)
    in_stock_mean = avg(when(~is_stockout(closing), sold)).over(past_year)
    history = {
        "opening": lag(closing).over(spec.in_order),
        "usual": or_zero(coalesce(in_stock_mean, avg(sold).over(past_year))),
        "price": last(when(F.col(PRICE) > 0, F.col(PRICE)), ignorenulls=True).over(
            spec.so_far
        ),
    }
    # Sales understate demand during a stockout, so floor them at the baseline. Impute nulls too.
    demand = when(is_stockout(closing), greatest(sold, baseline)).otherwise(sold)
    flows = {
        "demand": demand,
        "received": not_negative(closing - F.col("opening") + sold),
    }
    return (
        series.withColumns(
            {n: not_negative(finite(F.col(n))) for n in (spec.target, STOCK)}
        )
        .transform(densify)
        .withColumns(history)
        .withColumns(
            {name: whole_units(coalesce(col, baseline)) for name, col in flows.items()}
        )
    )


def _with_model_forecast(months: DataFrame) -> DataFrame:
    """Average trailing six-month demand with prior-year demand for the months an order covers."""
    window = PRODUCT_SALES.in_order
    seasonal_lags = (
        when(
            F.col("lead_time_months") >= offset,
            lag("demand", MONTHS_PER_YEAR - offset).over(window),
        )
        for offset in range(MONTHS_PER_YEAR)
    )
    recent_mean = avg("demand").over(window.rowsBetween(-6, -1))
    seasonal_mean = row_mean(
        F.col("last_year")[offset] for offset in range(MONTHS_PER_YEAR)
    )
    return (
        months.withColumns({"last_year": array(*seasonal_lags), "recent": recent_mean})
        .withColumn("season", seasonal_mean)
        .withColumn(
            FORECAST_DRIVEN, or_zero(row_mean([F.col("season"), F.col("recent")]))
        )
    )


def _replay_skip_reason(year: int) -> Column:
    """Return why a product's parameters or plan prevent a replay, or null if both are valid."""
    valid_params = all_of(finite(F.col(name)) >= 0 for name in _PARAMETERS)
    plan_reason = when(finite(F.col(f"plan_{year}_units")) >= 0, None).otherwise(
        "no_plan"
    )
    has_shelf_life = F.col("shelf_life_months") > 0
    return when(valid_params & has_shelf_life, plan_reason).otherwise(
        "no_sound_parameters"
    )


def build_replay_inputs(
    series: DataFrame, products: DataFrame, manual: DataFrame, year: int
) -> DataFrame:
    """Return one row per product and policy, with arrays of monthly inputs for ``year``.

    ``products`` holds the parameters and plan, and ``manual`` one effective forecast per month.
    Only products with valid parameters, a plan, a price and prior-year closing stock are included.
    """
    plan_col = f"plan_{year}_units"
    eligible_products = products.where(_replay_skip_reason(year).isNull())
    opening = when(
        (F.month("date") == 1) & F.col("price").isNotNull(), F.col("opening")
    )
    month_struct = struct(*_MONTHLY, FORECAST_DRIVEN)
    product_inputs = (
        _with_demand(series)
        .join(
            eligible_products.select("productid", *_PARAMETERS, plan_col), "productid"
        )
        .transform(_with_model_forecast)
        .where(F.year("date") == year)
        .groupBy("productid", *_PARAMETERS, plan_col)
        .agg(
            F.max(opening).alias("opening"),
            PRODUCT_SALES.by_date(month_struct).alias("months"),
        )
        .dropna(subset=["opening"])
        .withColumns(
            {name: F.col("months")[name] for name in (*_MONTHLY, FORECAST_DRIVEN)}
        )
    )

    months = range(1, MONTHS_PER_YEAR + 1)
    value = not_negative(finite(F.col("forecast_value")))
    by_month = array(
        *(F.max(when(F.month("date") == month, value)) for month in months)
    )
    manual_arrays = group_by_series(manual.where(F.year("date") == year)).agg(
        by_month.alias("own")
    )
    monthly_plan = F.col(plan_col) / MONTHS_PER_YEAR
    forecasts = {
        PLAN_ONLY: array_repeat(monthly_plan, MONTHS_PER_YEAR),
        EXISTING: array(
            *(coalesce(F.col("own")[month - 1], monthly_plan) for month in months)
        ),
    }
    return (
        product_inputs.join(manual_arrays, "productid", "left")
        .withColumns(forecasts)
        .unpivot(
            ["productid", "opening", *_PARAMETERS, *_MONTHLY],
            POLICIES,
            "policy",
            "forecast",
        )
    )


def _replay(products: pd.DataFrame) -> pd.DataFrame:
    """Simulate one year of first-in, first-out (FIFO) inventory for each row.

    Stock is tracked cumulatively: ``supply`` is the total that has arrived by each month, and
    ``consumed`` is the total sold or expired. During the initial lead time, recorded receipts
    serve as a proxy for orders that were already open.
    """

    def to_monthly_matrix(name: str) -> np.ndarray:
        table = pd.DataFrame(products[name].tolist()).reindex(
            columns=range(MONTHS_PER_YEAR)
        )
        return table.to_numpy(float).T

    demand, price, received, forecast = map(to_monthly_matrix, (*_MONTHLY, "forecast"))
    lead_time, safety, shelf_life, storage_cost = (
        products[n].to_numpy() for n in _PARAMETERS
    )
    months = np.arange(MONTHS_PER_YEAR)[:, None]
    product_idx = np.arange(len(products))
    cover_months = lead_time + np.minimum(1 + safety, shelf_life)
    open_orders = np.where(months < lead_time, np.nan_to_num(received), 0)
    supply = products["opening"].to_numpy() + open_orders.cumsum(axis=0)
    consumed = np.zeros(len(products))
    lost, expired, on_hand = np.zeros((3, *demand.shape))

    for month in range(MONTHS_PER_YEAR):
        order_units = np.fmax(
            np.rint(forecast[month] * cover_months) - (supply[-1] - consumed), 0
        )
        supply += np.where(months >= month + lead_time, order_units, 0)
        sold = np.minimum(demand[month], supply[month] - consumed)
        cutoff_month = month + 1 - shelf_life
        aged = np.where(
            cutoff_month >= 0, supply[cutoff_month.clip(0).astype(int), product_idx], 0
        )
        lost[month], expired[month] = demand[month] - sold, np.maximum(
            aged - consumed - sold, 0
        )
        consumed += sold + expired[month]
        on_hand[month] = supply[month] - consumed

    # Months after the end of a series are all NaN and do not contribute to the totals.
    outcomes = {
        "demand_units": demand,
        "lost_units": lost,
        "expired_units": expired,
        "shortage_months": lost > 0,
        "stockout_months": on_hand <= 0,
        "carrying_cost": on_hand * storage_cost,
        "expired_value": expired * price,
        "lost_revenue": lost * price,
    }
    return pd.DataFrame(
        {name: np.nansum(values, axis=0) for name, values in outcomes.items()}
    )


def replay_policies(inputs: DataFrame) -> DataFrame:
    """Return demand, lost sales, expiries and costs for each row of ``build_replay_inputs``."""
    outcome = pandas_udf(_replay, _OUTCOMES_SCHEMA)(
        struct("opening", *_PARAMETERS, *_MONTHLY, "forecast")
    )
    return inputs.withColumn("outcome", outcome).select(
        "productid", "policy", "outcome.*"
    )


def with_recorded(
    outcomes: DataFrame, series: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Append a row of ledger actuals for every product with data in ``year``.

    The ledger records stock, but not unmet demand or expiries. For products missing from
    ``outcomes``, ``reason`` explains why the replay was skipped.
    """
    replayed = outcomes.where(F.col("policy") == EXISTING).select(
        "productid", lit(True)
    )
    recorded = (
        series.where(F.year("date") == year)
        .join(products, "productid", "left")
        .groupBy("productid")
        .agg(
            count_if(is_stockout(F.col(STOCK))).alias("stockout_months"),
            sum_money(F.col(STOCK) * F.col(STORAGE_COST)).alias("carrying_cost"),
            coalesce(
                F.max(_replay_skip_reason(year)), lit("no_opening_stock_or_price")
            ).alias("reason"),
        )
        .join(replayed.toDF("productid", "replayed"), "productid", "left")
    )
    labels = {
        "policy": when(F.col("replayed"), RECORDED).otherwise(NOT_REPLAYED),
        "reason": when(F.col("replayed").isNull(), F.col("reason")),
    }
    return outcomes.unionByName(recorded.withColumns(labels).drop("replayed"), True)


def policy_totals(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes by policy and reason, with savings relative to the existing policy.

    ``shortage_months`` counts months with unmet demand; ``stockout_months``, with no closing stock.
    """

    def compute_savings(name: str) -> Column:
        existing = when(F.col("policy") == EXISTING, F.col(name))
        savings = F.max(existing).over(Window.partitionBy()) - F.col(name)
        return when(F.col("policy").isin(*POLICIES), F.round(savings, 2))

    metrics = outcomes.drop("productid", "policy", "reason").columns
    totals = outcomes.groupBy("policy", "reason").agg(
        count("*").alias("products"),
        *(F.round(F.sum(name), 2).alias(name) for name in metrics),
    )
    return totals.withColumns(
        {
            "fill_rate": 1 - try_divide("lost_units", "demand_units"),
            "shortages_avoided": compute_savings("shortage_months"),
            "carrying_cost_saved": compute_savings("carrying_cost"),
            "expiry_avoided": compute_savings("expired_value"),
            "protected_revenue": compute_savings("lost_revenue"),
        }
    )
