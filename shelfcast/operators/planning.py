"""Inventory planning: stockouts, expiration risk, order recommendations and production plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    min_by,
    row_number,
    try_divide,
    when,
)

from shelfcast.functions.dates import MONTHS_PER_YEAR, month_index
from shelfcast.functions.inventory import is_stockout, reorder_level
from shelfcast.functions.numbers import all_of, not_negative, or_zero, whole_units
from shelfcast.operators.baselines import (
    MovingAverage,
    SeasonalNaive,
    forecast_side_by_side,
)
from shelfcast.operators.keyed import top_per_key
from shelfcast.operators.metrics import PRICE, STOCK, with_inventory_metrics
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec

# Number of trailing months averaged to estimate current demand.
DEMAND_MONTHS = 3


def stockout_runs(series: DataFrame, spec: SeriesSpec = PRODUCT_SALES) -> DataFrame:
    """Return each run of consecutive stockout months, with its estimated lost sales.

    Lost sales are expected sales, based on mean demand in the three months before the run, minus
    actual sales. They are null if prior demand is unknown or any sales in the run are missing.
    """
    # Gaps and islands: month index minus row number is constant across consecutive months.
    run_id = month_index(col(spec.date)) - row_number().over(spec.in_order)
    stockouts = (
        series.withColumn(
            "demand", avg(spec.target).over(spec.months(-DEMAND_MONTHS, -1))
        )
        .filter(is_stockout(col(STOCK)))
        .withColumn("run", run_id)
    )
    months = count("*")
    sold = or_zero(F.sum(spec.target))
    demand = min_by("demand", spec.date)
    lost = when(
        count(spec.target) == months, not_negative(whole_units(demand * months - sold))
    )
    runs = stockouts.groupBy(*spec.keys, "run").agg(
        F.min(spec.date).alias("start_month"),
        F.max(spec.date).alias("end_month"),
        months.cast("int").alias("months"),
        sold.alias("sold_units"),
        demand.alias("prior_demand"),
        lost.alias("lost_units"),
    )
    return runs.drop("run")


def current_position(series: DataFrame, spec: SeriesSpec = PRODUCT_SALES) -> DataFrame:
    """Return each series' latest row, with the rounded mean of its last three as ``demand``."""
    rolling_mean = avg(spec.target).over(spec.last_rows(DEMAND_MONTHS))
    df = series.withColumns(
        {"demand": rolling_mean, "_next": lead(spec.date).over(spec.in_order)}
    )
    latest = df.filter(col("_next").isNull()).drop("_next")
    return latest.withColumn("demand", not_negative(whole_units(col("demand"))))


def stock_at_risk(positions: DataFrame) -> DataFrame:
    """Return positions with stock expected to expire unsold, with the units and value at risk."""
    stock, demand = col(STOCK), col("demand")
    units_at_risk = stock - demand * col("shelf_life_months")
    return positions.filter(units_at_risk > 0).withColumns(
        {
            "months_of_cover": try_divide(stock, demand),
            "units_at_risk": units_at_risk,
            "value_at_risk": units_at_risk * col(PRICE),
        }
    )


def with_order_advice(positions: DataFrame) -> DataFrame:
    """Add a recommendation: ``order``, ``hold``, or ``unknown`` if inputs are missing or invalid.

    At or below the reorder level, stock is replenished to that level plus one month of demand,
    capped at the quantity that can be sold within the shelf life.
    """
    stock, demand = col(STOCK), col("demand")
    lead_time, safety, shelf_life = map(
        col, ("lead_time_months", "safety_stock_months", "shelf_life_months")
    )
    is_valid = stock.isNotNull() & all_of(
        months >= 0 for months in (lead_time, safety, shelf_life)
    )
    threshold = reorder_level(demand, lead_time, safety)
    level = col("reorder_level")
    units = col("order_units")
    replenishment = not_negative(least(level + demand, demand * shelf_life) - stock)
    return (
        positions.withColumn("reorder_level", when(is_valid, threshold))
        .withColumn(
            "order_units", when(stock > level, 0.0).when(stock <= level, replenishment)
        )
        .withColumn(
            "advice",
            when(units > 0, "order").when(units == 0, "hold").otherwise("unknown"),
        )
    )


def highest_expiration_risks(
    series: DataFrame, limit: int, spec: SeriesSpec = PRODUCT_SALES
) -> DataFrame:
    """Rank each month's top ``limit`` excess stock values, with their share of its total."""
    risk = col("expiration_risk")
    risks = (
        with_inventory_metrics(series, spec)
        .select(*spec.row_key, risk)
        .filter(risk > 0)
    )
    totals = risks.groupBy(spec.date).agg(F.sum(risk).alias("total"))
    top_risks = top_per_key(
        risks, [spec.date], [risk.desc(), *spec.keys], limit, "risk_rank"
    )
    return top_risks.join(totals, spec.date).select(
        spec.date,
        "risk_rank",
        *spec.keys,
        risk,
        (risk / col("total")).alias("share_of_month"),
    )


def plan_production(
    panel: DataFrame, horizon: int = MONTHS_PER_YEAR, spec: SeriesSpec = PRODUCT_SALES
) -> DataFrame:
    """Project each product's stock and the receipts needed to maintain its safety stock.

    Demand is a seasonal naive forecast, falling back to the moving average. There are no receipts
    within the lead time. After it, receipts are the minimum needed to maintain the safety stock.
    Closing stock is therefore initial stock minus cumulative demand, floored at 0 or the safety
    stock, so a running sum replaces a month-by-month loop.
    """
    lead_time = col("lead_time_months")
    safety = col("safety_stock_months")
    forecasts = forecast_side_by_side(
        panel.filter((lead_time >= 0) & (safety >= 0)),
        {"last_year": SeasonalNaive(), "recent": MovingAverage(DEMAND_MONTHS)},
        horizon,
        spec,
        carry=[STOCK, "lead_time_months", "safety_stock_months"],
        position="_position",
    )
    base_demand = whole_units(not_negative(col("recent")))
    plan_inputs = forecasts.dropna(subset=[STOCK, "recent"]).withColumns(
        {
            "demand": not_negative(coalesce("last_year", base_demand)),
            "start": not_negative(col(STOCK)),
            "buffer": whole_units(base_demand * safety),
            "supplied": col("horizon") > lead_time,
        }
    )

    initial, demand, buffer, can_receive = map(
        col, ("start", "demand", "buffer", "supplied")
    )
    opening = col("opening_stock")
    closing = col("closing_stock")

    def when_past_lead_time(
        value: Column | float, otherwise: Column | float = 0.0
    ) -> Column:
        return when(can_receive, value).otherwise(otherwise)

    window = Window.partitionBy(*spec.keys).orderBy("_position")
    net_stock = initial - F.sum(demand).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        plan_inputs.withColumn(
            "closing_stock", greatest(net_stock, when_past_lead_time(buffer))
        )
        .withColumn("opening_stock", coalesce(lag(closing).over(window), initial))
        .select(
            *spec.row_key,
            "horizon",
            demand,
            opening,
            when_past_lead_time(not_negative(demand + buffer - opening)).alias(
                "receipt_units"
            ),
            closing,
            when_past_lead_time(0.0, not_negative(demand - opening)).alias(
                "shortage_units"
            ),
        )
    )
