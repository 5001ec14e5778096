"""Inventory planning jobs based on demand, stock levels and product parameters."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import MONTHS_PER_YEAR
from shelfcast.operators import allocation, impact, planning
from shelfcast.operators.backtesting import HOLDOUT
from shelfcast.operators.comparison import get_effective_forecasts
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.tables import (
    read_panel,
    read_parameters,
    read_product_table,
    read_series,
    read_table,
    make_year_range,
)
from shelfcast.storage import materialize

__all__ = [
    "stockout_episodes",
    "expiry_exposure",
    "top_expiration_risk",
    "reorder_recommendations",
    "production_plan",
    "allocate_supply",
    "planning_impact",
]

_INVENTORY_POSITION_COLUMNS = ("productid", "date", "inventory_level", "demand")


def _read_inventory_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = planning.current_position(read_series(spark, data_dir))
    return positions.join(read_parameters(spark, data_dir), "productid", "left")


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period of consecutive stockout months and estimate its lost sales."""
    return planning.stockout_runs(read_series(spark, data_dir))


def expiry_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantity and value of stock that will expire unsold at current demand."""
    return planning.stock_at_risk(_read_inventory_positions(spark, data_dir)).select(
        *_INVENTORY_POSITION_COLUMNS,
        "shelf_life_months",
        "months_of_cover",
        "units_at_risk",
        "value_at_risk",
    )


def top_expiration_risk(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by excess stock value for each month."""
    return planning.highest_expiration_risks(read_series(spark, data_dir), count)


def reorder_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an order per product based on demand, lead time, safety stock and shelf life."""
    recommendations = planning.with_order_advice(
        _read_inventory_positions(spark, data_dir)
    )
    return recommendations.select(
        *_INVENTORY_POSITION_COLUMNS, "reorder_level", "order_units", "advice"
    )


def production_plan(
    spark: SparkSession, data_dir: str, *, horizon: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Project each product's inventory and plan the receipts needed to maintain safety stock."""
    return planning.plan_production(read_panel(spark, data_dir), horizon)


def allocate_supply(
    spark: SparkSession, data_dir: str, *, as_of: datetime.date | str = HOLDOUT.test_end
) -> DataFrame:
    """Allocate next year's demand across stock batches and open orders, earliest expiry first.

    For each lot in the ``as_of`` inventory snapshot, returns when it is first needed and the
    quantities sold, expired and remaining after twelve months. Orders that are needed late or not
    at all can be deferred.
    """
    as_of = datetime.date.fromisoformat(str(as_of))
    batches, orders = (
        read_table(spark, data_dir, n) for n in ("stock_batches", "open_orders")
    )
    lots = allocation.open_lots(batches, orders, as_of)
    return allocation.allocate(lots, _read_inventory_positions(spark, data_dir), as_of)


def planning_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = HOLDOUT.test_start.year,
) -> DataFrame:
    """Estimate the impact of forecast-driven ordering relative to the existing planning policy.

    The existing policy orders based on the effective manual forecasts, falling back to the
    financial plan. Returns one row per policy with its carrying cost, stockouts, expired stock,
    lost revenue and gains. The "Recorded" row contains the actual outcomes for the same products.
    Products that cannot be replayed are grouped into one recorded row per ``reason``, so that the
    recorded rows reconcile with the ledger. Writes per-product outcomes to ``by_product``.
    """
    output = OutputFolder.for_job(spark, "planning_impact", output_dir)
    series = read_series(spark, data_dir, make_year_range(year - 2, year))
    plan = read_product_table(spark, data_dir, "financial_plan").select(
        "productid", f"plan_{year}_units"
    )
    products = read_parameters(spark, data_dir).join(plan, "productid", "left")
    manual_forecasts = get_effective_forecasts(
        read_table(spark, data_dir, "manual_forecasts")
    )
    replay_inputs = impact.build_replay_inputs(series, products, manual_forecasts, year)
    replay_results = materialize(impact.replay_policies(replay_inputs))
    outcomes = impact.with_recorded(replay_results, series, products, year)
    return impact.policy_totals(output.write_parquet("by_product", outcomes))
