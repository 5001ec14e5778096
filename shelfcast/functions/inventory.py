"""Inventory formulas. Null inputs and division by zero return null unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from shelfcast.functions.numbers import whole_units

SHORT_SHELF_LIFE_MONTHS = 6


def reorder_point(lead_time_demand: Column, safety_stock_months: Column) -> Column:
    """Lead-time demand divided by months of safety stock, as reported in the metrics tables.

    Note that more safety stock lowers this value. Use ``reorder_level`` for ordering decisions.
    """
    return whole_units(try_divide(lead_time_demand, safety_stock_months))


def reorder_level(
    demand: Column, lead_time_months: Column, safety_stock_months: Column
) -> Column:
    """Stock needed to cover monthly ``demand`` over the lead time, plus safety stock."""
    return whole_units(demand * lead_time_months + demand * safety_stock_months)


def safe_demand(demand: Column) -> Column:
    """Replace zero or null demand with 1, so it is safe to use as a divisor."""
    return when(demand != 0, demand).otherwise(1.0)


def is_stockout(inventory_level: Column) -> Column:
    """True if month-end inventory is zero or negative."""
    return inventory_level <= 0


def short_shelf_life_flag(
    shelf_life_months: Column, limit: int = SHORT_SHELF_LIFE_MONTHS
) -> Column:
    """Return 1 if the shelf life is at most ``limit`` months; 0 if it is longer or null."""
    return when(shelf_life_months <= limit, 1).otherwise(0)
