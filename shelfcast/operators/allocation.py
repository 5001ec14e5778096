"""First-expired, first-out (FEFO) allocation of a year of demand to stock batches and open orders.

A product can have a very large number of lots, so no step collects them in one place. Lots are
grouped into tiers by product, expiry month and source, so the tier count per product is bounded by
the date range. Demand is allocated to tiers first. Each lot's share of its tier is then derived
from running totals over the preceding lots, since a lot never affects those allocated before it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_add, when

from shelfcast.functions.dates import MONTHS_PER_YEAR, month_diff, shift_month
from shelfcast.functions.numbers import or_zero
from shelfcast.operators.ordered import with_running_totals
from shelfcast.operators.skew import SkewedKeys, salted_join
from shelfcast.storage import materialize

# Month 1 is the month after the inventory snapshot.
_MONTHS = range(1, MONTHS_PER_YEAR + 1)
_NEVER_EXPIRES = 2**63 - 1

_TIER_KEYS = ["productid", "expiry", "source"]


def open_lots(
    batches_df: DataFrame, orders_df: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Union the ``as_of`` batches and orders with positive units, adding their ``arrival`` month.

    Orders that are overdue or have no due date arrive in month 1.
    """

    def select_lots(
        df: DataFrame, source: str, arrival: Column, expiry: Column
    ) -> DataFrame:
        return df.filter((col("as_of") == as_of) & (col("units") > 0)).select(
            lit(source).alias("source"),
            col(f"{source}_id").alias("lot_id"),
            "productid",
            "units",
            arrival.alias("arrival"),
            expiry.alias("expiry"),
        )

    due_month, expiry_month = (
        month_diff(col(name), lit(as_of)) for name in ("due_on", "expires_on")
    )
    order_lots_df = select_lots(
        orders_df, "order", greatest(due_month, lit(1)), lit(None)
    )
    return select_lots(batches_df, "batch", lit(1), expiry_month).unionByName(
        order_lots_df
    )


def allocate(
    lots_df: DataFrame, products_df: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Return the month each lot is first needed and its sold, expired and remaining units.

    ``lots_df`` is the output of ``open_lots``. ``products_df`` provides each product's monthly
    ``demand`` and ``shelf_life_months``, the time from an order's arrival to its expiry. A lot is
    scrapped at the start of its expiry month. Ties on expiry resolve to batches first, then to the
    lowest lot ID. All four result columns are null if the product's demand is missing.
    """
    skewed_keys = SkewedKeys.find(lots_df, ["productid"])
    demand_df = products_df.select(
        "productid", col("demand").try_cast("long"), "shelf_life_months"
    )
    order_expiry = when(
        col("source") == "order", try_add("arrival", "shelf_life_months")
    )
    expiry = coalesce("expiry", order_expiry, lit(_NEVER_EXPIRES))
    lots_df = materialize(
        salted_join(lots_df, demand_df, skewed_keys, "lot_id").withColumn(
            "expiry", expiry
        )
    )

    arrived_cols = {f"arrived_{month}": _units_arrived_by(month) for month in _MONTHS}
    cumulative_df = with_running_totals(lots_df, _TIER_KEYS, ["lot_id"], arrived_cols)
    joined_df = salted_join(
        cumulative_df,
        _tier_sales(lots_df),
        SkewedKeys.find(lots_df, _TIER_KEYS),
        "lot_id",
    )

    # Cumulative units sold by the preceding lots in the tier, excluding and including this lot.
    sold_before = sold_inclusive = lit(0)
    sale_months = []
    for month in _MONTHS:
        tier_sales = col(f"sales_{month}")
        supply_before = col(f"arrived_{month}_before")
        sold_before = least(sold_before + tier_sales, supply_before)
        sold_inclusive = least(
            sold_inclusive + tier_sales, supply_before + _units_arrived_by(month)
        )
        sale_months.append(
            when(sold_inclusive > sold_before, shift_month(as_of, month))
        )
    unsold = col("units") - (sold_inclusive - sold_before)
    is_expired = greatest("arrival", "expiry") <= MONTHS_PER_YEAR
    results = {
        "first_needed": coalesce(*sale_months),
        "sold_units": sold_inclusive - sold_before,
        "expired_units": when(is_expired, unsold).otherwise(0),
        "left_units": when(is_expired, 0).otherwise(unsold),
    }
    result_cols = (
        when(col("demand").isNotNull(), expr).alias(name)
        for name, expr in results.items()
    )
    return joined_df.select("source", "lot_id", "productid", "units", *result_cols)


def _units_arrived_by(month: int) -> Column:
    return when(col("arrival") <= month, col("units")).otherwise(0)


def _tier_sales(lots_df: DataFrame) -> DataFrame:
    """Compute each tier's ``sales_<month>`` from the demand left unmet by the preceding tiers."""
    supply_cols = (
        F.sum(_units_arrived_by(month)).alias(f"supply_{month}") for month in _MONTHS
    )
    tiers_df = (
        lots_df.groupBy(*_TIER_KEYS, "demand")
        .agg(*supply_cols)
        .withColumn("sold", lit(0))
    )
    fefo_window = Window.partitionBy("productid").orderBy("expiry", "source")
    stock_before = or_zero(
        F.sum("stock").over(fefo_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    sales = least("stock", greatest(col("demand") - stock_before, lit(0)))
    for month in _MONTHS:
        unsold = col(f"supply_{month}") - col("sold")
        tiers_df = (
            tiers_df.withColumn(
                "stock", when(col("expiry") > month, unsold).otherwise(0)
            )
            .withColumn(f"sales_{month}", sales)
            .withColumn("sold", col("sold") + col(f"sales_{month}"))
        )
    return tiers_df.select(*_TIER_KEYS, *(f"sales_{month}" for month in _MONTHS))
