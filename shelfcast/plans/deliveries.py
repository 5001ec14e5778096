"""Jobs on the deliveries feed, which is the largest table and is skewed toward one product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shelfcast.functions.numbers import to_cents, whole_units
from shelfcast.operators.deliveries import (
    PARTITION_KEYS,
    demand_by_month,
    with_delivery_month,
    deduplicate_deliveries,
)
from shelfcast.operators.keyed import top_per_key
from shelfcast.operators.ordered import with_trailing_mean
from shelfcast.operators.skew import SkewedKeys, with_group_total
from shelfcast.operators.updates import find_missing_key_rows
from shelfcast.session import run_concurrently
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.tables import read_table

__all__ = ["monthly_demand", "trailing_mean", "group_total", "last_n_per_series"]

DELIVERY_ORDER = ("delivered_at", "delivery_id")


def monthly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate deliveries and aggregate them by product and month.

    Writes ``monthly_demand``. Deliveries missing a product ID or timestamp go to ``quarantine``.
    """
    output = OutputFolder.for_job(spark, "monthly_demand", output_dir)
    feed = read_table(spark, data_dir, "deliveries")
    demand, _ = run_concurrently(
        spark,
        lambda: output.write_parquet("monthly_demand", demand_by_month(feed)),
        lambda: output.write_parquet(
            "quarantine", find_missing_key_rows(feed, PARTITION_KEYS)
        ),
    )
    return demand


def trailing_mean(
    spark: SparkSession, data_dir: str, *, deliveries: int = 7
) -> DataFrame:
    """Compute the rolling mean sales value of each product's last N deliveries, to the cent."""
    feed = with_delivery_month(read_table(spark, data_dir, "deliveries"))
    deduplicated = deduplicate_deliveries(
        feed, "productid", "delivered_at", "sales_value"
    )
    smoothed = with_trailing_mean(
        deduplicated.withColumn("sales_value", to_cents(col("sales_value"))),
        SkewedKeys.find(feed, ["productid"]),
        DELIVERY_ORDER,
        value="sales_value",
        rows=deliveries,
        mean="mean_cents",
    )
    mean = (whole_units(col("mean_cents")) / 100).alias(f"sales_{deliveries}day_avg")
    return smoothed.select("delivery_id", "productid", mean)


def group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product's total delivered quantity to each delivery row."""
    feed = read_table(spark, data_dir, "deliveries")
    return with_group_total(
        deduplicate_deliveries(feed, "productid", "quantity"),
        SkewedKeys.find(feed, ["productid"]),
        value="quantity",
        total="product_total_qty",
        spread_by="delivery_id",
    )


def last_n_per_series(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the latest ``count`` deliveries per product, ranked by ``recency`` (1 is latest)."""
    feed = with_delivery_month(read_table(spark, data_dir, "deliveries"))
    deduplicated = deduplicate_deliveries(feed, "productid", "delivered_at", "quantity")
    latest_first = [desc(name) for name in DELIVERY_ORDER]
    latest = top_per_key(deduplicated, ["productid"], latest_first, count, "recency")
    return latest.select(
        "productid", "recency", "delivery_id", "delivered_at", "quantity"
    )
