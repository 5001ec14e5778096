"""Aggregate individual hospital deliveries into monthly demand."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, xxhash64

from shelfcast.columns import nan_to_null
from shelfcast.functions.dates import month_start, shift_month
from shelfcast.functions.numbers import to_cents
from shelfcast.operators.series import SeriesSpec
from shelfcast.session import in_tasks, get_shuffle_partitions, estimate_task_count

# These columns must be non-null to assign a delivery to a series.
PARTITION_KEYS = ("productid", "delivered_at")

HOSPITAL_SALES = SeriesSpec(keys=("productid", "hospital_id"))


def deduplicate_deliveries(
    deliveries: DataFrame, *columns: str, deal_by: Sequence[str] = ("delivery_id",)
) -> DataFrame:
    """Return one row per delivery, with ``delivery_id`` and ``columns``.

    Resent records are exact duplicates, so ``distinct`` removes them. Only the requested columns
    are shuffled, and the id spreads a skewed product across all tasks. Large inputs are first
    repartitioned by ``deal_by``, so no task has to hold every delivery from the files it reads.
    """
    df = nan_to_null(deliveries.select("delivery_id", *columns))
    return in_tasks(df, estimate_task_count(df), *deal_by).distinct()


def filter_by_month_range(
    deliveries: DataFrame, first_month: datetime.date, last_month: datetime.date
) -> DataFrame:
    """Keep deliveries in the inclusive month range, using a filter pushed down to the scan."""
    start, end = (
        lit(day).cast(deliveries.schema["delivered_at"].dataType)
        for day in (shift_month(first_month, 0), shift_month(last_month, 1))
    )
    return deliveries.filter(
        (col("delivered_at") >= start) & (col("delivered_at") < end)
    )


def with_delivery_month(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries missing a product or timestamp, and add the delivery month as ``date``."""
    valid_deliveries = deliveries.dropna(subset=list(PARTITION_KEYS))
    return valid_deliveries.withColumn("date", month_start(col("delivered_at")))


def demand_by_month(deliveries: DataFrame) -> DataFrame:
    """Aggregate delivery count, hospital count, units and revenue per product and month.

    Deduplication and the per-hospital subtotals share one shuffle. Its key is salted with a hash of
    the delivery id, so even a single hospital's high-volume month is spread across tasks.
    """
    month_keys = ["productid", "date"]
    salted_keys = [*month_keys, "hospital_id", "_shard"]
    salt = pmod(
        xxhash64("delivery_id"), get_shuffle_partitions(deliveries.sparkSession)
    )
    salted = with_delivery_month(deliveries).withColumn("_shard", salt)
    deduped = deduplicate_deliveries(
        salted, *salted_keys, "quantity", "sales_value", deal_by=salted_keys
    )
    subtotals = deduped.groupBy(*salted_keys).agg(
        count("*").alias("deliveries"),
        F.sum("quantity").alias("quantity"),
        F.sum(to_cents(col("sales_value"))).alias("cents"),
    )
    by_month = in_tasks(
        subtotals, estimate_task_count(deliveries), *month_keys
    ).groupBy(*month_keys)
    return by_month.agg(
        F.sum("deliveries").alias("deliveries"),
        count_distinct("hospital_id").alias("hospitals"),
        F.sum("quantity").alias("sales_units"),
        (F.sum("cents") / 100).alias("revenue"),
    )


def hospital_series(deliveries: DataFrame) -> DataFrame:
    """Sum quantities, including returns, per product, hospital and month with a delivery."""
    valid_deliveries = with_delivery_month(deliveries).dropna(
        subset=["hospital_id", "quantity"]
    )
    deduped = deduplicate_deliveries(
        valid_deliveries, *HOSPITAL_SALES.row_key, "quantity"
    )
    return deduped.groupBy(*HOSPITAL_SALES.row_key).agg(
        F.sum("quantity").alias("sales_units")
    )
