"""Streaming jobs that maintain monthly tables from feeds with late and duplicate records.

Each job processes the available files and returns its output table. When rerun with the same
output directory, it resumes from its checkpoint without losing or duplicating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from shelfcast.functions.dates import month_start
from shelfcast.operators.deliveries import with_delivery_month
from shelfcast.operators.series import normalize_series_rows
from shelfcast.operators.updates import (
    MONTH_KEY,
    MONTH_VALUE_COLUMNS,
    find_missing_key_rows,
    drop_tombstones,
)
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.stored import StoredTable
from shelfcast.streaming.feeds import (
    FILES_PER_BATCH,
    create_append_writer,
    run_available_now,
    drop_resends,
    create_foreach_batch_writer,
    read_feed,
    read_table_or_empty,
)

__all__ = ["stream_monthly_demand", "stream_month_updates"]

_DEMAND_SCHEMA = """
    productid string, date date, deliveries bigint, sales_units bigint, late_deliveries bigint"""
_MONTHS_SCHEMA = """
    productid string, date date, update_id bigint, sales_units double, inventory_level double,
    price_pln_per_unit double, withdrawn boolean, versions bigint"""


def stream_monthly_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally aggregate the deliveries feed into the ``monthly_demand`` table.

    Duplicates are dropped no matter how late they arrive, so there is no watermark and the state
    holds one ID per delivery. ``late_deliveries`` counts those booked after their delivery month.
    """
    output = OutputFolder.for_job(spark, "stream_monthly_demand", output_dir)
    table = StoredTable(output.subfolder("monthly_demand"), MONTH_KEY)
    is_late = month_start(col("booked_at")) > col("date")
    totals = (
        with_delivery_month(read_feed(spark, data_dir, "deliveries", files_per_batch))
        .select("delivery_id", *MONTH_KEY, "quantity", is_late.alias("is_late"))
        .transform(drop_resends, "delivery_id")
        .groupBy(*MONTH_KEY)
        .agg(
            count("*").alias("deliveries"),
            F.sum("quantity").alias("sales_units"),
            count_if("is_late").alias("late_deliveries"),
        )
    )
    run_available_now(
        spark,
        create_foreach_batch_writer(totals, output, "monthly_demand", table.upsert),
        tables=[table],
    )
    return read_table_or_empty(table, _DEMAND_SCHEMA)


def stream_month_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest version of each product-month into the ``months`` table.

    The highest ``update_id`` wins, so a stale update never overwrites a newer one or restores a
    withdrawn month. Updates missing a product or date are written to ``quarantine``.
    """
    output = OutputFolder.for_job(spark, "stream_month_updates", output_dir)
    table = StoredTable(output.subfolder("months"), MONTH_KEY)
    feed = read_feed(spark, data_dir, "month_updates", files_per_batch)
    latest_updates = (
        normalize_series_rows(feed)
        .select(*MONTH_KEY, *MONTH_VALUE_COLUMNS)
        .transform(drop_resends, "update_id")
        .groupBy(*MONTH_KEY)
        .agg(
            *(max_by(name, "update_id").alias(name) for name in MONTH_VALUE_COLUMNS),
            count("*").alias("versions"),
        )
    )
    run_available_now(
        spark,
        create_foreach_batch_writer(latest_updates, output, "months", table.upsert),
        create_append_writer(
            find_missing_key_rows(feed, MONTH_KEY), output, "quarantine"
        ),
        tables=[table],
    )
    return drop_tombstones(read_table_or_empty(table, _MONTHS_SCHEMA))
