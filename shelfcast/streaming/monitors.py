"""Streaming jobs that monitor inventory and forecasts as new data arrives.

Each job processes the available files and returns its output table. When rerun with the same
output directory, it resumes from its checkpoint without losing or duplicating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from shelfcast.functions.accuracy import percentage_error
from shelfcast.operators.baselines import (
    BASELINES,
    MovingAverage,
    Naive,
    SeasonalNaive,
    forecast_side_by_side,
)
from shelfcast.operators.keyed import first_per_key, last_per_key
from shelfcast.operators.metrics import with_inventory_metrics
from shelfcast.operators.series import normalize_series_rows
from shelfcast.operators.skew import SkewedKeys, salted_join
from shelfcast.operators.updates import MONTH_KEY
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import read_panel, read_series
from shelfcast.streaming.feeds import (
    FILES_PER_BATCH,
    run_available_now,
    create_foreach_batch_writer,
    read_feed,
    read_table_or_empty,
)

__all__ = [
    "stream_reorder_alerts",
    "stream_forecast_accuracy",
    "stream_forecast_refresh",
]

_ALERTS = """
    update_id bigint, productid string, date date, inventory_level double, reorder_point double,
    shortfall double"""
_ACCURACY = "model string, horizon int, scored_rows bigint, mape double"
_FORECASTS = """
    productid string, date date, naive_sales double, seasonal_sales double,
    moving_average_sales double"""

_NEXT_MONTH_MODELS = {
    "naive_sales": Naive(),
    "seasonal_sales": SeasonalNaive(),
    "moving_average_sales": MovingAverage(),
}


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Write to ``alerts`` when an update reports a new month's stock at or below the reorder point.

    ``reorder_points`` is computed once from the ledger on the first run. Later corrections do not
    retract alerts, and duplicate updates do not trigger new ones.
    """
    output = OutputFolder.for_job(spark, "stream_reorder_alerts", output_dir)
    alerts = StoredTable(output.subfolder("alerts"), ["update_id"])
    reorder_points = StoredTable(
        output.subfolder("reorder_points"), ["productid"]
    ).create_if_new(lambda: _get_reorder_points(read_panel(spark, data_dir)))

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_alerts = _find_low_stock(
            batch_df, reorder_points.read(batch_df.select("productid"))
        ).distinct()
        if alerts.exists(before=batch_id):
            existing_alerts = alerts.read_buckets(
                alerts.buckets_of(batch_df), before=batch_id
            )
            new_alerts = new_alerts.join(existing_alerts, alerts.keys, "left_anti")
        alerts.upsert(new_alerts, batch_id)

    feed = normalize_series_rows(
        read_feed(spark, data_dir, "month_updates", files_per_batch)
    )
    updates = feed.filter(~col("withdrawn")).select(
        "update_id", *MONTH_KEY, "inventory_level"
    )
    run_available_now(
        spark,
        create_foreach_batch_writer(updates, output, "alerts", write_alerts),
        tables=[alerts],
    )
    return read_table_or_empty(alerts, _ALERTS)


def _get_reorder_points(panel: DataFrame) -> DataFrame:
    metrics = with_inventory_metrics(panel).select(*MONTH_KEY, "reorder_point")
    latest_metrics = last_per_key(metrics, ["productid"], "date")
    return latest_metrics.withColumnRenamed("date", "last_month").dropna()


def _find_low_stock(updates: DataFrame, reorder_points: DataFrame) -> DataFrame:
    skewed_keys = SkewedKeys.find(updates, ["productid"])
    joined_df = salted_join(
        updates, reorder_points, on=skewed_keys, spread_by="update_id", how="inner"
    )
    stock = col("inventory_level")
    reorder_point = col("reorder_point")
    low_stock_df = joined_df.filter(
        (col("date") > col("last_month")) & (stock <= reorder_point)
    )
    return low_stock_df.select(
        *updates.columns, reorder_point, (reorder_point - stock).alias("shortfall")
    )


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the baseline models' ``accuracy`` table as actuals and corrections arrive.

    ``forecasts`` is computed once from the ledger on the first run. Each batch upserts its changes
    into ``actuals`` and rescores the affected product buckets. The totals are then aggregated from
    ``subtotals``, which holds only a few rows per bucket.
    """
    output = OutputFolder.for_job(spark, "stream_forecast_accuracy", output_dir)
    actuals = StoredTable(output.subfolder("actuals"), MONTH_KEY)
    totals = StoredTable(output.subfolder("accuracy"), ["model", "horizon"])
    subtotals = StoredTable(
        output.subfolder("subtotals"), [*totals.keys, "product_bucket"]
    )
    forecasts = StoredTable(output.subfolder("forecasts"), MONTH_KEY).create_if_new(
        lambda: forecast_side_by_side(read_series(spark, data_dir), BASELINES)
    )

    def update_accuracy(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = actuals.read_buckets(
            actuals.buckets_of(actuals.upsert(batch_df, batch_id))
        )
        joined_df = affected_df.join(
            forecasts.read(affected_df.select("productid")), MONTH_KEY
        )
        subtotals.upsert(
            _aggregate_errors(joined_df.withColumn("product_bucket", actuals.bucket)),
            batch_id,
        )
        row_count = F.sum("scored_rows")
        agg_exprs = row_count.alias("scored_rows"), try_divide(
            F.sum("total_error"), row_count
        ).alias("mape")
        totals.upsert(subtotals.read().groupBy(*totals.keys).agg(*agg_exprs), batch_id)

    feed = normalize_series_rows(
        read_feed(spark, data_dir, "month_updates", files_per_batch)
    )
    actual_sales = when(~col("withdrawn"), col("sales_units")).alias("actual_sales")
    latest_actuals = last_per_key(
        feed.select(*MONTH_KEY, "update_id", actual_sales), MONTH_KEY, "update_id"
    )
    writer = create_foreach_batch_writer(
        latest_actuals, output, "accuracy", update_accuracy
    )
    run_available_now(spark, writer, tables=[actuals, subtotals, totals])
    return read_table_or_empty(totals, _ACCURACY).filter(col("scored_rows") > 0)


def _aggregate_errors(joined_df: DataFrame) -> DataFrame:
    """Sum errors by model, horizon and bucket, keeping groups whose actuals are all withdrawn."""
    error = percentage_error(col("actual_sales"), col("predicted_sales"))
    id_columns = ["horizon", "product_bucket", "actual_sales"]
    return (
        joined_df.unpivot(id_columns, list(BASELINES), "model", "predicted_sales")
        .groupBy("model", "horizon", "product_bucket")
        .agg(count(error).alias("scored_rows"), F.sum(error).alias("total_error"))
    )


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Refresh each product's next-month forecast in the ``forecasts`` table as ledger rows arrive.

    History is stored in ``series`` so that late rows are ordered correctly by month. Forecasts are
    recomputed only for the products in each batch.
    """
    output = OutputFolder.for_job(spark, "stream_forecast_refresh", output_dir)
    series = StoredTable(output.subfolder("series"), MONTH_KEY)
    forecasts = StoredTable(output.subfolder("forecasts"), ["productid"])

    def refresh_forecasts(batch_df: DataFrame, batch_id: int) -> None:
        history = series.upsert(batch_df, batch_id)
        if series.exists(before=batch_id):
            history = series.read(matching=history.select("productid"))
        forecast_df = forecast_side_by_side(history, _NEXT_MONTH_MODELS, horizon=1)
        forecasts.upsert(forecast_df.drop("horizon"), batch_id)

    ledger = normalize_series_rows(
        read_feed(spark, data_dir, "product_months", files_per_batch)
    )
    deduplicated_df = first_per_key(
        ledger.select(*MONTH_KEY, "row_id", "sales_units"), MONTH_KEY, "row_id"
    )
    writer = create_foreach_batch_writer(
        deduplicated_df, output, "forecasts", refresh_forecasts
    )
    run_available_now(spark, writer, tables=[series, forecasts])
    return read_table_or_empty(forecasts, _FORECASTS)
