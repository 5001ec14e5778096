"""Jobs that add inventory metrics and model features to the monthly ledger."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lead, lit, struct

from shelfcast.columns import numeric_columns
from shelfcast.functions.dates import month_label
from shelfcast.operators import features
from shelfcast.operators.correlation import pairwise_correlations
from shelfcast.operators.metrics import PRICE, with_inventory_metrics
from shelfcast.operators.series import (
    PRODUCT_SALES,
    densify,
    transform_and_sort_series,
    repeated_months,
)
from shelfcast.session import cached
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import LEDGER_MEASURES, PARAMETER_NUMERIC_COLUMNS
from shelfcast.sources.tables import (
    read_panel,
    read_series,
    read_panel_with_task_count,
    read_table,
)

__all__ = [
    "inventory_metrics",
    "feature_table",
    "feature_correlations",
    "densify_months",
    "calendar_features",
    "lag_features",
    "rolling_features",
    "growth_features",
    "stock_ratio_features",
    "lead_time_fallback",
    "rows_per_series",
]


def inventory_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add revenue, carrying cost, turnover, reorder point and expiration risk to every month.

    Metrics with a missing input column are skipped, along with any that depend on them. Writes the
    panel with its ``metrics`` as CSV, sorted by product and month.
    """
    output = OutputFolder.for_job(spark, "inventory_metrics", output_dir)
    panel, num_tasks = read_panel_with_task_count(spark, data_dir)
    metrics = transform_and_sort_series(panel, with_inventory_metrics, tasks=num_tasks)
    return output.export_csv("metrics", metrics).drop(
        "product_name", *PARAMETER_NUMERIC_COLUMNS
    )


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lags: Sequence[int] = features.LAGS,
    windows: Sequence[int] = features.WINDOWS,
    expected_rows: int = features.EXPECTED_FEATURE_ROWS,
) -> DataFrame:
    """Build the table of metrics and calendar, lag, rolling, growth and stock features.

    Missing months are inserted, and each product's eleven warm-up months are dropped. Writes
    ``features`` as CSV, sorted by product and month. ``rows_per_product`` reports the exported row
    counts, including products with zero rows.
    """
    output = OutputFolder.for_job(spark, "feature_table", output_dir)
    panel, num_tasks = read_panel_with_task_count(spark, data_dir)
    add_features = partial(_build_ledger_features, lags=lags, windows=windows)
    with cached(panel):
        exported = output.export_csv(
            "features", transform_and_sort_series(panel, add_features, tasks=num_tasks)
        )
        output.write_csv(
            "rows_per_product", features.row_counts(exported, panel, expected_rows)
        )
    return exported


def _build_ledger_features(
    panel: DataFrame,
    lags: Sequence[int] = features.LAGS,
    windows: Sequence[int] = features.WINDOWS,
) -> DataFrame:
    with_year_month = panel.withColumn("year_month", month_label(col("date")))
    return features.build_features(
        with_inventory_metrics(with_year_month), lags, windows
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and next month's sales.

    Helps identify redundant and predictive features. Each correlation uses all rows where both
    values are non-null.
    """
    next_sales = lead("sales_units").over(PRODUCT_SALES.in_order)
    df = _build_ledger_features(read_panel(spark, data_dir)).withColumn(
        "next_sales", next_sales
    )
    return pairwise_correlations(df, numeric_columns(df))


def densify_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert missing months within each series. Writes ledger duplicates to ``repeated_months``."""
    output = OutputFolder.for_job(spark, "densify_months", output_dir)
    ledger = read_table(spark, data_dir, "product_months")
    output.write_csv("repeated_months", repeated_months(ledger))
    return densify(read_series(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year, quarter, month and cyclical month encoding to each ledger row."""
    ledger = read_table(spark, data_dir, "product_months")
    return features.with_calendar(ledger.select("row_id", "productid", "date"))


def lag_features(
    spark: SparkSession, data_dir: str, *, lags: Sequence[int] = features.LAGS
) -> DataFrame:
    """Compute calendar-month lags of sales, price and stock for each product-month."""
    return (
        densify(read_series(spark, data_dir))
        .transform(features.with_sales_lags, lags)
        .transform(features.with_price_moves)
        .transform(features.with_stock_lags)
        .drop("inserted", *LEDGER_MEASURES, f"{PRICE}_pct_change")
    )


def rolling_features(
    spark: SparkSession, data_dir: str, *, windows: Sequence[int] = features.WINDOWS
) -> DataFrame:
    """Compute each product's rolling sales mean and standard deviation over preceding months."""
    dense = densify(read_series(spark, data_dir))
    return features.with_rolling_sales(dense, windows).drop(
        "inserted", *LEDGER_MEASURES
    )


def growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price change and month-over-month and year-over-year growth per product-month."""
    return (
        densify(read_series(spark, data_dir))
        .transform(features.with_price_moves)
        .transform(features.with_growth)
        .drop("inserted", *LEDGER_MEASURES, "price_lag_1")
    )


def stock_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express stock and excess stock in months of demand, and flag a short shelf life."""
    dense = densify(with_inventory_metrics(read_panel(spark, data_dir)))
    return features.with_stock_ratios(dense).select(
        *PRODUCT_SALES.row_key,
        "average_monthly_demand_safe",
        "inventory_to_avg_monthly_demand",
        "excess_inventory_pct_of_avg_demand",
        "short_shelf_life_flag",
    )


def lead_time_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback values used when a panel has no ``lead_time_demand`` column.

    There is one ``variant`` for a panel with lead times and one for a panel without them.
    Both are computed in the same DataFrame so that they share a single pass over the series.
    """
    panel = read_panel(spark, data_dir)
    df = with_inventory_metrics(panel).select(
        *PRODUCT_SALES.row_key, "average_monthly_demand", "lead_time_months"
    )
    drop_cols_by_variant = {
        "with_lead_time": [],
        "without_lead_time": ["lead_time_months"],
    }
    fallback_cols = "average_monthly_demand_safe", "lead_time_demand"
    for variant, drop_cols in drop_cols_by_variant.items():
        input_df = df.drop(*drop_cols)
        fallbacks = struct(lit(variant).alias("variant"), *fallback_cols)
        df = features.with_demand_fallbacks(input_df).select(
            *input_df.columns, fallbacks.alias(variant)
        )
    stacked = df.select(*PRODUCT_SALES.row_key, inline(array(*drop_cols_by_variant)))
    return stacked.select("variant", *PRODUCT_SALES.row_key, *fallback_cols)


def rows_per_series(
    spark: SparkSession,
    data_dir: str,
    *,
    expected_rows: int = features.EXPECTED_FEATURE_ROWS,
) -> DataFrame:
    """Check that each product has the expected feature row count after dropping warm-up months."""
    return features.series_coverage(read_series(spark, data_dir), expected_rows)
