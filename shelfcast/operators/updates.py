"""Apply revisions to the parameter table and corrections to the monthly ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shelfcast.columns import nan_to_null, other_columns
from shelfcast.functions.numbers import all_of
from shelfcast.operators.keyed import last_per_key
from shelfcast.operators.metrics import with_inventory_metrics
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec, normalize_series_rows
from shelfcast.sources.schemas import LEDGER_MEASURES

MONTH_KEY = PRODUCT_SALES.row_key

# Each monthly record stores the ID of its last update. Withdrawn months are kept as tombstones,
# so that a late-arriving older update cannot restore them.
MONTH_VALUE_COLUMNS = (*LEDGER_MEASURES, "update_id", "withdrawn")
YEARLY_METRICS = ("annual_sales", "average_inventory", "inventory_turnover")


def find_missing_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``keys``; ``reason`` names the first null column."""
    reason = coalesce(*(when(col(name).isNull(), f"missing_{name}") for name in keys))
    has_null_key = ~all_of(col(name).isNotNull() for name in keys)
    return df.filter(has_null_key).withColumn("reason", reason)


def _join_old_and_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two tables as structs ``old`` and ``new``, null on the unmatched side."""

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*keys, struct(*other_columns(df, *keys)).alias(alias))

    return pack_values(old, "old").join(pack_values(new, "new"), list(keys), "full")


def _is_unchanged(value_cols: Sequence[str]) -> Column:
    return all_of(col(name).eqNullSafe(col("old")[name]) for name in value_cols)


def upsert_non_null_values(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update ``target`` with the non-null values of ``changes``, and insert new keys.

    Keys must be unique in both tables. ``outcome`` is inserted, updated or unchanged.
    """
    value_cols = other_columns(target, *keys)
    merged = _join_old_and_new(target, changes, keys).withColumns(
        {name: coalesce(col("new")[name], col("old")[name]) for name in value_cols}
    )
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(_is_unchanged(value_cols), "unchanged")
        .otherwise("updated")
    )
    return merged.select(*keys, *value_cols, outcome.alias("outcome"))


def with_update_metadata(series: DataFrame) -> DataFrame:
    """Add default ``update_id`` and ``withdrawn`` columns to a series that has no updates yet."""
    defaults = {"update_id": lit(None).cast("long"), "withdrawn": lit(False)}
    return series.withColumns(defaults).select(*MONTH_KEY, *MONTH_VALUE_COLUMNS)


def drop_tombstones(ledger: DataFrame) -> DataFrame:
    """Filter out the tombstones of withdrawn months."""
    return ledger.filter(~col("withdrawn")).drop("withdrawn")


def get_latest_unapplied_updates(updates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each month's latest update, unless ``ledger`` already has it or a newer one."""
    normalized = normalize_series_rows(nan_to_null(updates)).select(
        *MONTH_KEY, *MONTH_VALUE_COLUMNS
    )
    applied = ledger.select(*MONTH_KEY, col("update_id").alias("applied_id")).dropna()
    latest = last_per_key(normalized, MONTH_KEY, "update_id").join(
        applied, MONTH_KEY, "left"
    )
    is_newer = col("applied_id").isNull() | (col("update_id") > col("applied_id"))
    return latest.filter(is_newer).drop("applied_id")


def with_yearly_metrics(ledger: DataFrame) -> DataFrame:
    """Add the twelve-month metrics to monthly records. The metrics ignore withdrawn months."""
    # Partition by the withdrawn flag too, to keep tombstones out of the active rows' window frames.
    metrics = with_inventory_metrics(
        ledger, SeriesSpec(keys=("productid", "withdrawn"))
    )
    active_metrics = (
        when(~col("withdrawn"), col(name)).alias(name) for name in YEARLY_METRICS
    )
    return metrics.select(*ledger.columns, *active_metrics)


def refresh_monthly_records(ledger: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply the latest updates to monthly records with metrics, and return the changed rows.

    Only products with an update are recomputed. ``outcome`` is added, removed or changed, and null
    where an update leaves annual sales and average inventory unchanged.
    """
    affected = ledger.join(
        latest_updates.select("productid").distinct(), "productid", "left_semi"
    )
    current = coalesce(
        "new", struct(*(col("old")[name].alias(name) for name in MONTH_VALUE_COLUMNS))
    )
    joined = _join_old_and_new(affected, latest_updates, MONTH_KEY)
    recomputed = with_yearly_metrics(
        joined.withColumns({name: current[name] for name in MONTH_VALUE_COLUMNS})
    )

    was_active = coalesce(~col("old.withdrawn"), lit(False))
    is_active = ~col("withdrawn")
    outcome = (
        when(is_active & ~was_active, "added")
        .when(was_active & ~is_active, "removed")
        .when(~_is_unchanged(["annual_sales", "average_inventory"]), "changed")
    )
    changed_rows = recomputed.withColumn("outcome", outcome).dropna(
        "all", subset=["outcome", "new"]
    )
    return changed_rows.select(*ledger.columns, "outcome")
