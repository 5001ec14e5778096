"""Jobs that incrementally update versioned tables.

The first run in an output folder initializes the table from its source; later runs merge into that
table. Each merge creates a new version, so an interrupted run leaves the previous version readable
and a rerun completes the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from shelfcast.operators import raw_files, updates
from shelfcast.operators.cleaning import normalize_text
from shelfcast.operators.keyed import last_per_key
from shelfcast.operators.reshape import deduplicate_products
from shelfcast.session import cached, run_concurrently
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import PARAMETER_NUMERIC_COLUMNS, PARAMETER_TEXT_COLUMNS
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import read_export_lines, read_series, read_table

__all__ = [
    "upsert_parameter_files",
    "upsert_month_updates",
    "refresh_inventory_metrics",
]


def upsert_parameter_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and updated products from raw files into the ``parameters`` table.

    Product IDs are matched ignoring case and surrounding whitespace. Only the last line per product
    is applied, and only its non-null values overwrite existing ones. Invalid lines are written to
    ``quarantine``, and source table rows without a product ID to ``keyless_rows``.
    """
    output = OutputFolder.for_job(spark, "upsert_parameter_files", output_dir)
    table = StoredTable(output.subfolder("parameters"), ["productid"])

    def load_initial_parameters() -> DataFrame:
        source = normalize_text(
            read_table(spark, data_dir, "product_parameters"), ["productid"]
        )
        output.write_parquet(
            "keyless_rows", updates.find_missing_key_rows(source, table.keys)
        )
        numeric_cols = (col(name).cast("double") for name in PARAMETER_NUMERIC_COLUMNS)
        return deduplicate_products(source).select(
            *PARAMETER_TEXT_COLUMNS, *numeric_cols
        )

    lines = read_export_lines(spark, data_dir, "parameters")
    reject_reason = coalesce(
        "problem", when(col("productid").isNull(), "missing_product")
    )
    parsed = (
        raw_files.parse_records(
            lines, PARAMETER_TEXT_COLUMNS, numbers=PARAMETER_NUMERIC_COLUMNS
        )
        .transform(normalize_text, ["productid"])
        .withColumn("problem", reject_reason)
    )
    with cached(parsed):
        target, _ = run_concurrently(
            spark,
            lambda: table.create_if_new(load_initial_parameters).read().drop("outcome"),
            lambda: output.write_parquet(
                "quarantine", raw_files.get_rejected_records(parsed)
            ),
        )
        changes = last_per_key(
            raw_files.get_valid_records(parsed), table.keys, "line_id"
        )
        merged = updates.upsert_non_null_values(
            target, changes.select(*target.columns), table.keys
        )
        return table.replace(merged)


def _read_ledger_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.with_update_metadata(read_series(spark, data_dir))


def upsert_month_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply monthly inserts, updates and deletes to the ``panel`` table, and return it.

    The most recently issued update per product and month is applied, regardless of arrival order,
    and only changed months are written. Updates without a product ID or date go to ``quarantine``.
    """
    output = OutputFolder.for_job(spark, "upsert_month_updates", output_dir)
    panel = StoredTable(output.subfolder("panel"), updates.MONTH_KEY)
    feed = read_table(spark, data_dir, "month_updates")
    run_concurrently(
        spark,
        lambda: panel.create_if_new(lambda: _read_ledger_months(spark, data_dir)),
        lambda: output.write_parquet(
            "quarantine", updates.find_missing_key_rows(feed, panel.keys)
        ),
    )
    panel.upsert(
        updates.get_latest_unapplied_updates(
            feed, panel.read_buckets(panel.buckets_of(feed))
        )
    )
    return updates.drop_tombstones(panel.read())


def refresh_inventory_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the twelve-month ``metrics`` table and return the changed months.

    Only products with a new update are recomputed, but the result is equivalent to a full rebuild.
    ``outcome`` is added, removed or changed. Each run's rows are written to ``refreshes``.
    """
    output = OutputFolder.for_job(spark, "refresh_inventory_metrics", output_dir)
    metrics = StoredTable(output.subfolder("metrics"), updates.MONTH_KEY).create_if_new(
        lambda: updates.with_yearly_metrics(_read_ledger_months(spark, data_dir))
    )
    feed = read_table(spark, data_dir, "month_updates")
    existing = metrics.read_buckets(metrics.buckets_of(feed))
    refreshed = output.write_parquet(
        f"refreshes/version={metrics.next_version()}",
        updates.refresh_monthly_records(
            existing, updates.get_latest_unapplied_updates(feed, existing)
        ),
    )
    metrics.upsert(refreshed.drop("outcome"))
    changes = refreshed.dropna(subset=["outcome"])
    return changes.select(*metrics.keys, "outcome", *updates.YEARLY_METRICS)
