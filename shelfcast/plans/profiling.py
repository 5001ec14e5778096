"""Read-only profiling and validation jobs for the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfcast.columns import require_schema
from shelfcast.operators.backtesting import HOLDOUT, Split
from shelfcast.operators.keyed import union_by_name
from shelfcast.operators.profiling import count_duplicates, estimate_distinct, profile
from shelfcast.operators.reshape import validate_month_columns
from shelfcast.operators.validation import find_violations
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import PANEL_SOURCES, POSITION_COLUMNS, SHEET_TABLES
from shelfcast.sources.tables import get_declared_schema, read_table, read_tables

__all__ = ["profile_tables", "duplicate_count", "approx_profile", "validate_sources"]

RAW_TABLES = (*PANEL_SOURCES, "product_months", "deliveries")


def _profile_each_table(
    tables: dict[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        profile_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def profile_tables(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Return each raw table's shape, with the data type and non-null count of each column."""
    return _profile_each_table(read_tables(spark, data_dir, tables), profile)


def duplicate_count(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Count duplicate rows in each raw table, ignoring position columns."""
    return _profile_each_table(
        read_tables(spark, data_dir, tables),
        lambda df: count_duplicates(df, POSITION_COLUMNS),
    )


def approx_profile(
    spark: SparkSession, data_dir: str, *, table: str = "deliveries"
) -> DataFrame:
    """Estimate the distinct count per column of a large table, shuffling only sketches."""
    return estimate_distinct(read_table(spark, data_dir, table))


def validate_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: Split = HOLDOUT,
) -> DataFrame:
    """Return all key, referential integrity and value violations in the four panel sources.

    Fails fast if a column is missing or has the wrong type. The train and test sheets must have a
    column for each month in their period of ``split``. Writes ``violations`` and
    ``violation_counts``.
    """
    output = OutputFolder.for_job(spark, "validate_sources", output_dir)
    tables = read_tables(spark, data_dir, PANEL_SOURCES)
    for name, df in tables.items():
        require_schema(df, get_declared_schema(name), name)
    validate_month_columns(
        tables["sales_train"], split.train_start, split.train_end, "sales_train"
    )
    validate_month_columns(
        tables["sales_test"], split.test_start, split.test_end, "sales_test"
    )

    sheets = {name: tables[name] for name in SHEET_TABLES}
    violations = find_violations(
        sheets, tables["product_parameters"], tables["financial_plan"]
    )
    saved_violations = output.write_parquet("violations", violations)
    counts = saved_violations.groupBy("table_name", "rule").agg(
        count("*").alias("violations")
    )
    output.write_csv("violation_counts", counts)
    return saved_violations
