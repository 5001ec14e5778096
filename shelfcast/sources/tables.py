"""Readers for the source tables in a data directory."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit, trunc
from pyspark.sql.types import StructType

from shelfcast import storage
from shelfcast.columns import nan_to_null
from shelfcast.operators.cleaning import normalize_headers
from shelfcast.operators.reshape import deduplicate_products, parse_month_columns
from shelfcast.operators.series import PRODUCT_SALES, SeriesSpec, build_monthly_series
from shelfcast.session import in_tasks, run_concurrently, estimate_task_count
from shelfcast.sources import csv_files
from shelfcast.sources.schemas import POSITION_COLUMNS, SCHEMAS, SHEET_TABLES

DateRange = tuple[datetime.date, datetime.date]


def get_declared_schema(name: str) -> StructType:
    """Return the expected schema of the source table ``name``."""
    return StructType.fromDDL(SCHEMAS[name])


def find_position_column(columns: Sequence[str]) -> str | None:
    """Return the column that holds each row's position in the source, if any."""
    return next((name for name in columns if name in POSITION_COLUMNS), None)


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Find ``<name>.parquet``, falling back to ``<name>.csv``. Each may be a file or directory."""
    for suffix in (".parquet", ".csv"):
        path = storage.join_path(data_dir, name + suffix)
        if storage.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} has neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table, converting NaN to null."""
    path = resolve_table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return nan_to_null(spark.read.parquet(path))
    if name == "export_lines":
        return csv_files.read_lines(spark, path)
    return _read_csv_table(spark, path, name)


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several source tables, running file listing and schema discovery concurrently."""
    readers = (partial(read_table, spark, data_dir, name) for name in names)
    return dict(zip(names, run_concurrently(spark, *readers)))


def _read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV source with the headers, types and position column of its Parquet equivalent."""
    schema = StructType.fromDDL(SCHEMAS.get(name, "line_no bigint"))
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    raw_df = normalize_headers(
        csv_files.read_csv_text(spark, path, find_position_column(schema.names))
    )
    if name in SHEET_TABLES:
        column_types |= dict.fromkeys(parse_month_columns(raw_df), "double")
    return csv_files.apply_types(raw_df, column_types)


def read_export_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the raw export lines of the given kind: parameters, sheet or history."""
    return read_table(spark, data_dir, "export_lines").filter(col("kind") == kind)


def read_product_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and deduplicate it by product, keeping the first row."""
    return deduplicate_products(read_table(spark, data_dir, name)).drop("line_no")


def read_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each product's name, storage cost, shelf life, lead time and safety stock.

    The current list price is dropped because the ledger has the price for each month.
    """
    return read_product_table(spark, data_dir, "product_parameters").drop(
        "price_pln_per_unit"
    )


def make_year_range(start_year: int, end_year: int) -> DateRange:
    """Return the date range from January 1 of ``start_year`` to December 31 of ``end_year``."""
    return datetime.date(start_year, 1, 1), datetime.date(end_year, 12, 31)


def _read_ledger(
    spark: SparkSession,
    data_dir: str,
    date_range: DateRange | None,
    spec: SeriesSpec = PRODUCT_SALES,
) -> DataFrame:
    ledger = read_table(spark, data_dir, "product_months")
    if not date_range:
        return ledger
    start, end = map(lit, date_range)
    return ledger.filter(col(spec.date).between(trunc(start, "month"), last_day(end)))


def read_series(
    spark: SparkSession,
    data_dir: str,
    date_range: DateRange | None = None,
    spec: SeriesSpec = PRODUCT_SALES,
) -> DataFrame:
    """Read the ledger and deduplicate it by product and month, keeping the first row.

    ``date_range`` gives the first and last month to include. The filter is applied to the stored
    dates, so predicate pushdown can skip files and row groups. The task count scales with the
    number of rows in that range.
    """
    ledger = _read_ledger(spark, data_dir, date_range, spec)
    return build_monthly_series(ledger, "row_id", spec, estimate_task_count(ledger))


def read_panel(
    spark: SparkSession, data_dir: str, date_range: DateRange | None = None
) -> DataFrame:
    """Read the monthly series left-joined to the product parameters, which are null if missing."""
    panel, _ = read_panel_with_task_count(spark, data_dir, date_range)
    return panel


def read_panel_with_task_count(
    spark: SparkSession, data_dir: str, date_range: DateRange | None = None
) -> tuple[DataFrame, int | None]:
    """Return the panel and its task count, which scales with the ledger size.

    The join is partitioned by product, and downstream per-product windows reuse that partitioning.
    """
    ledger = _read_ledger(spark, data_dir, date_range)
    num_tasks = estimate_task_count(ledger)
    series = build_monthly_series(ledger, "row_id", tasks=num_tasks)
    parameters = in_tasks(read_parameters(spark, data_dir), num_tasks, "productid")
    return series.join(parameters, "productid", "left"), num_tasks
