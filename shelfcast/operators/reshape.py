"""Reshape wide sheets (one row per measure, one column per month) into a product-by-month panel."""

from __future__ import annotations

import datetime
import re
from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfcast.columns import (
    SchemaError,
    column,
    nan_to_null,
    other_columns,
    require_columns,
    require_schema,
)
from shelfcast.functions.dates import MONTH_LABEL_PATTERN, shift_month
from shelfcast.functions.text import normalize
from shelfcast.operators.keyed import first_per_key, union_by_name
from shelfcast.operators.skew import (
    SkewedKeys,
    detect_join_skew,
    two_sided_salted_join,
    salted_join,
)
from shelfcast.session import get_shuffle_partitions

SHEET_ID_COLUMNS = ("line_no", "productid", "product_name", "type")

# Maps each sheet row type to its panel column.
MEASURE_COLUMNS_BY_TYPE = {"inventory_level": "inventory_level", "sales": "sales_units"}

MERGED_ROWS_COLUMN = "merged_rows"

# Suffixes for parameter and plan columns whose names conflict with a panel column.
JOIN_SUFFIXES = ("_params", "_plan")

# Product name columns from the two product tables; the panel already has the name from the sheets.
REDUNDANT_NAME_COLUMNS = ("product_name_params", "product_name_plan")


def parse_month_columns(sheet: DataFrame) -> dict[str, str]:
    """Map each non-ID column to its ``YYYYMM`` label; raise ``SchemaError`` for invalid months."""
    matches = {
        name: re.fullmatch(f"m?({MONTH_LABEL_PATTERN})", name)
        for name in other_columns(sheet, *SHEET_ID_COLUMNS)
    }
    invalid = [name for name, match in matches.items() if not match]
    if invalid:
        raise SchemaError(f"these sheet columns are no valid YYYYMM months: {invalid}")
    return {name: match[1] for name, match in matches.items()}


def validate_month_columns(
    sheet: DataFrame, start: datetime.date, end: datetime.date, sheet_name: str
) -> None:
    """Raise ``SchemaError`` unless the month columns cover the range and are all doubles."""
    month_cols = parse_month_columns(sheet)
    require_schema(
        sheet,
        StructType([StructField(month, DoubleType()) for month in month_cols]),
        sheet_name,
    )
    expected_months = takewhile(
        lambda date: date <= end, (shift_month(start, offset) for offset in count())
    )
    missing = [
        f"{date:%Y%m}"
        for date in expected_months
        if f"{date:%Y%m}" not in month_cols.values()
    ]
    if missing:
        raise SchemaError(f"{sheet_name} lacks the months {missing}")


def union_sheets(sheets: Sequence[DataFrame]) -> DataFrame:
    """Union the valid rows of several sheets, with one column per month label.

    A row is valid if it has a product ID, a name and a known type. The output type is normalized.
    """

    def normalize_month_columns(sheet: DataFrame) -> DataFrame:
        require_columns(sheet, SHEET_ID_COLUMNS, "the sheet")
        months = parse_month_columns(sheet).items()
        return sheet.select(
            *SHEET_ID_COLUMNS,
            *(column(name).cast("double").alias(label) for name, label in months),
        )

    unioned = nan_to_null(union_by_name(map(normalize_month_columns, sheets)))
    normalized = unioned.withColumn("type", normalize(col("type")))
    return normalized.dropna(subset=["productid", "product_name"]).filter(
        col("type").isin(*MEASURE_COLUMNS_BY_TYPE)
    )


def _first_non_null_value(row_type: str, value: Column, order_col: str) -> Column:
    return min_by(
        value, when((col("type") == row_type) & value.isNotNull(), col(order_col))
    )


def pivot_measures(cells: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Pivot ``type`` and ``value`` into a column per measure, taking the first non-null value."""
    return cells.groupBy(*keys).agg(
        *(
            _first_non_null_value(row_type, col("value"), order_col).alias(measure)
            for row_type, measure in MEASURE_COLUMNS_BY_TYPE.items()
        )
    )


def unpivot_months(
    df: DataFrame, labels: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Explode ``array_cols``, which hold one element per month label, into one row per month."""
    months = [
        struct(
            lit(label).alias("year_month"), lit(_parse_month_label(label)).alias("date")
        )
        for label in labels
    ]
    calendar = array(*months).cast("array<struct<year_month: string, date: date>>")
    exploded = df.select("*", posexplode(calendar).alias("_index", "_month"))
    unpivoted = exploded.withColumns(
        {name: get(name, col("_index")) for name in array_cols}
    )
    return unpivoted.select(*map(column, df.columns), "_month.*")


def _parse_month_label(label: str) -> datetime.date:
    return datetime.date(int(label[:4]), int(label[4:]), 1)


def deduplicate_products(table: DataFrame) -> DataFrame:
    """Keep the first row of each product in a product table, by line number."""
    return first_per_key(table.dropna(subset=["productid"]), ["productid"], "line_no")


def suffix_conflicting_columns(
    table: DataFrame, join_target: DataFrame, suffix: str
) -> DataFrame:
    """Prepare a product table for a join: drop ``line_no`` and suffix conflicting column names."""
    renames = {name: name + suffix for name in other_columns(join_target, "productid")}
    return nan_to_null(table).drop("line_no").withColumnsRenamed(renames)


def _unpivot_to_panel(wide: DataFrame, labels: Sequence[str]) -> DataFrame:
    array_cols = [
        name
        for name in (*MEASURE_COLUMNS_BY_TYPE.values(), MERGED_ROWS_COLUMN)
        if name in wide.columns
    ]
    panel = unpivot_months(wide, labels, array_cols)
    leading_cols = ["productid", "product_name", "year_month", *array_cols]
    return panel.select(
        *leading_cols, *map(column, other_columns(panel, *leading_cols))
    )


def _aggregate_product_names(sheet_rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return each product's first listed name and, per month, the count of names with a value."""
    has_value = [(F.count(column(label)) > 0).alias(label) for label in labels]
    product_names = sheet_rows.groupBy("productid", "product_name").agg(
        F.min("line_no").alias("line_no"), *has_value
    )
    counts = array(*(count_if(column(label)) for label in labels)).cast("array<bigint>")
    first_name = F.min(struct("line_no", "product_name"))["product_name"].alias(
        "product_name"
    )
    return product_names.groupBy("productid").agg(
        first_name, counts.alias(MERGED_ROWS_COLUMN)
    )


def merge_panel(
    sheets: Sequence[DataFrame],
    parameters: DataFrame,
    plan: DataFrame,
    every_entry: bool = False,
    merge_names: bool = False,
) -> DataFrame:
    """Return a row per product, name and month with sales or stock, joined to the product tables.

    Each measure is the month's first non-null value by line number. With ``merge_names``, rows for
    all of a product's names are merged under the first one, and ``merged_rows`` counts them. Only
    a product's first entry in each product table is joined, unless ``every_entry`` is set, which
    produces a row per match. All shuffles run before the months are unpivoted, on a fraction of
    the panel's row count.
    """
    sheet_rows = union_sheets(sheets)
    labels = sorted(other_columns(sheet_rows, *SHEET_ID_COLUMNS))
    group_keys = ["productid"] if merge_names else ["productid", "product_name"]
    first_values = [
        min_by(label, when(column(label).isNotNull(), col("line_no")))
        for label in labels
    ]
    by_type = sheet_rows.groupBy(*group_keys, "type").agg(
        array(*first_values).cast("array<double>").alias("value"),
        F.min("line_no").alias("line_no"),
    )
    # Each row explodes into one row per month, so prevent Spark from coalescing partitions that
    # look small, and lower the skew threshold to account for the fan-out.
    repartitioned = by_type.repartition(
        get_shuffle_partitions(sheet_rows.sparkSession), *group_keys
    )
    num_months = max(len(labels), 1)

    wide = pivot_measures(repartitioned, group_keys, "line_no")
    if merge_names:
        wide = wide.join(_aggregate_product_names(sheet_rows, labels), "productid")
    if every_entry:
        wide = _join_all_product_entries(
            wide,
            [parameters, plan],
            sheet_rows.select(group_keys).distinct(),
            num_months,
        )
    else:
        skewed_keys = SkewedKeys.find(sheet_rows, ["productid"], num_months)
        for suffix, table in zip(JOIN_SUFFIXES, (parameters, plan)):
            entries = suffix_conflicting_columns(
                deduplicate_products(table), wide, suffix
            )
            wide = salted_join(wide, entries, skewed_keys, spread_by="product_name")
    return _unpivot_to_panel(wide, labels).dropna(
        "all", subset=list(MEASURE_COLUMNS_BY_TYPE.values())
    )


def _join_all_product_entries(
    wide: DataFrame,
    tables: Sequence[DataFrame],
    product_keys: DataFrame,
    num_months: int,
) -> DataFrame:
    skew_by_join = detect_join_skew([product_keys, *tables], ["productid"], num_months)
    # Keep line numbers until the end, so rows joined to duplicate entries get different salts.
    line_cols = [f"_line{suffix}" for suffix in JOIN_SUFFIXES]
    for suffix, line_col, table, skewed_keys in zip(
        JOIN_SUFFIXES, line_cols, tables, skew_by_join
    ):
        entries = table.dropna(subset=["productid"]).withColumn(
            line_col, col("line_no")
        )
        wide = two_sided_salted_join(
            wide, suffix_conflicting_columns(entries, wide, suffix), *skewed_keys
        )
    return wide.drop(*line_cols)


def build_product_series(
    sheets: Sequence[DataFrame], parameters: DataFrame, plan: DataFrame
) -> DataFrame:
    """Like ``merge_panel``, but with exactly one row per product and month, for forecasting.

    A product may appear under several spellings of its name. In each sheet, its first sales row
    supplies the name and sales, and its first stock row the stock. A product without a sales row
    gets no rows for that sheet's months. If sheets share a month, the first sheet takes precedence.
    """
    panels, seen_months = [], set()
    for sheet in sheets:
        sheet_rows = union_sheets([sheet])
        labels = other_columns(sheet_rows, *SHEET_ID_COLUMNS, *seen_months)
        seen_months.update(labels)
        values = array(*labels).cast("array<double>")
        first_values = sheet_rows.groupBy("productid").agg(
            _first_non_null_value("sales", col("product_name"), "line_no").alias(
                "product_name"
            ),
            *(
                _first_non_null_value(row_type, values, "line_no").alias(name)
                for row_type, name in MEASURE_COLUMNS_BY_TYPE.items()
            ),
        )
        wide = first_values.dropna(subset=["product_name"])
        for suffix, table in zip(JOIN_SUFFIXES, (parameters, plan)):
            entries = suffix_conflicting_columns(
                deduplicate_products(table), wide, suffix
            )
            wide = wide.join(entries, "productid", "left")
        panels.append(_unpivot_to_panel(wide, labels))
    return union_by_name(panels)
