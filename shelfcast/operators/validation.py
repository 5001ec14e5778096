"""Validation of the keys, referential integrity and values that the source table merge assumes."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from shelfcast.columns import nan_to_null, numeric_columns
from shelfcast.functions.numbers import any_of
from shelfcast.functions.text import is_blank, normalize
from shelfcast.operators.keyed import union_by_name
from shelfcast.operators.metrics import PRICE
from shelfcast.operators.reshape import MEASURE_COLUMNS_BY_TYPE
from shelfcast.operators.skew import SkewedKeys, salted_join

# Amounts that differ by at most half a cent are treated as equal.
MONEY_TOLERANCE = 0.005

_PARAMETERS = "product_parameters"
_PLAN = "financial_plan"


def get_plan_years(plan: DataFrame) -> list[int]:
    """Return the years for which the financial plan has a ``plan_<year>_units`` column."""
    matches = (re.fullmatch(r"plan_([0-9]{4})_units", name) for name in plan.columns)
    return [int(match[1]) for match in matches if match]


def _amounts_differ(left: Column, right: Column) -> Column:
    return F.abs(left - right) > MONEY_TOLERANCE


def _apply_row_rules(
    table_name: str, df: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Evaluate the row-level rules and select only the columns needed for validation."""
    numeric_cols = (col(name) for name in numeric_columns(df.drop("line_no")))
    return nan_to_null(df).select(
        lit(table_name).alias("table_name"),
        "line_no",
        "productid",
        any_of(column < 0 for column in numeric_cols).alias("negative_value"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def _with_product_context(df: DataFrame) -> DataFrame:
    """Add each duplicate key's first line number, plus lookup columns from the product tables."""
    # Wrap the join key in a struct so that null ``type`` values compare equal.
    df = df.withColumn("entry", struct("table_name", "productid", "type"))
    key_stats = df.groupBy("entry").agg(
        F.min("line_no").alias("first_line"), count("*").alias("lines")
    )
    duplicate_keys = key_stats.filter(col("lines") > 1).drop("lines")
    parameter_line = when(col("table_name") == _PARAMETERS, col("line_no"))
    product_lookup = (
        df.filter(col("table_name").isin(_PARAMETERS, _PLAN))
        .groupBy("productid")
        .agg(
            F.min(parameter_line).alias("parameter_line"),
            F.min(when(col("table_name") == _PLAN, col("line_no"))).alias("plan_line"),
            min_by("price", parameter_line).alias("list_price"),
        )
    )
    skewed_products = SkewedKeys.find(df, ["productid"])
    skewed_entries = (
        SkewedKeys.find(df, ["entry"]) if skewed_products else SkewedKeys(["entry"])
    )
    df = salted_join(df, duplicate_keys, on=skewed_entries, spread_by="line_no").drop(
        "entry"
    )
    return salted_join(df, product_lookup, on=skewed_products, spread_by="line_no")


def find_violations(
    sheets: Mapping[str, DataFrame], parameters: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return one row per table, line and violated rule. Null numeric values are not violations.

    A line with no product ID reports only ``missing_key``, since it cannot be validated further.
    """
    price = col(PRICE)
    unknown_type = ~coalesce(
        normalize(col("type")).isin(*MEASURE_COLUMNS_BY_TYPE), lit(False)
    )
    revenue_mismatch = any_of(
        _amounts_differ(col(f"plan_{year}_pln"), col(f"plan_{year}_units") * price)
        for year in get_plan_years(plan)
    )
    combined = union_by_name(
        [
            *(
                _apply_row_rules(
                    name, sheet, type=col("type"), unknown_type=unknown_type
                )
                for name, sheet in sheets.items()
            ),
            _apply_row_rules(_PARAMETERS, parameters, price=price),
            _apply_row_rules(
                _PLAN, plan, price=price, revenue_mismatch=revenue_mismatch
            ),
        ]
    )

    in_sheet = col("table_name").isin(*sheets)
    in_plan = col("table_name") == _PLAN
    rules = {
        "repeated_key": col("line_no") > col("first_line"),
        "negative_value": col("negative_value"),
        "unknown_type": col("unknown_type"),
        "no_parameters": in_sheet & col("parameter_line").isNull(),
        "no_plan": in_sheet & col("plan_line").isNull(),
        "price_mismatch": in_plan & _amounts_differ(col("price"), col("list_price")),
        "revenue_mismatch": col("revenue_mismatch"),
    }
    violated_rules = when(is_blank(col("productid")), lit(["missing_key"])).otherwise(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    rule_results = _with_product_context(combined).select(
        "table_name", "line_no", explode(violated_rules).alias("rule"), "productid"
    )
    return rule_results.dropna(subset=["rule"])
